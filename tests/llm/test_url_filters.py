"""Tests for URL filtering. All URLs are synthetic."""

import random

import pytest
from pyspark.errors import PySparkException

from capshare import runtime
from capshare.llm.queries import URL_RULES
from capshare.llm.url_filters import apply_url_rules
from capshare.runtime import create_inline_df
from tests.helpers import assert_rows
from tests.llm.corpus import uses_python_udf, with_conflicting_columns


def judged(spark, pages, rules, **options):
    pages = with_conflicting_columns(
        create_inline_df(spark, pages, "page_id long, url string")
    )
    rules = create_inline_df(spark, rules, "host string, path string, verdict string")
    return apply_url_rules(pages, rules, **options)


def test_parses_urls_and_returns_expected_verdicts(spark):
    deep_host = "a." * 5_000 + "net"
    long_path = "/es/" + "x/" * 50_000
    cases = [
        (
            "HTTP://WWW.Example.COM/en/a",
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://m.example.com/en/?a=b://c/",
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("http://notexample.com/en/#x", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?/en/", "example.com", "", None, "allow"),
        ("http://Éa.net:80/es/", "Éa.net:80", "/es/", None, "allow"),
        ("x\n://net/fr/\nb", "net", "/fr/\nb", "net/fr/", "block"),
        (f"://{deep_host}{long_path}", deep_host, long_path, "net/es/", "block"),
        *[(url, "", "", None, "allow") for url in (None, "", "example.com/en/")],
    ]
    rows = [*enumerate(cases), *[(None, cases[1])] * 2]
    verdicts_df = judged(
        spark, [(page_id, case[0]) for page_id, case in rows], URL_RULES
    )
    assert_rows(verdicts_df, [(page_id, *case[1:]) for page_id, case in rows])
    assert not uses_python_udf(verdicts_df)


@pytest.mark.parametrize("broadcast", [True, False])
def test_hash_prefix_collisions_do_not_affect_verdicts(spark, monkeypatch, broadcast):
    monkeypatch.setattr(runtime, "is_small", lambda table, max_rows: broadcast)
    rng = random.Random(0)

    def generate_host_and_path(max_depth):
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, max_depth)))
        return host, "/" + "".join(rng.choices("ab/", k=rng.randint(1, max_depth)))

    rules = [
        (*generate_host_and_path(3), rng.choice(["allow", "block"])) for _ in range(300)
    ]
    url_parts = [generate_host_and_path(5) for _ in range(400)]
    expected = []
    for page_id, (host, path) in enumerate(url_parts):
        matching_rules = [
            (len(suffix + prefix), len(suffix), verdict, suffix + prefix)
            for suffix, prefix, verdict in rules
            if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
        ]
        *_, verdict, rule = max(matching_rules, default=("block", None))
        expected.append((page_id, host, path, rule, verdict))
    pages = [
        (page_id, f"http://{host}{path}")
        for page_id, (host, path) in enumerate(url_parts)
    ]
    assert_rows(judged(spark, pages, rules, default="block", prefix_bytes=1), expected)


def test_handles_edge_case_rules(spark):
    rules = [("A.org", None, "block"), ("b.org", "x", "block")]
    rules += [(None, "/", "block"), ("org", "/", None)]
    pages = [(1, "http://a.org"), (2, "http://b.org/xy"), (3, "http://b.org/")]
    expected = [("a.org", "block"), ("b.org/x", "block"), (None, "allow")]
    assert_rows(judged(spark, pages, rules).select("rule", "verdict"), expected)
    with pytest.raises(PySparkException, match="unknown verdict"):
        judged(spark, pages, [("a.org", "/", "deny")])


def test_handles_empty_inputs(spark):
    assert_rows(judged(spark, [], URL_RULES), [])
    assert_rows(
        judged(spark, [(1, "http://a.org/")], []), [(1, "a.org", "/", None, "allow")]
    )
