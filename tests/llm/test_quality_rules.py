import random
from collections import Counter

import pytest

from capshare.llm.documents import select_keyed_texts, with_doc_id
from capshare.llm.measurements import compute_text_metrics
from capshare.llm.quality_rules import (
    BASE_POLICY,
    STANDARD_POLICY,
    STRICT_POLICY,
    QualityPolicy,
    RuleLedger,
)
from tests.helpers import assert_rows
from tests.llm.corpus import (
    make_documents_df,
    generate_text,
    uses_python_udf,
    with_conflicting_columns,
    split_words,
)


def compute_reference_metrics(text):
    words = split_words(text)
    chars = "".join(words)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    return (
        len(words),
        len(chars),
        sum(char in "#*$%&|<>" for char in chars),
        len(lines) - len(set(lines)),
        len(
            {
                i + k
                for i, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for k in range(3)
            }
        ),
        len(lines),
        sum(map(str.isalpha, chars)),
        sum(map(str.isupper, chars)),
        sum(map(str.isdigit, chars)),
    )


def test_text_metrics_match_reference_implementation(spark):
    rng = random.Random(0)
    fragments = [
        "a ",
        "a ",
        "b ",
        "b\n",
        "\n",
        "\r\n",
        "\t",
        "É",
        "😀",
        "\xa0",
        "<",
        "7",
        "\v",
        "\x1c",
    ]
    texts = [
        "".join(rng.choices(fragments[: 3 + n % 12], k=n % 60)) for n in range(400)
    ]
    rows = list(
        enumerate(
            [*texts, None, "a a a", "a a a a", f"{generate_text(1, 40_000)}\n" * 2]
        )
    )
    metrics_df = compute_text_metrics(
        select_keyed_texts(make_documents_df(spark, rows))
    ).filter("n_repeat_words >= 0")
    assert_rows(
        with_doc_id(metrics_df),
        [(doc_id, *compute_reference_metrics(text)) for doc_id, text in rows],
    )
    assert not uses_python_udf(metrics_df)


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory):
    # Documents 3 to 6 are deliberately low quality.
    rows = [
        (1, generate_text(1, 50)),
        (2, generate_text(2, 49)),
        (3, generate_text(3, 120).upper()),
        (4, generate_text(4, 20).upper()),
        (5, generate_text(5, 120).replace("\n", "\nagain\n")),
        (6, "again and again " * 30),
        *[(None, None)] * 2,
    ]
    ledger_dir = str(tmp_path_factory.mktemp("ledger"))
    RuleLedger.write(
        with_conflicting_columns(make_documents_df(spark, rows)), ledger_dir
    )
    return RuleLedger.read(spark, ledger_dir)


@pytest.mark.parametrize(
    ("policy", "kept"),
    [(BASE_POLICY, [1, 3, 5]), (STANDARD_POLICY, [1, 5]), (STRICT_POLICY, [1])],
)
def test_policies_are_evaluated_from_stored_bitmasks(ledger, policy, kept):
    verdicts_df = with_doc_id(ledger.apply(policy))
    assert verdicts_df.count() == 8
    expected = [(doc_id, policy.version) for doc_id in kept]
    assert_rows(verdicts_df.filter("kept").select("doc_id", "policy_version"), expected)


def test_ablations_count_rows_removed_exclusively_by_each_rule(ledger):
    few_words_mask = ledger.mask(["too_few_words"])
    capitals_mask = ledger.mask(["mostly_capitals"])
    policy = QualityPolicy("trial", ["too_few_words", "mostly_capitals", "many_digits"])
    assert_rows(
        ledger.ablations([policy]).drop("policy_version"),
        [
            ("too_few_words", 4, 3, 49, few_words_mask, few_words_mask | capitals_mask),
            (
                "mostly_capitals",
                2,
                1,
                120,
                capitals_mask,
                few_words_mask | capitals_mask,
            ),
            ("many_digits", 0, 0, 0, None, None),
        ],
    )


def test_rejects_policy_with_unevaluated_rule(ledger):
    with pytest.raises(ValueError, match="newer_rule"):
        ledger.apply(QualityPolicy("next", ["newer_rule"]))


def test_empty_input_produces_empty_ledger(spark, tmp_path):
    empty_ledger = RuleLedger.write(make_documents_df(spark, []), str(tmp_path))
    assert_rows(empty_ledger.apply(STANDARD_POLICY), [])
    assert_rows(empty_ledger.ablations([STANDARD_POLICY]), [])
