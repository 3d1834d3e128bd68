import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from capshare.llm.documents import with_doc_id
from capshare.llm.quality_classifier import (
    Prior,
    classify_quality,
    drop_low_quality,
    pool_scores,
    extract_site_levels,
)
from capshare.runtime import create_inline_df
from tests.helpers import assert_rows
from tests.llm.corpus import (
    make_documents_df,
    make_labels_df,
    generate_text,
    with_conflicting_columns,
)

SCORED_SCHEMA = "doc_key long, host string, path string, text_score double"


def site_columns():
    return col("source"), col("lang")


def make_document_text(doc_id):
    """Generate prose, deliberately corrupting every fourth document in one of three ways."""
    text = generate_text(doc_id, 30 + doc_id % 200)
    corrupted_variants = (text.upper(), text.replace(" ", "### "), f"{text[:20]} " * 40)
    return corrupted_variants[doc_id % 3] if doc_id % 4 == 0 else text


def estimate_prior(scored_df):
    stats_df = scored_df.groupBy(col("host").alias("host_key"), "path").agg(
        expr("count(*) AS n"),
        expr("sum(text_score) AS total"),
        expr("sum(text_score * text_score) AS squares"),
    )
    return Prior.estimate(stats_df)


def simulate_scored_rows(n_hosts, seed):
    rng, rows = np.random.default_rng(seed), []
    for host, host_effect in enumerate(rng.normal(0, 0.08, n_hosts)):
        for path, path_effect in enumerate(rng.normal(0, 0.06, rng.integers(1, 5))):
            for noise in rng.normal(0, 0.04, rng.integers(1, 7)):
                score = 0.5 + host_effect + path_effect + noise
                rows.append((len(rows), str(host), str(path), score))
    return rows


def test_prior_recovers_simulated_variance_components(spark):
    prior = estimate_prior(
        create_inline_df(spark, simulate_scored_rows(2_000, 0), SCORED_SCHEMA)
    )
    estimates = (
        prior.mean,
        prior.host_variance,
        prior.path_variance,
        prior.noise_variance,
    )
    assert estimates == pytest.approx((0.5, 0.08**2, 0.06**2, 0.04**2), rel=0.12)


def test_posteriors_match_leave_one_out_conditional_means(spark):
    rows = simulate_scored_rows(10, 1)
    scored_df = create_inline_df(spark, rows, SCORED_SCHEMA)
    prior, (_, hosts, paths, scores) = estimate_prior(scored_df), map(
        np.array, zip(*rows)
    )
    host_cov = prior.host_variance * (hosts[:, None] == hosts)
    path_cov = host_cov + prior.path_variance * (hosts[:, None] == hosts) * (
        paths[:, None] == paths
    )
    expected = []
    for i in range(len(rows)):
        others = np.arange(len(rows)) != i
        covariance = path_cov[others][:, others] + prior.noise_variance * np.eye(
            len(rows) - 1
        )
        weights = np.linalg.solve(covariance, scores[others] - prior.mean)
        expected.append(
            (
                i,
                *[
                    prior.mean + cov[i, others] @ weights
                    for cov in (host_cov, path_cov)
                ],
            )
        )
    assert_rows(
        pool_scores(scored_df).select("doc_key", "host_quality", "path_quality"),
        expected,
    )


def test_site_quality_flips_only_borderline_predictions(spark):
    rows = [(-1, "good", "/", 0.9), (-1, "spam", "/", 0.1)] * 50
    rows += [(1, "good", "/", 0.4), (2, "spam", "/", 0.6), (3, "spam", "/", 0.99)]
    rows += [(4, "spam", "/new/", 0.6), (5, "lone", "/", 0.6), (6, None, None, 0.4)]
    pooled_df = pool_scores(create_inline_df(spark, rows, SCORED_SCHEMA)).filter(
        "doc_key > 0"
    )
    expected = [(1, True), (2, False), (3, True), (4, False), (5, True), (6, False)]
    assert_rows(pooled_df.selectExpr("doc_key", "score >= 0.5"), expected)


def test_classifies_held_out_and_edge_case_rows(spark):
    rows = [(i, make_document_text(i), "en", f"site{i % 7}") for i in range(400)]
    edge_case_rows = [
        (500, generate_text(1, 20_000), None, None),
        *[(None, generate_text(2, 90), "en", None)] * 2,
    ]
    labels = [(i, int(i % 4 != 0)) for i in range(200)] + [(None, 0), (1, None), (1, 1)]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows + edge_case_rows))
    filtered_df = drop_low_quality(
        docs_df, make_labels_df(spark, labels), *site_columns()
    )
    assert filtered_df.columns == docs_df.columns
    assert_rows(
        filtered_df.select(docs_df.columns[:4]),
        [row for row in rows if row[0] % 4] + edge_case_rows,
    )


def test_keeps_all_rows_including_empty_texts_without_labels(spark):
    docs_df = make_documents_df(spark, [(1, None), (2, ""), (3, "words")])
    scores_df = with_doc_id(
        classify_quality(docs_df, make_labels_df(spark, []), *site_columns())
    )
    assert_rows(
        scores_df.select("doc_id", "score", "kept"),
        [(doc_id, 0.5, True) for doc_id in (1, 2, 3)],
    )
    assert_rows(
        classify_quality(
            make_documents_df(spark, []),
            make_labels_df(spark, [(1, 1)]),
            *site_columns(),
        ),
        [],
    )


def test_extracts_host_and_top_level_directory_from_url(spark):
    urls = [("https://A.example/news/x/y?z",), ("http://a.example/top.html",), (None,)]
    sites_df = create_inline_df(spark, urls, "url string").select(
        *extract_site_levels(col("url"))
    )
    assert_rows(sites_df, [("a.example", "/news/"), ("a.example", ""), ("", "")])
