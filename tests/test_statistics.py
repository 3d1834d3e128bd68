"""Test the statistical operators against NumPy and pandas reference results."""

import json

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from capshare.operators.histograms import equal_width_histogram
from capshare.operators.matrices import reduce_matrices
from capshare.operators.moments import (
    Moments,
    collect_moments,
    pairwise_correlations,
    aggregate_product_sums,
)
from capshare.operators.quantiles import (
    box_plot_summary,
    exact_quantiles,
    with_quantile_bins,
)
from capshare.operators.sketches import (
    distinct_count_cube,
    find_frequent_values,
    build_quantile_sketches,
    estimate_quantiles,
)
from capshare.runtime import create_inline_df
from tests.helpers import INF, NAN, assert_rows

RNG = np.random.default_rng(5)
SAMPLES = {
    "normal": RNG.normal(size=3001),
    "narrow": 1e9 + RNG.random(6000) * 1e-2,
    "wild": RNG.choice([-1, 1], 500) * 10 ** RNG.uniform(-100, 100, 500),
    "tied": np.append(np.zeros(700), RNG.integers(-3, 9, 1300)),
    "on_edges": np.array([0, 0.3, 0.7, 1]),
    "lone": np.array([3.0]),
}


def make_samples_df(spark, samples):
    rows = [(name, value) for name, values in samples.items() for value in values]
    invalid_rows = [
        (name, value)
        for name in [*samples, "empty"]
        for value in (None, NAN, INF, -INF)
    ]
    return create_inline_df(
        spark, [*rows, *invalid_rows, (None, 1.0)], "name string, x double"
    ).repartition(4)


def test_exact_quantiles(spark):
    probabilities = [0, 0.01, 0.25, 0.5, 0.9, 1]
    actual = exact_quantiles(
        make_samples_df(spark, SAMPLES), ["name"], "x", probabilities
    ).collect()
    assert {row.name: row.n for row in actual} == {
        name: len(x) for name, x in SAMPLES.items()
    }
    for name, _, quantiles in actual:
        np.testing.assert_allclose(
            quantiles, np.quantile(SAMPLES[name], probabilities), rtol=4e-16
        )


def test_quantile_bins_keep_ties_together_and_reject_duplicate_edges(
    spark, caplog, tmp_path
):
    samples = {"ties": [1.0, 2, 2, 2, 3, 4, 5, 6], "flat": [1.0, 1, 1, 1, 2]}
    bins, edges = pd.qcut(samples["ties"], 4, labels=False, retbins=True)
    assert_rows(
        with_quantile_bins(
            make_samples_df(spark, samples), ["name"], "x", report_dir=str(tmp_path)
        ),
        [
            ("ties", x, idx, *edges[idx : idx + 2])
            for x, idx in zip(samples["ties"], bins.tolist())
        ],
    )
    assert "no quantile bins for ['flat']" in caplog.text
    report = json.loads((tmp_path / "reports/quantile_bins.json").read_text())
    assert report == {"refused": [{"name": "flat", "edges": [1, 1, 1, 1, 2]}]}


def test_box_plot_summary(spark):
    samples = {"outlier": [*range(1, 9), 100], "lopsided": [0, 10, 10, 10]}
    assert_rows(
        box_plot_summary(make_samples_df(spark, samples), ["name"], "x"),
        [("outlier", 9, 3, 5, 7, 1, 8, 1), ("lopsided", 4, 7.5, 10, 10, 7.5, 10, 1)],
    )


@pytest.mark.parametrize("bins", [1, 10, 32])
def test_histogram(spark, bins):
    expected = []
    for name, values in SAMPLES.items():
        counts, edges = np.histogram(values, bins)
        expected += [
            (name, i, edges[i], edges[i + 1], int(counts[i])) for i in range(bins)
        ]
    assert_rows(
        equal_width_histogram(make_samples_df(spark, SAMPLES), ["name"], "x", bins),
        expected,
    )


def test_pairwise_correlations_with_missing_values_constants_and_offsets(spark):
    pdf = pd.DataFrame(RNG.normal(size=(300, 3)), columns=["a", "b", "gappy"])
    pdf.loc[::3, "gappy"] = NAN
    pdf["offset"] = pdf.a + pdf.b + 1e8
    pdf["constant"] = 0.1
    pdf["constant_beside_gappy"] = np.where(pdf.gappy.isna(), pdf.a, 0.7)
    pdf["huge_in_gaps"] = np.where(pdf.gappy.isna(), 1e12, pdf.b)
    pdf["absent"] = NAN
    pdf["single"] = [1.0] + [NAN] * 299
    df = spark.createDataFrame(pdf.fillna({"gappy": INF})).repartition(5)

    counts, correlations = pairwise_correlations(df, list(pdf))

    non_null_mask = pdf.notna().astype(int)
    np.testing.assert_array_equal(counts, non_null_mask.T @ non_null_mask)
    without_offset_pdf = pdf.assign(offset=pdf.offset - 1e8)
    np.testing.assert_allclose(correlations, without_offset_pdf.corr(), atol=1e-8)
    np.testing.assert_array_equal(correlations, correlations.T)


def moments_from_product_sums(table, columns, by):
    origin = np.array([0.3] + [1e6 + 2] * (len(columns) - 1))
    groups = aggregate_product_sums(table, columns, origin, [by]).collect()
    return {key: Moments.from_sums(sums, origin) for key, sums in groups}


@pytest.mark.parametrize(
    ("summarize", "width"), [(moments_from_product_sums, 3), (collect_moments, 12)]
)
def test_moments_use_only_complete_rows(spark, summarize, width):
    pdf = pd.DataFrame(RNG.normal(1e6, 1, (200, width))).add_prefix("c").assign(c0=0.1)
    pdf.loc[::7, "c1"] = NAN
    columns, pdf["year"] = list(pdf), RNG.integers(1, 4, 200)
    moments = summarize(spark.createDataFrame(pdf).repartition(5), columns, "year")
    for year, year_pdf in pdf.dropna().groupby("year"):
        assert moments[year].n == len(year_pdf)
        assert moments[year].deviation[0] == 0
        np.testing.assert_allclose(moments[year].mean, year_pdf[columns].mean())
        covariance = np.cov(year_pdf[columns].T, bias=True)
        np.testing.assert_allclose(
            moments[year].scatter / len(year_pdf), covariance, atol=1e-8
        )


def test_reduce_matrices_tree_reduces_partial_aggregates(spark):
    df = spark.range(0, 1000, 1, 11).withColumn("parity", col("id") % 2)
    totals = reduce_matrices(
        df, ["id"], lambda matrix: matrix.sum(axis=0), by="parity", fan_in=2
    )
    assert {key: total.item() for key, total in totals.items()} == {
        0: 249_500,
        1: 250_000,
    }


def test_quantile_sketch_rank_error_is_bounded_after_compaction(spark):
    n, probabilities = 3_000_000, [0.01, 0.5, 0.99]
    df = spark.range(0, n, 1, 12).selectExpr(
        f"id * 7919 % {n} AS x", "double('nan') AS void"
    )
    sketches_df = build_quantile_sketches(df, [], ["x", "void"])
    summary_df = sketches_df.select(
        "column_name", "n", estimate_quantiles(probabilities)
    )
    ((name, count, estimates),) = summary_df.collect()
    assert (name, count) == ("x", n)
    np.testing.assert_allclose(np.array(estimates) / n, probabilities, atol=0.001)


def test_distinct_count_cube(spark):
    df = spark.range(400_000).selectExpr("id % 2 AS half", "string(id div 2) AS key")
    for row in distinct_count_cube(df, ["half"], col("key")).collect():
        assert row.n_rows == (400_000 if row.half is None else 200_000)
        assert row.n_distinct == pytest.approx(200_000, rel=0.05)


def test_finds_frequent_values_in_high_cardinality_column(spark):
    key_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id < 3100 THEN -2 WHEN id < 4500 THEN -3 ELSE id END"
    df = spark.range(0, 1_000_000, 1, 9).selectExpr(
        f"{key_expr} AS key", "string(null) AS void"
    )
    counts = {
        value: n
        for _, value, n in find_frequent_values(df, ["key", "void"], 0.002).collect()
    }
    assert counts == pytest.approx({"-1": 333_334, "-2": 2066}, abs=1000)
