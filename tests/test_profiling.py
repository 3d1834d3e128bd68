import numpy as np
import pandas as pd
import pytest

from capshare.functions.text_sql import NAME_KEY
from capshare.plans import feed_checks, profiling, profiling_sql, trends, trends_sql
from capshare.sources.schemas import PANEL_NUMERIC_COLUMNS, PANEL_PREDICTORS
from capshare.sources.tables import ADVANCED_STINTS, ARCHIVED_PANEL
from tests.helpers import (
    INF,
    NAN,
    assert_matches_sql,
    assert_rows,
    run_sql,
    write_table,
)

SHARES = {
    2015: [0.25],
    2016: [None, NAN, INF],
    2017: [0.125] * 4,
    2018: [0.01, 0.01, 0.02, 0.03, 0.03, 0.05, 0.06, 0.9, -INF] * 3,
    2020: [0.5, 7.0],
}


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    rows = [(year, share) for year, shares in SHARES.items() for share in shares]
    records = [
        {
            "name": f"player_{i}",
            "year": year,
            "team": ["", "NA", ' a,"b"\\\r\n', None][i % 4],
            "player_efficiency_rating": [0.0, 30.0, 30.5, -1.0, 12.0, NAN, 17.0][i % 7],
            "points": float(i % 11),
            "assists": float(i % 2),
            "win_shares": 2.0 if year == 2017 else i / 8,
            "salary_prop": share,
        }
        for i, (year, share) in enumerate(rows)
    ]
    return write_table(tmp_path_factory.mktemp("panel"), ARCHIVED_PANEL, records)


@pytest.fixture(params=["sample", "odd"])
def folder(request, data_dir, odd_dir):
    return data_dir if request.param == "sample" else odd_dir


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (profiling.training_panel_from_csv, profiling_sql.TRAINING_PANEL),
        (profiling.quantile_bins, profiling_sql.QUANTILE_BINS),
        (profiling.box_outliers, profiling_sql.BOX_OUTLIERS),
        (trends.season_relationships, trends_sql.SEASON_RELATIONSHIPS),
        (trends.season_share_drift, trends_sql.SEASON_SHARE_DRIFT),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_job_matches_sql_on_edge_case_panel(spark, odd_dir, job, statement):
    assert_matches_sql(job(spark, odd_dir), odd_dir, statement)


def test_report_writes_all_sections_for_edge_case_panel(spark, odd_dir, tmp_path):
    totals_df = profiling.panel_profile_report(spark, odd_dir, str(tmp_path))
    assert_matches_sql(totals_df, odd_dir, profiling_sql.PROFILE_CONTROL_TOTALS)
    for section in profiling.SECTIONS:
        section_df = spark.read.parquet(f"{tmp_path}/profile/{section}")
        assert_matches_sql(section_df, odd_dir, getattr(profiling_sql, section.upper()))


def read_training_rows(folder):
    panel = pd.read_parquet(ARCHIVED_PANEL.location(folder)).replace([INF, -INF], NAN)
    return panel[panel.year != 2020]


def assert_quantile_estimate(values, quantile, estimate):
    assert (values < estimate).sum() <= (quantile + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - 0.001) * len(values) - 1
    assert values.min() <= estimate <= values.max()


def test_approx_season_quantiles(spark, folder):
    seasons = read_training_rows(folder)[list(PANEL_NUMERIC_COLUMNS)].groupby("year")
    actual = trends.approx_season_quantiles(spark, folder).collect()
    assert len(actual) == 5 * (seasons.count() > 0).to_numpy().sum()
    for year, column, percentile, n, estimate in actual:
        values = seasons.get_group(year)[column].dropna()
        assert n == len(values)
        assert_quantile_estimate(values, percentile / 100, estimate)


def test_approx_target_by_quartile(spark, folder):
    train = read_training_rows(folder)
    actual = trends.approx_target_by_quartile(spark, folder).toPandas()
    for predictor in PANEL_PREDICTORS:
        non_null = remaining = train.dropna(subset=[predictor, "salary_prop"])
        for box in (
            actual[actual.predictor == predictor].sort_values("bin").itertuples()
        ):
            in_bin = remaining[predictor] <= (INF if box.bin == 3 else box.hi)
            assert box.n == in_bin.sum() and np.isnan(box.hi) == (box.bin == 3)
            if box.bin < 3:
                assert_quantile_estimate(non_null[predictor], (box.bin + 1) / 4, box.hi)
            for quantile, estimate in zip(
                trends.QUARTILES, (box.q1, box.median, box.q3)
            ):
                assert_quantile_estimate(
                    remaining.salary_prop[in_bin], quantile, estimate
                )
            remaining = remaining[~in_bin]
        assert remaining.empty


def test_scatter_sample_is_uniform_and_deterministic(spark, tmp_path):
    records = [
        {"row_id": i, "win_shares": i, "salary_prop": i % 9 / 10} for i in range(5000)
    ]
    records.append({"row_id": -1, "year": 2018, "win_shares": 1.0, "salary_prop": 0.5})
    sample_df = trends.scatter_sample(
        spark, write_table(tmp_path / "a", ARCHIVED_PANEL, records)
    )
    reversed_sample_df = trends.scatter_sample(
        spark, write_table(tmp_path / "b", ARCHIVED_PANEL, records[::-1])
    )

    assert_rows(reversed_sample_df, sample_df.collect())
    assert_rows(
        sample_df.groupBy("year", "n_points").count(), [(2019, 5000, 100), (2018, 1, 1)]
    )
    sampled_x = np.sort(sample_df.where("year = 2019 AND x = row_id").toPandas().x)
    np.testing.assert_allclose(sampled_x / 5000, np.arange(100) / 100, atol=0.2)


def test_approx_distinct_players_covers_all_grouping_sets(spark, data_dir):
    exact_counts = run_sql(
        data_dir,
        f"""SELECT league_id, year, count(*) AS n, count(DISTINCT {NAME_KEY.format("name")}) AS keys
            FROM basic_stints WHERE name IS NOT NULL GROUP BY CUBE (league_id, year)""",
    )
    expected = {
        (row["league_id"], row["year"]): row for row in exact_counts.to_pylist()
    }
    estimates = feed_checks.approx_distinct_players(spark, data_dir).collect()
    for level, league, year, n_rows, n_players in estimates:
        expected_row = expected.pop((league, year))
        assert ("league" in level, "season" in level) == (
            league is not None,
            year is not None,
        )
        assert n_rows == expected_row["n"]
        assert n_players == pytest.approx(expected_row["keys"], rel=0.05, abs=3)
    assert not expected


def test_frequent_key_values(spark, data_dir):
    actual = feed_checks.frequent_key_values(spark, data_dir).collect()
    stints = pd.read_parquet(ADVANCED_STINTS.location(data_dir))
    for column in ("name", "team", "league_id"):
        exact_counts = stints[column].dropna().astype(str).value_counts()
        reported_counts = {value: n for name, value, n in actual if name == column}
        tolerance = 0.001 * exact_counts.sum()
        assert set(exact_counts.index[exact_counts > 2 * tolerance]) <= set(
            reported_counts
        )
        for value, n in reported_counts.items():
            assert abs(n - exact_counts[value]) <= tolerance <= exact_counts[value]
