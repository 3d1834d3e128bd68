import pytest
from pyspark.sql.functions import col, lit

from capshare.operators.columns import MissingColumnError
from capshare.plans import feed_checks, feed_checks_sql, stints, stints_sql
from capshare.sources.tables import ADVANCED_STINTS, BASIC_STINTS
from tests.helpers import INF, NAN, assert_matches_sql, assert_rows
from tests.league import STINTS, write_league

EDGE_CASE_STINTS = [
    {"name": "", "minutes_played": 100, "win_shares": 4.0},
    {"name": "", "minutes_played": 100, "win_shares": NAN},
    {"name": "", "minutes_played": 200, "win_shares": -INF},
    {"name": "", "minutes_played": None, "win_shares": 9.0, "points": 50},
    {"name": "No Minutes", "win_shares": 1.0, "points": 5},
    {
        "minutes_played": 0,
        "points": 3,
        "made_field_goals": 2,
        "attempted_field_goals": 1,
    },
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_league(tmp_path_factory.mktemp("league"), STINTS + EDGE_CASE_STINTS)


def test_metrics_are_weighted_by_minutes(spark, folder):
    seasons_df = stints.weighted_collapse(spark, folder).filter("year = 2019")
    assert_rows(
        seasons_df.select("name", "win_shares", "minutes_played_total", "age"),
        [
            ("Ána O'Dell", 1.75, 800, 25),
            ("B.J. Marić*", 7, 1920, 25),
            ("Cy Zero", 0, 0, 25),
            ("Di Edge", 0.5, 500, 25),
            ("Ed Unpaid", 3, 960, 25),
            ("", 1, 400, None),
            ("No Minutes", 0, 0, None),
        ],
    )


def test_converts_counts_to_rates_and_averages_or_sums_other_columns(spark, folder):
    def get_sample_df(job):
        df = job(spark, folder).filter(
            col("name").isin("Ána O'Dell", "Cy Zero", "No Minutes")
        )
        return df.select("points", "steals", "minutes_played", "age")

    assert_rows(
        get_sample_df(stints.rate_collapse),
        [(21, 0, 400, 25), (None, None, 0, 25), (None,) * 4],
    )
    assert_rows(
        get_sample_df(stints.rate_collapse_totals),
        [(21, 0, 800, 50), (None, None, 0, 25), (None, None, 0, 0)],
    )


def test_aggregation_includes_new_numeric_columns(spark, folder):
    advanced_df = ADVANCED_STINTS.load(spark, folder).withColumn("plus.minus", lit(2))
    basic_df = BASIC_STINTS.load(spark, folder).withColumn(
        "dunks", col("minutes_played")
    )
    assert (
        stints.collapse_advanced(advanced_df)
        .filter("year = 2018")
        .first()["plus.minus"]
        == 2
    )
    assert stints.collapse_basic(basic_df).filter("year = 2018").first()["dunks"] == 48


def test_raises_when_excluded_column_is_missing(spark, folder):
    with pytest.raises(MissingColumnError, match="games_started"):
        stints.collapse_basic(ADVANCED_STINTS.load(spark, folder))


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (stints.season_scan, stints_sql.SEASON_SCAN),
        (stints.stint_minute_shares, stints_sql.STINT_MINUTE_SHARES),
        (stints.share_concentration, stints_sql.SHARE_CONCENTRATION),
        (stints.career_to_date_rates, stints_sql.CAREER_TO_DATE_RATES),
        (feed_checks.box_score_violations, feed_checks_sql.BOX_SCORE_VIOLATIONS),
        (feed_checks.null_counts, feed_checks_sql.NULL_COUNTS),
        (feed_checks.traded_players, feed_checks_sql.TRADED_PLAYERS),
        (feed_checks.minutes_floor_losses, feed_checks_sql.MINUTES_FLOOR_LOSSES),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_jobs_match_sql_on_edge_case_stints(spark, folder, job, statement):
    assert_matches_sql(job(spark, folder), folder, statement)
