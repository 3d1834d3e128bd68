"""Data quality checks on the two stint feeds: missing values, duplicates, mismatches and skew."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, expr, get, lit, when

from capshare.functions.names import name_key
from capshare.functions.numeric import total
from capshare.operators.collapse import aggregate_by_key
from capshare.operators.columns import count_missing, union_by_name
from capshare.operators.ordering import zip_rows
from capshare.operators.sketches import distinct_count_cube, find_frequent_values
from capshare.plans.panel import MINUTES_FLOOR
from capshare.plans.stints import (
    PLAYER_SEASON,
    collapse_advanced,
    collapse_basic,
    combine_feeds,
    load_feeds,
)
from capshare.sources.tables import (
    ADVANCED_STINTS,
    BASIC_STINTS,
    PANEL_SEASONS,
    filter_seasons,
)

# Row-level constraints on basic stints. A rule is skipped for rows where any of its inputs is null.
BOX_SCORE_RULES = {
    "field_goals_within_attempts": "made_field_goals <= attempted_field_goals",
    "threes_within_attempts": "made_three_point_field_goals <= attempted_three_point_field_goals",
    "threes_within_field_goals": "made_three_point_field_goals <= made_field_goals",
    "free_throws_within_attempts": "made_free_throws <= attempted_free_throws",
    "points_add_up": (
        "points = 2d * made_field_goals + made_three_point_field_goals + made_free_throws"
    ),
    "starts_within_games": "games_started <= games_played",
    "no_points_without_minutes": "sign(points) <= sign(minutes_played)",
}


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column in both raw feeds and in the combined season stats."""
    advanced_df, basic_df = load_feeds(spark, data_dir)
    sources = {
        "advanced_stints": advanced_df,
        "basic_stints": basic_df,
        "season_stats": combine_feeds(advanced_df, basic_df, PANEL_SEASONS),
    }
    return union_by_name(
        count_missing(df).select(lit(source).alias("source"), "*")
        for source, df in sources.items()
    )


def box_score_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the basic stints that violate each box score rule, per league and season."""
    rule_counts_sql = ", ".join(
        f"struct('{rule}' AS rule, count({predicate}) AS n_checked, count_if(NOT {predicate}) AS n_broken)"
        for rule, predicate in BOX_SCORE_RULES.items()
    )
    season_groups = BASIC_STINTS.load(spark, data_dir).groupBy("league_id", "year")
    return season_groups.agg(expr(f"inline(array({rule_counts_sql}))"))


def traded_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the names with multiple stints in a season.

    Multiple teams suggest a trade; multiple player IDs suggest different players sharing a name.
    """
    count_aggs = [
        count("*").alias("n_stints"),
        count_distinct("team").alias("n_teams"),
        count_distinct("player_id").alias("n_player_ids"),
    ]
    stints_df = ADVANCED_STINTS.load(spark, data_dir)
    return aggregate_by_key(stints_df, PLAYER_SEASON, count_aggs).filter("n_stints > 1")


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return player-seasons missing from one feed or with mismatched stint counts or minutes."""
    advanced_df, basic_df = (
        aggregate_by_key(
            stints_df,
            PLAYER_SEASON,
            [
                count("*").alias(f"{feed}_rows"),
                total("minutes_played").alias(f"{feed}_minutes"),
            ],
        )
        for feed, stints_df in zip(("advanced", "basic"), load_feeds(spark, data_dir))
    )
    metric_cols = ["advanced_rows", "basic_rows", "advanced_minutes", "basic_minutes"]
    issue = (
        when(col("basic_rows") == 0, "advanced_only")
        .when(col("advanced_rows") == 0, "basic_only")
        .when(col("advanced_rows") != col("basic_rows"), "row_count")
        .when(col("advanced_minutes") != col("basic_minutes"), "minutes")
    )
    joined_df = advanced_df.join(basic_df, list(PLAYER_SEASON), "full").fillna(
        0, metric_cols
    )
    return joined_df.select(*PLAYER_SEASON, issue.alias("issue"), *metric_cols).dropna(
        subset="issue"
    )


def minutes_floor_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traded players whose season minutes exceed `MINUTES_FLOOR` but stint mean does not."""
    stints_df = filter_seasons(BASIC_STINTS.load(spark, data_dir), PANEL_SEASONS)
    minutes_aggs = [
        count("*").alias("n_stints"),
        F.sum("minutes_played").alias("total_minutes"),
        avg("minutes_played").alias("mean_minutes"),
    ]
    return aggregate_by_key(
        stints_df.filter("minutes_played IS NOT NULL"), PLAYER_SEASON, minutes_aggs
    ).filter(
        (col("total_minutes") > MINUTES_FLOOR) & (col("mean_minutes") <= MINUTES_FLOOR)
    )


def zip_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the two aggregated feeds by row number and flag whether each pair of rows is aligned."""
    advanced_df, basic_df = load_feeds(spark, data_dir)
    left_df = collapse_advanced(advanced_df).selectExpr(
        "name AS advanced_name", "year AS advanced_year", "win_shares"
    )
    right_df = collapse_basic(basic_df, keep_totals=True).selectExpr(
        "name AS basic_name", "year AS basic_year", "points"
    )
    zipped_df = zip_rows(
        left_df,
        ["advanced_year", "advanced_name"],
        right_df,
        ["basic_year", "basic_name"],
    )
    is_aligned = expr("advanced_name <=> basic_name AND advanced_year <=> basic_year")
    return zipped_df.withColumn("aligned", is_aligned)


def approx_distinct_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct name keys per league and season, per league, per season and overall."""
    stints_df = BASIC_STINTS.load(spark, data_dir).filter("name IS NOT NULL")
    level_names = lit(["league_season", "league", "season", "all"])
    return distinct_count_cube(
        stints_df, ["league_id", "year"], name_key("name")
    ).select(
        get(level_names, col("grouping").cast("int")).alias("level"),
        "league_id",
        "year",
        "n_rows",
        col("n_distinct").alias("n_players"),
    )


def frequent_key_values(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Find hot key values, such as placeholder names, that could merge players or skew a join."""
    stints_df = ADVANCED_STINTS.load(spark, data_dir)
    return find_frequent_values(stints_df, ["name", "team", "league_id"], min_share)
