"""Aggregate stints into player-season statistics.

A stint is a player's time with one team in one season, so a traded player has several. The feeds
are keyed by raw player name, which merges players who share a name; see `career_to_date_rates`
for an alternative keyed by player ID.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, row_number, try_divide

from capshare.functions.names import name_key
from capshare.functions.numeric import finite_or_null, total
from capshare.operators.collapse import (
    aggregate_by_key,
    herfindahl_index,
    means,
    rate_aggregates,
    with_group_share,
    sum_aggregates,
    weighted_mean_aggregates,
)
from capshare.operators.columns import (
    drop_columns,
    nullify_non_finite,
    missing_count_aggregates,
    numeric_columns,
    union_by_name,
)
from capshare.operators.joins import join_with_suffixes
from capshare.operators.ordering import limit_with_row_numbers
from capshare.runtime import run_concurrently, new_scratch_path
from capshare.sources.outputs import report, write_with_metrics
from capshare.sources.schemas import PLAYING_TIME
from capshare.sources.season_files import read_season_records, write_season_records
from capshare.sources.tables import (
    ADVANCED_STINTS,
    BASIC_STINTS,
    PANEL_SEASONS,
    Table,
    filter_seasons,
)

PLAYER_SEASON = ("name", "year")
GAME_MINUTES = 48

# Identifier, age and playing-time columns. Every other numeric column is a statistic.
NOT_MEASURES = (
    "player_id",
    "league_id",
    "year",
    "age",
    "minutes_played",
    "games_played",
)
NOT_COUNTS = (*NOT_MEASURES, "games_started")


def collapse_advanced(
    stints: DataFrame, keys: Sequence[str] = PLAYER_SEASON
) -> DataFrame:
    """Aggregate to one row per player and season, with minutes-weighted means of all measures."""
    aggregates = [
        *weighted_mean_aggregates(
            numeric_columns(stints, NOT_MEASURES), "minutes_played"
        ),
        total("minutes_played").alias("minutes_played_total"),
        *means(["age"]),
    ]
    return aggregate_by_key(nullify_non_finite(stints), keys, aggregates)


def collapse_basic(
    stints: DataFrame, keys: Sequence[str] = PLAYER_SEASON, keep_totals: bool = False
) -> DataFrame:
    """Aggregate to one row per player and season, converting counts to rates per 48 minutes.

    Age, games, starts and minutes are averaged across stints, or summed if `keep_totals` is set.
    """
    rates = rate_aggregates(
        numeric_columns(stints, NOT_COUNTS), "minutes_played", GAME_MINUTES
    )
    if keep_totals:
        aggregates = [*sum_aggregates(["age", *PLAYING_TIME]), *rates]
    else:
        aggregates = [*means(PLAYING_TIME), *rates, *means(["age"])]
    return aggregate_by_key(nullify_non_finite(stints), keys, aggregates)


def join_aggregated_feeds(
    advanced: DataFrame, basic: DataFrame, keys: Sequence[str] = PLAYER_SEASON
) -> DataFrame:
    """Join the two aggregated feeds, keeping `age` from the basic feed."""
    joined = join_with_suffixes(advanced, basic, keys, suffixes=("_advanced", ""))
    return drop_columns(joined, "age_advanced")


def combine_feeds(
    advanced: DataFrame,
    basic: DataFrame,
    seasons: Collection[int],
    keys: Sequence[str] = PLAYER_SEASON,
) -> DataFrame:
    """Aggregate both feeds and inner join on player and season, keeping the basic feed's `age`.

    Both aggregations partition by the join key, so the join adds no shuffle.
    """
    advanced = filter_seasons(advanced, seasons)
    basic = filter_seasons(basic, seasons)
    return join_aggregated_feeds(
        collapse_advanced(advanced, keys), collapse_basic(basic, keys), keys
    )


def load_feeds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load the advanced and basic feeds from `data_dir`."""
    return ADVANCED_STINTS.load(spark, data_dir), BASIC_STINTS.load(spark, data_dir)


def write_season_stats(stats: DataFrame, output_dir: str) -> DataFrame:
    """Write the combined statistics and report the number of missing values per column."""
    written, null_counts = write_with_metrics(
        stats, f"{output_dir}/season_stats", *missing_count_aggregates(stats)
    )
    report(
        stats.sparkSession,
        output_dir,
        "season_stats",
        {"nulls_per_column": null_counts},
    )
    return written


def weighted_collapse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the advanced feed by name and season, weighting each measure by minutes."""
    return collapse_advanced(ADVANCED_STINTS.load(spark, data_dir, keep_extra=True))


def rate_collapse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the basic feed by name and season into rates and mean playing time per stint."""
    return collapse_basic(BASIC_STINTS.load(spark, data_dir, keep_extra=True))


def rate_collapse_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the basic feed by name and season into rates and season totals."""
    return collapse_basic(
        BASIC_STINTS.load(spark, data_dir, keep_extra=True), keep_totals=True
    )


def season_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seasons: Collection[int] = PANEL_SEASONS,
) -> DataFrame:
    """Write and return weighted measures and per-48-minute rates, one row per player and season."""
    output_dir = output_dir or new_scratch_path(spark, "season-stats")
    return write_season_stats(
        combine_feeds(*load_feeds(spark, data_dir), seasons), output_dir
    )


def ordered_head(spark: SparkSession, data_dir: str, rows: int = 5) -> DataFrame:
    """Preview the combined statistics ordered by season and raw name, with each name's join key."""
    preview_columns = (
        "year",
        "minutes_played_total",
        "player_efficiency_rating",
        "points",
    )
    stats = combine_feeds(*load_feeds(spark, data_dir), PANEL_SEASONS).select(
        "name", *preview_columns
    )
    head = limit_with_row_numbers(stats, ["year", "name"], rows)
    return head.select(
        "pos", "name", name_key("name").alias("name_key"), *preview_columns
    )


def season_scan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seasons: Collection[int] = PANEL_SEASONS,
) -> DataFrame:
    """Write both feeds as per-season JSON records, then read and union the selected seasons."""
    output_dir = output_dir or new_scratch_path(spark, "season-records")

    def write_and_reload(feed: str, table: Table) -> DataFrame:
        write_season_records(table.load(spark, data_dir), f"{output_dir}/{feed}")
        records = read_season_records(
            spark, f"{output_dir}/{feed}", table.schema, seasons
        )
        return records.select(lit(feed).alias("feed"), "*").drop("landed_at")

    return union_by_name(
        run_concurrently(
            spark,
            lambda: write_and_reload("basic", BASIC_STINTS),
            lambda: write_and_reload("advanced", ADVANCED_STINTS),
        )
    )


def stint_minute_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stint's share of the player's season minutes and its weighted rating."""
    rating_col = "player_efficiency_rating"
    stints = ADVANCED_STINTS.load(spark, data_dir)
    stints = stints.select(
        "player_id", "name", "year", "team", "minutes_played", rating_col
    )
    shares = with_group_share(
        stints, PLAYER_SEASON, "minutes_played", "minutes_played_total", "proportion"
    )
    return shares.withColumn(
        "weighted_rating", finite_or_null(rating_col) * col("proportion")
    ).drop(rating_col)


def share_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Herfindahl index (sum of squared stint minute shares) per player and season."""
    return aggregate_by_key(
        ADVANCED_STINTS.load(spark, data_dir),
        PLAYER_SEASON,
        [
            count("*").alias("n_stints"),
            herfindahl_index("minutes_played").alias("concentration"),
        ],
    )


def career_to_date_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative career rates per 48 minutes for each player ID and season."""
    count_columns = ("points", "assists", "personal_fouls")
    stints = BASIC_STINTS.load(spark, data_dir)
    season_totals = aggregate_by_key(
        stints,
        ["player_id", "year"],
        sum_aggregates(["minutes_played", *count_columns]),
    )
    # Aggregation leaves one row per player and season, so each window partition stays small.
    career_window = Window.partitionBy("player_id").orderBy("year")
    career_minutes = F.sum("minutes_played").over(career_window)
    return season_totals.select(
        "player_id",
        "year",
        row_number().over(career_window).alias("season_number"),
        col("minutes_played").alias("season_minutes"),
        career_minutes.alias("career_minutes"),
        *[
            (
                try_divide(F.sum(name).over(career_window), career_minutes)
                * GAME_MINUTES
            ).alias(f"career_{name}")
            for name in count_columns
        ],
    )
