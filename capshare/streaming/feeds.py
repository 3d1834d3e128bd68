"""Streaming jobs for the advanced and basic stint feeds and their corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from capshare.functions.numeric import total
from capshare.operators.collapse import (
    aggregate_by_key,
    means,
    newest,
    rate_aggregates,
    weighted_mean_aggregates,
)
from capshare.operators.columns import nullify_non_finite, union_by_name
from capshare.operators.joins import find_hot_keys, join_skewed
from capshare.plans.stints import GAME_MINUTES, PLAYER_SEASON
from capshare.plans.updates import (
    ENVELOPE,
    STINT,
    VERSION_ORDER,
    validate_updates,
    is_ok,
)
from capshare.runtime import collect_small, materialize, get_shuffle_partitions
from capshare.sources.outputs import write_with_quarantine
from capshare.sources.schemas import COUNTS, MEASURES, PLAYING_TIME, STINT_NUMBERS
from capshare.sources.tables import (
    ADVANCED_STINTS,
    BASIC_STINTS,
    PANEL_SEASONS,
    STINT_UPDATES,
    filter_seasons,
)
from capshare.streaming.jobs import (
    StreamJob,
    deduplicate_stream,
    deduplicate_stream_by_id,
)
from capshare.streaming.sinks import (
    AggregateTable,
    UpsertTable,
    WeeklyLog,
    append_batch,
)

PAIRING_MICROSECONDS = 7 * 24 * 3600 * 1_000_000
COPIES_AT_ONCE = 10_000


class SeasonStatsStream(StreamJob):
    """Maintains `season_stats`, with one state row of running sums per player-season."""

    sources = (ADVANCED_STINTS, BASIC_STINTS)

    @property
    def table(self) -> AggregateTable:
        return AggregateTable(
            self.spark, f"{self.output_dir}/season_stats", PLAYER_SEASON
        )

    def changes(self, advanced: DataFrame, basic: DataFrame) -> DataFrame:
        # Union the feeds and aggregate once; joining two aggregations would require a watermark.
        advanced = advanced.selectExpr(
            *PLAYER_SEASON, *MEASURES, "minutes_played AS weight", "true AS is_advanced"
        )
        basic = basic.selectExpr(*PLAYER_SEASON, *STINT_NUMBERS, "false AS is_advanced")
        stints = filter_seasons(
            union_by_name([nullify_non_finite(advanced), basic]), PANEL_SEASONS
        )
        aggregates = [
            *weighted_mean_aggregates(MEASURES, "weight"),
            total("weight").alias("minutes_played_total"),
            *means(PLAYING_TIME),
            *rate_aggregates(COUNTS, "minutes_played", GAME_MINUTES),
            *means(["age"]),
            expr("min(is_advanced) != max(is_advanced) AS in_both"),
        ]
        return (
            aggregate_by_key(stints, PLAYER_SEASON, aggregates)
            .filter("in_both")
            .drop("in_both")
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.table.read()


class DistinctStintsStream(StreamJob):
    """Deduplicates the basic feed, appending each distinct record exactly once."""

    sources = (BASIC_STINTS,)

    def changes(self, basic: DataFrame) -> DataFrame:
        return deduplicate_stream(basic.drop("landed_at"))

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        append_batch(batch_df, f"{self.output_dir}/distinct_stints", batch_id)

    def result(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.output_dir}/distinct_stints").drop(
            "batch"
        )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    return newest(
        versions, STINT, VERSION_ORDER, F.sum("n_versions").alias("n_versions")
    )


class StintCorrectionsStream(StreamJob):
    """Deduplicates and validates update messages, then upserts each stint's latest version."""

    sources = (STINT_UPDATES,)

    @property
    def table(self) -> UpsertTable:
        return UpsertTable(
            self.spark, f"{self.output_dir}/corrected_stints", _get_latest_versions
        )

    def changes(self, updates: DataFrame) -> DataFrame:
        return validate_updates(deduplicate_stream_by_id(updates, "update_id")).drop(
            "positions"
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        written = write_with_quarantine(
            batch_df, f"{self.output_dir}/stint_updates/batch={batch_id}", is_ok()
        )
        versions = written.accepted.select(
            *ENVELOPE,
            "name",
            "team",
            *STINT_NUMBERS,
            "landed_at",
            lit(1).alias("n_versions"),
        )
        self.table.upsert(_get_latest_versions(versions), batch_id)

    def result(self) -> DataFrame:
        columns = [
            *STINT,
            "update_id",
            "league_id",
            "name",
            *STINT_NUMBERS,
            "n_versions",
        ]
        return self.table.read().select(*columns)


def _join_feed_records(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Join the advanced records in `left_df` to the basic records in `right_df`.

    The join key includes the week to avoid comparing records of a stint that arrived far apart.
    """
    advanced = left_df.filter("is_advanced")
    join_keys = [*STINT, "week"]
    basic = right_df.filter("NOT is_advanced").selectExpr(
        *STINT,
        "explode(sequence(week - 1, week + 1)) AS week",
        "landed AS basic_landed",
        "minutes AS basic_minutes",
        "copies AS basic_copies",
    )
    return (
        join_skewed(
            advanced, basic, join_keys, "inner", find_hot_keys(advanced, join_keys)
        )
        .filter(f"abs(basic_landed - landed) <= {PAIRING_MICROSECONDS}")
        .selectExpr(
            *STINT,
            "landed",
            "minutes",
            "basic_minutes",
            "(basic_landed - landed) / 1e6 AS lag_seconds",
            "copies * basic_copies AS copies",
        )
    )


class FeedPairingStream(StreamJob):
    """Joins a stint's advanced and basic records that arrive within a week of each other.

    Spark's stream-stream outer join requires a watermark, which would drop late records. Instead,
    each batch is appended to a log and joined to logged rows from the same and adjacent weeks. A
    record is unmatched until a stored pair references it. Duplicate records are collapsed into a
    single row with a count.
    """

    sources = (ADVANCED_STINTS, BASIC_STINTS)

    def changes(self, advanced: DataFrame, basic: DataFrame) -> DataFrame:
        return union_by_name(
            feed.dropna(subset=list(STINT)).selectExpr(
                *STINT,
                f"{feed is advanced} AS is_advanced",
                "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', landed_at) AS landed",
                "minutes_played AS minutes",
                f"floor(landed / {PAIRING_MICROSECONDS}) AS week",
            )
            for feed in (advanced, basic)
        )

    @property
    def log(self) -> WeeklyLog:
        schema = (
            "player_id bigint, year int, team string, is_advanced boolean, landed bigint, "
            "minutes bigint, copies bigint, week bigint"
        )
        return WeeklyLog(self.spark, f"{self.output_dir}/records", schema)

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        new_df = materialize(
            batch_df.groupBy(*batch_df.columns).agg(count("*").alias("copies"))
        )
        weeks = collect_small(new_df.select("week").distinct())
        old_df = self.log.read(
            batch_id, {week + delta for (week,) in weeks for delta in (-1, 0, 1)}
        )
        old_df = materialize(old_df)
        pairs = _join_feed_records(new_df, old_df.unionByName(new_df)).union(
            _join_feed_records(old_df, new_df)
        )
        append_batch(pairs, f"{self.output_dir}/pairs", batch_id)
        self.log.append(new_df, batch_id)

    def result(self) -> DataFrame:
        pairs = self.spark.read.parquet(f"{self.output_dir}/pairs")
        join_keys = [*STINT, "landed"]
        advanced = self.log.read().filter("is_advanced")
        matched = pairs.select(*join_keys).distinct()
        unmatched = join_skewed(
            advanced,
            matched,
            join_keys,
            "left_anti",
            find_hot_keys(advanced, join_keys),
        )
        # Expand duplicates in chunks over a fixed partition count; sizing by bytes gives one task.
        return (
            union_by_name([pairs, unmatched])
            .withColumn(
                "first", expr(f"explode(sequence(1, copies, {COPIES_AT_ONCE}L))")
            )
            .repartition(
                get_shuffle_partitions(self.spark), *join_keys, "lag_seconds", "first"
            )
            .withColumn("last", expr(f"least(first + {COPIES_AT_ONCE} - 1, copies)"))
            .withColumn("copy", expr("explode(sequence(first, last))"))
            .selectExpr(
                *STINT,
                "lag_seconds IS NOT NULL AS paired",
                "minutes AS advanced_minutes",
                "basic_minutes",
                "lag_seconds",
            )
        )


def stream_season_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay both feeds as streams and return the player-season statistics."""
    return SeasonStatsStream.in_folder(spark, output_dir).replay(data_dir)


def stream_dedup_stints(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the basic feed as a stream and return its deduplicated records."""
    return DistinctStintsStream.in_folder(spark, output_dir).replay(data_dir)


def stream_stint_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the updates as a stream and return the latest version of each corrected stint."""
    return StintCorrectionsStream.in_folder(spark, output_dir).replay(data_dir)


def stream_feed_pairing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay both feeds as streams and return advanced records left-joined to basic records."""
    return FeedPairingStream.in_folder(spark, output_dir).replay(data_dir)
