"""Ingest and upsert corrections to the basic feed. Each raw JSON message holds a full record."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, isnotnull, isnull, lit, when
from pyspark.sql.types import StructType

from capshare.functions.json_records import is_string_field, with_json_record
from capshare.operators.collapse import newest
from capshare.operators.joins import find_hot_keys, join_skewed
from capshare.runtime import collect_small, run_concurrently, new_scratch_path
from capshare.sources import files
from capshare.sources.outputs import ValidatedRows, write_with_quarantine
from capshare.sources.schemas import STINT_NUMBERS
from capshare.sources.season_table import SeasonTable
from capshare.sources.tables import BASIC_STINTS, STINT_UPDATES

STINT = ("player_id", "year", "team")
VERSION_ORDER = ("landed_at", "update_id")
ENVELOPE = ("update_id", "player_id", "year", "league_id")
RECORD_TEXTS = {"name": "string", "team": "string", "positions": "array<string>"}

CORRECTED_STINTS = StructType(list(BASIC_STINTS.schema)).add("update_id", "long")


def is_ok() -> Column:
    return col("status") == "ok"


def validate_updates(messages: DataFrame) -> DataFrame:
    """Add a `status` to each message, with typed fields if 'ok' and the raw `payload` otherwise."""
    parsed_df = with_json_record(messages, "payload", list(RECORD_TEXTS), STINT_NUMBERS)
    has_identity = (
        isnotnull("player_id")
        & is_string_field("values.name")
        & is_string_field("values.team")
    )
    status = (
        when(isnull("values"), "malformed")
        .when(~has_identity, "no_identity")
        .when(isnotnull("integers.misfit"), "bad_number")
        .otherwise("ok")
    )
    # Use explode to block predicate pushdown: a filter on a plain column would re-parse the JSON.
    return parsed_df.withColumn("status", explode(array(status))).selectExpr(
        *ENVELOPE,
        "status",
        *[
            f"if(status = 'ok', try_cast(values.{name} AS {dtype}), null) AS {name}"
            for name, dtype in RECORD_TEXTS.items()
        ],
        *[
            f"if(status = 'ok', integers.{name}, null) AS {name}"
            for name in STINT_NUMBERS
        ],
        "landed_at",
        "if(status = 'ok', null, payload) AS payload",
    )


def ingest_updates(messages: DataFrame, path: str) -> ValidatedRows:
    """Deduplicate and append new messages, partitioned by season, quarantining invalid ones."""
    spark = messages.sparkSession
    messages = messages.distinct()
    if files.exists(spark, path):
        existing_ids = (
            spark.read.schema("update_id bigint").parquet(path).select("update_id")
        )
        messages = messages.join(existing_ids, "update_id", "left_anti")
    return write_with_quarantine(
        validate_updates(messages), path, is_ok(), ["year"], "append"
    )


@contextmanager
def outdated_seasons(
    table: SeasonTable, valid_updates: DataFrame
) -> Iterator[list[int]]:
    """Yield the seasons with updates not yet applied to `table`, and mark them applied on success.

    Ingested updates are append-only, so a season's update count serves as its version.
    """
    path = f"{table.location}/applied_updates.json"
    applied_counts = dict(files.read_json(table.spark, path) or [])
    ingested_counts = dict(collect_small(valid_updates.groupBy("year").count()))
    yield sorted(
        year
        for year in ingested_counts
        if ingested_counts[year] != applied_counts.get(year)
    )
    files.write_json(
        table.spark, path, sorted((applied_counts | ingested_counts).items())
    )


def apply_updates(stints: DataFrame, valid_updates: DataFrame) -> DataFrame:
    """Upsert the latest update for each stint, replacing all existing rows with the same key."""
    latest_updates = newest(
        valid_updates.select(*CORRECTED_STINTS.names), STINT, VERSION_ORDER
    )
    updated_keys = valid_updates.select(*STINT).distinct()
    unchanged_df = join_skewed(
        stints, updated_keys, STINT, "left_anti", find_hot_keys(stints, STINT)
    )
    return unchanged_df.unionByName(latest_updates.select(*stints.columns)).select(
        *stints.columns
    )


def merge_updates(table: SeasonTable, valid_updates: DataFrame) -> None:
    """Merge updates into a stored feed, rewriting only the season partitions with new updates.

    Pass every valid update ingested so far: an old message that is merged alone would overwrite
    a newer version.
    """
    with outdated_seasons(table, valid_updates) as seasons:
        table.rewrite(lambda stints: apply_updates(stints, valid_updates), seasons)


def ingest_stint_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate and store the messages, and return one row per message with status and values."""
    output_dir = output_dir or new_scratch_path(spark, "stint-updates")
    ingested = ingest_updates(
        STINT_UPDATES.load(spark, data_dir), f"{output_dir}/stint_updates"
    )
    return ingested.rows.select(*ENVELOPE, "status", "name", "team", *STINT_NUMBERS)


def upsert_stint_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the basic feed by season, upsert each stint's latest version, and return the table."""
    output_dir = output_dir or new_scratch_path(spark, "corrected-stints")
    table = SeasonTable(spark, f"{output_dir}/corrected_stints", CORRECTED_STINTS)
    stints = BASIC_STINTS.load(spark, data_dir).withColumn(
        "update_id", lit(None).cast("bigint")
    )
    _, updates = run_concurrently(
        spark,
        lambda: table.create_if_absent(lambda: stints),
        lambda: ingest_updates(
            STINT_UPDATES.load(spark, data_dir), f"{output_dir}/stint_updates"
        ),
    )
    merge_updates(table, updates.accepted)
    return table.read().drop("positions", "landed_at")
