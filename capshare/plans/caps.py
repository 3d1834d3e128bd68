"""Salary cap per season, derived from a manually maintained history."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    isnull,
    monotonically_increasing_id,
    try_divide,
    when,
)

from capshare.functions.parsing import parse_money, season_end_year
from capshare.operators.collapse import newest
from capshare.runtime import collect_small, create_inline_df, new_scratch_path
from capshare.sources.csv_files import read_csv
from capshare.sources.outputs import write_with_quarantine
from capshare.sources.schemas import CAP_FILE
from capshare.sources.tables import CAP_HISTORY

# Caps for the two latest seasons. These extend the history and override any existing entries.
RECENT_CAPS = {2019: 101_869_000, 2020: 109_140_000}


def read_cap_history(spark: SparkSession, path: str) -> DataFrame:
    """Read the cap history from a Parquet table or a single `.csv` file."""
    if not path.lower().endswith(".csv"):
        return CAP_HISTORY.read(spark, path)
    # A multiline CSV file is not splittable, so these IDs follow the file's line order.
    line_no = monotonically_increasing_id() + 1
    return read_csv(spark, path, CAP_FILE).select(line_no.alias("line_no"), "*")


def validate_cap_lines(history_df: DataFrame) -> DataFrame:
    """Parse each line's `year` and `cap`, and add a rejection `reason` to invalid lines."""
    raw_df = history_df.withColumnsRenamed({"year": "year_text", "cap": "cap_text"})
    parsed_df = raw_df.withColumns(
        {"year": season_end_year("year_text"), "cap": parse_money("cap_text")}
    )
    reason = when(isnull("year"), "unreadable_season").when(
        isnull("cap"), "unreadable_cap"
    )
    return parsed_df.withColumn("reason", reason)


def resolve_season_caps(
    validated_df: DataFrame, overrides: Mapping[int, int] = RECENT_CAPS
) -> DataFrame:
    """Deduplicate to one `cap` per `year`, preferring `overrides`, then the last valid line."""
    valid_df = validated_df.filter("reason IS NULL").selectExpr(
        "year", "cap", "false AS appended", "line_no"
    )
    override_rows = [(year, cap, True, 0) for year, cap in overrides.items()]
    combined_df = valid_df.unionByName(
        create_inline_df(valid_df.sparkSession, override_rows, valid_df.schema)
    )
    caps = newest(combined_df, ["year"], ["appended", "line_no"]).select("year", "cap")
    # Four-digit years keep the result small, so collect it once to avoid recomputing on each use.
    return create_inline_df(caps.sparkSession, collect_small(caps), caps.schema)


def read_caps(spark: SparkSession, path: str) -> DataFrame:
    return resolve_season_caps(validate_cap_lines(read_cap_history(spark, path)))


def load_caps(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_caps(spark, CAP_HISTORY.location(data_dir))


def write_cap_lines(history_df: DataFrame, output_dir: str) -> DataFrame:
    """Write the valid lines, quarantine the invalid ones, and return the cap for each season."""
    result = write_with_quarantine(
        validate_cap_lines(history_df), f"{output_dir}/cap_lines", isnull("reason")
    )
    return resolve_season_caps(result.accepted)


def with_cap(df: DataFrame, caps: DataFrame) -> DataFrame:
    """Add the `cap` for each row's year, or null if there is none. Preserves the row count."""
    # Safe to broadcast: there is at most one cap per four-digit year.
    return df.join(broadcast(caps), "year", "left").select(*df.columns, "cap")


def with_cap_share(df: DataFrame, caps: DataFrame) -> DataFrame:
    """Add `cap` and `salary_prop`, the row's `salary` as a fraction of the cap."""
    return with_cap(df, caps).withColumn("salary_prop", try_divide("salary", "cap"))


def cap_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    history_path: str | None = None,
) -> DataFrame:
    """Return one cap per season, quarantining lines with an unparseable season or amount.

    `history_path` overrides the history table in `data_dir`, for example with a `.csv` file.
    """
    history_df = read_cap_history(spark, history_path or CAP_HISTORY.location(data_dir))
    return write_cap_lines(
        history_df, output_dir or new_scratch_path(spark, "cap-table")
    )
