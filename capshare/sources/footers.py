"""Validate that every file of a Parquet table has the required columns.

Spark fills a column missing from a file with nulls, or with the column's default if it has one.
The table is therefore read with a sentinel as each column's default and filtered for sentinels.
The filter is pushed down to Parquet, so footer statistics let valid files be skipped. Only columns
without usable statistics, such as arrays, are scanned.
"""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from capshare.functions.numeric import quoted
from capshare.operators.columns import require_columns, union_by_name

# An extreme value for each type. Parquet can check the first group against footer statistics.
PUSHDOWN_SENTINELS = {
    "int": "-2147483647",
    "bigint": "-9223372036854775807L",
    "double": "-1.7e308D",
    "string": "'\U0010ffff'",
}
SCAN_SENTINELS = {
    "timestamp_ntz": "TIMESTAMP_NTZ '9999-12-31 23:59:58'",
    "array<string>": "array('\U0010ffff')",
}


def _find_files_with_sentinels(
    df: DataFrame, path: str, columns: Sequence[str], sentinels: dict[str, str]
) -> DataFrame:
    dtypes = dict(df.dtypes)
    defaults = {
        name: sentinels[dtypes[name]] for name in columns if dtypes[name] in sentinels
    }
    fields = [
        StructField(name, df.schema[name].dataType, metadata={"EXISTS_DEFAULT": value})
        for name, value in defaults.items()
    ]
    predicate = " OR ".join(
        f"{quoted(name)} = {value}" for name, value in defaults.items()
    )
    with_defaults_df = df.sparkSession.read.schema(StructType(fields)).parquet(path)
    return with_defaults_df.filter(predicate or "false").select("_metadata.file_path")


def require_columns_in_all_files(
    df: DataFrame, path: str, columns: Sequence[str]
) -> None:
    """Raise an error naming the file if any file of `df`, read from `path`, lacks a column."""
    require_columns(df.columns, columns, path)
    paths = df.inputFiles()
    if len(paths) < 2:
        return
    columns = [name for name in columns if f"/{name}=" not in paths[0]]
    candidate_dfs = (
        _find_files_with_sentinels(df, path, columns, s)
        for s in (PUSHDOWN_SENTINELS, SCAN_SENTINELS)
    )
    # A sentinel may also occur as real data, so confirm against each candidate file's schema.
    for (candidate_path,) in union_by_name(candidate_dfs).distinct().toLocalIterator():
        file_df = df.sparkSession.read.parquet(unquote(candidate_path))
        require_columns(file_df.columns, columns, candidate_path)
