"""Read and write feeds partitioned by season."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from capshare.operators.columns import nullify_non_finite
from capshare.runtime import create_inline_df
from capshare.sources import files

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# Gzip is not splittable (one task per file), so keep the files small.
RECORDS_PER_FILE = 100_000


def _find_season_partitions(
    spark: SparkSession, path: str, seasons: Iterable[int]
) -> dict[int, str]:
    existing_partitions = set(files.glob_basenames(spark, f"{path}/year=*"))
    return {
        year: f"{path}/year={year}"
        for year in seasons
        if f"year={year}" in existing_partitions
    }


def get_columns_by_season(
    spark: SparkSession, path: str, seasons: Iterable[int]
) -> dict[int, list]:
    """Return the merged schema's columns for each requested season present in a Parquet feed."""
    reader = spark.read.option("mergeSchema", True)
    partition_paths = _find_season_partitions(spark, path, seasons)
    return {
        year: reader.parquet(partition_path).columns
        for year, partition_path in partition_paths.items()
    }


def write_season_records(df: DataFrame, path: str) -> None:
    """Write `df` as JSON Lines under `path/year=<season>`. NaN and infinities become null.

    Field names make up most of each record, so the files are gzipped. Each task writes directly to
    the season partitions, without a shuffle.
    """
    writer = nullify_non_finite(df).write.partitionBy("year")
    writer = writer.options(
        timestampNTZFormat=TIMESTAMP_FORMAT, maxRecordsPerFile=RECORDS_PER_FILE
    )
    writer.json(path, "overwrite", compression="gzip")


def read_season_records(
    spark: SparkSession, path: str, schema: StructType, seasons: Iterable[int]
) -> DataFrame:
    """Read the records of the given seasons without listing the files of other partitions."""
    partition_paths = list(_find_season_partitions(spark, path, seasons).values())
    if not partition_paths:
        return create_inline_df(spark, [], schema)
    df = spark.read.option("basePath", path).json(
        partition_paths, schema, mode="FAILFAST"
    )
    return df.select(*schema.names)
