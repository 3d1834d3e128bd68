"""Parquet input tables, each read with its declared schema."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructField, StructType

from capshare.functions.numeric import quoted
from capshare.sources import schemas
from capshare.sources.footers import require_columns_in_all_files

PANEL_SEASONS = range(2011, 2021)

ALLOWED_TYPE_WIDENINGS = {("int", "bigint"), ("int", "double"), ("float", "double")}


@dataclass(frozen=True)
class Table:
    """An input table, stored as a file or directory named `<name>.parquet` in a data directory."""

    name: str
    schema: StructType

    def location(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def read(
        self, spark: SparkSession, path: str, keep_extra: bool = False
    ) -> DataFrame:
        """Read the declared columns as their declared types, plus any others if `keep_extra`.

        Raises an error if any file is missing a declared column, which Spark would otherwise fill
        with nulls. Extra columns do not have to be present in every file.
        """
        df = spark.read.option("mergeSchema", keep_extra).parquet(path)
        require_columns_in_all_files(df, path, self.schema.names)
        read_schema = StructType([self._read_as(field) for field in df.schema])
        df = spark.read.schema(read_schema).parquet(path)
        cast_exprs = [
            f"cast({quoted(field.name)} AS {field.dataType.simpleString()})"
            for field in self.schema
        ]
        extra_columns = [
            quoted(name) for name in df.columns if name not in self.schema.names
        ]
        return df.selectExpr(*cast_exprs, *(extra_columns if keep_extra else ()))

    def _read_as(self, stored: StructField) -> StructField:
        """Return the declared field if Parquet can read it directly, else the stored one to cast."""
        declared = (
            self.schema[stored.name] if stored.name in self.schema.names else stored
        )
        types = stored.dataType.simpleString(), declared.dataType.simpleString()
        return (
            declared
            if types[0] == types[1] or types in ALLOWED_TYPE_WIDENINGS
            else stored
        )

    def load(
        self, spark: SparkSession, data_dir: str, keep_extra: bool = False
    ) -> DataFrame:
        """Read the table from its default location in `data_dir`."""
        return self.read(spark, self.location(data_dir), keep_extra)


ADVANCED_STINTS = Table("advanced_stints", schemas.ADVANCED_STINTS)
BASIC_STINTS = Table("basic_stints", schemas.BASIC_STINTS)
STINT_UPDATES = Table("stint_updates", schemas.STINT_UPDATES)
SALARY_PAGES = Table("salary_pages", schemas.SALARY_PAGES)
SALARY_ROWS = Table("salary_rows", schemas.SALARY_ROWS)
CAP_HISTORY = Table("cap_history", schemas.CAP_HISTORY)
ARCHIVED_PANEL = Table("archived_panel", schemas.ARCHIVED_PANEL)
NATIVE_NAMES = Table("native_names", schemas.NATIVE_NAMES)


def filter_seasons(df: DataFrame, seasons: Iterable[int]) -> DataFrame:
    """Filter to the given seasons. Enables partition pruning on tables partitioned by season."""
    return df.filter(col("year").isin(list(seasons)))
