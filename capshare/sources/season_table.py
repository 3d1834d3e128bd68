"""A Parquet table whose season partitions can be overwritten independently."""

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from capshare.runtime import create_inline_df
from capshare.sources import files
from capshare.sources.tables import filter_seasons


@dataclass(frozen=True)
class SeasonTable:
    """Partitioned Parquet under `<location>/seasons/year=<season>`. Assumes a single writer."""

    spark: SparkSession
    location: str
    schema: StructType

    @property
    def path(self) -> str:
        return f"{self.location}/seasons"

    @property
    def _staged(self) -> str:
        return f"{self.location}/staged"

    @property
    def _pending(self) -> str:
        return f"{self.location}/pending.json"

    def read(self) -> DataFrame:
        """Read the table, using staged data for the seasons of a partially published `rewrite`."""
        df = self._scan(self.path)
        pending_seasons = files.read_json(self.spark, self._pending)
        if not pending_seasons:
            return df
        return df.filter(~df["year"].isin(pending_seasons)).unionByName(
            self._scan(self._staged)
        )

    def create_if_absent(self, load_initial_df: Callable[[], DataFrame]) -> None:
        """Run the initial load, unless a previous call already completed it."""
        marker_path = f"{self.location}/created.json"
        if not files.read_json(self.spark, marker_path):
            self._by_season(load_initial_df()).write.parquet(
                self.path, "overwrite", "year"
            )
            files.write_json(self.spark, marker_path, True)

    def replace(self, rows: DataFrame, seasons: Collection[int]) -> None:
        """Overwrite the partitions for `seasons` with `rows`, leaving other partitions untouched.

        `rows` must not be read from this table; use `rewrite` for that.
        """
        files_by_season = {year: self._file_names(year) for year in seasons}
        writer = self._by_season(filter_seasons(rows, seasons)).write
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.path, "overwrite", "year"
        )
        # Dynamic partition overwrite skips partitions that get no rows, so clear their stale files.
        for year, old_files in files_by_season.items():
            if old_files and old_files == self._file_names(year):
                empty_df = create_inline_df(self.spark, [], self.schema).drop("year")
                empty_df.write.parquet(f"{self.path}/year={year}", "overwrite")

    def rewrite(
        self, transform: Callable[[DataFrame], DataFrame], seasons: Collection[int]
    ) -> None:
        """Overwrite `seasons` with the result of applying `transform` to their current rows.

        The new rows are fully staged before any existing file is modified. If publishing is
        interrupted, the next `rewrite` completes it first, so no data is lost.
        """
        self._publish()
        if seasons:
            transformed_df = transform(filter_seasons(self._scan(self.path), seasons))
            transformed_df.select(*self.schema.names).write.parquet(
                self._staged, "overwrite"
            )
            files.write_json(self.spark, self._pending, sorted(seasons))
            self._publish()

    def _by_season(self, rows: DataFrame) -> DataFrame:
        """Rebalance by season so that each task does not write a small file to every partition."""
        return rows.select(*self.schema.names).hint("rebalance", "year")

    def _publish(self) -> None:
        pending_seasons = files.read_json(self.spark, self._pending)
        if pending_seasons:
            self.replace(self._scan(self._staged), pending_seasons)
            files.write_json(self.spark, self._pending, [])

    def _scan(self, path: str) -> DataFrame:
        return (
            self.spark.read.schema(self.schema).parquet(path).select(*self.schema.names)
        )

    def _file_names(self, year: int) -> set[str]:
        partition_path = f"{self.path}/year={year}"
        return (
            set(self._scan(partition_path).inputFiles())
            if files.exists(self.spark, partition_path)
            else set()
        )
