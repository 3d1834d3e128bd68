"""Parquet sinks with exactly-once semantics for use in `foreachBatch`."""

from collections.abc import Callable, Sequence, Set
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit

from capshare.operators.collapse import newest
from capshare.runtime import collect_small, create_inline_df
from capshare.sources import files
from capshare.sources.outputs import write_parquet

COMPACTION_INTERVAL = 16


def append_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Append a batch to the table at `path`. A retried batch overwrites only its own partition."""
    df.write.parquet(f"{path}/batch={batch_id}", "overwrite")


@dataclass(frozen=True)
class WeeklyLog:
    """An append-only log of streamed rows, clustered by `week` so that reads can skip files.

    Each segment has an index of the weeks in each of its files. Compaction is tiered: every
    `fan_in` batches are merged into one segment, every `fan_in` such segments into a larger one,
    and so on. This keeps the active segments few and derivable from the batch id alone.
    """

    spark: SparkSession
    path: str
    schema: str
    fan_in: int = COMPACTION_INTERVAL

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write the segment that ends with this batch. A retried batch overwrites it."""
        *retained, segment = self._segments(batch_id + 1)
        to_compact = [path for path in self._segments(batch_id) if path not in retained]
        df = df.unionByName(self._scan(to_compact, None))
        df = df.repartitionByRange("week", F.hash(*df.columns)).sortWithinPartitions(
            "week"
        )
        index = (
            write_parquet(df, segment)
            .groupBy("_metadata.file_name")
            .agg(collect_set("week"))
        )
        files.write_json(
            self.spark, f"{segment}/_weeks.json", dict(collect_small(index))
        )

    def read(
        self, before: int | None = None, weeks: Set[int] | None = None
    ) -> DataFrame:
        """Read batches with an id below `before` (default: all), filtered to `weeks` if given."""
        if before is None:
            before = len(files.glob_basenames(self.spark, f"{self.path}/*/_weeks.json"))
        return self._scan(self._segments(before), weeks)

    def _segments(self, end: int) -> list[str]:
        segments, segment_size = [], 1
        while end:
            if end % (segment_size * self.fan_in):
                segments.append(f"{self.path}/batches-{end - segment_size}-{end - 1}")
                end -= segment_size
            else:
                segment_size *= self.fan_in
        return segments[::-1]

    def _scan(self, segments: Sequence[str], weeks: Set[int] | None) -> DataFrame:
        paths = [
            f"{segment}/{name}"
            for segment in segments
            for name, file_weeks in files.read_json(
                self.spark, f"{segment}/_weeks.json"
            ).items()
            if weeks is None or not weeks.isdisjoint(file_weeks)
        ]
        if not paths:
            return create_inline_df(self.spark, [], self.schema)
        df = self.spark.read.schema(self.schema).parquet(*paths)
        return df if weeks is None else df.filter(col("week").isin(*weeks))


@dataclass(frozen=True)
class UpsertTable:
    """A keyed merge-on-read table that upserts each batch without rewriting unchanged rows.

    `merge` reduces any mix of stored and changed rows to one row per key, with the same columns.
    Each batch writes only a delta, and reads merge the deltas with the latest snapshot. Every
    `compact_every`-th batch writes a new snapshot. Directories are reused after two compaction
    cycles to bound storage, and a directory is valid only once it has its batch's commit marker.
    """

    spark: SparkSession
    path: str
    merge: Callable[[DataFrame], DataFrame]
    compact_every: int = COMPACTION_INTERVAL

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        last_batch_id = self._last_batch()
        if batch_id not in (last_batch_id, last_batch_id + 1):
            raise ValueError(
                f"{self.path} is at batch {last_batch_id} and cannot take batch {batch_id}"
            )
        if batch_id and batch_id % self.compact_every == 0:
            batch_df = self.merge(self._stored(batch_id - 1).unionByName(batch_df))
        batch_df.write.parquet(self._folder(batch_id), "overwrite")
        files.write_json(
            self.spark, f"{self._folder(batch_id)}/_batch-{batch_id}", batch_id
        )

    def read(self) -> DataFrame:
        last_batch_id = self._last_batch()
        if last_batch_id < 0:
            raise FileNotFoundError(f"no batch has reached {self.path} yet")
        return self.merge(self._stored(last_batch_id))

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/slot-{batch_id % (2 * self.compact_every)}"

    def _last_batch(self) -> int:
        markers = files.glob_basenames(self.spark, f"{self.path}/slot-*/_batch-*")
        return max((int(name.removeprefix("_batch-")) for name in markers), default=-1)

    def _stored(self, last_batch_id: int) -> DataFrame:
        batch_ids = range(
            last_batch_id - last_batch_id % self.compact_every, last_batch_id + 1
        )
        return self.spark.read.parquet(*map(self._folder, batch_ids))


@dataclass(frozen=True)
class AggregateTable:
    """A sink for an update-mode streaming aggregation that keeps the latest revision per key."""

    spark: SparkSession
    path: str
    keys: Sequence[str]

    @property
    def _table(self) -> UpsertTable:
        keep_latest = partial(newest, keys=self.keys, order=["revision"])
        return UpsertTable(self.spark, self.path, keep_latest)

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.upsert(
            batch_df.withColumn("revision", lit(batch_id).cast("bigint")), batch_id
        )

    def read(self) -> DataFrame:
        return self._table.read().drop("revision")
