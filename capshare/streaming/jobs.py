"""Shared streaming infrastructure: file sources, query startup, replay and deduplication."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import ClassVar, Self

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    current_timestamp,
    lit,
    monotonically_increasing_id,
    pmod,
)
from pyspark.sql.streaming import StreamingQuery

from capshare.runtime import (
    is_local,
    create_inline_df,
    run_concurrently,
    new_scratch_path,
    session_settings,
    get_shuffle_partitions,
)
from capshare.sources import files
from capshare.sources.tables import Table

BATCH_BYTES_PER_TASK = 128 * 2**20
REPLAY_BATCHES = 3

# Without a watermark, state grows with the number of keys, so store it in RocksDB, not on the heap.
_STATE_STORE = "spark.sql.streaming.stateStore"
STATE_STORE_CONF = {
    f"{_STATE_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}


def _get_state_store_overrides(spark: SparkSession) -> dict[str, str]:
    """Return the overrides to apply at query startup, when Spark copies the session config."""
    overrides = {
        k: v for k, v in STATE_STORE_CONF.items() if spark.conf.get(k, None) is None
    }
    if is_local(spark):
        # Each state partition commits files every batch, so cap partitions at the local core count.
        num_partitions = min(
            get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
        )
        overrides["spark.sql.shuffle.partitions"] = str(num_partitions)
    return overrides


@dataclass(frozen=True)
class StreamJob(ABC):
    """Base job that streams `landing_dir/<table name>` to tables and a checkpoint in `output_dir`."""

    spark: SparkSession
    landing_dir: str
    output_dir: str

    sources: ClassVar[tuple[Table, ...]]

    @classmethod
    def in_folder(cls, spark: SparkSession, base_dir: str | None, **kwargs) -> Self:
        """Create a job with both directories under `base_dir` (default: shared scratch space)."""
        base_dir = base_dir or new_scratch_path(spark, cls.__name__)
        return cls(spark, f"{base_dir}/landing", f"{base_dir}/output", **kwargs)

    @abstractmethod
    def changes(self, *source_dfs: DataFrame) -> DataFrame:
        """Build the streaming query from one input DataFrame per table in `sources`."""

    @abstractmethod
    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Must be idempotent, as the batch is retried after a failure."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output as of the last completed micro-batch."""

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query, triggering every `interval`, or with `availableNow` if unset."""
        writer = (
            self.changes(*map(self._arrivals, self.sources))
            .writeStream.outputMode("update")
            .foreachBatch(self.write)
            .option("checkpointLocation", f"{self.output_dir}/checkpoint")
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
        )
        with session_settings(self.spark, _get_state_store_overrides(self.spark)):
            return writer.start()

    def catch_up(self) -> None:
        """Process all files that have arrived since the last run, then stop."""
        self.start().awaitTermination()

    def replay(self, data_dir: str, num_batches: int = REPLAY_BATCHES) -> DataFrame:
        """Replay the source tables in `data_dir` through the stream and return the result.

        Rows are delivered unchanged in `num_batches` batches. The query stops after each batch
        and resumes from its checkpoint for the next, like a scheduled job. Calling this again
        after an interruption continues with the batches not yet delivered.
        """
        staging_tasks = [
            partial(self._pack, table, data_dir, num_batches) for table in self.sources
        ]
        run_concurrently(self.spark, *staging_tasks)
        for batch_index in range(num_batches):
            for table in self.sources:
                self._deliver(table, batch_index)
            self.catch_up()
        return self.result()

    def _pack(self, table: Table, data_dir: str, num_batches: int) -> None:
        manifest_path = f"{self.output_dir}/replay/{table.name}.json"
        manifest = [str(data_dir), num_batches]
        if existing_manifest := files.read_json(self.spark, manifest_path):
            if existing_manifest != manifest:
                raise FileExistsError(
                    f"{self.output_dir} already holds the replay {existing_manifest}"
                )
            return
        batch_index = pmod(monotonically_increasing_id(), lit(num_batches))
        df = table.load(self.spark, data_dir).withColumn("delivery", batch_index)
        df.write.parquet(
            f"{self.output_dir}/replay/{table.name}", "overwrite", "delivery"
        )
        files.write_json(self.spark, manifest_path, manifest)

    def _deliver(self, table: Table, batch_index: int) -> None:
        staging_path = f"{self.output_dir}/replay/{table.name}/delivery={batch_index}"
        landing_path = f"{self._inbox(table)}/replayed-{batch_index}"
        if files.exists(self.spark, landing_path):
            return
        if not files.exists(self.spark, staging_path):
            create_inline_df(self.spark, [], table.schema).write.parquet(staging_path)
        files.move(self.spark, staging_path, landing_path)

    def _inbox(self, table: Table) -> str:
        source_dir = f"{self.landing_dir}/{table.name}"
        files.make_dirs(self.spark, source_dir)
        return source_dir

    def _arrivals(self, table: Table) -> DataFrame:
        batch_bytes = BATCH_BYTES_PER_TASK * get_shuffle_partitions(self.spark)
        return (
            self.spark.readStream.schema(table.schema)
            .options(recursiveFileLookup=True, maxBytesPerTrigger=batch_bytes)
            .parquet(self._inbox(table))
        )


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in its first micro-batch, however late its duplicates arrive.

    `dropDuplicates` would shuffle every duplicate of a row to one task. An aggregation combines
    them before the shuffle instead. A row is new if all its occurrences share one batch timestamp.
    """
    grouped = stream.withColumn("_seen_at", current_timestamp()).groupBy(
        *stream.columns
    )
    return (
        grouped.agg((F.min("_seen_at") == F.max("_seen_at")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


def deduplicate_stream_by_id(stream: DataFrame, id_column: str) -> DataFrame:
    """Like `deduplicate_stream`, but keyed on `id_column`. Only the ids are kept in state.

    Each task deduplicates its Arrow batches before the shuffle, so a hot id cannot cause skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[id_column].unique(), batch[id_column]))

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        [id_column]
    )
