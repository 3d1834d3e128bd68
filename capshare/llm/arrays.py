"""Arrow and NumPy helpers for the steps that run in Python workers."""

import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from capshare.runtime import session_settings, get_shuffle_partitions

SLICE_BYTES = 1 << 20
COUNTER_BLOCKS = 32
TASKS_PER_LANE = 256


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that limits Arrow batches sent to Python to a few megabytes.

    The default of 10,000 rows uses tens of megabytes of off-heap memory in both the JVM and Python.
    """
    conf = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2 * SLICE_BYTES)}
    return session_settings(spark, conf)


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of about 1 MB of `text`, to bound memory usage.

    Processing a slice takes tens of times its size, so unused Arrow memory is released after each.
    """
    for batch in batches:
        offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())
        slice_ids = offsets[:-1] * round(offsets[-1] / SLICE_BYTES) // (offsets[-1] + 1)
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)
            pa.default_memory_pool().release_unused()


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Return the start offsets of consecutive segments of these lengths, plus the final end."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(rows: Sequence[np.ndarray]) -> pa.ListArray:
    """Build an Arrow list array from one or more NumPy arrays of the same dtype, one per row."""
    offsets = lengths_to_offsets([len(row) for row in rows]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(rows))


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate values. Several times faster than `np.unique` on short int arrays."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def _sum_count_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = 0
    for batch in batches:
        block = batch["block"][:1]
        for compressed in batch["counts"]:
            total = total + np.frombuffer(zlib.decompress(compressed.as_py()), np.int64)
    yield pa.record_batch({"block": block, "counts": [zlib.compress(total, 1)]})


def count_slots(
    texts_df: DataFrame, get_slots: Callable[[pa.RecordBatch], np.ndarray], n_slots: int
) -> np.ndarray:
    """Count how often `get_slots` returns each of `n_slots` indices, over all slices of the input.

    Each task emits one compressed set of counters, which are then summed by block. On a large
    cluster they are first pre-aggregated within groups of tasks (the `lane` column). Neither the
    shuffle size per task nor the result size grows with the data.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_slots, np.int64)
        for batch_slice in slice_text_batches(batches):
            np.add.at(counts, get_slots(batch_slice), 1)
        for block, block_counts in enumerate(np.array_split(counts, COUNTER_BLOCKS)):
            if block_counts.any():
                yield pa.record_batch(
                    {"block": [block], "counts": [zlib.compress(block_counts, 1)]}
                )

    schema = "block long, counts binary"
    partial_counts_df = texts_df.mapInArrow(count_partition, schema)
    if (
        n_task_groups := get_shuffle_partitions(texts_df.sparkSession) // TASKS_PER_LANE
    ) > 1:
        salted_df = partial_counts_df.withColumn(
            "lane", spark_partition_id() % n_task_groups
        )
        partial_counts_df = salted_df.groupBy("block", "lane").applyInArrow(
            _sum_count_blocks, schema
        )
    totals_df = partial_counts_df.groupBy("block").applyInArrow(
        _sum_count_blocks, schema
    )
    totals = np.zeros(n_slots, np.int64)
    block_views = np.array_split(totals, COUNTER_BLOCKS)
    for block, compressed in totals_df.collect():
        block_views[block][:] = np.frombuffer(zlib.decompress(compressed), np.int64)
    return totals
