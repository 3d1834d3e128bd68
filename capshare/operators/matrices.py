"""Reduce numeric columns to a small array using per-partition NumPy and tree aggregation."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from capshare.functions.numeric import quoted

FAN_IN = 64
_PARTIALS_SCHEMA = "key bigint, summary binary"


def to_matrix(batch: pa.RecordBatch | pa.Table, columns: Sequence[str]) -> np.ndarray:
    """Convert double columns to a matrix with one row per record. Nulls become NaN."""
    return np.array([batch[name].to_numpy(zero_copy_only=False) for name in columns]).T


def reduce_matrices(
    df: DataFrame,
    columns: Sequence[str],
    summarize: Callable[[np.ndarray], np.ndarray],
    merge: Callable[[np.ndarray, np.ndarray], np.ndarray] = np.add,
    by: str | None = None,
    fan_in: int = FAN_IN,
) -> dict[int, np.ndarray]:
    """Summarise every batch of rows and merge the summaries, per value of `by`.

    `by` is a low-cardinality integer column, such as the season; if omitted, the only key is 0.
    `summarize` must accept an empty matrix. Each task emits one summary per key, and these are
    merged `fan_in` at a time, so that no process receives the output of every task. Getting the
    partition count triggers any shuffle in `df`, so materialise such input first.
    """
    columns = list(columns)
    summary_shape = summarize(np.empty((0, len(columns)))).shape

    def merge_by_key(
        summaries: Iterator[tuple[int, np.ndarray]],
    ) -> dict[int, np.ndarray]:
        totals = {}
        for key, summary in summaries:
            totals[key] = merge(totals[key], summary) if key in totals else summary
        return totals

    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, np.ndarray]]:
        for batch in batches:
            keys = batch["_key"].to_numpy()
            matrix = to_matrix(batch, columns)
            for key in np.unique(keys):
                yield int(key), summarize(matrix[keys == key] if by else matrix)

    def deserialize_partials(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, np.ndarray]]:
        for batch in batches:
            for row in batch.to_pylist():
                yield row["key"], np.frombuffer(row["summary"]).reshape(summary_shape)

    def make_reducer(get_summaries: Callable) -> Callable:
        def reduce_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for key, summary in merge_by_key(get_summaries(batches)).items():
                yield pa.record_batch(
                    {"key": [key], "summary": [summary.astype(float).tobytes()]}
                )

        return reduce_partition

    numeric_df = df.selectExpr(
        f"bigint({quoted(by) if by else 0}) AS _key",
        *[f"double({name}) AS {name}" for name in map(quoted, columns)],
    ).filter("_key IS NOT NULL")
    partials_df = numeric_df.mapInArrow(
        make_reducer(summarize_batches), _PARTIALS_SCHEMA
    )
    num_partitions = numeric_df.rdd.getNumPartitions()
    while num_partitions > fan_in:
        num_partitions = -(-num_partitions // fan_in)
        partials_df = partials_df.repartition(num_partitions, spark_partition_id())
        partials_df = partials_df.mapInArrow(
            make_reducer(deserialize_partials), _PARTIALS_SCHEMA
        )
    return merge_by_key(deserialize_partials(partials_df.toArrow().to_batches()))
