"""Spark runtime helpers for all jobs: shared scratch space, checkpoints and size checks."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, count, lit, octet_length
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from capshare.sources import files

SMALL_ROWS = 200_000
SMALL_BYTES = 32 << 20
TASK_BYTES = 128 << 20


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="capshare-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory, for jobs with no output directory."""
    return f"{get_checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage, so that later steps survive executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def session_settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the session configuration for work that starts inside the block."""
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition an input of a few small files across all cores before expensive per-row work.

    Streaming DataFrames and inputs that already have enough parallelism are not shuffled.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    paths = [] if df.isStreaming else df.inputFiles()
    if 0 < 4 * len(paths) <= cores and all(
        files.size(spark, path) < TASK_BYTES for path in paths
    ):
        return df.repartition(cores)
    return df


def create_inline_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame via Arrow, so that it has a known size and needs no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_small(df: DataFrame, max_rows: int = SMALL_ROWS) -> list[Row]:
    """Collect a bounded result to the driver. Raise rather than truncate if over `max_rows`."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(
            f"a summary with columns {df.columns} has over {max_rows} rows"
        )
    return rows


def is_small(df: DataFrame, max_rows: int = SMALL_ROWS) -> bool:
    """Return whether a DataFrame of numbers and strings fits the broadcast row and byte limits."""
    byte_lengths = [
        coalesce(octet_length(df[index]), lit(0))
        for index, (_, dtype) in enumerate(df.dtypes)
        if dtype in ("string", "binary")
    ]
    n_rows, n_bytes = df.agg(
        count("*"), F.sum(sum(byte_lengths, lit(0).cast("long")))
    ).first()
    return n_rows <= max_rows and (n_bytes or 0) <= SMALL_BYTES


def try_broadcast(
    materialized_df: DataFrame, max_rows: int = SMALL_ROWS
) -> DataFrame | None:
    """Return a materialized DataFrame with a broadcast hint, or None if it is too large.

    The input keeps the partition count of the shuffle that produced it, however few rows it has,
    so it is coalesced to one partition per core before being measured and broadcast.
    """
    coalesced_df = materialized_df.coalesce(
        materialized_df.sparkSession.sparkContext.defaultParallelism
    )
    return broadcast(coalesced_df) if is_small(coalesced_df, max_rows) else None


def broadcast_if_small(df: DataFrame, max_rows: int = SMALL_ROWS) -> DataFrame:
    """Materialize a narrow DataFrame, and add a broadcast hint if it is small enough."""
    materialized_df = materialize(df)
    broadcast_df = try_broadcast(materialized_df, max_rows)
    return materialized_df if broadcast_df is None else broadcast_df


def run_concurrently(spark: SparkSession, *steps: Callable) -> list:
    """Run independent steps in parallel threads to use idle task slots; return their results."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
