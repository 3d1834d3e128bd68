"""Writers for job outputs: tables, quarantined rows and reports."""

import json
import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr, when

from capshare.runtime import new_scratch_path
from capshare.sources import files

log = logging.getLogger("capshare")


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table, overwriting any existing output, and read it back."""
    df.write.parquet(path, "overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_scratch(df: DataFrame, label: str) -> DataFrame:
    """Write an intermediate table to shared scratch space, so that it survives executor loss."""
    return write_parquet(df, new_scratch_path(df.sparkSession, label))


def write_with_metrics(
    df: DataFrame, path: str, *metrics: Column
) -> tuple[DataFrame, dict]:
    """Like `write_parquet`, but also return named aggregate metrics observed during the write."""
    observation = Observation()
    return write_parquet(df.observe(observation, *metrics), path), observation.get


def report(spark: SparkSession, output_dir: str, name: str, metrics: Mapping) -> None:
    """Log a job's metrics and write them to `<output_dir>/reports/<name>.json`."""
    log.info("%s: %s", name, json.dumps(metrics))
    files.write_json(spark, f"{output_dir}/reports/{name}.json", metrics)


@dataclass(frozen=True)
class ValidatedRows:
    """Validated rows as stored, in the folders `outcome=accepted` and `outcome=quarantined`."""

    rows: DataFrame
    newly_quarantined: int

    @property
    def accepted(self) -> DataFrame:
        return self.rows.filter("outcome = 'accepted'").drop("outcome")


def write_with_quarantine(
    df: DataFrame,
    path: str,
    is_valid: Column,
    partition_by: Sequence[str] = (),
    mode: str = "overwrite",
) -> ValidatedRows:
    """Write valid and invalid rows to separate partitions in one pass to avoid recomputation."""
    tagged_df = df.withColumn(
        "outcome", when(is_valid, "accepted").otherwise("quarantined")
    )
    if partition_by:
        tagged_df = tagged_df.hint("rebalance", *partition_by)
    observation = Observation()
    observed_df = tagged_df.observe(
        observation, expr("count_if(outcome = 'quarantined') AS quarantined")
    )
    observed_df.write.parquet(path, mode, ["outcome", *partition_by])
    n_quarantined = observation.get.get("quarantined", 0)
    log.info("%d rows were quarantined in %s", n_quarantined, path)
    return ValidatedRows(
        df.sparkSession.read.schema(tagged_df.schema).parquet(path), n_quarantined
    )
