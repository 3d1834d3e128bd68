"""Test the physical plan properties that scalability depends on."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from capshare.operators.collapse import with_group_share
from capshare.operators.joins import find_hot_keys, join_skewed
from capshare.plans import identity, listings, profiling, salaries, stints, updates
from capshare.runtime import try_broadcast, materialize
from capshare.sources.tables import (
    BASIC_STINTS,
    PANEL_SEASONS,
    SALARY_PAGES,
    STINT_UPDATES,
    filter_seasons,
)
from tests.helpers import assert_rows, get_final_plan


@pytest.fixture
def lopsided(spark, settings):
    """Return skewed rows, a third of them identical, and scale Spark's size thresholds to match."""
    settings(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    key_expr = "if(id % 3 = 0, -1, id div 3000) AS key"
    return (
        spark.range(0, 1_200_000, 1, 12)
        .selectExpr(key_expr, "1 AS x")
        .sortWithinPartitions("key")
    )


def max_partition_fraction(df):
    sizes_df = df.groupBy(spark_partition_id()).agg(
        count("*").alias("n"), F.max(F.hash("*"))
    )
    return sizes_df.toPandas().n.pipe(lambda n: n.max() / n.sum())


def test_hot_key_is_split_when_joining_to_own_aggregate(lopsided):
    totals_df = lopsided.groupBy("key").count()
    assert max_partition_fraction(lopsided.join(totals_df, "key", "left")) > 1 / 3
    assert (
        max_partition_fraction(
            with_group_share(lopsided, ["key"], "x", "total", "share")
        )
        < 0.1
    )
    for how in ("inner", "left_semi"):
        assert (
            max_partition_fraction(join_skewed(lopsided, totals_df, ["key"], how)) < 0.1
        )


def test_salting_distributes_duplicate_rows_without_aqe(lopsided, settings):
    settings({"spark.sql.adaptive.enabled": "false"})
    assert len(find_hot_keys(lopsided, ["key"])) == 1
    assert (
        max_partition_fraction(
            with_group_share(lopsided, ["key"], "x", "total", "share")
        )
        < 0.15
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    key_expr = "CASE id % 4 WHEN 0 THEN -1 WHEN 1 THEN -2 WHEN 2 THEN id END AS key"
    left_df = spark.range(20_000).selectExpr(key_expr, "id")
    right_df = spark.range(-2, 2000).selectExpr(
        "int(floor(id / 2)) AS key", "id AS other"
    )
    hot_keys = find_hot_keys(left_df, ["key"])
    assert len(hot_keys) == 3
    assert_rows(
        join_skewed(left_df, right_df, ["key"], how, hot_keys),
        left_df.join(right_df, "key", how).collect(),
    )


def test_try_broadcast_coalesces_partitions_and_respects_row_limit(spark):
    cores = spark.sparkContext.defaultParallelism
    lookup_df = materialize(spark.range(0, 100, 1, 4 * cores))
    broadcast_df = try_broadcast(lookup_df, max_rows=100)
    assert broadcast_df.rdd.getNumPartitions() == cores and broadcast_df.count() == 100
    assert try_broadcast(lookup_df, max_rows=99) is None


def test_season_filter_prunes_partitions(spark, data_dir, tmp_path):
    feed_df = BASIC_STINTS.load(spark, data_dir)
    feed_df.write.parquet(BASIC_STINTS.location(tmp_path), partitionBy="year")
    filtered_df = filter_seasons(BASIC_STINTS.load(spark, tmp_path), [2015])
    assert "PartitionFilters: [isnotnull(year" in get_final_plan(filtered_df)
    assert_rows(filtered_df, feed_df.where("year = 2015").collect())


@pytest.mark.usefixtures("many_partitions")
def test_combine_feeds_shuffles_each_feed_once_with_pushdown_and_column_pruning(
    spark, data_dir
):
    plan = get_final_plan(
        stints.combine_feeds(*stints.load_feeds(spark, data_dir), PANEL_SEASONS)
    )
    assert plan.count("Exchange hashpartitioning") == 2
    assert "partial_sum" in plan and "In(year" in plan
    assert "positions" not in plan and "landed_at" not in plan


@pytest.mark.parametrize(
    "job",
    [
        profiling.facet_points,
        profiling.quantile_bins,
        profiling.box_outliers,
    ],
)
def test_row_level_jobs_do_not_shuffle(spark, data_dir, job):
    assert "ShuffleQueryStage" not in get_final_plan(job(spark, data_dir))


def test_pages_with_enough_partitions_are_not_shuffled(spark, data_dir, tmp_path):
    pages_df = SALARY_PAGES.load(spark, data_dir).repartition(
        spark.sparkContext.defaultParallelism
    )
    pages_df.write.parquet(SALARY_PAGES.location(tmp_path))
    for job in (
        listings.html_table_rows,
        listings.html_bind_header,
        listings.page_quality_audit,
    ):
        assert "ShuffleQueryStage" not in get_final_plan(job(spark, tmp_path))
    current_df = listings.extract_current_fetches(SALARY_PAGES.load(spark, tmp_path))
    assert "ShuffleQueryStage" not in get_final_plan(current_df)
    assert (
        current_df.count()
        == pages_df.select(*listings.PAGE).distinct().count()
        < pages_df.count()
    )


@pytest.mark.parametrize(
    "job",
    [
        stints.stint_minute_shares,
        identity.transliterated_name_key,
        salaries.row_position,
    ],
)
def test_jobs_avoid_python_udfs_windows_and_cross_joins(spark, data_dir, job):
    plan = get_final_plan(job(spark, data_dir))
    for node in ("Python", "Arrow", "Window", "NestedLoop", "Cartesian"):
        assert node not in plan


def test_filter_on_status_does_not_reparse(spark, data_dir):
    validated_df = updates.validate_updates(STINT_UPDATES.load(spark, data_dir))
    for messages_df in (validated_df, validated_df.where(updates.is_ok())):
        plan = get_final_plan(messages_df)
        # Expect two parses: the initial one, and a fallback for the few payloads that need it.
        assert plan.count("from_json(ArrayType") == 2
        assert plan.count("from_json(StructField") == plan.count("ArrowEvalPython") == 1
