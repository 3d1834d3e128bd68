"""Salary listing checks: changes between the two editions, and amounts fixed by league rules."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, every, isnotnull, isnull, when

from capshare.functions.names import with_name_key
from capshare.operators.collapse import aggregate_by_key, value_counts
from capshare.operators.joins import join_lookup
from capshare.operators.ordering import grouped_medians
from capshare.plans.caps import load_caps, with_cap
from capshare.plans.listings import (
    LISTING,
    PAGE,
    validate_page_rows,
    extract_current_fetches,
    filter_listed_pages,
    build_manifest,
)
from capshare.plans.salaries import load_salaries, filter_valid_salaries
from capshare.runtime import materialize
from capshare.sources.tables import PANEL_SEASONS, SALARY_PAGES, filter_seasons


def listing_edition_changes(
    spark: SparkSession, data_dir: str, seasons: Collection[int] = PANEL_SEASONS
) -> DataFrame:
    """Diff the stored pages against the preseason rows for added, removed and changed salaries.

    A player is marked `removed` only if every expected page of the listing was parsed. Otherwise
    the player may be on a missing page, so the change is `unknown`.
    """
    player_keys = [*LISTING, "name_key"]

    def sum_salaries(df: DataFrame, edition: str) -> DataFrame:
        aggs = [F.sum("salary").alias(f"{edition}_salary"), count("*").alias(edition)]
        return aggregate_by_key(with_name_key(df), player_keys, aggs)

    preseason_df = filter_seasons(
        load_salaries(spark, data_dir, "name", "salary"), seasons
    )
    fetches_df = materialize(
        extract_current_fetches(
            filter_seasons(SALARY_PAGES.load(spark, data_dir), seasons)
        )
    )
    final_df = materialize(
        filter_valid_salaries(validate_page_rows(filter_listed_pages(fetches_df), PAGE))
    )
    pages_df = build_manifest(fetches_df).join(
        final_df.groupBy(*PAGE).count(), list(PAGE), "left"
    )
    completeness_df = pages_df.groupBy(*LISTING).agg(
        every(isnotnull("count")).alias("is_complete")
    )
    change_type = (
        when(isnull("preseason"), "added")
        .when(isnull("final"), when(col("is_complete"), "removed").otherwise("unknown"))
        .when(~col("preseason_salary").eqNullSafe(col("final_salary")), "changed")
    )
    players_df = sum_salaries(preseason_df, "preseason").join(
        sum_salaries(final_df, "final"), player_keys, "full"
    )
    return (
        join_lookup(materialize(players_df), completeness_df, LISTING, "left")
        .select(
            *player_keys,
            change_type.alias("change"),
            "preseason_salary",
            "final_salary",
        )
        .filter("change IS NOT NULL")
    )


def salary_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per salary amount, most frequent first. Minimum salaries tend to rank highest."""
    return value_counts(load_salaries(spark, data_dir, "salary"), "salary")


def league_median_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median salary per league and season, and its share of the cap."""
    medians_df = grouped_medians(
        load_salaries(spark, data_dir, "salary"), LISTING, "salary"
    )
    return with_cap(medians_df, load_caps(spark, data_dir)).selectExpr(
        *LISTING,
        "n",
        "median AS median_salary",
        "try_divide(median, cap) AS median_share",
    )
