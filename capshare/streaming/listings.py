"""Streaming jobs for fetched listing pages and raw listing rows."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, try_divide

from capshare.functions.numeric import total
from capshare.operators.collapse import sum_aggregates
from capshare.plans.caps import load_caps, with_cap
from capshare.plans.listings import (
    PAGE,
    validate_page_rows,
    current_copies,
    extract_fetches,
    filter_listed_pages,
)
from capshare.plans.salaries import (
    LISTING_ROW,
    validate_listing_rows,
    filter_valid_salaries,
)
from capshare.sources.tables import (
    PANEL_SEASONS,
    SALARY_PAGES,
    SALARY_ROWS,
    filter_seasons,
)
from capshare.streaming.jobs import StreamJob, deduplicate_stream
from capshare.streaming.sinks import UpsertTable, append_batch

LEAGUE_SEASON = ("league_id", "year")


class SalaryTableStream(StreamJob):
    """Maintains `salary_table`. Each page is parsed once, and a newer fetch replaces its rows.

    Pages beyond the reported page count are also stored, as a later page 1 may raise the count.
    """

    sources = (SALARY_PAGES,)

    @property
    def table(self) -> UpsertTable:
        return UpsertTable(
            self.spark, f"{self.output_dir}/current_pages", current_copies
        )

    def changes(self, pages: DataFrame) -> DataFrame:
        return extract_fetches(
            filter_seasons(pages, PANEL_SEASONS).filter("html IS NOT NULL")
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        fetches = batch_df.persist()
        try:
            self.table.upsert(fetches, batch_id)
            invalid_df = validate_page_rows(fetches, ["fetch_id", *PAGE]).filter(
                "reason IS NOT NULL"
            )
            append_batch(invalid_df, f"{self.output_dir}/quarantine", batch_id)
        finally:
            fetches.unpersist()

    def result(self) -> DataFrame:
        return filter_valid_salaries(
            validate_page_rows(filter_listed_pages(self.table.read()), PAGE)
        )


def _merge_payroll_totals(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*LEAGUE_SEASON).agg(
        *sum_aggregates(["n_rows", "n_salaries", "payroll"]),
        F.max("max_salary").alias("max_salary"),
    )


@dataclass(frozen=True)
class LeaguePayrollStream(StreamJob):
    """Deduplicates listing rows and aggregates payroll totals by league and season."""

    caps: DataFrame

    sources = (SALARY_ROWS,)

    @property
    def table(self) -> UpsertTable:
        return UpsertTable(
            self.spark, f"{self.output_dir}/league_payroll", _merge_payroll_totals
        )

    def changes(self, raw_df: DataFrame) -> DataFrame:
        valid_df = filter_valid_salaries(validate_listing_rows(raw_df))
        return deduplicate_stream(valid_df.select(*LISTING_ROW, "salary"))

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_totals = batch_df.groupBy(*LEAGUE_SEASON).agg(
            count("*").alias("n_rows"),
            count("salary").alias("n_salaries"),
            total("salary").alias("payroll"),
            F.max("salary").alias("max_salary"),
        )
        self.table.upsert(batch_totals, batch_id)

    def result(self) -> DataFrame:
        mean_share = try_divide(try_divide("payroll", "n_salaries"), "cap")
        return (
            with_cap(self.table.read(), self.caps)
            .withColumn("mean_share", mean_share)
            .drop("cap")
        )


def _merge_daily_counts(parts: DataFrame) -> DataFrame:
    return parts.groupBy("day").agg(
        *sum_aggregates(name for name in parts.columns if name != "day")
    )


class CrawlHealthStream(StreamJob):
    """Counts daily fetches, failed fetches, and pages missing table rows or pagination."""

    sources = (SALARY_PAGES,)

    @property
    def table(self) -> UpsertTable:
        return UpsertTable(
            self.spark, f"{self.output_dir}/crawl_health", _merge_daily_counts
        )

    def changes(self, pages: DataFrame) -> DataFrame:
        return extract_fetches(pages).selectExpr(
            "date(fetched_at) AS day",
            "1 AS n_fetches",
            "int(NOT has_html) AS n_failed",
            "int(has_html AND array_size(rows) = 0) AS n_without_rows",
            "int(has_html AND page_total IS NULL) AS n_without_pager",
            "array_size(rows) AS n_table_rows",
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(_merge_daily_counts(batch_df), batch_id)

    def result(self) -> DataFrame:
        return self.table.read()


def stream_salary_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the fetched pages as a stream and return the salary table."""
    return SalaryTableStream.in_folder(spark, output_dir).replay(data_dir)


def stream_league_payroll(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the raw listing rows as a stream and return the payroll by league and season."""
    caps = load_caps(spark, data_dir)
    return LeaguePayrollStream.in_folder(spark, output_dir, caps=caps).replay(data_dir)


def stream_crawl_health(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the fetched pages as a stream and return daily crawl health metrics."""
    return CrawlHealthStream.in_folder(spark, output_dir).replay(data_dir)
