"""Clean raw listing rows and compute salary statistics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    isnotnull,
    isnull,
    lag,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from capshare.functions.names import with_name_key
from capshare.functions.parsing import before_comma, parse_money, unreadable_money
from capshare.operators.ordering import (
    with_row_numbers,
    with_running_totals,
    top_k_per_group,
)
from capshare.plans.caps import load_caps, with_cap, with_cap_share
from capshare.runtime import new_scratch_path
from capshare.sources.outputs import report, write_with_quarantine, write_with_metrics
from capshare.sources.tables import SALARY_ROWS

LISTING_ROW = ("league_id", "year", "page", "row_pos")
RAW_CELLS = ("rank_text", "name_text", "team_text", "salary_text")


def is_header() -> Column:
    """Identify header rows, which listings repeat every few rows, by their rank cell."""
    return col("rank_text").eqNullSafe("RK")


def validate_salaries(
    rows: DataFrame,
    keep_columns: Sequence[str],
    raw_cells: Column,
    error_reason: Column | None = None,
) -> DataFrame:
    """Return `keep_columns` plus `name`, `team` and `salary` parsed from the raw text.

    Rows with an `error_reason` or an unparseable amount also have `reason` and `raw_cells` set.
    """
    is_unparseable = isnull("salary") & unreadable_money("salary_text")
    reason = when(is_unparseable, "unreadable_amount")
    rows = rows.withColumn("salary", parse_money("salary_text"))
    return rows.withColumn(
        "reason", reason if error_reason is None else coalesce(error_reason, reason)
    ).select(
        *keep_columns,
        before_comma("name_text").alias("name"),
        col("team_text").alias("team"),
        "salary",
        "reason",
        when(isnotnull("reason"), raw_cells).alias("raw_cells"),
    )


def filter_valid_salaries(validated: DataFrame) -> DataFrame:
    return validated.filter("reason IS NULL").drop("reason", "raw_cells")


def validate_listing_rows(raw_rows: DataFrame) -> DataFrame:
    """Drop header rows and validate the remaining listing rows. Does not deduplicate."""
    return validate_salaries(
        raw_rows.filter(~is_header()), LISTING_ROW, array(*RAW_CELLS)
    )


def load_salaries(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Load the same rows as `clean_salary_rows`, selecting only `LISTING_ROW` and `columns`.

    Rows with the same `LISTING_ROW` key are duplicates, so other columns can be pruned before the
    deduplication shuffle.
    """
    rows = filter_valid_salaries(
        validate_listing_rows(SALARY_ROWS.load(spark, data_dir))
    )
    return rows.select(*LISTING_ROW, *columns).distinct()


def clean_salary_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Drop headers and duplicates, strip playing positions from names, and parse salaries."""
    output_dir = output_dir or new_scratch_path(spark, "salary-rows")
    validated = validate_listing_rows(SALARY_ROWS.load(spark, data_dir)).distinct()
    write_result = write_with_quarantine(
        validated, f"{output_dir}/salary_rows", isnull("reason")
    )
    return filter_valid_salaries(write_result.accepted)


def salary_cap_share(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each salary's share of its season's cap and report the count of rows with no cap."""
    output_dir = output_dir or new_scratch_path(spark, "cap-share")
    salaries = load_salaries(spark, data_dir, "name", "team", "salary")
    shares, metrics = write_with_metrics(
        with_cap_share(salaries, load_caps(spark, data_dir)),
        f"{output_dir}/salary_cap_share",
        count_if(isnull("cap")).alias("rows_without_cap"),
    )
    report(spark, output_dir, "salary_cap_share", metrics)
    return shares


def row_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number listing rows in source order, within each season and across the whole table."""
    rows = (
        SALARY_ROWS.load(spark, data_dir)
        .filter(~is_header())
        .select(*LISTING_ROW)
        .distinct()
    )
    numbered = with_row_numbers(rows, ["league_id", "page", "row_pos"], by=["year"])
    return numbered.selectExpr(
        *LISTING_ROW, "group_pos AS season_pos", "pos AS table_pos"
    )


def team_payroll_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's payroll-to-cap ratio and the payroll share of its top three salaries."""
    team_keys = ["league_id", "year", "team"]
    salaries = (
        load_salaries(spark, data_dir, "team", "salary").dropna().filter("team != ''")
    )
    payrolls = salaries.groupBy(*team_keys).agg(
        count("*").alias("n_salaries"), F.sum("salary").alias("payroll")
    )
    top_salaries = top_k_per_group(
        salaries.select(*team_keys, "salary"), team_keys, [desc("salary")], 3
    )
    top_three = top_salaries.groupBy(*team_keys).agg(F.sum("salary").alias("top_three"))
    return with_cap(
        payrolls.join(top_three, team_keys), load_caps(spark, data_dir)
    ).select(
        *payrolls.columns,
        try_divide("payroll", "cap").alias("payroll_prop"),
        try_divide("top_three", "payroll").alias("top_three_share"),
    )


def season_pay_inequality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each season's exact Gini coefficient and the top decile's share of total salary.

    In sorted order, each distinct salary is greater than all preceding ones and less than all
    following ones, so the sum of pairwise differences comes from running counts with no self-join.
    """
    salaries = load_salaries(spark, data_dir, "salary").filter("salary IS NOT NULL")
    salary_counts = salaries.groupBy("year", "salary").agg(count("*").alias("n"))
    n = col("n")
    n_before = col("n_before")
    n_all = col("n_all")
    n_after = n_all - n_before - n
    salary = col("salary").cast("decimal(15, 0)")
    n_top_decile = greatest(least(ceil(n_all / 10) - n_after, n), lit(0))
    payroll = F.sum(salary * n)
    pairwise_diff_sum = F.sum(salary * n * (n_before - n_after)).cast("double")
    top_decile_total = F.sum(salary * n_top_decile).cast("double")
    return (
        with_running_totals(salary_counts, ["year"], "salary", ["n"])
        .groupBy("year")
        .agg(
            F.sum(n).alias("n"),
            payroll.cast("bigint").alias("total_salary"),
            try_divide(pairwise_diff_sum, payroll.cast("double") * F.sum(n)).alias(
                "gini"
            ),
            try_divide(top_decile_total, payroll.cast("double")).alias(
                "top_tenth_share"
            ),
        )
    )


def salary_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each player's salary and cap share with the previous season's."""
    salaries = with_name_key(load_salaries(spark, data_dir, "name", "salary").dropna())
    season_totals = salaries.groupBy("league_id", "name_key", "year").agg(
        F.sum("salary").alias("salary")
    )
    player_window = Window.partitionBy("league_id", "name_key").orderBy("year")
    previous = lag(struct("year", "salary", "salary_prop")).over(player_window)
    return (
        with_cap_share(season_totals, load_caps(spark, data_dir))
        .withColumn("previous", previous)
        .filter("previous.year = year - 1")
        .selectExpr(
            *season_totals.columns,
            "previous.salary AS previous_salary",
            "salary_prop",
            "previous.salary_prop AS previous_prop",
            "try_divide(salary - previous.salary, previous.salary) AS growth",
        )
    )
