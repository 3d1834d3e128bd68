"""Extract salaries from stored web pages.

A listing is one league's paginated salaries for one season. A page may have been fetched several
times; its current fetch is the latest one that returned HTML. The pager in the current fetch of
page 1 gives the listing's page count. This module does not fetch any pages itself.
"""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    col,
    every,
    expr,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    size,
    transform,
    when,
)

from capshare.functions.parsing import build_page_url
from capshare.operators.collapse import newest
from capshare.operators.html_tables import (
    explode_cells,
    extract_columns_by_header,
    explode_rows,
    extract_pages,
    header_row,
    get_extra_columns,
)
from capshare.operators.joins import find_hot_keys, join_lookup, join_skewed
from capshare.operators.ordering import with_lag
from capshare.plans.salaries import validate_salaries, is_header, filter_valid_salaries
from capshare.runtime import (
    broadcast_if_small,
    materialize,
    run_concurrently,
    new_scratch_path,
)
from capshare.sources.outputs import (
    report,
    write_parquet,
    write_with_quarantine,
    write_with_metrics,
)
from capshare.sources.tables import PANEL_SEASONS, SALARY_PAGES, filter_seasons

LISTING = ("league_id", "year")
PAGE = (*LISTING, "page")
FETCH_ORDER = ("fetched_at", "fetch_id")

# Maps a listing's table headers to output column names.
TITLES = {
    "RK": "rank_text",
    "NAME": "name_text",
    "TEAM": "team_text",
    "SALARY": "salary_text",
}
REQUIRED_TITLES = ["RK", "NAME", "SALARY"]
EXTRA_COLUMNS = ("extra_titles", "extra_cells")


def _has_required_headers() -> Column:
    return size(array_except(lit(REQUIRED_TITLES), header_row())).eqNullSafe(0)


def extract_fetches(pages: DataFrame, rows: bool = True) -> DataFrame:
    """Parse each fetch into its `page_total`, a `has_html` flag and, optionally, its `rows`."""
    pages = pages.withColumn("has_html", isnotnull("html"))
    if not rows:
        pages = pages.withColumn("html", when(col("page") == 1, col("html")))
    return extract_pages(pages, [*PAGE, *FETCH_ORDER, "has_html"], rows).drop(
        "pager_text"
    )


def current_copies(fetches: DataFrame) -> DataFrame:
    """Deduplicate to the latest fetch with HTML per page, falling back to the latest failed one."""
    return newest(fetches, PAGE, ["has_html", *FETCH_ORDER])


def extract_current_fetches(pages: DataFrame, rows: bool = True) -> DataFrame:
    """Return the `current_copies` of `extract_fetches` without parsing superseded fetches.

    Deduplication runs on a narrow projection, so it shuffles neither HTML nor parsed cells.
    """
    fetches = pages.select(*PAGE, *FETCH_ORDER, isnotnull("html").alias("has_html"))
    superseded = pages.select("fetch_id").join(
        current_copies(fetches), "fetch_id", "left_anti"
    )
    current = pages.join(broadcast_if_small(superseded), "fetch_id", "left_anti")
    return extract_fetches(current, rows)


def _get_page_counts(current_fetches: DataFrame) -> DataFrame:
    page_total = F.max(when(col("page") == 1, col("page_total")))
    return current_fetches.groupBy(*LISTING).agg(
        greatest(page_total, lit(1)).alias("n_pages")
    )


def filter_listed_pages(current_fetches: DataFrame) -> DataFrame:
    """Keep the fetches that have HTML and fall within their listing's page count."""
    with_counts = join_skewed(
        current_fetches,
        _get_page_counts(current_fetches),
        LISTING,
        "inner",
        find_hot_keys(current_fetches, LISTING),
    )
    return with_counts.filter("has_html AND page BETWEEN 1 AND n_pages").drop("n_pages")


def build_manifest(current_fetches: DataFrame) -> DataFrame:
    """List every expected page with its URL and status: stored, failed or missing."""
    expected_pages = _get_page_counts(current_fetches).selectExpr(
        *LISTING, "explode(sequence(1, n_pages)) AS page"
    )
    has_html = col("has_html")
    return expected_pages.join(current_fetches, list(PAGE), "left").select(
        *PAGE,
        build_page_url(*PAGE).alias("url"),
        when(has_html, col("fetch_id")).alias("fetch_id"),
        when(has_html, "stored")
        .when(~has_html, "failed")
        .otherwise("missing")
        .alias("status"),
    )


def validate_page_rows(
    parsed_pages: DataFrame, keep_columns: Sequence[str], include_extras: bool = False
) -> DataFrame:
    """Convert the pages' table rows to salary records, setting `reason` on invalid rows.

    With `include_extras`, any additional headers and their cell values are kept as two arrays.
    """
    layout_columns = {"usable": _has_required_headers(), "width": size(header_row())}
    if include_extras:
        layout_columns["extra_titles"], layout_columns["extra_positions"] = (
            get_extra_columns(TITLES)
        )
    rows = extract_columns_by_header(
        parsed_pages.withColumns(layout_columns),
        [*keep_columns, *layout_columns],
        TITLES,
    )
    if include_extras:
        extra_cells = transform(
            "extra_positions", lambda position: get("cells", position)
        )
        rows = rows.withColumn("extra_cells", extra_cells)
        keep_columns = [*keep_columns, *EXTRA_COLUMNS]
    is_ragged = size("cells") != col("width")
    layout_error = when(~col("usable"), "unusable_page").when(is_ragged, "ragged_row")
    rows = rows.filter(layout_error.isNotNull() | ~is_header())
    return validate_salaries(
        rows, [*keep_columns, "row_pos"], col("cells"), layout_error
    )


def extract_salaries(pages: DataFrame, seasons: Collection[int]) -> DataFrame:
    """Return the rows of `salary_table` without writing quarantined rows or a report."""
    current_fetches = materialize(
        extract_current_fetches(filter_seasons(pages, seasons))
    )
    return filter_valid_salaries(
        validate_page_rows(filter_listed_pages(current_fetches), PAGE)
    )


def write_salary_table(
    pages: DataFrame,
    seasons: Collection[int],
    output_dir: str,
    key_rule: Callable[[str], Column] | None = None,
    include_extras: bool = False,
) -> DataFrame:
    """Write the salaries, quarantined rows and manifest, and report missing and failed pages.

    If `key_rule` is given, it is used to add a `name_key` column before writing.
    """
    spark = pages.sparkSession
    current_fetches = write_parquet(
        extract_current_fetches(filter_seasons(pages, seasons)),
        f"{output_dir}/current_pages",
    )
    rows = validate_page_rows(
        filter_listed_pages(current_fetches), PAGE, include_extras
    )
    if key_rule:
        rows = rows.withColumn("name_key", key_rule("name"))
    status_counts = [
        expr(f"count_if(status = '{s}') AS {s}_pages") for s in ("missing", "failed")
    ]
    salaries, (_, metrics) = run_concurrently(
        spark,
        lambda: write_with_quarantine(
            rows, f"{output_dir}/salary_table", isnull("reason")
        ),
        lambda: write_with_metrics(
            build_manifest(current_fetches),
            f"{output_dir}/page_manifest",
            *status_counts,
        ),
    )
    metrics["quarantined_rows"] = salaries.newly_quarantined
    report(spark, output_dir, "salary_table", metrics)
    return filter_valid_salaries(salaries.accepted)


def salary_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seasons: Collection[int] = PANEL_SEASONS,
) -> DataFrame:
    """Extract name, team and salary from every valid row on each listing's current pages."""
    output_dir = output_dir or new_scratch_path(spark, "salary-table")
    return write_salary_table(SALARY_PAGES.load(spark, data_dir), seasons, output_dir)


def page_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's expected pages with their URLs and fetch status."""
    return build_manifest(
        materialize(
            extract_current_fetches(SALARY_PAGES.load(spark, data_dir), rows=False)
        )
    )


def html_page_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fetch's pager text and the page count parsed from it."""
    return extract_pages(SALARY_PAGES.load(spark, data_dir), ["fetch_id"], rows=False)


def _load_extracted_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = SALARY_PAGES.load(spark, data_dir).filter("html IS NOT NULL")
    return extract_pages(pages, ["fetch_id"], pager_class=None)


def html_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every table row of every fetch, with untrimmed cell text."""
    return explode_rows(_load_extracted_pages(spark, data_dir), ["fetch_id"])


def html_bind_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every cell of every fetch with its column name, taken from the page's first row."""
    return explode_cells(_load_extracted_pages(spark, data_dir), ["fetch_id"])


def page_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each stored page for table layout problems that would break extraction."""
    header = col("header")

    def count_rows_where(predicate) -> Column:
        return size(F.filter("rows", predicate)).cast("bigint")

    has_duplicate_header = header.isNotNull() & (
        size(array_distinct(header)) < size(header)
    )
    return (
        _load_extracted_pages(spark, data_dir)
        .withColumn("header", header_row())
        .select(
            "fetch_id",
            size("rows").cast("bigint").alias("n_rows"),
            count_rows_where(lambda cells: cells == header).alias("n_header_rows"),
            count_rows_where(lambda cells: size(cells) < size(header)).alias("n_short"),
            count_rows_where(lambda cells: size(cells) > size(header)).alias("n_long"),
            _has_required_headers().alias("has_required_columns"),
            has_duplicate_header.alias("has_repeated_column"),
        )
    )


def listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find added names, removed names and salary changes between consecutive fetches of a page."""
    pages = SALARY_PAGES.load(spark, data_dir)
    refetched = pages.groupBy(*PAGE).count().filter("count > 1")
    pages = join_lookup(pages.filter("html IS NOT NULL"), refetched, PAGE, "left_semi")
    fetch_columns = [*PAGE, *FETCH_ORDER]
    rows = filter_valid_salaries(
        validate_page_rows(
            extract_pages(pages, fetch_columns, pager_class=None), fetch_columns
        )
    )
    rows = materialize(rows.select(*fetch_columns, "name", "salary"))

    fetch_pairs = with_lag(
        rows.select(*fetch_columns).distinct(),
        PAGE,
        FETCH_ORDER,
        "fetch_id",
        "previous_fetch_id",
    ).filter("previous_fetch_id IS NOT NULL")
    exploded_pairs = fetch_pairs.selectExpr(
        "fetch_id",
        "previous_fetch_id",
        "explode(array(fetch_id, previous_fetch_id)) AS source",
    )
    is_newer = col("source") == col("fetch_id")
    old_salary = F.sum(when(~is_newer, col("salary")))
    new_salary = F.sum(when(is_newer, col("salary")))
    change_type = (
        when(every(is_newer), "added")
        .when(every(~is_newer), "removed")
        .when(~old_salary.eqNullSafe(new_salary), "changed")
    )
    return (
        exploded_pairs.join(
            rows.selectExpr("fetch_id AS source", "name", "salary"), "source"
        )
        .groupBy("fetch_id", "name", "previous_fetch_id")
        .agg(
            change_type.alias("change"),
            old_salary.alias("old_salary"),
            new_salary.alias("new_salary"),
        )
        .filter("change IS NOT NULL")
    )
