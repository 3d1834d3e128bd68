"""Parse a DataFrame of stored HTML pages into table rows and named cells, without a shuffle."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_position,
    col,
    get,
    inline,
    lit,
    posexplode,
    posexplode_outer,
    reverse,
    size,
    sort_array,
    struct,
    transform,
    udf,
    when,
)

from capshare.functions.parsing import lenient_int, pager_total
from capshare.operators.markup import read_page
from capshare.runtime import repartition_small_input

PAGER_CLASS = "page-numbers"
PAGE_CONTENT = "pager_text string, rows array<array<string>>"


def extract_pages(
    pages: DataFrame,
    keep_cols: Sequence[str],
    rows: bool = True,
    pager_class: str | None = PAGER_CLASS,
) -> DataFrame:
    """Parse each page into one row of `keep_cols`, `pager_text`, `page_total` and optionally `rows`.

    `rows` lists the cell texts of each table row, and is empty if `html` is missing. The pager
    lookup is skipped if `pager_class` is None. This is the only step that runs in Python: each page
    is serialised to the worker once, and its HTML is not sent back. Arrow is disabled so that a
    worker holds 100 pages at a time, regardless of partition size, instead of a batch of 10,000.
    """
    parse_udf = udf(
        lambda html: read_page(html, pager_class, rows), PAGE_CONTENT, useArrow=False
    )
    # Use a generator: a filter on a plain column would be pushed down and evaluate the UDF again.
    content = inline(array(parse_udf("html")))
    parsed_df = repartition_small_input(pages.select(*keep_cols, "html")).select(
        *keep_cols, content
    )
    if not rows:
        parsed_df = parsed_df.drop("rows")
    return parsed_df.withColumn("page_total", pager_total("pager_text"))


def header_row() -> Column:
    """Return the cells of a parsed page's first row, or null if it has no rows."""
    return get("rows", 0)


def _last_header_index(header: Column, name: Column) -> Column:
    """Return the 0-based index of the last occurrence of `name` in the header, or null if absent."""
    reverse_pos = array_position(reverse(header), name)
    return when(reverse_pos > 0, size(header) - reverse_pos).cast("int")


def explode_rows(parsed_df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Explode pages into one row per table row, with `keep_cols`, `row_pos` and `cells`."""
    return parsed_df.select(*keep_cols, posexplode("rows").alias("row_pos", "cells"))


def extract_columns_by_header(
    parsed_df: DataFrame, keep_cols: Sequence[str], header_map: Mapping[str, str]
) -> DataFrame:
    """Explode pages like `explode_rows`, adding a column for each requested header title.

    `header_map` maps a title to its output column name. For duplicate titles the last is used. A
    cell is null if the page lacks its title or the row is too short. A page without rows produces
    one row of nulls, so that it is not silently dropped.
    """
    positions = {
        name: _last_header_index(header_row(), lit(title))
        for title, name in header_map.items()
    }
    exploded_rows = posexplode_outer("rows").alias("row_pos", "cells")
    rows_df = parsed_df.withColumns(positions).select(
        *keep_cols, *positions, exploded_rows
    )
    return rows_df.withColumns({name: get("cells", col(name)) for name in positions})


def get_extra_columns(known_titles: Collection[str]) -> tuple[Column, Column]:
    """Return a page's sorted, distinct header titles not in `known_titles`, and their positions."""
    extra_titles = sort_array(array_except(header_row(), lit(list(known_titles))))
    return extra_titles, transform(
        extra_titles, lambda title: _last_header_index(header_row(), title)
    )


def explode_cells(parsed_df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Unpivot pages with arbitrary headers into one row per table row and distinct header title.

    `cell_int` holds the value of integer cells. It is null for the first column, which is a
    label.
    """
    header = header_row()
    columns = transform(
        array_distinct(header),
        lambda title: struct(
            title.alias("column_name"),
            _last_header_index(header, title).alias("position"),
        ),
    )
    rows_df = explode_rows(
        parsed_df.withColumn("columns", columns), [*keep_cols, "columns"]
    )
    cell = get("cells", col("position"))
    return rows_df.select(*keep_cols, "row_pos", "cells", inline("columns")).select(
        *keep_cols,
        "row_pos",
        "column_name",
        cell.alias("cell_text"),
        when(col("position") > 0, lenient_int(cell)).alias("cell_int"),
    )
