"""Helpers for building small test tables and comparing results regardless of row order."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

NAN, INF = math.nan, math.inf
NOON = datetime(2020, 1, 1, 12)


def write_table(data_dir, table, records, name=None):
    """Write records as an input table, filling in defaults for non-nullable columns."""
    records = [
        {
            **dict.fromkeys(
                ("row_id", "fetch_id", "update_id", "line_no", "row_pos"), index
            ),
            **dict.fromkeys(("landed_at", "fetched_at", "scraped_at"), NOON),
            **{"league_id": 1, "year": 2019, "page": 1, "url": ""},
            **record,
        }
        for index, record in enumerate(records)
    ]
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(table.schema))
    pq.write_table(arrow_table, Path(data_dir, f"{name or table.name}.parquet"))
    return str(data_dir)


def run_sql(data_dir, query):
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return conn.sql(query).to_arrow_table()


def _sort_key(value):
    if isinstance(value, float):
        return repr(float(f"{value + math.pi:.7g}"))
    if isinstance(value, (list, tuple)):
        return repr([_sort_key(item) for item in value])
    return repr(value)


def _is_close(actual, expected):
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(map(_is_close, actual, expected))
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-11)
    return actual == expected


def assert_rows(df, expected):
    """Assert that `df` has exactly the expected rows, with a 1e-9 relative tolerance for floats."""
    float_mask = [dtype == "double" for _, dtype in df.dtypes]
    expected = [
        tuple(
            float(value) if is_float and value is not None else value
            for value, is_float in zip(row, float_mask, strict=True)
        )
        for row in expected
    ]
    actual = sorted(map(tuple, df.collect()), key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, sorted(expected, key=_sort_key)):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(df, data_dir, query):
    expected = run_sql(data_dir, query)
    assert df.columns == expected.column_names
    assert_rows(df, zip(*(column.to_pylist() for column in expected.columns)))


def get_executed_plan(df):
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_final_plan(df):
    """Execute `df` and return its final physical plan after adaptive query execution."""
    df.collect()
    return get_executed_plan(df)
