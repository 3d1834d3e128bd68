"""Helpers to select, validate, clean and reshape multiple columns."""

from collections.abc import Collection, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr
from pyspark.sql.types import DoubleType, FloatType, NumericType, StructField

from capshare.functions.numeric import quoted


class MissingColumnError(ValueError):
    """Raised when an input is missing a required column."""


def require_columns(
    available: Collection[str], required: Iterable[str], source: str = "input"
) -> None:
    missing = [name for name in required if name not in available]
    if missing:
        raise MissingColumnError(f"{source} lacks the columns {missing}")


def numeric_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """List numeric columns in schema order. Unknown names in `exclude` raise, to catch typos."""
    require_columns(df.columns, exclude)
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType) and field.name not in exclude
    ]


def drop_columns(df: DataFrame, *names: str) -> DataFrame:
    """Drop columns like `DataFrame.drop`, but raise on unknown names instead of ignoring them."""
    require_columns(df.columns, names)
    return df.drop(*names)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _is_float(field: StructField) -> bool:
    return isinstance(field.dataType, (FloatType, DoubleType))


def _is_finite_sql(name: str) -> str:
    return f"abs({quoted(name)}) < double('inf')"


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every floating-point column."""
    return df.selectExpr(
        *[
            (
                f"if({_is_finite_sql(field.name)}, {quoted(field.name)}, null) AS {quoted(field.name)}"
                if _is_float(field)
                else quoted(field.name)
            )
            for field in df.schema
        ]
    )


def all_finite(columns: Iterable[str]) -> Column:
    """Return a predicate that is true where none of the columns is null, NaN or infinite."""
    return expr(" AND ".join(_is_finite_sql(name) for name in columns))


def unpivot_finite(
    df: DataFrame,
    columns: Sequence[str],
    id_cols: Sequence[str] = (),
    variable_col: str = "column_name",
) -> DataFrame:
    """Unpivot `columns` to one row per finite value: `id_cols`, `variable_col`, a double `value`."""
    long_df = df.unpivot(
        list(id_cols), [quoted(name) for name in columns], variable_col, "value"
    )
    return long_df.withColumn("value", col("value").cast("double")).filter(
        _is_finite_sql("value")
    )


def missing_count_aggregates(df: DataFrame) -> list[Column]:
    """Build an aggregate for each column that counts its nulls and NaNs, aliased to its name."""
    counts = []
    for field in df.schema:
        name = quoted(field.name)
        value_sql = f"nanvl({name}, null)" if _is_float(field) else name
        counts.append(expr(f"count(*) - count({value_sql}) AS {name}"))
    return counts


def count_missing(df: DataFrame) -> DataFrame:
    """Return `column_name`, `n_rows` and `n_missing` for every column, in a single pass."""
    wide_df = df.agg(count("*").alias("_n_rows"), *missing_count_aggregates(df))
    long_df = wide_df.unpivot("_n_rows", None, "column_name", "n_missing")
    return long_df.select("column_name", col("_n_rows").alias("n_rows"), "n_missing")
