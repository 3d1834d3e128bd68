"""Numeric helpers that return null for missing or undefined results."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sqrt,
    try_divide,
    when,
)


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier.

    Steps that repeat an expression over dozens of columns build it as a SQL string, which takes
    one call to Spark where the Column API needs a dozen.
    """
    return "`" + name.replace("`", "``") + "`"


def finite_or_null(value: Column | str) -> Column:
    """Return the value, or null if it is NaN or infinite."""
    value = col(value) if isinstance(value, str) else value
    return when(F.abs(value) < float("inf"), value)


def total(value: Column | str) -> Column:
    """Sum the values, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))


def has_multiple_values(value: Column | str) -> Column:
    """Return whether a group has at least two distinct values."""
    return F.min(value) < F.max(value)


def safe_corr(x: Column | str, y: Column | str) -> Column:
    """Return the Pearson correlation, or null for a constant column, where Spark's `corr` fails."""
    denominator = sqrt(regr_sxx(y, x) * regr_syy(y, x))
    return when(
        has_multiple_values(x) & has_multiple_values(y),
        try_divide(regr_sxy(y, x), denominator),
    )
