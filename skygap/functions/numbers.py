"""Numeric helpers that handle the nulls, NaNs and extreme values in a radar feed."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, floor, lit, when


def as_column(value: Column | str) -> Column:
    """Convert a column name or SQL expression to a Column; return a Column unchanged."""
    return expr(value) if isinstance(value, str) else value


def is_finite(*values: str) -> Column:
    """Check that all values are finite; never true for null or for NaN, which Spark sorts above infinity."""
    return expr(" AND ".join(f"abs({value}) < double('inf')" for value in values))


def finite(value: str) -> Column:
    """Return the value if it is finite, otherwise null."""
    return when(is_finite(value), expr(value))


def floor_div(value: str, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity; exact over the full bigint range."""
    return expr(f"({value}) DIV {divisor} - int(({value}) % {divisor} < 0)")


def km_to_rounded_metres(km: Column | str) -> Column:
    """Convert kilometres to whole metres, rounding half up."""
    return floor(as_column(km) * 1000 + 0.5)


def total(value: Column | str) -> Column:
    """Sum the values, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(as_column(value)), lit(0))
