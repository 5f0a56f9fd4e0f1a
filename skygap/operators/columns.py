"""Add computed columns while blocking predicate pushdown through them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct

from skygap.functions.numbers import as_column


def with_columns_no_pushdown(df: DataFrame, **columns: Column | str) -> DataFrame:
    """Add new columns like ``withColumns``, but prevent filters on them from being pushed down.

    Predicate pushdown inlines a column's expression at every reference. With large expressions this
    duplicates work and makes the generated method exceed the JVM's size limit for compilation.
    """
    values = struct(*(as_column(value).alias(name) for name, value in columns.items()))
    return df.select("*", inline(array(values)))
