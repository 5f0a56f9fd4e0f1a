"""DataFrame helpers for passing arbitrarily named columns through an operator and applying vectorized kernels."""

import pickle
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    isnull,
    lit,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from skygap.llm.support.texts import SLICE_BYTES, slice_by_bytes

Kernel = Callable[[pa.Array], list[pa.Array]]


def columns_except(df: DataFrame, exclude: Iterable[str] = ()) -> list[Column]:
    """Return all columns not in ``exclude``. Names are matched case-insensitively, as in Spark."""
    excluded_names = {name.lower() for name in exclude}
    return [
        col("`" + name.replace("`", "``") + "`")
        for name in df.columns
        if name.lower() not in excluded_names
    ]


def pack_row(df: DataFrame, exclude: Iterable[str] = ()) -> Column:
    """Pack columns into a ``row`` struct to avoid name collisions with temporary columns. Unpack with ``row.*``."""
    return struct(*columns_except(df, exclude)).alias("row")


def text_or_empty(column_name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(column_name).cast("string"), lit(""))


def document_join_key() -> Column:
    """Build a join key that distinguishes documents even with null or duplicate IDs. It sorts by ID, nulls last."""
    return struct(
        isnull("doc_id").alias("anonymous"),
        col("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    ).alias("identity")


def broadcast(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model together with its class, so executors do not need this package installed."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def with_kernel_columns(
    df: DataFrame,
    input_col: Column,
    output_ddl: str,
    kernel_factory: Callable[[], Kernel],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add columns computed from one input column by a NumPy or Arrow kernel. Only that column is sent to Python.

    Args:
        input_col: A string or numeric array column.
        output_ddl: Names and types of the new columns, as a DDL string.
        kernel_factory: Called once per task to create the kernel, which returns one array per new column.
        slice_bytes: Approximate input size per kernel call. A larger value is passed whole.
    """
    schema = StructType.fromDDL(output_ddl)

    @arrow_udf(schema)
    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = kernel_factory()
        for batch in batches:
            for row_slice in slice_by_bytes(batch, slice_bytes):
                yield pa.StructArray.from_arrays(kernel(batch[row_slice]), schema.names)

    # Wrap the UDF in a generator expression so Spark does not evaluate it again for a filter on an output field.
    return df.select(
        *columns_except(df, schema.names), inline(array(apply_kernel(input_col)))
    )
