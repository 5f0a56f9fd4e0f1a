"""Write streams to the warehouse with exactly-once semantics.

Appends use Spark's file sink, which already provides this guarantee. Other writes use ``foreachBatch``,
where Spark may reprocess the last micro-batch after a restart. To make these writes idempotent, each one
is labelled with its stream name and batch ID, and a table commits each label only once.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from skygap.storage.warehouse import TABLE_KEYS, Warehouse

# A job's writers, keyed by stream name. The name identifies the stream's checkpoint and commit labels.
Writers = dict[str, DataStreamWriter]


def build_append_writers(
    df: DataFrame, warehouse: Warehouse, table_name: str
) -> Writers:
    """Build a writer that appends finalized rows to a streaming output table in the warehouse."""
    return {
        table_name: df.writeStream.format("parquet").option(
            "path", warehouse.table_path(table_name)
        )
    }


def build_upsert_writers(
    df: DataFrame, warehouse: Warehouse, table_name: str
) -> Writers:
    """Build a writer that upserts each micro-batch's changed rows into a keyed warehouse table."""
    target_table = warehouse.table(table_name)
    # The upsert must evaluate the batch even if its label is already committed, because evaluation saves the state.
    return each_batch(
        table_name,
        df,
        lambda updates_df, label: target_table.upsert(
            updates_df, TABLE_KEYS[table_name], label
        ),
        "update",
    )


def each_batch(
    stream_name: str,
    df: DataFrame,
    write_batch: Callable[[DataFrame, str], None],
    output_mode: str = "append",
) -> Writers:
    """Build a named writer that calls ``write_batch`` with each micro-batch and its commit label."""
    writer = df.writeStream.outputMode(output_mode)
    return {
        stream_name: writer.foreachBatch(
            lambda batch_df, batch_id: write_batch(
                batch_df, f"{stream_name}-{batch_id}"
            )
        )
    }
