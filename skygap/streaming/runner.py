"""Run streaming jobs continuously, once over the available data, or as a replay of a stored table."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, percentile_approx, pmod, when, xxhash64
from pyspark.sql.streaming import StreamingQuery

from skygap.session import overridden
from skygap.sources.tables import estimate_scan_bytes
from skygap.storage.folders import SharedPath, new_work_path
from skygap.storage.warehouse import Warehouse
from skygap.streaming.sinks import Writers
from skygap.streaming.sources import ParquetInboxSource, Source

Job = Callable[[Source, Warehouse], Writers]

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
# Store state on executor disks instead of the JVM heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider"
}
# On a local disk, Spark's default checkpoint file manager spawns several processes per file rename.
_LOCAL_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
}

MIN_REPLAY_BATCHES = 3
_REPLAY_BATCH_BYTES = 32 * 1024**3
# Replay input bytes per state partition, and the maximum input size that uses the on-heap state store.
_STATE_PARTITION_BYTES = 512 * 1024
_HEAP_STATE_BYTES = 256 * 1024**2
# Beyond one state partition per core, n partitions require a table of n * n times this many bytes.
_STATE_REPORT_BYTES = 128 * 1024


def run_streams(writers: Writers, warehouse: Warehouse, trigger_interval: str) -> None:
    """Run a job's queries from their checkpoints on a processing-time trigger until one fails or is stopped."""
    with _managed_queries(
        writers, warehouse, processingTime=trigger_interval
    ) as queries:
        while not any(query.awaitTermination(1) for query in queries):
            pass


def run_available_now(writers: Writers, warehouse: Warehouse) -> None:
    """Process all data that has arrived since the last run, then stop."""
    with _managed_queries(writers, warehouse, availableNow=True) as queries:
        for query in queries:
            query.awaitTermination()


@contextmanager
def _managed_queries(
    writers: Writers, warehouse: Warehouse, **trigger: str | bool
) -> Iterator[list[StreamingQuery]]:
    on_local_disk = SharedPath(warehouse.spark, warehouse.root).is_on_local_disk()
    queries = []
    with overridden(
        warehouse.spark, _LOCAL_CHECKPOINT_SETTINGS if on_local_disk else {}
    ):
        try:
            for name, writer in writers.items():
                queries.append(
                    writer.trigger(**trigger).start(
                        checkpointLocation=warehouse.stream_path(name)
                    )
                )
            yield queries
        finally:
            for query in queries:
                query.stop()


def replay(
    job: Job,
    df: DataFrame,
    warehouse: Warehouse,
    order_by: str | None = None,
    num_batches: int | None = None,
) -> None:
    """Replay a stored table through a streaming job in batches, then close the stream.

    The job stops after each batch and restarts from its checkpoint for the next one.

    Args:
        order_by: Numeric SQL expression that defines the arrival order. If omitted, the order is arbitrary.
        num_batches: Number of batches. By default, it scales with the table size.
    """
    spark = df.sparkSession
    table_bytes = estimate_scan_bytes(df)
    num_batches = num_batches or max(
        MIN_REPLAY_BATCHES, math.ceil(table_bytes / _REPLAY_BATCH_BYTES)
    )
    staging_dir = SharedPath(spark, new_work_path(spark, "replay"))
    batched_df = df.withColumn(
        "delivery", _assign_delivery_number(df, order_by, num_batches)
    )
    batched_df.write.partitionBy("delivery").parquet(str(staging_dir))

    inbox = ParquetInboxSource(spark, new_work_path(spark, "inbox"), df.schema)
    writers = job(inbox, warehouse)
    for batch_index in range(num_batches):
        is_last = batch_index == num_batches - 1
        if (partition_dir := staging_dir / f"delivery={batch_index}").exists():
            inbox.take_in(partition_dir)
        else:
            inbox.deliver(df.limit(0))
        if is_last:
            inbox.close()
        # Only the last run needs a no-data micro-batch. Until then, the next batch emits windows closed by the watermark.
        flush_settings = {
            "spark.sql.streaming.noDataMicroBatches.enabled": str(is_last).lower()
        }
        with overridden(spark, _state_settings(spark, table_bytes) | flush_settings):
            run_available_now(writers, warehouse)


def _assign_delivery_number(
    df: DataFrame, order_by: str | None, num_batches: int
) -> Column:
    """Assign rows to batches of roughly equal size, keeping rows with the same sort key together."""
    if order_by is None:
        return pmod(xxhash64("*"), lit(num_batches))
    sort_key = expr(order_by)
    boundaries = df.agg(
        percentile_approx(
            sort_key, [i / num_batches for i in range(1, num_batches + 1)]
        )
    ).first()[0]
    return _bisect_boundaries(sort_key, (boundaries or [])[:-1])


def _bisect_boundaries(value: Column, boundaries: list[int]) -> Column:
    """Build a binary search expression that counts the boundaries (sorted ascending) less than ``value``."""
    if not boundaries:
        return lit(0)
    mid = len(boundaries) // 2
    upper_index = _bisect_boundaries(value, boundaries[mid + 1 :]) + (mid + 1)
    return when(value > boundaries[mid], upper_index).otherwise(
        _bisect_boundaries(value, boundaries[:mid])
    )


def _state_settings(spark: SparkSession, table_bytes: int) -> dict[str, str]:
    """Choose the state partition count and state store provider for a table of the given size.

    Spark cannot coalesce state partitions, and each one writes files in every batch, so small tables get few.
    Each state task also reports a metric for every partition to the driver. To keep that overhead at most linear
    in the table size, the partition count grows with the square root of the size once it exceeds the core count.
    """
    max_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.isqrt(table_bytes // _STATE_REPORT_BYTES),
    )
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = min(
        shuffle_partitions, max_partitions, table_bytes // _STATE_PARTITION_BYTES + 1
    )
    store_settings = ROCKSDB_STATE_SETTINGS if table_bytes > _HEAP_STATE_BYTES else {}
    return {"spark.sql.shuffle.partitions": str(num_partitions), **store_settings}
