"""Read the Parquet input tables in a data directory using their declared schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, spark_partition_id
from pyspark.sql.types import StructType

from skygap import schemas

_MIN_TASK_BYTES = 1024**2
# Below this size, repartitioning is faster than checking whether it is needed.
_MIN_PROBE_BYTES = 16 * 1024**2


def estimate_scan_bytes(df: DataFrame) -> int:
    """Estimate the bytes a scan reads, returning 0 if it has no input files."""
    return (
        int(df._jdf.queryExecution().analyzed().stats().sizeInBytes())
        if df.inputFiles()
        else 0
    )


def rebalance_scan(df: DataFrame, run_rows: int = 1) -> DataFrame:
    """Repartition a Parquet scan in blocks of ``run_rows`` consecutive rows if it would leave half the cores idle.

    Exploding trails and parsing JSON cost far more than reading, and each row group is read by a single task.
    An input with enough files or row groups is returned unchanged to avoid a shuffle.
    """
    scan_bytes = estimate_scan_bytes(df)
    num_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism,
        scan_bytes // _MIN_TASK_BYTES + 1,
    )
    if 2 * max(len(df.inputFiles()), 1) > num_partitions or (
        scan_bytes > _MIN_PROBE_BYTES
        and 2 * _count_nonempty_partitions(df) > num_partitions
    ):
        return df
    block_id_sql = f"hash(_metadata.file_size) + _metadata.row_index DIV {run_rows}"
    return df.repartitionById(
        num_partitions, expr(f"int(pmod({block_id_sql}, {num_partitions}))")
    )


def _count_nonempty_partitions(df: DataFrame) -> int:
    """Count a scan's non-empty partitions without reading any columns."""
    return df.select(spark_partition_id()).distinct().count()


@dataclass(frozen=True)
class InputTables:
    """Reader for the ``<name>.parquet`` tables in a directory. Each may be a single file or a directory of files."""

    spark: SparkSession
    folder: str

    def snapshot_files(self) -> DataFrame:
        """Read the raw minute files, one row per delivery."""
        return rebalance_scan(
            self._read("snapshot_files", schemas.SNAPSHOT_FILE_SCHEMA)
        )

    def aircraft_reports(self) -> DataFrame:
        """Read the ingested records, one per aircraft and minute."""
        return self._read("aircraft_reports", schemas.REPORT_SCHEMA)

    def spread_reports(self) -> DataFrame:
        """Read the ingested records, rebalanced across cores for trail processing."""
        # Keep consecutive minutes in one partition so that overlapping points are deduplicated before a shuffle.
        return rebalance_scan(self.aircraft_reports(), run_rows=512)

    def encounter_log(self) -> DataFrame:
        """Read the encounters appended by previous runs."""
        return self._read("encounter_log", schemas.ENCOUNTER_SCHEMA)

    def airports(self) -> DataFrame:
        """Read the airport reference table."""
        return self._read("airports", schemas.AIRPORT_SCHEMA)

    def airport_lines(self) -> DataFrame:
        """Read the numbered lines of a file of new and updated airports."""
        return self._read("airport_lines", schemas.AIRPORT_LINE_SCHEMA)

    def map_requests(self) -> DataFrame:
        """Read users' map requests."""
        return self._read("map_requests", schemas.MAP_REQUEST_SCHEMA)

    def pair_reviews(self) -> DataFrame:
        """Read analysts' verdicts on encounters."""
        return self._read("pair_reviews", schemas.PAIR_REVIEW_SCHEMA)

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")
