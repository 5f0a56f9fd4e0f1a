"""Streaming sources that read raw minute files or a Parquet inbox directory."""

import uuid
from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, timestamp_seconds
from pyspark.sql.types import StructType

from skygap.functions.times import DAY_S
from skygap.sources.snapshots import read_minute_files_stream
from skygap.storage.folders import SharedPath

# Event time of the closing signal, in epoch seconds. Close to the maximum timestamp, with headroom for a window.
_END_OF_TIME_S = 2**43
_CLOSING_SIGNAL_COLUMN = "_is_closing_signal"
# Range of pos_time values that map to distinct event times. The watermark starts at the epoch and would drop
# the pre-epoch timestamps that faulty clocks produce, so event time is offset forward from pos_time.
EVENT_TIME_RANGE_S = (-(2**36), 2**42)


def clamped_event_time() -> Column:
    """Clamp ``pos_time`` to ``EVENT_TIME_RANGE_S`` and convert it to an event time offset past the epoch."""
    min_s, max_s = EVENT_TIME_RANGE_S
    return timestamp_seconds(
        expr(f"least(greatest(pos_time, {min_s}), {max_s}) + {DAY_S - min_s}")
    )


def _end_of_time() -> Column:
    return timestamp_seconds(lit(_END_OF_TIME_S))


class Source(ABC):
    """A streaming source that can optionally signal the end of the stream."""

    @abstractmethod
    def rows(self) -> DataFrame:
        """Return the source as a streaming DataFrame."""

    def with_closing_signal(
        self, events_df: DataFrame, event_time_col: str
    ) -> DataFrame:
        """Add the closing signal flag and, once the source has ended, a flagged sentinel row later than all events."""
        return events_df.withColumn(_CLOSING_SIGNAL_COLUMN, lit(False))

    def watermarked(
        self, events_df: DataFrame, event_time_col: str, delay_s: int
    ) -> DataFrame:
        """Apply a watermark that advances past all events once this source has ended.

        A watermark only advances when newer data arrives, so the final windows would otherwise never
        close. The closing signal advances the watermark and is then filtered out.
        """
        watermarked_df = self.with_closing_signal(
            events_df, event_time_col
        ).withWatermark(event_time_col, f"{delay_s} seconds")
        # The flag alone identifies the signal. Referencing the event time prevents predicate pushdown below the watermark.
        return watermarked_df.filter(
            ~col(_CLOSING_SIGNAL_COLUMN) | (col(event_time_col) != _end_of_time())
        ).drop(_CLOSING_SIGNAL_COLUMN)


class MinuteFileSource(Source):
    """An unbounded source that reads one feed's raw minute files from its daily directories."""

    def __init__(self, spark: SparkSession, input_dir: str, feed_id: int = 0) -> None:
        self._deliveries = read_minute_files_stream(spark, input_dir, feed_id)

    def rows(self) -> DataFrame:
        return self._deliveries


class ParquetInboxSource(Source):
    """A source that reads Parquet files from ``rows/`` and an end-of-stream marker from ``closed/``."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self.spark = spark
        self.schema = schema
        self._root = SharedPath(spark, path)
        self._rows, self._closed = self._root / "rows", self._root / "closed"
        self._rows.make_folder()
        self._closed.make_folder()

    def deliver(self, df: DataFrame) -> None:
        """Write rows to a staging directory, then move it into the inbox so that no stream reads a partial write."""
        staging_dir = self._root / f"staged-{uuid.uuid4().hex}"
        df.write.parquet(str(staging_dir))
        self.take_in(staging_dir)

    def take_in(self, source_dir: SharedPath) -> None:
        """Move a fully written directory of Parquet files into the inbox."""
        source_dir.rename(self._rows / uuid.uuid4().hex)

    def close(self) -> None:
        """Write the end-of-stream marker, which makes jobs flush their pending output."""
        staged_marker = self._root / f"staged-{uuid.uuid4().hex}"
        staged_marker.write_text("closed\n")
        staged_marker.rename(self._closed / f"{uuid.uuid4().hex}.txt")

    def rows(self) -> DataFrame:
        return (
            self.spark.readStream.schema(self.schema)
            .option("recursiveFileLookup", True)
            .parquet(str(self._rows))
        )

    def with_closing_signal(
        self, events_df: DataFrame, event_time_col: str
    ) -> DataFrame:
        # Keep non-nullable columns non-nullable, or the final batch would not match the checkpointed state schema.
        non_nullable_fields = [
            field
            for field in events_df.drop(event_time_col).schema
            if not field.nullable
        ]
        placeholder_cols = [
            lit(0).cast(field.dataType).alias(field.name)
            for field in non_nullable_fields
        ]
        signal_df = self.spark.readStream.text(str(self._closed)).select(
            _end_of_time().alias(event_time_col), *placeholder_cols
        )
        flagged_df = super().with_closing_signal(events_df, event_time_col)
        return flagged_df.unionByName(
            signal_df.withColumn(_CLOSING_SIGNAL_COLUMN, lit(True)),
            allowMissingColumns=True,
        )
