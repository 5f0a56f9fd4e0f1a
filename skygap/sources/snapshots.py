"""Validate delivered minute files and parse their aircraft records.

A minute file is a JSON object whose ``acList`` array holds one record per aircraft. Deliveries follow
``schemas.SNAPSHOT_FILE_SCHEMA``, whether they are read from a table or from a directory of raw files.
"""

import re
from collections.abc import Sequence
from datetime import date
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    expr,
    floor,
    format_string,
    lit,
    posexplode_outer,
    regexp_extract,
    regexp_replace,
    struct,
    substring_index,
    timestamp_seconds,
    transform,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import ArrayType, StructType

from skygap.functions.json_text import is_single_json_object, parse_json
from skygap.functions.numbers import finite
from skygap.functions.times import HOUR_S, MINUTE_S, try_parse_day, day_start_epoch
from skygap.schemas import REAL, RECORD_SCHEMA, TEXT, WHOLE, struct_of
from skygap.storage.folders import SharedPath, materialize

OK = "ok"
BAD_NAME = "bad_name"
MALFORMED = "malformed"
NO_LIST = "no_list"

# Maps feed field names to output column names.
FEED_FIELDS = {
    "Icao": "icao",
    "Reg": "reg",
    "Call": "callsign",
    "Cos": "trail",
    "Alt": "alt",
    "Lat": "lat",
    "Long": "lon",
    "PosTime": "pos_time_ms",
    "Trak": "trak",
    "Spd": "spd",
    "From": "origin",
    "To": "destination",
    "Type": "ac_type",
}
FEED_RECORD_SCHEMA = struct_of(
    **{field: RECORD_SCHEMA[name].dataType for field, name in FEED_FIELDS.items()}
)
_ICAO_ONLY_SCHEMA = struct_of(Icao=TEXT)
# Write options for staging rows that each hold a whole file. By default, Parquet buffers 100 rows before checking the
# page size and spends a quarter of the time on dictionaries and statistics that the only reader does not use.
LARGE_ROW_WRITE_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
}
_RAW_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# yyyy-MM-dd/yyyy-MM-dd-HHmmZ.json, where both dates must match.
FILE_NAME_PATTERN = (
    r"([0-9]{4}-[0-9]{2}-[0-9]{2})/\1-([01][0-9]|2[0-3])([0-5][0-9])Z\.json"
)
_ANCHORED_FILE_NAME_PATTERN = rf"\A{FILE_NAME_PATTERN}\z"


def read_minute_files(spark: SparkSession, folder: str, feed_id: int = 0) -> DataFrame:
    """Read all of a feed's non-empty raw files under ``folder/<day>/`` as deliveries.

    The modification time is used as the arrival time. ``file_id`` is a hash of the feed, file path and
    modification time, so a re-uploaded file counts as a new delivery.
    """
    if not SharedPath(spark, folder).exists():
        raise FileNotFoundError(f"{folder} has no files for any day")
    return _deliveries(_read_raw_files(spark, [folder]), feed_id)


def read_minute_paths(
    spark: SparkSession, paths: Sequence[str], feed_id: int = 0
) -> DataFrame:
    """Read the given day directories or files as deliveries, including empty files, which must be reported."""
    raw_df = _read_raw_files(spark, paths)
    # Spark lists zero-byte files but returns no rows for them.
    paths_df = spark.createDataFrame(
        pa.table({"path": pa.array(map(unquote, raw_df.inputFiles()), pa.string())})
    )
    placeholders_df = paths_df.selectExpr(
        "path", "timestamp_seconds(0) AS modificationTime", "'' AS content"
    )
    nonempty_df = _deliveries(raw_df, feed_id)
    return nonempty_df.unionByName(
        _deliveries(placeholders_df, feed_id).join(
            nonempty_df, "file_path", "left_anti"
        )
    )


def _read_raw_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    escaped_paths = [re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path) for path in paths]
    return spark.read.load(escaped_paths, "binaryFile", recursiveFileLookup=True)


def read_minute_files_stream(
    spark: SparkSession, folder: str, feed_id: int = 0
) -> DataFrame:
    """Stream a feed's non-empty raw files from ``folder/<day>/``, reading each path once."""
    return _deliveries(
        spark.readStream.load(
            folder, "binaryFile", _RAW_FILE_SCHEMA, recursiveFileLookup=True
        ),
        feed_id,
    )


def _deliveries(raw_df: DataFrame, feed_id: int) -> DataFrame:
    file_path = substring_index("path", "/", -2)
    return raw_df.select(
        xxhash64(lit(feed_id), file_path, "modificationTime").alias("file_id"),
        lit(feed_id).cast("bigint").alias("feed_id"),
        file_path.alias("file_path"),
        col("modificationTime").alias("arrived_at"),
        col("content").cast("string").alias("body"),
    )


def day_from_path() -> Column:
    """Extract the date from ``file_path``, or null if the file name is invalid."""
    return try_parse_day(regexp_extract("file_path", _ANCHORED_FILE_NAME_PATTERN, 1))


def hour_from_path() -> Column:
    """Extract the hour (0-23) from ``file_path``, or null if it does not match the file name pattern."""
    return regexp_extract("file_path", _ANCHORED_FILE_NAME_PATTERN, 2).try_cast("int")


def minute_from_path() -> Column:
    """Extract the UTC minute from ``file_path`` as a timestamp, or null if the file name is invalid."""
    minute = regexp_extract("file_path", _ANCHORED_FILE_NAME_PATTERN, 3).try_cast("int")
    return timestamp_seconds(
        day_start_epoch(day_from_path()) + hour_from_path() * HOUR_S + minute * MINUTE_S
    )


def day_from_folder() -> Column:
    """Extract the date from the directory part of ``file_path``, ignoring the file name."""
    return try_parse_day(substring_index("file_path", "/", 1))


def minute_path(day: Column, minute_of_day: Column) -> Column:
    """Build the expected file path for the given day and minute."""
    hour = floor(minute_of_day / 60)
    return format_string(
        "%1$s/%1$s-%2$02d%3$02dZ.json", day.cast("string"), hour, minute_of_day % 60
    )


def filter_files_by_day(files_df: DataFrame, *days: date) -> DataFrame:
    """Return the deliveries in the given days' directories, including those with invalid file names."""
    # The range predicate is pushed down to the scan to skip row groups; "0" is the character after "/".
    in_range = (col("file_path") >= f"{min(days)}/") & (
        col("file_path") < f"{max(days)}0"
    )
    return files_df.filter(
        in_range & substring_index("file_path", "/", 1).isin([str(day) for day in days])
    )


def record_texts() -> Column:
    """Extract the body's ``acList`` elements as strings, or null if there is no such array.

    Spark unescapes string elements, which could then be mistaken for JSON objects. To tell them apart, parse a
    copy of the body with escapes masked: there, no string contains a quote, while every non-empty object does.
    """
    elements = parse_json("body", "acList array<string>")["acList"]
    masked_elements = parse_json(
        regexp_replace("body", r"\\.", "_"), "acList array<string>"
    )["acList"]
    objects = zip_with(
        elements,
        masked_elements,
        lambda element, masked: when(masked.contains('"'), element),
    )
    return when(
        col("body").rlike(r'\\(?:"|u0022)'), coalesce(objects, elements)
    ).otherwise(elements)


def _parse_record_array(schema: StructType) -> Column:
    """Parse the body's ``acList`` into typed records, or null if there is no such array.

    A single non-object element makes the whole typed array null. Only in that case is the body
    parsed again, element by element.
    """
    records = parse_json("body", struct_of(acList=ArrayType(schema)))["acList"]
    return coalesce(
        records, transform(record_texts(), lambda element: parse_json(element, schema))
    )


def _parse_records_lenient(schema: StructType) -> Column:
    """Like ``_parse_record_array``, but integer fields also accept whole numbers such as ``1200.0`` or ``1.2e3``."""
    integer_fields = [field.name for field in schema if field.dataType == WHOLE]
    if not integer_fields:
        return _parse_record_array(schema)

    def coerce_integers(record: Column, floats: Column) -> Column:
        for name in integer_fields:
            int_value = when(
                (floats[name] % 1 == 0) & (F.abs(floats[name]) <= 2**53),
                floats[name].cast(WHOLE),
            )
            record = record.withField(name, coalesce(record[name], int_value))
        return record

    float_records = _parse_record_array(
        struct_of(**dict.fromkeys(integer_fields, REAL))
    )
    has_floats = col("body").rlike(
        rf'"(?:{"|".join(integer_fields)})"\s*+:\s*+-?\d++[.eE]'
    )
    return when(
        has_floats,
        zip_with(_parse_record_array(schema), float_records, coerce_integers),
    ).otherwise(_parse_record_array(schema))


def is_readable() -> Column:
    """Check whether a delivery has a valid file name and its body is a single complete JSON object."""
    return day_from_path().isNotNull() & is_single_json_object("body")


def is_valid_file() -> Column:
    """Check whether a delivery's status is ``ok``. This requires less parsing than filtering on ``status``."""
    return is_readable() & _parse_record_array(_ICAO_ONLY_SCHEMA).isNotNull()


def parse_files(
    files_df: DataFrame, record_schema: StructType = FEED_RECORD_SCHEMA
) -> DataFrame:
    """Validate and parse deliveries, adding ``snapshot_ts``, ``status`` and the ``aircraft`` array.

    ``aircraft`` is null unless the status is ``ok``, and ``body`` is retained only for invalid files, so
    the result is small enough to persist when a job needs both records and rejects.
    """
    aircraft = col("aircraft")
    readable = col("readable")
    status = (
        when(col("snapshot_ts").isNull(), BAD_NAME)
        .when(~readable, MALFORMED)
        .when(aircraft.isNull(), NO_LIST)
        .otherwise(OK)
    )
    return (
        files_df.withColumns(
            {"snapshot_ts": minute_from_path(), "readable": is_readable()}
        )
        .withColumn("aircraft", when(readable, _parse_records_lenient(record_schema)))
        .withColumns({"status": status, "body": when(aircraft.isNull(), col("body"))})
        .drop("readable")
    )


def validate_files(files_df: DataFrame) -> DataFrame:
    """Like ``parse_files``, but only count the ``records``, which avoids parsing their numeric fields."""
    record_count = array_size("aircraft").cast("bigint")
    return (
        parse_files(files_df, _ICAO_ONLY_SCHEMA)
        .withColumn("records", record_count)
        .drop("aircraft")
    )


def broken_files(parsed_df: DataFrame) -> DataFrame:
    """Return the files rejected by ``parse_files`` or ``validate_files``, with their body and status."""
    return parsed_df.filter(col("status") != OK).select(
        "file_id", "feed_id", "file_path", "arrived_at", "status", "body"
    )


def get_latest_deliveries(parsed_df: DataFrame) -> DataFrame:
    """Return the latest valid delivery for each feed and file path.

    The selected IDs are materialized first so that Spark knows their size. If it is below the
    broadcast threshold, Spark broadcasts them instead of shuffling the large file rows.
    """
    latest_df = (
        parsed_df.filter(col("status") == OK)
        .groupBy("feed_id", "file_path")
        .agg(F.max(struct("arrived_at", "file_id"))["file_id"].alias("file_id"))
    )
    return parsed_df.join(
        materialize(latest_df.select("file_id"), "last-deliveries"),
        "file_id",
        "left_semi",
    )


def explode_file_records(parsed_df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Explode valid files into one typed row per record, with ``file_id``, ``entry_no`` and ``snapshot_ts`` first."""
    # An inner explode would make Spark add a filter that parses every body a second time.
    exploded_df = parsed_df.select(
        "*", posexplode_outer("aircraft").alias("entry_no", "record")
    )
    columns = [
        (finite if RECORD_SCHEMA[name].dataType == REAL else expr)(
            f"record.`{field}`"
        ).alias(name)
        for field, name in FEED_FIELDS.items()
    ]
    return exploded_df.filter(col("entry_no").isNotNull()).select(
        "file_id", "entry_no", "snapshot_ts", *columns, *extra_cols
    )
