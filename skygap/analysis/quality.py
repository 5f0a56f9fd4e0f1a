"""Data quality reports for the feeds: missing minutes, late files, schema drift and malformed trails."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    timestamp_seconds,
    when,
)

from skygap.detection.positions import (
    POINT_FIELDS,
    POINT_SIZE,
    is_reading,
    trail_field_sql,
)
from skygap.functions.json_text import json_type, parse_json
from skygap.functions.numbers import floor_div
from skygap.functions.times import (
    DAY_S,
    HOUR_S,
    MINUTE_S,
    delivery_delay_s,
    day_start_epoch,
    utc_day,
)
from skygap.rules import LATE_AFTER_S
from skygap.sources.snapshots import (
    OK,
    day_from_folder,
    is_readable,
    validate_files,
    minute_path,
    day_from_path,
    record_texts,
)
from skygap.storage.folders import checkpoint

_COUNT_COLUMN_BY_JSON_TYPE = {
    "null": "null_values",
    "number": "numbers",
    "text": "texts",
    "other": "other_values",
}


def compute_minute_coverage(files: DataFrame) -> DataFrame:
    """Return file counts and coverage (``ok``, ``broken`` or ``missing``) for every minute of each delivered day."""
    minute = col("minute_of_day")
    expected = (
        files.select(day_from_path().alias("day"))
        .dropna()
        .distinct()
        .selectExpr(
            "day", f"explode(sequence(0, {DAY_S // MINUTE_S - 1})) AS minute_of_day"
        )
        .select(
            timestamp_seconds(day_start_epoch("day") + minute * MINUTE_S).alias(
                "snapshot_ts"
            ),
            minute_path(col("day"), minute).alias("expected_path"),
        )
    )
    ok_feed_id = when(col("status") == OK, col("feed_id"))
    delivered = (
        validate_files(files)
        .groupBy("snapshot_ts")
        .agg(
            count("*").alias("files"),
            count(ok_feed_id).alias("ok_files"),
            count_distinct(ok_feed_id).alias("ok_feeds"),
        )
    )
    return (
        expected.join(delivered, "snapshot_ts", "left")
        .fillna(0)
        .selectExpr(
            "*",
            "CASE WHEN files = 0 THEN 'missing' WHEN ok_files = 0 THEN 'broken' ELSE 'ok' END AS coverage",
        )
    )


def build_delivery_report(files: DataFrame) -> DataFrame:
    """Count invalid files, late files and minutes with only invalid deliveries, per feed and UTC day.

    A misnamed file is invalid and has no snapshot minute. It counts under its folder date, or else its arrival date.
    """
    day = coalesce(day_from_folder(), utc_day("unix_seconds(arrived_at)")).alias(
        "utc_day"
    )
    per_minute = (
        validate_files(files)
        .groupBy("feed_id", day, "snapshot_ts")
        .agg(
            count("*").alias("files"),
            count_if(col("status") != OK).alias("broken_files"),
            count_if(delivery_delay_s() > LATE_AFTER_S).alias("late_files"),
            F.max(delivery_delay_s()).alias("delay_s"),
        )
    )
    return per_minute.groupBy("feed_id", "utc_day").agg(
        *(F.sum(name).alias(name) for name in ("files", "broken_files", "late_files")),
        count("snapshot_ts").alias("minutes_sent"),
        expr("count(snapshot_ts) FILTER (WHERE broken_files = files) AS minutes_lost"),
        F.max("delay_s").alias("max_delay_s"),
    )


def profile_fields(files: DataFrame) -> DataFrame:
    """For each record field in the valid files, count its values by JSON type and the files that lack it."""
    field_names = "map_keys(fields)"
    # If an object has duplicate keys, keep the last value.
    has_later_duplicate = (
        f"array_contains(slice({field_names}, i + 2, size(fields)), field.key)"
    )
    deduplicated = (
        f"filter(map_entries(fields), (field, i) -> NOT {has_later_duplicate})"
    )
    entries = f"if(size(array_distinct({field_names})) = size(fields), map_entries(fields), {deduplicated})"
    per_file = checkpoint(
        files.select(
            "file_id", explode(when(is_readable(), record_texts())).alias("record")
        )
        .select("file_id", parse_json("record", "map<string, variant>").alias("fields"))
        .selectExpr("file_id", f"inline_outer({entries}) AS (field_name, value)")
        .withColumn("kind", json_type("value"))
        .groupBy("file_id", "field_name")
        .agg(
            *(
                count_if(col("kind") == kind).alias(name)
                for kind, name in _COUNT_COLUMN_BY_JSON_TYPE.items()
            )
        )
    )
    files_with_records = per_file.agg(count_distinct("file_id")).scalar()
    count_columns = list(_COUNT_COLUMN_BY_JSON_TYPE.values())
    return (
        per_file.filter("field_name IS NOT NULL")
        .groupBy("field_name")
        .agg(
            *(F.sum(name).alias(name) for name in count_columns),
            count("*").alias("files_with"),
        )
        .select(
            "field_name",
            expr(" + ".join(count_columns)).alias("records"),
            *count_columns,
            (files_with_records - col("files_with")).alias("files_without"),
        )
    )


def count_trail_errors(records: DataFrame, max_age_s: int = 300) -> DataFrame:
    """Count, per UTC hour, the trail errors that silently drop positions or produce spurious ones.

    A complete point counts towards ``lost_points`` if any of its values is not a valid reading. Otherwise it
    counts towards ``untimely_points`` if its timestamp is after the snapshot or more than ``max_age_s`` before it.
    """
    field_exprs = [f"{trail_field_sql(name)} AS {name}" for name in POINT_FIELDS]
    is_valid = f"({' AND '.join(map(is_reading, POINT_FIELDS))}) IS TRUE"
    is_in_time_range = (
        f"millis BETWEEN snapshot_ms - {max_age_s * 1000} AND snapshot_ms"
    )
    once_per_record = "coalesce(point_no, 0) = 0"
    metric_conditions = {
        "records": once_per_record,
        "null_trails": "length IS NULL",
        "empty_trails": "length = 0",
        "ragged_trails": f"{once_per_record} AND length % {POINT_SIZE} != 0",
        "whole_points": "point_no IS NOT NULL",
        "lost_points": f"point_no IS NOT NULL AND NOT ({is_valid})",
        "untimely_points": f"{is_valid} AND NOT {is_in_time_range}",
    }
    point_indices = f"if(size(trail) >= {POINT_SIZE}, sequence(0, int(size(trail) DIV {POINT_SIZE}) - 1), NULL)"
    hour_start = timestamp_seconds(
        floor_div("unix_seconds(snapshot_ts)", HOUR_S) * HOUR_S
    )
    return (
        records.withColumn("hour_start", hour_start)
        .selectExpr(
            "*",
            "unix_micros(snapshot_ts) / 1000 AS snapshot_ms",
            f"explode_outer({point_indices}) AS point_no",
        )
        .selectExpr(
            "hour_start",
            "snapshot_ms",
            "point_no",
            "array_size(trail) AS length",
            *field_exprs,
        )
        .groupBy("hour_start")
        .agg(
            *(
                expr(f"count_if({condition}) AS {name}")
                for name, condition in metric_conditions.items()
            )
        )
    )
