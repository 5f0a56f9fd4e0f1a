"""Read and validate airport files in JSON Lines format."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    expr,
    inline_outer,
    lit,
    posexplode,
    rtrim,
    split,
    when,
)

from skygap.functions.json_text import is_single_json_object, json_type, parse_json

# The code is read as a variant because a string field would accept a number as well.
AIRPORT_JSON_SCHEMA = (
    "code variant, name string, lat double, lon double, elevation bigint"
)


def read_airport_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a whole airport file into lines numbered from 1. The worldwide dataset is only a few megabytes."""
    exploded_lines = posexplode(split(rtrim("value", lit("\r\n")), r"\r?\n"))
    lines = spark.read.text(path, wholetext=True).select(exploded_lines)
    return lines.selectExpr("bigint(pos) + 1 AS line_no", "col AS line_text")


def parse_airport_lines(lines: DataFrame) -> DataFrame:
    """Add the airport columns parsed from each line, and a rejection ``reason`` if the line is invalid."""
    rejection_reason = (
        when(~is_single_json_object("line_text"), "not_an_object")
        .when(expr("(code != '') IS NOT TRUE"), "bad_code")
        .when(expr("(lat BETWEEN -90 AND 90) IS NOT TRUE"), "bad_lat")
        .when(expr("(lon BETWEEN -180 AND 180) IS NOT TRUE"), "bad_lon")
    )
    return (
        lines.select(
            "*", inline_outer(array(parse_json("line_text", AIRPORT_JSON_SCHEMA)))
        )
        .withColumn(
            "code", when(json_type("code") == "text", col("code").cast("string"))
        )
        .withColumnRenamed("name", "airport_name")
        .withColumn("reason", rejection_reason)
    )


def read_airport_file(spark: SparkSession, path: str) -> DataFrame:
    """Read airports from a file, using line numbers as IDs; detection does not require codes or names."""
    parsed = parse_airport_lines(read_airport_lines(spark, path)).filter(
        "reason IS DISTINCT FROM 'not_an_object'"
    )
    return parsed.selectExpr(
        "line_no AS airport_id", "code", "airport_name", "lat", "lon", "elevation"
    )
