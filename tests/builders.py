"""Build small input tables for tests. All aircraft, registrations and airports are synthetic."""

import json
import math
from collections.abc import Iterable, Sequence
from datetime import datetime, timezone
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skygap.sources.snapshots import FEED_FIELDS
from tests.comparison import to_tuples

# 2017-01-01 00:00:00 UTC.
BASE_EPOCH_S = 1_483_228_800
DAY_S = 86_400
POSITION_FIX_SCHEMA = "icao string, pos_time bigint, lat double, lon double, alt bigint"


def to_utc_datetime(epoch_seconds: float) -> datetime:
    return datetime.fromtimestamp(epoch_seconds, timezone.utc)


def frame(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def values(df: DataFrame, *columns: str) -> list:
    """Collect rows in order, as scalars if one column or expression is given and as tuples otherwise."""
    rows = to_tuples((df.selectExpr(*columns) if columns else df).toArrow())
    return [row[0] for row in rows] if len(columns) == 1 else rows


def make_trail_point(
    lat: float, lon: float, epoch_seconds: float, alt: float = 5000
) -> list[float]:
    """Build a trail point: latitude, longitude, epoch milliseconds and altitude."""
    return [lat, lon, epoch_seconds * 1000.0, float(alt)]


def make_report(
    icao: str | None, trail: Sequence[float | None] | None, **overrides: object
) -> dict:
    """Build a complete aircraft report that arrived on time."""
    return {
        "icao": icao,
        "reg": f"R-{icao}",
        "trail": trail,
        "alt": 5000,
        "lat": 10.0,
        "lon": 20.0,
        "pos_time_ms": BASE_EPOCH_S * 1000,
        "snapshot_ts": to_utc_datetime(BASE_EPOCH_S),
        "arrived_at": to_utc_datetime(BASE_EPOCH_S + 30),
        **overrides,
    }


def make_encounter_reports(
    epoch_seconds: int, icao: str = "A", icao2: str = "B"
) -> list[dict]:
    """Build reports for two aircraft that are 111 m apart at the given time."""
    return [
        make_report(icao, make_trail_point(10.0, 20.0, epoch_seconds)),
        make_report(icao2, make_trail_point(10.001, 20.0, epoch_seconds)),
    ]


def make_file_body(reports: Iterable[dict]) -> str:
    """Serialize reports as the JSON body of a minute file."""
    feed_records = [
        {field: row[name] for field, name in FEED_FIELDS.items() if name in row}
        for row in reports
    ]
    return json.dumps({"acList": feed_records}, indent=1)


def make_file_path(minute: int) -> str:
    return to_utc_datetime(minute).strftime("%Y-%m-%d/%Y-%m-%d-%H%MZ.json")


def make_delivery(
    file_id: int, minute: int, content: Iterable[dict] | str | None, **overrides: object
) -> dict:
    """Build an on-time file delivery row from reports or a raw body."""
    return {
        "file_id": file_id,
        "feed_id": 1,
        "file_path": make_file_path(minute),
        "arrived_at": to_utc_datetime(minute + 30),
        "body": (
            content
            if content is None or isinstance(content, str)
            else make_file_body(content)
        ),
        **overrides,
    }


def write_raw_file(base_dir: Path, minute: int, content: Iterable[dict] | str) -> None:
    """Write reports or a raw body to a minute file in its daily directory."""
    path = base_dir / make_file_path(minute)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        content if isinstance(content, str) else make_file_body(content),
        encoding="utf-8",
    )


def make_encounter(
    icao: str,
    icao2: str,
    pos_time: int = BASE_EPOCH_S,
    distance: float = 0.5,
    **overrides: object,
) -> dict:
    """Build an encounter log row with all required columns populated."""
    return {
        "icao": icao,
        "reg": f"R-{icao}",
        "alt": 5000,
        "lat": 10.0,
        "lon": 20.0,
        "pos_time": pos_time,
        "icao2": icao2,
        "reg2": f"R-{icao2}",
        "alt2": 5100,
        "lat2": 10.001,
        "lon2": 20.0,
        "pos_time2": pos_time,
        "alt_diff": 100,
        "distance": distance,
        **overrides,
    }


def make_airport(
    airport_id: int, lat: float | None, lon: float | None, elevation: int | None = 0
) -> dict:
    return {
        "airport_id": airport_id,
        "code": f"X{airport_id}",
        "lat": lat,
        "lon": lon,
        "elevation": elevation,
    }


def great_circle_km(lat: float, lon: float, lat2: float, lon2: float) -> float:
    """Compute the distance from the chord between two unit vectors, independently of the library's formula."""

    def to_unit_vector(latitude: float, longitude: float) -> tuple[float, float, float]:
        latitude = math.radians(latitude)
        longitude = math.radians(longitude)
        return (
            math.cos(latitude) * math.cos(longitude),
            math.cos(latitude) * math.sin(longitude),
            math.sin(latitude),
        )

    return (
        2
        * 6372.8
        * math.asin(
            min(
                1.0, math.dist(to_unit_vector(lat, lon), to_unit_vector(lat2, lon2)) / 2
            )
        )
    )
