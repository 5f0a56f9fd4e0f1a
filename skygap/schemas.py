"""Schemas and key columns of the tables that the library reads and writes."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
SMALL = IntegerType()
WHOLE = LongType()
REAL = DoubleType()
DAY, INSTANT = DateType(), TimestampType()


def struct_of(**fields: DataType) -> StructType:
    """Build a struct of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def second(name: str) -> str:
    """Return the corresponding column name for the second aircraft in a pair."""
    return f"{name}2"


SNAPSHOT_FILE_SCHEMA = struct_of(
    file_id=WHOLE, feed_id=WHOLE, file_path=TEXT, arrived_at=INSTANT, body=TEXT
)

RECORD_SCHEMA = struct_of(
    icao=TEXT,
    reg=TEXT,
    callsign=TEXT,
    trail=ArrayType(REAL),
    alt=WHOLE,
    lat=REAL,
    lon=REAL,
    pos_time_ms=WHOLE,
    trak=REAL,
    spd=REAL,
    origin=TEXT,
    destination=TEXT,
    ac_type=TEXT,
)

REPORT_SCHEMA = StructType(
    [*RECORD_SCHEMA, *struct_of(snapshot_ts=INSTANT, arrived_at=INSTANT)]
)

POSITION_SCHEMA = struct_of(
    icao=TEXT,
    reg=TEXT,
    callsign=TEXT,
    alt=WHOLE,
    lat=REAL,
    lon=REAL,
    pos_time=WHOLE,
    trak=REAL,
    spd=REAL,
    origin=TEXT,
    destination=TEXT,
    ac_type=TEXT,
)

ENCOUNTER_SCHEMA = StructType(
    [
        *POSITION_SCHEMA,
        *(StructField(second(field.name), field.dataType) for field in POSITION_SCHEMA),
        *struct_of(alt_diff=WHOLE, distance=REAL),
    ]
)

AIRPORT_SCHEMA = struct_of(
    airport_id=WHOLE, code=TEXT, airport_name=TEXT, lat=REAL, lon=REAL, elevation=WHOLE
)

AIRPORT_LINE_SCHEMA = struct_of(line_no=WHOLE, line_text=TEXT)

MAP_REQUEST_SCHEMA = struct_of(
    request_id=WHOLE,
    requested_at=INSTANT,
    kind=TEXT,
    lat=REAL,
    lon=REAL,
    day_text=TEXT,
    icao=TEXT,
    icao2=TEXT,
    is_other=BooleanType(),
    term=TEXT,
)

PAIR_REVIEW_SCHEMA = struct_of(
    review_id=WHOLE, icao=TEXT, icao2=TEXT, utc_day=DAY, verdict=TEXT
)

# A directed pair has the southern aircraft first; an unordered pair has the lower ICAO address first.
PAIR_KEY = ("icao", "icao2")
UNORDERED_PAIR_KEY = ("icao_a", "icao_b")
ENCOUNTER_KEY = (*PAIR_KEY, "pos_time")
POSITION_KEY = ("icao", "pos_time")
# The position key and coordinates, without the descriptive columns.
POSITION_FIX_COLUMNS = (*POSITION_KEY, "lat", "lon", "alt")
# Position and encounter columns that can be null.
OPTIONAL_COLUMNS = frozenset(
    name
    for base_name in ("callsign", "trak", "spd", "origin", "destination", "ac_type")
    for name in (base_name, second(base_name))
)
