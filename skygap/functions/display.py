"""String formatting and normalization for map markers, reports and search."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    convert_timezone,
    day,
    expr,
    format_string,
    hour,
    lit,
    minute,
    month,
    second,
    timestamp_add,
    translate,
    trim,
    year,
)

from skygap.functions.times import DAY_S, utc_day


def null_if_empty(text: str) -> Column:
    """Convert empty strings to null. Whitespace-only strings are preserved."""
    return expr(f"nullif({text}, '')")


def aircraft_title(callsign: str, reg: str) -> Column:
    """Return an aircraft's map label: its callsign, falling back to its registration."""
    return coalesce(null_if_empty(callsign), reg)


def search_form(text: Column | str) -> Column:
    """Normalize text for search by trimming spaces and uppercasing ASCII letters only."""
    return translate(trim(text), string.ascii_lowercase, string.ascii_uppercase)


def time_text(epoch_seconds: str = "pos_time", zone: str = "UTC") -> Column:
    """An epoch second on the clocks of ``zone``, like ``1/1/20 07:05:09``."""
    day_start = utc_day(epoch_seconds).cast("timestamp_ntz")
    utc_ts = timestamp_add("SECOND", expr(f"pmod({epoch_seconds}, {DAY_S})"), day_start)
    local_ts = convert_timezone(lit("UTC"), lit(zone), utc_ts)
    parts = (
        month(local_ts),
        day(local_ts),
        year(local_ts) % 100,
        hour(local_ts),
        minute(local_ts),
        second(local_ts),
    )
    return format_string("%d/%d/%02d %02d:%02d:%02d", *parts)


def format_coordinate(value: str, decimals: int) -> Column:
    """Format a coordinate rounded to ``decimals`` decimal places (1 to 9).

    Spark's own formatting rounds the shortest decimal representation, so 37.12345 becomes 37.1235
    even though that double is just below the midpoint. Splitting the value into high and low parts
    keeps both products exact, so rounding uses the exact binary value, as browsers do.
    """
    magnitude, scale = f"abs({value})", 10**decimals
    high_part = f"double(float({magnitude}))"
    scaled_floor = f"floor({magnitude} * {scale})"
    midpoint_offset = f"({high_part} * {scale} - ({scaled_floor} + 0.5D)) + ({magnitude} - {high_part}) * {scale}"
    rounded = f"({scaled_floor} + double({midpoint_offset} >= 0)) / {scale}"
    return expr(
        f"format_string('%s%.{decimals}f', if({value} < 0, '-', ''), {rounded})"
    )


def position_text(lat: str = "lat", lon: str = "lon", decimals: int = 4) -> Column:
    """Format a latitude/longitude pair, e.g. ``37.3200, -122.0527``."""
    return concat(
        format_coordinate(lat, decimals), lit(", "), format_coordinate(lon, decimals)
    )
