"""UTC date and epoch time helpers, independent of the session time zone."""

import re
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, expr, unix_date, when

from skygap.functions.numbers import as_column, floor_div

MINUTE_S = 60
HOUR_S = 3600
DAY_S = 86_400

# Year-month-day, with optional zero padding for month and day.
_DAY_PATTERN = "([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})"
_EPOCH = date(1970, 1, 1)


def parse_day(day: date | str | None, padded: bool = True) -> date:
    """Parse a ``YYYY-MM-DD`` date; with ``padded=False``, ``2019-6-1`` is also accepted.

    Raises:
        ValueError: If ``day`` is missing, malformed or not a valid calendar date.
    """
    match = re.fullmatch(_DAY_PATTERN, str(day))
    if not match or (padded and len(match[0]) != len("YYYY-MM-DD")):
        raise ValueError(f"expected a day as YYYY-MM-DD, got {day!r}")
    try:
        return date(*map(int, match.groups()))
    except ValueError as error:
        raise ValueError(f"{day!r} is not a real day: {error}") from None


def try_parse_day(text: Column | str) -> Column:
    """Parse a year-month-day string; null for any other format or an invalid date."""
    text = as_column(text)
    return when(text.rlike(rf"\A(?!0000){_DAY_PATTERN}\z"), text.try_cast("date"))


def day_bounds(day: date) -> tuple[int, int]:
    """Return the first and last epoch second of a UTC day."""
    start = (day - _EPOCH).days * DAY_S
    return start, start + DAY_S - 1


def day_start_epoch(day: Column | str) -> Column:
    """Return the start of a UTC day in epoch seconds."""
    return unix_date(day).cast("bigint") * DAY_S


def utc_day(epoch_seconds: str = "pos_time") -> Column:
    """Convert epoch seconds to a UTC date aliased as ``utc_day``; null outside the supported date range."""
    return date_from_unix_date(floor_div(epoch_seconds, DAY_S).try_cast("int")).alias(
        "utc_day"
    )


def utc_hour(epoch_seconds: str) -> Column:
    """Extract the UTC hour (0 to 23) from epoch seconds, aliased as ``utc_hour``."""
    return expr(f"int(pmod({epoch_seconds}, {DAY_S}) DIV {HOUR_S}) AS utc_hour")


def is_between_epoch_and_now(epoch_seconds: str = "pos_time") -> Column:
    """Check that a timestamp is between the Unix epoch and the query start time."""
    return expr(f"{epoch_seconds} BETWEEN 0 AND unix_seconds(current_timestamp())")


def delivery_delay_s() -> Column:
    """Return the delay from ``snapshot_ts`` to ``arrived_at`` in fractional seconds."""
    return expr("(unix_micros(arrived_at) - unix_micros(snapshot_ts)) / 1e6")
