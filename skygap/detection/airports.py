"""Airport zone filtering: aircraft at low altitude over an airport are expected to be close together.

Each airport is exploded into the few grid cells that its zone overlaps, which turns the zone check
into an equi-join. There is no broadcast hint: Spark broadcasts the zones if they are below the
auto-broadcast threshold and otherwise shuffles by cell.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, greatest

from skygap.functions.numbers import is_finite
from skygap.operators.grid import TOLERANCE_FACTOR
from skygap.rules import DEFAULT_RULES, Rules

_POSITION_COLUMNS = ("lat", "lon", "alt")
_ZONE_COLUMNS = ("zone_y", "zone_x", "zone_lat", "zone_lon", "elevation")


def exclude_airport_traffic(
    pairs: DataFrame, airports: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Drop pairs whose first aircraft is inside any airport zone."""
    # Spark would push an anti join below the self-join. That would check every position instead
    # of the few pairs, and prevent the two sides of the self-join from reusing one shuffle.
    joined = pairs.join(
        _build_airport_zones(airports, rules),
        _in_zone(rules, *map(col, _POSITION_COLUMNS)),
        "left",
    )
    return joined.filter("zone_y IS NULL").drop(*_ZONE_COLUMNS)


def join_airport_zones(
    pairs: DataFrame, airports: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Join each pair to every airport zone containing its first aircraft, adding ``height`` above the airport."""
    joined = pairs.join(
        _build_airport_zones(airports, rules, "airport_id", "code"),
        _in_zone(rules, *map(col, _POSITION_COLUMNS)),
    )
    return joined.selectExpr("*", "try_subtract(alt, elevation) AS height").drop(
        *_ZONE_COLUMNS
    )


def add_airport_zone_flag(
    df: DataFrame,
    airports: DataFrame,
    flag_col: str,
    suffix: str = "",
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Add ``flag_col``, true if the aircraft whose column names end in ``suffix`` is inside any airport zone."""
    # Alias the aircraft columns, since an unqualified lat or lon in the subquery would resolve to the airport's.
    aliased_cols = {
        f"tested_{column}": col(column + suffix) for column in _POSITION_COLUMNS
    }
    outer_refs = [col(column).outer() for column in aliased_cols]
    in_any_zone = (
        _build_airport_zones(airports, rules)
        .filter(_in_zone(rules, *outer_refs))
        .exists()
    )
    return (
        df.withColumns(aliased_cols)
        .withColumn(flag_col, in_any_zone)
        .drop(*aliased_cols)
    )


def _cell_size_deg(rules: Rules) -> float:
    """Return a cell size slightly wider than a zone, so a zone overlaps at most two cells per axis."""
    return 2.5 * rules.airport_deg


def _build_airport_zones(
    airports: DataFrame, rules: Rules, *extra_cols: str
) -> DataFrame:
    """Return one row per airport and overlapped cell, skipping airports with unknown coordinates or elevation."""
    return (
        airports.filter(is_finite("lat", "lon"))
        .filter("elevation IS NOT NULL")
        .selectExpr("lat AS zone_lat", "lon AS zone_lon", "elevation", *extra_cols)
        .selectExpr(
            "*", f"explode({_overlapping_cells_sql('zone_lat', rules)}) AS zone_y"
        )
        .selectExpr(
            "*", f"explode({_overlapping_cells_sql('zone_lon', rules)}) AS zone_x"
        )
    )


def _overlapping_cells_sql(centre_col: str, rules: Rules) -> str:
    """Return a SQL expression for the array of cells that a zone overlaps along one axis."""
    half_width = rules.airport_deg * TOLERANCE_FACTOR
    cell_size = _cell_size_deg(rules)
    return f"sequence(floor(({centre_col} - {half_width}D) / {cell_size}D), floor(({centre_col} + {half_width}D) / {cell_size}D))"


def _in_zone(rules: Rules, lat: Column, lon: Column, alt: Column) -> Column:
    """Build the join condition between an aircraft position and the airport zones."""
    zone_y, zone_x, zone_lat, zone_lon, elevation = map(col, _ZONE_COLUMNS)
    return (
        (floor(lat / _cell_size_deg(rules)) == zone_y)
        & (floor(lon / _cell_size_deg(rules)) == zone_x)
        & (greatest(F.abs(lat - zone_lat), F.abs(lon - zone_lon)) <= rules.airport_deg)
        & (alt.cast("double") - elevation <= rules.airport_height_ft)
    )
