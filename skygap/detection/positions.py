"""Extract one valid position per aircraft and second from aircraft records."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from skygap.functions.geo import is_valid_lat_lon
from skygap.operators.columns import with_columns_no_pushdown
from skygap.operators.ranking import first_per_group
from skygap.rules import DEFAULT_RULES, Rules
from skygap.schemas import POSITION_FIX_COLUMNS, POSITION_SCHEMA, POSITION_KEY

# Maps each required field to the SQL predicate that checks it is present.
REQUIRED_FIELDS = {
    "icao": "icao IS NOT NULL",
    "reg": "reg IS NOT NULL",
    "alt": "alt IS NOT NULL",
    "lat": "lat IS NOT NULL AND NOT isnan(lat)",
    "lon": "lon IS NOT NULL AND NOT isnan(lon)",
    "pos_time_ms": "pos_time_ms IS NOT NULL",
    "trail": "trail IS NOT NULL",
}
IS_COMPLETE_RECORD = " AND ".join(REQUIRED_FIELDS.values())
IS_COMPLETE_POINT = (
    "alt IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND pos_time IS NOT NULL"
)

# A trail is a flat array with these four fields per point.
POINT_FIELDS = ("lat", "lon", "millis", "feet")
POINT_SIZE = len(POINT_FIELDS)
# Includes an incomplete last point; an empty trail counts as one point.
POINT_COUNT_SQL = f"greatest(ceil(size(trail) / {POINT_SIZE}), 1)"

# Sort order (ascending, nulls last) for deduplicating points with the same address and second.
POINT_DEDUP_ORDER = (
    "point_no",
    *(name for name in POSITION_SCHEMA.names if name not in POSITION_KEY),
)

# Columns that each point inherits from its parent record.
_ATTRIBUTE_COLUMNS = [
    name
    for name in POSITION_SCHEMA.names
    if name not in ("alt", "lat", "lon", "pos_time")
]

# Pads the trail so the missing fields of an incomplete last point are forward-filled from the previous point.
_PADDED_TRAIL_SQL = """CASE
    WHEN size(trail) < 4 THEN concat(trail, array_repeat(NULL, 4))
    WHEN size(trail) % 4 > 0 THEN concat(trail, slice(trail, -4, 3))
    ELSE trail END"""


def missing_required_fields() -> Column:
    """Return the comma-separated names of missing required fields; empty for a complete record."""
    missing_names = ", ".join(
        f"if({is_present}, NULL, '{name}')"
        for name, is_present in REQUIRED_FIELDS.items()
    )
    return expr(f"concat_ws(',', {missing_names})")


def trail_field_sql(name: str, point_no: str = "point_no") -> str:
    """Return SQL that reads one of the ``POINT_FIELDS`` from a ``trail`` point; null if out of bounds."""
    return f"get(trail, ({point_no}) * {POINT_SIZE} + {POINT_FIELDS.index(name)})"


def is_reading(number: str, limit: float = math.inf) -> str:
    """Return SQL checking that a value is nonzero with magnitude below ``limit``. Feeds use zero for missing values."""
    return f"({number} != 0 AND abs({number}) < double('{limit}'))"


def trail_points(
    records: DataFrame, keep: Sequence[str] = (), whole_only: bool = False
) -> DataFrame:
    """Explode complete records into one row per trail point, with ``keep``, ``point_no`` and the position columns.

    Each point replaces the record's own position, and invalid readings become null. Missing fields
    of an incomplete last point are forward-filled from the previous point, or default to 0 if there
    is none; ``whole_only`` drops incomplete points instead.
    """
    # Pad the trail once per record to keep the per-point code small.
    trail_sql = "trail" if whole_only else _PADDED_TRAIL_SQL
    points = (
        records.filter(IS_COMPLETE_RECORD)
        .selectExpr(
            *keep,
            *_ATTRIBUTE_COLUMNS,
            "size(trail) AS numbers",
            f"{trail_sql} AS trail",
        )
        .selectExpr(
            "*",
            f"posexplode(array_repeat(true, int(size(trail) DIV {POINT_SIZE}))) AS (point_no, _)",
        )
        .selectExpr(
            "*", *(f"{trail_field_sql(name)} AS {name}" for name in POINT_FIELDS)
        )
    )
    position_exprs = {
        "lat": _measurement_sql("lat"),
        "lon": _measurement_sql("lon"),
        "alt": _measurement_sql("feet", whole_units_of=1),
    }
    return with_columns_no_pushdown(
        points, pos_time=_measurement_sql("millis", whole_units_of=1000)
    ).selectExpr(
        *keep,
        "point_no",
        *(
            f"{position_exprs[name]} AS {name}" if name in position_exprs else name
            for name in POSITION_SCHEMA.names
        ),
    )


def _measurement_sql(number: str, whole_units_of: int | None = None) -> str:
    """Return SQL for a validated point field, optionally truncated to whole units that must fit in a bigint."""
    if whole_units_of:
        is_valid = is_reading(number, 2.0**63 * whole_units_of)
        value = f"bigint({number} / {whole_units_of})"
    else:
        is_valid, value = is_reading(number), number
    return f"CASE WHEN {is_valid} THEN {value} WHEN numbers <= {POINT_FIELDS.index(number)} THEN 0 END"


def deduplicate_points(
    points: DataFrame,
    scope: Sequence[str] = (),
    columns: Sequence[str] = POSITION_SCHEMA.names,
) -> DataFrame:
    """Keep the top-ranked point per ``scope``, address and second, selecting ``scope`` and ``columns``.

    Sort keys after the last requested column cannot affect the result, so they are neither read nor shuffled.
    """
    last_index = max(
        POINT_DEDUP_ORDER.index(name) for name in columns if name not in POSITION_KEY
    )
    order_by = [f"{name} NULLS LAST" for name in POINT_DEDUP_ORDER[: last_index + 1]]
    return first_per_group(points, [*scope, *POSITION_KEY], order_by).selectExpr(
        *scope, *columns
    )


def filter_airborne(points: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Keep complete points above the altitude floor."""
    return points.filter(f"{IS_COMPLETE_POINT} AND alt > {rules.floor_ft}")


def extract_airborne_positions(
    records: DataFrame,
    scope: Sequence[str] = (),
    rules: Rules = DEFAULT_RULES,
    columns: Sequence[str] = POSITION_SCHEMA.names,
) -> DataFrame:
    """Extract one airborne position per address and second from the records' trails.

    Deduplication runs before filtering, so an invalid point can displace a valid one with the same key.

    Args:
        scope: Additional record columns to include in the deduplication key.
        columns: Position columns to return; must include ``schemas.POSITION_FIX_COLUMNS``.
    """
    return filter_airborne(
        deduplicate_points(trail_points(records, scope), scope, columns), rules
    )


def extract_airborne_fixes(
    records: DataFrame, *extra_columns: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return address, time, coordinates, altitude and ``extra_columns`` for airborne positions with valid coordinates."""
    return extract_airborne_positions(
        records, rules=rules, columns=[*POSITION_FIX_COLUMNS, *extra_columns]
    ).filter(is_valid_lat_lon())
