"""Format encounters and pair summaries for display: map markers, the report and map tiles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, count, expr, inline, lit, struct

from skygap.functions.display import position_text, time_text, aircraft_title
from skygap.functions.geo import mercator_tile
from skygap.functions.numbers import km_to_rounded_metres
from skygap.schemas import PAIR_KEY

PROFILE_URL = "https://registry.example/aircraft?icao24="
# Approximate latitude limit of the Web Mercator projection.
MAX_TILE_LAT = 85


def markers(encounters: DataFrame, zone: str = "UTC") -> DataFrame:
    """Build two markers per encounter or pair summary: blue for the first aircraft, red for the second.

    Each marker lists its own aircraft first. Only the blue marker includes the distance and time.
    """
    first_marker = _build_marker(
        "", "2", "blue", km_to_rounded_metres("distance"), time_text(zone=zone)
    )
    second_marker = _build_marker(
        "2", "", "red", lit(None).cast("bigint"), lit(None).cast("string")
    )
    return encounters.select(inline(array(first_marker, second_marker)))


def _build_marker(
    suffix: str, other_suffix: str, color: str, distance_m: Column, time_text: Column
) -> Column:
    """Build the marker struct for the aircraft whose column names end in ``suffix``."""
    fields = {
        "is_other": lit(bool(suffix)),
        "icao": col(f"icao{suffix}"),
        "icao2": col(f"icao{other_suffix}"),
        "callsign": col(f"callsign{suffix}"),
        "reg": col(f"reg{suffix}"),
        "reg2": col(f"reg{other_suffix}"),
        "title": aircraft_title(f"callsign{suffix}", f"reg{suffix}"),
        "latitude": col(f"lat{suffix}"),
        "longitude": col(f"lon{suffix}"),
        "rotation": col(f"trak{suffix}"),
        "color": lit(color),
        "distance_m": distance_m,
        "time_text": time_text,
    }
    return struct(*(value.alias(name) for name, value in fields.items()))


def report(
    rows: DataFrame,
    zone: str = "UTC",
    profile_url: str = PROFILE_URL,
    link_by: str = "reg",
) -> DataFrame:
    """Format pair summaries or encounters for the table below the map, preserving row order.

    To match the map, the first aircraft is linked by registration and the second by ICAO address;
    ``link_by="icao"`` links both by address. ``pairs_found`` is the report's total row count.
    """
    num_points = (
        col("num_points") if "num_points" in rows.columns else lit(None).cast("bigint")
    )
    return rows.select(
        *PAIR_KEY,
        *("callsign", "reg", "alt", "ac_type", "callsign2", "reg2", "alt2", "ac_type2"),
        position_text().alias("position_text"),
        km_to_rounded_metres("distance").alias("distance_m"),
        "alt_diff",
        time_text(zone=zone).alias("time_text"),
        num_points.alias("num_points"),
        concat(lit(profile_url), link_by).alias("link"),
        concat(lit(profile_url), "icao2").alias("link2"),
        rows.agg(count("*")).scalar().alias("pairs_found"),
    )


def aggregate_by_tile(encounters: DataFrame, max_zoom: int = 12) -> DataFrame:
    """Compute row count, distinct directed pairs and minimum distance per Web Mercator tile.

    Covers zoom levels 0 to ``max_zoom``. Encounters are pre-aggregated by pair and tile at the highest
    zoom; each lower level is derived by halving the tile coordinates.
    """
    tile_key = ("zoom", "tile_x", "tile_y")
    aggregations = F.sum("num_points").alias("num_points"), F.min("min_distance").alias(
        "min_distance"
    )
    return (
        encounters.filter(
            f"lat BETWEEN {-MAX_TILE_LAT} AND {MAX_TILE_LAT} AND lon BETWEEN -180 AND 180"
        )
        .groupBy(*mercator_tile(max_zoom), *PAIR_KEY)
        .agg(count("*").alias("num_points"), F.min("distance").alias("min_distance"))
        .selectExpr("*", f"explode(sequence(0, {max_zoom})) AS zoom")
        .withColumns(
            {
                name: expr(f"shiftright({name}, {max_zoom} - zoom)")
                for name in ("tile_x", "tile_y")
            }
        )
        .groupBy(*tile_key, *PAIR_KEY)
        .agg(*aggregations)
        .groupBy(*tile_key)
        .agg(*aggregations, count("*").alias("pairs"))
        .select(*tile_key, "num_points", "pairs", "min_distance")
    )
