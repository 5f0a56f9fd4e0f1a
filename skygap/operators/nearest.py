"""Find each point's nearest site, at any distance, without a cross join.

The globe is divided into small grid patches. Candidate nearest sites are computed once for each
patch that contains a point, and each point is then compared only with its patch's candidates.
The number of patches is fixed, so the candidate search does not grow with the number of points.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, lit, struct, when

from skygap.functions.geo import (
    EARTH_RADIUS_KM,
    KM_PER_DEGREE,
    cartesian_km,
    haversine_km,
    is_valid_lat_lon,
)
from skygap.operators.lookup import lookup_join

_PATCHES_PER_DEGREE = 4
_PATCH_DIAGONAL_KM = math.sqrt(2) * KM_PER_DEGREE / _PATCHES_PER_DEGREE
# Sites are indexed in cubes of these widths; the widest contains the whole Earth.
_CUBE_WIDTHS_KM = [64 * 2**level for level in range(9)]

_PATCH = ["patch_lat", "patch_lon"]
_CUBE = ["width", "cube0", "cube1", "cube2"]


def nearest_candidates(
    points: DataFrame, sites: DataFrame, tolerance_km: float = 0.0
) -> DataFrame:
    """Join each point to a few candidate sites, including all within ``tolerance_km`` of the minimum distance.

    Args:
        points: Rows with ``lat`` and ``lon``. Those with invalid coordinates or no match are kept with nulls.
        sites: Rows with ``site_lat`` and ``site_lon``. Those with invalid coordinates are ignored.

    Returns:
        The columns of both inputs, plus the distance ``site_km``.
    """
    centres = {
        f"patch_{name}": when(
            is_valid_lat_lon(),
            (floor(col(name) * _PATCHES_PER_DEGREE) + 0.5) / _PATCHES_PER_DEGREE,
        )
        for name in ("lat", "lon")
    }
    points_with_patch = points.withColumns(centres)
    patches = points_with_patch.select(*_PATCH).dropna().distinct()
    candidates = _find_patch_candidates(
        patches,
        sites.filter(is_valid_lat_lon("site_lat", "site_lon")),
        _PATCH_DIAGONAL_KM + tolerance_km,
    )
    return (
        lookup_join(points_with_patch, candidates, _PATCH, "left")
        .drop(*_PATCH)
        .withColumn("site_km", haversine_km("lat", "lon", "site_lat", "site_lon"))
    )


def _find_patch_candidates(
    patches: DataFrame, sites: DataFrame, margin_km: float
) -> DataFrame:
    """Return the sites at most ``margin_km`` further from each patch's centre than its nearest site."""
    distance_km = haversine_km(*_PATCH, "site_lat", "site_lon")
    indexed_sites = _explode_to_cubes(sites, "site_lat", "site_lon")

    # Any one site from each cube containing a centre gives an upper bound on the distance to the nearest site.
    representatives = indexed_sites.groupBy(*_CUBE).agg(
        F.min(struct("site_lat", "site_lon")).alias("site")
    )
    patch_bounds = (
        _explode_to_cubes(patches, *_PATCH)
        .join(representatives.select(*_CUBE, "site.*"), _CUBE)
        .groupBy(*_PATCH)
        .agg((F.min(distance_km) + margin_km).alias("bound"))
    )

    width_cases = " ".join(
        f"WHEN bound <= {width} THEN {width}" for width in _CUBE_WIDTHS_KM
    )
    search_cubes = patch_bounds.selectExpr(
        "*", f"CASE {width_cases} ELSE {_CUBE_WIDTHS_KM[-1]} END AS width"
    )
    for cube_col, coord in zip(_CUBE[1:], _shifted_cartesian_sql(*_PATCH)):
        cube_range = f"sequence(floor(({coord} - bound) / width), floor(({coord} + bound) / width))"
        search_cubes = search_cubes.selectExpr(
            "*", f"explode({cube_range}) AS {cube_col}"
        )
    return (
        search_cubes.join(indexed_sites, _CUBE)
        .withColumn("km", distance_km)
        .filter("km <= bound")
        .withColumn("least_km", F.min("km").over(Window.partitionBy(*_PATCH)))
        .filter(col("km") <= col("least_km") + margin_km)
        .select(*_PATCH, *sites.columns)
    )


def _shifted_cartesian_sql(lat: str, lon: str) -> list[str]:
    """Build SQL for Cartesian coordinates shifted to be positive, so that one cube can contain them all."""
    return [
        f"{coord} + {math.ceil(EARTH_RADIUS_KM)}" for coord in cartesian_km(lat, lon)
    ]


def _explode_to_cubes(df: DataFrame, lat: str, lon: str) -> DataFrame:
    cube_exprs = [
        f"floor(({coord}) / width) AS {cube_col}"
        for cube_col, coord in zip(_CUBE[1:], _shifted_cartesian_sql(lat, lon))
    ]
    return df.withColumn("width", explode(lit(_CUBE_WIDTHS_KM))).selectExpr(
        "*", *cube_exprs
    )
