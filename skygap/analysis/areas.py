"""Answer area requests in batch, returning the pair count and the closest pair for each map view.

Requests and encounters are skewed towards the same airspace, so a row-level join would approach a cross
product. Views are instead answered together from per-tile prefix sums. Each log row is replicated to about
four tiles for its day and four for the all-days period, regardless of how many views contain it.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, unix_date, when

from skygap.analysis.pairs import ALL_DAYS, MAX_VIEW_PAIRS, VIEW_HALF_WIDTH_DEG
from skygap.analysis.requests import get_requests_by_kind
from skygap.functions.numbers import floor_div, is_finite
from skygap.functions.times import DAY_S, try_parse_day, is_between_epoch_and_now
from skygap.operators.lookup import lookup_join
from skygap.operators.quadrants import aggregate_points_in_squares
from skygap.schemas import PAIR_KEY
from skygap.storage.folders import checkpoint

# A view with at most this many nearby rows scans them directly instead of using prefix sums.
SPARSE_CELL_ROWS = 64
# A period is a UTC day number, or this out-of-range sentinel for all days.
_ALL_DAYS_PERIOD = 2**62

_VIEW_KEY = ("period", "centre_x", "centre_y")


def answer_area_requests(
    requests: DataFrame,
    log: DataFrame,
    limit: int = MAX_VIEW_PAIRS,
    sparse_rows: int = SPARSE_CELL_ROWS,
) -> DataFrame:
    """Return ``is_valid``, ``pairs_found`` (capped at ``limit``) and the closest pair in view for each area request."""
    day_number = unix_date(try_parse_day("day_text"))
    period = when(col("day_text") == ALL_DAYS, _ALL_DAYS_PERIOD).otherwise(day_number)
    area_requests = get_requests_by_kind(
        requests, "area", "lat", "lon", "day_text"
    ).select(
        "request_id",
        when(is_finite("lat", "lon"), period).alias("period"),
        col("lon").alias("centre_x"),
        col("lat").alias("centre_y"),
    )
    views = checkpoint(
        area_requests.filter("period IS NOT NULL").select(*_VIEW_KEY).distinct()
    )
    view_stats = aggregate_points_in_squares(
        _expand_by_period(log),
        views,
        ["period"],
        PAIR_KEY,
        "distance",
        VIEW_HALF_WIDTH_DEG,
        sparse_rows,
    )
    return lookup_join(area_requests, view_stats, _VIEW_KEY, "left").selectExpr(
        "request_id",
        "period IS NOT NULL AS is_valid",
        f"if(period IS NOT NULL, least({limit}, coalesce(found, 0)), NULL) AS pairs_found",
        "least.icao",
        "least.icao2",
        "least.distance",
    )


def _expand_by_period(log: DataFrame) -> DataFrame:
    """Explode each log row into one row for its own day and one for the all-days period."""
    periods = array(
        floor_div("pos_time", DAY_S), when(is_between_epoch_and_now(), _ALL_DAYS_PERIOD)
    )
    return (
        log.filter(is_finite("lat", "lon"))
        .withColumn("period", explode(periods))
        .filter("period IS NOT NULL")
        .selectExpr("period", "lon AS x", "lat AS y", *PAIR_KEY, "distance")
    )
