"""Derive course, climb rate and turn rate from consecutive aircraft positions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, lag, struct, when

from skygap.analysis.tracks import step_km
from skygap.functions.geo import bearing, signed_angle_diff
from skygap.operators.columns import with_columns_no_pushdown
from skygap.operators.timeline import (
    BLOCK,
    explode_to_overlapping_blocks,
    is_in_own_block,
)
from skygap.rules import MAX_FT_PER_S, MAX_KM_PER_S

MAX_STEP_S = 60
# Below this step length, the bearing is mostly noise.
MIN_COURSE_KM = 0.05


def compute_motion_steps(fixes: DataFrame) -> DataFrame:
    """Return the fixes that are a plausible step from the same address's previous fix, with that step's motion.

    ``course`` is null for short steps, ``climb`` is in feet per second, and ``turn`` is the rate of course
    change since the previous step, in degrees per second (positive to the right).
    """
    block_window = Window.partitionBy("icao", BLOCK).orderBy("pos_time")
    fixes_with_previous = explode_to_overlapping_blocks(
        fixes, 2 * MAX_STEP_S
    ).withColumn(
        "previous", lag(struct("pos_time", "lat", "lon", "alt")).over(block_window)
    )
    course = bearing("previous.lat", "previous.lon", "lat", "lon")
    plausible_steps = (
        with_columns_no_pushdown(
            fixes_with_previous,
            step_km=step_km(),
            step_ft="alt - previous.alt",
            step_s="pos_time - previous.pos_time",
        )
        .filter(f"step_s <= {MAX_STEP_S}")
        .filter(
            f"step_km <= {MAX_KM_PER_S}D * (step_s + 1) AND abs(step_ft) <= {MAX_FT_PER_S} * (step_s + 1)"
        )
        .withColumn("course", when(col("step_km") >= MIN_COURSE_KM, course))
    )
    turn_rate = signed_angle_diff("before.course", "course") / expr(
        "(before.step_s + step_s) / 2"
    )
    return (
        plausible_steps.withColumn(
            "before", lag(struct("pos_time", "course", "step_s")).over(block_window)
        )
        .filter(is_in_own_block())
        .select(
            *fixes.columns,
            "course",
            expr("step_ft / step_s AS climb"),
            when(expr("before.pos_time = pos_time - step_s"), turn_rate).alias("turn"),
        )
    )
