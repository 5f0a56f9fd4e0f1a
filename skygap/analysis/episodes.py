"""Sessionize each pair's per-second encounters into episodes, so a continuous encounter counts once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, hypot, lit, struct, when

from skygap.functions.geo import relative_velocity, signed_angle_diff
from skygap.functions.numbers import is_finite
from skygap.functions.ordering import unordered_pair
from skygap.operators.timeline import sessionize
from skygap.rules import EPISODE_GAP_S
from skygap.schemas import UNORDERED_PAIR_KEY

EPISODE_KEY = (*UNORDERED_PAIR_KEY, "start_time")
# Heading differences below the first threshold are same-direction; those above the second are head-on.
SAME_DIRECTION_DEG, HEAD_ON_DEG = 45, 135


def find_episodes(log: DataFrame, gap_s: int = EPISODE_GAP_S) -> DataFrame:
    """Return one row per episode of an aircraft pair. Episodes continue across midnight and changes in pair order."""
    per_second = log.groupBy(*unordered_pair(), "pos_time").agg(
        lit(1).alias("seconds"),
        struct(F.min("distance").alias("distance"), "pos_time").alias("closest"),
        F.min("alt_diff").alias("min_alt_diff"),
    )
    aggregations = {"seconds": F.sum, "closest": F.min, "min_alt_diff": F.min}
    return sessionize(per_second, UNORDERED_PAIR_KEY, gap_s, aggregations).selectExpr(
        *EPISODE_KEY,
        "end_time",
        "seconds",
        "closest.distance AS min_distance",
        "min_alt_diff",
        "closest.pos_time AS closest_time",
    )


def get_episode_motion(log: DataFrame, gap_s: int = EPISODE_GAP_S) -> DataFrame:
    """Return each episode's relative motion, taken from the closest row that has both headings and speeds."""
    motion_columns = ("trak", "trak2", "spd", "spd2")
    per_second = log.groupBy(*unordered_pair(), "pos_time").agg(
        F.min(
            when(
                is_finite(*motion_columns),
                struct("distance", "pos_time", *motion_columns),
            )
        ).alias("closest")
    )
    angle = col("angle")
    course = (
        when(angle.isNull(), "unknown")
        .when(angle < SAME_DIRECTION_DEG, "same_direction")
        .when(angle > HEAD_ON_DEG, "head_on")
        .otherwise("crossing")
    )
    return (
        sessionize(per_second, UNORDERED_PAIR_KEY, gap_s, {"closest": F.min})
        .select(*EPISODE_KEY, "closest.*")
        .select(
            *EPISODE_KEY,
            F.round(F.abs(signed_angle_diff("trak", "trak2")), 1).alias("angle"),
            F.round(hypot(*relative_velocity()), 1).alias("relative_speed"),
        )
        .withColumn("course", course)
    )
