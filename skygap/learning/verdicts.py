"""Train a classifier on analysts' verdicts to distinguish real conflicts from formations, parallel approaches and echoes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import hypot

from skygap.functions.geo import relative_velocity, signed_angle_diff
from skygap.functions.ordering import unordered_pair
from skygap.functions.times import utc_day
from skygap.learning.classifier import Classifier
from skygap.operators.lookup import lookup_join
from skygap.schemas import UNORDERED_PAIR_KEY
from skygap.storage.folders import checkpoint
from skygap.storage.warehouse import Warehouse

PAIR_DAY_KEY = [*UNORDERED_PAIR_KEY, "utc_day"]
# A pair-day is in the holdout set if any of its verdicts has a ``review_id`` divisible by this value.
HOLDOUT_MODULUS = 5

# Features of a pair-day. Addresses, registrations and callsigns are deliberately excluded.
FEATURES = {
    "rows_logged": "count(*)",
    "duration_s": "double(max(pos_time)) - min(pos_time)",
    "mean_km": "avg(distance)",
    "least_km": "min(distance)",
    "spread_km": "max(distance) - min(distance)",
    "mean_alt_diff": "avg(alt_diff)",
    "mean_alt": "avg(alt)",
    "climb_ft_per_s": "regr_slope(alt, pos_time)",
    "mean_spd": "avg(spd)",
    "mean_angle": "avg(angle)",
    "mean_relative_spd": "avg(relative_spd)",
}
MODEL = Classifier("verdicts", tuple(FEATURES))


def build_pair_day_features(log: DataFrame) -> DataFrame:
    """Compute ``FEATURES`` per unordered pair and UTC day."""
    motion_cols = {
        "angle": F.abs(signed_angle_diff("trak", "trak2")),
        "relative_spd": hypot(*relative_velocity()),
    }
    return (
        log.withColumns(motion_cols)
        .groupBy(*unordered_pair(), utc_day())
        .agg(*(F.expr(f"{expr} AS {name}") for name, expr in FEATURES.items()))
    )


def classify_pair_days(
    log: DataFrame, reviews: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Train on reviewed pair-days outside the holdout set, save the model, and predict a verdict for every pair-day.

    Holdout accuracy is logged and appended to ``model_scores``.
    """
    verdicts = reviews.filter("verdict IS NOT NULL").select(
        *unordered_pair(), "utc_day", "review_id", "verdict"
    )
    holdout_flags = verdicts.groupBy(*PAIR_DAY_KEY).agg(
        F.expr(f"bool_or(review_id % {HOLDOUT_MODULUS} = 0) AS held_out")
    )
    features = (
        build_pair_day_features(log)
        .join(holdout_flags, PAIR_DAY_KEY, "left")
        .fillna({"held_out": False})
    )
    features = checkpoint(features)

    training_df = checkpoint(
        lookup_join(verdicts, features.filter("NOT held_out"), PAIR_DAY_KEY)
    )
    MODEL.train(training_df, "verdict", warehouse)
    predictions = MODEL.predict(features, warehouse).select(
        *PAIR_DAY_KEY, "held_out", "predicted", "confidence"
    )
    MODEL.score(
        lookup_join(verdicts, predictions.filter("held_out"), PAIR_DAY_KEY),
        "verdict",
        warehouse,
    )
    return predictions
