"""Predict an aircraft's type from its flight characteristics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, right

from skygap.detection.positions import POINT_SIZE, is_reading, trail_field_sql
from skygap.functions.numbers import finite
from skygap.learning.classifier import Classifier
from skygap.rules import SHARED_ADDRESS
from skygap.storage.folders import checkpoint
from skygap.storage.warehouse import Warehouse

# ICAO addresses that end in one of these suffixes form the holdout set.
HOLDOUT_SUFFIXES = ("D", "E", "F")

FEATURES = {
    "top_spd": "max(spd)",
    "mean_spd": "avg(spd)",
    "least_spd": "min(spd)",
    "top_alt": "max(alt)",
    "mean_alt": "avg(alt)",
    "ft_per_knot": "try_divide(avg(alt), avg(spd))",
    "mean_climb": "avg(climb)",
    "mean_abs_climb": "avg(abs(climb))",
    "straightness": "hypot(avg(sin(radians(trak))), avg(cos(radians(trak))))",
}
MODEL = Classifier("aircraft_types", tuple(FEATURES), depth=8)


def build_aircraft_features(records: DataFrame) -> DataFrame:
    """Compute ``FEATURES`` per ICAO address, excluding the shared address.

    ``known_type`` is set only if the address's records agree on a single type.
    """
    last_index_sql = f"int(size(trail) DIV {POINT_SIZE}) - 1"
    endpoint_fields = [
        trail_field_sql(name, point_index)
        for point_index in ("0", last_index_sql)
        for name in ("millis", "feet")
    ]
    first_ms, first_ft, last_ms, last_ft = endpoint_fields
    feet_per_s = f"try_divide({last_ft} - {first_ft}, {last_ms} - {first_ms}) * 1000"
    climb_rate = F.expr(
        f"if({' AND '.join(map(is_reading, endpoint_fields))}, {feet_per_s}, NULL)"
    )
    return (
        records.filter(col("icao") != SHARED_ADDRESS)
        .withColumns(
            {"spd": finite("spd"), "trak": finite("trak"), "climb": climb_rate}
        )
        .groupBy("icao")
        .agg(
            F.expr("if(min(ac_type) = max(ac_type), min(ac_type), NULL) AS known_type"),
            *(F.expr(f"{expr} AS {name}") for name, expr in FEATURES.items()),
        )
    )


def predict_aircraft_types(records: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Train on addresses of known type outside the holdout set, and predict a type for every address.

    Holdout accuracy is logged and appended to ``model_scores``.
    """
    is_holdout = right("icao", lit(1)).isin(*HOLDOUT_SUFFIXES)
    features = checkpoint(
        build_aircraft_features(records).withColumn("held_out", is_holdout)
    )
    MODEL.train(
        features.filter("known_type IS NOT NULL AND NOT held_out"),
        "known_type",
        warehouse,
    )
    predictions = MODEL.predict(features, warehouse)
    MODEL.score(
        predictions.filter("known_type IS NOT NULL AND held_out"),
        "known_type",
        warehouse,
    )
    return predictions.selectExpr(
        "icao", "known_type", "held_out", "predicted AS predicted_type"
    )
