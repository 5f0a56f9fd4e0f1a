"""Compute baseline turn and climb rates, and detect encounters with anomalous manoeuvres."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from skygap.analysis.tracks import get_positions_around_encounters
from skygap.learning.motion import compute_motion_steps
from skygap.operators.lookup import lookup_join
from skygap.operators.timeline import sessionize
from skygap.rules import LEG_GAP_S, SHARED_ADDRESS
from skygap.schemas import UNORDERED_PAIR_KEY
from skygap.storage.folders import checkpoint, materialize

AREA_DEG = 5
# The baseline is this quantile of the per-aircraft peak rates.
BASELINE_QUANTILE = 0.75
# Minimum sample size for a baseline, so that no aircraft is compared mostly against itself.
MIN_AIRCRAFT = 10
# Lower bounds for the baselines: altitude quantisation and position noise alone produce these rates.
NOISE_FLOOR = {"turn": 0.5, "climb": 10.0}
# A rate of at least this multiple of the baseline counts as a manoeuvre.
ANOMALY_THRESHOLD = 2.0

_BASELINE_KEY = ["ac_type", "area_lat", "area_lon"]


def compute_motion_rates(fixes: DataFrame) -> DataFrame:
    """Compute each step's area and absolute ``turn`` and ``climb`` rates. ``fixes`` must include ``ac_type``.

    The shared address is excluded, because a step between two aircraft that use it would look like a sharp turn.
    """
    return compute_motion_steps(fixes.filter(col("icao") != SHARED_ADDRESS)).selectExpr(
        "icao",
        "pos_time",
        "coalesce(ac_type, '') AS ac_type",
        *(
            f"int(floor({axis} / {AREA_DEG}) * {AREA_DEG}) AS area_{axis}"
            for axis in ("lat", "lon")
        ),
        *(f"abs({rate}) AS {rate}" for rate in NOISE_FLOOR),
    )


def compute_baselines(rates: DataFrame) -> DataFrame:
    """Compute the ``normal_turn`` and ``normal_climb`` baselines for each observed aircraft type and area.

    Each aircraft contributes its peak rates once per area. If the sample is too small, the baseline falls back to
    that of the type across all areas, then to that of all traffic; ``learned_from`` records the level used.
    """
    peak_rates = checkpoint(
        rates.groupBy(*_BASELINE_KEY, "icao").agg(
            *(F.max(rate).alias(rate) for rate in NOISE_FLOOR)
        )
    )
    baseline_fields_sql = ", ".join(
        f"greatest(percentile_approx({rate}, {BASELINE_QUANTILE}, 1000), {floor}D) AS normal_{rate}"
        for rate, floor in NOISE_FLOOR.items()
    )

    def build_baseline_sql(level: str, min_aircraft: int = MIN_AIRCRAFT) -> str:
        return f"if(count(*) >= {min_aircraft}, struct('{level}' AS learned_from, {baseline_fields_sql}), NULL)"

    area_baselines = peak_rates.groupBy(*_BASELINE_KEY).agg(
        expr(f"{build_baseline_sql('area_and_type')} AS in_area")
    )
    type_baselines = peak_rates.groupBy("ac_type").agg(
        expr(f"{build_baseline_sql('type')} AS of_type")
    )
    global_baseline = peak_rates.agg(
        expr(build_baseline_sql("all", min_aircraft=0))
    ).scalar()
    return (
        area_baselines.join(type_baselines, "ac_type")
        .withColumn("norm", coalesce("in_area", "of_type", global_baseline))
        .select(*_BASELINE_KEY, "norm.*")
    )


def score_encounters(
    fixes: DataFrame, encounters: DataFrame, margin_s: int = 60
) -> DataFrame:
    """Score each aircraft's track from ``margin_s`` seconds before an encounter to ``margin_s`` seconds after it.

    Returns:
        One row per pair, aircraft and track segment, with its peak turn and climb rates, the ratio of each
        to its baseline, the larger ratio as ``score``, and the ``manoeuvre``: ``turn``,
        ``climb``, ``turn_and_climb`` or ``none``. A descent counts as a climb.
    """
    rates = checkpoint(compute_motion_rates(fixes))
    baselines = materialize(compute_baselines(rates), "motion-norms")
    scored_steps = lookup_join(
        get_positions_around_encounters(rates, encounters, margin_s),
        baselines,
        _BASELINE_KEY,
    ).selectExpr(
        *UNORDERED_PAIR_KEY,
        "icao",
        "pos_time",
        "1 AS steps",
        "turn AS max_turn_deg_per_s",
        "climb AS max_climb_ft_per_s",
        *(f"{rate} / normal_{rate} AS {rate}_score" for rate in NOISE_FLOOR),
    )
    peak_columns = (
        "max_turn_deg_per_s",
        "max_climb_ft_per_s",
        "turn_score",
        "climb_score",
    )
    aggregations = {"steps": F.sum} | dict.fromkeys(peak_columns, F.max)
    anomaly_labels_sql = ", ".join(
        f"if({rate}_score >= {ANOMALY_THRESHOLD}, '{rate}', NULL)"
        for rate in NOISE_FLOOR
    )
    return sessionize(
        scored_steps, [*UNORDERED_PAIR_KEY, "icao"], LEG_GAP_S, aggregations
    ).selectExpr(
        "*",
        "greatest(turn_score, climb_score) AS score",
        f"coalesce(nullif(concat_ws('_and_', {anomaly_labels_sql}), ''), 'none') AS manoeuvre",
    )
