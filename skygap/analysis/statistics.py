"""Totals, rankings, quantiles and samples of the encounter log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    expr,
    grouping_id,
    lit,
    max_by,
    percentile_approx,
)

from skygap.functions.geo import degree_cell, is_valid_lat_lon
from skygap.functions.ordering import unordered_pair
from skygap.functions.times import utc_day
from skygap.operators.ranking import rank_by_count, top_per_group
from skygap.rules import IS_HIGH
from skygap.schemas import ENCOUNTER_KEY, PAIR_KEY, UNORDERED_PAIR_KEY
from skygap.storage.folders import checkpoint

# The relative rank error of the approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def rollup_encounter_counts(log: DataFrame) -> DataFrame:
    """Compute exact counts by day, altitude class and aircraft type, with all subtotals.

    ``totals`` is a bitmask of the rolled-up columns: 4 for the day, 2 for the class, 1 for the type.
    Distinct counts use staged aggregation, from seconds to pairs to totals. Each second belongs to one
    day, so the cross-day subtotals are expanded only after the seconds have been counted.
    """
    group_keys = ("totals", "utc_day", "high", "ac_type")
    aggregations = F.sum("num_points").alias("num_points"), F.min("min_distance").alias(
        "min_distance"
    )
    grouping_sets = [
        [*ENCOUNTER_KEY, *dimensions]
        for dimensions in (("high", "ac_type"), ("high",), ("ac_type",), ())
    ]
    return (
        log.selectExpr(
            *ENCOUNTER_KEY,
            f"{IS_HIGH} AS high",
            "ac_type",
            "1 AS num_points",
            "distance AS min_distance",
        )
        .groupingSets(grouping_sets, *ENCOUNTER_KEY, "high", "ac_type")
        .agg(grouping_id().cast("int").alias("totals"), *aggregations)
        .groupBy("totals", utc_day(), "high", "ac_type", *PAIR_KEY)
        .agg(*aggregations, count("*").alias("encounters"))
        .selectExpr("*", "explode(array(0, 4)) AS over_days")
        .withColumns(
            {
                "totals": expr("totals + over_days"),
                "utc_day": expr("if(over_days = 0, utc_day, NULL)"),
            }
        )
        .groupBy(*group_keys, *PAIR_KEY)
        .agg(*aggregations, F.sum("encounters").alias("encounters"))
        .groupBy(*group_keys)
        .agg(
            *aggregations,
            F.sum("encounters").alias("encounters"),
            count("*").alias("pairs"),
        )
        .select(*group_keys, "num_points", "encounters", "pairs", "min_distance")
    )


def rank_aircraft(log: DataFrame) -> DataFrame:
    """Rank all addresses by their number of distinct ``partners``; ties share the same rank in ``place``."""
    unpivoted = log.selectExpr(
        "pos_time",
        "distance",
        "stack(2, icao, reg, icao2, icao2, reg2, icao) AS (address, own_reg, partner)",
    )
    partner_counts = unpivoted.groupBy("address").agg(
        count_distinct("partner").alias("partners")
    )
    aircraft_stats = (
        unpivoted.groupBy("address", "pos_time")
        .agg(F.min("own_reg").alias("reg"), F.min("distance").alias("distance"))
        .groupBy("address")
        .agg(
            max_by("reg", "pos_time").alias("reg"),
            count("*").alias("seconds"),
            F.min("distance").alias("min_distance"),
        )
    )
    return rank_by_count(
        checkpoint(aircraft_stats.join(partner_counts, "address")), "partners", "place"
    ).selectExpr(
        "address AS icao", "reg", "partners", "seconds", "min_distance", "place"
    )


def get_closest_pairs_per_cell(log: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` closest directed pairs per one-degree cell and UTC day."""
    group_keys = ("utc_day", "cell_lat", "cell_lon")
    pairs = (
        log.filter(is_valid_lat_lon())
        .groupBy(utc_day(), *degree_cell(), *PAIR_KEY)
        .agg(F.min("distance").alias("min_distance"), count("*").alias("num_points"))
    )
    ranked = top_per_group(
        pairs, group_keys, ["min_distance", *PAIR_KEY], top_n, "place"
    )
    return ranked.select(*group_keys, "place", *PAIR_KEY, "min_distance", "num_points")


def compute_separation_quantiles(
    log: DataFrame, percentiles: Sequence[int] = (1, 5, 25, 50, 95)
) -> DataFrame:
    """Compute approximate distance percentiles per UTC day and altitude class, using mergeable sketches."""
    quantiles = percentile_approx(
        "distance", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return (
        log.groupBy(utc_day(), expr(f"{IS_HIGH} AS high"))
        .agg(
            count("*").alias("num_points"),
            quantiles.alias("distance"),
            lit(list(percentiles)).alias("pct"),
        )
        .selectExpr(
            "utc_day", "high", "num_points", "inline(arrays_zip(pct, distance))"
        )
        .select("utc_day", "high", "pct", "num_points", "distance")
    )


def sample_pairs(log: DataFrame, sample_size: int = 50, seed: int = 0) -> DataFrame:
    """Uniformly sample up to ``sample_size`` unordered pairs from each stratum (UTC day and altitude class).

    Sampling uses a seeded hash of the pair and day, so it is unaffected by row order and duplicates.
    """
    stratum_keys = ["utc_day", "high"]
    daily_pairs = log.groupBy(utc_day(), *unordered_pair()).agg(
        expr(f"bool_or({IS_HIGH}) AS high")
    )
    stratum_sizes = daily_pairs.groupBy(*stratum_keys).agg(
        count("*").alias("population")
    )
    sample_hash = f"xxhash64({seed}L, utc_day, icao_a, icao_b)"
    sampled = top_per_group(
        daily_pairs,
        stratum_keys,
        [sample_hash, *UNORDERED_PAIR_KEY],
        sample_size,
        "draw_no",
    )
    return sampled.join(stratum_sizes, stratum_keys).select(
        *stratum_keys, "draw_no", "population", *UNORDERED_PAIR_KEY
    )
