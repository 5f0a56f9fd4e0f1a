"""Tests that approximate results stay within their error bounds of the exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import pairwise
from random import Random

import numpy as np
import pytest

from skygap.analysis import simplify, statistics
from skygap.plans import meetings, traffic
from skygap.plans.catalog import build_reference_sql
from skygap.schemas import ENCOUNTER_SCHEMA
from skygap.session import overridden
from tests.builders import DAY_S, POSITION_FIX_SCHEMA, make_encounter, frame, values
from tests.comparison import to_tuples, run_sql

TOLERANCES = (0.001, 0.001, 100)
LOG_DATE_SQL = "epoch_ms(pos_time * 1000)::DATE"


@pytest.fixture(params=["awkward_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_aircraft_counts_are_within_tolerance(spark, data_dir):
    exact_sql = """
        SELECT snapshot_ts::DATE AS d, 10 * floor(lat / 10) AS y, 10 * floor(lon / 10) AS x,
            count(*), count(DISTINCT icao)
        FROM aircraft_reports WHERE icao IS NOT NULL AND abs(lat) <= 90 AND abs(lon) <= 180
        GROUP BY GROUPING SETS ((d, y, x), (d), (y, x), ())"""
    exact_counts = {row[:4]: row[4] for row in to_tuples(run_sql(exact_sql, data_dir))}
    estimates = values(traffic.approx_aircraft_counts(spark, data_dir))
    assert Counter(row[:4] for row in estimates) == Counter(exact_counts.keys())
    assert all(
        abs(row[4] - exact_counts[row[:4]]) <= max(1, 0.05 * exact_counts[row[:4]])
        for row in estimates
    )


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    exact_sql = f"SELECT {LOG_DATE_SQL}, alt > 18000, list_sort(list(distance)) FROM encounter_log GROUP BY ALL"
    distances_by_group = {
        (day, is_high): distances
        for day, is_high, distances in to_tuples(run_sql(exact_sql, data_dir))
    }
    quantiles = values(meetings.approx_separation_quantiles(spark, data_dir))
    assert sorted(row[:3] for row in quantiles) == sorted(
        (*group, pct) for group in distances_by_group for pct in (1, 5, 25, 50, 95)
    )
    for day, is_high, pct, count, distance in quantiles:
        distances = distances_by_group[day, is_high]
        assert count == len(distances) and distance in distances
        assert bisect_left(distances, distance) <= count * (pct + 0.5) / 100 + 1
        assert bisect_right(distances, distance) >= count * (pct - 0.5) / 100 - 1


def test_sample_has_distinct_pairs_per_day_and_altitude_class(spark, awkward_dir):
    population_sql = f"""SELECT {LOG_DATE_SQL}, bool_or(alt > 18000), least(icao, icao2), greatest(icao, icao2)
        FROM encounter_log GROUP BY ALL"""
    strata = defaultdict(set)
    samples = defaultdict(dict)
    for day, is_high, *pair in to_tuples(run_sql(population_sql, awkward_dir)):
        strata[day, is_high].add(tuple(pair))
    for day, is_high, draw_no, population, *pair in values(
        meetings.sample_pairs_for_review(spark, awkward_dir)
    ):
        assert (
            population == len(strata[day, is_high])
            and tuple(pair) in strata[day, is_high]
        )
        samples[day, is_high][tuple(pair)] = draw_no
    for stratum, pairs in strata.items():
        assert sorted(samples[stratum].values()) == list(
            range(1, min(50, len(pairs)) + 1)
        )


def test_sampling_is_uniform_and_deterministic(spark):
    num_days, num_pairs, sample_size = 400, 10, 3
    rows = [
        make_encounter("A", f"B{pair}", day * DAY_S)
        for day in range(num_days)
        for pair in range(num_pairs)
    ]
    rows_with_duplicates = (
        rows[::-1]
        + [make_encounter("B0", "A", day * DAY_S) for day in range(num_days)] * 5
    )

    def draw_sample(encounters, seed):
        return sorted(
            values(
                statistics.sample_pairs(
                    frame(spark, ENCOUNTER_SCHEMA, encounters), sample_size, seed
                )
            )
        )

    sample = draw_sample(rows, seed=1)
    assert (
        sample == draw_sample(rows_with_duplicates, seed=1) != draw_sample(rows, seed=2)
    )
    probability = sample_size / num_pairs
    sample_counts = Counter(row[-1] for row in sample)
    stddev = math.sqrt(num_days * probability * (1 - probability))
    assert all(
        abs(sample_counts[f"B{pair}"] - num_days * probability) < 4 * stddev
        for pair in range(num_pairs)
    )


def split_into_legs(fixes):
    legs = []
    for prev_fix, fix in pairwise([None, *sorted(fixes)]):
        if prev_fix is None or prev_fix[0] != fix[0] or fix[1] - prev_fix[1] > 600:
            legs.append([])
        legs[-1].append(fix)
    return legs


def is_segment_within_tolerance(leg, start_idx, end_idx):
    (_, start_time, *start), (_, end_time, *end) = leg[start_idx], leg[end_idx]
    return all(
        abs(a + (b - a) * (time - start_time) / (end_time - start_time) - value)
        <= tolerance
        for _, time, *position in leg[start_idx + 1 : end_idx]
        for a, b, value, tolerance in zip(start, end, position, TOLERANCES)
    )


def fewest_for(leg):
    min_fix_counts = [1]
    for end_idx in range(1, len(leg)):
        min_fix_counts.append(
            1
            + min(
                min_fix_counts[start_idx]
                for start_idx in range(end_idx)
                if is_segment_within_tolerance(leg, start_idx, end_idx)
            )
        )
    return min_fix_counts[-1]


def assert_track_simplified(simplified, fixes):
    simplified_set = set(simplified)
    assert len(simplified_set) == len(simplified) and simplified_set <= set(fixes)
    for leg in split_into_legs(fixes):
        indices = [idx for idx, fix in enumerate(leg) if fix in simplified_set]
        assert (indices[0], indices[-1]) == (0, len(leg) - 1)
        assert all(
            is_segment_within_tolerance(leg, start_idx, end_idx)
            for start_idx, end_idx in pairwise(indices)
        )


def test_simplified_tracks_are_within_tolerance(spark, awkward_dir):
    sql = f"SELECT icao, pos_time, lat, lon, alt FROM ({build_reference_sql('positions_on_globe')})"
    fixes = to_tuples(run_sql(sql, awkward_dir))
    simplified = values(traffic.simplify_tracks(spark, awkward_dir))
    assert_track_simplified(simplified, fixes)
    assert len(simplified) < len(fixes) / 3


def test_simplification_retains_minimum_number_of_fixes(spark):
    rng, fixes = Random(10), []
    for track_id in range(120):
        time = 0
        noise = rng.choice([0, 0.0008, 0.0015, 0.01])
        curvature = rng.choice([0, 1e-7, 1e-6])
        for _ in range(rng.randrange(1, 50)):
            time += rng.choice([1, 5, 9] * 10 + [600, 601])
            lat = time * 1e-3 + rng.uniform(-noise, noise)
            lon = curvature * time * time
            fixes.append(
                (f"A{track_id}", time, lat, lon, 9000 + rng.choice([0, 0, 61, 97]))
            )
    simplified = values(simplify.thin_tracks(frame(spark, POSITION_FIX_SCHEMA, fixes)))
    assert_track_simplified(simplified, fixes)
    assert len(simplified) == sum(map(fewest_for, split_into_legs(fixes)))


@pytest.mark.parametrize(
    ("stretch_fixes", "cuts"),
    [(simplify.FIXES_PER_CHUNK, []), (2 * DAY_S, [2 * DAY_S - 1, 2 * DAY_S])],
)
def test_straight_multi_day_leg_simplifies_to_chunk_endpoints(
    spark, stretch_fixes, cuts
):
    straight_leg_exprs = (
        "'A' AS icao",
        "id AS pos_time",
        "id / 1e4 AS lat",
        "0D AS lon",
        "900L AS alt",
    )
    fixes_df = spark.range(3 * DAY_S).selectExpr(*straight_leg_exprs)
    with overridden(spark, {"spark.sql.shuffle.partitions": "1"}):
        retained_times = values(
            simplify.thin_tracks(fixes_df, stretch_fixes=stretch_fixes), "pos_time"
        )
    assert retained_times == [0, *cuts, 3 * DAY_S - 1]


def test_long_zigzag_retains_all_points():
    times = np.arange(DAY_S)
    assert (
        len(
            simplify.simplify_polyline(
                times, np.array([times % 2 * 50.0]), times == DAY_S - 1
            )
        )
        == DAY_S
    )
