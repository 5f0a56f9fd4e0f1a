"""Tests for the physical plan properties required to run at scale."""

import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, rand

from skygap.analysis import areas
from skygap.analysis.pairs import get_pairs_near_point
from skygap.detection import shared
from skygap.detection.encounters import detect
from skygap.operators import quadrants
from skygap.operators.grid import grid_join
from skygap.operators.lookup import lookup_join
from skygap.plans.catalog import PLANS, build_reference_sql
from skygap.session import overridden, scale_shuffle_partitions
from skygap.sources.snapshots import explode_file_records, parse_files
from skygap.sources.tables import InputTables, rebalance_scan
from skygap.storage.folders import checkpoint
from skygap.storage.warehouse import to_stored_encounters
from tests.comparison import assert_matches_sql

# The JVM interprets methods whose bytecode exceeds this size instead of JIT-compiling them.
HUGE_METHOD_BYTES = 8000
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
POSITION_BASED_PLANS = [
    "detect_encounters",
    "doubtful_encounters",
    "encounter_rate_by_cell",
    "encounter_tracks",
    "fill_missing_callsigns",
    "flight_legs",
    "interpolated_encounters",
    "nearest_traffic",
    "position_jumps",
    "projected_conflicts",
    "threshold_sweep",
]


@pytest.fixture
def explained(capsys):
    def explain(df, mode="simple"):
        capsys.readouterr()
        with overridden(df.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}):
            df.explain(mode)
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return explain


@pytest.mark.parametrize("name", POSITION_BASED_PLANS)
def test_plan_scans_trails_once_uses_equi_joins_and_fits_jit_limit(
    spark, small_dir, explained, name
):
    result_df = PLANS[name](spark, small_dir)
    result_df.collect()
    plan = explained(result_df)
    assert len(re.findall(r"FileScan parquet \[[^]]*trail", plan)) == 1
    assert not re.search("Cartesian|NestedLoop|Python|InPandas", plan)
    assert (
        max(
            map(
                int,
                re.findall(r"maxMethodCodeSize:(\d+)", explained(result_df, "codegen")),
            )
        )
        < HUGE_METHOD_BYTES
    )


def test_detection_uses_two_shuffles_with_map_side_deduplication(
    spark, small_dir, explained
):
    inputs = InputTables(spark, small_dir)
    encounters_df = detect(
        explode_file_records(checkpoint(parse_files(inputs.snapshot_files()))),
        inputs.airports(),
        ["file_id"],
    )
    encounters_df.collect()
    plan = explained(encounters_df)
    assert len(re.findall(r"- Exchange hashpartitioning", plan)) == 2
    assert re.search(
        r"- Exchange hashpartitioning.*\n.*WindowGroupLimit .*Partial", plan
    )


@pytest.mark.parametrize(
    "name", ["detect_encounters", "nearest_airport_per_pair", "serve_area_requests"]
)
def test_joins_do_not_require_broadcast(spark, awkward_dir, explained, name):
    with overridden(spark, NO_BROADCAST_CONF):
        result_df = PLANS[name](spark, awkward_dir)
        assert not re.search("Broadcast|Cartesian", explained(result_df))
        assert_matches_sql(result_df, build_reference_sql(name), awkward_dir)


def test_lookup_join_splits_skewed_key_across_tasks(spark, explained):
    skewed_df = spark.range(0, 90_000, numPartitions=12).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    small_partition_conf = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32KB",
    }
    with overridden(spark, NO_BROADCAST_CONF | small_partition_conf):
        joined_df = lookup_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        assert joined_df.toArrow().num_rows == 90_000
        assert "skew=true" in explained(joined_df)


def test_area_requests_partly_overlapping_dense_cell_avoid_join_explosion(
    spark, monkeypatch
):
    def count_joined_rows(num_requests):
        def counting_lookup_join(*args, **kwargs):
            row_counts.append(lookup_join(*args, **kwargs).count())
            return lookup_join(*args, **kwargs)

        row_counts = []
        for module in (areas, quadrants):
            monkeypatch.setattr(module, "lookup_join", counting_lookup_join)
        position_exprs = "rand(1) / 4 AS lat", "rand(2) / 4 AS lon"
        encounters_df = spark.range(2 * num_requests).selectExpr(
            "string(id DIV 2) AS icao",
            "'B' AS icao2",
            "0L AS pos_time",
            *position_exprs,
        )
        position_exprs = "1 + rand(3) / 4 AS lat", "id % 2 + rand(4) / 4 AS lon"
        requests_df = spark.range(num_requests).selectExpr(
            "id AS request_id", "'area' AS kind", "'all' AS day_text", *position_exprs
        )
        areas.answer_area_requests(
            checkpoint(requests_df),
            checkpoint(encounters_df.withColumn("distance", rand(5))),
        )
        return sum(row_counts)

    assert count_joined_rows(4000) < 20 * count_joined_rows(250)


def test_area_requests_avoid_join_explosion_for_pairs_spanning_cells(
    spark, monkeypatch
):
    def counting_lookup_join(*args, **kwargs):
        row_counts.append(lookup_join(*args, **kwargs).count())
        return lookup_join(*args, **kwargs)

    num_requests, row_counts = 1000, []
    for module in (areas, quadrants):
        monkeypatch.setattr(module, "lookup_join", counting_lookup_join)
    position_exprs = "3 * rand(1) AS lat", "3 * rand(2) AS lon", "rand(5) AS distance"
    encounters_df = spark.range(3 * num_requests).selectExpr(
        "string(id DIV 3) AS icao", "'B' AS icao2", "0L AS pos_time", *position_exprs
    )
    position_exprs = "3 * rand(3) AS lat", "3 * rand(4) AS lon"
    requests_df = spark.range(num_requests).selectExpr(
        "id AS request_id", "'area' AS kind", "'all' AS day_text", *position_exprs
    )
    responses_df = areas.answer_area_requests(
        checkpoint(requests_df), checkpoint(encounters_df)
    )
    assert (
        responses_df.agg(F.sum("pairs_found")).first()[0]
        > num_requests * num_requests / 2
    )
    assert sum(row_counts) < 25 * num_requests


def test_sightings_without_registration_join_only_nearby_candidates(spark, monkeypatch):
    monkeypatch.setattr(
        shared, "grid_join", lambda *args: grid_join(*args[:-1], lit(True))
    )

    def count_candidate_links(num_aircraft):
        flights_df = spark.range(num_aircraft).selectExpr(
            "id", "30 + 10 * rand(1) AS start", "10 * rand(2) AS lon"
        )
        flight_minutes_df = checkpoint(flights_df).selectExpr(
            "*", "explode(sequence(0, 240, 60)) AS at_s"
        )
        motion_exprs = "start + at_s * 0.2 / 111.2 AS lat", "0D AS vx", "0.2D AS vy"
        identity_exprs = "id * 1000 + at_s AS node", "'000000' AS icao", "'' AS reg"
        sightings_df = flight_minutes_df.selectExpr(
            *identity_exprs, "at_s", "lon", *motion_exprs
        )
        return shared._candidate_links(sightings_df).count()

    assert count_candidate_links(800) < 24 * count_candidate_links(50)


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("pairs_near_point", "GreaterThanOrEqual(pos_time,1577836800)"),
        ("pairs_high_altitude", "GreaterThan(alt,18000)"),
        ("pair_history", "EqualTo(icao2,F00A02)"),
        ("lookup_identifier", "EqualTo(reg2,Q1-KESA)"),
    ],
)
def test_map_query_filters_are_pushed_down(spark, small_dir, explained, name, pushed):
    assert pushed in explained(PLANS[name](spark, small_dir))


def test_single_day_query_prunes_partitions(spark, small_dir, warehouse, explained):
    warehouse.table("encounters").append(
        to_stored_encounters(InputTables(spark, small_dir).encounter_log())
    )
    plan = explained(
        get_pairs_near_point(warehouse.read("encounters"), 37.0, -122.0, "2019-6-01")
    )
    assert re.search(r"PartitionFilters: \[[^]]*utc_day#\d+ = 2019-06-01", plan)


@pytest.mark.parametrize(
    ("input_bytes", "partitions"), [(1024, "8"), (100 * 1024**3, "3200")]
)
def test_shuffle_partitions_scale_with_input_size(spark, input_bytes, partitions):
    with overridden(spark, {"spark.sql.shuffle.partitions": "8"}):
        scale_shuffle_partitions(spark, input_bytes)
        assert spark.conf.get("spark.sql.shuffle.partitions") == partitions


def test_scan_is_rebalanced_only_when_input_has_few_files(spark, large_dir, tmp_path):
    single_file_df = InputTables(spark, large_dir).encounter_log()
    assert rebalance_scan(single_file_df).rdd.getNumPartitions() > 1
    rebalance_scan(single_file_df).write.parquet(str(tmp_path / "several"))
    multi_file_df = spark.read.parquet(str(tmp_path / "several"))
    assert rebalance_scan(multi_file_df) is multi_file_df


@pytest.mark.parametrize(("row_groups", "is_spread"), [(1, True), (100, False)])
def test_large_file_is_rebalanced_unless_it_has_many_row_groups(
    spark, large_dir, tmp_path, row_groups, is_spread
):
    arrow_table = pa.concat_tables(
        [pq.read_table(f"{large_dir}/aircraft_reports.parquet")] * 8
    )
    pq.write_table(
        arrow_table,
        tmp_path / "reports.parquet",
        len(arrow_table) // row_groups,
        use_dictionary=False,
    )
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "1MB"}):
        reports_df = spark.read.parquet(str(tmp_path / "reports.parquet"))
        assert (rebalance_scan(reports_df) is not reports_df) == is_spread
        assert rebalance_scan(reports_df).count() == len(arrow_table)
