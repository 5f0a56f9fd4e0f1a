"""Plans for each stage of encounter detection on ingested records, plus detection variants."""

from pyspark.sql import DataFrame, SparkSession

from skygap.analysis.identities import find_conflicting_addresses
from skygap.detection import (
    diagnostics,
    encounters,
    interpolation,
    shared,
    surroundings,
)
from skygap.detection.airports import join_airport_zones
from skygap.detection.positions import (
    extract_airborne_fixes,
    extract_airborne_positions,
    trail_points,
)
from skygap.schemas import ENCOUNTER_KEY, POSITION_FIX_COLUMNS
from skygap.sources.tables import InputTables


def unpack_trails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each complete record's flat trail array into one row per point."""
    return trail_points(
        InputTables(spark, data_dir).spread_reports(), keep=["snapshot_ts"]
    )


def clean_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate trail points to one airborne position per ICAO address and second."""
    return extract_airborne_positions(InputTables(spark, data_dir).spread_reports())


def proximity_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find aircraft pairs within a small bounding box in the same second, with their separations."""
    return encounters.find_box_pairs(clean_positions(spark, data_dir))


def pairs_at_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the near pairs classified as airport traffic, with one row per matching airport."""
    inputs = InputTables(spark, data_dir)
    pairs = encounters.find_near_pairs(
        extract_airborne_positions(
            inputs.spread_reports(), columns=POSITION_FIX_COLUMNS
        )
    )
    return join_airport_zones(pairs, inputs.airports()).select(
        *ENCOUNTER_KEY, "airport_id", "code", "height", "distance"
    )


def detect_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every second in which two aircraft were within 1 km and 1,000 feet, excluding airport zones."""
    inputs = InputTables(spark, data_dir)
    return encounters.detect(inputs.spread_reports(), inputs.airports())


def detection_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows remaining after each detection stage."""
    inputs = InputTables(spark, data_dir)
    return diagnostics.count_rows_by_stage(inputs.spread_reports(), inputs.airports())


def snapshot_overlap_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-snapshot detection with cross-snapshot detection for each pair."""
    inputs = InputTables(spark, data_dir)
    return diagnostics.measure_overlap_inflation(
        inputs.spread_reports(), inputs.airports()
    )


def true_radius_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect encounters by distance alone, flagging those that the lat/lon bounding box misses."""
    inputs = InputTables(spark, data_dir)
    radius_encounters = encounters.detect_encounters_by_distance(
        extract_airborne_fixes(inputs.spread_reports()), inputs.airports()
    )
    return radius_encounters.select(
        *ENCOUNTER_KEY, "lat", "lon", "lat2", "lon2", "alt_diff", "distance", "missed"
    )


def interpolated_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pairs that have encounters after interpolating short gaps in their tracks."""
    inputs = InputTables(spark, data_dir)
    return interpolation.summarize_interpolated_pairs(
        extract_airborne_fixes(inputs.spread_reports()), inputs.airports()
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count encounters for twenty combinations of horizontal and vertical thresholds."""
    inputs = InputTables(spark, data_dir)
    return diagnostics.sweep_thresholds(
        extract_airborne_fixes(inputs.spread_reports()), inputs.airports()
    )


def projected_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs projected to come within 1 km in the next minute."""
    return surroundings.find_converging_pairs(
        extract_airborne_fixes(
            InputTables(spark, data_dir).spread_reports(), "trak", "spd"
        )
    )


def nearest_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest neighbour within 20 km for each aircraft and day."""
    inputs = InputTables(spark, data_dir)
    radii_m = surroundings.choose_search_radii(inputs.aircraft_reports())
    return surroundings.find_nearest_neighbours(
        extract_airborne_fixes(inputs.spread_reports()), radii_m
    )


def split_shared_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a ``track_id`` per physical flight to the positions of aircraft that share an ICAO address."""
    records = InputTables(spark, data_dir).aircraft_reports()
    with_track_ids = shared.assign_tracks(records, find_conflicting_addresses(records))
    return shared.extract_track_positions(with_track_ids.filter("track_id IS NOT NULL"))


def shared_address_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect encounters for aircraft that share an ICAO address, after splitting them into tracks."""
    inputs = InputTables(spark, data_dir)
    with_track_ids = shared.assign_tracks(
        inputs.spread_reports(), find_conflicting_addresses(inputs.aircraft_reports())
    )
    return shared.detect_shared_address_encounters(with_track_ids, inputs.airports())
