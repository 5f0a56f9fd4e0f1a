"""Plans that analyse all traffic in the ingested records: tracks, identities, density and ML models."""

from pyspark.sql import DataFrame, SparkSession

from skygap.analysis import identities, simplify, tracks, traffic
from skygap.detection.encounters import detect_encounters_from_positions
from skygap.detection.positions import (
    extract_airborne_fixes,
    extract_airborne_positions,
)
from skygap.functions.geo import is_valid_lat_lon
from skygap.learning import aircraft_types, corridors, manoeuvres
from skygap.schemas import POSITION_FIX_COLUMNS
from skygap.sources.tables import InputTables
from skygap.storage.folders import checkpoint
from skygap.storage.warehouse import Warehouse


def _build_positions_and_encounters(
    inputs: InputTables, *extra_columns: str
) -> tuple[DataFrame, DataFrame]:
    """Return positions (fix columns plus ``extra_columns``) and their encounters; both reuse the same shuffle."""
    positions = extract_airborne_positions(
        inputs.spread_reports(), columns=[*POSITION_FIX_COLUMNS, *extra_columns]
    )
    return positions, detect_encounters_from_positions(positions, inputs.airports())


def position_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find physically impossible jumps between consecutive track positions."""
    return tracks.find_position_jumps(
        extract_airborne_fixes(InputTables(spark, data_dir).spread_reports())
    )


def doubtful_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """List likely false-positive encounters caused by a shared ICAO address, duplicate track or position outlier."""
    positions, encounters = _build_positions_and_encounters(
        InputTables(spark, data_dir), "reg"
    )
    return tracks.find_suspect_encounters(
        encounters, positions.filter(is_valid_lat_lon())
    )


def simplify_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify tracks for rendering, with a tolerance of 0.001 degrees and 100 feet."""
    return simplify.thin_tracks(
        extract_airborne_fixes(InputTables(spark, data_dir).spread_reports())
    )


def flight_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split tracks into flight legs, with each leg's length and seconds spent in encounters."""
    positions, encounters = _build_positions_and_encounters(
        InputTables(spark, data_dir)
    )
    return tracks.find_legs(positions.filter(is_valid_lat_lon()), encounters)


def encounter_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch both aircraft's positions from a minute before their encounters to a minute after."""
    positions, encounters = _build_positions_and_encounters(
        InputTables(spark, data_dir)
    )
    return tracks.get_positions_around_encounters(positions, encounters)


def fill_missing_callsigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add display titles for both aircraft in each encounter, filling missing callsigns with recent values."""
    positions, encounters = _build_positions_and_encounters(
        InputTables(spark, data_dir), "reg", "callsign"
    )
    return tracks.add_aircraft_titles(encounters, positions)


def encounter_rate_by_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the encounter rate relative to traffic volume for each one-degree grid cell."""
    positions, encounters = _build_positions_and_encounters(
        InputTables(spark, data_dir)
    )
    return traffic.compute_encounter_rates(
        positions.filter(is_valid_lat_lon()), encounters
    )


def approx_aircraft_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a cardinality sketch of ICAO addresses per day and area, then estimate distinct aircraft counts."""
    warehouse = Warehouse.scratch(spark)
    warehouse.table("aircraft_sketches").replace(
        traffic.build_aircraft_sketches(InputTables(spark, data_dir).aircraft_reports())
    )
    return traffic.estimate_distinct_aircraft(warehouse.read("aircraft_sketches"))


def shared_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ICAO addresses used by multiple aircraft in the same minute."""
    return identities.find_conflicting_addresses(
        InputTables(spark, data_dir).aircraft_reports()
    )


def aircraft_identity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each ICAO address's registration and callsign history, with validity intervals."""
    warehouse = Warehouse.scratch(spark)
    warehouse.table("identity_history").replace(
        identities.build_identity_history(
            InputTables(spark, data_dir).aircraft_reports()
        )
    )
    return warehouse.read("identity_history")


def infer_aircraft_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on speeds and altitudes, and predict the aircraft type for every ICAO address."""
    return aircraft_types.predict_aircraft_types(
        InputTables(spark, data_dir).aircraft_reports(), Warehouse.scratch(spark)
    )


def score_unusual_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the turns and climbs around each encounter against the baseline for the aircraft type and area."""
    inputs = InputTables(spark, data_dir)
    positions = checkpoint(
        extract_airborne_positions(
            inputs.spread_reports(), columns=[*POSITION_FIX_COLUMNS, "ac_type"]
        )
    )
    return manoeuvres.score_encounters(
        positions.filter(is_valid_lat_lon()),
        detect_encounters_from_positions(positions, inputs.airports()),
    )


def learn_traffic_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify common approach, departure and en-route corridors, with their paths and recurring pairs."""
    inputs = InputTables(spark, data_dir)
    positions, encounters = _build_positions_and_encounters(inputs)
    return corridors.find_corridors(
        positions.filter(is_valid_lat_lon()), encounters, inputs.airports()
    )
