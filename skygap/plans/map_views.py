"""Plans that serve map queries from the encounter log."""

from pyspark.sql import DataFrame, SparkSession

from skygap.analysis import areas, pairs, requests, statistics, views
from skygap.plans.defaults import (
    LOOKUP_TERM,
    MAP_DAY,
    MAP_LAT,
    MAP_LON,
    TRACED_ICAO,
    TRACED_ICAO2,
)
from skygap.sources.tables import InputTables
from skygap.storage.folders import checkpoint
from skygap.storage.warehouse import Warehouse


def pair_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the encounter log to each directed pair's closest approach and point count."""
    return pairs.summarize_pairs(InputTables(spark, data_dir).encounter_log())


def pairs_near_point(
    spark: SparkSession,
    data_dir: str,
    lat: float = MAP_LAT,
    lon: float = MAP_LON,
    day: str = MAP_DAY,
) -> DataFrame:
    """List the closest pairs around a point on one day."""
    return pairs.get_pairs_near_point(
        InputTables(spark, data_dir).encounter_log(), lat, lon, day
    )


def pairs_near_point_all_days(
    spark: SparkSession, data_dir: str, lat: float = MAP_LAT, lon: float = MAP_LON
) -> DataFrame:
    """List the closest pairs around a point across all days."""
    return pairs_near_point(spark, data_dir, lat, lon, pairs.ALL_DAYS)


def pairs_high_altitude(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all pairs with an encounter above 18,000 feet, closest first."""
    return pairs.get_pairs_above_altitude(InputTables(spark, data_dir).encounter_log())


def pairs_worldwide(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 10,000 closest pairs in the entire encounter log."""
    return pairs.get_closest_pairs(InputTables(spark, data_dir).encounter_log())


def pair_history(
    spark: SparkSession,
    data_dir: str,
    icao: str = TRACED_ICAO,
    icao2: str = TRACED_ICAO2,
) -> DataFrame:
    """Return the encounter history of one directed pair."""
    return pairs.get_pair_history(
        InputTables(spark, data_dir).encounter_log(), icao, icao2
    )


def lookup_identifier(
    spark: SparkSession, data_dir: str, term: str = LOOKUP_TERM
) -> DataFrame:
    """Find all encounters matching an ICAO address, callsign or registration."""
    return pairs.filter_by_identifier(
        InputTables(spark, data_dir).encounter_log(), term
    )


def map_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one marker per aircraft for the pairs in the default map view."""
    return views.markers(pairs_near_point(spark, data_dir))


def report_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report table shown below the map in the all-days view."""
    # Checkpoint the pairs because the report uses them twice: to list them and to count them.
    return views.report(checkpoint(pairs_near_point_all_days(spark, data_dir)))


def marker_click_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the history of every pair whose marker was clicked."""
    inputs = InputTables(spark, data_dir)
    return requests.get_clicked_pair_histories(
        inputs.map_requests(), inputs.encounter_log()
    )


def serve_area_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pair count and closest pair for each area request."""
    inputs = InputTables(spark, data_dir)
    return areas.answer_area_requests(inputs.map_requests(), inputs.encounter_log())


def serve_lookup_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve each identifier lookup with both exact matching and trimmed, case-insensitive matching."""
    inputs = InputTables(spark, data_dir)
    return requests.answer_lookup_requests(
        inputs.map_requests(), inputs.encounter_log()
    )


def encounter_map_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write encounter counts per map tile for every zoom level."""
    warehouse = Warehouse.scratch(spark)
    warehouse.table("map_tiles").replace(
        views.aggregate_by_tile(InputTables(spark, data_dir).encounter_log())
    )
    return warehouse.read("map_tiles")


def closest_pairs_per_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten closest pairs per one-degree grid cell and day."""
    return statistics.get_closest_pairs_per_cell(
        InputTables(spark, data_dir).encounter_log()
    )
