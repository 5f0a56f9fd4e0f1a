"""Plans that read, validate, load and audit feed data."""

from pyspark.sql import DataFrame, SparkSession

from skygap.analysis import quality
from skygap.jobs import intake, lake, maintenance
from skygap.plans.defaults import RUN_DAY
from skygap.sources.snapshots import explode_file_records, parse_files
from skygap.sources.tables import InputTables
from skygap.storage.warehouse import Warehouse


def snapshot_file_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every delivered snapshot file and quarantine those that cannot be processed."""
    return intake.screen_files(
        InputTables(spark, data_dir).snapshot_files(), Warehouse.scratch(spark)
    )


def snapshot_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid snapshot files into one typed row per aircraft record."""
    return explode_file_records(
        parse_files(InputTables(spark, data_dir).snapshot_files())
    )


def snapshot_minute_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each minute's file is present, corrupt or missing, for every day with deliveries."""
    return quality.compute_minute_coverage(
        InputTables(spark, data_dir).snapshot_files()
    )


def feed_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count corrupt files, late files and unrecovered minutes per feed and day."""
    return quality.build_delivery_report(InputTables(spark, data_dir).snapshot_files())


def snapshot_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw record fields by JSON type to detect schema drift in a feed."""
    return quality.profile_fields(InputTables(spark, data_dir).snapshot_files())


def land_snapshot_day(
    spark: SparkSession, data_dir: str, day: str = RUN_DAY
) -> DataFrame:
    """Load one day's files into the data lake and return hourly totals of the stored records."""
    warehouse = Warehouse.scratch(spark)
    lake.land_day(InputTables(spark, data_dir).snapshot_files(), day, warehouse)
    return lake.compute_hourly_totals(warehouse.read("records"))


def rejected_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine records that lack a required field and list the missing fields for each."""
    warehouse = Warehouse.scratch(spark)
    intake.screen_records(InputTables(spark, data_dir).spread_reports(), warehouse)
    return warehouse.read("rejected_records").select(
        "snapshot_ts", "icao", "reg", "callsign", "lacking"
    )


def trail_fault_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count malformed trails and their dropped or incorrectly timestamped points per hour."""
    return quality.count_trail_errors(InputTables(spark, data_dir).aircraft_reports())


def refresh_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a file of new and updated airports into the airports table."""
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    maintenance.upsert_airports(inputs.airport_lines(), inputs.airports(), warehouse)
    return warehouse.read("airports")
