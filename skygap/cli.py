"""The command line: run a job, ask one of the map's questions, follow a stream, or run a plan."""

import argparse
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skygap import schemas
from skygap.analysis import pairs, views
from skygap.functions.times import parse_day
from skygap.jobs import corrections, daily, lake, maintenance
from skygap.plans.catalog import PLANS
from skygap.rules import Rules
from skygap.session import build_session, overridden, scale_shuffle_partitions
from skygap.sources.airports import read_airport_file, read_airport_lines
from skygap.sources.archive import Archive, FolderArchive, Portion, TableArchive
from skygap.sources.database import Database
from skygap.sources.snapshots import (
    explode_file_records,
    parse_files,
    read_minute_files,
)
from skygap.sources.tables import estimate_scan_bytes
from skygap.storage.folders import SharedPath
from skygap.storage.warehouse import PARTITION_COLUMNS, TABLE_NAMES, Warehouse
from skygap.streaming import detection, meetings, monitors, runner
from skygap.streaming.sources import ParquetInboxSource, MinuteFileSource, Source

# Each streaming job with the schema of its inbox, and whether it detects encounters.
STREAMS = {
    "minute-files": (detection.encounters_per_file, schemas.SNAPSHOT_FILE_SCHEMA, True),
    "cross-snapshot": (
        detection.encounters_across_snapshots,
        schemas.REPORT_SCHEMA,
        True,
    ),
    "episodes": (meetings.episodes, schemas.ENCOUNTER_SCHEMA, False),
    "alerts": (meetings.alerts, schemas.ENCOUNTER_SCHEMA, False),
    "pair-summary": (meetings.closest_approaches, schemas.ENCOUNTER_SCHEMA, False),
    "traffic-windows": (monitors.traffic_windows, schemas.REPORT_SCHEMA, False),
    "latest-aircraft": (monitors.latest_aircraft, schemas.REPORT_SCHEMA, False),
    "feed-outages": (monitors.feed_outages, schemas.SNAPSHOT_FILE_SCHEMA, False),
}


class Run:
    """One command's arguments, and the tables that they name."""

    def __init__(self, spark: SparkSession, args: Namespace) -> None:
        self.spark = spark
        self.args = args

    def warehouse(self) -> Warehouse:
        """The warehouse at ``--warehouse``."""
        return Warehouse(self.spark, self.args.warehouse)

    def archive(self) -> Archive:
        """The deliveries at ``--snapshots``, to be read in portions."""
        if _is_parquet(self.args.snapshots):
            return TableArchive(self.all_files())
        return FolderArchive(self.spark, self.args.snapshots)

    def files(self, *days: date) -> DataFrame:
        """The deliveries of some days."""
        return self.archive().read(Portion(days))

    def all_files(self) -> DataFrame:
        """The deliveries of all days."""
        if _is_parquet(self.args.snapshots):
            return self._sized(
                self.spark.read.schema(schemas.SNAPSHOT_FILE_SCHEMA).parquet(
                    self.args.snapshots
                )
            )
        return self._sized(read_minute_files(self.spark, self.args.snapshots))

    def database(self) -> Database | None:
        """The configured database, if ``--database`` is given."""
        return Database.from_settings(self.spark) if self.args.database else None

    def airports(self) -> DataFrame:
        """The airport list at ``--airports``, or else the warehouse's."""
        if not self.args.airports:
            return (
                self.warehouse().read("airports").select(*schemas.AIRPORT_SCHEMA.names)
            )
        if _is_parquet(self.args.airports):
            return self.spark.read.schema(schemas.AIRPORT_SCHEMA).parquet(
                self.args.airports
            )
        return read_airport_file(self.spark, self.args.airports)

    def rules(self) -> Rules:
        """The limits of an encounter: the standard ones but for those given as options."""
        return Rules(
            **{limit.name: getattr(self.args, limit.name) for limit in fields(Rules)}
        )

    def source(self, schema: StructType) -> Source:
        """The stream at ``--inbox``, or that of the raw files at ``--snapshots``."""
        if self.args.inbox:
            return ParquetInboxSource(self.spark, self.args.inbox, schema)
        if schema != schemas.SNAPSHOT_FILE_SCHEMA:
            raise ValueError(
                f"{self.args.job} does not read minute files; give it an --inbox"
            )
        return MinuteFileSource(self.spark, self.args.snapshots)

    def log(self) -> DataFrame:
        """The encounter log in the database, in Parquet files or in the warehouse."""
        if database := self.database():
            return database.read()
        if self.args.log:
            return self._sized(
                self.spark.read.schema(schemas.ENCOUNTER_SCHEMA).parquet(self.args.log)
            )
        return self._sized(self.warehouse().read_log())

    def stored_log(self) -> DataFrame:
        """The warehouse's encounter log, with all that jobs have noted about its rows."""
        return self._sized(self.warehouse().read("encounters"))

    def emit(self, rows: DataFrame) -> None:
        """Write all rows to the new folder ``--out``, or print the first of them."""
        if self.args.out:
            rows.write.format(self.args.format).save(self.args.out)
        else:
            rows.show(self.args.show, truncate=False)

    def answer(self, rows: DataFrame) -> None:
        """Emit encounters or pair summaries in the ``--shape`` asked for."""
        shape = {"markers": views.markers, "report": views.report}.get(self.args.shape)
        self.emit(shape(rows, self.args.zone) if shape else rows)

    def _sized(self, scan: DataFrame) -> DataFrame:
        scale_shuffle_partitions(self.spark, estimate_scan_bytes(scan))
        return scan


def _daily(run: Run) -> None:
    """Append the encounters in each of a day's minute files."""
    inputs = run.files(run.args.day), run.airports(), run.args.day, run.warehouse()
    if database := run.database():
        daily.run_day_into_database(*inputs, database, run.rules())
    else:
        daily.run_day(*inputs, run.rules())


def _resume(run: Run) -> None:
    """Process those of a day's files that no earlier start has finished."""
    inputs = run.archive(), run.airports(), run.args.day, run.warehouse(), run.rules()
    daily.resume_day(*inputs, run.args.hours_per_step, database=run.database())


def _land(run: Run) -> None:
    """Land a day's files in the lake as typed records."""
    lake.land_day(run.files(run.args.day), run.args.day, run.warehouse())


def _backfill(run: Run) -> None:
    """Land every unfinished day, detect its encounters across all its files, and put them in the log."""
    days = run.args.first_day, run.args.last_day
    lake.backfill(
        run.archive(),
        run.airports(),
        run.warehouse(),
        *days,
        run.rules(),
        database=run.database(),
    )


def _replace_day(run: Run) -> None:
    """Detect a day anew from all files, whatever day they name, and replace it in the log."""
    records = explode_file_records(parse_files(run.all_files()))
    corrections.replace_day(
        records, run.airports(), run.args.day, run.warehouse(), run.rules()
    )


def _merge(run: Run) -> None:
    """Upsert daily runs into the log, so that their days hold each pair and second once."""
    corrections.upsert_daily_runs(
        run.files(*run.args.days),
        run.airports(),
        run.args.days,
        run.warehouse(),
        run.rules(),
    )


def _compact(run: Run) -> None:
    """Rewrite the log without repeats."""
    maintenance.compact(run.stored_log(), run.warehouse())


def _purge(run: Run) -> None:
    """Move airport traffic out of the log."""
    run.emit(
        maintenance.purge_airport_traffic(
            run.stored_log(), run.airports(), run.warehouse(), run.rules()
        )
    )


def _refresh_airports(run: Run) -> None:
    """Merge a JSON-lines file into the airport list and store the result in the warehouse."""
    maintenance.upsert_airports(
        read_airport_lines(run.spark, run.args.changes), run.airports(), run.warehouse()
    )


def _near(run: Run) -> None:
    """The closest pairs around a point, on a day or on all."""
    run.answer(
        pairs.get_pairs_near_point(run.log(), run.args.lat, run.args.lon, run.args.day)
    )


def _worldwide(run: Run) -> None:
    """The closest pairs anywhere."""
    run.answer(pairs.get_closest_pairs(run.log()))


def _high_altitude(run: Run) -> None:
    """All pairs that met above 18,000 feet."""
    run.answer(pairs.get_pairs_above_altitude(run.log()))


def _history(run: Run) -> None:
    """Every point of one pair, in time order."""
    run.answer(
        pairs.get_pair_history(
            run.log(), run.args.icao, run.args.icao2, run.args.both_orders
        )
    )


def _lookup(run: Run) -> None:
    """Every encounter of an address, callsign or registration."""
    run.answer(pairs.filter_by_identifier(run.log(), run.args.term, run.args.forgiving))


def _stream(run: Run) -> None:
    """Run a streaming job on an inbox, until it has caught up or for good."""
    job, schema, detects = STREAMS[run.args.job]
    if run.args.database and not detects:
        raise ValueError(f"{run.args.job} finds no encounters to write to the database")
    extra = [run.airports(), run.rules(), run.database()] if detects else []
    writers = job(run.source(schema), run.warehouse(), *extra)
    with overridden(run.spark, runner.ROCKSDB_STATE_SETTINGS):
        if run.args.every:
            runner.run_streams(writers, run.warehouse(), run.args.every)
        else:
            runner.run_available_now(writers, run.warehouse())


def _table(run: Run) -> None:
    """Print or export a table of the warehouse."""
    run.emit(run.warehouse().read(run.args.name))


def _repack(run: Run) -> None:
    """Rewrite a table that many appends have left in small files."""
    table = run.warehouse().table(run.args.name)
    table.replace(table.read())


def _unused_paths(run: Run) -> None:
    """List the data of earlier runs that later ones have replaced; it may be deleted."""
    for path in run.warehouse().unused_paths():
        print(path)


def _plan(run: Run) -> None:
    """Run a ready-made plan on a folder of Parquet tables."""
    scale_shuffle_partitions(run.spark, SharedPath(run.spark, run.args.data_dir).size())
    run.emit(PLANS[run.args.name](run.spark, run.args.data_dir))


def _is_parquet(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _day(text: str, padded: bool = True) -> date:
    try:
        return parse_day(text, padded)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from None


def _view_day(text: str) -> date | str:
    return text if text == pairs.ALL_DAYS else _day(text, padded=False)


def build_parser() -> ArgumentParser:
    """The parser of all commands; each one's function is the ``handler`` of its arguments."""
    warehouse, snapshots, airports, limits, day, output, question, mirror = (
        ArgumentParser(add_help=False) for _ in range(8)
    )
    mirror.add_argument(
        "--database",
        action="store_true",
        help="append the encounters to the database too",
    )
    warehouse.add_argument(
        "--warehouse", required=True, help="root folder of the stored tables"
    )
    snapshots.add_argument(
        "--snapshots",
        required=True,
        help="folder of raw day folders, or a .parquet table",
    )
    airports.add_argument(
        "--airports",
        help="JSON-lines file or .parquet table; by default the warehouse's list",
    )
    for limit in fields(Rules):
        option = f"--{limit.name.replace('_', '-')}"
        limits.add_argument(
            option,
            type=limit.type,
            default=limit.default,
            metavar="N",
            help="default: %(default)s",
        )
    day.add_argument("day", type=_day, help="UTC day as YYYY-MM-DD")
    output.add_argument("--out", help="new folder for the whole result")
    output.add_argument("--format", default="parquet", choices=("parquet", "json"))
    output.add_argument(
        "--show", type=int, default=20, help="rows to print when there is no --out"
    )
    log = question.add_mutually_exclusive_group(required=True)
    log.add_argument("--warehouse", help="read the warehouse's encounters")
    log.add_argument("--log", help="read encounters from Parquet files")
    log.add_argument(
        "--database", action="store_true", help="read the configured database"
    )
    question.add_argument(
        "--shape", default="rows", choices=("rows", "markers", "report")
    )
    question.add_argument("--zone", default="UTC", help="time zone of displayed times")

    parser = ArgumentParser(prog="skygap", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        handler: Callable[[Run], None], *parents: ArgumentParser
    ) -> ArgumentParser:
        name = handler.__name__.strip("_").replace("_", "-")
        added = commands.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        added.set_defaults(handler=handler)
        return added

    job = snapshots, airports, warehouse, limits
    command(_daily, day, *job).add_argument(
        "--database", action="store_true", help="append to the database instead"
    )
    resume = command(_resume, day, *job, mirror)
    resume.add_argument(
        "--hours-per-step", type=int, default=3, choices=range(1, 25), metavar="H"
    )
    command(_land, day, snapshots, warehouse)
    backfill = command(_backfill, *job, mirror)
    backfill.add_argument("--first-day", type=_day)
    backfill.add_argument("--last-day", type=_day)
    command(_replace_day, day, *job)
    command(_merge, *job).add_argument("days", type=_day, nargs="+")
    command(_compact, warehouse)
    command(_purge, airports, warehouse, limits, output)
    command(_refresh_airports, airports, warehouse).add_argument(
        "changes", help="JSON-lines file"
    )

    near = command(_near, question, output)
    near.add_argument("lat", type=float)
    near.add_argument("lon", type=float)
    near.add_argument("day", type=_view_day, help="UTC day as year-month-day, or 'all'")
    command(_worldwide, question, output)
    command(_high_altitude, question, output)
    history = command(_history, question, output)
    history.add_argument("icao")
    history.add_argument("icao2")
    history.add_argument(
        "--both-orders",
        action="store_true",
        help="include the rows with the sides swapped",
    )
    lookup = command(_lookup, question, output)
    lookup.add_argument("term")
    lookup.add_argument(
        "--forgiving", action="store_true", help="disregard case and surrounding spaces"
    )

    stream = command(_stream, airports, warehouse, limits, mirror)
    stream.add_argument("job", choices=STREAMS)
    source = stream.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--inbox", help="folder that receives Parquet files under rows/"
    )
    source.add_argument(
        "--snapshots", help="folder that receives raw minute files in day folders"
    )
    stream.add_argument(
        "--every",
        help="keep running, with a batch at this interval, such as '1 minute'",
    )
    command(_table, warehouse, output).add_argument("name", choices=TABLE_NAMES)
    command(_repack, warehouse).add_argument("name", choices=PARTITION_COLUMNS)
    command(_unused_paths, warehouse)
    plan = command(_plan, output)
    plan.add_argument("name", choices=PLANS, metavar="name", help=", ".join(PLANS))
    plan.add_argument("data_dir")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Check the arguments, and only then start Spark and run the command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("skygap").setLevel(logging.INFO)
    try:
        args.handler(Run(SparkSession.getActiveSession() or build_session(), args))
    except FileNotFoundError as error:
        raise SystemExit(f"skygap: error: {error}") from None
