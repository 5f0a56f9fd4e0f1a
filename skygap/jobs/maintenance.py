"""Maintenance jobs for the encounter log and related tables: compaction, purging, pair totals and the airport list."""

from itertools import count
from urllib.parse import quote_plus

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, when

from skygap.analysis.pairs import get_closest_rows
from skygap.detection.airports import add_airport_zone_flag
from skygap.functions.numbers import total
from skygap.operators.ranking import first_per_group
from skygap.rules import DEFAULT_RULES, Rules
from skygap.schemas import ENCOUNTER_KEY, PAIR_KEY
from skygap.sources.airports import parse_airport_lines
from skygap.storage.folders import materialize
from skygap.storage.warehouse import PROVENANCE_SCHEMA, Warehouse, to_stored_encounters


def without_repeats(log: DataFrame) -> DataFrame:
    """Deduplicate the log to one full row per directed pair and second, with the original row count in ``copies``."""
    return get_closest_rows(
        log.drop("copies"), ENCOUNTER_KEY, "copies", carried=PROVENANCE_SCHEMA.names
    )


def compact(log: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite ``encounters`` with the deduplicated log.

    The new table is published only if the sum of ``copies`` equals the input row count.
    """
    input_count = log.count()

    def validate_row_count(output_df: DataFrame) -> None:
        total_copies = output_df.agg(total("copies")).first()[0]
        if total_copies != input_count:
            raise RuntimeError(
                f"compaction read {input_count} rows but accounts for {total_copies}"
            )

    warehouse.table("encounters").replace(
        to_stored_encounters(without_repeats(log)), check=validate_row_count
    )


def purge_airport_traffic(
    log: DataFrame,
    airports: DataFrame,
    warehouse: Warehouse,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Move the log's airport traffic to ``airport_traffic`` and overwrite ``encounters`` with the remaining rows.

    Returns:
        Row counts per UTC day: ``rows_before``, ``removed``, ``rows_after`` and ``second_only``. The last counts
        remaining rows whose second aircraft is at an airport, which the airport rule does not check.
    """
    flagged_rows = materialize(
        add_airport_zone_flag(
            to_stored_encounters(log), airports, "removed", rules=rules
        ),
        "purge",
    )
    log_table = warehouse.log()
    # Write ``airport_traffic`` first so a failure between the two writes loses no rows; a retry overwrites the same partition.
    purge_no = next(
        number for number in count(1) if not log_table.has(f"purge-{number}")
    )
    removed_rows = (
        flagged_rows.filter("removed")
        .drop("removed")
        .withColumn("purge_no", lit(purge_no))
    )
    warehouse.table("airport_traffic").replace_partitions(removed_rows, [purge_no])
    log_table.replace(
        flagged_rows.filter("NOT removed").drop("removed"), f"purge-{purge_no}"
    )
    return (
        add_airport_zone_flag(flagged_rows, airports, "other_at_airport", "2", rules)
        .groupBy("utc_day")
        .agg(
            F.count("*").alias("rows_before"),
            expr("count_if(removed) AS removed"),
            expr("count_if(NOT removed) AS rows_after"),
            expr("count_if(other_at_airport AND NOT removed) AS second_only"),
        )
    )


def upsert_pair_totals(batch: DataFrame, batch_name: str, warehouse: Warehouse) -> bool:
    """Merge a named batch of encounters into ``pair_totals``, rewriting only the affected buckets.

    Returns:
        True if the batch was merged, or False if it was skipped because a batch with that name was already merged.
    """
    table = warehouse.table("pair_totals")
    label = f"batch-{quote_plus(batch_name)}"
    if table.has(label):
        return False
    totals = batch.groupBy(*PAIR_KEY).agg(
        F.count("*").alias("num_points"),
        F.min("pos_time").alias("first_time"),
        F.max("pos_time").alias("last_time"),
        F.min("distance").alias("min_distance"),
        lit(batch_name).alias("first_batch"),
        lit(batch_name).alias("last_batch"),
    )
    if table.exists():
        totals = totals.join(
            table.read().selectExpr(*PAIR_KEY, "struct(*) AS stored"),
            list(PAIR_KEY),
            "left",
        ).selectExpr(
            *PAIR_KEY,
            "num_points + coalesce(stored.num_points, 0) AS num_points",
            "least(first_time, stored.first_time) AS first_time",
            "greatest(last_time, stored.last_time) AS last_time",
            "least(min_distance, stored.min_distance) AS min_distance",
            "coalesce(stored.first_batch, first_batch) AS first_batch",
            "last_batch",
        )
    table.upsert(totals, PAIR_KEY, label)
    return True


def with_batch_outcome(totals: DataFrame, batch_name: str) -> DataFrame:
    """Add the latest batch's upsert ``outcome`` to the stored pair totals: ``inserted``, ``updated`` or ``kept``."""
    outcome = when(col("first_batch") == batch_name, "inserted").when(
        col("last_batch") == batch_name, "updated"
    )
    return totals.withColumn("outcome", outcome.otherwise("kept")).drop(
        "first_batch", "last_batch"
    )


def upsert_airports(
    lines: DataFrame, airports: DataFrame, warehouse: Warehouse
) -> None:
    """Upsert a file of new and changed airports into the airport list, and write the result to ``airports``.

    The last valid line for each code updates every airport with that code, or is inserted if none matches.
    ``invalid_airport_lines`` is overwritten with the invalid lines and their rejection reasons.
    """
    parsed_lines = parse_airport_lines(lines)
    invalid_lines = parsed_lines.filter("reason IS NOT NULL").select(
        "line_no", "line_text", "reason"
    )
    warehouse.table("invalid_airport_lines").replace(invalid_lines)

    update_columns = ("airport_name", "lat", "lon", "elevation")
    latest_updates = first_per_group(
        parsed_lines.filter("reason IS NULL"), ["code"], ["line_no DESC"]
    )
    existing_airports = airports.withColumn("is_listed", lit(True))
    merged = existing_airports.join(
        latest_updates.select("code", struct(*update_columns).alias("line")),
        "code",
        "full",
    ).selectExpr(
        "airport_id",
        "code",
        *(
            f"if(line IS NULL, {name}, line.{name}) AS {name}"
            for name in update_columns
        ),
        "CASE WHEN line IS NULL THEN 'kept' WHEN is_listed THEN 'updated' ELSE 'inserted' END AS outcome",
    )
    warehouse.table("airports").replace(merged)
