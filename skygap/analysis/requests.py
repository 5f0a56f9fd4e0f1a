"""Answer marker-click and identifier lookup requests in batch, with a single pass over the encounter log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    expr,
    posexplode,
)

from skygap.analysis.pairs import IDENTIFIER_COLUMNS
from skygap.functions.display import search_form
from skygap.functions.numbers import total
from skygap.operators.lookup import lookup_join
from skygap.schemas import PAIR_KEY


def get_requests_by_kind(requests: DataFrame, kind: str, *parameters: str) -> DataFrame:
    """Return the id and parameters of each request of the given kind, deduplicated."""
    return (
        requests.filter(col("kind") == kind)
        .select("request_id", *parameters)
        .distinct()
    )


def get_clicked_pair_histories(requests: DataFrame, log: DataFrame) -> DataFrame:
    """Return the log rows of each directed pair whose marker was clicked, with its ``requests`` count.

    The second aircraft's marker lists the pair in reverse order, so its addresses are swapped back.
    """
    request_counts = (
        get_requests_by_kind(requests, "history", *PAIR_KEY, "is_other")
        .selectExpr(
            "if(is_other, icao2, icao) AS icao", "if(is_other, icao, icao2) AS icao2"
        )
        .groupBy(*PAIR_KEY)
        .agg(count("*").alias("requests"))
    )
    return lookup_join(log, request_counts, PAIR_KEY).select(
        *PAIR_KEY,
        "requests",
        "pos_time",
        "lat",
        "lon",
        "alt",
        "lat2",
        "lon2",
        "alt2",
        "distance"
    )


def answer_lookup_requests(requests: DataFrame, log: DataFrame) -> DataFrame:
    """For each lookup, count the rows that match its term exactly and those that match ignoring case and padding.

    The log is pre-aggregated to one row per identifier before joining the requests, which avoids join
    fan-out when a frequently searched term matches an aircraft with many rows.
    """
    exact_terms = array(*IDENTIFIER_COLUMNS)
    normalized_terms = array(*map(search_form, IDENTIFIER_COLUMNS))
    aggregations = F.max("last_time").alias("last_time"), F.min("min_distance").alias(
        "min_distance"
    )
    per_term = (
        log.selectExpr(
            *IDENTIFIER_COLUMNS, "pos_time AS last_time", "distance AS min_distance"
        )
        .groupBy(*IDENTIFIER_COLUMNS)
        .agg(count("*").alias("matches"), *aggregations)
        .select(
            "*",
            posexplode(array(exact_terms, normalized_terms)).alias("loose", "terms"),
        )
        .withColumn("term", explode(array_distinct("terms")))
        .groupBy("loose", "term")
        .agg(F.sum("matches").alias("matches"), *aggregations)
    )
    request_terms = get_requests_by_kind(requests, "lookup", "term").select(
        "request_id",
        posexplode(array("term", search_form("term"))).alias("loose", "term"),
    )
    return (
        lookup_join(request_terms, per_term, ["loose", "term"], "left")
        .groupBy("request_id")
        .agg(
            total("if(loose = 0, matches, 0)").alias("exact_rows"),
            expr("max(last_time) FILTER (WHERE loose = 0) AS last_time"),
            expr("min(min_distance) FILTER (WHERE loose = 0) AS min_distance"),
            total("if(loose = 1, matches, 0)").alias("loose_rows"),
        )
    )
