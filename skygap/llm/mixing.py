"""Resample sources to target weights with Poisson sampling, using only DataFrame functions.

A source's repetition rate is its target character count divided by its actual character count. Each
document is hashed to a uniform value, and the inverse Poisson CDF for that rate gives its number of
copies. No random state is involved, so a retried task produces the same rows.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    create_map,
    exp,
    explode,
    expr,
    greatest,
    isnull,
    length,
    lit,
    shiftrightunsigned,
    size,
    sort_array,
    try_element_at,
    when,
    xxhash64,
)

from skygap.llm.support.frames import pack_row, text_or_empty
from skygap.storage.folders import materialize

ADDED_COLUMNS = ("repetition_rate", "copy_no", "shuffle_key")
_PARTITION_CHARS = 128 * 1024**2
# Number of hash bits that a double can represent exactly.
_RANDOM_BITS = 53


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    seed: int = 0,
    annotate: bool = True,
) -> DataFrame:
    """Upsample or downsample each ``source`` to its target share of characters, then shuffle the documents.

    A null source is treated as its own source. Null or empty text counts as one character. Sampling depends on
    ``doc_id`` (which may be null) and the full text, so duplicate rows are all counted and get the same number
    of copies. Empty input produces empty output.

    Args:
        weights: Relative weight of each source. Unlisted sources are dropped, and the weight of listed
            sources with no documents is redistributed to the others.
        temperature: If ``weights`` is not given, each source is weighted by ``size ** (1 / temperature)``.
            1 preserves the original proportions; higher values flatten them.
        epochs: Expected output size as a multiple of the input size.
        annotate: Whether to add ``repetition_rate``, ``copy_no`` (1-based) and ``shuffle_key``.

    Returns:
        The sampled rows, sorted by ``shuffle_key`` within and across partitions.
    """
    if temperature <= 0 or not all(
        0 <= value < math.inf for value in [epochs, *(weights or {}).values()]
    ):
        raise ValueError(
            "the temperature must be positive, and epochs and weights finite and not negative"
        )
    char_count = F.sum(greatest(length(text_or_empty()), lit(1))).alias("chars")
    sources = materialize(docs.groupBy("source").agg(char_count), "sources").withColumn(
        "weight", _source_weight(weights, temperature)
    )
    total_chars, total_weight = sources.agg(F.sum("chars"), F.sum("weight")).first()
    target_chars = epochs * (total_chars or 0)
    rate = col("weight") / (total_weight or 1.0) * target_chars / col("chars")
    rates = sources.select(
        col("source").alias("rated"), rate.alias("repetition_rate")
    ).filter("repetition_rate > 0")

    rows = docs.select(
        pack_row(docs, ADDED_COLUMNS if annotate else ()),
        "source",
        xxhash64(lit(seed), "doc_id", text_or_empty()).alias("draw"),
    )
    uniform = shiftrightunsigned("draw", 64 - _RANDOM_BITS) / float(2**_RANDOM_BITS)
    num_copies = col("least_count") + size(
        F.filter("cumulative", lambda probability: probability <= uniform)
    )
    # Spark broadcasts the CDFs if their measured size allows it; otherwise it splits the skewed join for large sources.
    copies = (
        rows.join(
            materialize(_build_poisson_cdfs(rates), "rates"), expr("source <=> rated")
        )
        .withColumn("count", num_copies)
        .withColumn("copy_no", explode(expr("if(count > 0, sequence(1, count), null)")))
        .withColumn("shuffle_key", shiftrightunsigned(xxhash64("draw", "copy_no"), 1))
    )
    shuffled = _sort_by_shuffle_key(copies.select("row", *ADDED_COLUMNS), target_chars)
    return shuffled.select("row.*", *(ADDED_COLUMNS if annotate else ()))


def _source_weight(
    weights: Mapping[str | None, float] | None, temperature: float
) -> Column:
    if weights is None:
        return F.pow("chars", 1 / temperature)
    map_args = [
        lit(item)
        for name, weight in weights.items()
        if name is not None
        for item in (name, float(weight))
    ]
    configured_weight = try_element_at(
        create_map(*map_args).cast("map<string, double>"), "source"
    )
    return when(isnull("source"), float(weights.get(None, 0))).otherwise(
        coalesce(configured_weight, lit(0.0))
    )


def _build_poisson_cdfs(rates: DataFrame) -> DataFrame:
    """Build the Poisson CDF for each rate as a ``cumulative`` array starting at ``least_count``.

    Counts more than nine standard deviations from the mean are too unlikely to be sampled. Probabilities are
    accumulated in log space from the ratio of consecutive terms and then normalised, because ``exp(-rate)``
    underflows to zero for rates above 745.
    """
    half_width = "(9 * sqrt(repetition_rate) + 16)"
    counts_sql = f"sequence(greatest(floor(repetition_rate - {half_width}), 0), ceil(repetition_rate + {half_width}))"
    source_window = Window.partitionBy("rated")
    cumulative_window = source_window.orderBy("count")
    return (
        rates.withColumn("count", explode(expr(counts_sql)))
        .withColumn(
            "log_mass",
            F.sum(expr("ln(repetition_rate / greatest(count, 1))")).over(
                cumulative_window
            ),
        )
        .withColumn(
            "mass", exp(col("log_mass") - F.max("log_mass").over(source_window))
        )
        .withColumn(
            "chance",
            F.sum("mass").over(cumulative_window) / F.sum("mass").over(source_window),
        )
        .groupBy("rated", "repetition_rate")
        .agg(
            F.min("count").alias("least_count"),
            sort_array(collect_list("chance")).alias("cumulative"),
        )
    )


def _sort_by_shuffle_key(df: DataFrame, total_chars: float) -> DataFrame:
    """Sort by ``shuffle_key``. The key is uniform, so equal-width ranges balance partitions without a sampling pass."""
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(
        shuffle_partitions, math.ceil(total_chars / _PARTITION_CHARS), 2
    )
    partition_id = expr(f"int(shuffle_key DIV {2**63 // num_partitions + 1})")
    return df.repartitionById(num_partitions, partition_id).sortWithinPartitions(
        "shuffle_key"
    )
