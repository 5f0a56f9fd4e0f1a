"""Join a large, possibly skewed DataFrame to a per-key lookup table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an equi-join that stays eligible for Spark's skew join optimisation.

    Spark broadcasts ``lookup_df`` if it is below the broadcast threshold. Otherwise it splits the skewed
    partitions of ``df``, but only when both sides come directly from a shuffle, which a lookup table
    just aggregated by ``on`` does not. Adding a hash of the keys to the join keys forces that shuffle.
    """
    key_hash = f"xxhash64({', '.join(on)}) AS _key_hash"
    joined = df.selectExpr("*", key_hash).join(
        lookup_df.selectExpr("*", key_hash), ["_key_hash", *on], how
    )
    return joined.drop("_key_hash")
