"""Sort keys for deterministic row selection, canonical pair ordering and fast sorting."""

from collections.abc import Container, Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr


def ordered_struct(columns: Iterable[str], nullable: Container[str] = ()) -> Column:
    """Build a struct that sorts by ``columns`` from left to right, with nulls last for those in ``nullable``.

    Fields keep their column names, so ``min`` over the struct selects a whole row. This allows
    map-side aggregation, which reduces skewed keys before the shuffle.
    """
    fields = (
        f"{name} IS NULL AS {name}_is_null, {name}" if name in nullable else name
        for name in columns
    )
    return expr(f"struct({', '.join(fields)})")


def sort_prefix_sql(keys: Sequence[str]) -> str:
    """Return SQL that hashes ``keys`` into a bigint sort prefix; collisions are rare but possible.

    Spark compares sort prefixes without reading the rows. If ``pos_time`` is a key, it supplies the high
    32 bits, which preserves memory locality for time-ordered input.
    """
    key_hash = f"xxhash64({', '.join(keys)})"
    if "pos_time" not in keys:
        return key_hash
    return f"shiftleft(coalesce(pos_time, 0L), 32) | shiftrightunsigned({key_hash}, 32)"


def unordered_pair() -> list[Column]:
    """Return the canonical pair key: the lesser of ``icao`` and ``icao2`` as ``icao_a``, the greater as ``icao_b``."""
    return [
        expr("least(icao, icao2) AS icao_a"),
        expr("greatest(icao, icao2) AS icao_b"),
    ]
