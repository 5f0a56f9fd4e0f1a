"""A blocked Bloom filter built and probed using only DataFrame functions.

The filter is stored as a table of pages. Each key hashes to one page and to one bit in each of that page's lanes,
so a probe costs one broadcast table lookup and three bit tests.
"""

import math
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    get,
    getbit,
    lit,
    map_from_entries,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from skygap.storage.folders import materialize

# Broadcast size limit. A saturated filter sends more false positives to the downstream exact step, but drops no matches.
MAX_FILTER_BYTES = 256 * 1024**2
_BITS_PER_KEY = 16
_LANES = 3
_LANE_BITS = 1024
_PAGE_BITS = _LANES * _LANE_BITS


@dataclass(frozen=True)
class BloomFilter:
    """An approximate key set with a false positive rate of about 0.5% and no false negatives."""

    pages: DataFrame
    page_count: int

    @classmethod
    def of(
        cls, df: DataFrame, key: str, max_bytes: int = MAX_FILTER_BYTES
    ) -> "BloomFilter":
        """Build a filter from all values in the ``key`` column."""
        page_count = min(_estimate_page_count(df), _max_page_count(max_bytes))
        return cls(
            _build_filter_pages(_explode_key_bits(df, key, page_count)), page_count
        )

    @classmethod
    def of_repeated(
        cls, df: DataFrame, key: str, max_bytes: int = MAX_FILTER_BYTES
    ) -> "BloomFilter":
        """Build a filter of duplicate keys by setting only the bits that at least two rows hash to.

        Bits are counted over enough pages to keep hash collisions rare, and those pages are then folded to fit the
        broadcast size limit. The filter's load therefore depends on the duplicate keys, not on the unique ones.
        """
        required_pages = _estimate_page_count(df)
        page_count = min(required_pages, _max_page_count(max_bytes))
        fold_factor = math.ceil(required_pages / page_count) ** 2
        repeated_bits_df = (
            _explode_key_bits(df, key, page_count * fold_factor)
            .groupBy("page", "bit")
            .count()
            .filter("count > 1")
        )
        return cls(
            _build_filter_pages(
                repeated_bits_df.withColumn("page", col("page") % page_count)
            ),
            page_count,
        )

    def split(self, df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
        """Split rows into possible matches and definite non-matches, without a shuffle."""
        joined_df = df.join(
            broadcast(self.pages), _page(key, self.page_count) == col("_page"), "left"
        )
        bit_checks = (
            getbit(get("_words", shiftright(bit, 6)), bit % 64) == 1
            for bit in _bit_positions(key)
        )
        might_contain = coalesce(reduce(and_, bit_checks), lit(False))
        return joined_df.filter(might_contain).drop(
            "_page", "_words"
        ), joined_df.filter(~might_contain).drop("_page", "_words")


def sparse_left_join(left_df: DataFrame, right_df: DataFrame, key: str) -> DataFrame:
    """Left join wide rows with a low match rate. Definite non-matches skip the shuffle. Both sides are read twice."""
    candidates_df, unmatched_df = BloomFilter.of(right_df, key).split(left_df, key)
    return candidates_df.join(right_df, key, "left").unionByName(
        unmatched_df, allowMissingColumns=True
    )


def _estimate_page_count(df: DataFrame) -> int:
    return max(1, df.count() * _BITS_PER_KEY // _PAGE_BITS)


def _max_page_count(max_bytes: int) -> int:
    return max(1, max_bytes * 8 // _PAGE_BITS)


def _page(key: str, page_count: int) -> Column:
    return pmod(xxhash64(key), lit(page_count))


def _bit_positions(key: str) -> list[Column]:
    bit_offsets = (
        pmod(xxhash64(key, lit(lane)), lit(_LANE_BITS)).cast("int")
        for lane in range(_LANES)
    )
    return [lane * _LANE_BITS + offset for lane, offset in enumerate(bit_offsets)]


def _explode_key_bits(df: DataFrame, key: str, page_count: int) -> DataFrame:
    return df.select(
        _page(key, page_count).alias("page"),
        explode(array(*_bit_positions(key))).alias("bit"),
    )


def _build_filter_pages(bits_df: DataFrame) -> DataFrame:
    words_df = bits_df.groupBy("page", expr("shiftright(bit, 6) AS word")).agg(
        expr("bit_or(shiftleft(1L, bit % 64)) AS bits")
    )
    pages_df = words_df.groupBy("page").agg(
        map_from_entries(collect_list(struct("word", "bits"))).alias("words")
    )
    dense_sql = f"transform(sequence(0, {_PAGE_BITS // 64 - 1}), word -> coalesce(try_element_at(words, word), 0L))"
    return materialize(
        pages_df.selectExpr("page AS _page", f"{dense_sql} AS _words"), "bloom"
    )
