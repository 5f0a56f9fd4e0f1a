"""Use a Bloom filter to drop nearly all rows with non-matching keys before a shuffle."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast

from skygap.storage.folders import checkpoint

# Keeps the Bloom filter small enough to broadcast. Additional keys only raise the false positive rate.
MAX_WORDS = 2**21
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4


@dataclass(frozen=True)
class Sieve:
    """A Bloom filter stored as a table of 64-bit words. It has no false negatives and is deterministic per key."""

    words: DataFrame
    size: int

    @classmethod
    def of(cls, keys_df: DataFrame, expected_keys: int) -> "Sieve":
        """Build a filter using each row of ``keys_df`` as a key, sized for about ``expected_keys`` distinct keys."""
        num_words = min(MAX_WORDS, expected_keys // _KEYS_PER_WORD + 1)
        words = (
            _with_bloom_hashes(keys_df, keys_df.columns, num_words)
            .groupBy("_word")
            .agg(bit_or("_mask").alias("_bits"))
        )
        return cls(checkpoint(words), num_words)

    def passing(self, df: DataFrame, key_exprs: Sequence[str]) -> DataFrame:
        """Return rows whose key may be in the filter. The SQL ``key_exprs`` must match its key types and order."""
        probed = _with_bloom_hashes(df, key_exprs, self.size).join(
            broadcast(self.words), "_word"
        )
        return probed.filter("_bits & _mask = _mask").select(*df.columns)


def _with_bloom_hashes(
    df: DataFrame, key_exprs: Sequence[str], num_words: int
) -> DataFrame:
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright(_hash, {6 * n}) & 63))"
        for n in range(_BITS_PER_KEY)
    )
    word_index = f"shiftrightunsigned(_hash, {6 * _BITS_PER_KEY}) % {num_words}"
    hashed = df.selectExpr("*", f"xxhash64({', '.join(key_exprs)}) AS _hash")
    return hashed.selectExpr(*df.columns, f"{word_index} AS _word", f"{mask} AS _mask")
