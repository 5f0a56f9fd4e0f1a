"""Encode texts as sets of 64-bit tokens, one per distinct shingle, such that rare shingles sort first.

From the most significant bit, a token holds the shingle's frequency level (4 bits), its words' frequency level
(8 bits) and its hash. Frequencies only affect prefix filter selectivity; any estimate gives the same join result.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import log2

from skygap.llm.support.arrays import mix64, lengths_to_offsets, count_values
from skygap.llm.support.frames import text_or_empty
from skygap.llm.support.texts import encode_texts, small_batches, split_words

SHINGLE_LEVEL_BITS = 4
_WORD_LEVEL_BITS = 8
_HASH_BUCKET_BITS = 23
# A hash is frequent if it reaches this count within a window of this many consecutive words and shingles.
_FREQUENT_COUNT_THRESHOLD = 3
_WINDOW_SIZE = 6_000_000
_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")


class Shingles:
    """The ``width``-word shingles of a batch of texts. A shorter text yields a single shingle of all its words."""

    def __init__(self, texts: pa.Array, width: int) -> None:
        encoded = encode_texts(texts)
        data = np.frombuffer(
            b" ".join([*encoded, b""]).lower().translate(_WHITESPACE_TO_SPACE), np.uint8
        )
        words, offsets = split_words(
            data, lengths_to_offsets([len(text) + 1 for text in encoded])
        )
        word_counts = np.diff(offsets)
        self._width = width
        self._words_left = np.repeat(offsets[1:], word_counts) - np.arange(offsets[-1])
        self._begins = self._words_left >= np.repeat(
            np.minimum(word_counts, width), word_counts
        )
        self.offsets = lengths_to_offsets(self._begins)[offsets]
        self.words = words.hashes()
        self.hashes = mix64(self.sums(self.words, factor=0x9E3779B97F4A7C15))

    def sums(self, values: np.ndarray, factor: int = 1) -> np.ndarray:
        """Evaluate a polynomial at ``factor`` per shingle, with its words' ``values`` as coefficients, modulo 2**64."""
        sums = values.astype(np.uint64)
        for shift in range(1, self._width):
            sums[:-shift] += (
                values[shift:]
                * np.uint64(pow(factor, shift, 2**64))
                * (self._words_left[:-shift] > shift)
            )
        return sums[self._begins]


def build_frequency_table(docs: DataFrame, width: int) -> np.ndarray:
    """Build an 8 MB lookup table of the corpus log frequency of repeated words and shingles per hash bucket."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        window, num_hashes = [], 0
        for batch in small_batches(batches):
            shingles = Shingles(batch["text"], width)
            window += [shingles.words, shingles.hashes]
            num_hashes += len(shingles.words) + len(shingles.hashes)
            if num_hashes >= _WINDOW_SIZE:
                yield _count_frequent_buckets(window)
                window, num_hashes = [], 0
        if window:
            yield _count_frequent_buckets(window)

    counts = docs.select(text_or_empty().alias("text")).mapInArrow(
        count_partition, "slot int, n long"
    )
    log_counts = (
        counts.groupBy("slot")
        .agg(log2(F.sum("n")).cast("byte").alias("level"))
        .toArrow()
    )
    freq_table = np.zeros(2**_HASH_BUCKET_BITS, np.uint8)
    freq_table[log_counts["slot"].to_numpy()] = log_counts["level"].to_numpy()
    # In a large corpus every bucket has repeats, so only frequencies above the median are informative.
    return freq_table - np.minimum(freq_table, np.uint8(np.median(freq_table)))


def build_token_sets(
    texts: pa.Array, width: int, freq_table: np.ndarray
) -> list[np.ndarray]:
    """Return the sorted, distinct tokens of each text."""
    shingles = Shingles(texts, width)
    shingle_levels = np.minimum(
        freq_table[_hash_buckets(shingles.hashes)], 2**SHINGLE_LEVEL_BITS - 1
    ).astype(np.uint64)
    word_levels = np.minimum(
        shingles.sums(freq_table[_hash_buckets(shingles.words)]),
        2**_WORD_LEVEL_BITS - 1,
    )
    level_bits = SHINGLE_LEVEL_BITS + _WORD_LEVEL_BITS
    tokens = (shingle_levels << _WORD_LEVEL_BITS | word_levels) << (
        64 - level_bits
    ) | shingles.hashes >> level_bits
    return [
        count_values(tokens[start:end])[0]
        for start, end in pairwise(shingles.offsets.tolist())
    ]


def _hash_buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _HASH_BUCKET_BITS)).view(np.int64)


def _count_frequent_buckets(window: list[np.ndarray]) -> pa.RecordBatch:
    hashes = np.concatenate(window)
    hashes.sort()
    lag = _FREQUENT_COUNT_THRESHOLD - 1
    frequent_hashes, counts = count_values(hashes[lag:][hashes[lag:] == hashes[:-lag]])
    return pa.record_batch(
        {"slot": _hash_buckets(frequent_hashes).astype(np.int32), "n": counts + lag}
    )
