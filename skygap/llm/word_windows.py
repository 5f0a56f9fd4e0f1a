"""Hash sliding word windows (shingles) and compute seeds that identify candidate duplicates.

A window's *seed* is the minimum hash of its shorter word n-grams (winnowing: Schleimer et al., 2003). It depends only
on the window, so identical windows have identical seeds regardless of word length. Adjacent windows usually share
a seed; such a run of windows is called a *stretch*.
"""

import numpy as np
import pyarrow as pa

from skygap.llm.support.arrays import (
    list_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    rolling_reduce,
)
from skygap.llm.support.texts import TextSegments, build_char_class_mask, to_code_points

SEGMENTS_SCHEMA = "pieces array<struct<seed: long, digest: long, start: int, end: int>>"


class WordWindows:
    """Kernels that return ``SEGMENTS_SCHEMA``. Words are split on whitespace, and all whitespace is equivalent."""

    def __init__(self, words: int) -> None:
        if words < 1:
            raise ValueError("a window needs at least one word")
        self._words = words
        self._seed_words = -(-words // 3)
        self._is_space = np.append(
            np.trim_zeros(build_char_class_mask(r"\s"), "b"), False
        )

    def windows(self, texts: pa.Array) -> list[pa.Array]:
        """Return one segment per complete sliding window."""
        return _build_segment_arrays(*self._windows(texts))

    def stretches(self, texts: pa.Array) -> list[pa.Array]:
        """Return one segment per run of equal seeds, splitting long runs so that all windows in a segment overlap."""
        seeds, digests, starts, ends, offsets = self._windows(texts)
        run_bounds = np.union1d(run_offsets(seeds), offsets)
        num_segments = -(-np.diff(run_bounds) // self._words)
        first_idx = (
            np.repeat(run_bounds[:-1], num_segments)
            + concat_ranges(np.zeros_like(num_segments), num_segments) * self._words
        )
        last_idx = np.append(first_idx, len(seeds))[1:] - 1
        segment_digests = np.add.reduceat(digests, first_idx) + mix64(
            digests[first_idx]
        )
        return _build_segment_arrays(
            seeds[first_idx],
            segment_digests,
            starts[first_idx],
            ends[last_idx],
            np.searchsorted(first_idx, offsets),
        )

    def _windows(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        code_points, offsets = to_code_points(texts)
        is_word_char = ~self._is_space.take(code_points, mode="clip")
        word_bounds = np.flatnonzero(np.diff(is_word_char, prepend=False))
        starts, ends = word_bounds[::2], word_bounds[1::2]
        hashes = TextSegments(code_points[is_word_char], ends - starts).hashes()

        word_offsets = np.searchsorted(starts, offsets)
        num_windows = np.maximum(np.diff(word_offsets) - self._words + 1, 0)
        first_idx = concat_ranges(word_offsets[:-1], num_windows)
        last_idx = first_idx + self._words - 1
        text_starts = np.repeat(offsets[:-1] + 1, num_windows)
        seeds = rolling_reduce(
            np.minimum,
            rolling_reduce(_combine_hashes, hashes, self._seed_words),
            self._words - self._seed_words + 1,
        )
        digests = rolling_reduce(_combine_hashes, hashes, self._words)
        return (
            seeds[last_idx],
            digests[last_idx],
            starts[first_idx] - text_starts,
            ends[last_idx] - text_starts,
            lengths_to_offsets(num_windows),
        )


def _combine_hashes(later: np.ndarray, earlier: np.ndarray) -> np.ndarray:
    return mix64(later + earlier * np.uint64(3))


def _build_segment_arrays(
    seeds: np.ndarray,
    digests: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    offsets: np.ndarray,
) -> list[pa.Array]:
    columns = (
        seeds.view(np.int64),
        digests.view(np.int64),
        starts.astype(np.int32),
        ends.astype(np.int32),
    )
    return [
        list_array(
            pa.StructArray.from_arrays(columns, ["seed", "digest", "start", "end"]),
            offsets,
        )
    ]
