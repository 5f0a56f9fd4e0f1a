"""Convert Arrow string columns to flat NumPy arrays of code points and word hashes."""

import sys
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from skygap.llm.support.arrays import mix64, lengths_to_offsets, run_offsets

SPACE = ord(" ")
# Sized so that the intermediate arrays for one slice fit in the CPU cache.
SLICE_BYTES = 128 * 1024
_ROW_BYTES = 32


def slice_by_bytes(
    column: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Split a string or numeric list column into slices of about ``target_bytes``, keeping each value whole."""
    lengths = (
        pc.list_value_length(column)
        if pa.types.is_nested(column.type)
        else pc.binary_length(column)
    )
    sizes = lengths.fill_null(0).to_numpy().astype(np.int64) * (
        4 if pa.types.is_nested(column.type) else 1
    )
    starts = lengths_to_offsets(sizes + _ROW_BYTES)[:-1]
    return (
        slice(*bounds)
        for bounds in pairwise(run_offsets(starts // target_bytes).tolist())
    )


def small_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split record batches into smaller ones based on the byte size of ``column``."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch[column])
    )


def encode_texts(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes, treating null as empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def decode_texts(texts: pa.Array) -> list[str]:
    """Return each text as a string, treating null as empty and replacing invalid UTF-8 with U+FFFD."""
    return [text.decode(errors="replace") for text in encode_texts(texts)]


def to_code_points(
    texts: pa.Array, padding: str = " "
) -> tuple[np.ndarray, np.ndarray]:
    """Pad each text on both sides and return the concatenated code points with per-text offsets."""
    strings = [f"{padding}{text}{padding}" for text in decode_texts(texts)]
    return np.frombuffer(
        "".join(strings).encode("utf-32-le"), np.uint32
    ), lengths_to_offsets([len(s) for s in strings])


def build_char_class_mask(pattern: str) -> np.ndarray:
    """Build a boolean mask, indexed by code point, for a character class such as ``\\p{L}``."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype=np.uint32)
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    mask = np.zeros(len(all_chars), bool)
    for match in regex.finditer(f"[{pattern}]+", all_chars):
        mask[match.start() : match.end()] = True
    return mask


def build_case_fold_table(pattern: str) -> np.ndarray:
    """Build a lookup table that lowercases characters in the given class and maps all others to a space."""
    table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    uppercase_codes = np.flatnonzero(
        build_char_class_mask(r"\p{Changes_When_Lowercased}")
    )
    table[uppercase_codes] = [ord(chr(code).lower()[0]) for code in uppercase_codes]
    table[~build_char_class_mask(pattern)] = SPACE
    return table


class TextSegments:
    """Consecutive segments of a code point array, each hashed by summing the hashes of its (position, character) pairs."""

    def __init__(self, code_points: np.ndarray, lengths: np.ndarray) -> None:
        self._lengths = lengths
        self._starts = lengths_to_offsets(lengths)[:-1]
        positions = np.arange(len(code_points))
        positions -= np.repeat(self._starts, lengths)
        positions <<= sys.maxunicode.bit_length()
        positions |= code_points
        self._sums = np.zeros(len(code_points) + 1, np.uint64)
        np.cumsum(mix64(positions.view(np.uint64)), out=self._sums[1:])

    def hashes(self, prefix_length: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each segment, or of its first ``prefix_length`` characters."""
        lengths = (
            self._lengths
            if prefix_length is None
            else np.minimum(self._lengths, prefix_length)
        )
        return mix64(self._sums[self._starts + lengths] - self._sums[self._starts])


def split_words(
    code_points: np.ndarray, offsets: np.ndarray
) -> tuple[TextSegments, np.ndarray]:
    """Split texts on spaces and return the words with per-text word offsets. Each text must end with a space."""
    is_word_char = code_points != SPACE
    boundaries = np.flatnonzero(np.diff(is_word_char, prepend=False))
    starts, ends = boundaries[::2], boundaries[1::2]
    return TextSegments(code_points[is_word_char], ends - starts), np.searchsorted(
        starts, offsets
    )


class WordSplitter:
    """Tokenizes texts into lowercase runs of letters, marks and digits."""

    def __init__(self) -> None:
        self._folding = build_case_fold_table(r"\p{L}\p{M}\p{N}")

    def __call__(self, texts: pa.Array) -> tuple[TextSegments, np.ndarray]:
        code_points, offsets = to_code_points(texts)
        return split_words(self._folding.take(code_points), offsets)
