"""Jaccard similarity settings and pairwise matching of token sets within a bounded-size block."""

from dataclasses import dataclass

import numpy as np

from skygap.llm.jaccard.shingles import SHINGLE_LEVEL_BITS
from skygap.llm.support.arrays import mix64, run_offsets

_MATRIX_COLUMNS = 4096


@dataclass(frozen=True)
class Similarity:
    """Two texts match if the Jaccard similarity of their ``words``-word shingle sets is at least ``percent`` percent.

    A pair is verified only if its prefixes share a token under each of ``orders`` global token orderings.
    """

    words: int = 5
    percent: int = 80
    orders: int = 3

    def __post_init__(self) -> None:
        if self.words < 1 or self.orders < 1 or not 0 < self.percent <= 100:
            raise ValueError(f"not a usable similarity: {self}")

    def prefix(self, tokens: np.ndarray, ordering: int = 0) -> np.ndarray:
        """Return a sorted set's prefix under ``ordering``: one token more than a matching set can be missing.

        Ordering 0 is the natural token order. The others permute tokens with the same shingle frequency level.
        """
        if ordering:
            hash_bits = 64 - SHINGLE_LEVEL_BITS
            tokens = np.sort(
                tokens >> hash_bits << hash_bits
                | mix64(tokens + np.uint64(ordering)) >> SHINGLE_LEVEL_BITS
            )
        return tokens[: len(tokens) * (100 - self.percent) // 100 + 1]

    def long_prefix(self, tokens: np.ndarray) -> np.ndarray:
        """Return the prefix under ordering 0, extended by about half its length."""
        return tokens[: len(self.prefix(tokens)) + self._extension(len(tokens))]

    def long_prefix_overlap(self, size: int) -> int:
        """Return the minimum extended prefix overlap with any matching set: one, plus one per extension token."""
        return 1 + self._extension(size * self.percent // 100)

    def _extension(self, size: int) -> int:
        return size * (100 - self.percent) // 200

    def candidates(self, token_sets: list[np.ndarray]) -> np.ndarray:
        """Return a boolean matrix of the pairs that pass the length filter and every ordering's prefix filter."""
        sizes = np.array([len(tokens) for tokens in token_sets])
        mask = np.triu(
            100 * np.minimum.outer(sizes, sizes)
            >= self.percent * np.maximum.outer(sizes, sizes),
            1,
        )
        for ordering in range(self.orders):
            if len(indices := _get_paired_indices(mask)):
                mask[np.ix_(indices, indices)] &= (
                    count_shared_tokens(
                        [self.prefix(token_sets[i], ordering) for i in indices]
                    )
                    > 0
                )
        return mask

    def links(self, token_sets: list[np.ndarray]) -> np.ndarray:
        """Return a strictly upper triangular boolean matrix of the candidate pairs that meet the threshold."""
        matches = self.candidates(token_sets)
        if len(indices := _get_paired_indices(matches)):
            sizes = np.array([len(token_sets[i]) for i in indices])
            overlaps = count_shared_tokens([token_sets[i] for i in indices])
            matches[np.ix_(indices, indices)] &= 100 * overlaps >= self.percent * (
                np.add.outer(sizes, sizes) - overlaps
            )
        return matches

    def components(self, token_sets: list[np.ndarray]) -> np.ndarray:
        """Label each set with the smallest index in its connected component."""
        src, dst = np.nonzero(self.links(token_sets))
        labels = np.arange(len(token_sets))
        while (labels[src] != labels[dst]).any():
            endpoint_labels = labels[src], labels[dst]
            np.minimum.at(
                labels, np.maximum(*endpoint_labels), np.minimum(*endpoint_labels)
            )
            while (labels != labels[labels]).any():
                labels = labels[labels]
        return labels


def _get_paired_indices(pairs: np.ndarray) -> np.ndarray:
    return np.flatnonzero(pairs.any(axis=0) | pairs.any(axis=1))


def count_shared_tokens(token_sets: list[np.ndarray]) -> np.ndarray:
    """Count the tokens shared by each pair of different sets, using an incidence matrix of tokens in multiple sets."""
    tokens = np.concatenate(token_sets)
    order = np.argsort(tokens)
    doc_freqs = np.diff(run_offsets(tokens[order]))
    rows = np.repeat(np.arange(len(token_sets)), [len(s) for s in token_sets])[
        order[np.repeat(doc_freqs > 1, doc_freqs)]
    ]
    doc_freqs = doc_freqs[doc_freqs > 1]
    columns = np.repeat(np.arange(len(doc_freqs)), doc_freqs)
    overlaps = np.zeros((len(token_sets), len(token_sets)), np.int64)
    for start in range(0, len(doc_freqs), _MATRIX_COLUMNS):
        chunk = slice(*np.searchsorted(columns, [start, start + _MATRIX_COLUMNS]))
        incidence = np.zeros(
            (len(token_sets), min(_MATRIX_COLUMNS, len(doc_freqs) - start)), np.float32
        )
        incidence[rows[chunk], columns[chunk] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps
