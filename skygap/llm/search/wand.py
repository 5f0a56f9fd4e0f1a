"""Block-max WAND (Ding and Suel, SIGIR 2011) over one shard, using array operations instead of cursors.

A query's short posting lists are scanned to compute partial scores that drive the search. The long lists, which
hold most postings, are never traversed: a document is looked up in them only if two upper bounds reach the
threshold, the current k-th best score. It must be a *pivot*, reaching the threshold with the maxima of the long
lists, and it must still reach it with the maxima of its own *block*. The threshold rises as documents are evaluated.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from skygap.llm.support.arrays import lengths_to_offsets, concat_ranges, run_offsets

BLOCK_DOCUMENTS = 8
# A posting list is long if it covers at least this fraction of the shard and is among the _MAX_LONG_LISTS longest.
_LONG_LIST_FRACTION = 1 / 8
_MAX_LONG_LISTS = 256
_INITIAL_EVALUATIONS = 64
_POSTINGS_PER_BATCH = 2**17
# Weights are quantized to this step so that sums are exact in any order and identical documents tie exactly.
_WEIGHT_STEP = 2.0**-30


@dataclass(frozen=True)
class Bm25:
    """BM25 scoring parameters and corpus-wide statistics."""

    documents: int
    mean_length: float
    k1: float
    b: float

    def idf(self, frequencies: np.ndarray) -> np.ndarray:
        """Return the IDF for each document frequency. The result is always positive."""
        return np.log1p((self.documents - frequencies + 0.5) / (frequencies + 0.5))

    def damping(self, lengths: np.ndarray) -> np.ndarray:
        """Return each document's length norm: the term frequency at which a term reaches half its maximum weight."""
        return self.k1 * (1 - self.b + self.b * lengths / self.mean_length)


class Shard:
    """The weighted posting lists of one shard. ``evaluated`` counts the documents that were fully scored.

    Args:
        tie_ranks: Tie-breaker for each document; among equal scores, the lowest rank comes first.
        idf: IDF of each term, or 0 for terms that appear in no query.
    """

    def __init__(
        self,
        scorer: Bm25,
        lengths: np.ndarray,
        tie_ranks: np.ndarray,
        idf: np.ndarray,
        frequencies: np.ndarray,
        holders: np.ndarray,
        counts: np.ndarray,
    ) -> None:
        self.evaluated = 0
        self._blocks = -(-len(lengths) // BLOCK_DOCUMENTS)
        # Lay out document slots with one column per block, so a single pass over the rows covers all blocks.
        self._documents = (
            np.arange(self._blocks * BLOCK_DOCUMENTS)
            .reshape(self._blocks, -1)
            .T.ravel()
        )
        self._tie_ranks = np.resize(tie_ranks, len(self._documents))[self._documents]
        doc_to_slot = np.argsort(self._documents).astype(np.uint16)
        length_norms = scorer.damping(lengths)

        long_terms = np.flatnonzero(
            (frequencies >= _LONG_LIST_FRACTION * len(lengths)) & (idf > 0)
        )
        long_terms = long_terms[np.argsort(-frequencies[long_terms])[:_MAX_LONG_LISTS]]
        self._long_numbers = np.full(len(idf), -1, np.int16)
        self._long_numbers[long_terms] = np.arange(len(long_terms))
        self._long_weights = np.zeros((len(self._documents), len(long_terms)))
        # Concatenating hundreds of short lists is much faster with bytes than with arrays.
        self._short_slots, self._short_weights = np.full((2, len(idf)), b"", object)

        offsets = lengths_to_offsets(frequencies)
        query_terms = np.flatnonzero(idf > 0)
        for start, end in pairwise(
            run_offsets(offsets[query_terms] // _POSTINGS_PER_BATCH)
        ):
            terms = query_terms[start:end]
            postings = concat_ranges(offsets[terms], frequencies[terms])
            saturation = (
                counts[postings]
                * (scorer.k1 + 1)
                / (counts[postings] + length_norms[holders[postings]])
            )
            weights = (
                np.ceil(
                    np.repeat(idf[terms], frequencies[terms])
                    * saturation
                    / _WEIGHT_STEP
                )
                * _WEIGHT_STEP
            )
            self._add_lists(
                terms, frequencies[terms], doc_to_slot[holders[postings]], weights
            )

        block_weights = self._long_weights.reshape(
            BLOCK_DOCUMENTS, self._blocks, len(long_terms)
        )
        self._block_maxima = np.ascontiguousarray(block_weights.max(axis=0).T)
        self._list_maxima = self._block_maxima.max(axis=1)

    def _add_lists(
        self,
        terms: np.ndarray,
        frequencies: np.ndarray,
        slots: np.ndarray,
        weights: np.ndarray,
    ) -> None:
        long_ids = np.repeat(self._long_numbers[terms], frequencies)
        self._long_weights[slots[long_ids >= 0], long_ids[long_ids >= 0]] = weights[
            long_ids >= 0
        ]
        short_indices = np.flatnonzero(self._long_numbers[terms] < 0)
        offsets = lengths_to_offsets(frequencies)
        for buffers, values in (
            (self._short_slots, slots.data),
            (self._short_weights, weights.data),
        ):
            bounds = zip(
                offsets[short_indices].tolist(), offsets[short_indices + 1].tolist()
            )
            buffers[terms[short_indices]] = np.fromiter(
                (values[start:end].tobytes() for start, end in bounds), object
            )

    def top(
        self, queries: list[np.ndarray], k: int, min_scores: np.ndarray | None = None
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the indices and scores of the top k documents for each query, in rank order.

        Args:
            queries: The distinct term IDs of each query.
            min_scores: Minimum score a document must reach for each query, or 0 for no minimum.
        """
        long_masks = np.zeros((len(queries), len(self._list_maxima) + 1))
        for mask, terms in zip(long_masks, queries):
            mask[self._long_numbers[terms]] = 1
        long_masks = long_masks[:, :-1]
        min_scores = np.zeros(len(queries)) if min_scores is None else min_scores
        query_args = zip(
            queries,
            long_masks,
            long_masks @ self._list_maxima,
            long_masks @ self._block_maxima,
            min_scores,
        )
        return [self._top(*args, k) for args in query_args]

    def _top(
        self,
        terms: np.ndarray,
        long_mask: np.ndarray,
        list_bound: float,
        block_bounds: np.ndarray,
        min_score: float,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        partial_scores = np.bincount(
            np.frombuffer(b"".join(self._short_slots[terms].tolist()), np.uint16),
            np.frombuffer(bytearray().join(self._short_weights[terms].tolist())),
            len(self._documents),
        ).astype(np.float64, copy=False)
        block_partials = partial_scores.reshape(BLOCK_DOCUMENTS, self._blocks)
        max_partials = block_partials.max(axis=0)

        top_slots = np.empty(0, np.intp)
        top_scores = np.empty(0)
        threshold = max(min_score, _WEIGHT_STEP)
        if not min_score:
            # Initialise the threshold from the best document in each of the k blocks with the highest partial scores.
            blocks = np.argpartition(max_partials, -min(k, self._blocks))[-k:]
            slots = block_partials[:, blocks].argmax(axis=0) * self._blocks + blocks
            top_slots, top_scores = self._best(
                slots, self._evaluate(slots, partial_scores, long_mask), k
            )
            threshold = top_scores[-1] if len(top_slots) == k else threshold
            partial_scores[slots] = -np.inf

        (blocks,) = (max_partials >= threshold - list_bound).nonzero()
        blocks = blocks[max_partials[blocks] + block_bounds[blocks] >= threshold]
        if not len(blocks):
            return self._documents[top_slots], top_scores
        rows, columns = (
            block_partials.take(blocks, axis=1) >= threshold - block_bounds[blocks]
        ).nonzero()
        slots = rows * self._blocks + blocks[columns]
        slots = slots[np.argsort(-partial_scores[slots])]
        batch_size = _INITIAL_EVALUATIONS
        while len(slots):
            batch = slots[:batch_size]
            slots = slots[batch_size:]
            batch_scores = self._evaluate(batch, partial_scores, long_mask)
            if (qualifies := batch_scores >= threshold).any():
                top_slots, top_scores = self._best(
                    np.append(top_slots, batch[qualifies]),
                    np.append(top_scores, batch_scores[qualifies]),
                    k,
                )
                threshold = top_scores[-1] if len(top_slots) == k else threshold
                slots = slots[
                    partial_scores[slots] + block_bounds[slots % self._blocks]
                    >= threshold
                ]
            batch_size *= 8
        return self._documents[top_slots], top_scores

    def _evaluate(
        self, slots: np.ndarray, partial_scores: np.ndarray, long_mask: np.ndarray
    ) -> np.ndarray:
        self.evaluated += len(slots)
        return (
            partial_scores[slots] + self._long_weights.take(slots, axis=0) @ long_mask
        )

    def _best(
        self, slots: np.ndarray, scores: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        order = np.lexsort((self._tie_ranks[slots], -scores))[
            : min(k, np.count_nonzero(scores))
        ]
        return slots[order], scores[order]
