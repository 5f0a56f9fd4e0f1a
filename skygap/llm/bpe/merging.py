"""Apply BPE merges to a batch of words using vectorized operations."""

import numpy as np

from skygap.llm.support.arrays import lengths_to_offsets, run_offsets

_NO_MERGE = np.iinfo(np.int32).max


class MergeTable:
    """Lookup table of ``(left id, right id, merged id)`` merges, supplied in rank order and sorted by pair key."""

    def __init__(self, merges: np.ndarray) -> None:
        left, right, self._merged = merges.reshape(-1, 3).astype(np.int32).T
        keys = _pack_pair_keys(left, right)
        order = np.argsort(keys)
        # A sentinel greater than every pair key keeps binary search results in bounds.
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._ranks = np.append(order, _NO_MERGE).astype(np.int32)

        ranks = np.arange(len(keys))
        creation_rank = np.full(merges.max(initial=0) + 1, -1)
        np.maximum.at(creation_rank, self._merged, ranks)
        # If no merge creates a higher-priority pair, all occurrences of a pair in a word can merge in one iteration.
        self._all_at_once = bool(
            (np.maximum(creation_rank[left], creation_rank[right]) < ranks).all()
        )

    def apply(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges to words stored as a flat symbol array. Returns a flat token array and the word offsets.

        Each iteration merges the lowest-rank pair in every word and removes finished words from the working array.
        """
        symbols = symbols.astype(np.int32)
        word_ids = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
        ranks = self._pair_ranks(symbols, word_ids, np.arange(len(symbols)))
        done_symbols = [symbols[:0]]
        done_word_ids = [word_ids[:0]]
        while len(symbols):
            offsets = run_offsets(word_ids)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, offsets[:-1]), np.diff(offsets)
            )
            active = min_ranks != _NO_MERGE
            done_symbols.append(symbols[~active])
            done_word_ids.append(word_ids[~active])

            positions = self._without_overlaps(
                np.flatnonzero((ranks == min_ranks) & active), word_ids
            )
            symbols[positions] = self._merged[ranks[positions]]
            active[positions + 1] = False
            stale = np.zeros(len(symbols), bool)
            stale[positions] = stale[positions - 1] = True
            symbols = symbols[active]
            word_ids = word_ids[active]
            ranks = ranks[active]
            stale = np.flatnonzero(stale[active])
            ranks[stale] = self._pair_ranks(symbols, word_ids, stale)

        word_ids = np.concatenate(done_word_ids)
        tokens = np.concatenate(done_symbols)[np.argsort(word_ids, kind="stable")]
        return tokens, lengths_to_offsets(np.bincount(word_ids, minlength=len(lengths)))

    def _pair_ranks(
        self, symbols: np.ndarray, word_ids: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Look up the rank of the pair starting at each position using binary search."""
        next_pos = np.minimum(positions + 1, len(symbols) - 1)
        keys = _pack_pair_keys(symbols[positions], symbols[next_pos])
        key_idx = np.searchsorted(self._keys, keys)
        can_merge = (
            (self._keys[key_idx] == keys)
            & (word_ids[positions] == word_ids[next_pos])
            & (next_pos > positions)
        )
        return np.where(can_merge, self._ranks[key_idx], _NO_MERGE)

    def _without_overlaps(
        self, positions: np.ndarray, word_ids: np.ndarray
    ) -> np.ndarray:
        """Select non-overlapping merge positions, leftmost first: in ``aaa`` only the first two symbols merge."""
        if not self._all_at_once:
            return positions[run_offsets(word_ids[positions])[:-1]]
        indices = np.arange(len(positions))
        offsets = run_offsets(positions - indices)
        return positions[(indices - np.repeat(offsets[:-1], np.diff(offsets))) % 2 == 0]


def _pack_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right
