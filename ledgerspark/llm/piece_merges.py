"""Check whether two pieces can be adjacent in a BPE encoding. Executor-side code for `piece_lattice`.

Running BPE on two concatenated pieces interleaves the merges each would make alone, until a merge across their
boundary outranks the next merge of both. Each piece's merge sequence is therefore precomputed once, and pairs are
checked in vectorised batches by stepping through their two sequences together.
"""

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd

from ledgerspark.llm.piece_vocabulary import PieceVocabulary

# Size of the direct-mapped pair cache (a prime). Each slot holds the last pair that hashed to it.
_REMEMBERED_PAIRS = 1_048_573


class MergeRecords:
    """The BPE merge sequence of every piece: its first symbol, last symbol and next merge score at each step."""

    def __init__(self, vocabulary: PieceVocabulary):
        scores = {
            piece: vocabulary.scores[piece_id]
            for piece, piece_id in vocabulary.ids.items()
        }
        symbol_ids = {
            symbol: i
            for i, symbol in enumerate(dict.fromkeys([*scores, *"".join(scores)]))
        }
        self._piece_count = len(vocabulary.scores)
        self._symbol_count = len(symbol_ids)

        pair_scores = {
            symbol_ids[piece[:split]] * len(symbol_ids)
            + symbol_ids[piece[split:]]: score
            for piece, score in scores.items()
            for split in range(1, len(piece))
            if piece[:split] in symbol_ids and piece[split:] in symbol_ids
        }
        # The trailing -inf is a sentinel for symbol pairs that form no piece, for which the index lookup returns -1.
        self._seams = pd.Index(list(pair_scores), np.int64)
        self._seam_scores = np.array([*pair_scores.values(), -np.inf])

        self._start = np.full(self._piece_count, -1)
        self._reachable = np.ones(self._piece_count, bool)
        merge_steps = []
        for piece, piece_id in vocabulary.ids.items():
            self._start[piece_id] = len(merge_steps)
            merge_steps += [
                (symbol_ids[first], symbol_ids[last], score)
                for first, last, score in _merges(piece, scores)
            ]
            self._reachable[piece_id] = merge_steps[-1][0] == symbol_ids[piece]
        self._first, self._last, self._next_score = map(np.array, zip(*merge_steps))

    @cached_property
    def _remembered(self) -> np.ndarray:
        """The pair cache, allocated lazily so that it is not serialised to the executors."""
        return np.full(_REMEMBERED_PAIRS, -1)

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether BPE encodes each concatenated pair as the same two pieces. Unknown pieces never merge."""
        pair_keys = left * self._piece_count + right
        # Each cache entry packs a pair key with its result in the lowest bit.
        entries = self._remembered[pair_keys % len(self._remembered)]
        cache_misses = np.flatnonzero(entries >> 1 != pair_keys)
        if len(cache_misses):
            inverse_indices, new_keys = pd.factorize(pair_keys[cache_misses])
            new_entries = new_keys << 1 | self._judge(
                *np.divmod(new_keys, self._piece_count)
            )
            self._remembered[new_keys % len(self._remembered)] = new_entries
            entries[cache_misses] = new_entries[inverse_indices]
        return (entries & 1).astype(bool)

    def _judge(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether each pair can be adjacent by replaying its merges. Score ties go to the leftmost merge."""
        is_valid = self._reachable[left] & self._reachable[right]
        pending = np.flatnonzero(
            is_valid & (self._start[left] >= 0) & (self._start[right] >= 0)
        )
        left_step = self._start[left[pending]]
        right_step = self._start[right[pending]]
        while len(pending):
            boundary_key = (
                self._last[left_step] * self._symbol_count + self._first[right_step]
            )
            boundary_score = self._seam_scores[self._seams.get_indexer(boundary_key)]
            left_score = self._next_score[left_step]
            right_score = self._next_score[right_step]
            crosses_boundary = (boundary_score > left_score) & (
                boundary_score >= right_score
            )
            is_valid[pending[crosses_boundary]] = False
            is_active = ~crosses_boundary & (
                np.maximum(left_score, right_score) > -np.inf
            )
            left_step = left_step + (left_score >= right_score)
            right_step = right_step + (left_score < right_score)
            pending = pending[is_active]
            left_step = left_step[is_active]
            right_step = right_step[is_active]
        return is_valid


def _merges(piece: str, scores: dict[str, float]) -> Iterator[tuple[str, str, float]]:
    """Yield (first symbol, last symbol, merge score) before each BPE merge, then the final state with score -inf."""
    symbols = list(piece)
    while True:
        pair_scores = [
            scores.get(left + right, -np.inf)
            for left, right in zip(symbols, symbols[1:])
        ]
        best_score = max(pair_scores, default=-np.inf)
        yield symbols[0], symbols[-1], best_score
        if best_score == -np.inf:
            return
        merge_index = pair_scores.index(best_score)
        symbols[merge_index] += symbols.pop(merge_index + 1)
