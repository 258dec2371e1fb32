"""Viterbi search over a SentencePiece lattice in max-plus algebra. Executor-side code for `piece_encoding`.

Lattice nodes are text positions, and edges are the pieces that match there. For a unigram model, an edge's weight is
its piece's log probability. A BPE model has no such weights, but its encoding is the only path on which every adjacent
pair of pieces, encoded in isolation, yields that same pair. BPE transitions therefore have weight zero or negative
infinity, and the same recurrence produces the same ids as applying the merges.

A *boundary state* identifies the piece covering the first character after a chunk boundary by its lookback (how far
before the boundary it starts) and its length. A *transfer matrix* holds the best path weight from each state at one
boundary to each state at the next.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from ledgerspark.llm.batches import (
    binary_array,
    flatten_bytes,
    list_array,
    lengths_to_offsets,
    slice_by_size,
)
from ledgerspark.llm.piece_merges import MergeRecords
from ledgerspark.llm.piece_vocabulary import SPACE, PieceVocabulary

_CHARS_PER_BATCH = 1 << 17
# Limit the cache by the byte size of its words and ids, because a text without spaces is a single word.
_CACHE_BYTES = 6 << 20
_WORD_START = re.compile(f"(?<=[^{SPACE}]){SPACE}")
_CODE_POINTS = 0x110001
_SEPARATOR = _CODE_POINTS - 1


@dataclass(frozen=True)
class _BestPaths:
    """Each node's best path weight and last piece, for concatenated segments that each end in a separator."""

    codes: np.ndarray
    origins: np.ndarray
    weight: np.ndarray
    piece: np.ndarray
    length: np.ndarray


class Lattice:
    """Encodes normalised text. Built once per job; each task's copy caches a few megabytes of encoded words."""

    def __init__(self, vocabulary: PieceVocabulary):
        self.vocabulary = vocabulary
        self._longest = max(map(len, vocabulary.ids))
        self._words_stand_alone = not any(map(_WORD_START.search, vocabulary.ids))
        self._merges = MergeRecords(vocabulary) if vocabulary.merges_pairs else None
        self._known_words = pa.array([], pa.binary())
        self._known_ids = pa.array([], pa.list_(pa.int32()))

        self._weights = np.zeros(len(vocabulary.scores))
        if not vocabulary.merges_pairs:
            self._weights[:] = vocabulary.scores
            self._weights[vocabulary.unknown_id] = (
                self._weights[list(vocabulary.ids.values())].min() - 10
            )

        # Store the trie as an index of packed (parent node, character) keys, where key n leads to node n + 1.
        prefixes = sorted(
            {piece[:size] for piece in vocabulary.ids for size in range(len(piece) + 1)}
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes)}
        self._trie = pd.Index(
            [
                nodes[prefix[:-1]] * _CODE_POINTS + ord(prefix[-1])
                for prefix in prefixes[1:]
            ]
        )
        self._piece_at = np.array(
            [vocabulary.ids.get(prefix, -1) for prefix in prefixes]
        )

    def encode(self, texts: Sequence[str]) -> pa.Array:
        """Return the token ids on the best path through each text, encoding each distinct word only once."""
        words, word_counts = self._words(pa.array(texts, pa.string()))
        num_cached = len(self._known_words)
        dict_array = pa.concat_arrays([self._known_words, words]).dictionary_encode()
        new_words = dict_array.dictionary[num_cached:].cast(pa.string())
        batch_slices = slice_by_size(
            pc.utf8_length(new_words).to_numpy(), _CHARS_PER_BATCH
        )
        encodings = pa.concat_arrays(
            [
                self._known_ids,
                *[self._backtrace(new_words[s].to_pylist()) for s in batch_slices],
            ]
        )
        if dict_array.dictionary.nbytes + encodings.nbytes <= _CACHE_BYTES:
            self._known_words, self._known_ids = dict_array.dictionary, encodings
        ids_by_word = encodings.take(dict_array.indices[num_cached:])
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(lengths_to_offsets(word_counts)),
            ids_by_word.values,
        )

    def transfer_matrices(
        self, chunks: Sequence[tuple[str, int, int]]
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the entry-state lookbacks and transfer matrix for each (text with overlap, start, end) chunk.

        A boundary at either end of the text has a single unconstrained state. Adjacent chunks list the states of
        their shared boundary in the same order.
        """
        chunks = [self._without_inner_words(*chunk) for chunk in chunks]
        entry_states = [self._states(text, start) for text, start, _ in chunks]
        sizes = [
            len(states) * len(text)
            for states, (text, _, _) in zip(entry_states, chunks)
        ]
        matrices = []
        for batch_slice in slice_by_size(np.array(sizes), _CHARS_PER_BATCH):
            batch = list(zip(chunks[batch_slice], entry_states[batch_slice]))
            segments = [
                text[start - lookback : end]
                for (text, start, end), states in batch
                for lookback in states[:, 0]
            ]
            paths = self._sweep(
                segments, np.concatenate(entry_states[batch_slice])[:, 1]
            )
            offsets_by_chunk = np.split(
                paths.origins, np.cumsum([len(states) for _, states in batch])
            )
            for ((text, start, end), states), offsets in zip(batch, offsets_by_chunk):
                lookback, _, piece = self._states(text, end).T
                nodes = (offsets + states[:, 0] + end - start)[:, None] - lookback
                transition_weights = self._step_weights(
                    paths.piece[nodes].ravel(), np.tile(piece, len(nodes))
                )
                matrices.append(
                    (
                        states[:, 0],
                        paths.weight[nodes] + transition_weights.reshape(nodes.shape),
                    )
                )
        return matrices

    def _words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts at word boundaries that no piece can span, returning the words and the word count per text."""
        data, offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        if self._words_stand_alone:
            first, second, third = SPACE.encode()
            spaces = np.flatnonzero(
                (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
            )
            is_boundary[
                spaces[
                    np.diff(spaces, prepend=-1 - len(SPACE.encode()))
                    > len(SPACE.encode())
                ]
            ] = True
        boundaries = np.flatnonzero(is_boundary)
        return binary_array(data, boundaries), np.diff(
            np.searchsorted(boundaries, offsets)
        )

    def _without_inner_words(
        self, text: str, start: int, end: int
    ) -> tuple[str, int, int]:
        """Drop a chunk's interior words. They add a constant to every matrix entry, so the best states don't change."""
        matches = (
            _WORD_START.finditer(text, start + self._longest, end - self._longest)
            if self._words_stand_alone
            else ()
        )
        word_starts = [match.start() for match in matches] or [0]
        return (
            text[: word_starts[0]] + text[word_starts[-1] :],
            start,
            end - (word_starts[-1] - word_starts[0]),
        )

    def _states(self, text: str, boundary: int) -> np.ndarray:
        """Return a (lookback, length, piece id) row for each boundary state."""
        unknown_id = self.vocabulary.unknown_id
        ids = self.vocabulary.ids
        if boundary in (0, len(text)):
            return np.array([[0, 0, unknown_id]])
        spans = (
            (start, end)
            for start in range(boundary - self._longest + 1, boundary + 1)
            for end in range(boundary + 1, start + self._longest + 1)
        )
        candidates = ((boundary - start, text[start:end]) for start, end in spans)
        states = [
            (lookback, len(piece), ids[piece])
            for lookback, piece in candidates
            if piece in ids
        ]
        return np.array(
            states if text[boundary] in ids else [*states, (0, 1, unknown_id)]
        )

    def _edges(
        self, code_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return edge starts, lengths and piece ids, shortest first. Out-of-vocabulary characters get the unknown id."""
        start = np.flatnonzero(code_points != _SEPARATOR)
        node, edges = np.zeros(len(start), np.int64), []
        for length in range(1, self._longest + 1):
            node = (
                self._trie.get_indexer(
                    node * _CODE_POINTS + code_points[start + length - 1]
                )
                + 1
            )
            piece = self._piece_at[node]
            if length == 1:
                piece[piece < 0] = self.vocabulary.unknown_id
            matches = np.flatnonzero(piece >= 0)
            edges.append(
                np.array(
                    [start[matches], np.full(len(matches), length), piece[matches]],
                    np.int32,
                )
            )
            start, node = start[node > 0], node[node > 0]
        return tuple(np.concatenate(edges, axis=1))

    def _sweep(
        self, segments: Sequence[str], first_lengths: np.ndarray | None = None
    ) -> _BestPaths:
        """Run the Viterbi forward pass on all segments at once. A nonzero first length fixes the first piece."""
        sizes = np.array([len(segment) + 1 for segment in segments])
        offsets = lengths_to_offsets(sizes)[:-1]
        code_points = np.frombuffer(
            " ".join([*segments, ""]).encode("utf-32-le"), "<u4"
        ).astype(np.int64)
        code_points[offsets + sizes - 1] = _SEPARATOR
        positions = np.arange(len(code_points)) - np.repeat(offsets, sizes)
        start, length, piece = self._edges(code_points)
        if first_lengths is not None:
            required_lengths = np.zeros(len(code_points), np.int64)
            required_lengths[offsets] = first_lengths
            allowed = (required_lengths[start] == 0) | (
                required_lengths[start] == length
            )
            start = start[allowed]
            length = length[allowed]
            piece = piece[allowed]

        best_weights = np.where(positions == 0, 0.0, -np.inf)
        paths = _BestPaths(
            code_points,
            offsets,
            best_weights,
            np.full(len(code_points), self.vocabulary.unknown_id),
            np.zeros_like(code_points),
        )
        end_positions = (positions[start] + length).astype(
            np.min_scalar_type(sizes.max())
        )
        for edges in np.split(
            np.argsort(end_positions, kind="stable"),
            np.cumsum(np.bincount(end_positions)),
        )[1:-1]:
            source = start[edges]
            target = start[edges] + length[edges]
            piece_ids = piece[edges]
            weight = (
                best_weights[source]
                + self._weights[piece_ids]
                + self._step_weights(paths.piece[source], piece_ids)
            )
            np.maximum.at(best_weights, target, weight)
            best_edges = np.flatnonzero(weight == best_weights[target])
            paths.piece[target[best_edges]], paths.length[target[best_edges]] = (
                piece_ids[best_edges],
                (target - source)[best_edges],
            )
        return paths

    def _step_weights(
        self, previous_piece: np.ndarray, piece: np.ndarray
    ) -> np.ndarray:
        if self._merges is None:
            return np.zeros(len(piece))
        return np.where(self._merges.stay_apart(previous_piece, piece), 0.0, -np.inf)

    def _backtrace(self, segments: Sequence[str]) -> pa.Array:
        paths = self._sweep(segments)
        on_path = np.zeros(len(paths.codes), bool)
        nodes = np.append(paths.origins[1:], len(on_path)) - 1
        while len(nodes := nodes[paths.length[nodes] > 0]):
            on_path[nodes] = True
            nodes = nodes - paths.length[nodes]
        nodes = np.flatnonzero(on_path)
        ids = paths.piece[nodes].astype(np.int32)
        token_counts = np.ones(len(nodes), np.int64)
        if self.vocabulary.byte_ids:
            is_unknown = ids == self.vocabulary.unknown_id
            code_points = paths.codes[nodes[is_unknown] - 1]
            token_counts[is_unknown] = 1 + np.searchsorted(
                [0x80, 0x800, 0x10000], code_points, "right"
            )
            utf8_bytes = np.frombuffer(
                code_points.astype("<u4").tobytes().decode("utf-32-le").encode(),
                np.uint8,
            )
            ids = np.repeat(ids, token_counts)
            ids[np.repeat(is_unknown, token_counts)] = np.array(
                self.vocabulary.byte_ids
            )[utf8_bytes]
        segment_offsets = np.searchsorted(nodes, np.append(paths.origins, len(on_path)))
        return list_array(
            ids, np.diff(lengths_to_offsets(token_counts)[segment_offsets])
        )


def find_best_entry_states(matrices: Sequence[np.ndarray]) -> list[int]:
    """Return each chunk's entry state on the best path through all chunks.

    A tree reduction takes max-plus products of adjacent matrices, recording the best intermediate state for every pair
    of outer states. Following these backpointers down from the root then resolves the state at every boundary.
    """
    levels = []
    while len(matrices) > 1:
        path_weights = (
            left[:, :, None] + right
            for left, right in zip(matrices[::2], matrices[1::2])
        )
        products, backpointers = zip(
            *[(weights.max(axis=1), weights.argmax(axis=1)) for weights in path_weights]
        )
        levels.append(backpointers)
        matrices = [*products, *matrices[2 * len(products) :]]
    states = [0, 0]
    for backpointers in reversed(levels):
        refined = [
            state
            for table, a, b in zip(backpointers, states, states[1:])
            for state in (a, int(table[a, b]))
        ]
        states = refined + states[len(backpointers) :]
    return states[:-1]
