"""Prefix-free parsing of bytes and suffix sorting (Boucher et al., 2019). Executor-side code for substring dedup.

A *trigger* is a window of text whose minimum rolling hash is at its first or last position. This depends only on the
window's content, so identical text is split identically at any offset. Unlike the usual hash-modulo test, it also
guarantees a trigger at least every `gap` bytes (closed syncmers; Edgar, 2021). A *phrase* runs from one trigger to the
end of the next, so no suffix of a phrase is a proper prefix of another. Text suffixes can therefore be ordered by
their leading phrase suffixes, with ties broken by the parse suffixes that follow.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from ledgerspark.llm.batches import SLICE_BYTES, flatten_bytes

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class PrefixFreeParser:
    """Splits text into phrases so that every `depth`-byte substring contains the full phrase of its first trigger."""

    depth: int

    def __post_init__(self):
        if self.depth < 4:
            raise ValueError("repeats must be at least four bytes long")

    @property
    def hashed_bytes(self) -> int:
        return min(8, self.depth // 4)

    @property
    def gap(self) -> int:
        return (self.depth - self.hashed_bytes) // 3

    def triggers(self, data: np.ndarray) -> np.ndarray:
        """Return the start offsets of all trigger windows."""
        window_size = self.gap + self.hashed_bytes
        trigger_chunks = [np.zeros(0, np.int64)]
        for slice_start in range(0, len(data) - window_size + 1, SLICE_BYTES):
            hashes = _rolling_hashes(
                data[slice_start : slice_start + SLICE_BYTES + window_size - 1],
                self.hashed_bytes,
            )
            endpoint_min = np.minimum(hashes[: -self.gap], hashes[self.gap :])
            trigger_chunks.append(
                slice_start
                + np.flatnonzero(endpoint_min == _sliding_minimum(hashes, self.gap + 1))
            )
        return np.concatenate(trigger_chunks)

    def parse(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Parse concatenated texts and return each entry's text index along with the entry columns.

        An entry represents the text suffixes whose first trigger starts its `phrase`. They begin at `start` and in the
        `lead` bytes after it. Sorting them to `depth` bytes reads up to `stop`; that byte range is the `context`.
        Phrases and contexts are returned as fingerprints. Suffixes shorter than `depth` get no entry.
        """
        window_size = self.gap + self.hashed_bytes
        triggers = self.triggers(data)
        phrase_start, phrase_end = triggers[:-1], triggers[1:] + window_size
        text_idx = np.searchsorted(offsets, phrase_start, "right") - 1
        start = np.maximum(
            np.append(0, triggers + 1)[: len(phrase_start)], offsets[text_idx]
        )
        stop = np.minimum(phrase_start + self.depth, offsets[text_idx + 1])
        long_enough = stop - start >= self.depth
        text_idx, phrase_start, phrase_end, start, stop = (
            column[long_enough]
            for column in (text_idx, phrase_start, phrase_end, start, stop)
        )
        return text_idx, {
            "start": start - offsets[text_idx],
            "lead": phrase_start - start,
            "stop": stop - offsets[text_idx],
            "phrase": _fingerprints(data, phrase_start, phrase_end),
            "context": _fingerprints(data, start, stop),
        }

    def repeated_suffixes(
        self, contexts: list[bytes], leads: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Flag suffixes that share their first `depth` bytes with an adjacent suffix in sorted order.

        Returns two masks indexed by context and distance before its trigger. The first flags every duplicate. The
        second compares only with the preceding suffix, so it leaves one occurrence of each substring unflagged.
        """
        order, lcp = self._parse_suffix_array(
            [context[lead:] for context, lead in zip(contexts, leads)]
        )
        prefixes = pa.array(
            [contexts[idx][: leads[idx]] for idx in order], pa.binary()
        ).dictionary_encode()
        phrase_ids = prefixes.indices.to_numpy()
        matches_next, matches_prev = np.zeros((2, len(contexts), self.gap), bool)
        for distance, phrase_ranks in enumerate(
            self._dictionary_suffix_ranks(prefixes.dictionary.to_pylist())
        ):
            # A stable sort by dictionary rank keeps equal phrase suffixes in parse order, giving corpus suffix order.
            entry_ranks = phrase_ranks[phrase_ids]
            valid_idx = np.flatnonzero(entry_ranks >= 0)
            corpus_order = valid_idx[np.argsort(entry_ranks[valid_idx], kind="stable")]
            parse_interval = np.cumsum(lcp < self.depth - distance)
            left, right = corpus_order[:-1], corpus_order[1:]
            is_match = (entry_ranks[left] == entry_ranks[right]) & (
                parse_interval[left] == parse_interval[right]
            )
            matches_next[order[left[is_match]], distance] = matches_prev[
                order[right[is_match]], distance
            ] = True
        return matches_next | matches_prev, matches_prev

    def border_strings(
        self, block: pa.RecordBatch, skip_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row indices, offsets and fingerprints of substrings that may also occur in another block.

        Contexts must be sorted by `phrase` and `key`, the bytes after the trigger (or before it, if `backwards`).
        A substring determines a key prefix, so it can occur in another block only if this block's first or last key
        has that prefix.
        """
        data, offsets = flatten_bytes(block["bytes"])
        phrases = block["phrase"].to_numpy()
        leads = block["lead"].to_numpy()
        distances = np.arange(self.gap)
        padded_keys, lengths = _pad_strings(block["key"].to_pylist(), self.depth)
        boundary_lcp = np.full(len(block), -1)
        for boundary in (0, -1):
            mismatch = padded_keys != padded_keys[boundary]
            lcp = np.where(
                mismatch.any(axis=1), mismatch.argmax(axis=1), self.depth
            ).clip(max=lengths[boundary])
            boundary_lcp = np.maximum(
                boundary_lcp, np.where(phrases == phrases[boundary], lcp, -1)
            )
        backwards = block["backwards"].to_numpy(zero_copy_only=False)
        suffix_lengths = np.diff(offsets) - leads
        min_distance = self.depth - np.where(
            backwards, suffix_lengths, np.minimum(suffix_lengths, boundary_lcp)
        )
        max_distance = np.where(backwards, np.minimum(leads, boundary_lcp), leads)
        row_idx, distance = np.nonzero(
            (min_distance[:, None] <= distances)
            & (distances <= max_distance[:, None])
            & ~skip_mask
        )
        shifts = leads[row_idx] - distance
        return (
            row_idx,
            shifts,
            _fingerprints(
                data, offsets[row_idx] + shifts, offsets[row_idx] + shifts + self.depth
            ),
        )

    def _parse_suffix_array(
        self, suffixes: list[bytes]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffix array and longest common prefix (LCP) array of parse suffixes expanded to bytes."""
        order = (
            pc.sort_indices(pa.array(suffixes, pa.binary())).to_numpy().astype(np.intp)
        )
        padded, lengths = _pad_strings([suffixes[idx] for idx in order], self.depth)
        mismatch = padded[1:] != padded[:-1]
        lcp = np.where(mismatch.any(axis=1), mismatch.argmax(axis=1), self.depth)
        return order, np.append(
            0, np.minimum(lcp, np.minimum(lengths[1:], lengths[:-1]))
        )

    def _dictionary_suffix_ranks(self, phrases: list[bytes]) -> Iterator[np.ndarray]:
        """For each suffix length, yield every dictionary phrase's suffix rank, or -1 if the phrase is too short.

        Suffixes of different lengths are never equal, and each length's ranks are induced from the previous length's.
        """
        reversed_phrases, lengths = _pad_strings(
            [phrase[::-1] for phrase in phrases], self.gap
        )
        ranks = np.zeros(len(phrases), np.int64)
        yield ranks
        for length in range(1, lengths.max() + 1):
            long_enough = lengths >= length
            keys = (
                reversed_phrases[long_enough, length - 1].astype(np.int64)
                * len(phrases)
                + ranks[long_enough]
            )
            ranks = np.full(len(phrases), -1)
            ranks[long_enough] = np.unique(keys, return_inverse=True)[1]
            yield ranks


def _pad_strings(strings: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    padded = np.frombuffer(
        b"".join(string.ljust(width, b"\0") for string in strings), np.uint8
    )
    return padded.reshape(-1, width), np.array([len(string) for string in strings])


def _rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Compute base-256 Karp-Rabin hashes of every `width`-byte window, mixed so that their order is pseudorandom."""
    hashes = np.zeros(len(data) - width + 1, np.uint64)
    for shift in range(width):
        hashes <<= np.uint64(8)
        hashes |= data[shift : shift + len(hashes)]
    return (hashes * _HASH_MULTIPLIER >> np.uint64(32)).astype(np.uint32)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _fingerprints(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    view = memoryview(data)
    digests = (
        xxhash.xxh3_64_intdigest(view[start:stop]) for start, stop in zip(starts, stops)
    )
    return np.fromiter(digests, np.uint64, len(starts)).view(np.int64)
