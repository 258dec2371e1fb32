"""Tests comparing merge checks for adjacent pieces with a step-by-step reference BPE implementation."""

import random
from itertools import product

import numpy as np
import pytest

from ledgerspark.llm import piece_merges
from ledgerspark.llm.piece_vocabulary import PieceVocabulary

UNKNOWN_ID = 0


def make_vocabulary(scores: dict[str, float]) -> PieceVocabulary:
    ids = {piece: piece_id for piece_id, piece in enumerate(scores, UNKNOWN_ID + 1)}
    return PieceVocabulary(b"", True, ids, [0.0, *scores.values()], [], UNKNOWN_ID, [])


def apply_reference_merges(text: str, scores: dict[str, float]) -> list[str]:
    symbols = list(text)
    while True:
        merged_pairs = [left + right for left, right in zip(symbols, symbols[1:])]
        candidates = [
            (-scores[piece], index)
            for index, piece in enumerate(merged_pairs)
            if piece in scores
        ]
        if not candidates:
            return symbols
        _, index = min(candidates)
        symbols[index : index + 2] = [merged_pairs[index]]


@pytest.mark.parametrize("slots", [7, 100_003])
def test_all_pairs_with_tied_scores_unreachable_pieces_and_missing_characters(
    monkeypatch, slots
):
    monkeypatch.setattr(piece_merges, "_REMEMBERED_PAIRS", slots)
    for seed in range(20):
        rng = random.Random(seed)
        pieces = [
            "a",
            "b",
            *["".join(rng.choices("abc", k=rng.randint(2, 5))) for _ in range(50)],
        ]
        scores = {piece: float(-rng.randrange(4)) for piece in pieces}
        id_to_piece = ["", *scores]
        id_pairs = list(product(range(len(id_to_piece)), repeat=2))
        piece_pairs = [
            [id_to_piece[piece_id] for piece_id in pair if piece_id != UNKNOWN_ID]
            for pair in id_pairs
        ]
        expected = [
            apply_reference_merges("".join(pair), scores) == pair
            for pair in piece_pairs
        ]
        records = piece_merges.MergeRecords(make_vocabulary(scores))
        for _ in ("judged", "remembered"):
            assert records.stay_apart(*np.array(id_pairs).T).tolist() == expected


def test_handles_model_without_merges_and_empty_input():
    records = piece_merges.MergeRecords(make_vocabulary({"a": -1.0}))
    assert records.stay_apart(np.array([1, UNKNOWN_ID]), np.array([1, 1])).tolist() == [
        True,
        True,
    ]
    assert records.stay_apart(*np.zeros((2, 0), np.int64)).tolist() == []
