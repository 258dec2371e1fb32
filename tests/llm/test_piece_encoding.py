"""Tests that max-plus encoding matches SentencePiece and round-trips losslessly."""

import itertools
import pickle
import random
import struct
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ledgerspark.llm import queries
from ledgerspark.llm.piece_encoding import decode_ids, encode_documents
from ledgerspark.llm.piece_lattice import Lattice, find_best_entry_states
from ledgerspark.llm.piece_vocabulary import PieceVocabulary
from tests.llm.support import DOCUMENT_SCHEMA, documents, generate_text
from tests.support import get_dataset_path, simulate_executor_loss, collect_sorted_rows

FRAGMENTS = [
    *"aeinst \n\t▁é語😀𓀀\0=",
    "the",
    "ing",
    "tion",
    "    ",
    "====",
    "Ünter",
    "нов",
]


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_vocabulary()


@pytest.fixture(scope="module")
def library(vocabulary):
    return SentencePieceProcessor(model_proto=vocabulary.model)


@pytest.fixture(scope="module")
def lattice(vocabulary):
    return Lattice(vocabulary)


def make_unigram_model(scores: dict[str, float], kind: int = 1) -> bytes:
    """Serialize a minimal SentencePiece model protobuf containing <unk> followed by the given pieces."""
    model = b""
    for piece, score, piece_type in [
        ("<unk>", 0, 2),
        *[(piece, score, kind) for piece, score in scores.items()],
    ]:
        encoded = piece.encode()
        entry = (
            bytes([0x0A, len(encoded)])
            + encoded
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type])
        )
        model += bytes([0x0A, len(entry)]) + entry
    return model


@settings(max_examples=150, deadline=None)
@given(
    texts=st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join),
        min_size=1,
    )
)
def test_best_lattice_path_matches_bpe_encoding(library, lattice, texts):
    assert lattice.encode(library.normalize(texts)).to_pylist() == library.encode(
        texts, num_threads=1
    )


@pytest.mark.parametrize("chunks", range(1, 8))
def test_pairwise_matrix_reduction_finds_optimal_state_sequence(chunks):
    rng = np.random.default_rng(chunks)
    sizes = [1, *rng.integers(1, 4, chunks - 1), 1]
    matrices = [rng.normal(size=shape) for shape in itertools.pairwise(sizes)]
    sequences = itertools.product(*map(range, sizes))
    best = max(
        sequences,
        key=lambda states: sum(
            m[step] for m, step in zip(matrices, itertools.pairwise(states))
        ),
    )
    assert find_best_entry_states(matrices) == list(best[:-1])


def test_chunking_preserves_token_ids(spark, vocabulary, library):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 400))) for _ in range(30)]
    texts += [
        generate_text(rng, 300),
        generate_text(rng, 300).replace(" ", ""),
        "a" * 701,
        " " * 333 + "x",
        "=" * 500,
        "😀𓀀" * 99,
    ]
    for chunk_chars in (32, 101):
        result = encode_documents(
            documents(spark, texts), vocabulary, giant_bytes=20, chunk_chars=chunk_chars
        )
        simulate_executor_loss(spark)
        assert collect_sorted_rows(result, "doc_id", "token_ids") == list(
            enumerate(library.encode(texts))
        )


def test_unigram_encoding_finds_most_likely_segmentation(spark):
    rng = random.Random(2)
    pieces = [
        "▁",
        "a",
        "b",
        "c",
        "ab",
        "bc",
        "ca",
        "abc",
        "cab",
        "▁a",
        "c▁",
        "b▁ca",
        "bcabc",
    ]
    model = make_unigram_model({piece: -rng.uniform(1, 5) for piece in pieces})
    texts = [
        "".join(rng.choices("aabbcc ?", k=length)) for length in (5, 30, 200, 600)
    ] + ["?" * 99, " " * 99]
    result = encode_documents(
        documents(spark, texts),
        PieceVocabulary.parse(model),
        giant_bytes=40,
        chunk_chars=16,
    )
    processor = SentencePieceProcessor(model_proto=model)
    for (_, ids), expected in zip(
        collect_sorted_rows(result, "doc_id", "token_ids"),
        processor.encode(texts),
        strict=True,
    ):
        assert processor.decode(ids) == processor.decode(expected)
        assert sum(map(processor.get_score, ids)) == pytest.approx(
            sum(map(processor.get_score, expected))
        )


def test_rejects_models_with_user_defined_pieces():
    with pytest.raises(ValueError, match="user-defined"):
        PieceVocabulary.parse(make_unigram_model({"a": 0.0}, kind=4))


def test_edge_case_rows_round_trip(spark, vocabulary):
    large_text = generate_text(random.Random(3), 30_000)
    rows = [
        (None, large_text),
        (None, large_text),
        (1, None),
        (2, ""),
        (3, " "),
        (4, "  a\r\n𓀀 "),
        (4, "  a\r\n𓀀 "),
    ]
    df = spark.createDataFrame(rows, DOCUMENT_SCHEMA).selectExpr(
        "'x' AS token_ids", "*", "5 AS _value"
    )
    encoded_df = encode_documents(df, vocabulary)
    assert collect_sorted_rows(
        encoded_df.select("doc_id", decode_ids("token_ids", vocabulary), "_value")
    ) == [(*row, 5) for row in rows]
    assert collect_sorted_rows(
        encoded_df.filter("n_tokens = 0"), "doc_id", "token_ids"
    ) == [(1, None), (2, [])]
    assert encode_documents(documents(spark, []), vocabulary).collect() == []


def test_decodes_special_and_invalid_token_ids(spark, vocabulary, library):
    word_id = library.piece_to_id("▁the")
    invalid_byte_id = library.piece_to_id("<0xFF>")
    df = spark.createDataFrame(
        [([1, word_id, 0, -5, None, 10**6, invalid_byte_id, 2],)], "ids array<int>"
    )
    assert collect_sorted_rows(df.select(decode_ids("ids", vocabulary))) == [
        ("the" + " ⁇ " * 4 + "\ufffd",)
    ]


def test_query_matches_sentencepiece(spark, library):
    data_dir = get_dataset_path("sf0.001")
    rows = collect_sorted_rows(
        queries.read_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    expected = [
        (doc_id, len(ids := library.encode(text)), ids, True) for doc_id, text in rows
    ]
    assert collect_sorted_rows(queries.encoded_documents(spark, data_dir)) == expected


def test_finished_task_releases_lattice_and_cache(
    spark, vocabulary, library, monkeypatch
):
    captured_funcs, arrow_udf = [], F.arrow_udf
    monkeypatch.setattr(
        F,
        "arrow_udf",
        lambda func, dtype: captured_funcs.append(func) or arrow_udf(func, dtype),
    )
    texts = [generate_text(random.Random(1), 200)]
    encode_documents(documents(spark, texts), vocabulary)
    serialized_func = cloudpickle.dumps(captured_funcs[0])
    batch = pa.array(texts)
    tracemalloc.start()
    try:
        func = pickle.loads(serialized_func)
        (ids,) = func(iter([batch]))
        retained_bytes, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert ids.to_pylist() == library.encode(texts)
    assert retained_bytes < 5 << 20
