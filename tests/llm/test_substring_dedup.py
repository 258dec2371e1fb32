"""Tests comparing substring deduplication with a brute-force count of sliding byte windows."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from ledgerspark.llm import queries, substring_dedup
from ledgerspark.llm.prefix_free import PrefixFreeParser
from ledgerspark.llm.staging import stage_table
from ledgerspark.llm.substring_dedup import remove_repeated_substrings
from tests.llm.support import DOCUMENT_SCHEMA, documents, generate_text
from tests.support import get_dataset_path, simulate_executor_loss, collect_sorted_rows


def deduplicate_substrings_brute_force(
    texts: list[str], depth: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    encoded = [text.encode() for text in texts]
    counts = Counter(
        data[offset : offset + depth]
        for data in encoded
        for offset in range(len(data) - depth + 1)
    )
    results = []
    for data in encoded:
        duplicate_mask = bytearray(len(data))
        for offset in range(len(data) - depth + 1):
            if counts[data[offset : offset + depth]] > 1:
                duplicate_mask[offset : offset + depth] = b"x" * depth
        spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, is_duplicate in zip(data, duplicate_mask)
                    if not is_duplicate
                ),
            )
        )
    return results


def outcome(result) -> list[tuple[list[tuple[int, int]], bytes]]:
    return [
        (list(map(tuple, row.removed_spans)), bytes(row.kept_bytes))
        for row in result.orderBy("doc_id").collect()
    ]


@given(st.binary(min_size=60, max_size=300), st.binary(max_size=20), st.integers(4, 60))
def test_triggers_have_bounded_gaps_and_are_prefix_independent(data, prefix, depth):
    parser = PrefixFreeParser(depth)
    original, shifted = (
        parser.triggers(np.frombuffer(text, np.uint8)) for text in (data, prefix + data)
    )
    assert np.diff(original, prepend=-1).max() <= parser.gap
    assert list(shifted[shifted >= len(prefix)] - len(prefix)) == list(original)


@pytest.mark.parametrize(
    "depth, letters, crowded",
    [(400, "abcé語 \n", 2048), (14, "ab\0", 2048), (40, "abc", 3)],
)
def test_removed_bytes_match_brute_force(spark, depth, letters, crowded):
    rng = random.Random(depth)

    def generate_noise(length: int) -> str:
        return "".join(rng.choices(letters, k=length))

    source, texts = generate_noise(6 * depth), []
    for _ in range(80):
        start = rng.randrange(5 * depth)
        substring = source[start : start + rng.randint(depth // 3, depth * 5 // 4)]
        texts.append(
            generate_noise(rng.choice([0, 3, depth]))
            + substring
            + generate_noise(rng.choice([0, 3, 2 * depth]))
        )
    for length in (depth - 1, depth, depth + 1):
        substring = generate_text(rng, depth)[:length]
        texts += [substring, f"<{substring}>", chr(ord("A") + length % 3) * length]
    texts += [
        "xy" * depth,
        (repeated_text := generate_noise(depth)) + "|" + repeated_text,
    ]

    result = remove_repeated_substrings(documents(spark, texts), depth, crowded)
    simulate_executor_loss(spark)
    assert outcome(result) == deduplicate_substrings_brute_force(texts, depth)


@pytest.mark.parametrize("block", [20, 8192])
def test_frequent_passage_is_not_exploded_into_substrings(
    spark, configure, monkeypatch, staged_plans, block
):
    rng, staged_dfs = random.Random(4), {}
    passages = [generate_text(rng, 200)[:length] for length in (390, 700)]
    texts = [
        generate_text(rng, 20, "ab") + passages[i % 2] + generate_text(rng, 20, "ab")
        for i in range(400)
    ]

    def capture_staged_table(df, name):
        return staged_dfs.setdefault(name, stage_table(df, name))

    monkeypatch.setattr(substring_dedup, "stage_table", capture_staged_table)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": block})
    assert outcome(
        remove_repeated_substrings(documents(spark, texts), 400, 10)
    ) == deduplicate_substrings_brute_force(texts, 400)
    assert "explode(sequence" not in " ".join(staged_plans)
    if block > len(texts):
        assert (
            staged_dfs["crowd-repeats"].count()
            < 15 * staged_dfs["spelt-contexts"].filter("crowded").count()
        )


def test_handles_edge_case_rows(spark):
    rng = random.Random(1)
    large_text = generate_text(rng, 250_000)
    duplicate = generate_text(rng, 200)[:400]
    rows = [
        (None, duplicate),
        (None, duplicate),
        (1, None),
        (2, ""),
        (3, large_text),
        (4, f"<{large_text[1_048_300:1_048_800]}>"),
    ]
    conflicting_cols_df = spark.createDataFrame(rows, DOCUMENT_SCHEMA).selectExpr(
        "*", "1 AS _value", "2 AS kept_bytes"
    )
    result = remove_repeated_substrings(conflicting_cols_df)
    assert result.columns == ["doc_id", "text", "_value", "kept_bytes", "removed_spans"]
    assert outcome(result) == [
        *[([(0, 400)], b"")] * 2,
        *[([], b"")] * 2,
        (
            [(1_048_300, 1_048_800)],
            (large_text[:1_048_300] + large_text[1_048_800:]).encode(),
        ),
        ([(1, 501)], b"<>"),
    ]


def test_empty_table(spark):
    assert remove_repeated_substrings(documents(spark, [])).collect() == []


def test_query_matches_brute_force_on_generated_documents(spark):
    data_dir = get_dataset_path("sf0.001")
    table = pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id").to_pydict()
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, text, (spans, deduped) in zip(
            table["doc_id"],
            table["text"],
            deduplicate_substrings_brute_force(table["text"], 400),
        )
    ]
    assert collect_sorted_rows(queries.repeated_substrings(spark, data_dir)) == expected
