"""Test the parity-sketch Jaccard join against a brute-force all-pairs comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest

from ledgerspark.llm import queries, sql
from ledgerspark.llm.jaccard_join import (
    ShingleSimilarity,
    deduplicate_similar_documents,
    find_similar_groups,
)
from ledgerspark.llm.shared_values import count_shared_hashes, pack_hashes
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    assert_query_matches_sql,
    documents,
    replace_random_words,
    jaccard_components,
    generate_text,
    words,
)
from tests.support import (
    SKEW_JOIN_SETTINGS,
    get_final_plan,
    simulate_executor_loss,
    collect_sorted_rows,
)


def shingles(text: str, width: int) -> set[tuple[str, ...]]:
    tokens = text.split()
    return {
        tuple(tokens[i : i + width]) for i in range(max(1, len(tokens) - width + 1))
    }


@pytest.mark.parametrize("percent, width", [(80, 5), (45, 2)])
def test_groups_match_brute_force(spark, percent, width):
    rng, texts = random.Random(percent), []
    for size in [5, 10, 15, 20, 35, 40, 65, 70, 80, 130, 160, 260, 1025]:
        # One pair is exactly at the 80% similarity threshold; the other is one word below it.
        for num_missing in (size // 5, size // 5 + 1):
            tokens = words(rng, size + width - 1)
            texts += [" ".join(tokens), " ".join(tokens[:-num_missing])]
    shared_passage = generate_text(rng, 100)
    mutated_text = generate_text(rng, 90)
    texts += [
        f"{generate_text(rng, rng.randint(5, 40))} {shared_passage}" for _ in range(60)
    ]
    for _ in range(30):
        texts.append(
            mutated_text := replace_random_words(
                rng, mutated_text, rng.choice([0, 1, 1, 3])
            )
        )
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 12))) for _ in range(80)]
    rng.shuffle(texts)

    shingle_sets = [shingles(text, width) for text in texts]
    labels = jaccard_components(shingle_sets, percent)
    result = find_similar_groups(
        documents(spark, texts), ShingleSimilarity(percent / 100, width)
    )
    simulate_executor_loss(spark)
    assert collect_sorted_rows(result) == [
        (i, len(shingle_sets[i]), label, labels.count(label))
        for i, label in enumerate(labels)
    ]


def test_handles_edge_case_rows(spark):
    long_text = generate_text(random.Random(1), 100_000)
    texts = [
        None,
        None,
        "",
        " \t\n",
        "One  two",
        "one\x0bTWO\r\n",
        "É a",
        "é a",
        "a\u00a0b",
        long_text,
        f"{long_text} end",
    ]
    df = spark.createDataFrame(
        [*enumerate(texts), (4, "One  two"), (None, "one two"), (None, "alone")],
        DOCUMENT_SCHEMA,
    )
    assert collect_sorted_rows(
        find_similar_groups(df.selectExpr("*", "1 AS document", "2 AS digest"))
    ) == [
        (None, 1, None, 1),
        (None, 1, 4, 4),
        *[(doc_id, 0, doc_id, 1) for doc_id in range(4)],
        *[(doc_id, 1, 4, 4) for doc_id in (4, 4, 5)],
        *[(doc_id, 1, doc_id, 1) for doc_id in (6, 7, 8)],
        (9, 99_996, 9, 2),
        (10, 99_997, 9, 2),
    ]


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (2, "a b", "x"),
        (2, "a b", "x"),
        (3, "A B", "y"),
        (None, "a  b", "z"),
        (4, None, None),
        (5, None, "w"),
    ]
    deduplicated = deduplicate_similar_documents(
        spark.createDataFrame(rows, f"{DOCUMENT_SCHEMA}, _key string")
    )
    assert collect_sorted_rows(deduplicated) == [
        (2, "a b", "x"),
        (4, None, None),
        (5, None, "w"),
    ]


def test_unique_texts_are_not_shuffled(spark, configure, tmp_path):
    rng = random.Random(2)
    texts = [generate_text(rng, 100) for _ in range(40)]
    rows = [
        *enumerate(texts),
        (40, f"{texts[3]} more"),
        (40, "same id"),
        (7, texts[7]),
        (None, "no id"),
    ]
    spark.createDataFrame(rows, DOCUMENT_SCHEMA).write.parquet(str(tmp_path / "texts"))
    configure(SKEW_JOIN_SETTINGS)
    deduplicated = deduplicate_similar_documents(
        spark.read.parquet(str(tmp_path / "texts"))
    )
    assert collect_sorted_rows(deduplicated) == [
        (None, "no id"),
        *enumerate(texts),
        (40, "same id"),
    ]
    assert "Exchange" not in get_final_plan(deduplicated).partition("FileScan")[0]


def test_shared_hashes_are_counted_within_and_across_tasks(spark):
    rng = np.random.default_rng(3)
    hashes = rng.choice(rng.integers(0, 2**64, 900, np.uint64), 1500)
    hashes[::3], owners = hashes[0], rng.integers(0, 6, 1500)
    packed = pa.Table.from_batches(
        [
            pack_hashes(hashes[i : i + 500], owners[i : i + 500], 7)
            for i in (0, 500, 1000)
        ]
    )
    shared_hash_owners = [
        owner
        for value, owner in zip(hashes, owners)
        if len(set(owners[hashes == value])) > 1
    ]
    assert len(packed) <= 3 * 7 and max(map(len, packed["keys"].to_pylist())) < 4 * 100
    assert collect_sorted_rows(count_shared_hashes(spark.createDataFrame(packed))) == [
        (owner, shared_hash_owners.count(owner)) for owner in range(6)
    ]


def test_handles_empty_input(spark):
    assert find_similar_groups(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark):
    assert_query_matches_sql(
        spark, queries.near_duplicate_groups, sql.NEAR_DUPLICATE_GROUPS
    )
