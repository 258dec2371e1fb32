"""Test containment search against a brute-force comparison of every document with every item."""

import random
import re

import pytest

from ledgerspark.llm import decontamination, queries, sql
from ledgerspark.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    assert_query_matches_sql,
    documents,
    replace_random_words,
    generate_text,
)
from tests.support import SKEW_JOIN_SETTINGS, get_final_plan, collect_sorted_rows

ITEM_SCHEMA = "item_id bigint, text string"


def find_contamination_brute_force(texts: list[str], items: list[str]) -> list[tuple]:
    matches = []
    for item_id, item in enumerate(items):
        tokens = item.split()
        shingles = {" ".join(tokens[i : i + 5]) for i in range(max(1, len(tokens) - 4))}
        for doc_id, text in enumerate(texts):
            num_shared = sum(f" {shingle} " in f" {text} " for shingle in shingles)
            if 5 * num_shared >= 4 * len(shingles):
                matches.append((doc_id, item_id, len(shingles), num_shared))
    return sorted(matches)


@pytest.mark.parametrize("broadcast_hashes", [decontamination.MAX_BROADCAST_HASHES, 0])
def test_finds_all_contained_items_without_python_udfs(
    spark, configure, monkeypatch, staged_plans, broadcast_hashes
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_HASHES", broadcast_hashes)
    configure(SKEW_JOIN_SETTINGS)
    rng = random.Random(3)
    items = [
        generate_text(rng, size)
        for size in (2, 4, 5, 6, 9, 14, 19, 24, 29, 44, 54, 104, 304)
    ]
    excerpts = [
        replace_random_words(rng, item, num_edits)
        for item in items
        for num_edits in (0, 1, 2)
    ]
    for tokens in map(str.split, items):
        max_missing = (len(tokens) - 4) // 5
        excerpts += [
            " ".join(tokens[max_missing:]),
            " ".join(tokens[max_missing + 1 :]),
        ]
    texts = [
        f"{generate_text(rng, rng.choice([1, 40, 900]))} {excerpt} {generate_text(rng, 9)}"
        for excerpt in excerpts
    ]

    result = find_contamination(
        documents(spark, texts),
        spark.createDataFrame(list(enumerate(items)), ITEM_SCHEMA),
    )
    assert collect_sorted_rows(
        result.drop("containment")
    ) == find_contamination_brute_force(texts, items)
    plans = " ".join([*staged_plans, get_final_plan(result)])
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plans)
    assert ("Broadcast" in plans) == bool(broadcast_hashes)


def test_handles_edge_case_rows(spark):
    question = "Which river flows through the old town?"
    items = spark.createDataFrame(
        [(1, question), (1, question), (None, "x y z"), (3, None), (4, "?!"), (5, "")],
        ITEM_SCHEMA,
    )
    long_text = f"{generate_text(random.Random(1), 100_000)} {question}"
    contaminated_rows = [
        (1, "WHICH!! river,\nflows through the old town"),
        (2, long_text),
        (2, long_text),
        (None, "w x y z"),
    ]
    clean_rows = [
        (3, None),
        (4, ""),
        (5, "?!"),
        (6, "x y"),
        (6, "x y"),
        (None, "nothing"),
    ]
    df = spark.createDataFrame(
        contaminated_rows + clean_rows, DOCUMENT_SCHEMA
    ).selectExpr("*", "7 AS _key", "8 AS words")
    assert collect_sorted_rows(find_contamination(df, items)) == [
        (None, None, 1, 1, 1.0),
        (1, 1, 3, 3, 1.0),
        (2, 1, 3, 3, 1.0),
    ]
    assert collect_sorted_rows(drop_contaminated(df, items)) == [
        (*row, 7, 8) for row in [clean_rows[-1], *clean_rows[:-1]]
    ]


def test_handles_empty_inputs(spark):
    assert (
        find_contamination(
            documents(spark, []), spark.createDataFrame([(1, "a b")], ITEM_SCHEMA)
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            documents(spark, ["a b c d e f"]), spark.createDataFrame([], ITEM_SCHEMA)
        ).count()
        == 1
    )


def test_query_matches_reference_sql(spark):
    assert_query_matches_sql(
        spark, queries.contaminated_documents, sql.CONTAMINATED_DOCUMENTS
    )
