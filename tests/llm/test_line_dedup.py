"""Test fuzzy line deduplication against a brute-force all-pairs comparison."""

import random
import re

import pytest
from pyspark.sql import functions as F

from ledgerspark.llm import line_dedup
from ledgerspark.llm.line_dedup import remove_repeated_lines
from ledgerspark.llm.staging import stage_table
from tests.llm.support import (
    documents,
    replace_random_words,
    jaccard_components,
    generate_text,
)
from tests.support import get_final_plan, simulate_executor_loss, collect_sorted_rows


def deduplicate_lines_brute_force(texts: list[str]) -> list[str]:
    lines = [
        (doc_id, line) for doc_id, text in enumerate(texts) for line in text.split("\n")
    ]
    shingle_sets = [
        (
            {line[i : i + 8] for i in range(max(1, len(line) - 7))}
            if line.strip()
            else set()
        )
        for _, line in lines
    ]
    unique_lines = [
        lines[i]
        for i, label in enumerate(jaccard_components(shingle_sets))
        if i == label
    ]
    return [
        "\n".join(line for line_doc_id, line in unique_lines if line_doc_id == doc_id)
        for doc_id in range(len(texts))
    ]


def test_keeps_first_line_per_component_without_python_udfs(spark, staged_plans):
    rng = random.Random(5)
    lines = [
        generate_text(rng, rng.choice([1, 6, 25, 60]), "abcdefghéß語😀")
        for _ in range(60)
    ]
    for _ in range(200):
        lines.append(
            replace_random_words(rng, rng.choice(lines), rng.choice([0, 1, 1, 2, 6]))
        )
    rng.shuffle(lines)
    texts = ["\n".join(lines[i : i + 4]) for i in range(0, len(lines), 4)]
    expected = deduplicate_lines_brute_force(texts)
    assert sum(len(text.split("\n")) for text in expected) < len(set(lines)) - 30

    result = remove_repeated_lines(documents(spark, texts))
    simulate_executor_loss(spark)
    assert collect_sorted_rows(result, "doc_id", "text") == list(enumerate(expected))
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop",
        " ".join([*staged_plans, get_final_plan(result)]),
    )


def test_explodes_lines_once_and_aggregates_shingles_by_primitive_keys(
    spark, staged_plans
):
    line = generate_text(random.Random(2), 60)
    texts = [f"menu\n{line}", f"{line} too\nmenu\nown line"]
    assert collect_sorted_rows(
        remove_repeated_lines(documents(spark, texts)), "doc_id", "text"
    ) == [(0, texts[0]), (1, "own line")]
    plans = " ".join(staged_plans)
    assert plans.count("Generate posexplode") == 1
    grouping_keys = {
        re.sub(r"#\w+", "", match)
        for match in re.findall(r"HashAggregate\(keys=\[((?:high|node)#.*?)\]", plans)
    }
    assert "high, low" in grouping_keys
    assert grouping_keys <= {"high", "high, low", "node"}


@pytest.mark.parametrize("crowd, hashed_rows", [(0, 1000), (600, 1000), (0, 10)])
def test_shuffles_buckets_once_and_counts_only_skewed_buckets(
    spark, monkeypatch, crowd, hashed_rows
):
    monkeypatch.setattr(line_dedup, "_HASHED_ROWS", hashed_rows)
    paired_band = "IF(id < 100, id div 2, id)"
    skewed_band = f"IF(id < {crowd}, -1, 5000 + id)"
    bands_df = spark.range(1000).selectExpr(
        "id AS node", f"array({paired_band}, {skewed_band}) AS bands"
    )
    members = line_dedup._find_bucket_collisions(
        stage_table(bands_df, "bands"), bands=2
    )
    expected = [(node, node // 2) for node in range(100)] + [
        (node, -1) for node in range(crowd)
    ]
    assert sorted(map(tuple, members.collect())) == sorted(expected)
    assert "ReusedExchange" in get_final_plan(members)
    assert ("HashAggregate" in get_final_plan(members)) == bool(crowd)
    assert ("ShuffledHashJoin" in get_final_plan(members)) == (hashed_rows == 1000)


@pytest.mark.parametrize("bins", [40, 100])
def test_keeps_minimum_hash_per_bin(spark, bins):
    rng = random.Random(bins)
    hashes = [rng.randrange(-(2**63), 2**63) for _ in range(78)] + [-(2**63), 2**63 - 1]
    df = spark.createDataFrame(
        list(zip(hashes[::2], hashes[1::2])), "one bigint, other bigint"
    )
    df = df.withColumns(
        {name: line_dedup._pack_bin_and_rank(F.col(name), bins) for name in df.columns}
    )
    bin_mask_df = df.withColumn(
        "bins_hit",
        F.expr("shiftleft(1L, int(one >> 48)) | shiftleft(1L, int(other >> 48))"),
    )
    min_ranks = bin_mask_df.agg(
        *[
            line_dedup._min_rank_in_bin(df.columns, bin_id, bins)
            for bin_id in range(bins)
        ]
    ).first()
    ranks = [
        ((hash_value & 0xFFFF) * bins >> 16, (hash_value >> 16) + 2**47)
        for hash_value in hashes
    ]
    assert list(min_ranks) == [
        min((rank for hash_bin, rank in ranks if hash_bin == bin_id), default=None)
        for bin_id in range(bins)
    ]


def test_handles_edge_case_rows(spark):
    long_text = generate_text(random.Random(1), 60_000)
    rows = [
        (1, "menu\n\n \nmenu\nbody one", "a", "x"),
        (1, "menu\n\n \nmenu\nbody one", "a", "x"),
        (None, "body one\nown line", None, "x"),
        (2, None, "b", "x"),
        (3, "", "c", "x"),
        (4, "\nmenus\n", "d", "x"),
        (5, long_text, "e", "x"),
        (6, long_text + " and more", "f", "x"),
    ]
    schema = "doc_id bigint, text string, _value string, n_lines string"
    result = remove_repeated_lines(spark.createDataFrame(rows, schema))
    assert result.columns == ["doc_id", "text", "_value", "n_lines", "n_lines_removed"]
    assert collect_sorted_rows(result) == [
        (None, "own line", None, 2, 1),
        (1, "menu\n\n \nbody one", "a", 5, 1),
        (1, "menu\n\n \nbody one", "a", 5, 1),
        (2, None, "b", 0, 0),
        (3, "", "c", 1, 0),
        (4, "\nmenus\n", "d", 3, 0),
        (5, long_text, "e", 1, 0),
        (6, "", "f", 1, 1),
    ]


def test_handles_empty_input(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []
