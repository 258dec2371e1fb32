"""Tests comparing the generic operators with brute-force results on skewed input."""

import json
import random
import re
from decimal import Decimal
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerspark import Books
from ledgerspark.operators import envelopes, joins, ordered
from ledgerspark.operators.components import connected_components
from ledgerspark.operators.history import join_as_of
from ledgerspark.operators.layout import HOT_GROUP_ROWS_CONF
from ledgerspark.operators.medians import lower_median
from ledgerspark.operators.similarity import find_candidate_pairs, find_similar_pairs
from ledgerspark.plans.settlements.items import get_normalized_items
from ledgerspark.sources.scratch import checkpoint
from tests.support import (
    SKEW_JOIN_SETTINGS,
    NO_COALESCE_SETTINGS,
    get_dataset_path,
    get_final_plan,
    max_partition_share,
    collect_sorted_rows,
)


@pytest.fixture
def skewed(spark):
    """Return rows where a third have key 0 and a fifth of the rest have a null key. Values include ties and nulls."""
    return spark.range(0, 3000, 1, 6).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 5 > 0 THEN id % 101 END AS key",
        "IF(id % 7 = 0, NULL, IF(id % 2 = 0, 5, pmod(hash(id), 50))) AS value",
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_sliced_running_aggregates_match_window_functions(skewed, configure, keys):
    configure({HOT_GROUP_ROWS_CONF: 100, **NO_COALESCE_SETTINGS})
    order_by = [F.desc("value"), "id"]
    aggregates = {
        "s": ordered.running_sum("value"),
        "lo": ordered.running_min("id"),
        "hi": ordered.running_max("id"),
    }
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = skewed.select(
        "*",
        F.sum("value").over(window),
        F.min("id").over(window),
        F.max("id").over(window),
    )
    result = ordered.with_preceding_aggregates(skewed, keys, order_by, **aggregates)
    assert "_slice" in get_final_plan(result)
    assert collect_sorted_rows(result) == collect_sorted_rows(expected)


@pytest.mark.parametrize("keys", [["key"], []])
def test_sliced_rank_matches_window_function(skewed, configure, keys):
    configure({HOT_GROUP_ROWS_CONF: 100, **NO_COALESCE_SETTINGS})
    expected = skewed.withColumn(
        "rank", F.rank().over(Window.partitionBy(*keys).orderBy("value"))
    )
    assert collect_sorted_rows(
        ordered.with_rank(skewed, keys, [F.col("value")], "rank")
    ) == collect_sorted_rows(expected)


def test_join_summary_splits_skewed_partition(skewed, configure):
    configure(SKEW_JOIN_SETTINGS)
    totals = skewed.groupBy("key").agg(F.sum("value").alias("total"))
    baseline = skewed.join(totals, "key", "left")
    result = joins.join_summary(skewed, totals, ["key"])
    assert "skew=true" not in get_final_plan(baseline)
    assert "skew=true" in get_final_plan(result)
    assert collect_sorted_rows(result) == collect_sorted_rows(baseline, *result.columns)


def test_skew_aware_left_join_splits_right_side_hot_key(spark, skewed, configure):
    configure({**SKEW_JOIN_SETTINGS, **NO_COALESCE_SETTINGS, HOT_GROUP_ROWS_CONF: 100})
    left_df = spark.range(-5, 90).selectExpr("nullif(id, -1) AS key", "id AS owner")
    baseline = left_df.join(skewed, "key", "left")
    result = joins.skew_aware_left_join(left_df, skewed, "key")
    assert max_partition_share(baseline, "key = 0") == 1
    assert max_partition_share(result, "key = 0") < 0.5
    assert collect_sorted_rows(result) == collect_sorted_rows(baseline)


def test_outlier_key_does_not_widen_pushed_range_filter(spark, configure, tmp_path):
    spark.range(100_000).write.parquet(str(tmp_path / "table"))
    configure({**SKEW_JOIN_SETTINGS, "spark.sql.maxMetadataStringLength": 1000})
    batch = spark.range(99_000, 99_500).union(spark.range(7, 8))
    filtered_df = joins.make_key_filter(batch, "id")(
        spark.read.parquet(str(tmp_path / "table"))
    )
    pushed_ranges = re.findall(
        r"And\(GreaterThanOrEqual\(id,(\d+)\),LessThanOrEqual\(id,(\d+)\)\)",
        get_final_plan(filtered_df),
    )
    assert pushed_ranges == [("7", "7"), ("99000", "99499")] and collect_sorted_rows(
        filtered_df
    ) == collect_sorted_rows(batch)


@pytest.mark.parametrize("most_ids, broadcast", [(10, True), (2, False)])
def test_key_filter_broadcasts_only_small_key_sets(
    spark, skewed, configure, monkeypatch, most_ids, broadcast
):
    configure(SKEW_JOIN_SETTINGS)
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", most_ids)
    filtered_df = joins.make_key_filter(
        spark.sql("SELECT explode(array(0L, 0L, 7L, NULL)) AS key"), "key"
    )(skewed)
    assert ("BroadcastHashJoin" in get_final_plan(filtered_df)) == broadcast
    assert collect_sorted_rows(filtered_df, "id") == collect_sorted_rows(
        skewed.filter("key IN (0, 7)"), "id"
    )


@pytest.mark.parametrize("most_rows, broadcast", [(10, True), (2, False)])
def test_bitmap_filter_separates_matched_and_unmatched_rows(
    spark, configure, monkeypatch, most_rows, broadcast
):
    configure(SKEW_JOIN_SETTINGS)
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", most_rows)
    keys = [None, -(2**63), *range(-130, 130), 2**63 - 2, 2**63 - 1]
    filter_keys = [-(2**63), *range(-129, 130, 3), 2**63 - 1]
    df, batch = (
        spark.createDataFrame(zip(ids), "key bigint")
        for ids in (keys, [None, *filter_keys, *filter_keys])
    )
    bitmap_filter = joins.IdBitmapFilter(batch, "key")
    assert (
        "BroadcastHashJoin" in get_final_plan(bitmap_filter.rows_inside(df))
    ) == broadcast
    assert collect_sorted_rows(bitmap_filter.rows_inside(df)) == list(zip(filter_keys))
    assert collect_sorted_rows(bitmap_filter.rows_outside(df)) == [
        (key,) for key in keys if key not in filter_keys
    ]


def test_cross_join_supports_large_template(spark):
    result = joins.cross_join_template(
        spark.range(2).toDF("owner"), spark.range(100_001)
    )
    assert collect_sorted_rows(result.distinct().groupBy("owner").count()) == [
        (0, 100_001),
        (1, 100_001),
    ]


def test_chunks_merge_into_single_ordered_json_array(spark, skewed, monkeypatch):
    monkeypatch.setattr(envelopes, "CHUNK_BYTES", 200)
    empty_groups = spark.sql("SELECT -1L AS key")
    arrays = envelopes.aggregate_json_arrays(
        skewed, ["key"], [F.col("value"), -F.col("id")], F.struct("id"), empty_groups
    )
    expected = {}
    for key, _, negated_id in collect_sorted_rows(
        skewed.selectExpr("key", "value", "-id")
    ):
        expected.setdefault(key, []).append({"id": -negated_id})
    rows = collect_sorted_rows(arrays)
    assert rows.pop(1) == (-1, None, 0)
    assert [(key, json.loads(data), count) for key, data, count in rows] == [
        (key, elements, len(elements)) for key, elements in expected.items()
    ]
    assert get_final_plan(arrays).count("Exchange") == 1


def test_oversized_json_array_raises_instead_of_splitting(skewed, monkeypatch):
    monkeypatch.setattr(envelopes, "LONGEST_VALUE", 2000)
    with pytest.raises(Exception, match="settlement_report_rows"):
        envelopes.aggregate_json_arrays(
            skewed, ["key"], [F.col("id")], F.struct("id")
        ).collect()


def test_lower_median(skewed):
    non_null_df = skewed.dropna()
    groups = non_null_df.groupBy("key").agg(F.sort_array(F.collect_list("value")))
    expected = [
        (key, values[(len(values) - 1) // 2], len(values))
        for key, values in collect_sorted_rows(groups)
    ]
    assert collect_sorted_rows(lower_median(non_null_df, ["key"], "value")) == expected


def test_as_of_join_matches_latest_change_at_or_before_timestamp(skewed, configure):
    configure({HOT_GROUP_ROWS_CONF: 100, **NO_COALESCE_SETTINGS})
    left_df = skewed.dropna().selectExpr("id", "key", "value AS stamp")
    changes = (
        left_df.filter("stamp % 5 = 0")
        .groupBy("key", "stamp")
        .agg(F.max("id").alias("state"))
    )
    history = collect_sorted_rows(changes)

    def get_state_as_of(key: int, ts: int) -> int | None:
        return next(
            (
                state
                for row_key, row_ts, state in reversed(history)
                if row_key == key and row_ts <= ts
            ),
            None,
        )

    expected = [
        (row_id, key, ts, get_state_as_of(key, ts))
        for row_id, key, ts in collect_sorted_rows(left_df)
    ]
    assert collect_sorted_rows(join_as_of(left_df, changes, "key", "stamp")) == expected


@pytest.mark.parametrize("min_task_edges", [100, 20_000])
def test_connected_components_on_long_chains_and_star_graph(spark, min_task_edges):
    rng = random.Random(3)
    ids = rng.sample(range(-(10**15), 10**15), 2400)
    chains = [
        ids[:1000],
        sorted(ids[1000:1500]),
        *[ids[start : start + 2] for start in range(1500, 1600, 2)],
    ]
    star = ids[1600:]
    edges = (
        [pair for chain in chains for pair in zip(chain, chain[1:])]
        + [(node, star[0]) for node in star]
        + [(7, 7)]
    )
    df = spark.createDataFrame(pa.table(dict(zip("ab", zip(*edges, *edges[:50])))))
    result = (
        connected_components(df, min_task_edges)
        .groupBy("component")
        .agg(F.sort_array(F.collect_list("node")))
    )
    assert sorted(members for _, members in collect_sorted_rows(result)) == sorted(
        sorted(group) for group in [*chains, star]
    )


@pytest.mark.parametrize("threshold", ["0.3", "0.7", "1"])
def test_similarity_join_matches_brute_force(spark, threshold):
    rng = random.Random(5)
    texts = {"aaa", "aaaa", "abab", "baba", "ab", "🚗🚗ż", "🚗🚗żx"}
    for length in [4, 6, 12, 25, 45, 50, 64, 70, 95, 400]:
        base = "".join(rng.choices("abcdeż ", k=length))
        texts |= {
            base[: rng.randint(length * 2 // 3, length)] + rng.choice(["", "x", "yz"])
            for _ in range(8)
        }
    ngrams = {
        text: {text[start : start + 3] for start in range(len(text) - 2)}
        for text in sorted(texts)
        if len(text) > 2
    }
    scores = {
        (a, b): Fraction(len(ngrams[a] & ngrams[b]), len(ngrams[a] | ngrams[b]))
        for a, b in combinations(ngrams, 2)
    }
    expected = [
        (1, a, b, float(score))
        for (a, b), score in scores.items()
        if score >= Fraction(threshold)
    ]
    df = spark.createDataFrame(
        pa.table({"tenant": [1] * len(texts) + [2], "name": [*texts, "aaaaa"]})
    )
    assert (
        collect_sorted_rows(
            find_similar_pairs(df, "tenant", "name", Decimal(threshold))
        )
        == expected
    )


def test_candidate_pairs_grow_subquadratically_within_tenant(spark):
    names = get_normalized_items(
        Books(spark, get_dataset_path("sf0.1")).reports
    ).selectExpr("1 AS tenant", "kontrahent AS name")
    names = checkpoint(names.distinct())
    half_sample = names.filter("hash(name) > 0")
    half_count, full_count = (
        find_candidate_pairs(df, "tenant", "name", Decimal("0.7")).count()
        for df in (half_sample, names)
    )
    assert full_count < 3.4 * half_count
