"""Test union-find and the clustering of candidate bucket members."""

import random

from pyspark.sql import functions as F

from ledgerspark.llm import buckets
from ledgerspark.llm.set_filters import PARITY_WORDS
from ledgerspark.llm.union_find import union_find
from tests.support import collect_sorted_rows

EDGE_SCHEMA = "one bigint, other bigint"


def test_labels_chain_and_star_graphs_with_minimum_node_id(spark, staged_plans):
    shuffled_nodes = random.Random(1).sample(range(1000, 1040), 40)
    edges = [(n, n + 1) for n in range(200)] + list(
        zip(shuffled_nodes, shuffled_nodes[1:])
    )
    edges += [(2099, n) for n in range(2000, 2099)]
    labels = union_find(
        spark.createDataFrame([*edges, *edges[:5], (-7, -7), (None, 3)], EDGE_SCHEMA)
    )
    nodes = [*range(1, 201), *range(1001, 1040), *range(2001, 2100)]
    assert collect_sorted_rows(labels) == [
        (node, node // 1000 * 1000) for node in nodes
    ]
    assert len(staged_plans) <= 12


def make_set_comparison(spark, num_nodes: int, is_match) -> buckets.SetComparison:
    """Build a comparison of singleton sets whose sketches prune no pairs, so only `is_match` determines the result."""
    sketch_expr = f"struct(1L AS size, {', '.join(f'0L AS {word}' for word in PARITY_WORDS)}) AS outline"
    sets = spark.range(num_nodes).selectExpr("id AS node", "id AS content", sketch_expr)
    return buckets.SetComparison(
        sets, lambda left, right: is_match(left, right).cast("int"), 0.8
    )


def test_large_cluster_needs_one_comparison_per_member(spark, monkeypatch):
    pair_counts = []
    original_verified = buckets.SetComparison.verified
    monkeypatch.setattr(
        buckets.SetComparison,
        "verified",
        lambda self, pairs: pair_counts.append(pairs.count())
        or original_verified(self, pairs),
    )
    members = spark.range(3000).select(
        F.explode(F.lit([1, 2, 3])).alias("bucket"), F.col("id").alias("node")
    )
    labels = buckets.cluster_bucket_members(
        members, make_set_comparison(spark, 3000, lambda left, right: left != right)
    )
    assert collect_sorted_rows(labels) == [(node, 0) for node in range(1, 3000)]
    assert pair_counts == [2999]


def test_finds_edges_between_non_hub_nodes_in_sliced_bucket(spark, monkeypatch):
    monkeypatch.setattr(buckets, "SLICE_MEMBERS", 16)

    def is_adjacent_in_group_of_four(left, right):
        return (F.abs(left - right) == 1) & (F.floor(left / 4) == F.floor(right / 4))

    members = spark.range(60).selectExpr("bigint(1) AS bucket", "id AS node")
    labels = buckets.cluster_bucket_members(
        members, make_set_comparison(spark, 60, is_adjacent_in_group_of_four)
    )
    assert collect_sorted_rows(labels) == [
        (node, node - node % 4) for node in range(60) if node % 4
    ]
