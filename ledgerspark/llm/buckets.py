"""Find connected components of similar sets in candidate buckets, without enumerating all pairs in a cluster.

An edge between two nodes that are already connected does not change the components. Bucket members are therefore
first compared with a single hub node, which connects a near-duplicate cluster of any size with one comparison per
member. This repeats with new hubs while many pairs are unresolved and each round resolves enough of them. Only members
still in different components are then compared pairwise, using their `outline` summaries in the join condition. The
result is the same as verifying every pair in every bucket.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.set_filters import (
    meets_jaccard_threshold,
    sketch_hamming_distance,
    may_be_similar,
)
from ledgerspark.llm.staging import stage_table
from ledgerspark.llm.union_find import union_find
from ledgerspark.operators.joins import anti_join

# Split each bucket into slices of about this many members so its comparisons can run in separate tasks.
SLICE_MEMBERS = 256
# Switch to pairwise comparison at this many unresolved pairs per member or fewer, or when new hubs fail to halve them.
AFFORDABLE_PAIRS_PER_MEMBER = 8
# Columns holding the component IDs of a pair's two nodes.
_SIDES = ["one_side", "other_side"]


@dataclass(frozen=True)
class SetComparison:
    """Verifies candidate node pairs against a Jaccard similarity threshold.

    `sets` holds the `outline` (see `set_filters`) and `content` of each `node`. `common` computes the intersection
    size of two `content` values.
    """

    sets: DataFrame
    common: Callable[[Column, Column], Column]
    threshold: float

    def verified(self, pairs: DataFrame) -> DataFrame:
        """Return the (`one`, `other`) pairs meeting the threshold. Prefilter on `outline` before joining `content`."""
        left = F.col("one_value")
        right = F.col("other_value")
        candidates = self._with_both(pairs, "outline").filter(
            may_be_similar(left, right, self.threshold)
        )
        candidates = self._with_both(
            candidates.select(
                *pairs.columns, (left["size"] + right["size"]).alias("total")
            ),
            "content",
        )
        edges = candidates.filter(
            meets_jaccard_threshold(
                self.common(left, right), F.col("total"), self.threshold
            )
        )
        return stage_table(edges.select(*pairs.columns), "links")

    def _with_both(self, pairs: DataFrame, col_name: str) -> DataFrame:
        values = self.sets.select("node", col_name)
        return pairs.join(values.toDF("one", "one_value"), "one").join(
            values.toDF("other", "other_value"), "other"
        )


def cluster_bucket_members(members: DataFrame, comparison: SetComparison) -> DataFrame:
    """Return the `component` of each connected `node`. Nodes missing from the result are singleton components.

    `members` has the bigint columns `bucket` and `node`.
    """
    labels = members.selectExpr("node", "node AS component").limit(0)

    def merge_components(edges: DataFrame) -> DataFrame:
        if edges.isEmpty():
            return labels
        components = union_find(edges)
        remapped = labels.join(
            components.toDF("component", "joined"), "component", "left"
        )
        return components.union(
            remapped.selectExpr("node", "coalesce(joined, component)")
        )

    pair_budget = AFFORDABLE_PAIRS_PER_MEMBER * members.count()
    members = members.selectExpr("bucket", "node", "node AS component")
    prev_unresolved = None
    for iteration in count():
        unresolved_buckets = stage_table(
            _find_multi_component_buckets(members, iteration), "divided-buckets"
        )
        num_unresolved = unresolved_buckets.agg(F.sum("undecided")).first()[0]
        if not num_unresolved:
            break
        members = members.join(unresolved_buckets, "bucket")
        if iteration:
            if (
                num_unresolved <= pair_budget
                or iteration > 1
                and num_unresolved > prev_unresolved / 2
            ):
                return merge_components(
                    _find_cross_component_edges(members, comparison)
                )
            members = stage_table(members, "divided-members")
        hub_pairs = (
            members.filter("component <> main")
            .select("component", "main", "node", "hub")
            .distinct()
        )
        labels = merge_components(
            comparison.verified(hub_pairs.toDF(*_SIDES, "one", "other")).select(*_SIDES)
        )
        members = members.select("bucket", "node").join(labels, "node", "left")
        members = members.withColumn("component", F.coalesce("component", "node"))
        prev_unresolved = num_unresolved
    return labels


def _find_multi_component_buckets(members: DataFrame, iteration: int) -> DataFrame:
    """Return each multi-component bucket's largest component (`main`), a `hub` in it, and the unresolved pair count.

    The first iteration uses the lowest node ID as the hub, so a cluster spanning many buckets yields few distinct
    pairs. Later iterations pick a pseudorandom hub per bucket, so unmatched nodes are compared with many hubs.
    """
    if iteration == 0:
        buckets = members.groupBy("bucket").agg(
            F.min("node").alias("hub"), F.count("*").alias("size")
        )
        buckets = buckets.withColumns({"main": F.col("hub"), "squares": F.col("size")})
    else:
        hub = F.min_by("node", F.xxhash64("node", "bucket", F.lit(iteration)))
        components = members.groupBy("bucket", "component").agg(
            hub.alias("hub"), F.count("*").alias("size")
        )
        buckets = components.groupBy("bucket").agg(
            F.max_by("component", "size").alias("main"),
            F.max_by("hub", "size").alias("hub"),
            F.sum("size").alias("size"),
            F.sum(F.col("size") ** 2).alias("squares"),
        )
    slices_expr = f"ceil(size / {SLICE_MEMBERS}) AS slices"
    unresolved_expr = "(pow(size, 2) - squares) / 2 AS undecided"
    return buckets.selectExpr(
        "bucket", "main", "hub", slices_expr, unresolved_expr
    ).filter("undecided > 0")


def _find_cross_component_edges(
    members: DataFrame, comparison: SetComparison
) -> DataFrame:
    """Find edges between components, verifying their closest node pair first and the rest only if it does not match."""
    members = stage_table(
        members.join(comparison.sets.select("node", "outline"), "node"),
        "divided-members",
    )
    pairs = stage_table(
        _find_candidate_pairs(members, comparison.threshold).distinct(), "close-pairs"
    )
    closest_pairs = pairs.groupBy(*_SIDES).agg(
        F.min(F.struct("distance", "one", "other")).alias("pair")
    )
    edges = comparison.verified(closest_pairs.select(*_SIDES, "pair.*"))
    return edges.unionByName(
        comparison.verified(anti_join(pairs, edges, _SIDES))
    ).select(*_SIDES)


def _find_candidate_pairs(members: DataFrame, threshold: float) -> DataFrame:
    """Pair each member outside its bucket's main component with candidate matches in the bucket's other components."""
    non_main_members = members.filter("component <> main").withColumn(
        "slice", F.expr("explode(sequence(0, slices - 1))")
    )
    salted_members = members.withColumn("slice", F.expr("pmod(xxhash64(node), slices)"))
    join_condition = F.expr(
        "a.bucket = b.bucket AND a.slice = b.slice AND (b.component = b.main OR b.component > a.component)"
    )
    outlines = F.col("a.outline"), F.col("b.outline")
    return (
        non_main_members.alias("a")
        .join(
            salted_members.alias("b"),
            join_condition & may_be_similar(*outlines, threshold),
        )
        .select(
            "a.component",
            "b.component",
            "a.node",
            "b.node",
            sketch_hamming_distance(*outlines),
        )
        .toDF(*_SIDES, "one", "other", "distance")
    )
