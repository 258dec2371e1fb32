"""Exact top-k search by inner product over vector-approximation files (Weber, Schek and Blott, 1998).

Vectors are hash-partitioned into shards. Each shard's file quantises every dimension into equal-frequency cells and
stores a one-byte cell index per component. A search first scans only those bytes to get lower and upper score bounds.
It then scores exact vectors in descending order of upper bound (ascending lower bound on distance, the negated score)
and stops once no remaining candidate can reach the kth score. Query blocks are cogrouped with shards, so neither side
is broadcast and per-task memory does not depend on the size of either.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from ledgerspark.llm.batches import list_array
from ledgerspark.llm.staging import stage_table

# Target number of vector components per shard and per query block.
GROUP_COMPONENTS = 1 << 20
# Number of score bounds a task holds in memory at a time.
_BOUNDS_PER_BATCH = 1 << 21
# Relative tolerance used to widen cells, far larger than any rounding error in a bound.
_ROUNDING_TOLERANCE = 1e-9
_MAX_SCORE = 2**63 - 1


@dataclass(frozen=True)
class VectorIndex:
    """A sharded index with one `files` row per shard. `number_type` is the SQL type of components and scores."""

    files: DataFrame
    shards: int
    number_type: str


def build_index(
    vectors: DataFrame, cell_bits: int = 6, shard_components: int = GROUP_COMPONENTS
) -> VectorIndex:
    """Index every valid (`vec_id`, `vector`) row. Integer vectors are scored exactly, others as doubles.

    A row is invalid if its ID or vector is null, or a component is null or not finite. Rows are deduplicated.
    Shorter vectors, including empty ones, are zero-padded. Other columns are ignored.
    """
    if not 1 <= cell_bits <= 8:
        raise ValueError("a cell number must fit one byte")
    is_integral = isinstance(
        vectors.schema["vector"].dataType.elementType, IntegralType
    )
    number_type = "bigint" if is_integral else "double"
    sharded_vectors, num_shards = _hash_partition_vectors(
        vectors, number_type, "shard", shard_components
    )

    def build_approximation_file(shard: pa.Table) -> pa.Table:
        matrix = _to_matrix(shard["vector"].combine_chunks())
        boundaries = np.quantile(
            matrix.astype(float),
            np.linspace(0, 1, 2**cell_bits + 1),
            axis=0,
            method="nearest",
        ).T
        cells = np.column_stack(
            [
                np.searchsorted(dim_boundaries[1:-1], values)
                for dim_boundaries, values in zip(boundaries, matrix.T)
            ]
        )
        array_columns = {
            "ids": shard["vec_id"].to_numpy(),
            "marks": boundaries.ravel(),
            "vectors": matrix.ravel(),
        }
        array_columns = {
            name: list_array(values, [len(values)])
            for name, values in array_columns.items()
        }
        return pa.table(
            {
                "shard": shard["shard"][:1],
                "cells": [cells.astype(np.uint8).tobytes()],
                **array_columns,
            }
        )

    schema = f"shard bigint, cells binary, ids array<bigint>, marks array<double>, vectors array<{number_type}>"
    files = stage_table(
        sharded_vectors.groupBy("shard").applyInArrow(build_approximation_file, schema),
        "approximation-files",
    )
    return VectorIndex(files, num_shards, number_type)


def search_top_k(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    skip_own_id: bool = True,
    block_components: int = GROUP_COMPONENTS,
) -> DataFrame:
    """Return up to `k` highest-scoring matches per query as `query_id`, `rank` (1-based), `vec_id` and `score`.

    `queries` has the same schema and validation as the indexed rows. Ties are broken by ascending `vec_id`. Queries
    with the same ID are ranked together. Integer scores that overflow 64 bits are clamped.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    query_blocks, num_blocks = _hash_partition_vectors(
        queries, index.number_type, "block", block_components
    )
    files = index.files.withColumn("block", _explode_range(num_blocks)).groupBy(
        "shard", "block"
    )
    query_blocks = query_blocks.withColumn(
        "shard", _explode_range(index.shards)
    ).groupBy("shard", "block")

    def search_shard(file: pa.Table, block: pa.Table) -> pa.Table:
        matches = []
        if len(file) and len(block):
            query_ids = block["vec_id"].to_numpy()
            vectors = block["vector"].combine_chunks()
            matches = list(
                _ApproximationFile(file).search(query_ids, vectors, k, skip_own_id)
            )
        field_types = {
            "query_id": pa.int64(),
            "vec_id": pa.int64(),
            "score": file["vectors"].type.value_type,
        }
        return pa.Table.from_struct_array(pa.array(matches, pa.struct(field_types)))

    shard_results = files.cogroup(query_blocks).applyInArrow(
        search_shard, f"query_id bigint, vec_id bigint, score {index.number_type}"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return shard_results.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))


def _hash_partition_vectors(
    vectors: DataFrame, number_type: str, group_col: str, group_components: int
) -> tuple[DataFrame, int]:
    """Hash distinct valid rows into groups of about `group_components` components; return the rows and group count."""
    is_finite = F.forall("vector", lambda value: F.abs(value.cast("double")) < math.inf)
    valid_vectors = vectors.filter(F.col("vec_id").isNotNull() & is_finite)
    valid_vectors = valid_vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast(f"array<{number_type}>")
    )
    count, width = valid_vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    num_groups = max(1, math.ceil(count * (width or 1) / group_components))
    return (
        valid_vectors.distinct().withColumn(
            group_col, F.pmod(F.xxhash64("vec_id", "vector"), F.lit(num_groups))
        ),
        num_groups,
    )


def _to_matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Stack vectors as rows, zero-padded or truncated to `width`. Truncated values would only be multiplied by zero."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), max(lengths.max(), width or 1)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :width]


class _ApproximationFile:
    """One index shard, loaded into memory for searching."""

    def __init__(self, file: pa.Table):
        self.ids, boundaries, vectors = (
            file[name][0].values.to_numpy() for name in ("ids", "marks", "vectors")
        )
        self.vectors = vectors.reshape(len(self.ids), -1)
        cells = (
            np.frombuffer(file["cells"][0].as_py(), np.uint8)
            .reshape(self.vectors.shape)
            .astype(np.intp)
        )
        dimensions = np.arange(self.vectors.shape[1])
        boundaries = boundaries.reshape(len(dimensions), -1)
        low = boundaries[dimensions, cells]
        high = boundaries[dimensions, cells + 1]
        self.centres = (low + high) / 2
        self.radii = (high - low) / 2 + _ROUNDING_TOLERANCE * (
            np.abs(low) + np.abs(high)
        )
        self.extent = np.abs(boundaries).max(axis=1)

    def search(
        self, query_ids: np.ndarray, vectors: pa.Array, k: int, skip_own_id: bool
    ) -> Iterator[tuple]:
        """Yield (query_id, vec_id, score) for each query's top `k` matches in this shard."""
        queries = _to_matrix(vectors, self.vectors.shape[1])
        batch_size = max(1, _BOUNDS_PER_BATCH // len(self.ids))
        for start in range(0, len(queries), batch_size):
            batch = queries[start : start + batch_size].astype(float)
            estimates = batch @ self.centres.T
            margins = np.abs(batch) @ self.radii.T
            for query_id, query, estimate, margin in zip(
                query_ids[start:], queries[start:], estimates, margins
            ):
                row_indices = (
                    np.flatnonzero(self.ids != query_id)
                    if skip_own_id
                    else np.arange(len(self.ids))
                )
                bounds = self._saturated(
                    np.array([estimate - margin, estimate + margin])[:, row_indices]
                )
                for vec_id, score in self._refine(query, row_indices, *bounds, k):
                    yield query_id, vec_id, score

    def _refine(
        self,
        query: np.ndarray,
        row_indices: np.ndarray,
        lower_bounds: np.ndarray,
        upper_bounds: np.ndarray,
        k: int,
    ) -> Iterator:
        threshold = (
            np.partition(lower_bounds, -k)[-k] if len(row_indices) >= k else -np.inf
        )
        candidates = np.flatnonzero(upper_bounds >= threshold)
        candidates = candidates[np.argsort(-upper_bounds[candidates])]
        ids = self.ids[:0]
        scores = query[:0]
        batch_size = k
        while len(candidates) and (
            len(ids) < k or upper_bounds[candidates[0]] >= scores[-1]
        ):
            batch_indices = row_indices[candidates[:batch_size]]
            candidates = candidates[batch_size:]
            batch_size = 2 * batch_size
            ids = np.append(ids, self.ids[batch_indices])
            scores = np.append(scores, self._exact_scores(query, batch_indices))
            top_k = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[top_k], scores[top_k]
        return zip(ids, scores)

    def _exact_scores(self, query: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
        if (
            query.dtype.kind == "f"
            or np.abs(query.astype(float)) @ self.extent < _MAX_SCORE / 2
        ):
            return (self.vectors[row_indices] * query).sum(axis=1)
        return self._saturated(
            self.vectors[row_indices].astype(object) @ query.astype(object)
        ).astype(np.int64)

    def _saturated(self, scores: np.ndarray) -> np.ndarray:
        return (
            scores
            if self.vectors.dtype.kind == "f"
            else np.clip(scores, -_MAX_SCORE, _MAX_SCORE)
        )
