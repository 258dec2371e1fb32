"""Tests comparing vector approximation file (VA-file) search with brute-force scoring."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ledgerspark.llm import queries, sql, vector_search
from ledgerspark.llm.vector_search import build_index, search_top_k
from tests.llm.support import assert_query_matches_sql
from tests.support import get_final_plan, collect_sorted_rows


def make_vector_df(spark, vectors, element_type="bigint"):
    return spark.createDataFrame(
        list(enumerate(vectors)), f"vec_id bigint, vector array<{element_type}>"
    )


@pytest.mark.parametrize("kind, cell_bits", [("bigint", 1), ("double", 6)])
def test_sharded_search_returns_exact_top_k_and_breaks_ties_by_lowest_id(
    spark, kind, cell_bits
):
    matrix = np.random.default_rng(1).integers(-4, 5, (300, 6))
    matrix[::3] = matrix[0]
    matrix = matrix / 8 if kind == "double" else matrix
    vectors_df = make_vector_df(spark, matrix.tolist(), kind)
    index = build_index(vectors_df, cell_bits, shard_components=500)
    result = search_top_k(
        index, vectors_df.filter("vec_id % 10 = 0"), 4, block_components=60
    )

    expected = []
    for query_id in range(0, 300, 10):
        scores = matrix @ matrix[query_id]
        top_ids = sorted(
            set(range(300)) - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:4]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    assert index.shards == 4 and collect_sorted_rows(result) == expected
    assert "Join" not in get_final_plan(result)


def test_prunes_most_vectors_before_exact_scoring(spark, monkeypatch):
    matrix = np.random.default_rng(2).normal(size=(2000, 16))
    va_file = vector_search._ApproximationFile(
        build_index(make_vector_df(spark, matrix.tolist(), "double")).files.toArrow()
    )
    scored_rows, score_fn = [], va_file._exact_scores
    monkeypatch.setattr(
        va_file,
        "_exact_scores",
        lambda query, rows: scored_rows.extend(rows) or score_fn(query, rows),
    )
    assert (
        len(
            list(va_file.search(np.arange(10), pa.array(matrix[:10].tolist()), 5, True))
        )
        == 50
    )
    assert len(scored_rows) < 10 * 40


def test_handles_edge_case_vectors(spark):
    vectors_df = make_vector_df(
        spark, [[2**62, 1], [4, 0], [-4], [], None, [1, None], [0, 3, 9]]
    ).selectExpr("*", "1 AS shard")
    vectors_df = vectors_df.union(vectors_df).union(
        spark.sql("SELECT NULL, array(1L), 1")
    )
    result = search_top_k(
        build_index(vectors_df), vectors_df.filter("vec_id IN (0, 4)"), 9
    )
    assert collect_sorted_rows(result) == [
        (0, 1, 1, 2**63 - 1),
        (0, 2, 6, 3),
        (0, 3, 3, 0),
        (0, 4, 2, 1 - 2**63),
    ]


def test_empty_tables(spark):
    empty_df = make_vector_df(spark, [])
    single_row_df = make_vector_df(spark, [[1]])
    assert (
        search_top_k(build_index(empty_df), single_row_df, 3).collect()
        == search_top_k(build_index(single_row_df), empty_df, 3).collect()
        == []
    )
    assert search_top_k(build_index(single_row_df), single_row_df, 3).collect() == []


def test_query_matches_reference_sql(spark, tmp_path):
    assert_query_matches_sql(spark, queries.nearest_embeddings, sql.NEAREST_EMBEDDINGS)
    embeddings = [
        [0.5, -0.001],
        [math.nan, 1],
        [math.inf, 1],
        None,
        [None, 1],
        [-0.3, 0.7],
        [0.25, 0.25],
    ]
    edge_case_table = pa.table(
        {
            "vec_id": range(0, 175, 25),
            "embedding": pa.array(embeddings, pa.list_(pa.float32())),
        }
    )
    pq.write_table(edge_case_table, tmp_path / "embeddings.parquet")
    assert_query_matches_sql(
        spark, queries.nearest_embeddings, sql.NEAREST_EMBEDDINGS, str(tmp_path)
    )
