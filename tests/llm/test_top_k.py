"""Test the pivot index against brute-force top-k search."""

import math

import numpy as np
import pyarrow as pa
import pytest

from learntrail.llm import jobs, jobs_sql
from learntrail.llm.top_k import PivotIndex, quantize
from tests.llm.support import assert_matches_sql, with_colliding_columns


def vectors(spark, rows):
    return with_colliding_columns(
        spark.createDataFrame(rows, "vec_id long, vector array<long>").coalesce(2)
    )


def brute_force_top_k(queries, rows, k, skip_self):
    ranked = []
    for query_id, query in queries:
        candidates = [row for row in rows if not (skip_self and row[0] == query_id)]
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        )
        ranked += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scored[:k], 1)
        ]
    return sorted(ranked)


def test_sample_vectors_match_sql(spark, small_dir):
    assert_matches_sql(
        jobs.top_k_search(spark, small_dir), jobs_sql.LARGEST_INNER_PRODUCTS, small_dir
    )


def test_prunes_clusters_and_breaks_ties_by_smallest_id(spark):
    rng = np.random.default_rng(0)
    points = (60 * np.vstack([np.eye(4), -np.eye(4)]))[
        rng.integers(0, 8, 4500)
    ] + rng.normal(0, 6, (4500, 4))
    points[::3] = points[0]
    rows = list(enumerate(points.astype(int).tolist()))
    queries = rows[::100] + [(-1, [0, 0, 0, 0]), (-2, [1, -2]), (-3, [5, 0, 0, 0, 99])]
    index = PivotIndex(vectors(spark, rows), rows_per_pivot=300, shard_rows=800)
    result_df = index.search(vectors(spark, queries), 7, skip_self=True)
    assert sorted(result_df.collect()) == brute_force_top_k(queries, rows, 7, True)

    assert index.directory.shards.max() > 1
    query_batch = pa.record_batch(
        {"query_id": [0], "vector": [[60, 0, 0, 0]], "floor": [4200]}
    )
    assert (
        len(list(index.directory.visits(query_batch, at_home=False)))
        < index.directory.shards.sum() / 2
    )


def test_edge_case_rows(spark):
    valid_rows = [
        (1, [2**30 + 1, 3]),
        (2, [2**30 + 3, -1]),
        (3, [2**30 + 3]),
        (4, []),
        (5, [-4, 7, 1]),
        (6, [0, 0]),
    ]
    invalid_rows = [
        (7, None),
        (8, [1, None]),
        (None, [1, 1]),
        (9, [2**62, 1]),
        (5, [9, 9, 9]),
    ]
    df = vectors(spark, valid_rows + valid_rows[:2] + invalid_rows)
    assert sorted(PivotIndex(df).search(df, 20).collect()) == brute_force_top_k(
        valid_rows, valid_rows, 20, False
    )


def test_empty_tables(spark):
    non_empty_df = vectors(spark, [(1, [1])])
    empty_df = vectors(spark, [])
    assert PivotIndex(empty_df).search(non_empty_df, 3).isEmpty()
    assert PivotIndex(non_empty_df).search(empty_df, 3).isEmpty()


@pytest.mark.parametrize(
    ("embedding", "expected"),
    [
        ([0.5, -0.001, 0.0], [32, -1, 0]),
        (None, None),
        ([1.0, None], None),
        ([math.nan], None),
        ([-math.inf], None),
    ],
)
def test_quantization(spark, embedding, expected):
    df = spark.createDataFrame(
        pa.table({"embedding": pa.array([embedding], pa.list_(pa.float32()))})
    )
    assert df.select(quantize("embedding", 64)).first()[0] == expected
