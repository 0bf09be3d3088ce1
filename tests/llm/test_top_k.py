"""Test top-k vector search against brute-force scoring of every pair."""

import math
import random

import numpy as np
import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpora import with_conflicting_columns
from wakeline.llm.block_max import BlockIndex
from wakeline.llm.top_k import search_top_k

VECTORS_SCHEMA = "vec_id long, embedding array<double>"
MAX_LONG = 2**63 - 1


def brute_force_top_k(rows, queries, k):
    def quantize_valid_vectors(rows):
        return [
            (vec_id, [math.floor(256 * x) for x in vector])
            for vec_id, vector in rows
            if vec_id is not None
            and vector is not None
            and all(x is not None and math.isfinite(x) for x in vector)
        ]

    for query_id, query in quantize_valid_vectors(queries):
        scores = [
            (sum(a * b for a, b in zip(query, v)), vec_id)
            for vec_id, v in quantize_valid_vectors(rows)
            if vec_id != query_id
        ]
        top_k = sorted(
            (-max(-MAX_LONG, min(score, MAX_LONG)), vec_id) for score, vec_id in scores
        )[:k]
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_k, start=1)
        )


@pytest.mark.parametrize(
    "sizes", [{}, {"block_size": 4, "segment_rows": 90, "batch_rows": 20}]
)
def test_matches_brute_force_with_ties_and_edge_cases(spark, sizes):
    rng = random.Random(4)
    rows = [
        (vec_id, [rng.choice([-0.5, -0.001, 0.0, 0.25, 0.3]) for _ in range(5)])
        for vec_id in range(-20, 300)
    ]
    rows += [(vec_id, [0.3] * 5) for vec_id in range(300, 420)] + rows[:12]
    rows += [
        (500, None),
        (510, [None, 1.0]),
        (520, [math.nan]),
        (530, [-math.inf]),
        (None, [9.0]),
        (540, []),
    ]
    rows += [
        (550, [0.5]),
        (560, [0.1] * 9),
        (570, [0.0, 1e14, -1e14]),
        (580, [0.0, 0.0, 0.0, -1e30]),
    ]
    queries = [row for row in rows if not (row[0] or 0) % 10]
    input_dfs = (
        with_conflicting_columns(spark.createDataFrame(data, VECTORS_SCHEMA))
        for data in (rows, queries)
    )
    assert_same_rows(
        search_top_k(*input_dfs, **sizes).collect(), brute_force_top_k(rows, queries, 5)
    )


def test_fewer_candidates_than_k_and_empty_inputs(spark):
    vectors_df = spark.createDataFrame([(0, [1.0]), (1, [-1.0])], VECTORS_SCHEMA)
    empty_df = spark.createDataFrame([], VECTORS_SCHEMA)
    assert sorted(search_top_k(vectors_df, vectors_df).collect()) == [
        (0, 1, 1, -65536),
        (1, 1, 0, -65536),
    ]
    assert (
        search_top_k(empty_df, vectors_df).collect()
        == search_top_k(vectors_df, empty_df).collect()
        == []
    )


def test_prunes_most_blocks_for_clustered_vectors():
    rng = np.random.default_rng(5)
    vectors = np.floor(
        rng.normal(0, 50, (40, 32)).repeat(100, axis=0) + rng.normal(0, 4, (4000, 32))
    )
    ids = np.arange(4000)
    index = BlockIndex(ids, vectors, block_size=16)
    scores, _ = index.search(ids[::50], vectors[::50], 5)

    dot_products = vectors[::50] @ vectors.T
    dot_products[np.arange(80), ids[::50]] = -np.inf
    assert np.array_equal(scores, -np.sort(-dot_products)[:, :5])
    assert index.blocks_scored < 0.4 * 80 * 250
