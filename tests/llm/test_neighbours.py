import math

import numpy as np
import pyarrow as pa

from gapwise.llm.neighbours import build_index, estimate_rerank_share, search
from tests.llm import brute_force

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def test_full_reranking_matches_brute_force_across_segments_and_blocks(spark):
    valid_vectors = dict(
        enumerate(np.random.default_rng(1).choice([1.0, 2.0, 3.0], (90, 3)).tolist())
    )
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0, -0.0],
        [1.0, None, 1.0],
        [math.nan, 1.0, 1.0],
        [math.inf, 1.0, 1.0],
    ]
    rows = [*valid_vectors.items(), *enumerate(invalid_vectors, 100)]
    rows += [(None, [9.0] * 3), (0, valid_vectors[0]), (1, [0.5] * 3), (-1, [9.0])]
    vectors_df = spark.createDataFrame(rows, VECTOR_SCHEMA).selectExpr(
        "*", "1 segment", "2 score"
    )
    valid_vectors[-1] = [9.0, 0, 0]
    index = build_index(vectors_df, n_pivots=8, depth=3, segment_rows=25)
    actual = search(index, vectors_df, k=7, rerank_share=1, block_rows=40).collect()
    assert sorted(map(tuple, actual)) == [
        (query_id, rank, *neighbour)
        for query_id in sorted(valid_vectors)
        for rank, neighbour in enumerate(
            brute_force.find_nearest_neighbours(valid_vectors, query_id, 7), 1
        )
    ]


def test_search_returns_all_neighbours_when_fewer_than_k_exist(spark):
    for rows, expected in [
        ([], []),
        ([(1, [1.0])], []),
        ([(1, [1.0]), (2, [-2.0])], [(1, 1, 2, -2.0), (2, 1, 1, -2.0)]),
    ]:
        vectors_df = spark.createDataFrame(rows, VECTOR_SCHEMA)
        index = build_index(vectors_df)
        actual = search(
            index, vectors_df, 5, estimate_rerank_share(index, vectors_df, 5)
        ).collect()
        assert sorted(map(tuple, actual)) == expected
