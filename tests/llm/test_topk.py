"""Tests for exact top-k inner product search."""

import random
from operator import mul

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tallyhouse.llm import check_sql, jobs
from tallyhouse.llm.topk import BlockIndex, quantize, find_top_inner_products
from tallyhouse.operators.frames import create_dataframe
from tests.llm.corpus import assert_matches_sql, with_conflicting_columns
from tests.support import rows_of, sorted_rows

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force(vectors, query_ids, k):
    for query_id in query_ids:
        candidates = (
            (vec_id, vector) for vec_id, vector in vectors.items() if vec_id != query_id
        )
        neg_scores = [
            (-sum(map(mul, vectors[query_id], vector)), vec_id)
            for vec_id, vector in candidates
        ]
        for rank, (neg_score, vec_id) in enumerate(sorted(neg_scores)[:k], 1):
            yield query_id, rank, vec_id, -neg_score


def test_sample_embeddings_match_sql(spark, sample):
    result_df = jobs.search_embeddings(spark, sample)
    assert_matches_sql(result_df, sample, "embeddings", check_sql.TOP_INNER_PRODUCTS)


@pytest.mark.parametrize("largest, k", [(2, 10), (10**5, 500), (10**9, 3)])
def test_handles_ties_and_edge_case_vectors_across_tiles(spark, largest, k):
    rng = random.Random(k)
    vectors = {
        vec_id: [
            rng.randint(-largest, largest) for _ in range(rng.choice([0, 2, 4, 4, 4]))
        ]
        for vec_id in range(-100, 200)
    }
    vectors |= dict.fromkeys(range(0, 200, 2), [1, 2, -1, 0])
    edge_cases = [
        (None, [9, 9]),
        (500, None),
        (505, [1, None]),
        (2, vectors[2]),
        (4, [2]),
    ]
    df = with_conflicting_columns(
        create_dataframe(spark, [*vectors.items(), *edge_cases], VECTORS_SCHEMA)
    )
    result_df = find_top_inner_products(
        df.filter(col("vec_id") % 5 == 0), df, k, tile_values=200
    )
    assert sorted_rows(result_df) == list(brute_force(vectors, range(-100, 200, 5), k))


def test_returns_no_hits_when_either_input_is_empty(spark):
    df = create_dataframe(spark, [(1, [1])], VECTORS_SCHEMA)
    empty_df = create_dataframe(spark, [], VECTORS_SCHEMA)
    assert find_top_inner_products(df, empty_df, 3).count() == 0
    assert find_top_inner_products(empty_df, df, 3).count() == 0


def test_only_finite_vectors_are_quantized(spark):
    vectors = [[0.5, -0.0001], [], None, [1.0, None], [float("nan")], [float("-inf")]]
    df = create_dataframe(
        spark, [(vector,) for vector in vectors], "embedding array<double>"
    )
    actual = rows_of(df.select(quantize(col("embedding"), 1024)))
    assert [vector for (vector,) in actual] == [[512, -1], [], None, None, None, None]


def test_prunes_most_blocks_when_vectors_are_clustered():
    rng = np.random.default_rng(1)
    vectors = np.repeat(rng.integers(-99, 99, (100, 32)), 32, axis=0)
    vectors += rng.integers(-5, 5, vectors.shape)
    index = BlockIndex(np.arange(len(vectors)), vectors)
    query_ids = np.array([70])
    hits, blocks_scored = index.search(vectors[query_ids], 10, query_ids)
    expected = list(brute_force(dict(enumerate(vectors.tolist())), [70], 10))
    assert list(zip(hits.ids, hits.scores)) == [row[2:] for row in expected]
    assert blocks_scored <= 10


@given(
    st.lists(st.tuples(*[st.integers(-2, 2)] * 3), min_size=1, max_size=40),
    st.integers(1, 12),
    st.sampled_from([np.float32, np.int64, object]),
)
def test_returns_top_k_per_query_when_queries_share_blocks(rows, k, dtype):
    ids = np.arange(len(rows))
    vectors = np.array(rows, dtype)
    hits, _ = BlockIndex(ids, vectors, block_rows=3).search(vectors, k, ids)
    actual = list(zip(hits.queries, hits.ranks(), hits.ids, hits.scores))
    assert actual == list(brute_force(dict(enumerate(rows)), range(len(rows)), k))


def test_allows_self_matches_when_skip_own_id_is_false(spark):
    df = create_dataframe(spark, [(1, [3, 0]), (2, [1, 2])], VECTORS_SCHEMA)
    result_df = find_top_inner_products(df, df, 1, skip_own_id=False)
    assert sorted_rows(result_df) == [(1, 1, 1, 9), (2, 1, 2, 5)]
