import math
import random
from operator import mul

import pytest

from millrace.llm import jobs, jobs_sql
from millrace.llm.top_k import exact_top_k, quantise_embeddings
from tests.llm.support import embeddings
from tests.support import assert_matches_sql, assert_rows_equal


def brute_force_top_k(vectors, k):
    quantised = {
        key: [math.floor(256 * x) for x in vector] for key, vector in vectors.items()
    }
    for query_id, query_vector in quantised.items():
        ranked = sorted(
            (-sum(map(mul, query_vector, candidate)), key)
            for key, candidate in quantised.items()
            if key != query_id
        )
        yield from (
            (query_id, rank, key, -neg_score)
            for rank, (neg_score, key) in enumerate(ranked[:k], 1)
        )


def test_job_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        jobs.top_inner_products(spark, sample_dir),
        sample_dir,
        jobs_sql.TOP_INNER_PRODUCTS,
    )


@pytest.mark.parametrize("rows_per_shard, k", [(20, 5), (10_000, 5), (50, 500)])
def test_sparse_vectors_with_ties_and_edge_cases_match_brute_force(
    spark, rows_per_shard, k
):
    rng = random.Random(0)
    vectors = {
        key: rng.choices([0, 0, 0, -0.5, 0.25, 2**-10, -(2**-10)], k=6)
        for key in range(-20, 130)
    }
    vectors |= {200: [], 201: [0.0] * 6, 202: [1.0] * 9, 203: [2.0**20, 3.0]}
    invalid_rows = [
        (300, None),
        (301, [1.0, None]),
        (302, [math.nan]),
        (303, [math.inf]),
        (304, [1e30]),
        (None, [1.0]),
    ]
    sparse_df = quantise_embeddings(
        embeddings(
            spark, [*vectors.items(), *invalid_rows, (202, [1.0] * 9), (202, [0.5])]
        )
    )
    assert_rows_equal(
        exact_top_k(sparse_df, sparse_df, k, rows_per_shard),
        brute_force_top_k(vectors, k),
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_or_single_row_input_returns_no_matches(spark, rows):
    sparse_df = quantise_embeddings(embeddings(spark, rows))
    assert exact_top_k(sparse_df, sparse_df, 5).isEmpty()
