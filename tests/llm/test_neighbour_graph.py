import math

import numpy as np
import pytest

from millrace.llm import jobs, neighbour_graph
from millrace.llm.neighbour_graph import (
    SETTLED,
    NeighbourGraph,
    build_graph,
    search_graph,
)
from millrace.llm.neighbour_lists import fresh_share
from tests.llm.support import embeddings, table_rows
from tests.support import assert_rows_equal, create_df


def brute_force_neighbours(vectors, queries, k):
    vec_ids = np.array(sorted(vectors))
    matrix = np.array([vectors[vec_id] for vec_id in vec_ids], np.float32).astype(
        np.float64
    )
    for query_id, vector in queries.items():
        scores = (matrix * np.float32(vector)).sum(axis=1)
        nearest = [
            index
            for index in np.argsort(-scores, kind="stable")[: k + 1]
            if vec_ids[index] != query_id
        ][:k]
        yield from (
            (query_id, rank, int(vec_ids[index]), float(scores[index]))
            for rank, index in enumerate(nearest, 1)
        )


def compute_recall(actual, expected):
    scores, expected = {(row.query_id, row.vec_id): row.score for row in actual}, list(
        expected
    )
    assert len(scores) == len(expected)
    return np.mean(
        [
            scores.get((query_id, vec_id)) == pytest.approx(score)
            for query_id, _, vec_id, score in expected
        ]
    )


def test_job_recall_is_at_least_90_percent(spark, large_dir):
    vectors = {
        row["vec_id"]: row["embedding"] for row in table_rows(large_dir, "embeddings")
    }
    queries = {vec_id: vector for vec_id, vector in vectors.items() if vec_id % 20 == 0}
    assert (
        compute_recall(
            jobs.nearest_neighbours(spark, large_dir).collect(),
            brute_force_neighbours(vectors, queries, 20),
        )
        >= 0.9
    )


def test_nn_descent_finds_neighbours_and_narrow_beam_handles_unindexed_queries(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(6000, 8))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    points[4000:] = points[0]
    vectors = dict(enumerate(points.tolist()))
    graph = build_graph(embeddings(spark, vectors.items()), degree=12)
    adjacency = dict(graph.links.collect())
    nearest = brute_force_neighbours(
        vectors, {vec_id: vectors[vec_id] for vec_id in range(1, 300)}, 5
    )
    assert (
        adjacency.keys() == vectors.keys() and max(map(len, adjacency.values())) <= 36
    )
    assert (
        np.mean([vec_id in adjacency[query_id] for query_id, _, vec_id, _ in nearest])
        > 0.9
    )
    queries = dict(enumerate(rng.normal(size=(50, 8)).tolist(), 10_000))
    actual = search_graph(
        graph, embeddings(spark, queries.items()), k=5, beam=24
    ).collect()
    assert compute_recall(actual, brute_force_neighbours(vectors, queries, 5)) >= 0.9


def test_nn_descent_converges_and_search_widens_undersized_beam(spark, monkeypatch):
    update_rates = []
    monkeypatch.setattr(
        neighbour_graph,
        "fresh_share",
        lambda lists: update_rates.append(fresh_share(lists)) or update_rates[-1],
    )
    points = np.random.default_rng(0).normal(size=(2000, 64))
    vectors = dict(
        enumerate((points / np.linalg.norm(points, axis=1, keepdims=True)).tolist())
    )
    graph = build_graph(embeddings(spark, vectors.items()), degree=12)
    final_update_rate = update_rates[-1]
    queries = {vec_id: vectors[vec_id] for vec_id in range(400)}
    actual = search_graph(
        graph, embeddings(spark, queries.items()), k=20, beam=20
    ).collect()
    assert compute_recall(actual, brute_force_neighbours(vectors, queries, 20)) >= 0.9
    assert final_update_rate < SETTLED


def test_search_finds_disconnected_neighbours(spark):
    vectors = {vec_id: [float(vec_id), 1.0] for vec_id in range(10)}
    queries = {100: [1.0, 0.0]}
    nodes_df = create_df(spark, "id long, vector array<float>", vectors.items())
    graph = NeighbourGraph(
        nodes_df,
        create_df(spark, "id long, links array<long>", [(0, [1]), (1, [0])]),
        shards=2,
    )
    assert_rows_equal(
        search_graph(graph, embeddings(spark, queries.items()), k=3),
        brute_force_neighbours(vectors, queries, 3),
    )


def test_search_is_exact_on_small_input_with_ties_and_edge_case_vectors(spark):
    vectors = {
        -5: [1.0, 0.0],
        1: [1.0, 0.0],
        2: [-1.0, 0.5],
        3: [1e30, 1e30],
        4: [1e-30, 0.0],
        2**62: [0.25, 0.0],
    }
    invalid_rows = [
        (6, None),
        (7, [0.0, 0.0]),
        (8, []),
        (9, [1.0, None]),
        (10, [math.nan, 1.0]),
        (None, [1.0, 1.0]),
    ]
    df = embeddings(
        spark,
        [
            *(vectors | {2**62: [0.25]}).items(),
            *invalid_rows,
            (1, [1.0, 0.0]),
            (1, [0.5, 9.0]),
        ],
    )
    assert_rows_equal(
        search_graph(build_graph(df), df, k=20),
        brute_force_neighbours(vectors, vectors, 20),
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_or_single_row_input_has_no_neighbours(spark, rows):
    assert search_graph(
        build_graph(embeddings(spark, rows)), embeddings(spark, rows), k=3
    ).isEmpty()
