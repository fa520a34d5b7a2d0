"""Approximate nearest neighbour search by inner product, using an NN-descent graph and greedy beam search.

The graph is a table. Every NN-descent iteration and every search hop is a Spark join whose result is materialized,
so no task holds more than one shard, and losing an executor costs at most one iteration.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.arrays import (
    to_list_array,
    to_matrix,
    lengths_to_bounds,
    flatten_lists,
    pad_runs,
    run_bounds,
    run_ids,
    splitmix64,
)
from millrace.llm.neighbour_lists import (
    CANDIDATES_SCHEMA,
    build_candidate_lists,
    init_neighbour_lists,
    fresh_share,
    merge_candidates,
)
from millrace.llm.shards import (
    Batches,
    Results,
    hash_shard,
    map_batches,
    map_shards,
    compute_shard_count,
    join_shards,
)
from millrace.llm.vectors import top_k_matches, select_valid_vectors
from millrace.session import materialized, scratch

# Each node is assigned to a few random cells; its nearest nodes in those cells are its initial neighbours.
SEED_CELLS, CELL_SIZE = 2, 512
# Maximum number of candidates the local join proposes for each member of a neighbourhood per iteration.
INTRODUCTIONS = 4
ENTRY_POINTS = 16
# Convergence threshold: NN-descent and search stop when the fraction of new entries falls below this.
SETTLED = 0.05
# Number of queries also answered by brute force to estimate search recall.
PROBES = 256
# Per-task limits: bytes of neighbourhood vectors, neighbour list entries, and rows per array operation.
SHARD_BYTES = 128 << 20
SHARD_ENTRIES = 1 << 19
ROWS_AT_ONCE = 256


@dataclass(frozen=True)
class NeighbourGraph:
    """A nearest neighbour graph: `nodes` has `id` and `vector`; `links` has `id` and its adjacency list, `links`."""

    nodes: DataFrame
    links: DataFrame
    shards: int


def build_graph(embeddings: DataFrame, degree: int = 32) -> NeighbourGraph:
    """Link each valid nonzero vector to `degree` approximate nearest neighbours and its nearest reverse neighbours.

    Each iteration compares every node's neighbours pairwise, until the fraction of new entries is below `SETTLED`.
    Convergence is guaranteed because an entry is only replaced by a better one. Shorter vectors are zero-padded.
    """
    nodes = materialized(_select_nonzero_vectors(embeddings))
    num_nodes, dim = nodes.agg(
        F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(1))
    ).first()
    members_per_shard = min(SHARD_ENTRIES, SHARD_BYTES // (4 * dim))
    shards = compute_shard_count(
        nodes.sparkSession, num_nodes, max(1, members_per_shard // (2 * degree))
    )
    with scratch(nodes.sparkSession) as stored:
        lists = stored(
            merge_candidates(
                init_neighbour_lists(nodes),
                _generate_initial_candidates(nodes, num_nodes, degree, shards),
                degree,
                shards,
            )
        )
        while fresh_share(lists) >= SETTLED:
            candidates = map_shards(
                _shard_neighbourhoods(nodes, lists, degree, shards),
                shards,
                partial(_local_join, degree),
                CANDIDATES_SCHEMA,
            )
            lists = stored(merge_candidates(lists, candidates, degree, shards))
        links = _build_bidirectional_edges(lists, 2 * degree).groupBy(
            F.col("hub").alias("id")
        )
        return NeighbourGraph(
            nodes,
            materialized(links.agg(F.collect_set("member").alias("links"))),
            shards,
        )


def search_graph(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int,
    beam: int = 192,
    min_recall: float = 0.95,
) -> DataFrame:
    """Return `query_id`, `rank`, `vec_id` and the exact `score` of the `k` nearest nodes found for each query.

    Each query keeps the top `beam` nodes visited and expands the newly added ones on each hop. The search starts
    from a few fixed entry points and from the node with the query's own id, which is excluded from the results.
    Queries are filtered the same way as nodes; ties are broken by the smaller id.

    The beam width doubles until recall on a sample of `PROBES` queries reaches `min_recall`; the default targets
    90% recall with a margin for sampling error. If a wider beam does not improve recall, the missing neighbours are
    assumed unreachable and all queries fall back to brute force.
    """
    beam_width = max(beam, k)
    with scratch(graph.nodes.sparkSession) as stored:
        valid_queries = stored(_select_nonzero_vectors(queries))
        sharded_nodes = stored(
            graph.nodes.withColumn("shard", _shard_column(graph.shards))
        )
        ground_truth = stored(
            _brute_force_search(
                sharded_nodes,
                valid_queries.orderBy(F.xxhash64("id", F.lit(1))).limit(PROBES),
                graph.shards,
                k,
            )
        )
        required_hits, beams, previous_hits = (
            min_recall * ground_truth.count(),
            None,
            -1,
        )
        while True:
            beams = _beam_search(
                graph, sharded_nodes, valid_queries, beams, beam_width, stored
            )
            matches = _lists_to_matches(beams, k)
            hits = _count_hits(matches, ground_truth)
            if hits >= required_hits:
                return materialized(matches)
            if hits <= previous_hits:
                return materialized(
                    _brute_force_search(sharded_nodes, valid_queries, graph.shards, k)
                )
            beam_width, previous_hits = 2 * beam_width, hits


def _beam_search(
    graph: NeighbourGraph,
    sharded_nodes: DataFrame,
    seekers: DataFrame,
    beams: DataFrame | None,
    size: int,
    stored: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Run a beam search of width `size` to convergence, from the entry points or all entries of narrower `beams`."""
    shards = compute_shard_count(
        seekers.sparkSession, seekers.count() * size, SHARD_ENTRIES
    )
    if beams is None:
        entry_points = [
            node
            for (node,) in graph.links.select("id")
            .orderBy(F.xxhash64("id"))
            .take(ENTRY_POINTS)
        ]
        start_ids = F.array_append(F.lit(entry_points).cast("array<long>"), F.col("id"))
        beams = init_neighbour_lists(seekers)
        frontier = seekers.select("id", F.explode(start_ids).alias("via"))
    else:
        frontier = beams.select("id", F.explode("neighbours").alias("via"))
    while True:
        expanded = (
            frontier.join(graph.links.withColumnRenamed("id", "via"), "via")
            .groupBy("id")
            .agg(F.flatten(F.collect_list("links")).alias("reached"))
            .join(beams.select("id", "neighbours", "floor"), "id")
            .withColumn(
                "floor",
                F.when(F.size("neighbours") < size, -math.inf).otherwise(
                    F.col("floor")
                ),
            )
            .join(seekers, "id")
        )
        schema = "shard int, id long, vector array<double>, floor double, candidates array<long>"
        requests = map_batches(expanded, partial(_request_scores, graph.shards), schema)
        candidates = join_shards(
            sharded_nodes,
            requests,
            graph.shards,
            partial(_score, size),
            CANDIDATES_SCHEMA,
        )
        beams = stored(merge_candidates(beams, candidates, size, shards))
        if fresh_share(beams) < SETTLED:
            return beams
        frontier = (
            _explode_neighbours(beams)
            .filter("fresh")
            .select("id", F.col("neighbour").alias("via"))
        )


def _brute_force_search(
    sharded_nodes: DataFrame, seekers: DataFrame, shards: int, k: int
) -> DataFrame:
    """Return the exact top `k` matches for each query by replicating the queries to every shard."""
    all_shards = F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard")
    replicated_queries = seekers.select(
        "id", F.col("vector").cast("array<double>"), all_shards
    )
    return _lists_to_matches(
        join_shards(
            sharded_nodes,
            replicated_queries,
            shards,
            partial(_score_all, k),
            CANDIDATES_SCHEMA,
        ),
        k,
    )


def _lists_to_matches(lists: DataFrame, k: int) -> DataFrame:
    top_entries = F.inline(F.slice(F.arrays_zip("neighbours", "scores"), 1, k)).alias(
        "vec_id", "score"
    )
    return top_k_matches(lists.select(F.col("id").alias("query_id"), top_entries), k)


def _count_hits(matches: DataFrame, ground_truth: DataFrame) -> int:
    """Count matches that reach their query's lowest ground-truth score, within rounding error. Any tied node counts."""
    thresholds = ground_truth.groupBy("query_id").agg(F.min("score").alias("bar"))
    return (
        matches.join(F.broadcast(thresholds), "query_id")
        .filter("score >= bar - 1e-12 * abs(bar)")
        .count()
    )


def _select_nonzero_vectors(embeddings: DataFrame) -> DataFrame:
    return (
        select_valid_vectors(embeddings)
        .filter(F.exists("embedding", lambda x: x != 0))
        .toDF("id", "vector")
    )


def _explode_neighbours(lists: DataFrame) -> DataFrame:
    entries = F.inline(F.arrays_zip("neighbours", "scores", "fresh"))
    return lists.select("id", entries.alias("neighbour", "score", "fresh"))


def _build_bidirectional_edges(lists: DataFrame, max_reverse: int) -> DataFrame:
    """Return (`hub`, `member`) edges from each node to its neighbours and nearest `max_reverse` reverse neighbours."""
    entries = _explode_neighbours(lists)
    reverse_rank = F.row_number().over(
        Window.partitionBy("neighbour").orderBy(F.desc("score"), "id")
    )
    reverse_edges = entries.withColumn("nearness", reverse_rank).filter(
        F.col("nearness") <= max_reverse
    )
    forward_edges = entries.selectExpr("id AS hub", "neighbour AS member", "fresh")
    return forward_edges.union(reverse_edges.select("neighbour", "id", "fresh"))


def _shard_neighbourhoods(
    nodes: DataFrame, lists: DataFrame, degree: int, shards: int
) -> DataFrame:
    """Replicate each vector once per shard that has `hubs` adjacent to it. A hub belongs to its own neighbourhood."""
    return (
        _build_bidirectional_edges(lists, degree)
        .union(lists.selectExpr("id", "id", "false"))
        .groupBy(F.col("member").alias("id"), hash_shard(shards, "hub"))
        .agg(
            F.collect_list("hub").alias("hubs"), F.collect_list("fresh").alias("fresh")
        )
        .join(nodes.join(lists.select("id", "floor"), "id"), "id")
    )


def _generate_initial_candidates(
    nodes: DataFrame, rows: int, degree: int, shards: int
) -> DataFrame:
    num_cells = max(1, math.ceil(rows / CELL_SIZE))
    cell_ids = [
        F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(num_cells)) + seed * num_cells
        for seed in range(SEED_CELLS)
    ]
    assigned_nodes = nodes.withColumn("cell", F.explode(F.array(*cell_ids))).select(
        "*", hash_shard(shards, "cell")
    )
    return map_shards(
        assigned_nodes,
        shards,
        partial(_seed_shard_candidates, degree),
        CANDIDATES_SCHEMA,
    )


def _seed_shard_candidates(degree: int, shard: pa.RecordBatch) -> Results:
    shard = shard.sort_by([("cell", "ascending"), ("id", "ascending")])
    for start, end in pairwise(run_bounds(shard["cell"].to_numpy())):
        ids = shard["id"][start:end].to_numpy()
        vectors = to_matrix(shard["vector"][start:end]).astype(np.float64)
        scores = vectors @ vectors.T
        np.fill_diagonal(scores, np.nan)
        targets = np.argsort(-scores, axis=1, kind="stable")[
            :, : min(degree, len(ids) - 1)
        ]
        sources = np.repeat(np.arange(len(ids)), targets.shape[1])
        yield build_candidate_lists(
            ids, sources, targets.ravel(), scores[sources, targets.ravel()], degree
        )


def _local_join(degree: int, members: pa.RecordBatch) -> Results:
    """Yield each member's top candidates within its neighbourhoods. Skip pairs of old members as already compared."""
    members = members.sort_by("id")
    ids = members["id"].to_numpy()
    thresholds = members["floor"].to_numpy()
    vectors = to_matrix(members["vector"])
    (hubs, bounds), (fresh, _) = flatten_lists(members["hubs"]), flatten_lists(
        members["fresh"]
    )
    member_idx = run_ids(bounds)
    _, order = np.unique(
        np.searchsorted(ids, hubs) * len(ids) + member_idx, return_index=True
    )
    hub_bounds = run_bounds(hubs[order])
    neighbourhoods = pad_runs(member_idx[order], hub_bounds, -1)
    fresh_mask = pad_runs(fresh[order], hub_bounds)

    candidates = []
    for start in range(0, len(neighbourhoods), ROWS_AT_ONCE):
        chunk, is_fresh = (
            neighbourhoods[start : start + ROWS_AT_ONCE],
            fresh_mask[start : start + ROWS_AT_ONCE],
        )
        chunk_vectors = vectors[chunk]
        is_valid = chunk >= 0
        scores = chunk_vectors @ chunk_vectors.transpose(0, 2, 1)
        pair_mask = (
            is_valid[:, :, None]
            & is_valid[:, None]
            & (is_fresh[:, :, None] | is_fresh[:, None])
        )
        pair_mask &= ~np.eye(chunk.shape[1], dtype=bool) & (
            scores >= thresholds[chunk][:, :, None]
        )
        hub_idx, source_idx = np.nonzero(pair_mask.any(axis=2))
        scores = np.where(
            pair_mask[hub_idx, source_idx], scores[hub_idx, source_idx], -np.inf
        )
        for _ in range(INTRODUCTIONS):
            target_idx = scores.argmax(axis=1)
            top_scores = scores[np.arange(len(target_idx)), target_idx]
            scores[np.arange(len(target_idx)), target_idx] = -np.inf
            candidates.append(
                [
                    column[top_scores > -np.inf]
                    for column in (
                        chunk[hub_idx, source_idx],
                        chunk[hub_idx, target_idx],
                        top_scores,
                    )
                ]
            )
    yield build_candidate_lists(ids, *map(np.concatenate, zip(*candidates)), degree)


def _ids_to_shards(ids: np.ndarray, shards: int) -> np.ndarray:
    return (splitmix64(ids.view(np.uint64)) % shards).astype(np.min_scalar_type(shards))


def _shard_column(shards: int) -> Column:
    def assign_shards(ids: pa.Array) -> pa.Array:
        return pa.array(_ids_to_shards(ids.to_numpy(), shards), pa.int32())

    return F.arrow_udf(assign_shards, "int")("id")


def _request_scores(shards: int, batches: Batches) -> Results:
    """Yield one scoring request per query and shard for the reached nodes that are not already in the query's beam."""
    for batch in batches:
        for row, query_id in enumerate(batch["id"].to_pylist()):
            candidate_ids = np.sort(batch["reached"][row].values)
            excluded_ids = np.append(batch["neighbours"][row].values, query_id)
            candidate_ids = np.setdiff1d(
                candidate_ids[run_bounds(candidate_ids)[:-1]],
                excluded_ids,
                assume_unique=True,
            )
            shard_ids = _ids_to_shards(candidate_ids, shards)
            order = np.argsort(shard_ids, kind="stable")
            bounds = run_bounds(shard_ids[order])
            query = batch.select(["id", "vector", "floor"]).take(
                np.full(len(bounds) - 1, row)
            )
            yield shard_ids[order[bounds[:-1]]], *query.columns, to_list_array(
                candidate_ids[order], bounds
            )


def _score_all(k: int, nodes: pa.RecordBatch, seekers: Batches) -> Results:
    nodes = nodes.sort_by("id")
    ids = nodes["id"].to_numpy()
    vectors = to_matrix(nodes["vector"]).astype(np.float64)
    for batch in seekers:
        queries, matches = (
            to_matrix(batch["vector"], vectors.shape[1])[:, : vectors.shape[1]],
            [],
        )
        for query_id, query in zip(batch["id"].to_numpy(), queries):
            scores = np.einsum("ij,j->i", vectors, query)
            top_idx = np.argsort(-scores, kind="stable")[: k + 1]
            top_idx = top_idx[ids[top_idx] != query_id][:k]
            matches.append((ids[top_idx], scores[top_idx]))
        bounds = lengths_to_bounds([len(scores) for _, scores in matches])
        yield batch["id"], *(
            to_list_array(np.concatenate(column), bounds) for column in zip(*matches)
        )


def _score(size: int, nodes: pa.RecordBatch, requests: Batches) -> Results:
    nodes = nodes.sort_by("id")
    ids = nodes["id"].to_numpy()
    vectors = to_matrix(nodes["vector"]).astype(np.float64)
    for batch in requests:
        queries = to_matrix(batch["vector"], vectors.shape[1])[:, : vectors.shape[1]]
        (requested_ids, bounds), matches = flatten_lists(batch["candidates"]), []
        for query, threshold, candidate_ids in zip(
            queries, batch["floor"].to_numpy(), np.split(requested_ids, bounds[1:-1])
        ):
            scores = np.einsum(
                "ij,j->i",
                vectors.take(np.searchsorted(ids, candidate_ids), axis=0),
                query,
            )
            eligible_idx = np.flatnonzero(scores >= threshold)
            top_idx = eligible_idx[
                np.argsort(-scores[eligible_idx], kind="stable")[:size]
            ]
            matches.append((candidate_ids[top_idx], scores[top_idx]))
        bounds = lengths_to_bounds([len(scores) for _, scores in matches])
        yield batch["id"], *(
            to_list_array(np.concatenate(column), bounds) for column in zip(*matches)
        )
