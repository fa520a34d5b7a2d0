"""Top-k neighbour lists, updated iteratively during both graph construction and search.

Each list is a `NEIGHBOUR_LIST_SCHEMA` row, sorted by descending score. `fresh` flags entries added by the last merge,
and `floor` is the minimum score a candidate needs. A `CANDIDATES_SCHEMA` row holds candidates for one list.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.columns import safe_divide
from millrace.llm.arrays import (
    to_list_array,
    lengths_to_bounds,
    flatten_lists,
    positions_in_runs,
    run_bounds,
    run_ids,
)
from millrace.llm.shards import Batches, Results, hash_shard, join_shards

CANDIDATES_SCHEMA = "id long, neighbours array<long>, scores array<double>"
NEIGHBOUR_LIST_SCHEMA = f"{CANDIDATES_SCHEMA}, fresh array<boolean>, floor double"
CANDIDATE_BATCH_SIZE = 1 << 19


def init_neighbour_lists(nodes: DataFrame) -> DataFrame:
    """Create an empty neighbour list for each `id`."""
    empty_arrays = (
        "CAST(array() AS array<long>) AS neighbours",
        "CAST(array() AS array<double>) AS scores",
    )
    return nodes.selectExpr("id", *empty_arrays, "double('-inf') AS floor")


def merge_candidates(
    lists: DataFrame, offers: DataFrame, size: int, shards: int
) -> DataFrame:
    """Merge the candidates in `offers` into the neighbour lists, keeping the top `size` entries of each."""
    sharded_lists = lists.select("id", "neighbours", "scores", hash_shard(shards, "id"))
    return join_shards(
        sharded_lists,
        offers.select("*", hash_shard(shards, "id")),
        shards,
        partial(_merge_shard, size),
        NEIGHBOUR_LIST_SCHEMA,
    )


def fresh_share(lists: DataFrame) -> float:
    """Return the fraction of all entries that were added by the last merge."""
    return lists.agg(
        safe_divide(
            F.sum(F.size(F.array_remove("fresh", False))), F.sum(F.size("fresh"))
        )
    ).first()[0]


def top_neighbour_indices(
    sources: np.ndarray, neighbours: np.ndarray, scores: np.ndarray, size: int
) -> np.ndarray:
    """Return the indices of each source's top `size` neighbours, ordered by source, descending score, then id.

    `sources` must be small integers. For duplicate (source, neighbour) pairs, the first occurrence is used.
    """
    unique_neighbours, codes = np.unique(neighbours, return_inverse=True)
    _, unique_idx = np.unique(
        sources * len(unique_neighbours) + codes, return_index=True
    )
    ranked_idx = unique_idx[np.lexsort((-scores[unique_idx], sources[unique_idx]))]
    return ranked_idx[positions_in_runs(run_bounds(sources[ranked_idx])) < size]


def build_candidate_lists(
    ids: np.ndarray,
    sources: np.ndarray,
    targets: np.ndarray,
    scores: np.ndarray,
    size: int,
) -> tuple:
    """Build one list of at most `size` candidates per source. `sources` and `targets` are indices into `ids`."""
    top_idx = top_neighbour_indices(sources, ids[targets], scores, size)
    bounds = run_bounds(sources[top_idx])
    return (
        ids[sources[top_idx[bounds[:-1]]]],
        to_list_array(ids[targets[top_idx]], bounds),
        to_list_array(scores[top_idx], bounds),
    )


def _merge_shard(size: int, lists: pa.RecordBatch, offers: Batches) -> Results:
    lists = lists.sort_by("id")
    ids = lists["id"].to_numpy()

    def flatten_entries(rows: pa.RecordBatch, fresh: bool) -> list[np.ndarray]:
        (neighbours, bounds), (scores, _) = flatten_lists(
            rows["neighbours"]
        ), flatten_lists(rows["scores"])
        return [
            np.searchsorted(ids, rows["id"])[run_ids(bounds)],
            neighbours,
            scores,
            np.full(len(scores), fresh),
        ]

    def select_top_entries(parts: list[list[np.ndarray]]) -> list[np.ndarray]:
        columns = [np.concatenate(column) for column in zip(*parts)]
        top_idx = top_neighbour_indices(*columns[:3], size)
        return [column[top_idx] for column in columns]

    merged, pending = flatten_entries(lists, False), []
    for batch in offers:
        pending.append(flatten_entries(batch, True))
        if sum(len(part[0]) for part in pending) >= CANDIDATE_BATCH_SIZE:
            merged, pending = select_top_entries([merged, *pending]), []
    sources, neighbours, scores, fresh = select_top_entries([merged, *pending])
    bounds = lengths_to_bounds(np.bincount(sources, minlength=len(ids)))
    thresholds = np.full(len(ids), -np.inf)
    is_full = np.diff(bounds) == size
    thresholds[is_full] = scores[bounds[1:][is_full] - 1]
    yield ids, to_list_array(neighbours, bounds), to_list_array(
        scores, bounds
    ), to_list_array(fresh, bounds), thresholds
