"""Exact top-k inner product search with term-at-a-time scoring.

Candidates are partitioned into shards, each with its own inverted index. Every query is scored against every shard,
and a ranking window merges the per-shard top `k` results. The cost is O(queries * candidates).
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.arrays import flatten_lists, run_bounds, run_ids
from millrace.llm.shards import (
    Batches,
    Results,
    hash_shard,
    compute_shard_count,
    join_shards,
)
from millrace.llm.vectors import top_k_matches, select_valid_vectors
from millrace.session import materialized

# Number of queries scored per pass over the postings; their scores should fit in the CPU cache.
QUERIES_PER_PASS = 16


def quantise_embeddings(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return sparse vectors (`vec_id`, `terms`, `weights`) holding the nonzero values of `floor(scale * x)`.

    Drops rows that `select_valid_vectors` rejects or whose weights would overflow a long.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    entries = F.transform(
        scaled,
        lambda x, term: F.struct(
            term.cast("long").alias("term"), F.floor(x).alias("weight")
        ),
    )
    return (
        select_valid_vectors(embeddings)
        .filter(F.forall(scaled, lambda x: F.abs(x) < 2.0**63))
        .select(
            "vec_id",
            F.filter(entries, lambda entry: entry.weight != 0).alias("entries"),
        )
        .select(
            "vec_id",
            F.col("entries.term").alias("terms"),
            F.col("entries.weight").alias("weights"),
        )
    )


def exact_top_k(
    queries: DataFrame, candidates: DataFrame, k: int, rows_per_shard: int = 16_384
) -> DataFrame:
    """Return `query_id`, `rank`, `vec_id` and `score` for each query's top `k` candidates, or all if there are fewer.

    Both inputs are sparse vectors in the `quantise_embeddings` format: unique ids, distinct `terms` and integer
    `weights`. Rows with a null in any of these are ignored. A query never matches its own id. Candidates that share
    no term with it score 0, and ties go to the smaller id. Scores are exact as long as they fit in a long.
    """
    vectors = materialized(_select_complete_vectors(candidates))
    num_shards = compute_shard_count(
        vectors.sparkSession, vectors.count(), rows_per_shard
    )
    probes = _select_complete_vectors(queries).withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(num_shards - 1)))
    )
    sharded = vectors.select("*", hash_shard(num_shards, "vec_id"))
    schema = "query_id long, vec_id long, score long"
    # Fetch `k + 1` because a shard's top matches may include the query itself.
    matches = join_shards(
        sharded, probes, num_shards, partial(_search_shard, k + 1), schema
    )
    return top_k_matches(matches.filter(F.col("query_id") != F.col("vec_id")), k)


def _select_complete_vectors(df: DataFrame) -> DataFrame:
    array_cols = [F.col(name).cast("array<long>") for name in ("terms", "weights")]
    is_complete = F.forall(F.concat(*array_cols), F.isnotnull) & (
        F.size("terms") == F.size("weights")
    )
    return df.select(F.col("vec_id").cast("long"), *array_cols).filter(
        F.isnotnull("vec_id") & is_complete
    )


def _build_postings(batch: pa.RecordBatch) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Build an inverted index that maps each term to its row indices and weights."""
    (terms, bounds), (weights, _) = flatten_lists(batch["terms"]), flatten_lists(
        batch["weights"]
    )
    order = np.argsort(terms, kind="stable")
    terms, row_indices, weights = terms[order], run_ids(bounds)[order], weights[order]
    return {
        terms[start]: (row_indices[start:end], weights[start:end])
        for start, end in pairwise(run_bounds(terms))
    }


def _search_shard(k: int, candidates: pa.RecordBatch, visitors: Batches) -> Results:
    candidates = candidates.sort_by("vec_id")
    postings = _build_postings(candidates)
    for batch in visitors:
        for start in range(0, len(batch), QUERIES_PER_PASS):
            queries = batch.slice(start, QUERIES_PER_PASS)
            scores = np.zeros((len(candidates), len(queries)), np.int64)
            for term, (query_rows, query_weights) in _build_postings(queries).items():
                if term in postings:
                    candidate_rows, candidate_weights = postings[term]
                    dense_query_weights = np.zeros(len(queries), np.int64)
                    dense_query_weights[query_rows] = query_weights
                    scores[candidate_rows] += np.outer(
                        candidate_weights, dense_query_weights
                    )
            query_idx, match_idx = _top_k_indices(scores.T, k)
            yield queries["vec_id"].take(query_idx), candidates["vec_id"].take(
                match_idx
            ), scores[match_idx, query_idx]


def _top_k_indices(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each row's top `k` scores, without sorting. Ties go to the lowest column."""
    k = min(k, scores.shape[1])
    threshold = np.partition(scores, -k, axis=1)[:, -k, None]
    is_above = scores > threshold
    is_tied = scores == threshold
    return np.nonzero(
        is_above
        | (
            is_tied
            & (is_tied.cumsum(axis=1) <= k - is_above.sum(axis=1, keepdims=True))
        )
    )
