"""Cluster near-duplicates by SimHash fingerprint, using vantage-point trees for an exact radius search.

Exact duplicates share a fingerprint, so only distinct fingerprints are searched. The top levels of the tree, built from
a sample, assign each one a home shard; those near a boundary also probe the shards beyond it. Each shard builds the
rest of the tree and emits a spanning forest of its matches rather than every matching pair.
"""

import math
from functools import partial
from itertools import batched, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.components import connected_components, union_components
from millrace.llm.shards import (
    Batches,
    Results,
    map_batches,
    compute_shard_count,
    join_shards,
)
from millrace.llm.vantage import VantageTree, build_vantage_tree
from millrace.llm.words import apply_text_udf
from millrace.session import broadcast_if_small, materialized

SEED = 42
SAMPLES_PER_SHARD = 100
POINTS_PER_LEAF = 128
# Chunk sizes that bound per-task memory usage.
SHINGLES_AT_ONCE = 1 << 15
PAIRS_AT_ONCE = 1 << 18
VISITOR_BATCHES_AT_ONCE = 32


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a 64-bit SimHash as a long. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace and A-Z is lowercased. A text with fewer than `shingle_words` words forms a
    single shingle; a null text or one without words has fingerprint 0.
    """

    def fingerprint_slice(texts: pa.Array) -> np.ndarray:
        digests = [
            _compute_simhash(text, shingle_words)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        return np.frombuffer(b"".join(digests), "<i8")

    return apply_text_udf(fingerprint_slice, "long", text)


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLES_AT_ONCE):
        bits = np.unpackbits(hashes[start : start + SHINGLES_AT_ONCE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int = 3, rows_per_shard: int = 250_000
) -> DataFrame:
    """Add `class`, the connected component of each `fingerprint`, linking those within `max_distance` bits."""
    distinct = materialized(fingerprints.select("fingerprint").dropna().distinct())
    row_count = distinct.count()
    num_shards = compute_shard_count(
        fingerprints.sparkSession, row_count, rows_per_shard
    )
    top = VantageTree(0)
    if num_shards > 1:
        sample = distinct.sample(
            min(1.0, num_shards * SAMPLES_PER_SHARD / row_count), seed=0
        ).toArrow()
        top = build_vantage_tree(np.sort(_fingerprints_as_uint64(sample)), num_shards)
    sharded = map_batches(
        distinct, partial(_assign_home_shards, top), "shard int, fingerprint long"
    )
    probes = map_batches(
        distinct,
        partial(_assign_probe_shards, top, max_distance),
        "shard int, fingerprint long",
    )
    edges = join_shards(
        sharded,
        probes,
        num_shards,
        partial(_link_close_pairs, max_distance),
        "node long, root long",
    )
    components = connected_components(edges).toDF("fingerprint", "class")
    clustered = fingerprints.drop("class").join(
        broadcast_if_small(components), "fingerprint", "left"
    )
    return clustered.withColumn("class", F.coalesce("class", "fingerprint"))


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` (the cluster's minimum id) for every row of `docs`.

    Duplicate rows are preserved. Texts without words are clustered like any other. Null ids are excluded from the
    minimum, so `component_id` is null only when every id in the cluster is null.
    """
    fingerprints = materialized(
        docs.select("doc_id", fingerprint("text", shingle_words).alias("fingerprint"))
    )
    clustered = cluster_fingerprints(fingerprints, max_distance)
    component_ids = materialized(
        clustered.groupBy("class").agg(F.min("doc_id").alias("component_id"))
    )
    return clustered.join(broadcast_if_small(component_ids), "class").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the full row with the smallest `doc_id` (nulls last) from each `find_near_duplicates` cluster.

    Identical rows are deduplicated too. Ties on id are broken by a content hash.
    """
    row_key = F.struct(
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        F.xxhash64("text").alias("version"),
    )
    keyed = docs.select(row_key.alias("key"), F.struct("*").alias("doc"))
    hashed = materialized(
        keyed.select("key", fingerprint("doc.text", shingle_words).alias("fingerprint"))
    )
    min_keys = materialized(
        cluster_fingerprints(hashed, max_distance)
        .groupBy("class")
        .agg(F.min("key").alias("key"))
    )
    rank = F.row_number().over(
        Window.partitionBy("key").orderBy(
            F.xxhash64(F.to_json(keyed.doc.dropFields("text")))
        )
    )
    retained = keyed.join(
        broadcast_if_small(min_keys.select("key")), "key", "left_semi"
    )
    return retained.withColumn("copy", rank).filter(F.col("copy") == 1).select("doc.*")


def _fingerprints_as_uint64(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    return rows["fingerprint"].to_numpy().view(np.uint64)


def _assign_home_shards(top: VantageTree, batches: Batches) -> Results:
    return (
        (top.homes(_fingerprints_as_uint64(batch)), batch["fingerprint"])
        for batch in batches
    )


def _assign_probe_shards(top: VantageTree, radius: int, batches: Batches) -> Results:
    """Yield the shards each point must probe. A pair needs only one comparison, so only later shards are probed."""
    for batch in batches:
        homes = top.homes(_fingerprints_as_uint64(batch))
        probes = {
            shard: rows[homes[rows] < shard]
            for shard, rows in top.reach(_fingerprints_as_uint64(batch), radius)
        }
        shard_ids = np.repeat(list(probes), [len(rows) for rows in probes.values()])
        yield shard_ids, batch["fingerprint"].take(
            np.concatenate(list(probes.values()))
        )


def _link_close_pairs(radius: int, shard: pa.RecordBatch, visitors: Batches) -> Results:
    """Yield spanning forest edges for pairs within `radius`, both inside `shard` and between it and `visitors`."""
    shard_points = np.sort(_fingerprints_as_uint64(shard))
    tree = build_vantage_tree(
        shard_points, math.ceil(len(shard_points) / POINTS_PER_LEAF)
    )
    rows_by_leaf = dict(tree.reach(shard_points, 0))

    def find_close_pairs(points: np.ndarray) -> Results:
        for leaf, query_rows in tree.reach(points, radius):
            leaf_rows = rows_by_leaf[leaf]
            for rows in np.array_split(
                query_rows, math.ceil(len(query_rows) * len(leaf_rows) / PAIRS_AT_ONCE)
            ):
                matches = np.flatnonzero(
                    np.bitwise_count(points[rows, None] ^ shard_points[leaf_rows])
                    <= radius
                )
                yield rows[matches // len(leaf_rows)], leaf_rows[
                    matches % len(leaf_rows)
                ]

    def build_edges(
        points: np.ndarray, point_roots: np.ndarray, linked: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return points[linked].view(np.int64), shard_points[point_roots[linked]].view(
            np.int64
        )

    roots = np.arange(len(shard_points))
    for left, right in find_close_pairs(shard_points):
        roots = union_components(roots, left, right)
    for chunk in batched(
        map(_fingerprints_as_uint64, visitors), VISITOR_BATCHES_AT_ONCE
    ):
        probe_points = np.concatenate(chunk)
        roots = np.append(roots, len(shard_points) + np.arange(len(probe_points)))
        for probe_rows, shard_rows in find_close_pairs(probe_points):
            roots = union_components(roots, len(shard_points) + probe_rows, shard_rows)
        roots, probe_roots = np.split(roots, [len(shard_points)])
        yield build_edges(probe_points, probe_roots, probe_roots < len(shard_points))
    yield build_edges(shard_points, roots, roots != np.arange(len(shard_points)))
