import random
import re
from itertools import pairwise

import numpy as np
import pytest
import xxhash

from millrace.llm import jobs
from millrace.llm.components import connected_components
from millrace.llm.simhash import (
    drop_near_duplicates,
    cluster_fingerprints,
    find_near_duplicates,
)
from millrace.llm.vantage import build_vantage_tree
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text, table_rows
from tests.support import assert_rows_equal, create_df


def simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 3] for start in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42)
            for shingle in shingles
        ],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def expected_component_ids(fingerprints):
    """Return the lowest index in each fingerprint's connected component, linking pairs within Hamming distance 3."""
    points = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(points[:, None] ^ points) <= 3
    labels = np.arange(len(points))
    while not np.array_equal(
        min_labels := np.where(adjacency, labels, len(points)).min(axis=1), labels
    ):
        labels = min_labels[min_labels]
    return labels.tolist()


def test_job_matches_brute_force(spark, sample_dir):
    ids, fingerprints = zip(
        *sorted(
            (row["doc_id"], simhash(row["text"]))
            for row in table_rows(sample_dir, "documents")
        )
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", ids[root])
        for doc_id, fingerprint, root in zip(
            ids, fingerprints, expected_component_ids(fingerprints)
        )
    ]
    assert_rows_equal(jobs.simhash_components(spark, sample_dir), expected)


@pytest.mark.parametrize("rows_per_shard", [150, 100_000])
def test_chains_and_dense_clusters_are_linked_across_shards(
    spark, spread_out, rows_per_shard
):
    rng, fingerprints = random.Random(0), []
    for _ in range(25):
        fingerprints.append(rng.getrandbits(64))
        for _ in range(50):
            fingerprints.append(
                fingerprints[-1]
                ^ sum(
                    1 << bit for bit in rng.sample(range(64), rng.choice([3] * 9 + [4]))
                )
            )
    fingerprints += [fingerprints[0] ^ rng.getrandbits(14) for _ in range(700)]
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    clustered_df = cluster_fingerprints(
        create_df(spark, "place int, fingerprint long", enumerate(signed)),
        3,
        rows_per_shard,
    )
    cluster_ids = [row["class"] for row in clustered_df.orderBy("place").collect()]
    assert [
        cluster_ids.index(cluster_id) for cluster_id in cluster_ids
    ] == expected_component_ids(fingerprints)


def test_vantage_tree_prunes_most_leaves():
    points = np.random.default_rng(0).integers(0, 2**64, 20_000, np.uint64)
    assert (
        sum(
            len(rows)
            for _, rows in build_vantage_tree(points, 512).reach(points[:100], 3)
        )
        < 0.15 * 512 * 100
    )


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(200), 200)
    edges = [
        *pairwise(path),
        *((999, leaf) for leaf in range(300, 400)),
        (7, 7),
        (500, 500),
        (None, 1),
        (999, 300),
    ]
    expected = [(node, 0) for node in range(1, 200)] + [
        (node, 300) for node in (*range(301, 400), 999)
    ]
    assert_rows_equal(
        connected_components(create_df(spark, "a long, b long", edges)), expected
    )


def test_edge_case_rows(spark):
    long_text = generate_text(0, 70_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, long_text),
        (20, long_text),
        (21, long_text + " more"),
        (None, long_text),
        (None, "alone"),
    ]
    actual = find_near_duplicates(documents(spark, rows)).collect()
    components = [0, 0, 0, *range(3, len(EDGE_CASE_TEXTS)), 20, 20, 20, 20, None]
    expected = [
        (doc_id, simhash(text), component)
        for (doc_id, text), component in zip(rows, components)
    ]
    assert_rows_equal(
        [
            (doc_id, fingerprint % 2**64, component)
            for doc_id, fingerprint, component in actual
        ],
        expected,
    )
    deduplicated_df = drop_near_duplicates(documents(spark, rows)).select(
        "doc_id", "key"
    )
    assert_rows_equal(
        deduplicated_df, [(doc_id, "extra") for doc_id in set(components)]
    )


def test_empty_tables(spark):
    assert (
        find_near_duplicates(documents(spark, [])).isEmpty()
        and drop_near_duplicates(documents(spark, [])).isEmpty()
    )
