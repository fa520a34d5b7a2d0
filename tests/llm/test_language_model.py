import math
import random
import time
import zlib
from collections import Counter
from contextlib import suppress
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest

from millrace.llm import jobs, language_model
from millrace.llm.count_filter import BITS_SET, CountFilter, build_shard_filter
from millrace.llm.language_model import (
    HALF_TRUST_COUNT,
    MAX_TRUST,
    score_texts,
    train_model,
)
from millrace.session import get_shared_folder
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text, table_rows
from tests.support import assert_rows_equal

EXACT_COLUMNS = ["n_tokens", "n_known", "train_tokens", "base_score"]


def tokens(text):
    return [*(text or "").encode().lower().split(), None]


def expected_base_scores(texts, train_texts):
    counts = Counter(token for text in train_texts for token in tokens(text))
    total = counts.total()
    for doc_tokens in map(tokens, texts):
        score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in doc_tokens
        )
        yield len(doc_tokens), sum(
            token in counts for token in doc_tokens
        ), total, score


def expected_trigram_scores(texts, train_texts):
    """Yield reference scores for the interpolated trigram model, using exact counts."""

    def trigrams(text):
        padded = [None, None, *tokens(text)]
        return zip(padded, padded[1:], padded[2:])

    counts = Counter(
        ngram[start:]
        for text in train_texts
        for ngram in trigrams(text)
        for start in range(3)
    )
    total = sum(count + 1 for ngram, count in counts.items() if len(ngram) == 1) + 1
    for text in texts:
        score = 0
        for ngram in trigrams(text):
            probability = (counts[ngram[2:]] + 1) / total
            for start in (1, 0):
                context_count = (
                    len(train_texts) if ngram[1] is None else counts[ngram[start:2]]
                )
                weight = MAX_TRUST * context_count / (context_count + HALF_TRUST_COUNT)
                probability = (1 - weight) * probability + weight * counts[
                    ngram[start:]
                ] / max(context_count, 1)
            score += math.log10(probability)
        yield score


def test_job_computes_exact_base_scores_and_beats_baseline_on_held_out_texts(
    spark, sample_dir
):
    texts = {row["doc_id"]: row["text"] for row in table_rows(sample_dir, "documents")}
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in texts}
    baseline = expected_base_scores(
        texts.values(), [text for doc_id, text in texts.items() if not held_out[doc_id]]
    )
    rows = (
        jobs.language_model_scores(spark, sample_dir)
        .select("doc_id", "held_out", *EXACT_COLUMNS, "score")
        .collect()
    )
    assert_rows_equal(
        [row[:-1] for row in rows],
        [
            (*doc_split, *scores)
            for doc_split, scores in zip(held_out.items(), baseline)
        ],
    )
    assert (
        np.mean([row.base_score < row.score < 0 for row in rows if row.held_out]) > 0.8
    )


def test_count_filter_scores_approximate_exact_scores(spark):
    texts = [generate_text(seed, 150, "ab") for seed in range(60)]
    texts.append(" ".join(random.Random(0).sample(texts[0].split(), 150)))
    model = train_model(documents(spark, enumerate(texts[:50])), min_count=1)
    scores = [
        row.score
        for row in score_texts(documents(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    ]
    assert scores == pytest.approx(
        list(expected_trigram_scores(texts, texts[:50])), rel=0.01
    )
    assert scores[0] > scores[-1]


def test_singleton_ngrams_are_counted_by_default(spark):
    texts = [generate_text(seed, 150) for seed in range(10)]
    docs_df = documents(spark, enumerate(texts))
    scores = [
        row.score
        for row in score_texts(docs_df, train_model(docs_df))
        .orderBy("doc_id")
        .collect()
    ]
    assert scores == pytest.approx(
        list(expected_trigram_scores(texts, texts)), rel=0.01
    )


def test_broadcast_and_sharded_scoring_match_on_edge_cases(spark, spread_out):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 40_000, "abc"),
        *[generate_text(1, 30)] * 3,
        generate_text(2, 30),
    ]
    docs_df = documents(
        spark, [(index % 7 or None, text) for index, text in enumerate(texts)]
    )
    model = train_model(documents(spark, enumerate(texts[:-1])), shard_bytes=40_000)
    broadcast_df, sharded_df = (
        score_texts(docs_df, model, limit) for limit in (1 << 30, 0)
    )
    assert_rows_equal(
        broadcast_df.select(EXACT_COLUMNS), expected_base_scores(texts, texts[:-1])
    )
    assert_rows_equal(sharded_df, broadcast_df.collect())


def get_intermediate_file_sizes(spark):
    """Return the size in bytes of each shuffle file and intermediate Parquet file, keyed by path."""
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    paths = [
        path
        for local_dir in local_dirs
        for path in Path(local_dir).rglob("shuffle_*.data")
    ]
    paths += Path(get_shared_folder(spark)).rglob("*.parquet")
    sizes = {}
    for path in paths:
        with suppress(FileNotFoundError):
            sizes[path] = path.stat().st_size
    return sizes


def test_training_and_scoring_clean_up_intermediate_files(spark):
    texts = [generate_text(seed, 1000) for seed in range(100)]
    docs_df = documents(spark, enumerate(texts))
    existing_files = get_intermediate_file_sizes(spark)

    def get_remaining_bytes():
        return sum(
            size
            for path, size in get_intermediate_file_sizes(spark).items()
            if path not in existing_files
        )

    model = train_model(docs_df)
    scored_df = score_texts(docs_df, model, 0)
    assert len(scored_df.collect()) == len(texts)
    # Spark removes shuffle files in the background.
    deadline = time.monotonic() + 5
    while (
        get_remaining_bytes() > 1.25 * model.size_bytes and time.monotonic() < deadline
    ):
        time.sleep(0.1)
    assert 0 < get_remaining_bytes() <= 1.25 * model.size_bytes


@pytest.mark.parametrize("limit", [1 << 30, 0])
def test_batched_scoring_with_replicated_shards_scores_each_row_once(
    spark, monkeypatch, limit
):
    texts = [generate_text(seed % 20, 300) for seed in range(30)]
    docs_df = documents(spark, enumerate(texts)).repartition(12)
    model = train_model(docs_df, shard_bytes=25_000)
    unbatched_rows = score_texts(docs_df, model).orderBy("doc_id").collect()
    assert [row.score for row in unbatched_rows] == pytest.approx(
        list(expected_trigram_scores(texts, texts)), rel=0.01
    )
    monkeypatch.setattr(language_model, "MIN_WAVE_BYTES", 1)
    monkeypatch.setattr(language_model, "TASK_BYTES", 4000)
    assert_rows_equal(
        score_texts(docs_df, replace(model, size_bytes=1), limit), unbatched_rows
    )


@pytest.mark.parametrize("limit", [1 << 30, -1])
def test_empty_tables(spark, limit):
    empty_df = documents(spark, [])
    docs_df = documents(spark, [(1, "two words")])
    assert score_texts(empty_df, train_model(docs_df), limit).isEmpty()
    assert_rows_equal(
        score_texts(docs_df, train_model(empty_df), limit).select(
            *EXACT_COLUMNS, "score"
        ),
        [(3, 0, 0, 0.0, 0.0)],
    )


def test_count_filter_quantizes_counts_with_few_false_positives():
    keys = np.random.default_rng(0).integers(0, 2**64, 40_000, np.uint64)
    counts = np.maximum(1, 10**12 // np.arange(1, 20_001) ** 3)
    bits = build_shard_filter(keys[:20_000], counts)
    stored, absent = np.split(
        CountFilter(bits, np.array([0, len(bits)])).counts(keys, np.zeros(40_000, int)),
        2,
    )
    assert (
        (stored >= counts / 1.23).all()
        and (stored > counts * 1.23).mean() < 0.01
        and (absent > 0).mean() < 0.01
    )


def test_count_filter_false_positive_rate_is_near_theoretical_rate():
    keys = np.random.default_rng(1).integers(0, 2**64, 240_000, np.uint64)
    shards = np.arange(len(keys)) % 2
    shard_filters = [
        build_shard_filter(keys[shard:40_000:2], np.ones(20_000, int))
        for shard in (0, 1)
    ]
    bits = np.concatenate(shard_filters)
    stored, absent = np.split(
        CountFilter(bits, np.array([0, len(shard_filters[0]), len(bits)])).counts(
            keys, shards
        ),
        [40_000],
    )
    theoretical_rate = (
        1 - math.exp(-BITS_SET * len(stored) / (8 * len(bits)))
    ) ** BITS_SET
    assert (stored >= 1).all() and (absent > 0).mean() < 1.2 * theoretical_rate
