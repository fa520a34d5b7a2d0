"""Deduplicate text across a corpus by hashing its units: paragraphs, lines or sentences.

Passages not aligned to units are matched with sliding windows of `PASSAGE_WORDS` words. A window's seed is its
minimizer (smallest n-gram hash), so equal windows have equal seeds. Consecutive windows with one seed form a segment.
Segments are compared whole; windows are compared only where different segments share a seed, as at a passage's ends.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.arrays import (
    chained,
    flatten_lists,
    positions_in_runs,
    run_bounds,
    run_ids,
)
from millrace.llm.shards import Batches, Results, map_batches
from millrace.llm.words import Words, hash_strings, iter_text_slices, sanitize_text
from millrace.session import broadcast_if_small, materialized, scratch

PARAGRAPH = "paragraph"
LINE = "line"
SENTENCE = "sentence"
SPANS_TYPE = "array<struct<start long, end long>>"
SPANS_ARROW_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
# Content-defined chunking: about one in this many bigrams also ends a sentence, so unpunctuated text is split too.
ANCHOR_SPACING = 16
# Duplicates of at least `PASSAGE_WORDS` words are always removed in full. The seed n-gram length only affects speed.
PASSAGE_WORDS, SEED_WORDS = 50, 20
# A piece is a unit or, if `passage` is true, a segment or window. Equal pieces have the same `seed` and `digest`.
PIECE_SCHEMA = "rank long, version long, start int, end int, words int, last boolean, passage boolean, seed long, digest long"


def remove_repeats(
    docs: DataFrame, unit: str = SENTENCE, min_words: int = 25
) -> DataFrame:
    """Remove duplicate units from `text` and add `removed`, their spans as code point offsets into the original text.

    Units are compared after NFKC normalization and lowercasing, ignoring whitespace. The first occurrence is kept,
    ordered by `doc_id` (nulls last), then position. Later ones are removed when consecutive duplicates total at least
    `min_words` words or cover the whole text; 1 removes them all. Sentences are the default because a passage pasted
    mid-line changes the line's hash. Sentence mode also removes every run of `PASSAGE_WORDS` words (or `min_words`,
    if greater) that has occurred in full before, regardless of unit boundaries.

    Every row is returned. Null and empty texts are unchanged. Rows with the same `doc_id` and `text` count as one
    document and get the same result; different texts with the same id are ordered by their hash.
    """
    if unit not in (PARAGRAPH, LINE, SENTENCE):
        raise ValueError(f"unknown unit: {unit}")
    keyed_docs = docs.drop("removed").select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("rank"),
        F.xxhash64("text").alias("version"),
        F.struct("*").alias("doc"),
    )
    texts = keyed_docs.select(
        "rank", "version", sanitize_text("doc.text").alias("text")
    )
    window = max(PASSAGE_WORDS, min_words)
    with scratch(docs.sparkSession) as stored:
        pieces = _flag_duplicate_pieces(
            map_batches(texts, partial(_hash_pieces, unit, window), PIECE_SCHEMA),
            stored,
        )
        if unit == SENTENCE:
            pieces = stored(pieces)
            candidate_texts = texts.join(
                broadcast_if_small(_find_overlap_candidates(pieces, stored)),
                ["rank", "version"],
            )
            pieces = pieces.union(
                _flag_duplicate_pieces(
                    map_batches(
                        candidate_texts, partial(_hash_windows, window), PIECE_SCHEMA
                    ),
                    stored,
                )
            )
        spans = materialized(_build_removal_spans(pieces.filter("later"), min_words))

    has_spans = F.isnotnull("spans")
    remove_spans_udf = F.arrow_udf(
        _remove_spans_batch, f"struct<text string, removed {SPANS_TYPE}>"
    )
    return (
        keyed_docs.join(broadcast_if_small(spans), ["rank", "version"], "left")
        .select(
            "doc",
            remove_spans_udf(
                F.when(has_spans, sanitize_text("doc.text")), "spans"
            ).alias("cut"),
        )
        .select(
            F.col("doc")
            .withField("text", F.coalesce("cut.text", "doc.text"))
            .alias("doc"),
            "cut.removed",
        )
        .select("doc.*", "removed")
    )


def _flag_duplicate_pieces(
    pieces: DataFrame, stored: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the pieces that share a seed, flagged as `later` if an equal piece ends before they start."""
    pieces = stored(pieces)
    # Materialize both aggregates: Spark only splits a skewed join on a hot seed if its stage has no aggregation.
    candidates = stored(pieces.join(stored(_find_shared_seeds(pieces)), "seed"))
    first_occurrences = stored(
        candidates.groupBy("seed", "digest").agg(
            F.min(F.struct("rank", "version", "end")).alias("first")
        )
    )
    is_duplicate = F.struct("rank", "version", F.col("start").alias("end")) >= F.col(
        "first"
    )
    return (
        candidates.join(first_occurrences, ["seed", "digest"])
        .withColumn("later", is_duplicate)
        .drop("first", "digest")
    )


def _find_shared_seeds(pieces: DataFrame) -> DataFrame:
    return pieces.groupBy("seed").count().filter(F.col("count") > 1).select("seed")


def _find_overlap_candidates(
    pieces: DataFrame, stored: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return, per document, the `starts` of segments that are not duplicates but may share windows with others."""
    originals = pieces.filter(F.col("passage") & ~F.col("later"))
    candidates = originals.join(stored(_find_shared_seeds(originals)), "seed")
    return stored(
        candidates.groupBy("rank", "version").agg(
            F.collect_set("start").alias("starts")
        )
    )


def _build_removal_spans(pieces: DataFrame, min_words: int) -> DataFrame:
    """Return the `spans` to remove from each affected document. Each collected list is bounded by the text length."""

    def merge_spans_batch(documents: pa.Array) -> pa.Array:
        return pa.array(
            [_merge_spans(duplicates.as_py(), min_words) for duplicates in documents],
            SPANS_ARROW_TYPE,
        )

    # Nondeterministic so Spark doesn't copy the UDF into the filter below, adding a second Python worker per task.
    merge_spans_udf = F.arrow_udf(merge_spans_batch, SPANS_TYPE).asNondeterministic()
    return (
        pieces.groupBy("rank", "version")
        .agg(
            F.sort_array(
                F.collect_set(F.struct("start", "end", "words", "last", "passage"))
            ).alias("later"),
            ((F.sum("words") >= min_words) | (F.min("start") == 0)).alias("possible"),
        )
        .filter("possible")
        .select("rank", "version", merge_spans_udf("later").alias("spans"))
        .filter(F.size("spans") > 0)
    )


def _merge_spans(pieces: list[dict], min_words: int) -> list[tuple[int, int]]:
    """Merge passages and long runs of units into non-overlapping spans."""
    passages = [(piece["start"], piece["end"]) for piece in pieces if piece["passage"]]
    spans: list[tuple[int, int]] = []
    for start, end in sorted(
        passages
        + _find_long_runs(
            [piece for piece in pieces if not piece["passage"]], min_words
        )
    ):
        if spans and start <= spans[-1][1]:
            spans[-1] = spans[-1][0], max(end, spans[-1][1])
        else:
            spans.append((start, end))
    return spans


def _find_long_runs(units: list[dict], min_words: int) -> list[tuple[int, int]]:
    runs: list[dict] = []
    for unit in units:
        if runs and runs[-1]["end"] == unit["start"]:
            runs[-1].update(
                end=unit["end"],
                words=runs[-1]["words"] + unit["words"],
                last=unit["last"],
            )
        else:
            runs.append(unit)
    return [
        (run["start"], run["end"])
        for run in runs
        if run["words"] >= min_words or run["last"] and not run["start"]
    ]


def _hash_pieces(unit: str, window: int, batches: Batches) -> Results:
    """Hash each unit and, in sentence mode, each segment, producing one row per piece."""
    for text_batch in (
        batch[rows] for batch in batches for rows in iter_text_slices(batch["text"])
    ):
        words = Words(text_batch["text"])
        if not len(words.codes):
            continue
        hashes = _hash_normalized_words(words)
        bounds = np.append(
            np.flatnonzero(_is_unit_start(words, hashes, unit)), len(hashes)
        )
        yield _build_piece_columns(
            text_batch,
            words,
            bounds[:-1],
            bounds[1:],
            False,
            _compute_digests(hashes, bounds),
        )
        if unit == SENTENCE:
            window_starts, digests, seeds, bounds = _build_windows(
                words, hashes, window
            )
            first_windows = bounds[:-1]
            ends = window_starts[bounds[1:] - 1] + window
            yield _build_piece_columns(
                text_batch,
                words,
                window_starts[first_windows],
                ends,
                True,
                seeds[first_windows],
                _compute_digests(digests, bounds),
            )


def _hash_windows(window: int, batches: Batches) -> Results:
    """Hash the windows of the segments that begin at a text's `starts`, producing one row per window."""
    for text_batch in (
        batch[rows] for batch in batches for rows in iter_text_slices(batch["text"])
    ):
        words = Words(text_batch["text"])
        window_starts, digests, _, bounds = _build_windows(
            words, _hash_normalized_words(words), window
        )
        segment_starts, (candidate_offsets, text_bounds) = window_starts[
            bounds[:-1]
        ], flatten_lists(text_batch["starts"])
        segment_offsets, _ = _code_point_offsets(
            words, segment_starts, segment_starts + window
        )
        is_candidate = np.isin(
            words.text[segment_starts] << 32 | segment_offsets,
            run_ids(text_bounds) << 32 | candidate_offsets,
        )[run_ids(bounds)]
        yield _build_piece_columns(
            text_batch,
            words,
            window_starts[is_candidate],
            window_starts[is_candidate] + window,
            True,
            digests[is_candidate],
        )


def _hash_normalized_words(words: Words) -> np.ndarray:
    return hash_strings(pc.utf8_lower(pc.utf8_normalize(words.distinct, "NFKC")))[
        words.codes
    ]


def _compute_digests(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.add.reduceat(
        chained(hashes, positions_in_runs(bounds).view(np.uint64)), bounds[:-1]
    )


def _build_windows(
    words: Words, hashes: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Return each window's first word index, hash and seed, followed by the segment bounds as window indices."""
    ngram_hashes = _sliding_reduce(chained, hashes, 1, SEED_WORDS)
    digests = _sliding_reduce(chained, ngram_hashes, SEED_WORDS, window)
    window_starts = np.flatnonzero(
        words.text[: len(digests)] == words.text[window - 1 :]
    )
    seeds = _sliding_reduce(np.minimum, ngram_hashes, 1, window - SEED_WORDS + 1)[
        window_starts
    ]
    positions = positions_in_runs(
        np.union1d(run_bounds(seeds), run_bounds(words.text[window_starts]))
    )
    # Periodic text keeps the same seed. Split it into several segments so none contains a window and its duplicate.
    return (
        window_starts,
        digests[window_starts],
        seeds,
        np.append(np.flatnonzero(positions % window == 0), len(window_starts)),
    )


def _sliding_reduce(
    combine: Callable, values: np.ndarray, width: int, target_width: int
) -> np.ndarray:
    """Combine sliding-window aggregates over `width` positions into aggregates over `target_width` positions."""
    while step := min(width, target_width - width):
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _build_piece_columns(
    text_batch: pa.RecordBatch,
    words: Words,
    first_words: np.ndarray,
    ends: np.ndarray,
    is_passage: bool,
    seeds: np.ndarray,
    digests: np.ndarray | None = None,
) -> tuple:
    """Build `PIECE_SCHEMA` columns for word ranges `[first_words, ends)`. Omit `digests` if seeds hash whole ranges."""
    text_idx = words.text[first_words]
    doc_keys = text_batch.select(["rank", "version"]).take(text_idx).columns
    is_last = ends == words.bounds[text_idx + 1]
    hash_keys = (
        key.view(np.int64)
        for key in (seeds, np.zeros_like(seeds) if digests is None else digests)
    )
    return (
        *doc_keys,
        *_code_point_offsets(words, first_words, ends),
        ends - first_words,
        is_last,
        np.full(len(text_idx), is_passage),
        *hash_keys,
    )


def _code_point_offsets(
    words: Words, first_words: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert word ranges to code point offsets in their texts, including trailing whitespace to leave no gaps."""
    text_idx = words.text[first_words]
    starts = np.where(
        first_words == words.bounds[text_idx],
        words.byte_bounds[text_idx],
        words.starts[first_words],
    )
    ends = np.where(
        ends == words.bounds[text_idx + 1],
        words.byte_bounds[text_idx + 1],
        words.starts.take(ends, mode="clip"),
    )
    byte_offsets = np.stack([words.byte_bounds[text_idx], starts, ends])
    text_starts, starts, ends = byte_offsets - np.searchsorted(
        np.flatnonzero(words.data & 0xC0 == 0x80), byte_offsets
    )
    return starts - text_starts, ends - text_starts


def _is_unit_start(words: Words, hashes: np.ndarray, unit: str) -> np.ndarray:
    """Return a mask of the words that start a unit. Each boundary depends only on the last few words."""
    line_starts = np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n")))
    is_start = np.bincount(line_starts, minlength=len(hashes) + 1)[:-1] >= (
        2 if unit == PARAGRAPH else 1
    )
    if unit == SENTENCE:
        has_terminator = words.matching(r"""[.!?。]["')”»]*$""")
        is_capitalized = words.matching(r"^\p{Lu}")
        is_anchor = chained(hashes[:-1], hashes[1:]) % ANCHOR_SPACING == 0
        # One- and two-word sentences repeat by chance, so merge them into the next sentence.
        is_boundary = np.concatenate(
            [
                [False, False],
                has_terminator[:-1] | (is_capitalized[1:] & ~is_capitalized[:-1]),
            ]
        )
        is_start[1:] |= is_anchor | (
            is_boundary[2:] & ~is_boundary[1:-1] & ~is_boundary[:-2]
        )
    return is_start | (np.diff(words.text, prepend=-1) > 0)


def _remove_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    results = [
        (
            _remove_spans(text.as_py(), text_spans.as_py())
            if text_spans.is_valid
            else (None, [])
        )
        for text, text_spans in zip(texts, spans)
    ]
    return pa.array(
        results, pa.struct({"text": pa.string(), "removed": SPANS_ARROW_TYPE})
    )


def _remove_spans(text: str, spans: list[dict]) -> tuple[str, list[tuple[int, int]]]:
    """Return the remaining text and the removed spans. Trailing line breaks are kept if a span starts mid-line."""
    fragments, removed, cursor = [], [], 0
    for span in spans:
        start, end = span["start"], span["end"]
        if start and text[start - 1] != "\n":
            end = start + len(text[start:end].rstrip("\r\n"))
        fragments.append(text[cursor:start])
        removed.append((start, end))
        cursor = end
    return "".join(fragments) + text[cursor:], removed
