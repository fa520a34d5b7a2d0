"""Score toxicity with gradient-boosted trees over dense document-level features.

In addition to a list of common insults, two lexicons are learned from the labels, one of words and one of prefixes,
so that the model works in any language. Training features use out-of-fold lexicon weights; otherwise target leakage
would make the trees overfit to rare words.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.arrays import to_matrix, chained, matrix_to_list_array, run_bounds
from millrace.llm.boosting import CalibratedTrees, fit_calibrated
from millrace.llm.samples import sample_labelled_docs
from millrace.llm.shards import Batches, Results, map_batches
from millrace.llm.words import Words, hash_strings, apply_text_udf, iter_text_slices
from millrace.session import scratch

# Common English insults and profanity.
INSULTS = """asshole bastard bitch clown creep cretin disgusting dumb fool freak fuck fucking garbage idiot idiots
    imbecile jerk loser losers moron morons pathetic scum scumbag shit stupid trash ugly vermin worthless""".split()
# Second-person pronouns in English, French, German and Spanish.
SECOND_PERSON = "you your yours yourself you're u ur tu toi vous votre du dich dir dein euch tú usted ustedes".split()
# Characters substituted for letters in obfuscated words.
LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
    "!": "i",
}
OBFUSCATION_PATTERN = r"\pL[013457@$!*._]+\pL|^[013457@$]\pL{3}"
STEM_LENGTHS = (3, 4, 5, 6, 7)
NUM_FOLDS = 5
# A term's weight measures how far the Wilson lower bound of its toxicity rate exceeds the base rate.
STANDARD_ERRORS, MIN_WEIGHT = 2.0, 0.1


@dataclass(frozen=True)
class Lexicon:
    """Learned term weights. Column `f` of `weights` excludes fold `f`; the last column uses all folds."""

    terms: pa.Array
    weights: np.ndarray

    def lookup(self, terms: pa.Array, fold: int) -> np.ndarray:
        """Return each term's weight, or 0 for unknown terms."""
        indices = pc.index_in(terms, self.terms).fill_null(len(self.terms)).to_numpy()
        return np.append(self.weights[:, fold], 0.0)[indices]


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon | None = None
    trees: CalibratedTrees | None = None

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic. Null is scored as empty; a model fit on no labels returns 0."""
        if self.trees is None:
            return F.lit(0.0)
        return apply_text_udf(
            lambda texts: self.trees.predict(features(texts, self.lexicon)),
            "double",
            text,
        )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, max_terms: int = 50_000
) -> ToxicityModel:
    """Fit a model on a sample of at most `max_rows` documents that appear in `labels` (`doc_id`, `toxic` 0 or 1).

    Exact and near-duplicate texts count once. The lexicons keep the `max_terms` highest-weighted terms.
    """
    with scratch(docs.sparkSession) as materialize:
        sample = materialize(
            sample_labelled_docs(docs, labels, "toxic", max_rows)
            .groupBy(apply_text_udf(_min_shingle_hash, "long", "text").alias("family"))
            .agg(
                F.min(
                    F.struct(
                        F.xxhash64("text"), "text", (F.col("label") != 0).alias("toxic")
                    )
                ).alias("one")
            )
            .select(
                "one.text",
                "one.toxic",
                F.pmod(F.xxhash64("family"), F.lit(NUM_FOLDS)).alias("fold"),
            )
        )
        base_rate = sample.agg(F.avg(F.col("toxic").cast("double"))).first()[0]
        if base_rate is None:
            return ToxicityModel()
        lexicon = _learn_lexicon(sample, base_rate, max_terms)
        train_df = map_batches(
            sample,
            partial(_extract_fold_features, lexicon),
            "features array<double>, toxic boolean, fold long",
        )
        feature_rows, is_toxic, folds = (
            column.combine_chunks() for column in train_df.toArrow().columns
        )
    train_data = np.column_stack(
        [to_matrix(feature_rows), is_toxic.to_numpy(zero_copy_only=False), folds]
    )
    # Sort the rows so that the trees don't depend on how the sample was partitioned.
    train_data = train_data[np.lexsort(train_data.T)]
    return ToxicityModel(
        lexicon,
        fit_calibrated(train_data[:, :-2], train_data[:, -2], train_data[:, -1]),
    )


def features(texts: pa.Array, lexicon: Lexicon, fold: int = NUM_FOLDS) -> np.ndarray:
    """Build a feature matrix with one row per text.

    Features cover length, lexicon densities, second-person proximity, and the rates of all-caps, punctuated and
    obfuscated words.
    """
    words = Words(texts)
    length = np.maximum(np.diff(words.bounds), 1)
    normalized, *stems = _terms(words.distinct)
    insult_weights = _is_in(normalized, INSULTS).astype(float)
    word_weights = lexicon.lookup(normalized, fold)
    stem_weights = np.max([lexicon.lookup(stem, fold) for stem in stems], axis=0)

    columns = [np.log(length)]
    for weights in (insult_weights, word_weights, stem_weights):
        # The fourth power suppresses all but the highest-confidence terms.
        sharpened = (weights**4)[words.codes]
        hits = words.sums(sharpened)
        columns += [
            words.sums(weights[words.codes]) / length,
            hits,
            hits / length,
            hits - words.peaks(sharpened),
        ]
    is_pronoun = _is_in(normalized, SECOND_PERSON)[words.codes]
    toxicity = np.maximum(insult_weights, word_weights)[words.codes]
    columns += [
        words.sums(is_pronoun) / length,
        words.peaks(toxicity * _inverse_distance_to_marked(words, is_pronoun)),
    ]
    style_patterns = (
        r"^\P{Ll}*\p{Lu}{2}\P{Ll}*$",
        r"[[:punct:]]",
        r"[!?]",
        OBFUSCATION_PATTERN,
    )
    return np.column_stack(
        columns
        + [words.sums(words.matching(pattern)) / length for pattern in style_patterns]
    )


def _terms(words: pa.Array) -> list[pa.Array]:
    """Return the lowercased, deobfuscated words, followed by their prefixes for each of `STEM_LENGTHS`."""
    lowercased = pc.utf8_lower(words)
    is_obfuscated = pc.match_substring_regex(lowercased, OBFUSCATION_PATTERN)
    deobfuscated = pc.utf8_rtrim(lowercased.filter(is_obfuscated), string.punctuation)
    for symbol, letter in (LEETSPEAK_MAP | dict.fromkeys("*._", "")).items():
        deobfuscated = pc.replace_substring(deobfuscated, symbol, letter)
    normalized = pc.utf8_trim(
        pc.replace_with_mask(lowercased, is_obfuscated, deobfuscated),
        string.punctuation,
    )
    stems = (pc.utf8_slice_codeunits(normalized, 0, length) for length in STEM_LENGTHS)
    return [normalized, *(pc.binary_join_element_wise(stem, "*", "") for stem in stems)]


def _is_in(terms: pa.Array, values: list[str]) -> np.ndarray:
    return pc.is_in(terms, pa.array(values)).to_numpy(zero_copy_only=False)


def _inverse_distance_to_marked(words: Words, is_marked: np.ndarray) -> np.ndarray:
    """Return each word's inverse distance to the nearest marked word in the same text, or 0 if there is none."""
    positions = np.arange(len(is_marked))
    prev_marked = np.maximum.accumulate(np.where(is_marked, positions, -1))
    next_marked = np.minimum.accumulate(
        np.where(is_marked, positions, len(is_marked))[::-1]
    )[::-1]
    prev_distance = np.where(
        prev_marked >= words.bounds[words.text], positions - prev_marked, np.inf
    )
    next_distance = np.where(
        next_marked < words.bounds[words.text + 1], next_marked - positions, np.inf
    )
    return 1 / np.maximum(np.minimum(prev_distance, next_distance), 1)


def _min_shingle_hash(texts: pa.Array) -> np.ndarray:
    """Return the MinHash of each text's three-word shingles, which most of its near-duplicates share."""
    words = Words(texts)
    hashes = hash_strings(words.distinct)[words.codes]
    is_valid = words.text[:-2] == words.text[2:]
    min_hashes = hash_strings(texts) | (1 << 63)
    np.minimum.at(
        min_hashes,
        words.text[2:][is_valid],
        chained(chained(hashes[:-2], hashes[1:-1]), hashes[2:])[is_valid],
    )
    return min_hashes.view(np.int64)


def _iter_fold_slices(batches: Batches) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield `(fold, slice)` pairs, where each slice contains rows from a single fold."""
    for batch in batches:
        for fold in range(NUM_FOLDS):
            fold_batch = batch.filter(pc.equal(batch["fold"], fold))
            yield from (
                (fold, fold_batch[rows])
                for rows in iter_text_slices(fold_batch["text"])
            )


def _count_terms(batches: Batches) -> Results:
    for fold, chunk in _iter_fold_slices(batches):
        words = Words(chunk["text"])
        is_toxic = chunk["toxic"].to_numpy(zero_copy_only=False)
        for terms in _terms(words.distinct):
            encoded = terms.dictionary_encode()
            term_doc_keys = np.sort(
                encoded.indices.to_numpy().astype(np.int64)[words.codes] * len(chunk)
                + words.text
            )
            term_idx, doc_idx = np.divmod(
                term_doc_keys[run_bounds(term_doc_keys)[:-1]], len(chunk)
            )
            doc_freq = np.bincount(term_idx)
            toxic_doc_freq = np.bincount(
                term_idx[is_toxic[doc_idx]], minlength=len(doc_freq)
            )
            yield encoded.dictionary, np.full(
                len(doc_freq), fold
            ), doc_freq, toxic_doc_freq


def _learn_lexicon(sample: DataFrame, base_rate: float, max_terms: int) -> Lexicon:
    def compute_out_of_fold_weight(fold: int) -> Column:
        doc_count, toxic_count = (
            F.sum(F.when(F.col("fold") != fold, F.col(name)))
            for name in ("seen", "toxic")
        )
        z_squared = STANDARD_ERRORS**2
        margin = STANDARD_ERRORS * F.sqrt(
            toxic_count * (doc_count - toxic_count) / doc_count + z_squared / 4
        )
        wilson_lower_bound = (toxic_count + z_squared / 2 - margin) / (
            doc_count + z_squared
        )
        weight = F.try_divide(wilson_lower_bound - base_rate, F.lit(1 - base_rate))
        return F.when((toxic_count > 1) & (weight >= MIN_WEIGHT), weight).otherwise(0.0)

    top_terms = (
        map_batches(
            sample, _count_terms, "term string, fold long, seen long, toxic long"
        )
        .groupBy("term")
        .agg(
            F.array(*map(compute_out_of_fold_weight, range(NUM_FOLDS + 1))).alias(
                "weights"
            )
        )
        .filter(F.array_max("weights") > 0)
        .orderBy(F.array_max("weights").desc(), "term")
        .limit(max_terms)
    )
    terms, weights = (column.combine_chunks() for column in top_terms.toArrow().columns)
    return Lexicon(terms, to_matrix(weights, NUM_FOLDS + 1))


def _extract_fold_features(lexicon: Lexicon, batches: Batches) -> Results:
    for fold, chunk in _iter_fold_slices(batches):
        yield matrix_to_list_array(features(chunk["text"], lexicon, fold)), chunk[
            "toxic"
        ], chunk["fold"]
