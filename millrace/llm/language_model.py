"""Score texts with an n-gram model whose counts are stored in a log-frequency Bloom filter.

Texts are tokenized into ASCII-lowercased words plus an end token. N-grams are keyed by 64-bit hashes and counted over
all training texts in shards of bounded size. The filter grows with the corpus, so it stays sharded and serves lookup
requests from bundles of texts. Lookups run in sequential waves, each freeing its shuffle files before the next starts.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from millrace.functions.columns import total
from millrace.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_bounds,
    chained,
    flatten_lists,
    run_bounds,
    run_ids,
)
from millrace.llm.count_filter import (
    LEVEL_COUNTS,
    CountFilter,
    build_shard_filter,
    assign_shards,
)
from millrace.llm.shards import (
    Batches,
    Results,
    hash_shard,
    map_batches,
    compute_shard_count,
    join_shards,
)
from millrace.llm.words import (
    Words,
    hash_strings,
    to_utf8_bytes,
    iter_text_slices,
    sanitize_text,
)
from millrace.session import SHUFFLE_CLEANUP_SETTINGS, materialized, overridden, scratch

# End-of-text token, also used as the context of a text's first word.
END = 1
SCORES = (
    "n_tokens long, n_known long, train_tokens long, base_score double, score double"
)
# The interpolation weight of a context seen `c` times is MAX_TRUST * c / (c + HALF_TRUST_COUNT).
MAX_TRUST, HALF_TRUST_COUNT = 0.3, 10.0
# Within a shard, 32-bit phrase hashes collide less often than the filter errs, and they halve the shuffle size.
PHRASE = np.dtype(np.uint32)
# Every wave reshuffles the model, so use few waves, each with requests about as large as the model or larger.
MAX_WAVES, MIN_WAVE_BYTES = 4, 64 << 20
# Target bytes of lookup requests per task. Shards that receive more are replicated.
TASK_BYTES = 16 << 20


@dataclass(frozen=True)
class CorpusStats:
    """Corpus statistics needed for scoring, including the total (`tokens`) and distinct (`vocabulary`) token counts."""

    order: int
    shards: int
    tokens: int
    vocabulary: int

    @property
    def vocabulary_bytes(self) -> int:
        """Size in bytes of the vocabulary's hashes, exact counts and filter levels."""
        return self.vocabulary * (8 + np.min_scalar_type(self.tokens).itemsize + 1)


@dataclass(frozen=True)
class NgramModel:
    """Sharded n-gram model. `table` has one row per `shard` with its filter `bits`, `words` and exact word `counts`."""

    table: DataFrame
    corpus: CorpusStats
    size_bytes: int


def train_model(
    docs: DataFrame, order: int = 3, min_count: int = 1, shard_bytes: int = 8 << 20
) -> NgramModel:
    """Count n-grams up to length `order` in the `text` column, using one shard per `shard_bytes` of text.

    Rows aren't deduplicated and null text counts as empty. The filter omits multi-word n-grams below `min_count`.
    """
    texts = docs.select(sanitize_text("text").alias("text"))
    shards = max(
        1, math.ceil(docs.agg(total(F.octet_length("text"))).first()[0] / shard_bytes)
    )
    schema = "shard int, words binary, word_counts binary, phrases binary, phrase_counts binary"
    slice_counts = map_batches(
        texts, partial(_count_ngrams_per_slice, order, shards), schema
    ).repartitionById(shards, "shard")
    schema = (
        "shard int, bits binary, words array<long>, counts array<long>, tokens long"
    )
    with overridden(docs.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
        table = materialized(
            map_batches(slice_counts, partial(_build_shard, min_count), schema)
        )
    num_tokens, vocab_size, filter_bytes = table.agg(
        total("tokens"), total(F.size("words")), total(F.length("bits"))
    ).first()
    stats = CorpusStats(order, shards, num_tokens, vocab_size)
    return NgramModel(table, stats, filter_bytes + stats.vocabulary_bytes)


def score_texts(
    docs: DataFrame, model: NgramModel, max_broadcast_bytes: int = 192 << 20
) -> DataFrame:
    """Score every row of `docs`, treating null text as empty, and replace `text` with these columns:

    - `n_tokens`, `n_known`, `train_tokens`: the text's total and in-vocabulary token counts, and the training total;
    - `base_score`: the unigram log10 probability from exact word counts with add-one smoothing;
    - `score`: the log10 probability from the filter's counts, interpolated across n-gram orders.

    Both scores are 0 if the model was trained on an empty corpus. A vocabulary of up to `max_broadcast_bytes` is
    broadcast so that only phrase lookups go to the shards; this doesn't affect the scores.
    """
    score_schema = StructType.fromDDL(SCORES)
    passthrough = F.struct("*").withField("text", F.lit(""))
    rows = docs.drop(*score_schema.names).select(
        sanitize_text("text").alias("text"), passthrough.alias("doc")
    )
    schema = StructType([rows.schema["doc"], *score_schema]).toNullable()
    spark, stats = docs.sparkSession, model.corpus
    use_broadcast = stats.vocabulary_bytes <= max_broadcast_bytes
    vocabulary = (
        spark.sparkContext.broadcast(_collect_vocabulary(model))
        if use_broadcast
        else None
    )
    with scratch(spark) as materialize:
        # Materialize the bundles so that task retries can't assign a text to a different bundle.
        bundles = materialize(_bundle_texts(rows))
        request_bytes = (
            bundles.agg(total("tokens")).first()[0]
            * max(1, stats.order - 1)
            * PHRASE.itemsize
        )
        num_waves = min(
            MAX_WAVES, request_bytes // max(model.size_bytes, MIN_WAVE_BYTES) + 1
        )
        num_replicas = math.ceil(
            compute_shard_count(spark, request_bytes // num_waves, TASK_BYTES)
            / stats.shards
        )
        wave_dfs = (
            bundles.filter(hash_shard(num_waves, "bundle", F.lit("wave")) == wave)
            for wave in range(num_waves)
        )
        with overridden(spark, SHUFFLE_CLEANUP_SETTINGS):
            scored_dfs = [
                materialized(
                    _score_bundles(df, model, vocabulary, num_replicas, schema)
                )
                for df in wave_dfs
            ]
    if use_broadcast:
        vocabulary.destroy()
    return (
        reduce(DataFrame.union, scored_dfs)
        .select("doc.*", *score_schema.names)
        .drop("text")
    )


def _collect_vocabulary(model: NgramModel) -> list[np.ndarray]:
    """Collect the sorted word hashes, exact counts and filter levels to the driver, one partition at a time."""
    dtypes = [np.uint64, np.min_scalar_type(model.corpus.tokens), np.uint8]

    def serialize_shards(batches: Batches) -> Results:
        for shard in (
            batch[row : row + 1] for batch in batches for row in range(len(batch))
        ):
            yield shard["shard"], *(
                [array.astype(dtype).tobytes()]
                for array, dtype in zip(_read_shard_vocabulary(shard), dtypes)
            )

    sizes = np.zeros(model.corpus.shards, np.int64)
    for shard, size in model.table.select("shard", F.size("words")).collect():
        sizes[shard] = size
    bounds = lengths_to_bounds(sizes)
    columns = [np.zeros(bounds[-1], dtype) for dtype in dtypes]
    serialized = map_batches(
        model.table,
        serialize_shards,
        "shard int, words binary, counts binary, levels binary",
    )
    for shard, *buffers in serialized.toLocalIterator():
        for column, buffer in zip(columns, buffers):
            column[bounds[shard] : bounds[shard + 1]] = np.frombuffer(
                buffer, column.dtype
            )
    return columns


def _bundle_texts(rows: DataFrame) -> DataFrame:
    """Pack each slice of texts into one row containing its `docs` and the output of `_tokenize`."""

    def build_bundles(batches: Batches) -> Results:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_text_slices(batch["text"])
        ):
            bounds, word_hashes, codes = _tokenize(chunk["text"])
            # Most high bytes are zero, so grouping the codes' bytes by position compresses best.
            compressed_codes = pa.compress(
                codes.view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True
            )
            docs = to_list_array(chunk["doc"], np.array([0, len(chunk)]))
            yield [len(codes)], [bounds], [word_hashes.tobytes()], [
                compressed_codes
            ], docs

    schema = StructType.fromDDL(
        "tokens long, bounds array<long>, spellings binary, codes binary"
    )
    schema = schema.add("docs", ArrayType(rows.schema["doc"].dataType)).toNullable()
    return map_batches(rows, build_bundles, schema).withColumn(
        "bundle", F.monotonically_increasing_id()
    )


def _unpack_bundle(
    bundle: pa.RecordBatch | pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode the `_tokenize` output stored in one row of `_bundle_texts`."""
    byte_planes = pa.decompress(
        bundle["codes"][0].as_buffer(), 4 * bundle["tokens"][0].as_py(), "zstd"
    )
    codes = (
        np.stack(np.frombuffer(byte_planes, np.uint8).reshape(4, -1), axis=1)
        .ravel()
        .view(np.int32)
    )
    return (
        bundle["bounds"][0].values.to_numpy(),
        np.frombuffer(bundle["spellings"][0].as_buffer(), np.uint64),
        codes,
    )


def _score_bundles(
    bundles: DataFrame,
    model: NgramModel,
    vocabulary: Broadcast | None,
    num_replicas: int,
    schema: StructType,
) -> DataFrame:
    """Look up each bundle's n-grams in one replica of each owning shard, then score the bundle from the responses."""
    stats = model.corpus

    def build_requests(batches: Batches) -> Results:
        for bundle in (
            batch[row : row + 1] for batch in batches for row in range(len(batch))
        ):
            bounds, word_hashes, codes = _unpack_bundle(bundle)
            words = _sorted_unique(word_hashes[:0] if vocabulary else word_hashes)
            phrases = _sorted_unique(
                _hash_ngrams(bounds, word_hashes[codes], stats.order)
            )
            shard_ids, word_bounds, phrase_bounds = _split_by_shard(
                stats.shards, words, phrases
            )
            lookup_keys = to_binary_array(words, word_bounds), to_binary_array(
                phrases.astype(PHRASE), phrase_bounds
            )
            yield shard_ids, pa.repeat(
                bundle["bundle"][0], len(shard_ids)
            ), *lookup_keys

    def score_bundle(bundle: pa.Table, responses: pa.Table) -> pa.Table:
        ngrams, responses = _Ngrams(
            *_unpack_bundle(bundle), stats.order
        ), responses.sort_by("home")

        def decode_responses(
            keys: np.ndarray, column_name: str, dtype: type
        ) -> np.ndarray:
            values = np.zeros(len(keys), dtype)
            has_response = np.isin(assign_shards(keys, stats.shards), responses["home"])
            values[has_response] = to_utf8_bytes(
                responses[column_name].combine_chunks()
            )[0].view(dtype)
            return values

        if vocabulary:
            word_stats = _lookup_words(ngrams.words, *vocabulary.value)
        else:
            word_stats = decode_responses(
                ngrams.words, "counts", np.int64
            ), decode_responses(ngrams.words, "word_levels", np.uint8)
        scores = ngrams.scores(
            stats,
            *word_stats,
            decode_responses(ngrams.phrases, "phrase_levels", np.uint8),
        )
        return pa.table([pc.list_flatten(bundle["docs"]), *scores], schema.names)

    requests = map_batches(
        bundles.drop("docs"),
        build_requests,
        "home int, bundle long, words binary, phrases binary",
    )
    requests = requests.withColumn(
        "shard", F.col("home") * num_replicas + hash_shard(num_replicas, "bundle")
    )
    first_replica = F.col("shard") * num_replicas
    shards_df = model.table.select("shard", "bits") if vocabulary else model.table
    shards_df = shards_df.withColumn(
        "shard", F.explode(F.sequence(first_replica, first_replica + num_replicas - 1))
    )
    response_schema = (
        "home int, bundle long, counts binary, word_levels binary, phrase_levels binary"
    )
    responses = join_shards(
        shards_df,
        requests,
        stats.shards * num_replicas,
        _serve_lookups,
        response_schema,
    )
    return (
        bundles.groupBy("bundle")
        .cogroup(responses.groupBy("bundle"))
        .applyInArrow(score_bundle, schema)
    )


def _serve_lookups(shard: pa.RecordBatch, questions: Batches) -> Results:
    """Yield each requested phrase's filter level, plus word counts and levels if `shard` includes its vocabulary."""
    vocabulary = (
        _read_shard_vocabulary(shard) if "words" in shard.column_names else None
    )
    for requests in (
        batch[row_slice]
        for batch in questions
        for row_slice in iter_text_slices(batch["phrases"])
    ):
        word_stats = [pa.nulls(len(requests), pa.binary())] * 2
        if vocabulary:
            words, bounds = to_utf8_bytes(requests["words"])
            word_stats = [
                to_binary_array(values, bounds // 8)
                for values in _lookup_words(words.view(np.uint64), *vocabulary)
            ]
        phrases, bounds = to_utf8_bytes(requests["phrases"])
        levels = _lookup_levels(shard, phrases.view(PHRASE).astype(np.uint64))
        yield requests["home"], requests["bundle"], *word_stats, to_binary_array(
            levels, bounds // PHRASE.itemsize
        )


def _lookup_levels(shard: pa.RecordBatch, keys: np.ndarray) -> np.ndarray:
    bits = np.frombuffer(shard["bits"][0].as_buffer(), np.uint8)
    return CountFilter(bits, np.array([0, len(bits)])).levels(
        keys, np.zeros(len(keys), np.int64)
    )


def _read_shard_vocabulary(shard: pa.RecordBatch) -> list[np.ndarray]:
    """Return one shard's sorted word hashes, exact counts and filter levels."""
    words = flatten_lists(shard["words"])[0].view(np.uint64)
    return [words, flatten_lists(shard["counts"])[0], _lookup_levels(shard, words)]


class _Ngrams:
    """Dictionary-encoded n-grams of a batch of texts. `words` and `phrases` hold the sorted, distinct hashes.

    Token `i` is `words[word_codes[i]]`, and the phrase of length `n + 2` ending at it is `phrases[phrase_codes[n, i]]`.
    """

    def __init__(
        self, bounds: np.ndarray, word_hashes: np.ndarray, codes: np.ndarray, order: int
    ):
        self.words, word_indices = np.unique(word_hashes, return_inverse=True)
        self.phrases, phrase_indices = np.unique(
            _hash_ngrams(bounds, word_hashes[codes], order), return_inverse=True
        )
        self.bounds = bounds
        self.word_codes = word_indices[codes]
        self.phrase_codes = phrase_indices.reshape(order - 1, len(codes))

    def scores(
        self,
        stats: CorpusStats,
        word_counts: np.ndarray,
        word_levels: np.ndarray,
        phrase_levels: np.ndarray,
    ) -> list[np.ndarray]:
        """Compute the `SCORES` columns from each word's exact count and each n-gram's filter level."""
        text_ids = run_ids(self.bounds)
        smoothed_total = stats.tokens + stats.vocabulary + 1
        exact_counts = word_counts[self.word_codes]
        ngram_counts = np.where(
            exact_counts > 0, LEVEL_COUNTS[word_levels[self.word_codes]], 0
        )
        probability = (ngram_counts + 1) / smoothed_total
        for codes in self.phrase_codes:
            context_counts = np.roll(ngram_counts, 1)
            context_counts[self.bounds[:-1]] = exact_counts[self.bounds[1:] - 1]
            # An n-gram can't be more frequent than its prefix or suffix, which rules out most false positives.
            ngram_counts = np.minimum(
                LEVEL_COUNTS[phrase_levels[codes]],
                np.minimum(context_counts, ngram_counts),
            )
            weight = MAX_TRUST * context_counts / (context_counts + HALF_TRUST_COUNT)
            probability = (
                1 - weight
            ) * probability + weight * ngram_counts / np.maximum(context_counts, 1)
        token_log_probs = (
            np.log10((exact_counts + 1.0) / smoothed_total),
            np.log10(np.minimum(probability, 1)),
        )
        num_known = np.add.reduceat(exact_counts > 0, self.bounds[:-1], dtype=np.int64)
        count_columns = [
            np.diff(self.bounds),
            num_known,
            np.full(len(num_known), stats.tokens),
        ]
        return count_columns + [
            np.bincount(text_ids, log_probs) for log_probs in token_log_probs
        ]


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's token bounds, each distinct word's hash after lowercasing, and each token's hash index."""
    words = Words(texts)
    word_hashes = np.insert(hash_strings(pc.ascii_lower(words.distinct)), 0, END)
    return (
        words.bounds + np.arange(len(words.bounds)),
        word_hashes,
        np.insert(words.codes + 1, words.bounds[1:], 0),
    )


def _hash_ngrams(bounds: np.ndarray, words: np.ndarray, order: int) -> np.ndarray:
    """For each length from 2 to `order`, hash the n-gram ending at each token. Texts are left-padded with `END`."""
    hashes = [words]
    padding = np.array([END], np.uint64)
    for _ in range(order - 1):
        contexts = np.roll(hashes[-1], 1)
        contexts[bounds[:-1]] = padding
        hashes.append(chained(contexts, words))
        padding = chained(padding, END)
    return np.concatenate([words[:0], *hashes[1:]])


def _sorted_unique(keys: np.ndarray) -> np.ndarray:
    """Sort and deduplicate `keys`. Much faster than the hash table in `np.unique` when there are few duplicates."""
    keys = np.sort(keys)
    return keys[run_bounds(keys)[:-1]]


def _split_by_shard(shards: int, *sorted_keys: np.ndarray) -> list[np.ndarray]:
    """Return the ids of the shards that own any of the keys, followed by each array's bounds for those shards."""
    assignments = [assign_shards(keys, shards) for keys in sorted_keys]
    shard_ids = _sorted_unique(
        np.concatenate([ids[run_bounds(ids)[:-1]] for ids in assignments])
    )
    return [
        shard_ids,
        *(np.searchsorted(ids, np.append(shard_ids, shards)) for ids in assignments),
    ]


def _lookup_words(
    query_words: np.ndarray, words: np.ndarray, *columns: np.ndarray
) -> list[np.ndarray]:
    """Look up `query_words` in the sorted `words` and return each column's values, with 0 for missing words."""
    if not len(words):
        return [np.zeros(len(query_words), column.dtype) for column in columns]
    indices = np.searchsorted(words, query_words).clip(max=len(words) - 1)
    is_known = words[indices] == query_words
    return [column[indices] * is_known for column in columns]


def _count_ngrams_per_slice(order: int, shards: int, batches: Batches) -> Results:
    """Pre-aggregate n-gram counts within each slice, so a frequent n-gram is shuffled only once per slice."""
    for texts in (
        batch["text"][row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["text"])
    ):
        text_bounds, word_hashes, codes = _tokenize(texts)
        words = word_hashes[codes]
        key_counts = [
            np.unique(keys, return_counts=True)
            for keys in (words, _hash_ngrams(text_bounds, words, order))
        ]
        shard_ids, *shard_bounds = _split_by_shard(
            shards, *(keys for keys, _ in key_counts)
        )
        columns = [shard_ids]
        for (keys, counts), bounds, dtype in zip(
            key_counts, shard_bounds, (np.uint64, PHRASE)
        ):
            columns += [
                to_binary_array(keys.astype(dtype), bounds),
                to_binary_array(counts.astype(np.uint32), bounds),
            ]
        yield columns


def _decode_slice_counts(
    keys: pa.Array, counts: pa.Array, width: np.dtype | type
) -> tuple[np.ndarray, np.ndarray]:
    """Decode (keys, counts) from `_count_ngrams_per_slice`. Counts are widened, as their sums may overflow 32 bits."""
    return to_utf8_bytes(keys)[0].view(width), to_utf8_bytes(counts)[0].view(
        np.uint32
    ).astype(np.int64)


def _merge_counts(
    partials: Iterable[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Merge partial (keys, counts) pairs into sorted, distinct keys and their summed counts."""
    keys, counts = map(np.concatenate, zip(*partials))
    sort_order = np.argsort(keys)
    run_starts = run_bounds(keys[sort_order])[:-1]
    return keys[sort_order[run_starts]], np.add.reduceat(counts[sort_order], run_starts)


def _build_shard(min_count: int, batches: Batches) -> Results:
    words, phrases, shard = [], [], None
    for batch in batches:
        shard = batch["shard"][:1]
        words.append(
            _decode_slice_counts(batch["words"], batch["word_counts"], np.uint64)
        )
        phrases.append(
            _decode_slice_counts(batch["phrases"], batch["phrase_counts"], PHRASE)
        )
        # Merge only when pending keys outnumber merged keys, to bound memory use and amortize the sorting cost.
        for partials in (words, phrases):
            if sum(len(keys) for keys, _ in partials[1:]) > len(partials[0][0]):
                partials[:] = [_merge_counts(partials)]
    if shard is not None:
        (words, counts), (phrases, phrase_counts) = _merge_counts(words), _merge_counts(
            phrases
        )
        is_frequent = phrase_counts >= min_count
        bits = build_shard_filter(
            np.concatenate([words, phrases[is_frequent]]),
            np.concatenate([counts, phrase_counts[is_frequent]]),
        )
        bounds = np.array([0, len(words)])
        yield shard, [bits.tobytes()], to_list_array(
            words.view(np.int64), bounds
        ), to_list_array(counts, bounds), [counts.sum()]
