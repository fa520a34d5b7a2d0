"""Tokenize documents with a byte-level BPE vocabulary and split the token ids into pieces."""

import json
import os
from collections.abc import Callable
from functools import cache, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from millrace.llm.arrays import lengths_to_bounds, positions_in_runs, run_ids
from millrace.llm.shards import Batches, Results, map_batches
from millrace.llm.words import to_utf8_bytes, iter_text_slices, sanitize_text

# The byte-level BPE pre-tokenization pattern, and the bytes that map to themselves in its vocabulary.
SPLIT_PATTERN = r"""(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"""
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
TOKEN_ID_DTYPE = np.dtype("<u4")
CACHED_WORDS, LONGEST_CACHED_WORD = 1 << 18, 64
# `tiktoken` may take quadratic time in the length of a word.
MAX_BPE_WORD_LENGTH = 4096


def tokenize_and_split(
    docs: DataFrame,
    capacity: int,
    tokenizer_file: str | None = None,
    end_id: int = 0,
    cached_words: int = CACHED_WORDS,
) -> DataFrame:
    """Tokenize each document into rows of `doc_id`, `piece`, `start`, `length` and `ids` (little-endian uint32).

    `end_id` is appended to every document, so a null or empty text is one token long. Only documents longer than
    `capacity` are split; the first piece holds the remainder and all others are full. Duplicate rows yield duplicate
    pieces. `tokenizer_file` uses the `tokenizers` format, defaults to `$TOKENIZER_DIR/byte_bpe_50k.json` and is only
    needed on the driver. Each task caches the ids of up to `cached_words` words, trading memory for speed.
    """
    config_json = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    ).read_text("utf-8")
    _require_byte_level(json.loads(config_json))
    broadcast_config = docs.sparkSession.sparkContext.broadcast(config_json)

    def tokenize_batches(batches: Batches) -> Results:
        encode_word = None
        for chunk in (
            batch[rows] for batch in batches for rows in iter_text_slices(batch["text"])
        ):
            encode_word = encode_word or _build_word_encoder(
                broadcast_config.value, cached_words
            )
            ids, bounds = _encode_texts(chunk["text"], encode_word)
            ids = np.insert(ids, bounds[1:], end_id)
            token_counts = np.diff(bounds) + 1
            doc_bounds = lengths_to_bounds(-(-token_counts // capacity))
            doc_idx = run_ids(doc_bounds)
            piece_idx = positions_in_runs(doc_bounds)
            remainders = ((token_counts - 1) % capacity + 1)[doc_idx]
            lengths = np.where(piece_idx == 0, remainders, capacity)
            starts = remainders + piece_idx * capacity - lengths
            yield chunk["doc_id"].take(
                doc_idx
            ), piece_idx, starts, lengths, _split_bytes(
                ids, lengths_to_bounds(lengths) * TOKEN_ID_DTYPE.itemsize
            )

    texts = docs.select(
        docs["doc_id"].cast("long"), sanitize_text("text").alias("text")
    )
    return map_batches(
        texts,
        tokenize_batches,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def _require_byte_level(config: dict) -> None:
    splitter = config["pre_tokenizer"] or {}
    is_supported = (
        splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter["add_prefix_space"]
    )
    if config["normalizer"] or "merges" not in config["model"] or not is_supported:
        raise ValueError(
            "the tokenizer must be a byte-level BPE without a normalizer or a prefix space"
        )


def _build_word_encoder(
    config_json: str, cached_words: int
) -> Callable[[bytes], bytes]:
    """Build a function that encodes one word as token ids.

    `tiktoken` produces the same ids as `tokenizers`, five times as fast and with less memory. A task loads the
    `tokenizers` fallback only when it encounters a special token or a very long word.
    """
    encoding, special_tokens = _build_tiktoken_encoding(json.loads(config_json))
    get_tokenizer = cache(lambda: Tokenizer.from_str(config_json))

    def encode_word(word: bytes) -> bytes:
        text = word.decode()
        if len(word) > MAX_BPE_WORD_LENGTH or any(
            map(text.__contains__, special_tokens)
        ):
            return np.array(
                get_tokenizer().encode(text, add_special_tokens=False).ids,
                TOKEN_ID_DTYPE,
            ).tobytes()
        return np.array(encoding.encode_ordinary(text), TOKEN_ID_DTYPE).tobytes()

    encode_word_cached = lru_cache(cached_words)(encode_word)
    return lambda word: (
        encode_word_cached(word)
        if len(word) <= LONGEST_CACHED_WORD
        else encode_word(word)
    )


def _build_tiktoken_encoding(config: dict) -> tuple[tiktoken.Encoding, list[str]]:
    """Return an encoding of the vocabulary's ordinary tokens, and the list of special token strings."""
    special_tokens = [token["content"] for token in config["added_tokens"]]
    unprintable = sorted(set(range(256)) - set(PRINTABLE_BYTES))
    byte_map = {0x100 + index: byte for index, byte in enumerate(unprintable)}
    vocab = config["model"]["vocab"].items()
    ranks = {
        token.translate(byte_map).encode("latin-1"): rank
        for token, rank in vocab
        if token not in special_tokens
    }
    return (
        tiktoken.Encoding(
            "byte-level",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        ),
        special_tokens,
    )


def _encode_texts(
    texts: pa.Array, encode_word: Callable[[bytes], bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids and each text's offsets into them. Each distinct word is encoded once."""
    data, bounds = to_utf8_bytes(texts)
    # No token spans a non-whitespace character and a following space, so it is safe to split there.
    # Two-byte characters with a lead byte of 0xC3 or above are never whitespace.
    prev_byte, lead_byte = data[1:-1], data[:-2]
    follows_non_space = ((prev_byte > 0x20) & (prev_byte < 0x7F)) | (
        (lead_byte >= 0xC3) & (lead_byte < 0xE0)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[2:-1] = (data[2:] == 0x20) & follows_non_space
    is_boundary[bounds] = True
    word_bounds = np.flatnonzero(is_boundary)
    words = _split_bytes(data, word_bounds).dictionary_encode()
    encoded = pa.array(
        list(map(encode_word, words.dictionary.to_numpy(zero_copy_only=False))),
        pa.large_binary(),
    )
    ids, encoded_bounds = to_utf8_bytes(encoded.take(words.indices))
    return (
        ids.view(TOKEN_ID_DTYPE),
        encoded_bounds[np.searchsorted(word_bounds, bounds)] // TOKEN_ID_DTYPE.itemsize,
    )


def _split_bytes(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(bounds) - 1,
        [None, pa.py_buffer(bounds), pa.py_buffer(data)],
    )
