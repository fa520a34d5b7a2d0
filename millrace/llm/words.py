"""Convert texts to byte and word arrays, processing them in slices to limit per-task memory usage."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.llm.arrays import lengths_to_bounds, release_memory, run_bounds, run_ids

SLICE_BYTES = 2 << 20
# Per-row overhead added to each text's size, so that a slice of empty texts is bounded too.
ROW_BYTES = 256


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive row slices of about `SLICE_BYTES` each. Individual texts are never split."""
    offsets = lengths_to_bounds(pc.binary_length(texts).to_numpy() + ROW_BYTES)[:-1]
    return (
        slice(*bounds)
        for bounds in pairwise(run_bounds(offsets // SLICE_BYTES).tolist())
    )


def apply_text_udf(
    func: Callable[[pa.Array], np.ndarray | pa.Array],
    return_type: str,
    text: Column | str,
) -> Column:
    """Apply `func` to the sanitized `text` column as an Arrow UDF, one slice of rows at a time."""

    def process_batch(texts: pa.Array) -> pa.Array:
        values = pa.concat_arrays(
            [pa.array(func(texts[rows])) for rows in iter_text_slices(texts)]
        )
        release_memory()
        return values

    return F.arrow_udf(process_batch, return_type)(sanitize_text(text))


def to_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and each text's offsets into them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def word_count(text: Column | str) -> Column:
    """Count words as defined by `Words`, returning 0 for null."""

    def count_words(texts: pa.Array) -> np.ndarray:
        data, bounds = to_utf8_bytes(texts)
        _, is_word_start = _word_byte_masks(data, bounds)
        return np.diff(np.searchsorted(np.flatnonzero(is_word_start), bounds))

    return apply_text_udf(count_words, "long", text)


def _word_byte_masks(
    data: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return boolean masks for the bytes that belong to a word and the bytes that start one."""
    is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    follows_boundary = np.concatenate([[True], ~is_word_byte])
    follows_boundary[bounds] = True
    return is_word_byte, is_word_byte & follows_boundary[:-1]


class Words:
    """The dictionary-encoded words of a batch of texts, in order. Words are delimited by ASCII whitespace.

    Word `i` is `distinct[codes[i]]`, so string operations run once per distinct word. It belongs to text `text[i]`
    and starts at byte `starts[i]` of `data`. Text `t` spans the words from `bounds[t]` up to `bounds[t + 1]`, and
    the bytes from `byte_bounds[t]` up to `byte_bounds[t + 1]`.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.byte_bounds = to_utf8_bytes(texts)
        is_word_byte, is_word_start = _word_byte_masks(self.data, self.byte_bounds)
        self.starts = np.flatnonzero(is_word_start)
        word_bytes = self.data[is_word_byte]
        offsets = np.append(
            np.flatnonzero(is_word_start[is_word_byte]), len(word_bytes)
        )
        words = pa.LargeStringArray.from_buffers(
            len(self.starts), pa.py_buffer(offsets), pa.py_buffer(word_bytes)
        )
        encoded = words.dictionary_encode()
        self.distinct = encoded.dictionary.cast(pa.string())
        self.codes = encoded.indices.to_numpy()
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)
        self.text = run_ids(self.bounds)

    def matching(self, pattern: str) -> np.ndarray:
        """Return a boolean mask of the words that contain a match for the RE2 `pattern`."""
        return pc.match_substring_regex(self.distinct, pattern).to_numpy(
            zero_copy_only=False
        )[self.codes]

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-word `values` for each text."""
        return np.bincount(self.text, values, len(self.bounds) - 1)

    def peaks(self, values: np.ndarray) -> np.ndarray:
        """Return the maximum of the per-word `values` for each text, with a lower bound of 0."""
        max_values = np.zeros(len(self.bounds) - 1)
        np.maximum.at(max_values, self.text, values)
        return max_values
