import math
import os
import random
import zlib
from bisect import bisect_left, insort
from collections import Counter
from itertools import accumulate, groupby, pairwise

import numpy as np
import pytest
from tokenizers import Tokenizer

from millrace.llm import jobs
from millrace.llm.packing import assemble_sequences, pack_sequences, plan_sequences
from millrace.llm.tokens import tokenize_and_split
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df


def expected_pieces(rows, capacity):
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    for doc_id, text in rows:
        token_ids = np.array(
            tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4"
        )
        boundaries = sorted({0, *range(len(token_ids), 0, -capacity)})
        for piece, (start, end) in enumerate(pairwise(boundaries)):
            yield doc_id, piece, start, end - start, token_ids[start:end].tobytes()


def get_validated_sequence_lengths(packed_rows):
    """Yield the length of each sequence, asserting that its pieces are contiguous."""
    for _, pieces in groupby(
        sorted((row.sequence_id, row.offset, row.length) for row in packed_rows),
        lambda row: row[0],
    ):
        _, offsets, lengths = zip(*pieces)
        assert offsets == (0, *accumulate(lengths[:-1]))
        yield sum(lengths)


def count_best_fit_decreasing_bins(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def test_job_packs_all_tokens_with_minimal_waste(spark, sample_dir):
    packed_rows = jobs.packed_pieces(spark, sample_dir).collect()
    pieces = expected_pieces(
        [(row["doc_id"], row["text"]) for row in table_rows(sample_dir, "documents")],
        2048,
    )
    assert_rows_equal(
        [row[:5] for row in packed_rows],
        [(*piece[:4], zlib.crc32(piece[4])) for piece in pieces],
    )
    lengths = list(get_validated_sequence_lengths(packed_rows))
    assert max(lengths) <= 2048 and len(lengths) <= math.ceil(sum(lengths) / 2048) + 1


def test_edge_case_texts_match_reference_tokenizer_and_round_trip(spark, spread_out):
    rng = random.Random(0)
    fragments = [
        " ",
        " ",
        "\n",
        "\t",
        "\u00a0",
        "\u3000",
        "\x85",
        "a",
        "é",
        "я",
        "'s",
        "'",
        "1",
        "!",
        "😀",
        "<|endoftext|>",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 3000),
        "a" + " a" * 30,
        *("".join(rng.choices(fragments, k=30)) for _ in range(400)),
    ]
    rows = [*enumerate(texts), (None, "no id"), (4, texts[4])]
    pieces = list(expected_pieces(rows, 32))
    packed_df = pack_sequences(
        with_conflicting_columns(
            tokenize_and_split(documents(spark, rows).repartition(3), 32)
        ),
        32,
    )
    assert_rows_equal(
        packed_df.select("doc_id", "piece", "start", "length", "ids"), pieces
    )
    assert max(get_validated_sequence_lengths(packed_df.collect())) == 32
    unpacked_rows = [
        (
            piece.doc_id,
            piece.piece,
            sequence.ids[4 * piece.offset : 4 * (piece.offset + piece.length)],
        )
        for sequence in assemble_sequences(packed_df).collect()
        for piece in sequence.pieces
    ]
    assert_rows_equal(
        unpacked_rows,
        [(doc_id, piece, token_ids) for doc_id, piece, _, _, token_ids in pieces],
    )


def test_exact_fit_packing_beats_best_fit_decreasing():
    lengths = [50, 40, 30, 20, 35, 25] * 1000
    plan = plan_sequences(np.bincount(lengths, minlength=101))
    assert (
        sum(count for _, count in plan)
        == 2000
        < count_best_fit_decreasing_bins(lengths, 100)
    )
    assert plan_sequences(np.bincount([61, 13, 13, 13, 38], minlength=101))[0] == (
        {61: 1, 13: 3},
        1,
    )


@pytest.mark.parametrize(
    "low, high", [(1, 256), (1, 9), (60, 130), (100, 200), (20, 70)]
)
def test_plan_uses_each_piece_once_and_is_within_one_bin_of_best_fit(low, high):
    lengths = np.random.default_rng(low).integers(low, high + 1, 700).tolist()
    plan = plan_sequences(np.bincount(lengths, minlength=257))
    assert Counter(
        length for pattern, count in plan for length in list(pattern.elements()) * count
    ) == Counter(lengths)
    assert all(sum(pattern.elements()) <= 256 for pattern, _ in plan)
    assert (
        sum(count for _, count in plan)
        <= count_best_fit_decreasing_bins(lengths, 256) + 1
    )


def test_packing_handles_empty_input_and_rejects_oversized_pieces(spark):
    assert pack_sequences(tokenize_and_split(documents(spark, []), 8), 8).isEmpty()
    with pytest.raises(ValueError):
        pack_sequences(create_df(spark, "length long", [(9,)]), 8)
