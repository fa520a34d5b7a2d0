import random
import re
import unicodedata

import pytest

from millrace.llm import jobs
from millrace.llm.repeats import LINE, PARAGRAPH, remove_repeats
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text, table_rows
from tests.support import assert_rows_equal


def run_remove_repeats(spark, rows, **options):
    return remove_repeats(documents(spark, rows), **options).select("doc_id", "text")


def test_reported_spans_match_removed_text(spark, sample_dir):
    originals = {
        row["doc_id"]: row["text"] for row in table_rows(sample_dir, "documents")
    }
    rows = jobs.texts_without_repeats(spark, sample_dir).collect()
    for row in rows:
        offsets = [
            0,
            *(offset for span in row.removed for offset in span),
            len(originals[row.doc_id]),
        ]
        assert row.text == "".join(
            originals[row.doc_id][start:end]
            for start, end in zip(offsets[::2], offsets[1::2])
        )
        assert offsets == sorted(offsets) and row.removed_chars == offsets[-1] - len(
            row.text
        )
    non_empty_texts = [row.text for row in rows if row.text]
    assert (
        len(rows) == len(originals) > len(non_empty_texts) == len(set(non_empty_texts))
    )


@pytest.mark.parametrize("unit, separator", [(LINE, "\n"), (PARAGRAPH, "\n\n")])
def test_keeps_first_occurrence_of_duplicate_lines_and_paragraphs(
    spark, spread_out, unit, separator
):
    rng = random.Random(0)
    pool = [generate_text(seed, 1 + seed % 5, "abé😀") for seed in range(150)] + [
        "ﬁne  Day",
        "fine\tDAY",
    ] * 30
    texts = [
        "".join(line + separator for line in rng.choices(pool, k=5)) for _ in range(60)
    ]
    seen, expected = set(), []
    for text in texts:
        expected.append("")
        for line in re.findall(f".+?{separator}", text):
            normalized = tuple(unicodedata.normalize("NFKC", line).lower().split())
            expected[-1] += "" if normalized in seen else line
            seen.add(normalized)
    assert_rows_equal(
        run_remove_repeats(
            spark, reversed(list(enumerate(texts))), unit=unit, min_words=1
        ),
        enumerate(expected),
    )


@pytest.mark.parametrize("stops", [".", ""])
def test_removes_inline_duplicate_passage_and_preserves_surrounding_text(spark, stops):
    passage = (
        generate_text(0, 120)
        if stops
        else generate_text(0, 120).lower().replace(".", "")
    )
    contexts = {
        seed: (generate_text(seed, 40)[:-1], generate_text(-seed - 100, 40).lower())
        for seed in range(1, 30)
    }
    rows = [
        (seed, f"A short motto.\n{prefix} {passage} {suffix}")
        for seed, (prefix, suffix) in contexts.items()
    ]
    actual = dict(run_remove_repeats(spark, rows).collect())
    assert actual.pop(1) == rows[0][1]
    for seed, text in actual.items():
        assert text.startswith(
            f"A short motto.\n{contexts[seed][0]}"
        ) and text.endswith(contexts[seed][1])
        assert len(set(text.split()) & set(passage.split())) < 50


@pytest.mark.parametrize("stops", [".", ""])
def test_fully_removes_mid_sentence_duplicates_of_50_to_60_words(spark, stops):
    def generate_words(seed, num_words):
        return (
            generate_text(seed, num_words, "abcdefgé😀")
            .lower()
            .replace(".", "")
            .split()
        )

    rows, expected = [], []
    for seed in range(0, 440, 10):
        passage = generate_words(seed, 50 + seed % 11)
        for index in (19, 37):
            passage[index] += stops
        # The first document contains only a fragment, so the full passage first occurs in the second.
        for doc_id, inserted_words in enumerate(
            [passage[16:38], passage, passage, passage], seed + 1
        ):
            context = generate_words(doc_id, 30)
            rows.append(
                (doc_id, " ".join(context[:15] + inserted_words + context[15:]))
            )
            expected.append(
                (doc_id, " ".join(context)) if doc_id > seed + 2 else rows[-1]
            )
    assert_rows_equal(run_remove_repeats(spark, rows), expected)


def test_keeps_first_occurrence_of_self_overlapping_passage(spark):
    rows = [
        (1, "again " * 200),
        (2, f"own {'again ' * 50}words"),
        (3, f"other {'again ' * 49}text"),
    ]
    expected = [(1, "again " * 50), (2, "own words"), rows[2], (4, "alone " * 50)]
    assert_rows_equal(run_remove_repeats(spark, [*rows, (4, "alone " * 100)]), expected)


def test_shared_words_separated_by_punctuation_are_not_removed(spark):
    words = [f"{word}!!" for word in generate_text(0, 300).upper().split()]
    rows = [
        (seed, " ".join(random.Random(seed).sample(words, 200))) for seed in range(5)
    ]
    assert_rows_equal(run_remove_repeats(spark, rows), rows)


def test_edge_case_rows(spark):
    long_text = generate_text(1, 60_000)
    short_text = generate_text(2, 8)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, long_text),
        (20, long_text),
        (20, short_text),
        (None, generate_text(3, 5)),
    ]
    result_df = remove_repeats(
        documents(
            spark,
            [
                *rows,
                (21, long_text),
                (21, long_text),
                (None, short_text),
                (22, None),
                (23, " "),
            ],
        )
    )
    expected = [*rows, (21, ""), (21, ""), (None, ""), (22, None), (23, " ")]
    assert_rows_equal(
        result_df.select("doc_id", "text", "rank"),
        [(*row, "extra") for row in expected],
    )
    assert run_remove_repeats(spark, []).isEmpty()
