import pytest

import corpus_pipeline
from millrace.llm.jobs import CORPUS_SCHEMAS, read_corpus
from millrace.session import materialized
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.support import create_df


def corpus(spark, data_dir, texts, labels):
    documents = [
        (doc_id, text, "en" if text else None, None, text and len(text) or None)
        for doc_id, text in texts
    ]
    for name, rows in (("documents", documents), ("labels", labels)):
        create_df(spark, CORPUS_SCHEMAS[name], rows).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean = {doc_id: generate_text(doc_id, 120) for doc_id in range(100)} | {
        100: generate_text(100, 20_000)
    }
    # Synthetic toxic examples.
    toxic = {
        doc_id: generate_text(doc_id, 120) + " You stupid idiot."
        for doc_id in range(200, 230)
    }
    duplicates = {300: clean[1], 301: clean[100] + " more"}
    overlapping = {
        400: f"{generate_text(400, 300)} {clean[2]} {generate_text(401, 300)}"
    }
    edge_cases = dict(enumerate(EDGE_CASE_TEXTS, 500))
    texts = [
        *(clean | toxic | duplicates | overlapping | edge_cases).items(),
        (3, clean[3]),
        (None, clean[4]),
    ]
    labels = [
        (doc_id, 1, int(doc_id in toxic)) for doc_id in [*range(80), *range(200, 224)]
    ] + [(None, None, None)]
    data_dir = corpus(spark, tmp_path, texts, labels)

    docs_df = read_corpus(spark, data_dir, "documents")
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialized(
            stage(spark, with_conflicting_columns(docs_df), data_dir)
        )
        assert docs_df.columns == corpus_pipeline.DOCUMENT_COLUMNS
        stage_outputs.append(docs_df.collect())
    non_toxic, deduplicated, trimmed, mixed = (
        {row.doc_id: row for row in rows} for rows in stage_outputs
    )
    assert non_toxic.keys() == dict(texts).keys() - toxic.keys()
    assert deduplicated.keys() == non_toxic.keys() - {300, 301, 501, 502, None} and len(
        stage_outputs[1]
    ) == len(deduplicated)
    assert trimmed[400].text == f"{generate_text(400, 300)} {generate_text(401, 300)}"
    assert trimmed[400].n_chars == len(trimmed[400].text)
    assert trimmed | {400: deduplicated[400]} == deduplicated
    assert mixed == trimmed
    packed_df = corpus_pipeline.pack_sequences(
        spark, with_conflicting_columns(docs_df), data_dir
    )
    assert {row.doc_id for row in packed_df.collect()} == mixed.keys()


@pytest.mark.parametrize(
    "texts, pieces", [([], 0), ([(None, None), (None, None), (1, "")], 1)]
)
def test_pipeline_handles_corpus_without_words_or_labels(
    spark, tmp_path, texts, pieces
):
    assert (
        corpus_pipeline.run(spark, corpus(spark, tmp_path, texts, [])).count() == pieces
    )
