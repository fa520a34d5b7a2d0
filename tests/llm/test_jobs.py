"""Tests for job output schemas on empty or all-null input, and for the CLI."""

from functools import partial

import pytest

from millrace.llm import jobs
from millrace.llm.__main__ import main
from millrace.session import run_concurrently
from tests.llm.support import table_rows
from tests.support import create_df, get_physical_plan

EXPECTED_SCHEMAS = {
    jobs.domain_mix: """doc_id bigint, source string, lang string, n_tokens bigint, posterior map<string,double>,
        rate double, copies int""",
    jobs.url_verdicts: "page_id bigint, host string, path string, rule string, verdict string",
    jobs.toxicity_scores: "doc_id bigint, held_out boolean, score double, predicted int",
    jobs.page_texts: "page_id bigint, url string, text string, n_chars bigint",
    jobs.texts_without_repeats: """doc_id bigint, text string, removed array<struct<start:bigint,end:bigint>>,
        removed_chars bigint""",
    jobs.top_inner_products: "query_id bigint, rank int, vec_id bigint, score bigint",
    jobs.simhash_components: "doc_id bigint, fingerprint string, component_id bigint",
    jobs.packed_pieces: """doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint,
        offset bigint""",
    jobs.nearest_neighbours: "query_id bigint, rank int, vec_id bigint, score double",
    jobs.language_model_scores: """doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint,
        train_tokens bigint, base_score double, score double""",
}


@pytest.mark.parametrize("null_rows", [0, 2])
def test_jobs_preserve_schema_on_empty_or_all_null_input(spark, tmp_path, null_rows):
    for name, schema in jobs.CORPUS_SCHEMAS.items():
        nulls = [None] * len(schema.split(","))
        create_df(spark, schema, [nulls] * null_rows).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )

    def check_job(job):
        result_df = job(spark, str(tmp_path))
        assert result_df.dtypes == create_df(spark, EXPECTED_SCHEMAS[job], []).dtypes
        assert len(result_df.collect()) == (
            0 if "query_id" in result_df.columns else null_rows
        )
        assert "Cartesian" not in get_physical_plan(
            result_df
        ) and "NestedLoop" not in get_physical_plan(result_df)

    run_concurrently(spark, *[partial(check_job, job) for job in jobs.JOBS])


def test_cli_writes_job_output(spark, sample_dir, tmp_path):
    main(["url_verdicts", sample_dir, f"{tmp_path}/verdicts"])
    assert spark.read.parquet(f"{tmp_path}/verdicts").count() == len(
        table_rows(sample_dir, "pages")
    )
