"""Tests for the physical plan properties that performance at scale depends on."""

import re

import pytest

from millrace.domain import trades
from millrace.operators import producer
from millrace.operators.medallion import bronze_table
from millrace.plans import bronze, publishing, quality, silver, topic_health
from millrace.session import broadcast_if_small
from millrace.sources.inputs import read_input
from tests.support import get_physical_plan

REPORT_JOBS = [
    publishing.topic_avro_encode,
    quality.data_profile,
    quality.dq_pass_rate,
    quality.dq_referential,
    quality.sla_completeness,
    quality.sla_freshness,
    silver.silver_dedup_latest,
    silver.silver_enrich,
    topic_health.consumer_lag,
    topic_health.consumer_lag_history,
    topic_health.throughput_slo,
    topic_health.topic_delivery_audit,
]


@pytest.mark.parametrize("report", REPORT_JOBS)
def test_reports_use_only_equi_joins_and_no_python_udfs(spark, sample_dir, report):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython",
        get_physical_plan(report(spark, sample_dir)),
    )


def test_current_trades_applies_group_limit_before_shuffle_and_prunes_columns(
    spark, sample_dir
):
    plan = get_physical_plan(
        trades.current(read_input(spark, sample_dir, "trade_events")).select("status")
    )
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)
    assert plan.count("Exchange") == 1 and "note" not in plan


def test_expectation_suite_scans_once_and_prunes_columns(spark, sample_dir):
    plan = get_physical_plan(quality.dq_position_suite(spark, sample_dir))
    assert plan.count("FileScan") == 1 and "instrument" not in plan


def test_validity_filter_does_not_reparse_payloads(spark, sample_dir):
    records_df = read_input(spark, sample_dir, "topic_records").filter(
        f"topic = '{trades.TOPIC}'"
    )
    plan = get_physical_plan(
        trades.select_valid_messages(trades.parse_messages(records_df))
    )
    assert plan.count("parseJson") == 1
    assert f"EqualTo(topic,{trades.TOPIC})" in plan and "headers" not in plan


def test_request_validation_uses_broadcast_join_for_schemas(
    spark, sample_dir, spread_out
):
    requests_df = read_input(spark, sample_dir, "send_requests")
    schemas_df = read_input(spark, sample_dir, "schema_versions")
    assert "BroadcastHashJoin" in get_physical_plan(
        producer.validate(requests_df, schemas_df)
    )


def test_large_dataframe_is_not_broadcast(spark, spread_out):
    assert "Broadcast" not in get_physical_plan(
        spark.range(10**10).join(broadcast_if_small(spark.range(10**9)), "id")
    )


def test_bronze_is_written_without_a_shuffle(spark, tmp_path):
    source_df = spark.range(10).selectExpr("id", "current_date() AS _ingest_date")
    assert "Exchange" not in get_physical_plan(
        bronze_table(spark, str(tmp_path)).arranged(source_df)
    )


def test_date_filter_prunes_partitions(spark, sample_dir):
    plan = get_physical_plan(bronze.partition_pruned_read(spark, sample_dir))
    assert re.search(r"PartitionFilters: \[[^]]*ingest_date", plan)


def test_string_partition_filter_scans_only_matching_files(spark, new_table):
    table = new_table("part")
    table.append(spark.range(40).selectExpr("id", "repeat('a', int(id % 4)) AS part"))
    filtered_df = table.read().filter("part = ''")
    assert len(filtered_df.collect()) == 10
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numFiles").value() == 1


def test_change_feed_reads_multiple_commits_in_one_scan(spark, new_table):
    table = new_table()
    for _ in range(4):
        table.append(spark.range(3))
    assert get_physical_plan(table.changes()).count("FileScan") == 1
    assert dict(
        table.changes().groupBy("_commit_version").count().collect()
    ) == dict.fromkeys(range(4), 3)
