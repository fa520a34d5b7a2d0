"""Tests that recurring batch pipelines are idempotent and resume after a failure. All test data is synthetic."""

import os
from datetime import date, datetime, timedelta

import pytest

from millrace import MergeSpec, VersionedTable, merge_into
from millrace.domain import retail
from millrace.operators import cdc, file_loads, journal
from millrace.operators.backfill import backfill
from millrace.operators.incremental import Rollup, refresh
from millrace.plans import bronze, bronze_sql, gold, gold_sql, merges, nightly_sql
from millrace.plans.nightly import RiskRun
from millrace.plans.schedule import Load, trade_loads
from millrace.plans.shared_sql import LOAD_NO
from millrace.sources.inputs import read_input
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    with_read_counter,
    get_input_files,
    create_df,
    create_input_df,
    read_input_rows,
    run_sql,
)


def fail(*_, **__):
    raise OSError("failing on purpose")


def test_bronze_preserves_raw_records(spark, odd_dir):
    expected = []
    for record in read_input_rows(odd_dir, "topic_records"):
        load_day = next(
            (day for day in (22, 26) if record["appended_at"] < datetime(2024, 1, day)),
            31,
        )
        expected.append(
            (
                *list(record.values())[:-1],
                datetime(2024, 1, load_day),
                date(2024, 1, load_day),
            )
        )
    bronze_df = bronze.bronze_append(spark, odd_dir)
    assert_rows_equal(bronze_df.drop("_source_file"), expected)
    assert bronze_df.filter(
        "_source_file LIKE '%/topic_records.parquet'"
    ).count() == len(expected)


def test_merge_write_stats_match_key_counts_per_load(spark, odd_dir):
    sql = f"SELECT {LOAD_NO}, trade_id, event_date FROM trade_events WHERE trade_id NOT NULL AND event_date NOT NULL"
    keys = run_sql(odd_dir, sql)[1]
    first, second, third = (
        {key[1:] for key in keys if key[0] == load_no} for load_no in range(3)
    )
    merged_keys = first | second
    commits = merges.merge_write_stats(spark, odd_dir).collect()
    assert all(
        commit.files_written > 0 and commit.write_duration_ms > 0 for commit in commits
    )
    assert_rows_equal(
        [commit[:6] for commit in commits],
        [
            (0, "create", len(first), 0, 0, len(first)),
            (
                1,
                "upsert",
                len(second - first),
                len(second & first),
                0,
                len(merged_keys),
            ),
            (2, "replay", 0, len(second), 0, len(merged_keys)),
            (3, "update_only", 0, len(third & merged_keys), 0, len(merged_keys)),
            (
                4,
                "delete",
                len(third - merged_keys),
                0,
                len(third & merged_keys),
                len(third ^ merged_keys),
            ),
        ],
    )


def test_merge_write_stats_reads_each_load_once(spark, odd_dir, monkeypatch):
    source_loads = trade_loads(spark, odd_dir)
    instrumented = [with_read_counter(load.rows) for load in source_loads]
    loads = [Load(df, load.stamp) for load, (df, _) in zip(source_loads, instrumented)]
    monkeypatch.setattr(merges, "trade_loads", lambda *_: loads)
    assert merges.merge_write_stats(spark, odd_dir).count() == 5
    assert [counter.value for _, counter in instrumented] == [
        load.rows.count() for load in source_loads
    ]


def test_trade_pipeline_handles_out_of_order_and_replayed_loads(
    spark, odd_dir, tmp_path
):
    records_df = read_input(spark, odd_dir, "topic_records")
    instruments_df = read_input(spark, odd_dir, "instruments")
    recent_df = records_df.filter("appended_at >= '2024-01-24'")
    for batch_df in (recent_df, records_df):
        result_df = gold.run_trade_pipeline(str(tmp_path), batch_df, instruments_df)
    assert_matches_sql(result_df, odd_dir, gold_sql.MEDALLION_TRADES)
    quarantined_df = (
        VersionedTable(spark, f"{tmp_path}/quarantine")
        .read()
        .filter("reason IS NOT NULL")
    )
    assert (
        quarantined_df.count()
        == quarantined_df.select("log_offset").distinct().count()
        > 0
    )

    assert_rows_equal(
        gold.run_trade_pipeline(str(tmp_path), records_df, instruments_df),
        result_df.collect(),
    )
    silver = VersionedTable(spark, f"{tmp_path}/silver")
    assert silver.changes(silver.resolve().version).isEmpty()


def test_failed_nightly_run_resumes_and_skips_finished_stages(
    spark, odd_dir, tmp_path, monkeypatch
):
    positions_df = read_input(spark, odd_dir, "risk_positions")
    failing_run = RiskRun(str(tmp_path), "monday", positions_df)
    monkeypatch.setattr(failing_run.gold, "overwrite", fail)
    with pytest.raises(OSError):
        failing_run.run()
    resumed_run = RiskRun(str(tmp_path), "monday", positions_df)
    resumed_run.run()
    finished = [
        (stage, "finished")
        for stage in ("bronze", "silver", "gold", "export", "warehouse", "check")
    ]
    assert_rows_equal(
        resumed_run.stages.attempts().select("stage", "outcome"),
        [*finished, ("gold", "failed")],
    )
    assert resumed_run.bronze.resolve().row_count == positions_df.count()
    assert_matches_sql(
        resumed_run.warehouse.read(), odd_dir, nightly_sql.NIGHTLY_RISK_RUN
    )

    RiskRun(str(tmp_path), "tuesday", positions_df).run()
    assert_matches_sql(
        resumed_run.warehouse.read(), odd_dir, nightly_sql.NIGHTLY_RISK_RUN
    )


def test_failed_backfill_resumes_and_preserves_other_partitions(spark, new_table):
    days = [date(2024, 1, 1) + timedelta(days=offset) for offset in range(6)]
    schema = "day date, note string"
    table, attempted_starts = new_table("day"), []
    table.append(create_df(spark, schema, [(day, "old") for day in days]))

    def compute(start: date, end: date):
        attempted_starts.append(start)
        return (
            fail()
            if len(attempted_starts) == 2
            else create_df(spark, schema, [(end, "new")])
        )

    with pytest.raises(OSError):
        backfill(table, compute, days[1], days[4], run_id="fix", days_per_commit=2)
    for _ in range(2):
        backfill(table, compute, days[1], days[4], run_id="fix", days_per_commit=2)
    assert attempted_starts == [days[1], days[3], days[3]]
    assert_rows_equal(
        table.read(),
        [(days[0], "old"), (days[2], "new"), (days[4], "new"), (days[5], "old")],
    )
    assert len(get_input_files(table.read(0)) & get_input_files(table.read())) == 2


def test_bulk_load_is_idempotent_after_history_write_failure(
    spark, odd_dir, tmp_path, monkeypatch
):
    staged_df = read_input(spark, odd_dir, "staged_files")
    failing_loader, loader = (
        file_loads.BulkLoader(spark, str(tmp_path), retail.EXPORT_CELL_RULES)
        for _ in range(2)
    )
    monkeypatch.setattr(failing_loader.history, "append", fail)
    with pytest.raises(OSError):
        failing_loader.load(staged_df)
    loader.load(staged_df)
    assert loader.load(staged_df).stats.rows_inserted == 0
    assert_matches_sql(loader.rows.read(), odd_dir, bronze_sql.WAREHOUSE_BULK_LOAD)
    counts_df = loader.history.read().selectExpr(
        "sum(rows_loaded)", "sum(rows_rejected)"
    )
    assert_rows_equal(
        counts_df, [(loader.rows.read().count(), loader.rejects.read().count())]
    )


@pytest.mark.parametrize("file_format", ["parquet", "csv", "json"])
def test_copy_into_loads_each_file_once(spark, tmp_path, new_table, file_format):
    table = new_table()
    stage_dir = f"{tmp_path}/stage"
    for _ in range(2):
        spark.range(3, numPartitions=2).write.mode("append").format(file_format).save(
            stage_dir
        )
        file_loads.copy_into(
            table, stage_dir, spark.read.schema("id bigint").format(file_format)
        )
    assert_rows_equal(table.read().select("id"), zip([0, 1, 2] * 2))


def test_copy_into_reloads_only_modified_files(spark, tmp_path, new_table):
    table = new_table()
    stage_dir = tmp_path / "stage"
    reader = spark.read.schema("id int").format("csv")
    stage_dir.mkdir()
    skipped_file = stage_dir / "kept.csv"
    corrected_file = stage_dir / "till [1].csv"
    skipped_file.write_text("1")
    corrected_file.write_text("2")
    file_loads.copy_into(table, str(stage_dir), reader.option("mode", "FAILFAST"))
    # Corrupt the file but preserve its size and mtime, so the load fails if it is read again.
    original_stat = skipped_file.stat()
    skipped_file.write_text("x")
    os.utime(skipped_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    corrected_file.write_text("20")
    file_loads.copy_into(table, str(stage_dir), reader)
    assert_rows_equal(table.read().select("id"), zip([1, 2, 20]))


def test_schema_evolution_loads_all_columns_of_wide_file(spark, new_table):
    columns = [
        "".join("abcdefghij"[int(digit)] for digit in str(i)) for i in range(2001)
    ]
    staged_df = create_input_df(
        spark, "staged_files", [{"file_text": "\n".join([",".join(columns)] * 2)}]
    )
    commit = file_loads.append_with_schema_evolution(
        new_table(optimize_write=False), staged_df
    )
    assert (sorted(commit.schema.names), commit.row_count) == (sorted(columns), 1)


def test_sparse_cdc_updates_are_compacted_without_rewriting_base_files(
    spark, new_table, monkeypatch
):
    def create_changes(change_id, step):
        exprs = (
            f"{change_id} AS change_id",
            "id",
            "now() AS changed_at",
            "struct(md5(string(id)) AS name) AS after_image",
        )
        return spark.range(0, 5000, step).selectExpr(*exprs, "'U' AS op")

    monkeypatch.setattr(journal, "WRITES_PER_FOLD", 3)
    replica = new_table()
    snapshot = cdc.apply_changes(replica, create_changes(0, 1), "id")
    for change_id in range(1, 5):
        commit = cdc.apply_changes(replica, create_changes(change_id, 100), "id")
    assert (commit.version, len(commit.segments), commit.segments[:1]) == (
        4,
        2,
        snapshot.segments,
    )
    assert_rows_equal(
        cdc.read_current_rows(replica).groupBy("change_id").count(),
        [(0, 4950), (4, 50)],
    )


def test_stale_cdc_changes_do_not_override_newer_updates_or_deletes(spark, new_table):
    def create_changes(*rows):
        columns = "change_id", "account_id", "op"
        return create_input_df(
            spark, "account_changes", [dict(zip(columns, row)) for row in rows]
        )

    replica = new_table()
    newer = create_changes((3, 1, "D"), (4, 2, "U"))
    older = create_changes((1, 1, "I"), (2, 2, "D"))
    for batch_df in (newer, older, newer):
        cdc.apply_changes(replica, batch_df, "account_id")
        assert_rows_equal(
            cdc.read_current_rows(replica).select("account_id", "change_id"), [(2, 4)]
        )


@pytest.mark.parametrize("partition_by", [[], ["team"]])
def test_incremental_refresh_applies_group_changes_and_deletes_once(
    spark, new_table, strategy, partition_by
):
    source = new_table(change_feed=True)
    totals = new_table(*partition_by)
    rollup = Rollup(["team"], "members", {"points": "points"})
    spec = MergeSpec(["id"], delete_when="points < 0")
    schema = "id int, team string, points int"
    merge_into(
        source, create_df(spark, schema, [(1, "a", 1), (2, "b", 2), (3, None, 3)]), spec
    )
    refresh(totals, source, rollup)
    merge_into(source, create_df(spark, schema, [(1, None, 10)]), spec)
    merge_into(source, create_df(spark, schema, [(3, None, -1)]), spec)
    assert refresh(totals, source, rollup) == refresh(totals, source, rollup, version=1)
    assert_rows_equal(totals.read(), [(None, 1, 10), ("b", 1, 2)])
    changes = totals.changes(1).select("team", "members", "points", "_change_type")
    assert_rows_equal(
        changes,
        [
            ("a", 1, 1, "delete"),
            (None, 1, 3, "update_preimage"),
            (None, 1, 10, "update_postimage"),
        ],
    )
    stats = totals.resolve().stats
    assert (stats.rows_inserted, stats.rows_updated, stats.rows_deleted) == (0, 1, 1)


def test_incremental_refresh_catches_up_after_restore(spark, new_table):
    source = new_table()
    totals = new_table()
    rollup = Rollup(["team"], "members", {"points": "points"})
    for points in (10, 100):
        source.append(create_df(spark, "team string, points int", [("a", points)]))
        refresh(totals, source, rollup)
    totals.restore(0)
    refresh(totals, source, rollup)
    assert_rows_equal(totals.read(), [("a", 2, 110)])
