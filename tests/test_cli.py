import shutil
from datetime import datetime

import pytest

from millrace import VersionedTable
from millrace.cli import main
from millrace.plans import (
    gold_sql,
    learning_sql,
    nightly_sql,
    quality_sql,
    stream_analytics_sql,
    stream_loads_sql,
)
from millrace.plans.catalog import discover_jobs
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    read_input_rows,
    run_sql,
)


def test_list_describes_every_job(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(discover_jobs())
    assert all(line.endswith(".") for line in lines)


def test_run_rejects_unknown_job():
    with pytest.raises(SystemExit):
        main(["run", "no_such_job", "anywhere"])


def test_run_writes_the_result(spark, odd_dir, tmp_path):
    main(["run", "dq_pass_rate", odd_dir, "--output", f"{tmp_path}/result"])
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/result"), odd_dir, quality_sql.DQ_PASS_RATE
    )


def test_time_range_options_apply_only_to_monitoring_jobs(spark, odd_dir, tmp_path):
    time_range_args = ["--start", "2030-05-01", "--now", "2030-05-01 03:00"]
    main(
        [
            "run",
            "throughput_slo",
            odd_dir,
            *time_range_args,
            "--output",
            f"{tmp_path}/hours",
        ]
    )
    hours_df = spark.read.parquet(f"{tmp_path}/hours").select("hour_start").distinct()
    assert_rows_equal(hours_df, [(datetime(2030, 5, 1, hour),) for hour in range(3)])
    with pytest.raises(SystemExit, match="takes no --now"):
        main(["run", "dq_pass_rate", odd_dir, "--now", "now"])


def test_stream_reads_landing_dir_and_heartbeat_closes_windows(
    spark, odd_dir, tmp_path
):
    (tmp_path / "landing/trade_events").mkdir(parents=True)
    shutil.copy(f"{odd_dir}/trade_events.parquet", tmp_path / "landing/trade_events")
    for name, *options in (
        ["price-bars"],
        ["price-bars", "--complete-until", "now"],
        ["scores"],
    ):
        main(
            [
                "stream",
                name,
                f"{tmp_path}/landing",
                f"{tmp_path}/{name}",
                f"{tmp_path}/{name}-checkpoint",
                *options,
            ]
        )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/price-bars"),
        odd_dir,
        stream_analytics_sql.STREAM_TUMBLING_BARS,
    )
    scores_df = (
        VersionedTable(spark, f"{tmp_path}/scores/scores").read().drop("received_date")
    )
    assert_matches_sql(scores_df, odd_dir, learning_sql.STREAM_ML_SCORE)


def test_pipeline_commands_write_tables_to_given_paths(spark, odd_dir, tmp_path):
    main(["publish", odd_dir, f"{tmp_path}/log", "--avro"])
    main(
        [
            "forward",
            f"{tmp_path}/log",
            f"{tmp_path}/receipts",
            "--folder",
            f"{tmp_path}/sent",
        ]
    )
    main(["copy-into", f"{tmp_path}/sent", f"{tmp_path}/copied", "topic string"])
    main(["trade-layers", odd_dir, f"{tmp_path}/trades"])
    main(["risk-run", odd_dir, f"{tmp_path}/risk", "monday"])
    names = "log", "copied", "trades/gold", "risk/warehouse"
    log, copied, gold, risk = (
        VersionedTable(spark, f"{tmp_path}/{name}") for name in names
    )
    assert (
        log.read().count()
        == copied.read().count()
        == len(read_input_rows(odd_dir, "send_requests", "request_id"))
    )
    assert_matches_sql(gold.read(), odd_dir, gold_sql.MEDALLION_TRADES)
    assert_matches_sql(risk.read(), odd_dir, nightly_sql.NIGHTLY_RISK_RUN)


def test_ingest_processes_backlog_and_rerun_is_noop(spark, odd_dir, tmp_path):
    (tmp_path / "inbox/today").mkdir(parents=True)
    shutil.copy(f"{odd_dir}/topic_records.parquet", tmp_path / "inbox/today")
    for _ in range(2):
        main(
            [
                "ingest",
                f"{tmp_path}/inbox",
                f"{tmp_path}/trades",
                f"{tmp_path}/checkpoint",
            ]
        )
    commit = VersionedTable(spark, f"{tmp_path}/trades/silver").resolve()
    assert (commit.version, commit.row_count) == (
        0,
        len(run_sql(odd_dir, stream_loads_sql.STREAM_TOPIC_TO_SILVER)[1]),
    )


def test_table_maintenance_commands(spark, new_table, tmp_path, capsys):
    table = new_table()
    for _ in range(2):
        table.append(spark.range(5))
    main(["optimize", table.path])
    main(["optimize", table.path, "--cluster-by", "id"])
    main(["restore", table.path, "0"])
    main(["read", table.path, "--version", "3", "--output", f"{tmp_path}/clustered"])
    main(["vacuum", table.path, "--retention-hours", "0"])
    assert len(capsys.readouterr().out.splitlines()) == 3
    assert_rows_equal(table.read(), zip(range(5)))
    assert spark.read.parquet(f"{tmp_path}/clustered").count() == 10
    main(["history", table.path])
    assert "restore" in capsys.readouterr().out
