"""Test streaming behavior between batches and after failures. Final results are compared with SQL elsewhere."""

import logging
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler

from millrace.operators import hot_keys, ordered
from millrace.plans import (
    stream_analytics,
    stream_analytics_sql,
    stream_loads,
    stream_loads_sql,
)
from millrace.plans.schedule import LOAD_CUTOFFS
from millrace.session import cached, overridden
from millrace.sources.inputs import INPUT_SCHEMAS, read_input
from millrace.streaming import joins, lateness, runner, silence, tables, windows
from millrace.streaming.drill import FailureInjector
from millrace.streaming.event_time import SALT_SETTING
from millrace.streaming.inbox import BATCH_BYTES_SETTING, read_inbox
from millrace.streaming.replay import Replay
from millrace.streaming.runner import LARGE_STATE_SETTING, batch_sink, file_sink
from millrace.streaming.scoring import PipelineScorer, scoring_sink
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    create_df,
    create_input_df,
    read_input_rows,
    get_physical_plan,
)

NOON = datetime(2024, 1, 20, 12)


def minute(number: int) -> datetime:
    return NOON + timedelta(minutes=number)


def at(number: int, **columns) -> dict:
    """Build a row whose event time and arrival time are both `number` minutes after noon."""
    return {"event_timestamp": minute(number), "received_at": minute(number)} | columns


@pytest.fixture
def hourly(spark, tmp_path):
    """Return a replay with three deliveries, split at 13:00 and 14:00."""
    return Replay(spark, f"{tmp_path}/replay", [minute(60), minute(120)])


@pytest.fixture
def drilled(spark, tmp_path, monkeypatch):
    """Return a replay and a sink runner that injects a failure after the second batch finishes its writes."""
    replay = Replay(spark, f"{tmp_path}/replay", LOAD_CUTOFFS)
    injectors = []

    def create_failing_sink(stream, handle, **options):
        injectors.append(FailureInjector(handle, batch=1))
        return batch_sink(stream, injectors[0], **options)

    def run_with_failure(sink):
        for _ in replay.deliveries():
            injectors[0].run_available(sink, replay.checkpoint)
        assert injectors[0].failed

    for module in (tables, lateness, silence):
        monkeypatch.setattr(module, "batch_sink", create_failing_sink)
    return replay, run_with_failure


def test_batch_retry_is_idempotent_for_silver_and_dead_letters(
    spark, odd_dir, new_table, drilled
):
    (replay, run_with_failure), silver, dead_letters = (
        drilled,
        new_table("event_date"),
        new_table(),
    )
    records = replay.stream(read_input(spark, odd_dir, "topic_records"), "appended_at")
    run_with_failure(tables.create_trade_topic_sink(records, silver, dead_letters))
    trades = silver.read().drop("cluster_id", "partition_no", "log_offset")
    assert_matches_sql(trades, odd_dir, stream_loads_sql.STREAM_TOPIC_TO_SILVER)
    assert (
        dead_letters.read().count()
        == dead_letters.read()
        .select("log_offset", "reason")
        .dropna()
        .distinct()
        .count()
        > 0
    )
    assert (silver.resolve().version, dead_letters.resolve().version) == (2, 2)


def test_late_quote_counts_match_sql_after_failure(spark, odd_dir, drilled):
    replay, run_with_failure = drilled
    quotes = lateness.LateQuotes.at(spark, replay.folder)
    run_with_failure(
        quotes.sink(replay.stream(read_input(spark, odd_dir, "market_quotes")))
    )
    assert_matches_sql(
        quotes.counts.read(), odd_dir, stream_analytics_sql.STREAM_LATE_ROWS
    )
    assert (
        quotes.counts.read().selectExpr("sum(late_rows)").first()[0]
        == quotes.late.read().count()
        > 0
    )


def test_silence_alerts_match_sql_after_failure(spark, odd_dir, drilled):
    replay, run_with_failure = drilled
    monitor = silence.SilenceMonitor.at(spark, replay.folder)
    run_with_failure(
        monitor.sink(
            replay.stream(read_input(spark, odd_dir, "market_quotes"), heartbeats=True)
        )
    )
    assert_matches_sql(
        monitor.alerts.read(), odd_dir, stream_analytics_sql.STREAM_SILENCE_ALERTS
    )


def test_silence_alert_is_emitted_before_venue_resumes(spark, hourly):
    quotes = [
        at(0, venue="quiet"),
        at(130, venue="quiet"),
        *[at(n, venue="busy") for n in range(0, 135, 5)],
    ]
    monitor = silence.SilenceMonitor.at(spark, hourly.folder)
    snapshots = []
    sink = monitor.sink(
        hourly.stream(create_input_df(spark, "market_quotes", quotes), heartbeats=True)
    )
    for _ in hourly.deliveries():
        sink.run_available(hourly.checkpoint)
        snapshots.append([tuple(row[:3]) for row in monitor.alerts.read().collect()])
    assert snapshots == [
        [("quiet", NOON, None)],
        [("quiet", NOON, None)],
        [("quiet", NOON, minute(130))],
    ]


def test_left_join_buffers_unmatched_booking_until_no_valuation_can_arrive(
    spark, hourly, new_table
):
    bookings = [at(n, event_id=n, trade_id=f"T{n}", status="NEW") for n in (0, 54, 59)]
    valuations = [
        at(59, position_id=1, trade_id="other"),
        at(59, position_id=2, trade_id="T54"),
    ]
    valuations[1]["received_at"] = minute(69)
    # These rows close the time slice containing minute 54, but not the one containing minute 59.
    bookings.append(at(71, event_id=71, trade_id="T71", status="NEW"))
    valuations.append(at(71, position_id=3, trade_id="other"))
    pairs, snapshots = new_table(), []
    sink = joins.match_valuations(
        hourly.stream(
            create_input_df(spark, "trade_events", bookings), heartbeats=True
        ),
        hourly.stream(
            create_input_df(spark, "risk_positions", valuations), heartbeats=True
        ),
        pairs,
        how="left",
    )
    for _ in hourly.deliveries():
        query = sink.run_available(hourly.checkpoint)
        snapshots.append(dict(pairs.read().select("event_id", "position_id").collect()))
    assert snapshots == [
        {0: None},
        {0: None, 54: 2},
        {0: None, 54: 2, 59: None, 71: None},
    ]
    assert {
        operator.numRowsTotal for operator in query.lastProgress.stateOperators
    } == {0}


def test_hot_key_join_avoids_cross_product_and_spans_multiple_tasks(spark, spread_out):
    # A cross product of bookings and valuations would require 10 billion comparisons.
    def create_events_df(id_expr, seconds_expr):
        timestamp_expr = f"TIMESTAMP_NTZ '{NOON}' + make_dt_interval(0, 0, 0, {seconds_expr}) AS event_timestamp"
        return spark.range(100_000).selectExpr(
            "0 slice",
            "'T' trade_id",
            "'' desk",
            "0 position_value",
            id_expr,
            timestamp_expr,
        )

    bookings = create_events_df("id AS event_id", "if(id = 0, 0, 200)")
    valuations = create_events_df("id AS position_id", "id / 1000")
    pairs = joins.pair_valuations(
        bookings.unionByName(valuations, True), "inner", joins.VALUATION_WINDOW
    )
    tasks = (
        pairs.selectExpr("event_id", "spark_partition_id() AS task")
        .groupBy("event_id", "task")
        .count()
        .collect()
    )
    assert (
        {row.event_id for row in tasks} == {0}
        and len(tasks) > 3
        and sum(row["count"] for row in tasks) == 100_000
    )


def test_pair_valuations_uses_single_join_without_hot_keys(spark, spread_out):
    id_exprs = (
        "string(id DIV 2) trade_id",
        "if(id % 2 = 0, id, NULL) event_id",
        "if(id % 2 = 1, id, NULL) position_id",
    )
    other_exprs = (
        "id DIV 100 slice",
        "'' desk",
        "0 position_value",
        f"TIMESTAMP_NTZ '{NOON}' event_timestamp",
    )
    pairs = joins.pair_valuations(
        spark.range(10_000).selectExpr(*id_exprs, *other_exprs),
        "inner",
        joins.VALUATION_WINDOW,
    )
    plan = get_physical_plan(pairs)
    assert (plan.count("Join"), plan.count("Exchange"), pairs.count()) == (1, 2, 5000)


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize(
    "limit, groups",
    [(1000, 9), (4, 9), (4, 0)],
    ids=["none busy", "some busy", "all busy"],
)
def test_edge_case_join_results_are_independent_of_hot_key_thresholds(
    spark, spread_out, monkeypatch, how, limit, groups
):
    monkeypatch.setattr(joins, "BUSY_TRADE_ROWS", limit)
    monkeypatch.setattr(hot_keys, "MAX_HOT_GROUPS", groups)
    bookings = [
        (1, "busy", 0),
        (2, "busy", 4),
        (3, "", 1),
        (3, "", 1),
        (4, None, 0),
        (5, "late", 0),
        (6, "alone", 0),
    ]
    valuations = [(n, "busy", n) for n in (0, 3, 5, 9)] + [
        (10, "", 6),
        (11, None, 0),
        (12, "late", 6),
    ]
    rows = [
        (0, trade_id, event_id, None, minute(minutes), None, None)
        for event_id, trade_id, minutes in bookings
    ]
    rows += [
        (0, trade_id, None, position_id, minute(minutes), None, None)
        for position_id, trade_id, minutes in valuations
    ]
    schema = """slice bigint, trade_id string, event_id bigint, position_id bigint, event_timestamp timestamp_ntz,
        desk string, position_value double"""
    matched = [(1, 0), (1, 3), (1, 5), (2, 5), (2, 9), (3, 10), (3, 10)]
    unmatched = [(4, None), (5, None), (6, None)] if how == "left" else []
    for input_rows, expected in [(rows, matched + unmatched), ([], [])]:
        with cached(create_df(spark, schema, input_rows)) as slices:
            pairs = joins.pair_valuations(slices, how, joins.VALUATION_WINDOW)
            assert_rows_equal(pairs.select("event_id", "position_id"), expected)


def test_delivery_metrics_include_extreme_timestamps(spark, inputs):
    timestamps = [datetime(1969, 12, 31), NOON, datetime(9999, 12, 31, 23, 55)]
    reports = [
        {"topic": "orders", "sent_at": ts, "reported_at": ts} for ts in timestamps
    ]
    metrics = stream_analytics.stream_delivery_metrics(
        spark, inputs(delivery_reports=reports)
    )
    assert_rows_equal(
        metrics.selectExpr("string(window_start)"), zip(map(str, timestamps))
    )


@pytest.mark.parametrize(
    "windowed", [windows.price_bars, windows.desk_volume, windows.account_sessions]
)
def test_closed_windows_are_evicted_from_state(spark, hourly, windowed):
    trade_fields = {
        "status": "NEW",
        "instrument": "A",
        "account_id": 1,
        "quantity": 1,
        "price": Decimal(1),
    }
    events = create_input_df(
        spark, "trade_events", [at(n, event_id=n, **trade_fields) for n in (0, 70, 140)]
    )
    query = hourly.run(
        file_sink(
            windowed(hourly.stream(events, heartbeats=True)), f"{hourly.folder}/windows"
        )
    )
    assert {
        operator.numRowsTotal for operator in query.lastProgress.stateOperators
    } == {0}
    assert spark.read.parquet(f"{hourly.folder}/windows").count() >= 3


def test_trade_quote_match_handles_hot_instrument_across_tasks(
    spark, odd_dir, spread_out, monkeypatch
):
    monkeypatch.setattr(ordered, "ROWS_PER_TASK", 2)
    matched = stream_analytics.stream_trade_quote_match(spark, odd_dir)
    assert_matches_sql(matched, odd_dir, stream_analytics_sql.STREAM_TRADE_QUOTE_MATCH)


@pytest.mark.parametrize(
    "job", ["stream_tumbling_bars", "stream_join_traded_quotes", "stream_late_rows"]
)
def test_salted_two_stage_deduplication_matches_sql(spark, odd_dir, spread_out, job):
    with overridden(
        spark, {SALT_SETTING: "true", "spark.sql.files.maxRecordsPerFile": "50"}
    ):
        result = getattr(stream_analytics, job)(spark, odd_dir)
    assert_matches_sql(result, odd_dir, getattr(stream_analytics_sql, job.upper()))


def test_serving_table_holds_latest_quote_after_each_batch(spark, hourly, new_table):
    valid_quote = {"instrument": "A", "bid": Decimal(1), "ask": Decimal("1.0001")}
    quotes = [
        at(50, quote_id=1, **valid_quote),
        at(40, quote_id=2, **valid_quote),
        at(130, quote_id=3, **valid_quote),
    ]
    quotes[1]["received_at"] = minute(70)
    serving_table, served_quotes = new_table(), []
    sink = tables.create_serving_sink(
        hourly.stream(create_input_df(spark, "market_quotes", quotes)), serving_table
    )
    with sink.running(hourly.checkpoint) as query:
        for _ in hourly.deliveries():
            query.processAllAvailable()
            served_quotes += (
                serving_table.read()
                .filter("instrument = 'A'")
                .select("quote_id", "mid")
                .collect()
            )
    assert served_quotes == [(quote_id, Decimal("1.00005")) for quote_id in (1, 1, 3)]


def test_ml_pipeline_scores_and_alerts_once_per_event(spark, hourly, new_table):
    events = create_input_df(
        spark,
        "trade_events",
        [at(0, event_id=1, quantity=9), at(0, event_id=2, quantity=1)] * 2,
    )
    stages = [
        VectorAssembler(inputCols=["quantity"], outputCol="features"),
        DecisionTreeClassifier(),
    ]
    model = PipelineScorer(
        Pipeline(stages=stages).fit(
            events.selectExpr("quantity", "int(quantity > 5) AS label")
        )
    )
    scores = new_table("received_date")
    alerts = new_table()
    inbox = f"{hourly.folder}/events"
    sink = scoring_sink(
        read_inbox(spark, inbox, INPUT_SCHEMAS["trade_events"]), model, scores, alerts
    )
    for _ in range(2):
        events.write.mode("append").parquet(inbox)
        sink.run_available(hourly.checkpoint)
    assert_rows_equal(scores.read().select("event_id", "score"), [(1, 1.0), (2, 0.0)])
    assert_rows_equal(alerts.read().select("event_id"), [(1,)])


def test_replay_splits_large_table_into_ordered_batches(
    spark, sample_dir, hourly, caplog
):
    quotes = read_input(spark, sample_dir, "market_quotes")
    batch_stats = []

    def record_batch_stats(batch, _):
        batch_stats.append(
            batch.selectExpr("min(received_at)", "max(received_at)", "count(*)").first()
        )

    settings = {
        BATCH_BYTES_SETTING: "30000",
        "spark.sql.streaming.numRecentProgressUpdates": "2",
    }
    with overridden(spark, settings), caplog.at_level(logging.INFO, runner.log.name):
        hourly.run(batch_sink(hourly.stream(quotes), record_batch_stats))
    timestamps = [ts for min_ts, max_ts, _ in batch_stats for ts in (min_ts, max_ts)]
    sizes = [size for *_, size in batch_stats]
    assert len(batch_stats) > 5 and timestamps == sorted(timestamps)
    assert sum(sizes) == quotes.count() and max(sizes) < 1.2 * min(sizes)
    assert all(
        f"batch {batch_id}: {size} rows in" in caplog.text
        for batch_id, size in enumerate(sizes)
    )


def test_replay_splits_rows_with_same_timestamp_into_batches(spark, hourly):
    burst = spark.range(3000).selectExpr("id", f"TIMESTAMP_NTZ '{NOON}' AS received_at")
    sizes = []
    with overridden(spark, {BATCH_BYTES_SETTING: "10000"}):
        hourly.run(
            batch_sink(
                hourly.stream(burst), lambda batch, _: sizes.append(batch.count())
            )
        )
    assert sum(sizes) == 3000 and max(sizes) < 1000


@pytest.mark.parametrize("large_state", [False, True])
def test_large_state_setting_enables_rocksdb_state_store(
    spark, odd_dir, tmp_path, large_state
):
    events = read_input(spark, odd_dir, "trade_events")
    replay = Replay(spark, str(tmp_path), LOAD_CUTOFFS)
    sessions = windows.account_sessions(replay.stream(events, heartbeats=True))
    with overridden(spark, {LARGE_STATE_SETTING: str(large_state)}):
        progress = replay.run(file_sink(sessions, f"{tmp_path}/sessions")).lastProgress
    assert (
        "rocksdbGetCount" in progress.stateOperators[0].customMetrics
    ) == large_state
    result = spark.read.parquet(f"{tmp_path}/sessions")
    assert_matches_sql(result, odd_dir, stream_analytics_sql.STREAM_ACCOUNT_SESSIONS)


def test_latency_summary_covers_all_records(spark, sample_dir):
    (summary,) = stream_loads.stream_end_to_end_latency(spark, sample_dir).collect()
    assert summary.records == len(read_input_rows(sample_dir, "market_quotes"))
    assert (
        0
        < summary.p50_ms
        <= summary.p99_ms
        <= summary.max_ms
        <= summary.elapsed_seconds * 1000 + 1
    )
