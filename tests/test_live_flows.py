"""Tests for long-running file-source streaming pipelines across restarts and idle periods."""

import json
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from millrace.domain import risk, trades
from millrace.domain.reviews import DEPLOYED_MODEL
from millrace.streaming import exposure
from millrace.streaming.surveillance import SurveillancePipeline
from tests.support import assert_rows_equal, create_input_df

START = datetime(2031, 5, 4, 9)


def test_exposure_retracts_exactly_and_recovers_from_failure_between_layers(
    spark, tmp_path, monkeypatch
):
    source, target, checkpoint = (
        f"{tmp_path}/{name}" for name in ("source", "target", "checkpoint")
    )
    offsets = count()
    monkeypatch.setattr(exposure, "worth_searching", lambda segments: True)

    def create_record(topic, **payload):
        metadata = {
            "cluster_id": 1,
            "topic": topic,
            "partition_no": 0,
            "log_offset": next(offsets),
            "appended_at": START,
        }
        return metadata | {"msg_value": json.dumps(payload).encode()}

    def trade(trade_id, desk, status="NEW"):
        defaults = {
            "event_date": "2031-05-04",
            "instrument": "i",
            "side": "BUY",
            "quantity": 1,
            "price": 1,
        }
        return create_record(
            trades.TOPIC, trade_id=trade_id, desk=desk, status=status, **defaults
        )

    def position(trade_id, amount):
        return create_record(
            risk.TOPIC, trade_id=trade_id, currency="EUR", position_value=amount
        )

    def write_batch(*records):
        create_input_df(spark, "topic_records", records).coalesce(1).write.mode(
            "append"
        ).parquet(source)

    write_batch(
        position("a", -1e12),
        trade("a", "fx"),
        trade("b", "fx"),
        trade("c", "rates"),
        position("d", 0.01),
        position("e", 2e12),
    )
    expected = [("fx", "EUR", 1, 1e12), ("fx", None, 1, 0.0), ("rates", None, 1, 0.0)]
    assert_rows_equal(
        exposure.refresh_exposure(spark, source, target, checkpoint), expected
    )

    write_batch(
        position("a", 0.1),
        position("b", 0.001),
        trade("c", "rates", "CANCEL"),
        trade("d", "fx"),
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.delattr(exposure.ExposurePipeline, "update_gold")
        exposure.refresh_exposure(spark, source, target, checkpoint)
    assert_rows_equal(
        exposure.refresh_exposure(spark, source, target, checkpoint),
        [("fx", "EUR", 3, 0.111)],
    )
    rejected_df = (
        exposure.ExposurePipeline(spark, target).quarantines[risk.TOPIC].read()
    )
    assert_rows_equal(rejected_df.select("reason"), [("bad_position_value",)])


def test_idle_sources_close_current_hourly_window_but_not_the_next(
    spark, tmp_path, new_table
):
    def write_batch(table, minutes, **fields):
        timestamp = START + timedelta(minutes=minutes)
        duplicates = [
            {
                "instrument": "i",
                "event_timestamp": timestamp,
                "received_at": timestamp,
                **fields,
            }
        ] * 2
        create_input_df(spark, table, duplicates).write.mode("append").parquet(
            f"{tmp_path}/{table}"
        )

    model_table = new_table()
    DEPLOYED_MODEL.save(model_table)
    sources = f"{tmp_path}/trade_events", f"{tmp_path}/market_quotes"
    pipeline = SurveillancePipeline(
        spark,
        *sources,
        model_table.path,
        f"{tmp_path}/target",
        f"{tmp_path}/checkpoint",
    )
    write_batch("market_quotes", 59.5, quote_id=7, bid=Decimal(1), ask=Decimal(2))
    expected = [(None, START, 1, 0, 0), (None, START + timedelta(hours=1), 1, 1, 1)]
    for hour in range(2):
        write_batch(
            "trade_events", 60 * hour, event_id=hour, status="NEW", price=Decimal(3)
        )
        pipeline.run(timedelta(milliseconds=100), until_quiet=True)
        assert_rows_equal(
            pipeline.desk_hours.read().drop("max_score"), expected[: hour + 1]
        )
    assert_rows_equal(
        pipeline.bookings.read().select("event_id", "quote_id"), [(0, None), (1, 7)]
    )
    assert spark.read.format("statestore").load(pipeline.checkpoint).isEmpty()


def test_surveillance_commits_only_on_window_close_and_keeps_null_and_empty_keys(
    spark, tmp_path, new_table, spread_out
):
    def run_batch(minutes, events, quotes):
        ts = START + timedelta(minutes=minutes)
        defaults = {
            "event_timestamp": ts,
            "received_at": ts,
            "status": "NEW",
            "bid": Decimal(1),
            "ask": Decimal(2),
        }
        for table, rows in [("trade_events", events), ("market_quotes", quotes)]:
            batch_df = create_input_df(
                spark, table, [defaults | row for row in rows]
            ).coalesce(1)
            batch_df.write.mode("append").parquet(f"{tmp_path}/{table}")
        pipeline.sink().run_available(pipeline.checkpoint)
        commits = pipeline.bookings.resolve(), pipeline.desk_hours.resolve()
        return [(commit.version, commit.row_count) for commit in commits]

    model_table = new_table()
    DEPLOYED_MODEL.save(model_table)
    sources = f"{tmp_path}/trade_events", f"{tmp_path}/market_quotes"
    pipeline = SurveillancePipeline(
        spark,
        *sources,
        model_table.path,
        f"{tmp_path}/target",
        f"{tmp_path}/checkpoint",
    )
    duplicate = {"event_id": 1, "instrument": "", "desk": "", "price": Decimal(3)}
    events = [
        duplicate,
        duplicate,
        {"event_id": 2, "instrument": ""},
        {"event_id": 3, "price": Decimal(3)},
    ]
    assert run_batch(0, [], []) == [(0, 0), (0, 0)]
    assert run_batch(
        0, events, [{"quote_id": 7, "instrument": ""}, {"quote_id": 8}]
    ) == [(0, 0), (0, 0)]
    assert run_batch(90, [{"event_id": 4}], [{"quote_id": 9, "instrument": ""}]) == [
        (1, 3),
        (1, 2),
    ]
    assert_rows_equal(
        pipeline.bookings.read().select("event_id", "quote_id"),
        [(1, 7), (2, 7), (3, None)],
    )
    assert_rows_equal(
        pipeline.desk_hours.read().drop("max_score"),
        [("", START, 1, 1, 1), (None, START, 2, 1, 0)],
    )
