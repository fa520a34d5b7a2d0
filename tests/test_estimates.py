"""Tests that approximate jobs stay within their documented error bounds of the exact result."""

import math

import pytest

from millrace.plans import quality, stream_analytics, topic_health
from millrace.plans.shared_sql import DELIVERIES, on_time_rows
from tests.support import run_sql


@pytest.fixture(params=["odd_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def index_by_first_two_columns(rows) -> dict[tuple, tuple]:
    return {tuple(row[:2]): tuple(row[2:]) for row in rows}


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2) if count else 0


def test_latency_percentiles(spark, data_dir):
    sql = f"SELECT topic, sent_at::DATE, list(latency ORDER BY latency) FROM {DELIVERIES} WHERE sent GROUP BY ALL"
    exact = index_by_first_two_columns(run_sql(data_dir, sql)[1])
    actual = index_by_first_two_columns(
        topic_health.approx_latency_percentiles(spark, data_dir).collect()
    )
    assert actual.keys() == exact.keys()
    for key, (count, p50, p99, max_latency) in actual.items():
        (latencies,) = exact[key]
        assert (count, max_latency) == (len(latencies), latencies[-1])
        for quantile, estimate in [(0.5, p50), (0.99, p99)]:
            low = max(math.floor((quantile - 0.002) * count), 1)
            high = min(math.ceil((quantile + 0.002) * count), count)
            assert latencies[low - 1] <= estimate <= latencies[high - 1]


def test_hot_keys(spark, data_dir):
    sql = """SELECT topic, msg_key, sum(count(*)) OVER (PARTITION BY topic), count(*)
        FROM topic_records WHERE octet_length(msg_key) > 0 GROUP BY topic, msg_key"""
    exact = index_by_first_two_columns(run_sql(data_dir, sql)[1])
    actual = index_by_first_two_columns(
        topic_health.approx_hot_keys(spark, data_dir).collect()
    )
    assert {
        key for key, (total, count) in exact.items() if count >= 0.01 * total
    } <= actual.keys()
    for key, (keyed_rows, estimate) in actual.items():
        total, count = exact[key]
        assert (
            keyed_rows == total
            and count >= 0.005 * total
            and abs(estimate - count) <= 0.005 * total
        )


def test_daily_and_cumulative_distinct_counts(spark, data_dir):
    sql = """
        WITH cells AS (
            SELECT received_at::DATE AS day, unnest(['trade_id', 'account_id', 'instrument']) AS name,
                unnest([trade_id, account_id::VARCHAR, instrument]) AS value
            FROM trade_events)
        SELECT day, name, count(value), count(DISTINCT value),
            (SELECT count(DISTINCT value) FROM cells earlier WHERE earlier.name = c.name AND earlier.day <= c.day)
        FROM cells c GROUP BY day, name"""
    exact = index_by_first_two_columns(run_sql(data_dir, sql)[1])
    expected = {
        key: (non_null, approx_count(daily), approx_count(total))
        for key, (non_null, daily, total) in exact.items()
    }
    assert (
        index_by_first_two_columns(
            quality.approx_column_profile(spark, data_dir).collect()
        )
        == expected
    )


def test_streaming_active_accounts(spark, data_dir):
    sql = f"""SELECT desk, event_timestamp::DATE, count(*), count(DISTINCT account_id)
        FROM {on_time_rows("trade_events", distinct="")} WHERE account_id IS NOT NULL GROUP BY ALL"""
    exact = index_by_first_two_columns(run_sql(data_dir, sql)[1])
    expected = {
        key: (row_count, approx_count(account_count))
        for key, (row_count, account_count) in exact.items()
    }
    assert (
        index_by_first_two_columns(
            stream_analytics.stream_approx_active_accounts(spark, data_dir).collect()
        )
        == expected
    )
