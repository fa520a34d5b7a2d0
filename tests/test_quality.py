import math
import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from millrace.errors import CheckFailed
from millrace.operators import anomalies, expectations, gates, profiling
from tests.support import assert_rows_equal, create_df

MONDAY = datetime(2024, 1, 15)


def test_all_expectations_are_evaluated_and_nulls_fail_only_not_null(spark):
    rows = [("a", 1.0, MONDAY), ("A", math.nan, None), (None, None, None)]
    suite = [
        expectations.not_null("code"),
        expectations.in_set("code", ["a"]),
        expectations.between("value", 0, 1),
        expectations.between("value", low=0, name="positive"),
        expectations.max_between("at", low=MONDAY),
        expectations.max_between(
            "at", high=MONDAY - timedelta(microseconds=1), name="old"
        ),
    ]
    assert_rows_equal(
        expectations.evaluate(
            create_df(spark, "code string, value double, at timestamp_ntz", rows), suite
        ),
        [
            ("code_not_null", 3, 1, False, False),
            ("code_in_set", 2, 1, False, False),
            ("value_in_range", 2, 1, False, False),
            ("positive", 2, 1, False, False),
            ("at_max_in_range", 1, 0, True, False),
            ("old", 1, 1, False, False),
        ],
    )


def test_invalid_batch_is_not_committed(spark, new_table):
    table = new_table()
    suite = [expectations.not_null("n")]
    gates.append_if_valid(table, create_df(spark, "n int", [(1,)]), suite)
    with pytest.raises(CheckFailed, match="n_not_null"):
        gates.append_if_valid(table, create_df(spark, "n int", [(2,), (None,)]), suite)
    assert table.resolve().version == 0


def test_one_invalid_row_quarantines_entire_delivery(spark, new_table):
    source_df = create_df(
        spark, "feed string, n int", [("good", 1), (None, 1), (None, None)]
    )
    target, quarantine = new_table(), new_table()
    report_df = gates.load_valid_deliveries(
        source_df, [expectations.not_null("n")], ["feed"], target, quarantine
    )
    assert_rows_equal(report_df, [("good", 1, 0, True, 1), (None, 2, 1, False, 0)])
    assert_rows_equal(target.read(0), [("good", 1)])
    assert_rows_equal(quarantine.read(), [(None, 1, None), (None, None, "n_not_null")])


@pytest.mark.parametrize(
    "amounts, balanced", [([5], True), ([], False), ([6], False), ([5, 0], False)]
)
def test_reconciliation_detects_missing_changed_and_extra_rows(
    spark, amounts, balanced
):
    schema = "id int, key string, day date, amount int"
    day = date(2024, 1, 15)
    source_df = create_df(
        spark,
        schema,
        [(1, "a", day, 1), (2, "a", day, 5), (2, "a", day, 5), (3, None, day, 9)],
    )
    target_df = create_df(spark, schema, [(2, "a", day, amount) for amount in amounts])
    (summary,) = gates.reconcile_load(
        source_df, target_df, "id", ["key"], ["id"], F.col("day"), F.col("amount")
    ).collect()
    assert (*summary[1:6], summary.balanced) == (4, 1, 1, 1, len(amounts), balanced)


def test_mismatched_totals_raise_check_failed(spark):
    totals = {"rows": F.count("*"), "sum": F.sum("id")}
    gates.require_matching_totals(
        spark.range(5), spark.range(5).repartition(3), totals, "totals"
    )
    with pytest.raises(CheckFailed, match="sum"):
        gates.require_matching_totals(
            spark.range(5), spark.range(1, 6), totals, "totals"
        )


def test_null_rate_drift_is_flagged_only_above_threshold(spark):
    rows = [
        ("feed", MONDAY + timedelta(days=day), None if i < null_count else 1.0)
        for day, null_count in enumerate([1, 4, 8])
        for i in range(100)
    ]
    drift_df = profiling.detect_value_drift(
        create_df(spark, "feed string, at timestamp_ntz, v double", rows),
        "feed",
        "at",
        "v",
    )
    assert [row.drifted for row in drift_df.orderBy("date").collect()] == [
        False,
        False,
        True,
    ]


def test_detects_injected_anomalies_and_ignores_isolated_late_rows(spark):
    rng, rows = random.Random(0), []
    incidents = {34: "volume", 59: "delay", 85: "value", 180: "faults"}
    for hour in range(14 * 24):
        start = MONDAY + timedelta(hours=hour)
        incident = incidents.get(hour)
        baseline_count = (60 if 8 <= start.hour < 18 else 12) * (
            0.25 if start.weekday() >= 5 else 1
        )
        for _ in range(
            0
            if incident == "volume"
            else max(1, round(rng.gauss(baseline_count, baseline_count**0.5)))
        ):
            received_at = start + timedelta(seconds=rng.uniform(0, 3599))
            delay_factor = (
                50 if incident == "delay" else 100_000 if rng.random() < 0.03 else 1
            )
            delay = timedelta(seconds=rng.lognormvariate(0, 1) * delay_factor)
            value = rng.lognormvariate(5, 1) * (100 if incident == "value" else 1)
            is_null = rng.random() < (0.5 if incident == "faults" else 0.01)
            rows.append(
                (
                    "source",
                    "feed",
                    received_at - delay,
                    received_at,
                    None if is_null else value,
                )
            )
    schema = "source string, feed string, event_timestamp timestamp_ntz, received_at timestamp_ntz, value double"
    scored = anomalies.score_hours(
        anomalies.build_hourly_profile(create_df(spark, schema, rows))
    ).collect()
    flagged = {
        (row.hour_start - MONDAY) // timedelta(hours=1): row.reasons
        for row in scored
        if row.unusual
    }
    assert len(scored) == 14 * 24
    assert incidents.items() <= flagged.items() and len(flagged) <= len(incidents) + 3
