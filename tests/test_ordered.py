"""Compare ordered operators with plain Python on skewed data, where one hot key spans several tasks."""

import random
from collections import defaultdict
from itertools import pairwise
from statistics import median

import pytest
from pyspark.sql import functions as F

from millrace.operators import ordered
from millrace.operators.dedup import latest_per_key
from millrace.operators.lineage import trace_to_roots
from millrace.operators.ordered import (
    as_of_join,
    exact_median,
    with_preceding_aggregates,
    summarize_gaps,
)
from millrace.session import cached
from tests.support import (
    assert_rows_equal,
    create_df,
    count_spark_jobs,
    get_physical_plan,
)

pytestmark = pytest.mark.usefixtures("spread_out")

SCHEMA = "key string, at int, value int"


def generate_skewed_rows(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    keys = [*["hot"] * 7, "a", "z", None]
    rows = [
        (rng.choice(keys), ts, rng.choice([None, *range(-20, 20)]))
        for ts in rng.sample(range(-500, 500), 400)
    ]
    return [*rows, ("single", 0, 1)]


def group_rows(rows: list[tuple], value_index: int) -> dict[str, list]:
    groups = defaultdict(list)
    for row in rows:
        if row[value_index] is not None:
            groups[row[0]].append(row[value_index])
    return groups


def test_running_sum_and_max_over_preceding_rows(spark):
    rows, expected = generate_skewed_rows(1), []
    for row in rows:
        preceding = [
            value
            for key, ts, value in rows
            if key == row[0] and ts < row[1] and value is not None
        ]
        expected.append((*row, sum(preceding), max(preceding, default=None)))
    result_df = with_preceding_aggregates(
        create_df(spark, SCHEMA, rows),
        ["key"],
        ["at"],
        {"total": "value"},
        {"top": "value"},
    )
    assert_rows_equal(result_df, expected)


def test_key_count_is_skipped_when_cached_input_fits_one_task(spark):
    with cached(
        spark.range(1000).filter("id % 2 = 0").selectExpr("id % 7 AS key", "id")
    ) as df:
        assert (
            count_spark_jobs(
                spark,
                lambda: with_preceding_aggregates(df, ["key"], ["id"], {"total": "id"}),
            )
            == 0
        )


@pytest.mark.parametrize("limit, in_ranges", [(1000, False), (350, False), (100, True)])
def test_cached_input_is_range_partitioned_only_if_key_exceeds_row_limit(
    spark, monkeypatch, limit, in_ranges
):
    monkeypatch.setattr(ordered, "ROWS_PER_TASK", limit)
    rows = generate_skewed_rows(7)
    expected = [
        (*row, sum(key == row[0] and ts < row[1] for key, ts, _ in rows))
        for row in rows
    ]
    with cached(create_df(spark, SCHEMA, rows)) as df:
        numbered_df = with_preceding_aggregates(
            df, ["key"], ["at"], {"number": F.lit(1)}
        )
        assert ("_range" in get_physical_plan(numbered_df)) == in_ranges
        assert_rows_equal(numbered_df, expected)


def test_as_of_join_finds_the_state_at_or_before_each_row(spark):
    history = generate_skewed_rows(2)
    rows = [
        *generate_skewed_rows(3),
        *history[:20],
        ("hot", None, 0),
        ("unknown", 0, 0),
        ("unknown", 0, 0),
    ]

    def get_state_as_of(key, ts):
        matches = [
            start
            for hist_key, start, _ in history
            if None not in (key, ts) and hist_key == key and start <= ts
        ]
        return max(matches, default=None)

    result_df = as_of_join(
        create_df(spark, SCHEMA, rows),
        create_df(spark, SCHEMA, history),
        ["key"],
        "at",
        "at",
        F.col("at"),
        "s",
    )
    assert_rows_equal(result_df, [(*row, get_state_as_of(*row[:2])) for row in rows])


def test_exact_median(spark):
    rows = [*generate_skewed_rows(4), ("pair", 0, 1), ("pair", 1, 4)]
    counts_df = (
        create_df(spark, SCHEMA, rows)
        .dropna(subset="value")
        .groupBy("key", "value")
        .count()
    )
    expected = [
        (key, float(median(values))) for key, values in group_rows(rows, 2).items()
    ]
    assert_rows_equal(exact_median(counts_df, ["key"], "value", "middle"), expected)


def test_gaps_are_measured_across_block_boundaries(spark):
    rows = generate_skewed_rows(5) + generate_skewed_rows(6)
    expected = []
    for key, values in group_rows(rows, 1).items():
        gaps = [
            current - previous for previous, current in pairwise(sorted(set(values)))
        ]
        stats = len(values), len(set(values)), min(values), max(values)
        expected.append(
            (key, *stats, max(gaps, default=None), sum(gap > 5 for gap in gaps))
        )
    assert_rows_equal(
        summarize_gaps(
            create_df(spark, SCHEMA, rows), ["key"], "at", block=16, long_step=5
        ),
        expected,
    )


def test_latest_per_key_returns_entire_row_and_ranks_nulls_lowest(spark):
    rows = [
        ("a", None, 9),
        ("a", -1, None),
        ("a", -1, None),
        (None, None, 1),
        (None, None, 2),
    ]
    assert_rows_equal(
        latest_per_key(create_df(spark, SCHEMA, rows), ["key"], ["at", "value"]),
        [rows[1], rows[4]],
    )


def test_trace_to_roots_handles_long_chains_dangling_links_and_cycles(spark):
    chain = [(0, None), *[(node, node - 1) for node in range(1, 150)]]
    leaves = [(node, 149) for node in range(200, 300)]
    dangling = [(400, 999), (401, 400)]
    cycles = [(500, 500), (501, 502), (502, 503), (503, 501), (504, 501), (505, 504)]
    expected = [(node, 0, node, "complete") for node, _ in chain[1:]] + [
        (node, 0, 150, "complete") for node, _ in leaves
    ]
    expected += [(400, 999, 1, "dangling"), (401, 999, 2, "dangling")]
    expected += [(node, None, None, "loop") for node, _ in cycles]
    assert_rows_equal(
        trace_to_roots(
            create_df(spark, "node int, parent int", chain + leaves + dangling + cycles)
        ),
        expected,
    )
