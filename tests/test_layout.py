from collections import defaultdict
from statistics import mean

import pytest

from millrace import append_bronze, bronze_table, cluster, compact
from millrace.operators import medallion
from millrace.operators.layout import estimate_lookup_cost, rank_bits
from millrace.plans import history
from tests.support import assert_rows_equal, get_input_files, create_df, run_sql


def group_values_by_file(rows, file_column: str, value_column: str) -> list[list]:
    values_by_file = defaultdict(list)
    for row in rows:
        values_by_file[row[file_column]].append(row[value_column])
    return list(values_by_file.values())


def share_opened(files: list[list]) -> float:
    value_sets = [values for file in files if (values := set(file) - {None})]
    ranges = [(min(values), max(values)) for values in value_sets]
    return mean(
        sum(low <= value <= high for low, high in ranges)
        for value in set().union(*value_sets)
    ) / len(files)


def test_zorder_layout_enables_file_skipping(spark, sample_dir):
    rows = history.zorder_layout(spark, sample_dir).collect()
    _, events = run_sql(
        sample_dir,
        "SELECT DISTINCT event_id, desk, instrument, event_date FROM trade_events",
    )
    assert_rows_equal([row[:4] for row in rows], events)
    row_counts = [
        len(event_ids)
        for event_ids in group_values_by_file(rows, "file_no", "event_id")
    ]
    assert len(row_counts) >= 64 and max(row_counts) <= 4 * mean(row_counts)
    for column in history.LOOKUP_COLUMNS:
        assert share_opened(group_values_by_file(rows, "file_no", column)) <= 0.55


def test_clustering_splits_skewed_key_across_files(spark, new_table):
    table = new_table()
    table.append(
        spark.range(3000).selectExpr(
            "id", "if(id < 2000, 0, id) AS a", "if(id < 2000, NULL, 'x') AS b"
        )
    )
    commit = cluster(table, ["a", "b"], min_files=10)
    row_counts = [
        row["count"]
        for row in table.read().groupBy("_metadata.file_name").count().collect()
    ]
    assert (len(row_counts), sum(row_counts), commit.row_count) == (10, 3000, 3000)
    assert max(row_counts) < 600
    assert compact(table) == commit


def test_lookup_cost_matches_reference_calculation(spark, new_table, spread_out):
    table = new_table()
    batches = [[1, 5, 9], [5, 5, None], [None], [2, 3], [9, 20]]
    for values in batches:
        table.append(create_df(spark, "n int", zip(values)).coalesce(1))
    file_values = group_values_by_file(
        table.read().select("n", "_metadata.file_path").collect(), "file_path", "n"
    )
    assert_rows_equal(
        estimate_lookup_cost(table.read(), "n"),
        [(len(file_values), 6, share_opened(file_values))],
    )


def test_compaction_preserves_rows_and_is_idempotent(spark, new_table):
    table = new_table("part", change_feed=True)
    rows = [("a", 1), ("a", 1), (None, 2), ("b/c", None)]
    for _ in range(3):
        table.append(create_df(spark, "part string, n int", rows))
    commit = compact(table)
    assert (
        commit.version,
        len(get_input_files(table.read())),
        len(get_input_files(table.read(2))),
    ) == (3, 3, 9)
    assert_rows_equal(table.read(), rows * 3)
    assert table.changes(3).isEmpty()
    assert compact(table) == commit


def test_compaction_splits_large_partition_across_tasks(spark, new_table):
    table = new_table(optimize_write=False)
    segments = table.append(spark.range(4000, numPartitions=40)).segments
    compact(table, target_file_bytes=sum(segment.size for segment in segments) // 4 + 1)
    assert (len(get_input_files(table.read())), table.read().distinct().count()) == (
        4,
        4000,
    )


@pytest.mark.parametrize("small_file_bytes, files_left", [(1 << 20, 1), (1, 8)])
def test_auto_compaction_rewrites_only_small_files(
    spark, tmp_path, monkeypatch, small_file_bytes, files_left
):
    monkeypatch.setattr(medallion, "AUTO_COMPACT_SURPLUS_FILES", 5)
    monkeypatch.setattr(medallion, "AUTO_COMPACT_FILE_BYTES", small_file_bytes)
    bronze = bronze_table(spark, f"{tmp_path}/bronze", auto_compact=True)
    append_bronze(bronze, spark.range(80, numPartitions=8))
    assert (len(get_input_files(bronze.read())), bronze.read().count()) == (
        files_left,
        80,
    )


def test_version_numbers_are_independent_of_task_count(spark, tmp_path):
    bronze = bronze_table(spark, f"{tmp_path}/bronze")
    assert [
        append_bronze(bronze, spark.range(60, numPartitions=60)).version
        for _ in range(2)
    ] == [0, 1]


@pytest.mark.parametrize("columns", [2, 3, 5])
@pytest.mark.parametrize("files", [1, 128, 800_000])
def test_rank_bits_provides_enough_zorder_cells_per_file(columns, files):
    assert 2 ** (columns * rank_bits(columns, files)) >= 16 * files


def test_clustering_respects_partition_filter_and_skips_clustered_partitions(
    spark, new_table
):
    table = new_table("part")
    table.append(spark.range(100).selectExpr("id", "id % 7 AS a", "id % 2 AS part"))
    first = cluster(table, ["id", "a"], partitions=[(0,)])
    assert {segment.values["part"] for segment in first.segments if segment.layout} == {
        "0"
    }
    second = cluster(table, ["id", "a"])
    assert (
        len(set(first.segments) & set(second.segments)) == 1
        and cluster(table, ["id", "a"]) == second
    )
    assert_rows_equal(table.read().select("id"), zip(range(100)))


def test_compaction_job_leaves_one_file_per_date(spark, odd_dir):
    daily_stats = history.table_compaction(spark, odd_dir).collect()
    aggregates = "count(*), count(DISTINCT quote_id), coalesce(sum(bid), 0), coalesce(sum(ask), 0)"
    _, expected = run_sql(
        odd_dir,
        f"SELECT received_at::DATE, {aggregates} FROM market_quotes GROUP BY ALL",
    )
    assert_rows_equal([row[:5] for row in daily_stats], expected)
    assert {row.files_after for row in daily_stats} == {1} and max(
        row.files_before for row in daily_stats
    ) > 1


def test_file_skipping_report_shows_improvement_for_every_column(spark, sample_dir):
    report = history.zorder_file_skipping(spark, sample_dir).collect()
    scan_ratios = {(row.layout, row.column_name): row.share_opened for row in report}
    for column in history.LOOKUP_COLUMNS:
        assert (
            0 < scan_ratios["clustered", column] < scan_ratios["unordered", column] / 2
        )
