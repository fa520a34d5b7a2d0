import shutil
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from millrace import Stamp, VersionedTable, append_bronze, bronze_table, overwrite_gold
from millrace.errors import CommitConflict, IncompatibleSchema, VersionNotAvailable
from tests.support import assert_rows_equal, list_data_files, create_df


def create_numbers_df(spark, *values):
    return create_df(spark, "n int", zip(values))


def make_stamp(day: int) -> Stamp:
    return Stamp(at=datetime(2024, 1, day))


@pytest.fixture
def three_versions(spark, new_table):
    table = new_table()
    table.append(create_numbers_df(spark, 1), make_stamp(10))
    table.append(create_numbers_df(spark, 2, 2, None), make_stamp(20))
    table.overwrite(create_df(spark, "word string", [("x",)]), make_stamp(30))
    return table


def test_each_version_preserves_rows_and_schema(spark, three_versions):
    reopened = VersionedTable(spark, three_versions.path)
    assert_rows_equal(reopened.read(0), [(1,)])
    assert_rows_equal(reopened.read(1), [(1,), (2,), (2,), (None,)])
    assert_rows_equal(reopened.read(), [("x",)])
    assert_rows_equal(
        reopened.history().select(
            "version", "operation", "rows_inserted", "rows_deleted", "rows_after"
        ),
        [(0, "append", 1, 0, 1), (1, "append", 3, 0, 4), (2, "overwrite", 1, 4, 1)],
    )


def test_time_travel_resolves_latest_commit_at_or_before_timestamp(three_versions):
    timestamps = [
        "2024-01-19 23:59:59.999999",
        datetime(2024, 1, 20),
        "2024-01-20T00:30:00+01:00",
        "2030-01-01",
        "",
    ]
    assert [three_versions.resolve(timestamp=ts).version for ts in timestamps] == [
        0,
        1,
        0,
        2,
        2,
    ]
    assert three_versions.resolve(version=0, timestamp="2030-01-01").version == 0


def test_read_rejects_unknown_versions_and_timestamps_before_first_commit(
    three_versions, new_table
):
    for read_options in ({"version": 3}, {"version": -1}, {"timestamp": "2024-01-09"}):
        with pytest.raises(VersionNotAvailable):
            three_versions.read(**read_options)
    with pytest.raises(VersionNotAvailable):
        new_table().read()


def test_restore_creates_version_without_writing_data_files(three_versions):
    files = list_data_files(three_versions)
    commit = three_versions.restore(0)
    assert (commit.version, commit.row_count, list_data_files(three_versions)) == (
        3,
        1,
        files,
    )
    assert_rows_equal(three_versions.read(), [(1,)])
    assert_rows_equal(three_versions.read(2), [("x",)])
    changes = three_versions.changes(3).select("_change_type", "n", "word")
    assert_rows_equal(changes, [("insert", 1, None), ("delete", None, "x")])


def test_copied_table_is_readable(spark, three_versions, tmp_path):
    copy_path = shutil.copytree(three_versions.path, tmp_path / "copy of table")
    assert VersionedTable(spark, str(copy_path)).read(1).count() == 4


def test_failed_write_leaves_current_version_unchanged(spark, three_versions):
    failing_df = spark.range(100, numPartitions=4).selectExpr(
        "if(id = 99, raise_error('on purpose'), 'y') AS word"
    )
    with pytest.raises(Exception, match="on purpose"):
        VersionedTable(spark, three_versions.path, optimize_write=False).append(
            failing_df
        )
    assert three_versions.resolve().version == 2
    assert_rows_equal(three_versions.read(), [("x",)])


def test_reader_snapshot_is_isolated_from_gold_overwrite(spark, three_versions):
    snapshot_df = three_versions.read()
    overwrite_gold(
        three_versions,
        create_df(spark, "a int, b string", [(1, "p"), (None, None)]),
        cluster_by=["a", "b"],
    )
    assert_rows_equal(snapshot_df, [("x",)])
    assert_rows_equal(three_versions.read(), [(1, "p"), (None, None)])


def test_write_from_stale_version_raises_commit_conflict(spark, three_versions):
    stale_commit = three_versions.resolve()
    VersionedTable(spark, three_versions.path).restore(0)
    with pytest.raises(CommitConflict):
        three_versions.rewrite(
            stale_commit,
            (),
            create_df(spark, "word string, _change_type string", []),
            "late",
        )
    assert three_versions.resolve().operation == "restore"


def test_reader_resolves_latest_version_for_any_history_length(spark, three_versions):
    reader = VersionedTable(spark, three_versions.path)
    for version in range(3, 20):
        three_versions.restore(0)
        assert VersionedTable(spark, three_versions.path).resolve().version == version
        assert version % 6 or reader.resolve().version == version


def test_rejects_out_of_order_commit_timestamp(spark, three_versions):
    with pytest.raises(CommitConflict):
        three_versions.overwrite(create_numbers_df(spark, 1), make_stamp(29))


def test_append_is_idempotent_per_writer_and_batch_id(spark, new_table):
    table = new_table()
    for value, writer, batch_id in [
        (1, "a", 0),
        (2, "a", 0),
        (3, "a", 1),
        (4, "a", 0),
        (5, "b", 0),
    ]:
        VersionedTable(spark, table.path).append(
            create_numbers_df(spark, value), Stamp(writer=writer, batch=batch_id)
        )
    assert_rows_equal(table.read(), [(1,), (3,), (5,)])


def test_schema_evolution_is_opt_in_and_does_not_rewrite_files(spark, new_table):
    table = new_table()
    table.append(create_df(spark, "n int, price decimal(5,2)", [(1, Decimal("1.25"))]))
    original_files = list_data_files(table)
    widened_df = create_df(
        spark,
        "price decimal(20,3), N bigint, note string",
        [(Decimal("2.125"), 2**40, "x")],
    )
    with pytest.raises(IncompatibleSchema, match="note is not a column"):
        table.append(widened_df)
    with pytest.raises(IncompatibleSchema, match="doesn't fit"):
        table.append(create_df(spark, "n string", [("1",)]), evolve_schema=True)
    assert table.append(widened_df, evolve_schema=True).version == 1
    assert_rows_equal(
        table.read(), [(1, Decimal("1.250"), None), (2**40, Decimal("2.125"), "x")]
    )
    assert table.read().filter("n = 1 AND price > 1").count() == 1
    assert table.read(0).dtypes == [("n", "int"), ("price", "decimal(5,2)")]
    assert original_files < list_data_files(table)


def test_replace_partitions_preserves_other_partitions(spark, new_table):
    table = new_table("part")
    schema = "part string, n int"
    table.append(
        create_df(spark, schema, [("a/b=c", 1), ("é %", 2), (None, 3), ("kept", 4)])
    )
    commit = table.replace_partitions(
        create_df(spark, schema, [("a/b=c", 5)]), [("a/b=c",), ("é %",), (None,)]
    )
    assert_rows_equal(table.read(), [("a/b=c", 5), ("kept", 4)])
    assert (commit.row_count, commit.stats.rows_deleted) == (2, 3)
    with pytest.raises(CommitConflict):
        table.replace_partitions(create_df(spark, schema, [("kept", 6)]), [("other",)])


def test_partition_values_with_glob_characters_are_read_literally(spark, new_table):
    table = new_table("part")
    rows = [("a*", 1), ("a{b,c}", 2), ("[a]", 3), ("ab", 4), ("_x", 5), ("a}", 6)]
    table.append(create_df(spark, "part string, n int", rows))
    assert_rows_equal(table.read(), rows)


def test_bronze_preserves_duplicates_and_adds_ingestion_metadata(spark, tmp_path):
    create_numbers_df(spark, 1, 1).coalesce(1).write.parquet(f"{tmp_path}/raw")
    bronze = bronze_table(spark, f"{tmp_path}/bronze")
    commit = append_bronze(
        bronze, spark.read.parquet(f"{tmp_path}/raw"), make_stamp(22)
    )
    assert commit.stats.rows_inserted == 2
    assert [segment.values["_ingest_date"] for segment in commit.segments] == [
        "2024-01-22"
    ]
    result = bronze.read().selectExpr(
        "n", "_ingest_timestamp", "_ingest_date", "_source_file LIKE '%/raw/part-%'"
    )
    assert_rows_equal(result, [(1, datetime(2024, 1, 22), date(2024, 1, 22), True)] * 2)


def test_bronze_accepts_new_columns_unless_schema_is_declared(spark, tmp_path):
    bronze = bronze_table(spark, f"{tmp_path}/bronze")
    declared_schema = StructType.fromDDL("n int, word string")
    append_bronze(bronze, create_numbers_df(spark, 1), schema=declared_schema)
    extended_df = create_df(spark, "n int, extra int", [(2, 3)])
    with pytest.raises(IncompatibleSchema):
        append_bronze(bronze, extended_df, schema=declared_schema)
    append_bronze(bronze, extended_df)
    assert_rows_equal(
        bronze.read().select("n", "word", "extra"), [(1, None, None), (2, None, 3)]
    )
