import random
from collections import Counter, namedtuple
from dataclasses import replace
from pathlib import Path

import pytest

from millrace import MergeSpec, VersionedTable, merge_into, upsert_silver
from millrace.errors import (
    AmbiguousSource,
    NullKeys,
    IncompatibleSchema,
    VersionNotAvailable,
)
from millrace.operators import reach
from millrace.operators.merge import append_new, merge, prepared
from millrace.sources import versioned
from tests.support import (
    assert_rows_equal,
    with_read_counter,
    list_data_files,
    get_input_files,
    create_df,
    get_physical_plan,
)

SCHEMA = "id int, part string, seq int, text string, amount int"
Item = namedtuple("Item", "id part seq text amount")
UPSERT_SPEC = MergeSpec(["id", "part"], order_by=["seq"])
MERGE_SPECS = {
    "upsert": UPSERT_SPEC,
    "keep_newer": replace(UPSERT_SPEC, keep_newer=True),
    "subset": replace(UPSERT_SPEC, update_columns=["amount"]),
    "insert_only": replace(UPSERT_SPEC, update_columns=[]),
    "update_only": replace(UPSERT_SPEC, insert=False),
    "delete_matched": replace(UPSERT_SPEC, delete_matched=True),
    "delete_when": replace(UPSERT_SPEC, delete_when="text = 'gone'"),
    "null_safe": replace(UPSERT_SPEC, null_safe=True),
}


def generate_batches(null_keys: bool) -> list[list[Item]]:
    rng, nulls = random.Random(1), [None] * null_keys
    ids = [*range(12), *nulls]
    partitions = ["a", "b c'%", *nulls]
    items = [
        Item(
            rng.choice(ids),
            rng.choice(partitions),
            seq,
            rng.choice(["x", "gone", None]),
            rng.choice([seq, None]),
        )
        for seq in rng.sample(range(60), 60)
    ]
    return [items[:30], items[30:]]


def apply_reference_merge(
    target: dict, batch: list[Item], spec: MergeSpec
) -> list[tuple]:
    """Merge `batch` into `target` in place and return the expected change feed."""
    changes = []
    for key, new in {
        item[:2]: item for item in sorted(batch, key=lambda item: item.seq)
    }.items():
        old = target.get(key)
        is_delete = spec.delete_when and new.text == "gone"
        if old is None:
            if spec.insert and not is_delete:
                target[key] = new
                changes.append((*new, "insert"))
        elif spec.keep_newer and new.seq <= old.seq:
            continue
        elif is_delete or spec.delete_matched:
            changes.append((*target.pop(key), "delete"))
        elif spec.update_columns != []:
            target[key] = old._replace(
                **{
                    name: getattr(new, name)
                    for name in spec.update_columns or Item._fields
                }
            )
            changes += [(*old, "update_preimage"), (*target[key], "update_postimage")]
    return changes


@pytest.mark.parametrize("spec", MERGE_SPECS.values(), ids=MERGE_SPECS)
def test_rows_change_feed_and_stats_match_reference_merge(
    spark, new_table, strategy, spec
):
    table = new_table("part", change_feed=True, optimize_write=False)
    expected = {}
    first_batch, second_batch = generate_batches(spec.null_safe)
    apply_reference_merge(expected, first_batch, UPSERT_SPEC)
    table.append(create_df(spark, SCHEMA, expected.values()))

    commit = merge_into(table, create_df(spark, SCHEMA, second_batch * 2), spec)
    changes = apply_reference_merge(expected, second_batch, spec)
    reopened = VersionedTable(spark, table.path)
    counts = Counter(row[-1] for row in changes)
    stats = commit.stats
    assert_rows_equal(reopened.read(), expected.values())
    assert_rows_equal(
        reopened.changes(1).select(*Item._fields, "_change_type"), changes
    )
    assert (stats.rows_inserted, stats.rows_deleted) == (
        counts["insert"],
        counts["delete"],
    )
    assert (stats.rows_updated, commit.row_count) == (
        counts["update_postimage"],
        len(expected),
    )


def test_replaying_batch_is_idempotent(spark, new_table, strategy):
    table = new_table()
    expected = {}
    spec = MERGE_SPECS["null_safe"]
    first_batch, second_batch = generate_batches(null_keys=True)
    for batch in (first_batch, second_batch, second_batch, []):
        merge_into(table, create_df(spark, SCHEMA, batch), spec)
        apply_reference_merge(expected, batch, spec)
    assert_rows_equal(table.read(), expected.values())
    assert_rows_equal(table.read(1), expected.values())


@pytest.mark.parametrize("null_safe", [False, True])
def test_initial_load_reads_source_once(spark, new_table, null_safe):
    spec = replace(UPSERT_SPEC, null_safe=null_safe)
    for batch in (generate_batches(null_safe)[0] * 2, []):
        table, expected = new_table("part"), {}
        source_df, rows_read = with_read_counter(create_df(spark, SCHEMA, batch))
        commit = merge_into(table, source_df, spec)
        apply_reference_merge(expected, batch, spec)
        assert (rows_read.value, commit.operation, commit.row_count) == (
            len(batch),
            "create",
            len(expected),
        )
        assert_rows_equal(table.read(), expected.values())


@pytest.mark.parametrize(
    "spec",
    [
        UPSERT_SPEC,
        MERGE_SPECS["update_only"],
        MERGE_SPECS["delete_when"],
        MergeSpec(UPSERT_SPEC.keys),
    ],
)
@pytest.mark.parametrize("key", [(None, "a"), (1, None)])
def test_initial_load_with_null_keys_leaves_no_table_or_files(
    spark, new_table, spec, key
):
    table = new_table("part")
    batch = [(1, "", 0, "x", 1), (*key, 1, "x", 1), (*key, 2, "gone", 1)]
    with pytest.raises(NullKeys, match="2 source rows"):
        merge_into(table, create_df(spark, SCHEMA, batch), spec)
    assert not table.exists() and not list_data_files(table)


def test_prepared_source_with_duplicates_and_null_keys_is_read_once_across_merges(
    spark, new_table, strategy
):
    table = new_table("part")
    expected = {}
    spec = MERGE_SPECS["null_safe"]
    first_batch, second_batch = generate_batches(null_keys=True)
    second_batch_specs = [
        replace(spec, keep_newer=True),
        replace(spec, delete_matched=True),
    ]
    for batch, specs in [
        (first_batch, [spec]),
        (second_batch * 2, second_batch_specs),
        ([], [spec]),
    ]:
        source_df, rows_read = with_read_counter(create_df(spark, SCHEMA, batch))
        with prepared(table, source_df, spec) as source:
            for merge_spec in specs:
                merge_into(table, source, merge_spec)
                apply_reference_merge(expected, batch, merge_spec)
                assert_rows_equal(table.read(), expected.values())
        assert rows_read.value == len(batch) and not source.rows.storageLevel.useDisk


def test_prepared_source_is_not_reshuffled_or_cached_in_memory(spark, new_table):
    table = new_table()
    spec = MergeSpec(["id"], order_by=["seq"])
    source_df = spark.range(100).selectExpr("id % 50 AS id", "id AS seq")
    merge_into(table, source_df, spec)
    with prepared(table, source_df, spec) as source:
        plan_above_cache = get_physical_plan(
            merge(table.read(), source.rows, spec)
        ).partition("InMemoryRelation")[0]
        assert (
            plan_above_cache.count("Exchange") == 1
            and not source.rows.storageLevel.useMemory
        )


def test_merge_rejects_prepared_source_with_null_keys_or_mismatched_config(
    spark, new_table
):
    table = new_table("part")
    with prepared(
        table, create_df(spark, SCHEMA, [(None, "a", 1, "x", 1)]), UPSERT_SPEC
    ) as source:
        with pytest.raises(NullKeys):
            merge_into(table, source, UPSERT_SPEC)
        for target, spec in [
            (table, replace(UPSERT_SPEC, keys=["id"])),
            (table, replace(UPSERT_SPEC, order_by=["amount"])),
            (new_table(), UPSERT_SPEC),
        ]:
            with pytest.raises(ValueError, match="prepared for other"):
                merge_into(target, source, spec)
    assert not table.exists()


def test_only_partitions_with_a_source_key_are_rewritten(spark, new_table):
    table = new_table("part")
    merge_into(
        table,
        create_df(spark, SCHEMA, [(1, "a", 0, "x", 1), (1, "b", 0, "x", 1)]),
        UPSERT_SPEC,
    )
    merge_into(table, create_df(spark, SCHEMA, [(1, "b", 1, "y", 2)]), UPSERT_SPEC)
    (unchanged_file,) = get_input_files(table.read(0)) & get_input_files(table.read(1))
    assert "part=a" in unchanged_file


def test_stale_batch_leaves_no_new_files(spark, new_table, strategy):
    table = new_table("part")
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    source_df = create_df(spark, SCHEMA, generate_batches(null_keys=False)[0])
    first_commit = merge_into(table, source_df, MERGE_SPECS["keep_newer"])
    files_before = list_data_files(table) | set(checkpoint_dir.iterdir())
    replay_commit = merge_into(table, source_df, MERGE_SPECS["keep_newer"])
    assert (replay_commit.segments, replay_commit.stats.files_written) == (
        first_commit.segments,
        0,
    )
    assert list_data_files(table) | set(checkpoint_dir.iterdir()) == files_before


def test_empty_and_null_partition_values_remain_distinct_on_replay(
    spark, new_table, strategy
):
    table = new_table("part")
    partitions = ["", None, "~", "a~", "__HIVE_DEFAULT_PARTITION__"]
    rows = [(1, partition, 0, "x", 1) for partition in partitions]
    for _ in range(2):
        merge_into(table, create_df(spark, SCHEMA, rows), MERGE_SPECS["null_safe"])
    assert_rows_equal(table.read(), rows)
    table.replace_partitions(create_df(spark, SCHEMA, []), [("",)])
    assert_rows_equal(table.read(), rows[1:])


def test_only_matching_segments_are_rewritten_in_large_partitions(
    spark, new_table, monkeypatch
):
    monkeypatch.setattr(reach, "UNSEARCHED_BYTES", 0)
    monkeypatch.setattr(versioned, "TASKS_PER_SEGMENT", 1)
    table = new_table(optimize_write=False)
    table.append(spark.range(80, numPartitions=8).selectExpr("id", "0 AS amount"))
    for updated_id in (5, 75):
        merge_into(
            table,
            create_df(spark, "id bigint, amount int", [(updated_id, 1)]),
            MergeSpec(["id"]),
        )
    assert len(get_input_files(table.read(0)) & get_input_files(table.read())) == 6
    assert_rows_equal(
        table.read(), [(row_id, int(row_id in (5, 75))) for row_id in range(80)]
    )
    assert_rows_equal(table.read(0), [(row_id, 0) for row_id in range(80)])


def test_merge_rejects_conflicting_rows_but_allows_exact_duplicates(spark, new_table):
    table = new_table()
    spec = MergeSpec(["id", "part"])
    duplicates = [(1, "a", 0, "x", 1)] * 2
    conflicts = [(2, "a", 0, "x", 1), (2, "a", 0, "y", 1)]
    merge_into(table, create_df(spark, SCHEMA, duplicates), spec)
    with pytest.raises(AmbiguousSource) as exc_info:
        merge_into(table, create_df(spark, SCHEMA, duplicates + conflicts), spec)
    assert_rows_equal(exc_info.value.keys, [(2, "a")])
    assert table.resolve().version == 0
    assert_rows_equal(table.read(), duplicates[:1])


@pytest.mark.parametrize("partition_by", [[], ["part"]])
def test_null_keys_raise_or_are_quarantined_once(spark, new_table, partition_by):
    table = new_table()
    rejects = new_table(*partition_by)
    valid_row = (1, "a", 0, "x", 1)
    null_key_row = (None, "a", 1, "x", 1)
    source_df = create_df(spark, SCHEMA, [valid_row, null_key_row, null_key_row])
    with pytest.raises(NullKeys):
        upsert_silver(table, source_df, UPSERT_SPEC)
    assert not table.exists()
    for _ in range(2):
        upsert_silver(table, source_df, UPSERT_SPEC, rejects=rejects)
    assert_rows_equal(table.read(), [valid_row])
    assert_rows_equal(rejects.read(), [null_key_row])


def test_schema_evolution_allows_widened_added_and_missing_columns_only(
    spark, new_table, strategy
):
    table = new_table(change_feed=False)
    spec = MergeSpec(["id"], evolve_schema=True)
    merge_into(
        table,
        create_df(spark, "id int, amount int, text string", [(1, 1, "x"), (2, 2, "y")]),
        spec,
    )
    with pytest.raises(IncompatibleSchema):
        merge_into(table, create_df(spark, "id int, amount string", [(1, "1")]), spec)
    commit = merge_into(
        table,
        create_df(spark, "id int, amount bigint, `a.b` string", [(1, 2**40, "new")]),
        spec,
    )
    assert commit.version == 1
    assert_rows_equal(table.read(), [(1, 2**40, "x", "new"), (2, 2, "y", None)])
    with pytest.raises(VersionNotAvailable, match="no change feed"):
        table.changes(1)


def test_append_new_inserts_all_rows_for_new_keys_only(spark, new_table, strategy):
    table = new_table()
    schema = "file bigint, line int"
    append_new(
        table, create_df(spark, schema, [(-(2**63), 1), (1, 1), (1, 2)]), ["file"]
    )
    append_new(
        table,
        create_df(spark, schema, [(-(2**63), 2), (1, 3), (2, 1), (2, 2)]),
        ["file"],
    )
    assert_rows_equal(table.read(), [(-(2**63), 1), (1, 1), (1, 2), (2, 1), (2, 2)])


@pytest.mark.parametrize(
    "options",
    [
        {"keys": []},
        {"keys": "id"},
        {"keep_newer": True},
        {"delete_matched": True, "update_columns": ["text"]},
    ],
)
def test_merge_spec_rejects_invalid_options(options):
    with pytest.raises(ValueError):
        MergeSpec(**{"keys": ["id"], **options})
