"""Idempotent MERGE (update, insert and delete by key), implemented as a join."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from functools import partial

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.errors import AmbiguousSource, NullKeys, IncompatibleSchema
from millrace.functions.columns import quoted, join_condition
from millrace.operators.dedup import latest_per_key, find_duplicate_keys
from millrace.operators.reach import Reach, worth_searching
from millrace.session import fits_broadcast, overridden, scratch
from millrace.sources.commits import Commit, Stamp
from millrace.sources.table_schema import conform_to_schema, reconcile_schema
from millrace.sources.versioned import (
    CHANGE_TYPE,
    SEGMENT,
    VersionedTable,
    with_change_type,
)

PREPARED_SOURCE_SETTINGS = {
    # Keep the cached rows partitioned by key so that merges don't shuffle them again.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "false",
    # Compressing the cached columns takes about as long as repeating the deduplication.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}


@dataclass(frozen=True)
class MergeSpec:
    """Configuration for merging source rows into a target.

    keys:            merge key columns, which uniquely identify a row.
    order_by:        columns used to pick the latest source row per key. If empty, exact duplicates are
                     dropped and conflicting rows raise an error.
    keep_newer:      also compare against the target by `order_by`, so stale source rows can't overwrite it.
    update_columns:  columns to update on a match. None updates all source columns; empty updates none.
    insert:          whether to insert unmatched source rows.
    delete_matched:  delete matched rows instead of updating them.
    delete_when:     a SQL condition that marks source rows as deletes. These rows are never inserted.
    null_safe:       compare keys with null-safe equality. Otherwise null keys are rejected.
    evolve_schema:   allow the source to add columns and widen types.
    """

    keys: Sequence[str]
    order_by: Sequence[str] = ()
    keep_newer: bool = False
    update_columns: Sequence[str] | None = None
    insert: bool = True
    delete_matched: bool = False
    delete_when: str | None = None
    null_safe: bool = False
    evolve_schema: bool = False

    def __post_init__(self):
        if not self.keys or isinstance(self.keys, str):
            raise ValueError("keys must be a non-empty list of column names")
        if self.keep_newer and not self.order_by:
            raise ValueError("keep_newer needs order_by")
        if self.delete_matched and self.update_columns:
            raise ValueError("a match can be updated or deleted, not both")


def merge(target: DataFrame, source: DataFrame, spec: MergeSpec) -> DataFrame:
    """Return the merged rows, tagged with their change type. Both inputs must have one row per key.

    `_change_type` is null for unchanged rows. Each update produces a pre-image and a post-image row.
    """
    schema = reconcile_schema(target.schema, source.schema, spec.evolve_schema)
    source_columns = {name.lower() for name in source.columns}
    update_columns = (
        source_columns
        if spec.update_columns is None
        else {name.lower() for name in spec.update_columns}
    )
    if missing_columns := update_columns - source_columns:
        raise IncompatibleSchema(
            f"the source lacks the update columns {sorted(missing_columns)}"
        )
    old = (
        conform_to_schema(target, schema)
        .selectExpr("*", "true AS _stored")
        .alias("old")
    )
    new = conform_to_schema(source, schema).selectExpr(
        "*", f"({spec.delete_when or 'false'}) <=> true AS _deletes"
    )
    joined = old.join(
        new.alias("new"),
        join_condition("old", "new", spec.keys, spec.null_safe),
        "full",
    )

    def build_column_sql(name: str) -> str:
        change_types = (
            "'insert', 'update_postimage'"
            if name.lower() in update_columns
            else "'insert'"
        )
        return f"if({CHANGE_TYPE} IN ({change_types}), new.{quoted(name)}, old.{quoted(name)}) {quoted(name)}"

    tagged = joined.selectExpr(
        "*", f"explode({_change_types_sql(spec)}) AS {CHANGE_TYPE}"
    )
    return tagged.selectExpr(*map(build_column_sql, schema.names), CHANGE_TYPE)


def _is_stale_sql(spec: MergeSpec) -> str:
    """Build a SQL predicate that is true when source row `new` is stale relative to target row `old`."""
    new, old = (
        ", ".join(f"{side}.{quoted(name)}" for name in spec.order_by)
        for side in ("new", "old")
    )
    return f"struct({new}) <= struct({old})" if spec.keep_newer else "false"


def _change_types_sql(spec: MergeSpec) -> str:
    updates_enabled = spec.update_columns is None or len(spec.update_columns) > 0
    return f"""CASE
        WHEN old._stored IS NULL THEN if({spec.insert} AND NOT new._deletes, array('insert'), array())
        WHEN new._deletes IS NULL OR {_is_stale_sql(spec)} THEN array(NULL)
        WHEN new._deletes OR {spec.delete_matched} THEN array('delete')
        WHEN {updates_enabled} THEN array('update_preimage', 'update_postimage')
        ELSE array(NULL) END"""


@dataclass(frozen=True)
class PreparedSource:
    """A source deduplicated by key using `order_by`, together with its key statistics (`reach`)."""

    rows: DataFrame
    order_by: Sequence[str]
    reach: Reach

    def suits(self, table: VersionedTable, spec: MergeSpec) -> bool:
        matches_spec = (list(self.reach.keys), list(self.order_by)) == (
            list(spec.keys),
            list(spec.order_by),
        )
        return matches_spec and set(self.reach.partition_keys) <= set(
            table.partition_by
        )


@contextmanager
def prepared(
    table: VersionedTable, source: DataFrame, spec: MergeSpec
) -> Iterator[PreparedSource]:
    """Deduplicate and cache `source` for reuse by merges that share the `keys` and `order_by` of `spec`.

    Rows are persisted to executor disk until the context exits. As with shuffle files, lost partitions are recomputed.
    """
    rows = _deduplicate_source(source, spec)
    with overridden(rows.sparkSession, PREPARED_SOURCE_SETTINGS):
        rows.persist(StorageLevel.DISK_ONLY)
    try:
        yield PreparedSource(
            rows, spec.order_by, Reach.of(rows, spec.keys, table.partition_by)
        )
    finally:
        rows.unpersist()


def merge_into(
    table: VersionedTable,
    source: DataFrame | PreparedSource,
    spec: MergeSpec,
    stamp: Stamp = Stamp(),
) -> Commit:
    """Merge `source` into a table in a single commit, creating the table if it doesn't exist.

    `source` must be deterministic, and may be evaluated more than once unless it comes from `prepared`. See
    `rewrite_matches` for which segments are rewritten.
    """
    if table.has_applied(stamp):
        return table.resolve()
    base = table.commits.latest()
    is_prepared = isinstance(source, PreparedSource)
    if is_prepared and not source.suits(table, spec):
        raise ValueError(
            "the source was prepared for other keys, another order or other partitions"
        )
    if base is None and not is_prepared and _inserts_all_new_keys(spec):
        # An initial load has nothing to match, so the write checks for null keys. Collect key stats only if it fails.
        with suppress(NullKeys):
            not_null = () if spec.null_safe else spec.keys
            return table.append(
                _deduplicate_source(source, spec),
                stamp.labelled("create"),
                not_null=not_null,
            )
    reach = (
        source.reach if is_prepared else Reach.of(source, spec.keys, table.partition_by)
    )
    if reach.null_keys and not spec.null_safe:
        raise NullKeys(
            f"{reach.null_keys} source rows have a null in {list(spec.keys)}"
        )
    source = source.rows if is_prepared else _deduplicate_source(source, spec)
    if base is None:
        inserts = source.filter(
            f"{spec.insert} AND NOT (({spec.delete_when or 'false'}) <=> true)"
        )
        return table.append(inserts, stamp.labelled("create"))
    return rewrite_matches(
        table, base, source, spec, reach, partial(merge, spec=spec), stamp
    )


def _inserts_all_new_keys(spec: MergeSpec) -> bool:
    """Return whether every unmatched key is inserted, with none filtered out or rejected as ambiguous."""
    return spec.insert and not spec.delete_when and bool(spec.order_by)


def rewrite_matches(
    table: VersionedTable,
    base: Commit,
    source: DataFrame,
    spec: MergeSpec,
    reach: Reach,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    stamp: Stamp,
) -> Commit:
    """Commit the result of `merge_fn(target, source)`, which must tag rows with a change type as `merge` does.

    Only partitions in `reach` are read. If they are large, only segments with changed rows are rewritten, and
    if the changed keys can be broadcast, unchanged rows in those segments skip the shuffle. These optimizations
    don't affect the resulting rows, statistics or change feed.
    """
    schema = reconcile_schema(base.schema, source.schema, spec.evolve_schema)
    segments = set(reach.segments(base))

    def commit(replaced: set, tagged: DataFrame) -> Commit:
        return table.rewrite(
            base,
            [s for s in base.segments if s not in replaced],
            tagged,
            "merge",
            stamp,
        )

    if not worth_searching(segments):
        return commit(
            segments,
            _repartition_for_write(
                table, merge_fn(table.scan(segments, schema), source)
            ),
        )

    condition = join_condition("old", "new", spec.keys, spec.null_safe)
    with scratch(table.spark) as materialize:
        source = source if source.is_cached else materialize(source)
        source_keys = (
            conform_to_schema(source, schema)
            .select(*map(quoted, {*spec.keys, *spec.order_by}))
            .alias("new")
        )
        candidates = (
            table.scan_located(segments, schema).filter(reach.key_range).alias("old")
        )
        matches = materialize(
            candidates.join(
                F.broadcast(source_keys) if reach.is_small else source_keys, condition
            ).selectExpr(
                *[f"old.{quoted(key)}" for key in spec.keys],
                SEGMENT,
                f"{_is_stale_sql(spec)} AS _stale",
            )
        )
        fresh_matches = matches.filter("NOT _stale")
        addresses = {
            tuple(address)
            for (address,) in fresh_matches.select(SEGMENT).distinct().collect()
        }
        affected_segments = {
            segment for segment in segments if segment.address in addresses
        }
        target = table.scan(affected_segments, schema).alias("old")
        if spec.keep_newer:
            source = source.alias("new").join(
                matches.filter("_stale").alias("old"), condition, "anti"
            )

        changed_keys = fresh_matches.select(*map(quoted, spec.keys))
        if not (reach.is_small or fits_broadcast(changed_keys)):
            return commit(
                affected_segments,
                _repartition_for_write(table, merge_fn(target, source)),
            )
        changed_keys = F.broadcast(changed_keys).alias("new")
        changed = _repartition_for_write(
            table, merge_fn(target.join(changed_keys, condition, "semi"), source)
        )
        unchanged = conform_to_schema(
            target.join(changed_keys, condition, "anti"), with_change_type(schema)
        )
        return commit(affected_segments, unchanged.unionByName(changed))


def _repartition_for_write(table: VersionedTable, merged: DataFrame) -> DataFrame:
    """Repartition only for partitioned tables, since the join has already distributed the rows evenly."""
    return table.arranged(merged) if table.partition_by else merged


def append_new(
    table: VersionedTable,
    rows: DataFrame,
    keys: Sequence[str],
    stamp: Stamp = Stamp(),
    drop_copies: bool = False,
) -> Commit:
    """Append rows whose non-null key is not yet in the table. The table is the dedup state, so keys never expire.

    Input rows that share a key, such as the lines of one file, are all appended. Set `drop_copies` to drop
    exact duplicates.
    """
    if table.has_applied(stamp):
        return table.resolve()
    base = table.commits.latest()
    new_rows = rows.distinct() if drop_copies else rows
    if base is not None and base.row_count and set(keys) <= set(base.schema.names):
        reach = Reach.of(rows, keys, table.partition_by)
        condition = join_condition("old", "new", keys)
        existing = (
            table.scan(reach.segments(base), base.schema)
            .filter(reach.key_range)
            .alias("old")
        )
        if reach.is_small and worth_searching(reach.segments(base)):
            existing = existing.join(reach.key_side(), condition, "semi")
        new_rows = new_rows.alias("new").join(existing, condition, "anti")
    return table.append(new_rows, stamp, evolve_schema=True)


def _deduplicate_source(source: DataFrame, spec: MergeSpec) -> DataFrame:
    if spec.order_by:
        return latest_per_key(source, spec.keys, spec.order_by)
    source = source.distinct()
    duplicate_keys = find_duplicate_keys(source, spec.keys)
    if not duplicate_keys.isEmpty():
        raise AmbiguousSource(
            f"several source rows share a value of {list(spec.keys)}", duplicate_keys
        )
    return source
