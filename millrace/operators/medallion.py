"""Writers for the medallion layers: append to Bronze, upsert into Silver and overwrite Gold."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.functions.columns import all_not_null, non_empty
from millrace.functions.times import timestamp_literal, utc_now
from millrace.operators.layout import clustered_layout_name, compact, apply_z_order
from millrace.operators.merge import MergeSpec, merge_into
from millrace.operators.reach import Reach
from millrace.session import run_concurrently, scratch
from millrace.sources.commits import Commit, Stamp
from millrace.sources.table_schema import conform_to_schema, reconcile_schema
from millrace.sources.versioned import VersionedTable

# With `auto_compact`, a partition is compacted once that would eliminate this many files below this size. The
# threshold is well below the file size of a bulk write, so those files are never rewritten immediately.
AUTO_COMPACT_SURPLUS_FILES = 50
AUTO_COMPACT_FILE_BYTES = 4 << 20


def bronze_table(
    spark: SparkSession, path: str, auto_compact: bool | None = None
) -> VersionedTable:
    """Return a table partitioned by ingestion date. Each batch has one date, so it is written without a shuffle."""
    return VersionedTable(
        spark,
        path,
        partition_by=["_ingest_date"],
        auto_compact=auto_compact,
        optimize_write=False,
    )


def with_source_file(rows: DataFrame) -> DataFrame:
    """Add `_source_file`, the file that each row was read from, unless the column already exists."""
    if "_source_file" in rows.columns:
        return rows
    return rows.withColumn("_source_file", non_empty(F.input_file_name()))


def append_bronze(
    table: VersionedTable,
    rows: DataFrame,
    stamp: Stamp = Stamp(),
    schema: StructType | None = None,
) -> Commit:
    """Append raw rows, adding `_source_file`, `_ingest_timestamp` and `_ingest_date`.

    Schema evolution is allowed unless a `schema` is declared, in which case a batch that would change it is rejected.
    """
    rows = with_source_file(rows)
    if schema is not None:
        declared_schema = StructType([*schema, rows.schema["_source_file"]])
        rows = conform_to_schema(
            rows, reconcile_schema(declared_schema, rows.schema, evolve=False)
        )
    ingest_time = timestamp_literal(stamp.at or utc_now())
    with_metadata = rows.withColumns(
        {"_ingest_timestamp": ingest_time, "_ingest_date": ingest_time.cast("date")}
    )
    return auto_compacted(
        table, table.append(with_metadata, stamp, evolve_schema=schema is None)
    )


def upsert_silver(
    table: VersionedTable,
    rows: DataFrame,
    spec: MergeSpec,
    stamp: Stamp = Stamp(),
    rejects: VersionedTable | None = None,
) -> Commit:
    """Upsert a batch into Silver, creating the table if it doesn't exist.

    Rows with a null in any key column go to `rejects`, deduplicated within and across batches. Only the matching
    partitions of a partitioned reject table are scanned. Without a reject table, null keys fail the merge unless
    `spec` is null-safe. Columns used only to partition the reject table are not written to Silver.
    """
    if rejects is None:
        return auto_compacted(table, merge_into(table, rows, spec, stamp))
    has_key = all_not_null(spec.keys)
    reject_only_cols = set(rejects.partition_by) - {*spec.keys, *table.partition_by}
    commit, _ = run_concurrently(
        table.spark,
        lambda: upsert_silver(
            table, rows.filter(has_key).drop(*reject_only_cols), spec, stamp
        ),
        lambda: _append_rejects(rejects, rows.filter(~has_key).distinct(), stamp),
    )
    return commit


def _append_rejects(rejects: VersionedTable, rows: DataFrame, stamp: Stamp) -> Commit:
    if base := rejects.commits.latest():
        schema = reconcile_schema(base.schema, rows.schema, evolve=True)
        segments = base.segments
        if base.partition_by:
            segments = Reach.of(rows, base.partition_by, base.partition_by).segments(
                base
            )
        rows = conform_to_schema(rows, schema).subtract(rejects.scan(segments, schema))
    return rejects.append(rows, stamp, evolve_schema=True)


def overwrite_gold(
    table: VersionedTable,
    rows: DataFrame,
    cluster_by: Sequence[str] = (),
    stamp: Stamp = Stamp(),
) -> Commit:
    """Replace a table's data and schema in one commit, with the files Z-ordered on `cluster_by`."""
    if not cluster_by or table.has_applied(stamp):
        return table.overwrite(rows, stamp)
    with scratch(table.spark) as materialize:
        rows = materialize(rows)
        clustered = apply_z_order(
            rows, cluster_by, rows.count(), partition_by=table.partition_by
        )
        return table.overwrite(clustered, stamp, clustered_layout_name(cluster_by))


def auto_compacted(table: VersionedTable, commit: Commit) -> Commit:
    """Compact the small files left by frequent writes if auto-compaction is enabled, then return `commit` unchanged."""
    if commit.auto_compact:
        compact(
            table,
            AUTO_COMPACT_SURPLUS_FILES,
            AUTO_COMPACT_FILE_BYTES,
            stamp=Stamp(at=commit.committed_at),
        )
    return commit
