"""File layout: Z-order clustering for data skipping, and compaction of small files."""

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, VariantType

from millrace.functions.columns import quoted
from millrace.operators.ordered import with_preceding_aggregates
from millrace.session import estimate_size_bytes, create_local_dataframe, materialized
from millrace.sources.commits import (
    Commit,
    Segment,
    Stamp,
    folder_text,
    partition_value_strings,
)
from millrace.sources.versioned import CHANGE_TYPE, VersionedTable

TARGET_FILE_BYTES = 128 << 20
# Minimum number of Z-order cells per file, and minimum total number of quantiles across the columns.
CELLS_PER_FILE, MIN_QUANTILES = 16, 256
SAMPLES_PER_QUANTILE = 300
COMPACTED = "compacted"


def clustered_layout_name(columns: Sequence[str]) -> str:
    """Return the name of the layout produced by `apply_z_order`."""
    return f"cluster by {', '.join(columns)}"


def rank_bits(num_columns: int, num_files: int) -> int:
    """Return the bit width of each column's quantile rank for a Z-order curve split into `num_files` files."""
    required_bits = math.ceil(math.log2(CELLS_PER_FILE * num_files) / num_columns)
    return min(
        max(required_bits, int(math.log2(MIN_QUANTILES / num_columns))),
        63 // num_columns,
    )


def apply_z_order(
    df: DataFrame,
    columns: Sequence[str],
    row_count: int,
    num_files: int | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Repartition and sort rows in Z-order, so that every file covers a narrow range of each column.

    Z-values are computed from quantile ranks, which handles any atomic type and any skew. Ties are broken by the
    column values and then by a row hash, so that even one dominant combination is spread over evenly sized files.
    Without `num_files`, adaptive query execution chooses the file count.
    """
    bits = rank_bits(
        len(columns),
        num_files or 1 + min(row_count, estimate_size_bytes(df) // TARGET_FILE_BYTES),
    )
    with_z = df.selectExpr(
        "*",
        f"{_z_value_sql(df, columns, row_count, bits) if len(columns) > 1 else 0} AS _z",
    )
    atomic_fields = [
        f
        for f in df.schema
        if isinstance(f.dataType, AtomicType) and f.dataType != VariantType()
    ]
    sort_keys = [*map(quoted, partition_by), "_z", *map(quoted, columns)]
    range_keys = [
        *sort_keys,
        F.xxhash64(*[quoted(field.name) for field in atomic_fields]),
    ]
    partitioned = (
        with_z.repartitionByRange(num_files, *range_keys)
        if num_files
        else with_z.repartitionByRange(*range_keys)
    )
    return partitioned.sortWithinPartitions(*sort_keys).drop("_z")


def _z_value_sql(
    df: DataFrame, columns: Sequence[str], row_count: int, bits: int
) -> str:
    """Build SQL for a row's Z-value by interleaving the bits of its columns' quantile ranks. Nulls have rank 0."""
    num_cols = len(columns)

    def search_sql(col_idx: int, bounds: list[tuple[str, int]]) -> str:
        """Build a binary search of nested conditions whose leaves hold the rank bits in their interleaved positions."""
        if len(bounds) == 1:
            rank = bounds[0][1]
            return f"{sum((rank >> bit & 1) << (bit * num_cols + num_cols - 1 - col_idx) for bit in range(bits))}L"
        lower = bounds[: len(bounds) // 2]
        upper = bounds[len(bounds) // 2 :]
        return f"if({quoted(columns[col_idx])} >= {upper[0][0]}, {search_sql(col_idx, upper)}, {search_sql(col_idx, lower)})"

    rank_exprs = []
    for col_idx, quantiles in enumerate(
        _estimate_quantile_bounds(df, columns, row_count, 2**bits)
    ):
        # A value that spans several quantiles gets the middle rank.
        ranks = {
            bound: quantiles.index(bound) + quantiles.count(bound) // 2
            for bound in quantiles
        }
        rank_exprs.append(search_sql(col_idx, [("NULL", 0), *ranks.items()]))
    return " + ".join(rank_exprs)


def _estimate_quantile_bounds(
    df: DataFrame, columns: Sequence[str], row_count: int, num_bins: int
) -> list[list[str]]:
    """Return the lower bounds of each column's quantiles as SQL literals.

    The bounds come from a sample proportional to `num_bins`. Sampling affects only the layout, never the data.
    """
    sample = df.sample(
        min(1.0, num_bins * SAMPLES_PER_QUANTILE / max(row_count, 1)), seed=0
    )
    sorted_values = sample.agg(
        *[F.sort_array(F.collect_list(quoted(name))).alias(name) for name in columns]
    )
    bound_exprs = [
        f"transform(sequence(0, {num_bins - 1}), n -> hex(string(get({name}, int(n * size({name}) / {num_bins})))))"
        for name in map(quoted, columns)
    ]
    types = dict(df.dtypes)
    return [
        [
            f"cast(string(X'{value}') AS {types[name]})"
            for value in values
            if value is not None
        ]
        for name, values in zip(columns, sorted_values.selectExpr(*bound_exprs).first())
    ]


def cluster(
    table: VersionedTable,
    columns: Sequence[str],
    min_files: int = 1,
    target_file_bytes: int = TARGET_FILE_BYTES,
    stamp: Stamp = Stamp(),
    partitions: Iterable[Sequence] | None = None,
) -> Commit:
    """Rewrite a table, or only the given `partitions`, in Z-order, as a new version with the same rows.

    Segments already clustered on these columns are skipped; if all are, no version is created.
    """
    base = table.resolve()
    layout = clustered_layout_name(columns)
    selected = {segment for segment in base.segments if segment.layout != layout}
    if partitions is not None:
        requested = {tuple(map(folder_text, values)) for values in partitions}
        selected = {
            segment
            for segment in selected
            if segment.partition(base.partition_by) in requested
        }
    if base.segments and not selected:
        return base
    df = table.scan(selected, base.schema)
    unchanged = [segment for segment in base.segments if segment not in selected]
    num_files = max(min_files, _target_file_count(selected, target_file_bytes))
    df = apply_z_order(
        df,
        columns,
        df.count() if unchanged else base.row_count,
        num_files,
        base.partition_by,
    )
    return table.rewrite(
        base, unchanged, _with_null_change_type(df), "cluster", stamp, layout
    )


def estimate_lookup_cost(df: DataFrame, column: str) -> DataFrame:
    """Return a one-row summary of how well the source files of `df` support data skipping on `column`.

    A point lookup opens every file whose min/max range contains the value. `share_opened` is
    that fraction of the `files`, averaged over the column's `distinct_values`.
    """
    file_values = materialized(
        df.selectExpr(
            "_metadata.file_path AS file", f"{quoted(column)} AS value"
        ).distinct()
    )
    file_ranges = file_values.groupBy("file").agg(
        F.min("value").alias("low"), F.max("value").alias("high")
    )
    # Sweep line over the sorted values: a file's range opens at its minimum and closes after its maximum.
    endpoints = file_ranges.selectExpr(
        "stack(2, low, 1, 0, high, 0, 1) AS (value, opens, closes)"
    )
    events = endpoints.union(file_values.selectExpr("value", "0", "0")).filter(
        "value IS NOT NULL"
    )
    counts = events.groupBy("value").agg(
        F.sum("opens").alias("opens"), F.sum("closes").alias("closes")
    )
    cumulative = with_preceding_aggregates(
        counts, [], ["value"], sums={"still_open": F.expr("opens - closes")}
    )
    return (
        cumulative.agg(
            F.count("*").alias("distinct_values"),
            F.expr("avg(still_open + opens)").alias("opened"),
        )
        .withColumn("files", file_ranges.agg(F.count("*")).scalar())
        .selectExpr(
            "files", "distinct_values", "try_divide(opened, files) AS share_opened"
        )
    )


def compact(
    table: VersionedTable,
    min_surplus_files: int = 1,
    small_file_bytes: int = TARGET_FILE_BYTES // 2,
    target_file_bytes: int = TARGET_FILE_BYTES,
    stamp: Stamp = Stamp(),
) -> Commit:
    """Compact small files into larger ones, as a new version with the same rows.

    Skips segments whose files average at least `small_file_bytes`, and clustered segments with multiple files. A
    partition is rewritten only if that saves at least `min_surplus_files` files; if none is, no version is created.
    """
    base = table.resolve()
    candidates = defaultdict(list)
    for segment in base.segments:
        if segment.size < segment.files * small_file_bytes and not (
            segment.layout and segment.files > 1
        ):
            candidates[segment.partition(base.partition_by)].append(segment)

    selected, plan, num_tasks = set(), [], 0
    for partition, segments in candidates.items():
        num_files = _target_file_count(segments, target_file_bytes)
        if sum(segment.files for segment in segments) - num_files >= min_surplus_files:
            selected.update(segments)
            plan.append(
                {
                    "_partition": list(partition),
                    "_first_task": num_tasks,
                    "_files": num_files,
                }
            )
            num_tasks += num_files
    if not selected:
        return base

    # One row per rewritten partition, taken from the commit record: small enough to broadcast.
    plan = F.broadcast(
        create_local_dataframe(
            table.spark, plan, "_partition array<string>, _first_task int, _files int"
        )
    )
    df = table.scan(selected, base.schema).withColumns(
        {
            "_partition": partition_value_strings(base.partition_by),
            "_file": F.hash("_metadata.file_path"),
        }
    )
    binned = df.join(plan, "_partition").repartitionById(
        num_tasks, F.expr("_first_task + pmod(_file, _files)")
    )
    df = binned.selectExpr(*map(quoted, base.schema.names))
    unchanged = [segment for segment in base.segments if segment not in selected]
    return table.rewrite(
        base, unchanged, _with_null_change_type(df), "compact", stamp, COMPACTED
    )


def _target_file_count(segments: Iterable[Segment], target_file_bytes: int) -> int:
    return max(
        1, math.ceil(sum(segment.size for segment in segments) / target_file_bytes)
    )


def _with_null_change_type(df: DataFrame) -> DataFrame:
    return df.withColumn(CHANGE_TYPE, F.lit(None).cast("string"))
