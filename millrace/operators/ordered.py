"""Ordered per-key computations that tolerate heavy key skew.

A plain window sends all rows of a key to one task. These operators split each key's rows into
ranges, process the ranges in parallel, and combine the results using one summary row per range.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.columns import as_column, zero_if_null, quoted, join_condition
from millrace.operators.hot_keys import build_hot_key_condition
from millrace.session import checkpoint_dataframe, fits_auto_broadcast

# Maximum number of rows per key to process in a single task.
ROWS_PER_TASK = 1_000_000


def with_preceding_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    sums: Mapping[str, Column | str] | None = None,
    maxima: Mapping[str, Column | str] | None = None,
) -> DataFrame:
    """Add running aggregates per key, ordered by `order_by` and excluding the current row.

    Sums are 0 and maxima are null for a key's first row. Sum a literal 1 to get a zero-based row number, or
    take the maximum of a struct that starts with the ordering columns to get the previous row.
    """
    sums, maxima = sums or {}, maxima or {}
    aggregates = {name: (F.sum, value) for name, value in sums.items()}
    aggregates |= {name: (F.max, value) for name, value in maxima.items()}

    def apply_window(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        aggregated = df.withColumns(
            {
                name: agg_fn(value).over(window)
                for name, (agg_fn, value) in aggregates.items()
            }
        )
        return aggregated.withColumns({name: zero_if_null(name) for name in sums})

    if _all_keys_fit_in_task(rows, keys):
        return apply_window(rows, keys)

    # Range boundaries are sampled, so checkpoint to ensure both uses below see the same partitioning.
    ranged = checkpoint_dataframe(
        rows.repartitionByRange(*keys, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    range_keys = [*keys, "_range"]
    preceding_ranges = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggs = (
        ranged.groupBy(*range_keys)
        .agg(
            *[agg_fn(value).alias(name) for name, (agg_fn, value) in aggregates.items()]
        )
        .select(
            *range_keys,
            F.count("*").over(preceding_ranges).alias("_earlier_pieces"),
            *[
                agg_fn(name).over(preceding_ranges).alias(name)
                for name, (agg_fn, _) in aggregates.items()
            ],
        )
        .filter("_earlier_pieces > 0")
    )
    # Send each range to its own task. Hash partitioning could put several large ranges in the same one.
    local_aggs = apply_window(
        ranged.repartitionById(max(1, ranged.rdd.getNumPartitions()), "_range"),
        range_keys,
    )
    # Only the first key in a range can continue from an earlier range, so `prefix_aggs` has fewer rows than
    # there are shuffle partitions and is safe to broadcast.
    joined = local_aggs.alias("own").join(
        F.broadcast(prefix_aggs).alias("carried"),
        join_condition("own", "carried", range_keys, null_safe=True),
        "left",
    )
    return joined.selectExpr(
        *[f"own.{quoted(name)}" for name in rows.columns],
        *[f"own.{name} + coalesce(carried.{name}, 0) AS {name}" for name in sums],
        *[f"greatest(own.{name}, carried.{name}) AS {name}" for name in maxima],
    )


def _all_keys_fit_in_task(rows: DataFrame, keys: Sequence[str]) -> bool:
    """Return True only if a cheap check rules out hot keys: the input is tiny, or is cached and can be counted."""
    if fits_auto_broadcast(rows):
        return True
    return rows.is_cached and build_hot_key_condition(rows, keys, ROWS_PER_TASK) is None


def as_of_join(
    rows: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    time: str,
    valid_from: str,
    state: Column,
    name: str,
) -> DataFrame:
    """Add column `name` with the maximum `state` in `history` for each row's key where `valid_from <= time`.

    Uses a union and sort instead of a range join. Rows with a null key or time get a null result.
    """
    right = (
        history.select(*keys, F.col(valid_from).alias("_at"), state.alias("_state"))
        .dropna()
        .distinct()
    )
    left = rows.withColumns(
        {"_at": F.col(time), "_asks": F.lit(True), "_tie": F.xxhash64(*rows.columns)}
    )
    # Nulls sort first, so history rows (null `_asks`) precede input rows with the same timestamp.
    combined = left.unionByName(
        right.withColumn("_tie", F.xxhash64("_state")), allowMissingColumns=True
    )
    filled = with_preceding_aggregates(
        combined, keys, ["_at", "_asks", "_tie"], maxima={name: "_state"}
    )
    return filled.filter("_asks").select(*rows.columns, name)


def exact_median(
    counts: DataFrame, keys: Sequence[str], value: str, name: str
) -> DataFrame:
    """Compute the exact median per key from a frequency table with one `count` row per non-null `value`."""
    ranked = with_preceding_aggregates(counts, keys, [value], sums={"_below": "count"})
    totals = counts.groupBy(*keys).agg(F.sum("count").alias("_size"))
    joined = ranked.alias("own").join(
        totals.alias("all"), join_condition("own", "all", keys, null_safe=True)
    )
    median_rows = joined.filter("2 * _below <= _size AND 2 * (_below + count) >= _size")
    return median_rows.groupBy(*[f"own.{key}" for key in keys]).agg(
        (F.min(value) / 2 + F.max(value) / 2).alias(name)
    )


def summarize_gaps(
    rows: DataFrame,
    keys: Sequence[str],
    position: Column | str,
    block: int,
    long_step: int = 1,
) -> DataFrame:
    """Summarize the gaps between consecutive distinct values of the integer column `position`, per key.

    Returns `row_count`, `points` (distinct values), `first`, `last`, `longest_step`, and `long_steps`, the
    number of gaps larger than `long_step`. Each key is sorted in blocks of at most `block` distinct values.
    """
    position_counts = rows.groupBy(*keys, as_column(position).alias("_at")).count()
    gap = F.col("_at") - F.lag("_at").over(
        Window.partitionBy(*keys, "_block").orderBy("_at")
    )
    block_stats = (
        position_counts.withColumn("_block", F.expr(f"_at div {block}"))
        .withColumn("_step", gap)
        .groupBy(*keys, "_block")
        .agg(
            F.sum("count").alias("row_count"),
            F.count("_at").alias("points"),
            F.min("_at").alias("first"),
            F.max("_at").alias("last"),
            F.max("_step").alias("longest_step"),
            F.count_if(F.col("_step") > long_step).alias("long_steps"),
        )
    )
    boundary_gap = F.col("first") - F.lag("last").over(
        Window.partitionBy(*keys).orderBy("_block")
    )
    return (
        block_stats.withColumn("_step", boundary_gap)
        .groupBy(*keys)
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("points").alias("points"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.max(F.greatest("longest_step", "_step")).alias("longest_step"),
            F.sum(
                F.col("long_steps")
                + zero_if_null((F.col("_step") > long_step).cast("int"))
            ).alias("long_steps"),
        )
    )
