"""Data quality gates that validate a load before it is written and reconcile it afterwards."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.errors import CheckFailed
from millrace.functions.columns import (
    MONEY_TYPE,
    all_not_null,
    sum_money,
    join_condition,
)
from millrace.operators import expectations
from millrace.operators.dedup import latest_per_key
from millrace.operators.expectations import Suite
from millrace.session import (
    broadcast_if_small,
    checkpoint_dataframe,
    run_concurrently,
    materialized,
)
from millrace.sources.commits import Commit, Stamp
from millrace.sources.versioned import VersionedTable

MAX_ERROR_EXAMPLES = 5


def require_empty(violations: DataFrame, message: str) -> None:
    """Raise `CheckFailed` with a few example rows if `violations` is not empty."""
    if examples := violations.take(MAX_ERROR_EXAMPLES):
        raise CheckFailed(
            f"{message}, for example {[row.asDict() for row in examples]}"
        )


def append_if_valid(
    table: VersionedTable, df: DataFrame, suite: Suite, stamp: Stamp = Stamp()
) -> Commit:
    """Append `df` if it passes every expectation in `suite`, otherwise raise `CheckFailed`."""
    require_empty(
        expectations.evaluate(df, suite).filter("NOT success"),
        "the load fails expectations",
    )
    return table.append(df, stamp)


def append_with_quarantine(
    df: DataFrame,
    suite: Suite,
    target: VersionedTable,
    quarantine: VersionedTable,
    stamp: Stamp = Stamp(),
) -> None:
    """Append valid rows to `target`, and invalid rows to `quarantine` with their `failed_rules`."""
    run_concurrently(
        df.sparkSession,
        lambda: target.append(
            df.filter(expectations.passes_expectations(suite)), stamp
        ),
        lambda: quarantine.append(expectations.get_failing_rows(df, suite), stamp),
    )


def load_valid_deliveries(
    df: DataFrame,
    suite: Suite,
    delivery_keys: Sequence[str],
    target: VersionedTable,
    quarantine: VersionedTable,
    stamp: Stamp = Stamp(),
) -> DataFrame:
    """Load deliveries whose rows are all valid, and quarantine the other deliveries in full.

    Returns one row per delivery, with `loaded_rows` counted and revalidated from the committed files.
    """
    failure_count = F.count_if(~expectations.passes_expectations(suite))
    results = df.groupBy(*delivery_keys).agg(
        F.count("*").alias("offered_rows"), failure_count.alias("failed_rows")
    )
    results = materialized(
        results.withColumn("admitted", F.col("failed_rows") == 0)
    ).alias("verdict")
    failed = broadcast_if_small(results.filter("NOT admitted"))
    incoming = df.alias("offered")
    condition = join_condition("offered", "verdict", delivery_keys, null_safe=True)
    rejected = incoming.join(failed, condition, "semi").withColumn(
        "failed_rules", expectations.failed_rules(suite)
    )
    _, version = run_concurrently(
        df.sparkSession,
        lambda: quarantine.append(rejected, stamp),
        lambda: target.append(incoming.join(failed, condition, "anti"), stamp).version,
    )

    loaded = target.changes(version, version).groupBy(*delivery_keys)
    loaded = loaded.agg(
        F.count("*").alias("loaded_rows"), failure_count.alias("loaded_failures")
    ).alias("stored")
    report = results.join(
        loaded,
        join_condition("verdict", "stored", delivery_keys, null_safe=True),
        "full",
    )
    report = checkpoint_dataframe(
        report.select("verdict.*", "loaded_rows", "loaded_failures").fillna(
            0, "loaded_rows"
        )
    )
    mismatches = report.filter(
        "loaded_failures > 0 OR loaded_rows <> if(admitted, offered_rows, 0)"
    )
    require_empty(
        mismatches, f"version {version} of {target.path} differs from what was admitted"
    )
    return report.drop("loaded_failures")


def reconcile_load(
    source: DataFrame,
    stored: DataFrame,
    row_id: str,
    keys: Sequence[str],
    order_by: Sequence[str],
    date: Column,
    amount: Column,
) -> DataFrame:
    """Reconcile the row counts and a control total of a deduplicating load, per date.

    Each source row is a duplicate, rejected for a null key, superseded by a later row with the same key, or
    present in `stored`. The first three counts come from the source alone, so lost rows are detected.
    """
    projected = source.select(
        *dict.fromkeys([row_id, *keys, *order_by]),
        date.alias("date"),
        amount.alias("amount"),
    )
    events = materialized(projected.groupBy(*projected.columns).count())
    has_key = all_not_null(keys)
    counts = events.groupBy("date").agg(
        F.sum("count").alias("source_rows"),
        F.sum(F.col("count") - 1).alias("repeated_rows"),
        F.count_if(~has_key).alias("rejected_rows"),
        F.count_if(has_key).alias("keyed_rows"),
    )
    latest = latest_per_key(
        events.filter(has_key).drop("count"), keys, order_by
    ).groupBy("date")
    latest = latest.agg(
        F.count("*").alias("winning_rows"), sum_money("amount").alias("source_notional")
    )
    loaded = stored.groupBy(date.alias("date"))
    loaded = loaded.agg(
        F.count("*").alias("loaded_rows"), sum_money(amount).alias("loaded_notional")
    )

    metrics = counts.unionByName(latest, allowMissingColumns=True).unionByName(
        loaded, allowMissingColumns=True
    )
    totals = (
        metrics.fillna(0)
        .groupBy("date")
        .agg(*[F.sum(name).alias(name) for name in metrics.columns[1:]])
    )
    return totals.selectExpr(
        "date",
        "source_rows",
        "repeated_rows",
        "rejected_rows",
        "keyed_rows - winning_rows AS superseded_rows",
        "loaded_rows",
        f"cast(source_notional AS {MONEY_TYPE}) AS source_notional",
        f"cast(loaded_notional AS {MONEY_TYPE}) AS loaded_notional",
        """source_rows = repeated_rows + rejected_rows + superseded_rows + loaded_rows
           AND source_notional = loaded_notional AS balanced""",
    )


def require_matching_totals(
    expected: DataFrame, actual: DataFrame, totals: Mapping[str, Column], label: str
) -> None:
    """Raise `CheckFailed` unless both DataFrames have the same `totals`, within floating-point tolerance."""
    measures = [total.cast("double").alias(name) for name, total in totals.items()]
    combined = expected.agg(*measures).union(actual.agg(*measures))
    metrics = (
        combined.fillna(0).unpivot([], list(totals), "total", "value").groupBy("total")
    )
    metrics = metrics.agg(F.min("value").alias("low"), F.max("value").alias("high"))
    require_empty(
        metrics.filter("high - low > 1e-13 * greatest(abs(low), abs(high))"),
        f"{label} differ",
    )
