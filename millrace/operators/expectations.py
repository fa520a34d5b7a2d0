"""Declarative data quality expectations. The same suite can report on a table and route its rows."""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime
from fractions import Fraction
from functools import reduce
from numbers import Number
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.columns import as_column, is_true, all_matching_names, total
from millrace.functions.times import timestamp_literal


@dataclass(frozen=True)
class RowExpectation:
    """A row-level check. Rows where the condition is null, usually because of a null input, are skipped."""

    name: str
    holds: Column

    @property
    def broken(self) -> Column:
        return is_true(~self.holds)

    def counts(self) -> tuple[Column, Column]:
        """Return aggregate expressions for the evaluated and failed counts."""
        return F.count(self.holds), F.count_if(self.broken)


@dataclass(frozen=True)
class TableExpectation:
    """A table-level check on an aggregate. It is evaluated once, and fails if the condition is null."""

    name: str
    holds: Column

    def counts(self) -> tuple[Column, Column]:
        """Return aggregate expressions for the evaluated and failed counts."""
        return F.lit(1).cast("bigint"), (~is_true(self.holds)).cast("bigint")


Suite = Sequence[RowExpectation | TableExpectation]


def not_null(column: str, name: str | None = None) -> RowExpectation:
    """Expect every value to be non-null; empty strings and NaN pass."""
    return RowExpectation(name or f"{column}_not_null", F.col(column).isNotNull())


def in_set(column: str, values: Iterable, name: str | None = None) -> RowExpectation:
    """Expect every value to be one of `values`."""
    return RowExpectation(name or f"{column}_in_set", F.col(column).isin(*values))


def between(
    column: str, low=None, high=None, name: str | None = None
) -> RowExpectation:
    """Expect every value to be within the inclusive bounds."""
    return RowExpectation(
        name or f"{column}_in_range", _in_bounds(F.col(column), low, high)
    )


def max_between(
    column: str, low=None, high=None, name: str | None = None
) -> TableExpectation:
    """Expect the maximum to be within the bounds; on a timestamp column this is a freshness check."""
    return TableExpectation(
        name or f"{column}_max_in_range", _in_bounds(F.max(column), low, high)
    )


def _in_bounds(value: Column, low, high) -> Column:
    low, high = (
        timestamp_literal(bound) if isinstance(bound, datetime) else bound
        for bound in (low, high)
    )
    if low is None and high is None:
        raise ValueError("give at least one bound")
    if high is None and isinstance(low, Number):
        # Spark orders NaN above infinity, so it would satisfy any lower bound.
        high = math.inf
    return (
        value <= high
        if low is None
        else value >= low if high is None else value.between(low, high)
    )


def evaluate(df: DataFrame, suite: Suite) -> DataFrame:
    """Evaluate the suite in a single pass over `df`, returning one result row per expectation."""
    return (
        df.agg(_expectation_results(suite))
        .selectExpr(
            "inline(results)",
            "forall(results, result -> result.failed = 0) AS suite_success",
        )
        .selectExpr(
            "expectation",
            "evaluated",
            "failed",
            "failed = 0 AS success",
            "suite_success",
        )
    )


def rule_counts(df: DataFrame, suite: Suite, keys: Sequence[str]) -> DataFrame:
    """Count `evaluated` and `failed` rows per key and row expectation. Counts are additive across batches."""
    row_rules = [rule for rule in suite if isinstance(rule, RowExpectation)]
    return (
        df.groupBy(*keys)
        .agg(_expectation_results(row_rules))
        .select(*keys, F.inline("results"))
    )


def _expectation_results(suite: Suite) -> Column:
    def build_result(expectation: RowExpectation | TableExpectation) -> Column:
        name, (evaluated, failed) = F.lit(expectation.name), expectation.counts()
        return F.struct(
            name.alias("expectation"),
            evaluated.alias("evaluated"),
            failed.alias("failed"),
        )

    return F.array(*map(build_result, suite)).alias("results")


def failed_rules(suite: Suite) -> Column:
    """Return the comma-separated names of the row expectations that a row fails, or null if there are none."""
    return all_matching_names(
        {rule.name: rule.broken for rule in suite if isinstance(rule, RowExpectation)}
    )


def passes_expectations(suite: Suite) -> Column:
    """Return a predicate that is true for rows that fail no row expectation."""
    return reduce(
        and_,
        [~rule.broken for rule in suite if isinstance(rule, RowExpectation)],
        F.lit(True),
    )


def get_failing_rows(df: DataFrame, suite: Suite) -> DataFrame:
    """Return the rows that fail any row expectation, with a `failed_rules` column added."""
    return df.filter(~passes_expectations(suite)).withColumn(
        "failed_rules", failed_rules(suite)
    )


def daily_pass_rate(
    df: DataFrame,
    suite: Suite,
    key: str,
    time_col: Column | str,
    target: Fraction,
    trailing_days: int = 7,
) -> DataFrame:
    """Compute daily and rolling pass rates per key, and compare the daily rate to `target` with exact arithmetic."""
    daily_counts = df.groupBy(key, as_column(time_col).cast("date").alias("date"))
    daily_counts = daily_counts.agg(
        F.count("*").alias("row_count"),
        F.count_if(passes_expectations(suite)).alias("passed"),
    )
    passed = F.col("passed")
    row_count = F.col("row_count")
    rolling_window = (
        Window.partitionBy(key)
        .orderBy(F.unix_date("date"))
        .rangeBetween(1 - trailing_days, 0)
    )
    return daily_counts.withColumns(
        {
            "pass_rate": passed / row_count,
            "meets_target": passed * target.denominator >= row_count * target.numerator,
            f"pass_rate_{trailing_days}d": F.sum(passed).over(rolling_window)
            / F.sum(row_count).over(rolling_window),
        }
    )


def count_orphans(
    child: DataFrame, foreign_key: str, parent: DataFrame, parent_key: str | None = None
) -> DataFrame:
    """Return one row counting the child's foreign keys that are missing from the parent. Nulls aren't orphans.

    Both sides are unioned and aggregated by key, so a hot or duplicate key shuffles only one row per task.
    """
    child_keys = child.selectExpr(
        f"{foreign_key} AS value", "1 AS used", "false AS known"
    )
    parent_keys = parent.selectExpr(
        f"{parent_key or foreign_key} AS value", "0 AS used", "true AS known"
    )
    key_stats = (
        child_keys.union(parent_keys)
        .groupBy("value")
        .agg(F.sum("used").alias("uses"), F.max("known").alias("known"))
    )
    has_key = F.col("value").isNotNull()
    is_orphan = has_key & ~F.col("known")
    return key_stats.agg(
        total(F.when(has_key, F.col("uses"))).alias("checked_rows"),
        total(F.when(~has_key, F.col("uses"))).alias("null_rows"),
        total(F.when(is_orphan, F.col("uses"))).alias("orphan_rows"),
        F.count_if(is_orphan).alias("orphan_values"),
        (F.count_if(is_orphan) == 0).alias("success"),
    )
