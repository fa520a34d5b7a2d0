"""Column expression helpers shared across operators."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(38,4)"


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote and escape a column name for use in SQL."""
    return "`" + name.replace("`", "``") + "`"


def join_condition(
    left_alias: str, right_alias: str, keys: Sequence[str], null_safe: bool = False
) -> Column:
    """Build an equi-join condition on `keys` between two aliased DataFrames."""
    operator = "<=>" if null_safe else "="
    return F.expr(
        " AND ".join(
            f"{left_alias}.{quoted(key)} {operator} {right_alias}.{quoted(key)}"
            for key in keys
        )
    )


def all_not_null(columns: Sequence[str]) -> Column:
    """Return true where all the given columns are non-null."""
    return F.expr(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns))


def is_true(condition: Column) -> Column:
    """Evaluate `condition`, treating null as false."""
    return condition.eqNullSafe(True)


def is_finite(value: Column | str) -> Column:
    """Return false for infinities and for NaN, which Spark orders above every number."""
    return F.abs(value) < float("inf")


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def total(value: Column | str) -> Column:
    """Sum `value`, returning 0 if there are no non-null values."""
    return zero_if_null(F.sum(value))


def sum_money(value: Column | str) -> Column:
    """Sum `value` as an exact decimal, returning 0 if there are no non-null values."""
    return total(as_column(value).cast(MONEY_TYPE)).cast(MONEY_TYPE)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator`, or 0 if the denominator is 0 or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def non_empty(value: Column | str) -> Column:
    """Replace an empty string or binary value with null."""
    return F.when(F.octet_length(value) > 0, as_column(value))


def join_with_commas(names: Column | str) -> Column:
    """Join array elements with commas, returning null for an empty array."""
    return F.when(F.size(names) > 0, F.array_join(names, ","))


def all_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of all true conditions in the given order, or null if none is true."""
    return non_empty(
        F.concat_ws(
            ",", *[F.when(condition, name) for name, condition in conditions.items()]
        )
    )


def first_matching_name(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first true condition, or null if none is true."""
    return F.coalesce(
        *[F.when(condition, name) for name, condition in conditions.items()]
    )
