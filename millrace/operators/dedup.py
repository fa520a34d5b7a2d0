"""Deduplication by key. Both operators reduce a hot key to one row per task before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.columns import quoted


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest `order_by` for each key. Nulls rank lowest.

    Spark plans the filter on rank 1 as a window group limit on both sides of the shuffle.
    """
    order_clause = ", ".join(f"{quoted(name)} DESC NULLS LAST" for name in order_by)
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(map(quoted, keys))} ORDER BY {order_clause})"
    return df.selectExpr("*", f"{rank_expr} AS _rank").filter("_rank = 1").drop("_rank")


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur in more than one row."""
    key_counts = df.groupBy(*map(quoted, keys)).agg(F.count("*").alias("_rows"))
    return key_counts.filter("_rows > 1").drop("_rows")
