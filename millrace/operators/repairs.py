"""Reconcile a table loaded by a low-latency path in a single commit, so the previous version stays readable."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.merge import MergeSpec, merge_into
from millrace.session import broadcast_if_small, materialized
from millrace.sources.commits import Stamp
from millrace.sources.versioned import VersionedTable


def correct(
    table: VersionedTable,
    expected: DataFrame,
    keys: Sequence[str],
    compare_cols: Sequence[str],
) -> DataFrame:
    """Upsert the rows of `expected` that are missing from the table or differ from it in `compare_cols`.

    Returns the corrected rows read back from the table, with previous values in the `before` struct (null for inserts).
    Keys must be unique and non-null. No version is committed if nothing differs.
    """
    existing = table.read().select(*keys, F.struct(*compare_cols).alias("before"))
    corrections = materialized(
        expected.join(existing, list(keys), "left").filter(
            ~F.col("before").eqNullSafe(F.struct(*compare_cols))
        )
    )
    if not corrections.isEmpty():
        merge_into(
            table,
            corrections.drop("before"),
            MergeSpec(keys),
            Stamp(operation="correct"),
        )
    return table.read().join(
        broadcast_if_small(corrections.select(*keys, "before")), list(keys)
    )
