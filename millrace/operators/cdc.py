"""Change data capture (CDC): build a replica and an audit history from out-of-order changes.

Each change has a key, a `change_id` that defines its order, an `op` ('D' for a delete),
a `changed_at` timestamp and the full new row in `after_image`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.columns import is_true
from millrace.operators.dedup import latest_per_key
from millrace.operators.journal import Journal
from millrace.operators.ordered import as_of_join, with_preceding_aggregates
from millrace.sources.commits import Commit, Stamp
from millrace.sources.versioned import VersionedTable

DELETE_CONDITION = "op = 'D'"


def _open_journal(replica: VersionedTable, key: str) -> Journal:
    return Journal(replica, lambda states: latest_per_key(states, [key], ["change_id"]))


def apply_changes(
    replica: VersionedTable, changes: DataFrame, key: str, stamp: Stamp = Stamp()
) -> Commit:
    """Apply a batch of changes to a replica. Batches are idempotent and may arrive in any order.

    The replica is a `Journal`, so the write cost is proportional to the batch size. Deletes are kept as
    tombstones so that an older, late-arriving change can't restore the row.
    """
    states = changes.selectExpr(
        key,
        "change_id",
        "changed_at",
        "after_image.*",
        f"{DELETE_CONDITION} AS _deleted",
    )
    return _open_journal(replica, key).add(states, stamp)


def read_current_rows(replica: VersionedTable, version: int | None = None) -> DataFrame:
    """Return the latest row per key, excluding deleted keys. The key is the replica's first column."""
    return (
        _open_journal(replica, replica.resolve().schema.names[0])
        .read(version)
        .filter("NOT _deleted")
        .drop("_deleted")
    )


def build_scd2_history(changes: DataFrame, key: str) -> DataFrame:
    """Build an SCD Type 2 history: one row per state of a key, valid from its change until the next one."""
    states = changes.selectExpr(
        "change_id", key, "changed_at", f"{DELETE_CONDITION} AS deletes", "after_image"
    ).distinct()
    # In descending order, the next change is the preceding row with the lowest id; bitwise NOT makes it the maximum.
    candidate = F.struct(
        F.bitwise_not("change_id").alias("nearness"), "changed_at", "deletes"
    )
    with_successor = with_preceding_aggregates(
        states, [key], [F.desc("change_id")], maxima={"successor": candidate}
    )
    return with_successor.filter("NOT deletes").select(
        "change_id",
        key,
        F.col("changed_at").alias("valid_from"),
        F.col("successor.changed_at").alias("valid_to"),
        F.isnull("successor").alias("is_current"),
        is_true(F.col("successor.deletes")).alias("ended_by_delete"),
        "after_image.*",
    )


def with_state_as_of(
    df: DataFrame,
    changes: DataFrame,
    key: str,
    time_col: str,
    fields: list[str],
    alias: str,
) -> DataFrame:
    """Add a struct column `alias` with the key's `fields` as of `time_col`, or null if no row existed then."""
    image = F.when(
        ~F.expr(DELETE_CONDITION),
        F.struct(*[f"after_image.{field}" for field in fields]),
    )
    state = F.struct("change_id", image.alias("image"))
    return as_of_join(
        df, changes, [key], time_col, "changed_at", state, alias
    ).withColumn(alias, F.col(alias)["image"])
