"""Incremental maintenance of aggregates from a change feed."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.operators.medallion import auto_compacted
from millrace.operators.merge import MergeSpec, rewrite_matches
from millrace.operators.reach import Reach
from millrace.session import cached
from millrace.sources.commits import Commit, Stamp
from millrace.sources.versioned import CHANGE_TYPE, VersionedTable


def merge_partial_aggregates(
    table: VersionedTable,
    delta: DataFrame,
    keys: Sequence[str],
    stamp: Stamp,
    agg_funcs: Mapping[str, Callable[[str], Column]] | None = None,
    keep: str = "true",
) -> Commit:
    """Merge a batch of partial aggregates into the stored totals, once per `stamp`.

    Non-key columns are summed unless `agg_funcs` specifies another function. Groups that fail the SQL condition
    `keep` afterwards are deleted. Statistics and change feed match those of a regular merge, regardless of size.
    """
    if stamp.writer is None:
        raise ValueError(
            "adding is not idempotent, so the stamp must name a writer and a batch"
        )
    if table.has_applied(stamp):
        return table.resolve()
    base = table.commits.latest()
    if base is None:
        return table.append(delta.filter(keep), stamp)
    measures = [field for field in delta.schema if field.name not in keys]
    agg_exprs = [
        (agg_funcs or {}).get(field.name, F.sum)(field.name).cast(field.dataType)
        for field in measures
    ]
    change_types = f"""CASE
        WHEN NOT _offered THEN array(NULL)
        WHEN ({keep}) IS NOT TRUE THEN if(_stored, array('delete'), array())
        ELSE if(_stored, array('update_preimage', 'update_postimage'), array('insert')) END"""
    is_new = F.col(CHANGE_TYPE).isin("insert", "update_postimage")

    def merge_totals(existing: DataFrame, updates: DataFrame) -> DataFrame:
        combined = existing.withColumn("_stored", F.lit(True)).unionByName(
            updates.withColumn("_stored", F.lit(False))
        )
        groups = combined.groupBy(*keys).agg(
            *[expr.alias(field.name) for field, expr in zip(measures, agg_exprs)],
            F.struct(
                *[
                    F.max(F.when(F.col("_stored"), F.col(m.name))).alias(m.name)
                    for m in measures
                ]
            ).alias("_old"),
            F.bool_or("_stored").alias("_stored"),
            F.bool_or(~F.col("_stored")).alias("_offered"),
        )
        image_cols = {
            m.name: F.when(is_new, F.col(m.name)).otherwise(F.col("_old")[m.name])
            for m in measures
        }
        changes = groups.withColumn(
            CHANGE_TYPE, F.explode(F.expr(change_types))
        ).withColumns(image_cols)
        return changes.select(*existing.columns, CHANGE_TYPE)

    with cached(delta):
        scope = Reach.of(delta, keys, table.partition_by)
        spec = MergeSpec(keys, null_safe=True)
        return auto_compacted(
            table, rewrite_matches(table, base, delta, spec, scope, merge_totals, stamp)
        )


@dataclass(frozen=True)
class Rollup:
    """A row count, named `count`, and `sums` per `keys` over the rows matching `where`. All are given as SQL text."""

    keys: Sequence[str]
    count: str
    sums: Mapping[str, str]
    where: str = "true"

    def of(self, df: DataFrame, retracts: str = "false") -> DataFrame:
        """Aggregate `df`, subtracting the rows that match the `retracts` condition."""
        measures = {self.count: "1L", **self.sums}
        signed_sums = [
            F.expr(f"sum(if({retracts}, -({sql}), {sql})) AS {name}")
            for name, sql in measures.items()
        ]
        return df.filter(self.where).groupBy(*self.keys).agg(*signed_sums)

    def summed(self, partials: DataFrame) -> DataFrame:
        """Sum partial aggregates from `of`, dropping groups whose measures all net to zero."""
        names = [self.count, *self.sums]
        types = dict(partials.dtypes)
        totals = partials.groupBy(*self.keys).agg(
            *[F.sum(name).cast(types[name]).alias(name) for name in names]
        )
        return totals.filter(" OR ".join(f"{name} <> 0" for name in names))


def read_pending_changes(
    source: VersionedTable,
    target: VersionedTable,
    version: int | None = None,
    feed: str = "upstream version",
) -> tuple[DataFrame, Stamp]:
    """Return the `source` changes up to `version` not yet applied to `target`, and the stamp to write them with.

    The stamp records the consumed version in the same commit as the data, so no change is applied twice.
    A target with several sources needs a distinct `feed` name for each.
    """
    stamp = Stamp(writer=feed, batch=source.resolve(version).version)
    if target.has_applied(stamp):
        return source.changes(stamp.batch, stamp.batch).filter("false"), stamp
    last_version = target.last_batch(stamp.writer)
    return (
        source.changes(0 if last_version is None else last_version + 1, stamp.batch),
        stamp,
    )


def refresh(
    target: VersionedTable,
    source: VersionedTable,
    rollup: Rollup,
    version: int | None = None,
) -> Commit:
    """Refresh `target` to a version of `source`, by default the latest, using only the change feed.

    Reapplying a version is a no-op. A group is deleted when its last row is removed.
    """
    changes, stamp = read_pending_changes(source, target, version)
    delta = rollup.of(
        changes, retracts=f"{CHANGE_TYPE} IN ('update_preimage', 'delete')"
    )
    return merge_partial_aggregates(
        target,
        delta,
        rollup.keys,
        stamp.labelled("refresh"),
        keep=f"{rollup.count} > 0",
    )
