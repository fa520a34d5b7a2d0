"""Reprocess quarantined trade messages after the validation rule that rejected them has been fixed."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.domain import trades
from millrace.operators.merge import MergeSpec, merge_into
from millrace.operators.typed_records import FieldParser
from millrace.session import materialized
from millrace.sources.commits import Stamp
from millrace.sources.topics import OFFSET_KEYS
from millrace.sources.versioned import CHANGE_TYPE, VersionedTable

RELEASE_MERGE_SPEC = MergeSpec(OFFSET_KEYS, insert=False, delete_matched=True)
OUTCOME = f"""CASE {CHANGE_TYPE}
    WHEN 'insert' THEN 'inserted' WHEN 'update_postimage' THEN 'updated' ELSE 'superseded' END"""


def reprocess(
    quarantine: VersionedTable,
    silver: VersionedTable,
    field_parsers: Mapping[str, FieldParser],
) -> DataFrame:
    """Merge quarantined records that pass the relaxed `field_parsers` into Silver in a single commit.

    The quarantine stores rejected Bronze records unmodified, so cost scales with its size rather than the log's.
    Conflicts are resolved by log order, so a newer stored trade is never overwritten. Returns the current Silver row
    of each affected trade, with its `recovered` record count and `outcome`: 'inserted', 'updated' or 'superseded'.
    """
    recovered_df = materialized(
        trades.parse_messages(quarantine.read(), field_parsers).filter("reason IS NULL")
    )
    stamp = Stamp(operation="reprocess")
    version = merge_into(
        silver,
        trades.select_valid_messages(recovered_df),
        trades.UPSERT_MESSAGES,
        stamp,
    ).version
    # Delete from the quarantine last, so a failure between the two merges loses no records.
    merge_into(quarantine, recovered_df.select(*OFFSET_KEYS), RELEASE_MERGE_SPEC, stamp)

    changes_df = silver.changes(version, version).filter(
        F.col(CHANGE_TYPE) != "update_preimage"
    )
    return (
        recovered_df.groupBy(*trades.TRADE_KEY)
        .agg(F.count("*").alias("recovered"))
        .join(
            changes_df.select(*trades.TRADE_KEY, CHANGE_TYPE), trades.TRADE_KEY, "left"
        )
        .selectExpr(*trades.TRADE_KEY, "recovered", f"{OUTCOME} AS outcome")
        .join(silver.read(version), trades.TRADE_KEY)
    )
