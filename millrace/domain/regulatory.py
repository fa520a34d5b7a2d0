"""Regulatory trade reports, computed from pinned table versions for reproducibility."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.domain import trades
from millrace.functions.columns import first_matching_name, sum_money
from millrace.operators.dedup import find_duplicate_keys
from millrace.operators.gates import require_empty
from millrace.sources.versioned import VersionedTable


def build_trade_report(
    silver: VersionedTable, version: int, instruments: DataFrame
) -> DataFrame:
    """Aggregate counts and gross notional by date, asset class and currency. Fail if the version has duplicate keys."""
    snapshot_df = silver.read(version)
    require_empty(
        find_duplicate_keys(snapshot_df, trades.TRADE_KEY),
        f"version {version} of {silver.path} holds a trade twice",
    )
    is_live = F.expr(trades.LIVE_TRADE_CONDITION)
    return (
        trades.with_instrument(snapshot_df, instruments, "asset_class")
        .groupBy("event_date", "asset_class", "currency")
        .agg(
            F.count("*").alias("trades"),
            F.count_if(is_live).alias("live_trades"),
            F.count_if(F.col("status") == "CANCEL").alias("cancelled_trades"),
            F.count_distinct(F.when(is_live, F.col("account_id"))).alias("accounts"),
            sum_money(F.when(is_live, F.expr(trades.NOTIONAL))).alias("gross_notional"),
        )
        .withColumn("silver_version", F.lit(version).cast("bigint"))
    )


def find_corrections(
    silver: VersionedTable, filed_version: int, current_version: int
) -> DataFrame:
    """Return the trades that are 'new', 'withdrawn' or 'amended' since a report was filed.

    Segments shared by both versions are identical, so they are skipped.
    """
    filed_commit = silver.resolve(filed_version)
    current_commit = silver.resolve(current_version)
    shared_segments = set(filed_commit.segments) & set(current_commit.segments)

    def read_live_terms(commit, prefix: str) -> DataFrame:
        live_df = silver.scan(
            set(commit.segments) - shared_segments, commit.schema
        ).filter(trades.LIVE_TRADE_CONDITION)
        terms_expr = f"struct(desk, side, quantity, price) AS {prefix}_terms"
        return live_df.selectExpr(
            *trades.TRADE_KEY, terms_expr, f"{trades.NOTIONAL} AS {prefix}_notional"
        )

    filed_terms = F.col("filed_terms")
    current_terms = F.col("current_terms")
    correction = first_matching_name(
        {
            "new": filed_terms.isNull(),
            "withdrawn": current_terms.isNull(),
            "amended": ~filed_terms.eqNullSafe(current_terms),
        }
    )
    joined_df = read_live_terms(filed_commit, "filed").join(
        read_live_terms(current_commit, "current"), trades.TRADE_KEY, "full"
    )
    return joined_df.select(
        *trades.TRADE_KEY,
        correction.alias("correction"),
        "filed_notional",
        "current_notional",
        F.lit(filed_version).cast("bigint").alias("filed_version"),
        F.lit(current_version).cast("bigint").alias("current_version"),
    ).dropna(subset="correction")
