"""Silver layer jobs: deduplication, type casting, enrichment, change data capture (CDC) and lineage."""

from pyspark.sql import DataFrame, SparkSession

from millrace.domain import retail, risk, trades
from millrace.operators import cdc
from millrace.operators.typed_records import cast_optional_fields
from millrace.plans.schedule import job, split_into_loads, create_table, stored
from millrace.session import cached, run_concurrently
from millrace.sources.inputs import read_input
from millrace.sources.topics import get_distinct_topic_records


@job
def silver_dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw valuations, keeping the latest per trade.

    Valuations are ordered by event time, not arrival time. Returns one row per trade with its valuation
    counts including and excluding duplicates.
    """
    return risk.get_latest_valuations(read_input(spark, data_dir, "risk_positions"))


@job
def silver_typecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast point-of-sale (POS) messages to Silver types and route rows that fail a cast to a reject table.

    Quoted numbers are accepted because POS terminals occasionally send them. Returns one row per record;
    `failed_fields` lists the fields that couldn't be cast.
    """
    columns = [
        "cluster_id",
        "partition_no",
        "log_offset",
        *[cast.column for cast in retail.MESSAGE_CASTS],
    ]
    typed = cast_optional_fields(
        get_distinct_topic_records(
            read_input(spark, data_dir, "topic_records"), retail.TOPIC
        ),
        retail.MESSAGE_CASTS,
    )
    typed = typed.selectExpr(
        *columns,
        "failed_fields",
        "if(failed_fields IS NULL, NULL, msg_value) AS msg_value"
    )
    with cached(typed):
        silver, rejects = run_concurrently(
            spark,
            lambda: stored(
                spark,
                "silver-receipts",
                typed.filter("failed_fields IS NULL").select(*columns),
            ),
            lambda: stored(
                spark, "rejected-receipts", typed.filter("failed_fields IS NOT NULL")
            ),
        )
    return silver.unionByName(rejects.drop("msg_value"), allowMissingColumns=True)


@job
def silver_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each trade with instrument data and its account's attributes as of the trade time.

    Returns one row per trade, even if the instrument or account is unknown. The point-in-time join ensures
    that later account changes don't affect earlier trades.
    """
    join_columns = "instrument", "account_id", "event_timestamp"
    current_trades = trades.current(read_input(spark, data_dir, "trade_events")).select(
        *trades.TRADE_KEY, "event_id", *join_columns
    )
    instruments = read_input(spark, data_dir, "instruments")
    accounts = read_input(spark, data_dir, "account_changes")
    return trades.enrich(current_trades, instruments, accounts).drop(*join_columns)


@job
def cdc_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a replica of the account table from out-of-order CDC events.

    Returns one row per non-deleted account, taken from its change with the highest log position.
    """
    replica = create_table(spark, "accounts")
    for load in split_into_loads(read_input(spark, data_dir, "account_changes")):
        cdc.apply_changes(replica, load.rows, "account_id", load.stamp)
    return cdc.read_current_rows(replica)


@job
def cdc_account_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an SCD Type 2 audit history of accounts, with a validity interval for each version.

    Returns one row per change, excluding deletes. A version is closed by the account's next change, or is
    current if there is none.
    """
    history = cdc.build_scd2_history(
        read_input(spark, data_dir, "account_changes"), "account_id"
    )
    return stored(spark, "account-history", history)


@job
def trade_rebook_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each rebooked trade to its original booking to avoid double counting.

    Returns one row per trade that replaces another, with its root trade and chain depth. A chain is marked
    'dangling' if it references a missing trade, or 'loop' if it contains a cycle.
    """
    return trades.find_rebooking_roots(read_input(spark, data_dir, "trade_events"))
