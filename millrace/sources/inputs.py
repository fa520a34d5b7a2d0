"""Raw input tables and their declared schemas. All timestamps are `timestamp_ntz` values in UTC."""

from pyspark.sql import DataFrame, SparkSession

INPUT_SCHEMAS = {
    "trade_events": """event_id bigint, trade_id string, event_date date, event_timestamp timestamp_ntz,
        received_at timestamp_ntz, status string, account_id bigint, desk string, instrument string,
        side string, quantity int, price decimal(14,4), currency string, venue string,
        replaces_trade_id string, note string""",
    "market_quotes": """quote_id bigint, instrument string, venue string, bid decimal(14,4),
        ask decimal(14,4), event_timestamp timestamp_ntz, received_at timestamp_ntz""",
    "risk_positions": """position_id bigint, trade_id string, feed string, desk string, instrument string,
        position_value double, currency string, event_timestamp timestamp_ntz, received_at timestamp_ntz""",
    "instruments": "instrument string, asset_class string, issuer string, currency string, lot_size int",
    "account_changes": """change_id bigint, account_id bigint, op string, changed_at timestamp_ntz,
        received_at timestamp_ntz,
        after_image struct<account_name string, territory string, tier string, credit_limit decimal(14,2)>""",
    "trade_reviews": "review_id bigint, event_id bigint, reviewed_at timestamp_ntz, flagged boolean",
    "schema_versions": """schema_id bigint, subject string, version_no int, schema_text string,
        submitted_at timestamp_ntz""",
    "send_requests": """request_id bigint, topic string, msg_key string, payload string,
        headers array<struct<key string, value string>>, partition_no int, requested_at timestamp_ntz""",
    "topic_records": """cluster_id bigint, topic string, partition_no int, log_offset bigint,
        appended_at timestamp_ntz, msg_key binary, msg_value binary,
        headers array<struct<key string, value binary>>""",
    "offset_commits": """commit_id bigint, consumer_group string, cluster_id bigint, topic string,
        partition_no int, next_offset bigint, committed_at timestamp_ntz""",
    "delivery_reports": """report_id bigint, producer string, topic string, batch_id bigint,
        sent_at timestamp_ntz, reported_at timestamp_ntz, value_bytes int, error string""",
    "staged_files": "file_id bigint, file_name string, staged_at timestamp_ntz, file_text string",
}


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read `<data_dir>/<table_name>.parquet`, which may be a file or a directory."""
    return spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )
