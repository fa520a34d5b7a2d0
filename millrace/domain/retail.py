"""Point-of-sale receipts, ingested from topic messages and store CSV exports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions import payloads
from millrace.operators.file_loads import ColumnSpec, make_regex_parser
from millrace.operators.incremental import Rollup
from millrace.operators.typed_records import (
    FieldCast,
    as_epoch_millis,
    parse_required_fields,
    with_constraint,
)
from millrace.sources.topics import OFFSET_KEYS

TOPIC = "retail.pos"

EXPORT_CELL_RULES = [
    ColumnSpec("receipt_id"),
    ColumnSpec("store", required=False),
    ColumnSpec("sku", required=False),
    ColumnSpec("units", make_regex_parser(r"-?[0-9]{1,9}", "int")),
    ColumnSpec(
        "amount", make_regex_parser(r"-?[0-9]{1,12}(\.[0-9]{1,2})?", "decimal(14,2)")
    ),
    ColumnSpec(
        "sold_at",
        make_regex_parser(
            r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
            "timestamp_ntz",
        ),
    ),
]

MESSAGE_CASTS = [
    FieldCast("units", "units", payloads.as_int),
    FieldCast("amount", "amount", payloads.as_double),
    FieldCast("sold_at", "event_time_ms", as_epoch_millis),
]

SALE_FIELDS = {
    "store": payloads.as_string,
    "units": payloads.as_int,
    "amount": with_constraint(payloads.as_double, lambda amount: amount >= 0),
}
STORE_DAILY_ROLLUP = Rollup(
    ["store", "date"], "records", {"units": "bigint(units)", "amount": "amount"}
)


def parse_sales(records: DataFrame) -> DataFrame:
    """Parse topic records and return the valid sales with their offset keys and arrival date."""
    parsed_df = parse_required_fields(
        records.filter(F.col("topic") == TOPIC), SALE_FIELDS
    )
    return parsed_df.filter("reason IS NULL").select(
        *OFFSET_KEYS, F.to_date("appended_at").alias("date"), *SALE_FIELDS
    )
