"""DuckDB SQL fragments shared by the `_sql` modules. Each input table is exposed as a view of the same name."""

FIRST_LOAD = "TIMESTAMP '2024-01-22'"
CUTOFF = "TIMESTAMP '2024-01-26'"
NOW = "TIMESTAMP '2024-01-31'"
LOAD_NO = f"((received_at >= {FIRST_LOAD})::INT + (received_at >= {CUTOFF})::INT)"
PERIOD_HOURS = f"(SELECT unnest(range(TIMESTAMP '2024-01-17', {NOW}, INTERVAL 1 HOUR)) AS hour_start)"

TRADE_SUMMARY = "trade_id, event_date, event_id, status, desk, quantity, price"
IS_LIVE_TRADE = "coalesce(status IN ('NEW', 'AMEND') AND side IN ('BUY', 'SELL') AND quantity > 0 AND price > 0, false)"
SIGN = "(CASE side WHEN 'SELL' THEN -1 ELSE 1 END)"
NOTIONAL = "(quantity * price::DECIMAL(28, 4))"

IS_SUPPORTED_CURRENCY = "currency IN ('USD', 'EUR', 'GBP', 'JPY', 'CHF', 'CAD')"
IS_VALUE_IN_RANGE = "position_value BETWEEN -1e12 AND 1e12"
PASSES_EXPECTATIONS = f"(trade_id IS NOT NULL AND coalesce({IS_VALUE_IN_RANGE}, false) AND coalesce({IS_SUPPORTED_CURRENCY}, true))"

NUMBER_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE')"


def trades(condition: str = "true") -> str:
    """Build a subquery for each trade's latest event among those matching `condition`, excluding null keys."""
    return f"""(
        SELECT * FROM trade_events WHERE trade_id IS NOT NULL AND event_date IS NOT NULL AND {condition}
        QUALIFY row_number() OVER (
            PARTITION BY trade_id, event_date ORDER BY received_at DESC, event_id DESC) = 1)"""


EARLIER_TRADES = trades(f"received_at < {CUTOFF}")
LATER_TRADES = trades(f"received_at >= {CUTOFF}")


def on_time_rows(table: str, distinct: str = "DISTINCT") -> str:
    """Build a subquery for the rows of `table` received within ten minutes after their event time."""
    return f"""(SELECT {distinct} * FROM {table}
        WHERE received_at BETWEEN event_timestamp AND event_timestamp + INTERVAL 10 MINUTE)"""


def json_object(text: str) -> str:
    """Build an expression that returns `text` if it is a JSON object, otherwise null."""
    return f"(CASE WHEN json_valid({text}) THEN CASE json_type({text}) WHEN 'OBJECT' THEN {text} END END)"


def string_field(name: str, doc: str = "doc") -> str:
    """Build an expression that returns a JSON field if it is a string, otherwise null."""
    return f"(CASE json_type({doc}, '$.{name}') WHEN 'VARCHAR' THEN {doc} ->> '$.{name}' END)"


def int_field(name: str) -> str:
    """Build an expression that returns a JSON field if it is a 32-bit integer, otherwise null."""
    return f"(CASE WHEN json_type(doc, '$.{name}') LIKE '%BIGINT' THEN try_cast(doc ->> '$.{name}' AS INT) END)"


def number_field(name: str) -> str:
    """Build an expression that returns a JSON field as a double if it is numeric, otherwise null."""
    return f"(CASE WHEN json_type(doc, '$.{name}') IN {NUMBER_TYPES} THEN (doc ->> '$.{name}')::DOUBLE END)"


def conforms_to_schema(doc: str, fields: str = "fields") -> str:
    """Build a predicate that validates the JSON object `doc` against a list of schema fields."""
    value_type = f"json_type({doc}, '/' || f.name)"
    value_text = f"({doc} ->> ('/' || f.name))"
    return f"""({doc} IS NOT NULL AND len(list_filter({fields}, lambda f: NOT CASE
        WHEN {value_type} IS NULL THEN f.has_default OR f.nullable
        WHEN {value_type} = 'NULL' THEN f.nullable
        WHEN f.base_type = 'string' THEN {value_type} = 'VARCHAR'
        WHEN f.base_type = 'boolean' THEN {value_type} = 'BOOLEAN'
        WHEN f.base_type = 'int' THEN {value_type} LIKE '%BIGINT' AND try_cast({value_text} AS INT) IS NOT NULL
        WHEN f.base_type = 'long' THEN {value_type} LIKE '%BIGINT' AND try_cast({value_text} AS BIGINT) IS NOT NULL
        ELSE {value_type} IN {NUMBER_TYPES} END)) = 0)"""


RECORDS = f"(SELECT *, {json_object('try(decode(msg_value))')} AS doc FROM (SELECT DISTINCT * FROM topic_records))"

SCHEMAS = f"""(
    SELECT schema_id, subject, version_no, list_transform(json_extract(doc, '$.fields[*]'), lambda f: {{
        'name': f ->> 'name',
        'base_type': coalesce(f ->> '$.type[1]', f ->> 'type'),
        'nullable': json_type(f, '$.type') = 'ARRAY',
        'has_default': json_exists(f, '$.default')}}) AS fields
    FROM (SELECT *, {json_object("schema_text")} AS doc FROM schema_versions)
    WHERE json_type(doc, '$.fields') = 'ARRAY')"""

TOPIC_SCHEMAS = f"""(
    SELECT left(subject, -6) AS topic, * FROM {SCHEMAS} WHERE subject LIKE '%-value'
    QUALIFY version_no = max(version_no) OVER (PARTITION BY subject))"""

NEWEST_FIRST = "appended_at DESC, cluster_id DESC, partition_no DESC, log_offset DESC"


def trade_messages(
    quantity: str = int_field("quantity"), price: str = number_field("price")
) -> str:
    """Build a subquery for valid trade messages, parsed with the given `quantity` and `price` expressions."""
    return f"""(
    SELECT * FROM (
        SELECT {string_field("trade_id")} AS trade_id,
            try_cast(regexp_extract({string_field("event_date")}, '^\\d{{4}}-\\d\\d-\\d\\d$') AS DATE) AS event_date,
            {string_field("status")} AS status, {string_field("desk")} AS desk,
            {string_field("instrument")} AS instrument, {string_field("side")} AS side,
            {quantity} AS quantity, {price} AS price, appended_at, cluster_id, partition_no, log_offset
        FROM {RECORDS} WHERE topic = 'market.trades')
    WHERE COLUMNS(*) IS NOT NULL AND side IN ('BUY', 'SELL') AND quantity > 0 AND price > 0)"""


MESSAGE_TRADES = f"""(SELECT * FROM {trade_messages()}
    QUALIFY row_number() OVER (PARTITION BY trade_id, event_date ORDER BY {NEWEST_FIRST}) = 1)"""

DELIVERIES = """(SELECT *, error IS NULL AS sent, (epoch_us(reported_at) - epoch_us(sent_at)) / 1000 AS latency
    FROM delivery_reports)"""
