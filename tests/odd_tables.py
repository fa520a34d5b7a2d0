"""Generate small input tables that cover edge cases. All data, including the corrupt payloads, is synthetic.

Values are sampled from short lists, so keys collide often, and timestamps fall on, just before and just after
load cutoffs, window boundaries and lateness thresholds.
"""

import json
import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.sources.inputs import INPUT_SCHEMAS

MICROSECOND = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
BASE_TIMESTAMPS = [
    datetime(2024, 1, day, 23, 50) for day in (16, 21, 23, 25, 29, 30)
] + [datetime(2024, 1, 27, 5, 30)]
DELAYS = [
    0 * MICROSECOND,
    0 * MICROSECOND,
    MICROSECOND,
    MINUTE,
    10 * MINUTE,
    10 * MINUTE,
    10 * MINUTE + MICROSECOND,
    -MICROSECOND,
    timedelta(days=3),
]

TRADE_IDS = [
    None,
    "",
    "t1",
    "T1 ",
    "é",
    *[f"T{number}" for number in range(20)],
    *["hot"] * 10,
]
DATES = [
    None,
    date.min,
    date.max,
    *[date(2024, 1, day) for day in (19, 19, 25, 25, 25, 26)],
]
INSTRUMENTS = [None, "", "unlisted", "B", "A", "A", "A"]
DESKS = [None, "", "rates", "Rates", "fx"]
VENUES = [None, "", "OTC", "X", "X"]
CURRENCIES = [None, "usd", "", *["USD", "EUR"] * 8]
PRICES = [
    None,
    *map(
        Decimal, ["0", "-1", "0.0001", "9999999999.9999", "10", "10", "10.5", "11.0001"]
    ),
]
VALUES = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    1e12,
    -1e12,
    1.0000001e12,
    0.0,
    *[1.5, -2.25, 300.0] * 10,
]
TOPICS = [
    "market.trades",
    "market.trades",
    "retail.pos",
    "retail.pos",
    "a/b=c %ü",
    "",
    "unregistered",
]

MISSING = object()
INVALID_FIELD_VALUES = [
    MISSING,
    None,
    "",
    "7",
    " 7 ",
    0,
    -1,
    1.0,
    2**31,
    2**63,
    True,
    [1],
    {"a": 1},
    "2024-02-30",
    "2024-1-9",
]
MALFORMED_PAYLOADS = [
    None,
    "",
    "{",
    "[]",
    "7",
    '"text"',
    "null",
    "{}",
    "{} {}",
    "{'a': 1}",
    ' {"a": 1}\n',
]
CSV_HEADERS = [
    *["receipt_id,store,sku,units,amount,sold_at"] * 4,
    "SOLD_AT,Amount,units,receipt_id",
    "receipt_id,units,units,amount,sold_at",
    "receipt_id,units,amount,sold_at,coupon",
    "receipt_id,,İ x",
    "",
]
CSV_FIELD_VALUES = {
    "units": ["1", "-2", "007", "1", "2", "1234567890", "+1", " 1", "1.0", "", "٣"],
    "amount": ["1", "-0.5", "2.25", "3", "999999999999.99", "1.234", ".5", "1e2", ""],
    "sold_at": [
        *["2024-01-20 10:00:00"] * 6,
        "2024-02-30 10:00:00",
        "2024-01-20 24:00:00",
        "2024-01-20T10:00:00",
    ],
}


def schema_text(*fields: tuple) -> str:
    """Build an Avro record schema as JSON from `(name, type)` and `(name, type, default)` tuples."""
    return json.dumps(
        {
            "type": "record",
            "name": "Event",
            "fields": [dict(zip(["name", "type", "default"], f)) for f in fields],
        }
    )


def write(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every input table to `output_dir` as Parquet. Tables missing from `tables` are written empty."""
    output_dir.mkdir(exist_ok=True)
    for name, ddl in INPUT_SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def generate_tables(seed: int) -> dict[str, list[dict]]:
    generator = _RandomDataGenerator(seed)
    return {
        "trade_events": generator.with_copies(generator.trade, 600),
        "market_quotes": generator.with_copies(generator.quote, 400),
        "risk_positions": generator.with_copies(generator.position, 300),
        "account_changes": generator.with_copies(generator.account_change, 60),
        "send_requests": generator.with_copies(generator.request, 300),
        "topic_records": generator.with_copies(generator.record, 600),
        "trade_reviews": [generator.review(number) for number in range(300)],
        "offset_commits": [generator.offset_commit(number) for number in range(80)],
        "delivery_reports": [generator.report(number) for number in range(200)],
        "staged_files": generator.staged_files(60),
        "schema_versions": generator.schema_versions(),
        "instruments": [
            {
                "instrument": "A",
                "asset_class": "equity",
                "issuer": "Acme",
                "currency": "USD",
            },
            {"instrument": "", "asset_class": "", "currency": ""},
            {"instrument": "B"},
        ],
    }


class _RandomDataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def each(self, **choices: list) -> dict:
        return {name: self.pick(values) for name, values in choices.items()}

    def with_copies(self, row_factory, count: int) -> list[dict]:
        rows = [row_factory(number) for number in range(count)]
        rows += self.random.choices(rows, k=count // 10) + [rows[0]] * (count // 10)
        return self.random.sample(rows, len(rows))

    def time(self) -> datetime:
        return (
            self.pick(BASE_TIMESTAMPS)
            + self.pick([0, 1, 5, 10, 11, 40, 70]) * MINUTE
            + self.pick([0, 0, 0, 1, -1]) * MICROSECOND
        )

    def clocks(self) -> dict:
        event_time = self.time()
        reported_time = self.pick(
            [None, None, datetime(1, 1, 2), datetime(9999, 12, 30), *[event_time] * 40]
        )
        return {
            "event_timestamp": reported_time,
            "received_at": event_time + self.pick(DELAYS),
        }

    def trade(self, number: int) -> dict:
        return self.clocks() | self.each(
            event_id=[number - 5],
            trade_id=TRADE_IDS,
            event_date=DATES,
            status=[None, "new", "CANCEL", "AMEND", *["NEW"] * 5],
            account_id=[None, -1, 1, 1, 1, 2, 99],
            desk=DESKS,
            instrument=INSTRUMENTS,
            side=[None, "buy", *["BUY", "SELL"] * 4],
            quantity=[None, 0, -(2**31), 2**31 - 1, 1, 5, 5, 1000],
            price=PRICES,
            currency=CURRENCIES,
            venue=VENUES,
            replaces_trade_id=[*TRADE_IDS, *["gone", None] * 4],
            note=[None, "", "😀\n,"],
        )

    def quote(self, number: int) -> dict:
        fields = self.each(
            quote_id=[number],
            instrument=INSTRUMENTS,
            venue=VENUES,
            bid=PRICES,
            ask=PRICES,
        )
        return self.clocks() | fields

    def position(self, number: int) -> dict:
        return self.clocks() | self.each(
            position_id=[number],
            trade_id=TRADE_IDS,
            feed=["", "rare", *["main"] * 8],
            desk=DESKS,
            position_value=VALUES,
            currency=CURRENCIES,
        )

    def account_change(self, number: int) -> dict:
        after_image = self.each(
            territory=[None, "north", "south"],
            tier=["", "gold"],
            credit_limit=[None, Decimal("1.50")],
        )
        change = self.each(
            change_id=[number - 5],
            account_id=[-1, 1, 1, 2, 3, 4, 5],
            op=["I", "U", "D", "d"],
        )
        return change | {
            "changed_at": self.time(),
            "received_at": self.time(),
            "after_image": self.pick([None, after_image]),
        }

    def review(self, number: int) -> dict:
        fields = self.each(
            event_id=range(0, 700, 3), flagged=[None, True, False, False]
        )
        return fields | {"review_id": number, "reviewed_at": self.time()}

    def payload(self, topic: str) -> str | None:
        if self.random.random() < 0.15:
            return self.pick(MALFORMED_PAYLOADS)
        return json.dumps(
            self.members(topic),
            indent=self.pick([None, 1]),
            ensure_ascii=self.pick([True, False]),
        )

    def members(self, topic: str) -> dict:
        if topic == "events.dlq":
            original_topic = self.pick(TOPICS)
            fields = self.each(original_key=[None, "", "k"], error=["late", "bad"])
            fields |= {
                "original_topic": original_topic,
                "payload": self.members(original_topic),
            }
        elif topic == "market.trades":
            fields = self.each(
                trade_id=TRADE_IDS,
                event_date=["2024-01-19", "2024-02-29"],
                status=["NEW", "CANCEL"],
            )
            fields |= self.each(
                desk=DESKS[1:], instrument=INSTRUMENTS[1:], side=["BUY", "SELL"]
            )
            fields |= self.each(quantity=[1, 2**31 - 1], price=[3, 0.25, 1e-7])
        else:
            fields = self.each(
                store=["S1", "", "ö"], units=[1, -3, 2**31 - 1], amount=[0, 2.5, -1.5]
            )
            fields |= self.each(
                event_time_ms=[0, 1705449628306, 4102444800000, 4102444800001]
            )
        if self.random.random() < 0.4:
            fields[self.pick([*fields, "extra"])] = self.pick(INVALID_FIELD_VALUES)
        return {name: value for name, value in fields.items() if value is not MISSING}

    def request(self, number: int) -> dict:
        request = self.each(
            topic=TOPICS,
            msg_key=[None, "", "k", "k", "ключ", " k"],
            headers=[
                None,
                [],
                [{"key": "a", "value": None}, {"key": "a", "value": "é"}],
            ],
            partition_no=[None, None, None, -2, -1, 0, 11, 12],
        )
        return request | {
            "request_id": number,
            "payload": self.payload(request["topic"]),
            "requested_at": self.time(),
        }

    def record(self, number: int) -> dict:
        topic = self.pick([*TOPICS, "events.dlq", "events.dlq"])
        payload = self.payload(topic)
        return self.each(
            cluster_id=[1, 1, 2],
            topic=[topic],
            partition_no=[0, 0, 11],
            log_offset=[number * self.pick([1, 1, 1 << 20])],
            appended_at=[self.time()],
            msg_key=[None, b"", b"unknown", b"\xff", b"k"],
            msg_value=[b'{"store": "\xff"}', *[payload and payload.encode()] * 20],
        )

    def offset_commit(self, number: int) -> dict:
        topic_partition = self.each(
            cluster_id=[1, 2, 3], topic=TOPICS[:4], partition_no=[0, 5, 11]
        )
        commit = self.each(
            consumer_group=["a", "b", ""], next_offset=[0, 300, 600, 1 << 40]
        )
        return (
            topic_partition
            | commit
            | {"commit_id": number, "committed_at": self.time()}
        )

    def report(self, number: int) -> dict:
        sent_at = self.time()
        latency_threshold = timedelta(milliseconds=100)
        return self.each(
            report_id=[number],
            producer=["p", ""],
            topic=TOPICS[:5],
            batch_id=[None, 1, 2, 3],
            sent_at=[sent_at],
            reported_at=[
                sent_at - MICROSECOND,
                sent_at,
                sent_at + latency_threshold,
                sent_at + latency_threshold + MICROSECOND,
            ],
            value_bytes=[None, 0, 100, 2**31 - 1],
            error=[None, None, None, "", "timeout"],
        )

    def staged_files(self, count: int) -> list[dict]:
        texts = [self.file_text() for _ in range(count // 2)]
        uploads = [
            self.each(file_name=["a.csv", "b.csv"], file_text=texts)
            for _ in range(count)
        ]
        return [
            upload | {"file_id": number, "staged_at": self.time()}
            for number, upload in enumerate(uploads)
        ]

    def file_text(self) -> str:
        header = self.pick(CSV_HEADERS)
        lines = [
            ",".join(
                self.pick(CSV_FIELD_VALUES.get(name, ["x", "y", '"q"', ""]))
                for name in header.lower().split(",")
            )
            for _ in range(self.pick([0, 4, 12]))
        ]
        lines += self.random.sample(["", " ", "a,b", ",,,,,,,"], 2)
        return self.pick(["\n", "\r\n"]).join([header, *lines]) + self.pick(["", "\n"])

    def schema_versions(self) -> list[dict]:
        trade_fields = (
            ("trade_id", "string"),
            ("quantity", "int"),
            ("price", "double"),
            ("desk", ["null", "string"]),
        )
        sale_fields = (
            ("store", "string", "none"),
            ("units", "long"),
            ("amount", "float"),
            ("extra", ["null", "boolean"], None),
        )
        submissions = [
            ("market.trades-value", 2, schema_text(("gone", "int"))),
            ("market.trades-value", 10, schema_text(*trade_fields)),
            ("market.trades-value", 11, "not a schema"),
            ("retail.pos-value", 1, schema_text(*sale_fields)),
            ("a/b=c %ü-value", 1, schema_text(*sale_fields[:2])),
            ("-value", 1, schema_text(*sale_fields[:1])),
            ("unregistered-key", 1, schema_text(*sale_fields)),
            ("unregistered-value", 1, '{"fields": 3}'),
            *[
                (f"evolving-{n % 5}-value", n, self.evolving_schema())
                for n in range(40)
            ],
        ]
        columns = ["schema_id", "submitted_at", "subject", "version_no", "schema_text"]
        return [
            dict(zip(columns, (2**32 + n, self.time(), *row)))
            for n, row in enumerate(submissions)
        ]

    def evolving_schema(self) -> str:
        declarations = [
            ("int",),
            ("long", 0),
            ("float",),
            ("double", 1.5),
            ("string",),
            (["null", "long"], None),
        ]
        names = self.random.sample(["a", "A", "b"], self.pick([0, 1, 2, 3]))
        return schema_text(*[(name, *self.pick(declarations)) for name in names])
