"""Generate small test tables in which nearly every value is an edge case.

All data is synthetic, including the email addresses and the intentionally malformed JSON. Values
are drawn from small pools so that ties, duplicates and near-duplicates are common.
"""

import json
import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from ordermart import schemas
from ordermart.entities import ENTITIES, LINE_FIELDS, SHIPMENT, Field, FieldType
from tests.builders import arrow_table, utc_datetime

TABLES = (
    schemas.EVENTS_RAW,
    schemas.FEED_LINES,
    schemas.EXPORT_FILES,
    schemas.STAGED_ORDERS,
    schemas.FX_RATES,
    *schemas.FACTS,
)

EDGE_CASE_STRINGS = [
    "",
    " ",
    "true",
    "{x}",
    "[1]",
    '{"id":"o1"}',
    "null",
    'a,"b"\nc\\',
    "\r\n",
    "Émile",
    "📦",
    "ｚ",
]
INVALID_VALUES = [None, "", True, False, {}, [], [1], {"value": 5}]
STATUSES = [
    "success",
    "success",
    "failed",
    "paid",
    " Paid ",
    "SUCCESS",
    "pending",
    "Lagos",
    " ",
]
SHIPMENT_STATUSES = [
    "CREATED",
    "picked_up",
    " Picked_Up",
    "IN_TRANSIT",
    "DELIVERED",
    "failed",
]
CURRENCIES = ["NGN", "NGN", "NGN", "USD", "USD", "usd", "EUR"]
VENDORS = ["v1", "v1", "v2", "V1", "", "📦", "ｚ"]
RAW_NUMBERS = [
    1,
    2,
    3,
    100,
    100,
    0,
    -5,
    2.5,
    0.125,
    1e-7,
    "12",
    "-3.50",
    "1e3",
    "1E3",
    "12.",
    " 1",
    "n/a",
]
RAW_TIMESTAMPS = [
    "2025-01-10T08:00:00Z",
    "2025-01-10T08:00:00Z",
    "2025-01-11T08:00:00Z",
    "2025-01-11T08:00:00.000001Z",
    "2025-01-10 09:00+01:00",
    "2025-01-09T23:30-05:00",
    "2025/01/10 08:15:00",
    "2025-01-10",
    "2025-03-09 02:30",
    "1969-12-31T23:59:59.5",
    1736496000,
    "1736499600",
    0,
    1736496000000,
    "2025-02-30",
    "2025-01/10",
    "2025-01-10 24:00",
    "2025-01-10Z",
    " 2025-01-10",
    "2025-01-10\n",
    "08:00:00",
    "10/01/2025",
]
INVALID_JSON_RECORDS = [
    "",
    " ",
    "[]",
    "null",
    "7",
    '"{\\"id\\": 1}"',
    "{}",
    "{'id': 'o1'}",
    '{"id": "o1"} x',
]
EVENT_TYPES = [
    *("order_created", "payment_succeeded", "refund_issued", "shipment_updated") * 5,
    "historical_order",
    "ORDER_CREATED",
    "order_refunded",
    "Shipment/Payment=" + "x" * 300,
    "heartbeat",
    "null",
    "",
    None,
]
AMOUNTS = [
    100.0,
    100.0,
    100.0,
    200.0,
    0.0,
    -40.0,
    0.005,
    1.005,
    33.333,
    1e12,
    float("nan"),
]
TIME_DELTAS = [
    timedelta(seconds=seconds)
    for seconds in (0, 0, 0.5, 600, 600.000001, 86_399.999999, 86_400)
]


def write_empty_tables(output_dir: Path) -> str:
    return _write(output_dir, {spec: [] for spec in TABLES})


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    return _write(output_dir, _EdgeCaseDataGenerator(seed).tables())


def _write(output_dir: Path, tables: dict) -> str:
    for spec, rows in tables.items():
        pq.write_table(
            arrow_table(spec, rows),
            output_dir / f"{spec.name}.parquet",
            write_statistics=False,
        )
    return str(output_dir)


class _EdgeCaseDataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def or_null(self, value: object) -> object:
        return None if self.chance(0.1) else value

    def tables(self) -> dict:
        staged_orders = [
            {**self.fact_row(schemas.FACT_ORDERS), "row_id": 3 * i} for i in range(300)
        ]
        feed_lines = [
            {"line_id": -i, "feed_date": self.feed_date(), "line_text": self.line()}
            for i in range(400)
        ]
        fx_rates = [
            {
                "rate_date": self.or_null(self.instant().date()),
                "usdngn": self.pick([None, 0, 901, 1500]),
            }
            for _ in range(12)
        ]
        return {
            schemas.EVENTS_RAW: self.with_copies(
                [self.event() for _ in range(900)], "event_id"
            ),
            schemas.FEED_LINES: feed_lines,
            schemas.EXPORT_FILES: self.export_files(),
            schemas.STAGED_ORDERS: staged_orders,
            schemas.FX_RATES: fx_rates,
            **{spec: self.fact(spec) for spec in schemas.FACTS},
        }

    def with_copies(self, rows: list[dict], key: str) -> list[dict]:
        """Deduplicate rows by key and ingestion time, then add exact duplicates at random."""
        unique_rows = {
            (row[key], row.get("ingested_at") or row["_ingested_at"]): row
            for row in rows
        }
        return [
            row for row in unique_rows.values() for _ in range(self.pick([1, 1, 1, 2]))
        ]

    def text(self, name: str) -> object:
        if name == "order_id" and self.chance(0.33):
            return "house"
        if self.chance(0.08):
            return self.pick(EDGE_CASE_STRINGS)
        pools = {
            "status": STATUSES,
            "currency": CURRENCIES,
            "vendor_id": VENDORS,
            "payment_method": ["card", "ussd"],
            "carrier": ["Fast, Sons", "slow"],
            "sku": ["a", "a", "b", "b", "c", "d", "e", "A"],
        }
        if name in pools:
            return self.pick(pools[name])
        if name == "email":
            return self.pick(["{}@mail.example", " {}@MAIL.example"]).format(
                self.random.randrange(150)
            )
        return f"{name[0]}{self.random.randrange(30 if name == 'shipment_id' else 120)}"

    def instant(self):
        days = self.pick([0, 0, 0, 1, 6, 7, 8, 14, 45, 75])
        return (
            utc_datetime("2024-10-18") + timedelta(days=days) + self.pick(TIME_DELTAS)
        )

    def load_time(self):
        return (
            utc_datetime("2025-01-01")
            + timedelta(days=self.pick([0, 7, 14, 17, 19, 26]))
            + self.pick(TIME_DELTAS)
        )

    def feed_date(self) -> date:
        return date(2025, 2, self.pick([1, 2, 5, 6, 20]))

    def fact_row(self, spec) -> dict:
        generators = {
            schemas.STRING: self.text,
            schemas.DOUBLE: lambda _: self.pick(AMOUNTS),
            schemas.TIMESTAMP: lambda _: self.instant(),
        }
        row = {
            field.name: self.or_null(generators[field.dataType](field.name))
            for field in spec.schema
        }
        return {**row, "_ingested_at": self.load_time()}

    def fact(self, spec) -> list[dict]:
        key = spec.required_column
        rows = [{**self.fact_row(spec), key: self.text(key)} for _ in range(250)]
        if spec is schemas.FACT_ORDERS:
            return list({row[key]: row for row in rows}.values())
        return self.with_copies(rows, key)

    def sent_value(self, field: Field, statuses: list[str]) -> object:
        if self.chance(0.12):
            return self.pick(INVALID_VALUES)
        pools = {
            FieldType.STATUS: statuses,
            FieldType.NUMBER: RAW_NUMBERS,
            FieldType.TIME: RAW_TIMESTAMPS,
        }
        if field.kind in pools:
            return self.pick(pools[field.kind])
        return self.random.randrange(3) if self.chance(0.05) else self.text(field.name)

    def sent_object(self, fields, statuses=STATUSES) -> dict:
        record = {}
        for field in fields:
            for key in self.random.choices(
                field.all_keys, k=self.pick([0, 1, 1, 1, 2, 3])
            ):
                parent, _, child = key.partition(".")
                value = self.sent_value(field, statuses)
                if child and isinstance(record.get(parent), dict):
                    record[parent] = {**record[parent], child: value}
                else:
                    record[parent] = {child: value} if child else value
        return record

    def sent_list(self, make_item) -> object:
        if self.chance(0.15):
            return self.pick([None, "[]", {}])
        length = self.pick(range(7))
        return [
            self.pick([None, 1, "x", []]) if self.chance(0.1) else make_item()
            for _ in range(length)
        ]

    def payload(self, event_type: str | None) -> dict:
        entity = next(
            (e for e in ENTITIES if e.name in (event_type or "").lower()), ENTITIES[0]
        )
        record = self.sent_object(
            entity.fields, SHIPMENT_STATUSES if entity is SHIPMENT else STATUSES
        )
        for key in entity.line_keys:
            if self.chance(0.6):
                record[key] = self.sent_list(lambda: self.sent_object(LINE_FIELDS))
        if entity is SHIPMENT and self.chance(0.5):
            update_fields = (
                Field("status", FieldType.STATUS, ("status",)),
                Field("at", FieldType.TIME, ("time",)),
            )
            record["updates"] = self.sent_list(
                lambda: self.sent_object(update_fields, SHIPMENT_STATUSES)
            )
        if self.chance(0.1):
            record.update(
                {
                    "a.b": 1,
                    "a": {"b": "x", "": {}},
                    "": {"": None},
                    "ORDER_ID": "shouted",
                }
            )
        if self.chance(0.05):
            for _ in range(self.pick([3, 4, 5, 9])):
                record["deep"] = {"deep": record.get("deep", True), "n": 1}
        return record

    def spelled(self, value: object) -> str:
        """Serialize a value to JSON with random formatting, occasionally returning an invalid record instead."""
        text = json.dumps(
            value, ensure_ascii=self.chance(0.5), sort_keys=self.chance(0.5)
        )
        if self.chance(0.07):
            return self.pick(
                [
                    *INVALID_JSON_RECORDS,
                    text[:-1],
                    text + text,
                    f"{text},{text}",
                    text + "]",
                ]
            )
        return self.pick([text, text, f" {text}\t"])

    def envelope(self) -> dict:
        return {
            "event_id": f"e{self.random.randrange(1200)}",
            "event_type": self.pick(EVENT_TYPES),
            "event_time": self.or_null(str(self.pick(RAW_TIMESTAMPS))),
            "vendor": self.or_null(self.pick(VENDORS)),
        }

    def event(self) -> dict:
        envelope = self.envelope()
        payload = (
            None
            if self.chance(0.02)
            else self.spelled(self.payload(envelope["event_type"]))
        )
        return {**envelope, "payload": payload, "ingested_at": self.load_time()}

    def line(self) -> str:
        line = {**self.envelope(), "ingested_at": self.pick(RAW_TIMESTAMPS)}
        payload = self.payload(line["event_type"])
        line["payload"] = self.pick(
            [payload] * 8 + [json.dumps(payload), None, [payload], "", 5]
        )
        if self.chance(0.1):
            line["event_id"] = self.pick([None, "", 7, {}, " ", "true"])
        if self.chance(0.1):
            del line[self.pick(list(line))]
        return self.spelled(line)

    def export_files(self) -> list[dict]:
        files = [{"file_path": "a/coupons_2023.json", "file_text": "[{}]"}]
        for entity in ENTITIES:
            # Use distinct IDs so that content-derived event IDs never break ties for the latest version.
            records = [
                {**self.payload(entity.name), entity.key: f"old{i}"} for i in range(25)
            ]
            for record in records[:12]:
                record["vendor_id"] = self.pick(
                    [*INVALID_VALUES, 0, 7, "0", "false", "v1"]
                )
            for subdir in (
                "",
                "a/",
                "a/resent/",
                "a b%/",
                "_x/",
                "é:" + "long" * 70 + "/",
            ):
                elements = self.random.choices(
                    [*records, None, 3, "{}", []], k=self.pick([0, 9, 15])
                )
                path = f"{subdir}{entity.name}s_2023.json"
                files.append({"file_path": path, "file_text": self.spelled(elements)})
        return files
