"""Generate a small synthetic test archive covering the edge cases that the formats allow.

Values are drawn from short lists, so ties, duplicates and boundary values are common. The data is
skewed: one store and one order id each account for about a third of the rows. Amounts are
multiples of 0.25, so their floating-point sums are exact in any order.
"""

from __future__ import annotations

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from storepulse.sources.csv_export import HEADER

ORDER_FIELDS = [
    ("order_id", pa.int64()),
    ("order_time", pa.string()),
    ("store_id", pa.string()),
    ("region", pa.string()),
    ("sales_amount", pa.float64()),
    ("quantity", pa.int32()),
    ("temperature", pa.float64()),
    ("anomaly_flag", pa.int32()),
    ("anomaly_type", pa.string()),
]
SCHEMAS = {
    "retail_orders": pa.schema(ORDER_FIELDS),
    "order_increments": pa.schema(
        [*ORDER_FIELDS, ("device_id", pa.string()), ("delivery_no", pa.int32())]
    ),
    "order_csv_lines": pa.schema(
        [("line_id", pa.int64()), ("file_name", pa.string()), ("line", pa.string())]
    ),
    "order_messages": pa.schema(
        [
            ("message_id", pa.int64()),
            ("hub_partition", pa.int32()),
            ("enqueued_time", pa.timestamp("us")),
            ("body", pa.string()),
        ]
    ),
}

HOT_ORDER_ID = 7_000_000_000
STORES = ["S1"] * 6 + ["S2", "S2", "S3", "S4", "s1", "S2 ", "Å9", "", None]
REGIONS = ["North"] * 4 + ["north", "NORTH", " North", "Río Alto", "RÍO ALTO", "", None]
AMOUNTS = [12.25, 40.0, 40.0, 55.5, 80.75, 100.0, 0.0, -0.0, -40.0, 20000.0, None]
TEMPERATURES = [18.5, 19.0, 19.5, 20.0, 21.0] * 3 + [
    0.0,
    35.0,
    -0.1,
    35.1,
    -999.0,
    math.nan,
    None,
]
FLAGS = [0] * 9 + [1, 1, 1, 2, -1, None]
ANOMALY_TYPES = [
    None,
    None,
    "None",
    "PowerDip",
    "powerdip",
    "CoolingFailure",
    "log: a, b \\ 温度",
]
BAD_TIMES = [
    None,
    "",
    "n/a",
    "2024-02-30 10:00:00",
    "31/01/2024 10:00",
    "12:30",
    "2024",
]
BAD_FIELDS = ["N/A", "19,90", "1.5", "9" * 20]
BAD_VALUES = ["7", "NaN", 1.5, 3, 2**40, True, {"value": 1}]
BAD_BODIES = [None, "", "  ", "PING", "[]", "42", "null", "{}", '[{"order_id":1}]']
NUMERIC_COLUMNS = [
    "order_id",
    "sales_amount",
    "quantity",
    "temperature",
    "anomaly_flag",
]
# Lag from order time to enqueue time, at and just beyond each streaming threshold.
LAG_SECONDS = [0, 0, 1, 300, 301, -0.5, -3600, -3601, 86400, 86401, 6 * 86400]


def write_archive(folder: Path, seed: int = 7, size: int = 2400) -> str:
    generator = _DataGenerator(random.Random(seed), size)
    export = generator.export()
    tables = {
        "retail_orders": export,
        "order_increments": generator.deliveries(export),
        "order_csv_lines": generator.csv_lines(),
        "order_messages": generator.messages(),
    }
    for name, rows in tables.items():
        pq.write_table(
            pa.Table.from_pylist(rows, SCHEMAS[name]), folder / f"{name}.parquet"
        )
    return str(folder)


class _DataGenerator:
    def __init__(self, chance: random.Random, size: int):
        self.chance = chance
        self.pick = chance.choice
        self.size = size

    def export(self) -> list[dict]:
        timestamps = self.moments(datetime(2023, 12, 20), days=103, count=self.size)
        return [order for _, order in self.orders_at(timestamps)]

    def deliveries(self, export: list[dict]) -> list[dict]:
        timestamps = self.moments(datetime(2024, 2, 20), days=50, count=self.size // 2)
        orders = [
            order for _, order in self.orders_at(timestamps)
        ] + self.chance.sample(export, 100)
        devices = ["D1", "D2", None]
        delivery_numbers = [1, 2, 3, 5, 12]
        return [
            order
            | {
                "device_id": self.pick(devices),
                "delivery_no": self.pick(delivery_numbers),
            }
            for order in orders
        ]

    def csv_lines(self) -> list[dict]:
        row_counts = {
            "big.csv": self.size // 4,
            "a b+c%20=é.csv": 30,
            "one.csv": 1,
            "no_rows.csv": 0,
        }
        rows = []
        for name, count in row_counts.items():
            orders = map(
                self.order, self.moments(datetime(2024, 1, 25), days=12, count=count)
            )
            for line in [HEADER, *map(self.csv_line, orders)]:
                rows.append(
                    {"line_id": 10 * len(rows), "file_name": name, "line": line}
                )
        return rows

    def messages(self) -> list[dict]:
        timestamps = self.moments(datetime(2024, 2, 26), days=9, count=self.size // 2)
        return [
            {
                "message_id": 3 * index,
                "hub_partition": self.pick([0, 0, 1, 15]),
                "enqueued_time": ts + timedelta(seconds=self.pick(LAG_SECONDS)),
                "body": self.body(order),
            }
            for index, (ts, order) in enumerate(self.orders_at(timestamps))
        ]

    def moments(self, start: datetime, days: int, count: int) -> list[datetime]:
        return [
            start
            + timedelta(
                self.chance.randrange(days), hours=self.pick([0, 9, 10, 11, 17, 23])
            )
            for _ in range(count)
        ]

    def orders_at(self, timestamps: list[datetime]) -> list[tuple[datetime, dict]]:
        """Generate one order per timestamp, plus duplicates that differ in at most one column."""
        orders = [(ts, self.order(ts)) for ts in timestamps]
        for ts, order in self.chance.sample(orders, len(orders) // 5):
            column = self.pick(["region", "anomaly_type", "temperature", "store_id"])
            orders.append((ts, order | {column: self.order(ts)[column]}))
        self.chance.shuffle(orders)
        return orders

    def order(self, ts: datetime) -> dict:
        random_id = HOT_ORDER_ID + self.chance.randrange(3 * self.size)
        order = {
            "order_id": self.pick([HOT_ORDER_ID] * 10 + [None] + [random_id] * 19),
            "order_time": self.time_text(ts),
            "store_id": self.pick(STORES),
            "region": self.pick(REGIONS),
            "sales_amount": self.pick(AMOUNTS),
            "quantity": self.pick([1, 2, 3, 0, -1, None]),
            "temperature": self.pick(TEMPERATURES),
            "anomaly_flag": self.pick(FLAGS),
            "anomaly_type": self.pick(ANOMALY_TYPES),
        }
        if self.chance.random() < 0.02:
            edge_case_amounts = {
                "NAN": math.nan,
                "INF": math.inf,
                "NONE": None,
                "EVEN": 10000.0,
            }
            store, amount = self.pick(list(edge_case_amounts.items()))
            order |= {"store_id": store, "region": store, "sales_amount": amount}
        return order

    def time_text(self, ts: datetime) -> str | None:
        variants = [
            f"{ts:%Y-%m-%dT%H:%M:%S}Z",
            f"{ts + timedelta(hours=5, minutes=30):%Y-%m-%dT%H:%M:%S}+05:30",
            f"{ts - timedelta(hours=8):%Y-%m-%dT%H:%M}-08:00",
            f"{ts:%Y-%m-%d %H:%M:%S}.250",
            f" {ts:%Y-%m-%d %H:%M} ",
            f"{ts:%Y-%m-%d}",
            self.pick(["1970-01-01 00:00:00", "2031-12-31 23:59:59"]),
            self.pick(BAD_TIMES),
        ]
        return self.pick([f"{ts:%Y-%m-%d %H:%M:%S}"] * 20 + variants)

    def csv_line(self, order: dict) -> str:
        if self.chance.random() < 0.15:
            order = order | {self.pick(NUMERIC_COLUMNS): self.pick(BAD_FIELDS)}
        texts = ("" if value is None else str(value) for value in order.values())
        quote_all = self.chance.random() < 0.1
        fields = [f'"{text}"' if quote_all or "," in text else text for text in texts]
        malformed_rows = [
            fields[:4],
            [*fields, ""],
            [*fields, "resent"],
            [""],
            ["  "],
            [""] * 9,
            [HEADER],
        ]
        return ",".join(self.pick([fields] * 30 + malformed_rows)).replace("nan", "NaN")

    def body(self, order: dict) -> str | None:
        # JSON has no NaN or infinity.
        fields = json.loads(json.dumps(order), parse_constant=lambda _: None)
        if self.chance.random() < 0.1:
            fields[self.pick(NUMERIC_COLUMNS)] = self.pick(BAD_VALUES)
        body = json.dumps(
            dict(self.chance.sample(list(fields.items()), self.pick([9, 9, 9, 8])))
        )
        truncated = body[: self.chance.randrange(1, len(body))]
        return self.pick(
            [body] * 40 + [truncated, body + " x", body + body, self.pick(BAD_BODIES)]
        )
