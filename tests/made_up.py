"""Synthetic source tables for tests. All names, addresses and malformed values are fictitious."""

import csv
import io
import json
import random
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from quayside.schemas import (
    COLUMN_TO_HEADER,
    ORDER_FIELDS,
    ORDER_HEADERS,
    SOURCE_SCHEMAS,
    TEXT,
)

NAN = float("nan")
FIRST_DAY = datetime(2023, 1, 1)

EDGE_CASE_TEXTS = (
    "",
    " ",
    "NA",
    "null",
    ' a "b", c ',
    "x\ny",
    "x\r\ny\r",
    "back\\",
    "\ttab\xa0",
    "#",
    '"',
    "É店🙂",
    "ｚ",
)
INVALID_TIMESTAMPS = (
    "",
    "soon",
    "2/30/2024 1:00",
    "2024-01-05 24:00:00",
    " 2024-01-05",
    "2024-01-05T01:02:03Z",
    "2024-1-5",
)
NUMBER_TEXTS = (
    "3.0",
    "2.5",
    "-2.5",
    " 1.5e1 ",
    "+.5",
    "7.",
    "007",
    "1,299.00",
    "nan",
    "n/a",
    "1d",
    "0x10",
    "\t1",
)
MALFORMED_PAYLOADS = (
    None,
    "",
    "  ",
    "\t",
    "null",
    "7",
    "[]",
    '[{"Order Id": 1}]',
    '{"Order Id": 1',
    "{} {}",
    "{'a': 1}",
)


def write_table(
    folder: Path, table: str, rows: Iterable[Mapping], part: str = "part"
) -> None:
    """Write one Parquet part file to a source table. Columns missing from a row are null."""
    path = folder / f"{table}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(SOURCE_SCHEMAS[table])),
        path / f"{part}.parquet",
    )


def write_sources(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all source tables and return the folder path. Tables not provided are written empty."""
    for table in SOURCE_SCHEMAS:
        write_table(folder, table, tables.get(table, ()))
    return str(folder)


def line(line_no: int, file_date_iso: str = "2024-01-02", **fields: object) -> dict:
    """Build an order line with only a line number, a file date and the given fields."""
    return {
        "line_no": line_no,
        "file_date": date.fromisoformat(file_date_iso),
        **fields,
    }


def make_message(
    offset: int, partition: int = 0, sent: str = "2024-11-01T00:00", **fields: object
) -> dict:
    """Build a Kafka message whose JSON payload contains the given order fields."""
    payload = json.dumps(
        {COLUMN_TO_HEADER[name]: value for name, value in fields.items()}
    )
    sent_at = datetime.fromisoformat(sent)
    return {
        "topic_partition": partition,
        "topic_offset": offset,
        "sent_at": sent_at,
        "payload": payload,
    }


class AdversarialDataset:
    """Generate small source tables that satisfy their data contracts but are otherwise full of edge cases.

    Keys are skewed: a single order, customer, product and partition each account for about a third of the rows.
    Line numbers are not ordered by file date, item IDs are reused across orders, and unconstrained columns
    sometimes contain nulls or edge-case values.
    """

    def __init__(self, seed: int, size: int = 1200):
        self.random = random.Random(seed)
        self.size = size

    def tables(self) -> dict[str, list[dict]]:
        """Generate rows for all eight source tables, keyed by table name."""
        line_numbers = self.random.sample(range(self.size * 3), self.size)
        return {
            "order_lines": [self._line(line_no) for line_no in line_numbers],
            "order_csv_records": self._csv_records(),
            "order_messages": self._messages(),
            "send_failures": [
                {
                    "line_no": self.random.randrange(60),
                    "error_text": self._pick(EDGE_CASE_TEXTS),
                }
                for _ in range(200)
            ],
            "order_returns": self._with_copies(
                [self._return(index) for index in range(self.size // 3)]
            ),
            "customer_complaints": self._with_copies(
                [self._complaint(index) for index in range(self.size // 4)]
            ),
            "store_regions": [
                self._store(sheet_row)
                for sheet_row in self.random.sample(range(200), 60)
            ],
            "rate_documents": self._rate_documents(),
        }

    def _pick(self, *options: Iterable) -> object:
        return self.random.choice([value for group in options for value in group])

    def _id(self, cardinality: int) -> str:
        if self.random.random() < 1 / 3:
            return "7"
        return self._pick(("", "", "", "", "0")) + str(
            self.random.randrange(cardinality)
        )

    def _label(self, prefix: str, cardinality: int) -> str:
        label = f"{prefix} {self.random.randrange(cardinality)}"
        return self._pick([label] * 8, (label.upper(), f" {label} "))

    def _moment(self) -> datetime:
        # Most timestamps fall in a peak period that spans a daylight saving time transition in New York.
        day = (
            self.random.randrange(760)
            if self.random.random() < 0.3
            else self.random.randrange(420, 460)
        )
        return FIRST_DAY + timedelta(
            days=day,
            hours=self._pick((0, 2, 5, 6, 23)),
            minutes=self._pick((0, 15, 59)),
        )

    def _time_text(self, ts: datetime) -> str:
        us_timestamp = f"{ts.month}/{ts.day}/{ts.year} {ts.hour}:{ts:%M}"
        valid_timestamps = (
            us_timestamp,
            f"{us_timestamp}:07",
            f"{ts:%Y-%m-%d}",
            str(ts),
            f"{ts.isoformat()}.25",
        )
        return self._pick(
            INVALID_TIMESTAMPS if self.random.random() < 0.05 else valid_timestamps
        )

    def _spoil(self, row: dict, *protected_columns: str) -> dict:
        for name, value in row.items():
            if name not in protected_columns and self.random.random() < 0.08:
                dirty = (
                    EDGE_CASE_TEXTS
                    if isinstance(value, str)
                    else (NAN,) if isinstance(value, float) else (None,)
                )
                row[name] = self._pick(dirty) if self.random.random() < 0.5 else None
        return row

    def _with_copies(self, rows: list[dict]) -> list[dict]:
        return rows + self.random.choices(rows[:20], k=len(rows) // 3)

    def _order_fields(self, ordered_at: datetime) -> dict:
        customer_id = self._id(self.size // 8)
        email_id = int(customer_id) + self.random.randrange(2)
        fields = {
            name: self._label(name, 2)
            for name, dtype in ORDER_FIELDS.items()
            if dtype == TEXT
        }
        fields.update(
            order_id=self._id(self.size // 3),
            order_item_id=self._id(self.size // 2),
            order_customer_id=customer_id,
            order_date_dateorders=self._time_text(ordered_at),
            shipping_date_dateorders=self._time_text(
                ordered_at + timedelta(self.random.randrange(-1, 9))
            ),
            order_country=self._label("Länd", 4),
            sales=self._pick(
                [self.random.randrange(50_000) / 100] * 12,
                (0.0, -0.0, -19.99, 19.99, 1e6, 1000000.01),
            ),
            order_item_quantity=self.random.randrange(6),
            order_item_discount=self.random.randrange(2000) / 100,
            order_profit_per_order=self.random.randrange(-3000, 9000) / 100,
            benefit_per_order=self._pick((1e7, 1e-7, 0.1 + 0.2, -4.0)),
            days_for_shipping_real=self.random.randrange(9),
            days_for_shipment_scheduled=self._pick((-1, 0, 2, 2, 4, 4, 2**40)),
            delivery_status=self._pick(
                ("Shipping on time", "shipping on time", "Shipped late")
            ),
            late_delivery_risk=self._pick((0, 0, 1, 1, 2)),
            customer_fname=self._label("Ann", 30),
            customer_lname=self._label("Bé", 30),
            customer_zipcode=f"{self.random.randrange(50):05}",
            customer_email=self._pick(
                (
                    f"k{email_id}@shop.example",
                    f" K{email_id}@shop.example",
                    "withheld",
                    "withheld",
                )
            ),
            product_card_id=self._id(12),
            product_price=self._pick((49.99, 50.0, 50.0, 200.0, 200.01)),
        )
        return self._spoil({name: fields[name] for name in ORDER_FIELDS})

    def _line(self, line_no: int) -> dict:
        ordered_at = self._moment()
        file_date = ordered_at.date() + timedelta(
            self._pick((-1, 0, 1, 1, 1, 2, 90, 200))
        )
        file_date = self._pick(
            [file_date] * 30, (date(2023, 7, 1), date(2024, 1, 1), date(2025, 1, 15))
        )
        return {
            "line_no": line_no,
            "file_date": file_date,
            **self._order_fields(ordered_at),
        }

    def _with_number_texts(self, fields: dict) -> dict:
        numeric_columns = (
            name for name, dtype in ORDER_FIELDS.items() if dtype != TEXT
        )
        return fields | {
            name: self._pick(NUMBER_TEXTS)
            for name in numeric_columns
            if self.random.random() < 0.1
        }

    def _csv_records(self) -> list[dict]:
        records = []
        for file_name in ("north.csv", "south.csv", "header_only.csv"):
            rows = [list(ORDER_HEADERS)]
            for _ in range(0 if file_name == "header_only.csv" else 80):
                values = list(
                    self._with_number_texts(self._order_fields(self._moment())).values()
                )
                rows.append(
                    self._pick([values] * 12, (values[:-1], [*values, ""], [], rows[0]))
                )
            for row in rows:
                buffer = io.StringIO()
                csv.writer(buffer).writerow(row)
                encoded = (
                    buffer.getvalue().removesuffix("\r\n").encode("latin-1", "replace")
                )
                records.append(
                    {
                        "record_no": len(records) * 2,
                        "file_name": file_name,
                        "record_bytes": encoded,
                    }
                )
        return self.random.sample(records, len(records))

    def _payload(self) -> str | None:
        if self.random.random() < 0.06:
            return self._pick(MALFORMED_PAYLOADS)
        body = {}
        for name, value in self._with_number_texts(
            self._order_fields(self._moment())
        ).items():
            if (
                name.endswith("_id")
                and value
                and value.isascii()
                and value.isdigit()
                and self.random.random() < 0.5
            ):
                value = int(value)
            key = self._pick(
                [COLUMN_TO_HEADER[name]] * 60,
                (COLUMN_TO_HEADER[name].upper(), "Extra, {key}=(1)"),
            )
            body[key] = self._pick([value] * 40, (NAN, "NaN"))
        return json.dumps({**body, "kafka_ingested_at": self._moment().isoformat()})

    def _messages(self) -> list[dict]:
        messages, next_offset = [], [0, 0, 0, 0]
        for index in range(self.size):
            partition = self._pick((0, 0, 0, 1, 1, 2, 3))
            is_retry = messages and self.random.random() < 0.1
            sent_at = datetime(2025, 1, 5) + timedelta(
                hours=index // 5 + self.random.randrange(-40, 40)
            )
            messages.append(
                {
                    "topic_partition": partition,
                    "topic_offset": next_offset[partition],
                    "sent_at": sent_at,
                    "payload": (
                        self.random.choice(messages)["payload"]
                        if is_retry
                        else self._payload()
                    ),
                }
            )
            next_offset[partition] += self._pick((1, 1, 1, 2))
        return messages

    def _return(self, index: int) -> dict:
        row = {
            "return_id": self._pick(("R", "r", "R'", "É")) + str(index),
            "order_id": self._id(self.size // 3),
            "return_date": self._time_text(self._moment()),
            "return_reason": self._label("Reason", 3),
            "refund_amount": Decimal(
                self._pick([self.random.randrange(-500, 52_000)] * 9, (0, 50_000))
            )
            / 100,
        }
        return self._spoil(row, "return_id")

    def _complaint(self, index: int) -> dict:
        row = {
            "complaint_id": f"C{index}",
            "customer_id": self._id(self.size // 6),
            "complaint_date": self._time_text(self._moment()),
            "complaint_type": self._label("Type", 2),
            "resolved": self._pick(
                ("True", "False", " yes ", "T", "1", "0", "pending", "true\t")
            ),
        }
        return self._spoil(row, "complaint_id")

    def _store(self, sheet_row: int) -> dict:
        row = {
            "sheet_row": sheet_row,
            "store_id": self._id(40),
            "store_name": self._pick(EDGE_CASE_TEXTS),
            "city": self._label("City", 5),
            "country": self._label("Länd", 6),
            "region": self._label("Île", 3) + self._pick(("", "\t", "\xa0 ")),
            "manager_name": self._label("Manager", 9),
            "open_date": self._time_text(
                self._moment() + timedelta(self._pick((-3000, 0, 900)))
            ),
        }
        return self._spoil(row, "sheet_row")

    def _rate_documents(self) -> list[dict]:
        days = [self._moment().date() for _ in range(60)] + [
            date(2025, 1, day) for day in range(4, 16)
        ] * 3
        documents = []
        for fetch_id, day in enumerate(self.random.sample(days, len(days))):
            rates = {
                currency: self._pick(
                    [self.random.randrange(5000, 15000) / 10000] * 9,
                    (2, 1e-7, None, "0.5", True),
                )
                for currency in self.random.sample(
                    ("USD", "GBP", "EUR", "JPY", "gbp", "XXA"), 5
                )
            }
            body = {
                "base": "USD",
                "date": self._pick((str(day), "today")),
                "rates": rates,
            }
            text = json.dumps(body, indent=2)
            invalid = (
                None,
                text[:-3],
                f"{text} x",
                f"[{text}]",
                *(json.dumps(body | {key: 1}) for key in body),
            )
            documents.append(
                {
                    "fetch_id": fetch_id,
                    "run_date": day,
                    "response": self._pick([text] * 16, invalid),
                }
            )
        return documents
