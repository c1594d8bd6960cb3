"""Small input tables rich in edge cases: nulls, ties, duplicates, hot keys and boundary values.

All data is synthetic, including the contact details and malformed files.
"""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from tallystar.sources.schemas import SOURCE_SCHEMAS
from tests.tables import write_inputs

EDGE_CASE_DATES = (
    *(
        None,
        "",
        "pending",
        "2025-02-30",
        "2023-02-29",
        "2024-02-29",
        "0000-01-01",
        "0001-01-01",
    ),
    *(
        "1582-10-10",
        "9999-12-31",
        "2025-1-05",
        " 2025-01-05",
        "2025-01-05\n",
        "２０２５-01-05",
    ),
    *(
        "06/14/2024",
        "13/01/2024",
        "14.06.2024",
        "2025-03-09 00:30:00",
        "2025-03-09 24:00:00",
    ),
    *(
        "2025-03-09 23:59:60",
        "2025-07-01",
        "2025-10-02",
        "2025-10-03",
        "2025-12-31",
        "2026-01-01",
    ),
)
EDGE_CASE_NUMBERS = (
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    -5.0,
    0.125,
    1.005,
    2.675,
    123456.78,
)
EDGE_CASE_DISCOUNTS = (
    None,
    math.nan,
    math.inf,
    -0.05,
    0.15,
    0.25,
    0.26,
    1.0,
    15.0,
    0.005,
    0.123456,
)
EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    " padded ",
    'say "hi"',
    "a,b",
    "back\\slash",
    "two\nlines",
    "ｚ",
    "😀",
)
EDGE_CASE_REGIONS = (None, "", "north", "North ")
EDGE_CASE_FLAGS = (None, "", "FALSE", "true", "True", "1", "yes", " TRUE", "TRUE\n")
EDGE_CASE_FIELDS = (
    "",
    "NA",
    "N/A",
    "NULL",
    "null",
    "NaN",
    "nan",
    "two",
    "12,50",
    "1.",
    "+1",
    "9" * 19,
)
NAMES = (
    *(
        "Alder Mills",
        "ALDER-MILLS",
        "Alder Mill",
        "Alder Millls",
        "Elder Mills",
        "Adler Mills",
    ),
    *(
        "lder Mills",
        "Älder Mills",
        "älder Mills",
        "Alder M😀lls",
        "Alder",
        "Alde",
        "Aldor",
    ),
    *("Birch " * 60, "Birch " * 30 + "Burch " + "Birch " * 29, "Birch " * 60 + "s"),
)
# Daylight saving time starts early on 2026-03-08 in the test session's time zone.
FEED_DAYS = (datetime(2026, 1, 30), datetime(2026, 2, 27), datetime(2026, 3, 7))
MICROSECOND = timedelta(microseconds=1)
DAY = timedelta(days=1)


class EdgeCaseDataGenerator:
    """Generate random test rows, deterministically for a given seed."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, *choices):
        return self.random.choice(choices)

    def mostly(self, default, edge_cases, edge_case_rate: float = 0.15):
        return (
            self.random.choice(edge_cases)
            if self.random.random() < edge_case_rate
            else default
        )

    def key(self, prefix: str, cardinality: int) -> str | None:
        key = f"{prefix}{self.pick(0, self.random.randrange(cardinality), self.random.randrange(cardinality))}"
        return self.mostly(key, (None, "", key.lower(), f" {key} "), 0.08)

    def day(self) -> str | None:
        offset_days = self.pick(
            self.random.randrange(730), 7 * self.random.randrange(90, 104)
        )
        return self.mostly(
            (date(2024, 1, 1) + timedelta(offset_days)).isoformat(), EDGE_CASE_DATES
        )

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.choices(rows, k=len(rows) // 8)
        self.random.shuffle(rows)
        return rows

    def sale(self) -> dict:
        return {
            "order_id": self.key("O", 130),
            "customer_id": self.key("C", 50),
            "product_id": self.key("P", 14),
            "order_date": self.day(),
            "quantity": self.mostly(
                self.random.randint(1, 6), (None, 0, -1, -40, 1000)
            ),
            "unit_price": self.mostly(
                self.pick(10.0, 19.99, 24.5, 30.0), EDGE_CASE_NUMBERS
            ),
            "discount": self.mostly(
                self.pick(0.0, 0.05, 0.1, 0.3, 0.5), EDGE_CASE_DISCOUNTS
            ),
            "region": self.mostly(
                self.pick("North", "North", "Süd"), EDGE_CASE_REGIONS
            ),
            "sales_rep": self.mostly(self.pick("Ada", "Bo", "Cy"), EDGE_CASE_TEXTS),
        }

    def customer(self, customer_id: str | None) -> dict:
        email_suffix = self.random.randrange(70)
        phone_suffix = self.random.randrange(70)
        return {
            "customer_id": customer_id,
            "customer_name": self.mostly(self.pick(*NAMES), EDGE_CASE_TEXTS),
            "email": self.mostly(
                self.pick(f"a{email_suffix}@x.test", f" A{email_suffix}@X.test"),
                (None, "none"),
            ),
            "phone": self.mostly(
                self.pick(f"555-01{phone_suffix:02}", f"(555) 01{phone_suffix:02}"),
                (None, "000-000-0000", "123456"),
            ),
            "city": self.mostly("Oakham", (None, "oakham")),
            "state": self.mostly("OK", EDGE_CASE_TEXTS),
            "country": self.mostly("Freedonia", (None, "Sylvania")),
            "segment": self.mostly(self.pick("Retail", "Trade"), (None, "", "retail")),
            "join_date": self.day(),
            "credit_limit": self.mostly(100, (None, 0, -50, 2**63 - 1)),
        }

    def product(self, index: int) -> dict:
        return {
            "product_id": self.mostly(f"P{index}", (None, ""), 0.05),
            "product_name": self.mostly(f"Item {index // 2}", EDGE_CASE_TEXTS),
            "category": self.mostly("AB"[index % 2], (None, ""), 0.08),
            "subcategory": self.mostly("Small", (None,)),
            "cost_price": self.mostly(8.0 + index, EDGE_CASE_NUMBERS),
            "list_price": self.mostly(25.0, EDGE_CASE_NUMBERS),
            "stock_quantity": self.mostly(index * 2, (None, -3, 2**62)),
            "supplier": self.mostly("Maker", EDGE_CASE_TEXTS, 0.05),
            "launch_date": self.mostly(f"2024-{index % 12 + 1:02}-15", EDGE_CASE_DATES),
            "is_active": self.mostly("TRUE", EDGE_CASE_FLAGS, 0.25),
        }

    def products(self, fraction: float = 1.0) -> list[dict]:
        indices = [*range(12), *self.random.choices(range(12), k=4), 20]
        return [
            self.product(index) for index in indices if self.random.random() < fraction
        ]

    def feed(self, rows: list[dict], keys: tuple[str, ...]) -> list[dict]:
        changes = []
        for change_id, row in zip(
            self.random.sample(range(-50, 10**6), len(rows)), rows
        ):
            change_type = self.mostly(
                self.pick("insert", "insert", "update", "delete"), ("DELETE",), 0.05
            )
            changed_at = self.pick(*FEED_DAYS) + timedelta(
                hours=12 * self.random.randrange(8)
            )
            changed_at += self.mostly(
                timedelta(0), (MICROSECOND, -MICROSECOND, timedelta(minutes=30)), 0.3
            )
            delay = self.mostly(
                timedelta(0), (DAY, DAY + MICROSECOND, 9 * DAY, 40 * DAY), 0.4
            )
            row = row | {key: row[key] or "X" for key in keys}
            if change_type == "delete":
                row = self.mostly({key: row[key] for key in keys}, (row,))
            timestamps = {"changed_at": changed_at, "received_at": changed_at + delay}
            changes.append(
                {
                    "change_id": change_id,
                    "change_type": change_type,
                    **timestamps,
                    **row,
                }
            )
        return self.with_copies(changes)

    def csv_text(self, table: str, rows: list[dict]) -> str:
        columns = self.random.sample(
            SOURCE_SCHEMAS[table].names, len(SOURCE_SCHEMAS[table])
        )
        without_is_active = [name for name in columns if name != "is_active"]
        variants = (
            columns[1:],
            [*columns, "note"],
            [*columns, columns[0]],
            without_is_active,
            without_is_active,
        )
        columns = self.mostly(columns, variants, 0.4)
        quote_all = self.random.random() < 0.3

        def format_line(fields: list) -> str:
            texts = ["" if field is None else str(field) for field in fields]
            return ",".join(
                (
                    '"' + text.replace('"', '""') + '"'
                    if quote_all or {*text} & {*',"'}
                    else text
                )
                for text in texts
            )

        header = format_line(columns)
        edge_case_headers = (f"\n{header}", f"\r\n\n{header}", header.upper(), 'a"b')
        lines = [self.mostly(header, edge_case_headers, 0.1)]
        for row in rows:
            fields = [
                self.mostly(row.get(name), EDGE_CASE_FIELDS, 0.03) for name in columns
            ]
            text = format_line(fields)
            truncated = format_line(fields[:-2])
            malformed = (
                truncated,
                f"{text},",
                f'{text}"',
                f'"a"b{text}',
                header,
                "",
                " ",
                "\r",
            )
            lines.append(self.mostly(text, malformed))
        line_ending = self.pick("\n", "\r\n")
        text = (
            self.pick("", "\ufeff")
            + line_ending.join(lines)
            + self.pick("", line_ending)
        )
        return self.mostly(text, ("", "\ufeff", "\n\r\n", header), 0.08)

    def landing_files(self) -> list[dict]:
        text_by_path = {
            "sales.csv": "a\n1",
            "lonely/notes.txt": "nothing",
            "d0/old/sales.csv": "a\n1",
            "d0/SALES.CSV": "a\n1",
            "d0/sales.csv\n": "a\n1",
            "d0/plan.2026.csv": 'on,,"x,y"\ntrue,1,1.5\nFALSE,-2,3\n',
            "empty/sales.csv": "",
        }
        for delivery_id in range(16):
            rows_by_table = {
                "sales": [self.sale() for _ in range(20)],
                "customers": [self.customer(self.key("C", 50)) for _ in range(6)],
                "products": self.products(0.7),
            }
            for table, rows in rows_by_table.items():
                if self.random.random() < 0.95:
                    text_by_path[f"d{delivery_id}/{table}.csv"] = self.csv_text(
                        table, rows
                    )
        files = [
            {"file_path": path, "modified_at": self.pick(*FEED_DAYS), "file_text": text}
            for path, text in text_by_path.items()
        ]
        return files + [
            self.targets_file(f"d{delivery_id}") for delivery_id in range(0, 18, 2)
        ]

    def targets_file(self, delivery_dir: str) -> dict:
        lines = [
            "approved,target,region",
            "yes,1,x",
            "true,1.5,x",
            "true,1,x,y",
            "N/A",
            'a"b',
        ]
        lines += [
            f'{self.pick("True", "FALSE", "")},{self.pick(500, -1, "")},"{self.sale()["region"]}"'
            for _ in range(6)
        ]
        path = f"{delivery_dir}/targets.2026.csv"
        text = "\n".join(lines)
        return {"file_path": path, "modified_at": FEED_DAYS[0], "file_text": text}

    def tables(self) -> dict[str, list[dict]]:
        customer_ids = [
            *(f"C{index}" for index in range(40)),
            "C0",
            "C1",
            "C2",
            "C2",
            None,
            None,
            "",
        ]
        extract_dates = [
            date(2024, 2, 5) + timedelta(weeks=13 * quarter) for quarter in range(7)
        ]
        changed_customers = [self.customer(self.key("C", 46)) for _ in range(160)]
        return {
            "raw_sales": self.with_copies([self.sale() for _ in range(900)]),
            "raw_customers": self.with_copies(
                [self.customer(customer_id) for customer_id in customer_ids]
            ),
            "raw_products": self.with_copies(self.products()),
            "product_extracts": self.with_copies(
                [
                    row | {"extracted_on": day}
                    for day in extract_dates
                    for row in self.products(0.85)
                ]
            ),
            "sales_feed": self.feed(
                [self.sale() for _ in range(300)], ("order_id", "product_id")
            ),
            "customer_feed": self.feed(changed_customers, ("customer_id",)),
            "landing_files": self.landing_files(),
        }


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> str:
    return write_inputs(data_dir, **EdgeCaseDataGenerator(seed).tables())
