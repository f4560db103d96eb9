"""Small source tables of edge cases: nulls, ties, duplicates, overflows, out-of-range dates and unusual strings.

All people, addresses and malformed lines are synthetic test data.
"""

import random
import re
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillhouse.schema import FEEDS
from tillhouse.sources.tables import SOURCE_SCHEMAS

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "NA",
    "null",
    " padded ",
    "a,b",
    'say "hi"',
    '"',
    '""',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "carriage\rreturn",
    "both\r\nends\r",
    "#hash",
    "tab\t",
    "Café",
    "Cafe\u0301",
    "\U0001f6d2",
    "\uffee",
    "x" * 700,
]

EDGE_CASE_NUMBERS = [
    "",
    '""',
    " 3 ",
    "003",
    "+3",
    "-3",
    '"3"',
    "2.5",
    "3.",
    ".5",
    "1.005",
    "-1.005",
    "0.00499999",
    "1e2",
    "NaN",
    '"1,000"',
    "\t3",
    "٣",
    " ",
    "2147483647",
    "2147483648",
    "99999999.99",
    "99999999.995",
    "9223372036854775807",
    "9223372036854775808",
    "1" * 45,
]

EDGE_CASE_DATES = [
    "",
    " 2023-03-04 ",
    "2023-02-30",
    "2023-04",
    "2023-4-1",
    "04/03/2023",
    "0000-01-01",
    "1500-02-28",
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(12,2)": pa.decimal128(12, 2),
}

_BIG_ID = 2**62
_MAX_PRICE = Decimal("99999999.99")
_MAX_AMOUNT = Decimal("9999999999.99")
_MONTHS = [
    date(2023, 1, 1),
    date(2023, 2, 1),
    date(2024, 1, 1),
    date(2024, 6, 1),
    date(2024, 12, 1),
]
_BOUNDARY_DATES = [
    None,
    date(2021, 1, 1),
    date(2022, 12, 31),
    date(2024, 7, 1),
    date(2024, 10, 3),
    date(2025, 1, 1),
]


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write every source table to ``data_dir`` as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema_ddl in SOURCE_SCHEMAS.items():
        fields = [column.split(" ") for column in re.split(r", ", schema_ddl)]
        schema = pa.schema(
            [(column, _ARROW_TYPES[data_type]) for column, data_type in fields]
        )
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


class _EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def mostly(self, default, edge_cases: Sequence, edge_case_rate: float = 0.1):
        return (
            self.random.choice(edge_cases)
            if self.random.random() < edge_case_rate
            else default
        )

    def id(self, max_id: int) -> int | None:
        return self.mostly(
            self.mostly(self.random.randint(1, max_id), [1], 0.35),
            [None, 999, -7, _BIG_ID],
        )

    def day(self) -> date | None:
        return self.mostly(
            self.random.choice(_MONTHS) + timedelta(self.random.randrange(28)),
            _BOUNDARY_DATES,
        )

    def price(self) -> Decimal | None:
        return self.mostly(
            Decimal(self.random.randint(1, 8) * 125) / 100,
            [None, Decimal(0), _MAX_PRICE],
        )

    def text(self, typical_values: Sequence[str]) -> str | None:
        return self.mostly(self.random.choice(typical_values), EDGE_CASE_TEXTS, 0.35)

    def moment(self) -> datetime:
        return datetime(2025, 1, self.random.randint(1, 3))

    def sale(self) -> tuple:
        quantity = self.mostly(
            self.random.randint(1, 3), [None, 0, -1, -2, 2**31 - 1, -(2**31)], 0.15
        )
        price = self.price()
        amount = max(
            -_MAX_AMOUNT, min(_MAX_AMOUNT, (quantity or 1) * (price or Decimal(1)))
        )
        amount = self.mostly(
            amount, [None, Decimal(0), Decimal("0.01"), Decimal("1.25"), -_MAX_AMOUNT]
        )
        return self.id(30), self.id(14), self.id(8), self.day(), quantity, price, amount

    def sales(self) -> list[tuple]:
        rows = []
        for _ in range(220):
            customer, _, store, day, *_ = self.sale()
            arrival_ts = datetime.fromordinal(
                (day or _MONTHS[0]).toordinal() + self.mostly(0, [1, 400])
            )
            arrival_ts = self.mostly(
                arrival_ts + timedelta(hours=self.random.choice([0, 23.99])), [None]
            )
            for _ in range(self.random.randint(1, 4)):
                _, product, _, _, *measures = self.sale()
                extras = self.mostly(
                    Decimal(0), [None, Decimal("1.25")], 0.3
                ), self.mostly(None, [1, 2], 0.3)
                rows.append(
                    (
                        self.random.randint(1, 900),
                        customer,
                        product,
                        store,
                        day,
                        *measures,
                        *extras,
                        arrival_ts,
                    )
                )
        redelivered_rows = [
            (*row[:-1], datetime(2025, 1, 5)) for row in self.random.sample(rows, 20)
        ]
        key_only_rows = [(1000 + i, 31, 15, 9, *[None] * 7) for i in range(3)]
        return rows + self.random.sample(rows, 20) + redelivered_rows + key_only_rows

    def person(self) -> tuple:
        names = self.text(["Ann", " ann", "İpek", "ΟΣ"]), self.text(
            ["Oak", "OAK ", "Elm"]
        )
        edge_case_emails = [None, "", "n/a", " USER1@shop.example"]
        email = self.mostly(
            f"user{self.random.randrange(25)}@shop.example", edge_case_emails, 0.3
        )
        return *names, email, self.text(["Port", "port"]), self.day()

    def csv_field(self, data_type: str, max_value: int) -> str:
        if data_type == "date":
            return self.mostly(self.random.choice(_MONTHS).isoformat(), EDGE_CASE_DATES)
        if data_type != "string":
            return self.mostly(
                str(self.random.randint(1, max_value)), EDGE_CASE_NUMBERS, 0.07
            )
        text = (
            self.mostly(
                "Plain", [*EDGE_CASE_TEXTS, "\U0001f6d2" * 100, "y" * 101], 0.15
            )
            or ""
        )
        return self.mostly('"' + text.replace('"', '""') + '"', [text], 0.3)

    def csv_lines(self) -> list[tuple]:
        lines = []
        for feed in FEEDS:
            is_sales = "sales" in feed.name
            for file_name in (
                f"{feed.name}_1.csv",
                f"{feed.name} 100% é/{'long' * 70}.csv",
            ):
                lines.append((feed.name, file_name, feed.header))
                for _ in range(90 if is_sales else 15):
                    max_values = [400 if is_sales else 12] + [12] * len(feed.fields)
                    line = ",".join(
                        map(
                            self.csv_field,
                            [field.data_type for field in feed.fields.values()],
                            max_values,
                        )
                    )
                    malformed = [
                        None,
                        "",
                        " ",
                        feed.header,
                        line[:5],
                        line + ",",
                        line + "\n",
                        line + "\r",
                        "#" + line,
                    ]
                    lines.append((feed.name, file_name, self.mostly(line, malformed)))
        lines.append(("returns", "returns_1.csv", "1,2,3"))
        return [(3 * i, *line) for i, line in enumerate(lines)]

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        return self.random.sample(rows + rows[:5], len(rows) + 5)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for every source table. The only guarantee is that master table keys are non-null and unique."""
    gen = _EdgeCaseGenerator(seed)
    regions = [
        "North",
        "North",
        "South",
        "East",
        "East ",
        None,
        "",
        "two\nlines",
        "West",
        "North",
    ]
    categories = ["Toys", "toys", "ALL CATEGORIES"]

    def make_cdc_record(payload: tuple) -> tuple:
        return gen.mostly((False, *payload), [(True, *[None] * len(payload))], 0.3)

    return {
        "sales_transactions": gen.sales(),
        "customer_master": [
            (customer_id, *gen.person()) for customer_id in [*range(1, 61), _BIG_ID]
        ],
        "product_master": [
            (
                product_id,
                gen.text(["Pen", "Ball", "Kite"]),
                gen.text(categories),
                gen.text(["Acme"]),
            )
            + (gen.price(), gen.price())
            for product_id in [*range(1, 19), _BIG_ID]
        ],
        "store_master": [
            (
                store_id,
                gen.text(["Alpha", "Beta", "Gamma"]),
                gen.text(["Port"]),
                region,
                gen.text(["Max"]),
            )
            for store_id, region in enumerate(regions, start=1)
        ],
        "region_targets": [
            (region, month, gen.random.choice([0, 20, 150]))
            for region in ("North", "East", "Nowhere")
            for month in [*_MONTHS, date(2025, 1, 1)]
        ],
        "customer_updates": gen.with_copies(
            [
                (
                    i,
                    gen.random.randint(50, 70),
                    gen.moment(),
                    *make_cdc_record(gen.person()),
                )
                for i in range(50)
            ]
        ),
        "cost_updates": gen.with_copies(
            [
                (i, gen.id(18) or 2, gen.day() or _MONTHS[2], gen.price())
                for i in range(90)
            ]
        ),
        "sales_corrections": gen.with_copies(
            [
                (
                    i,
                    gen.random.randint(860, 910),
                    gen.moment(),
                    *make_cdc_record(gen.sale()),
                )
                for i in range(70)
            ]
        ),
        "csv_lines": gen.csv_lines(),
    }
