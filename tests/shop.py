"""A synthetic retail dataset with nine sales, small enough to verify every report by hand."""

from datetime import date, datetime
from decimal import Decimal


def day(text: str | None) -> date | None:
    return text and date.fromisoformat(text)


def to_decimal(value: str | int | None) -> Decimal | None:
    return None if value is None else Decimal(value)


def sale(
    transaction_id,
    customer=1,
    product=1,
    store=1,
    on="2023-01-05",
    quantity=1,
    price=10,
    **overrides
) -> tuple:
    """Build a sales row. ``overrides`` may set ``discount``, ``promotion`` and the ``arrived`` timestamp."""
    arrived_at = overrides.get("arrived", on)
    return (
        *(
            transaction_id,
            customer,
            product,
            store,
            day(on),
            quantity,
            to_decimal(price),
            quantity * to_decimal(price),
        ),
        *(to_decimal(overrides.get("discount", 0)), overrides.get("promotion")),
        arrived_at and datetime.fromisoformat(arrived_at),
    )


SHOP_TABLES = {
    "customer_master": [
        (1, "Ana", "A", None, None, day("2023-01-05")),
        (2, "Bo", "B", None, None, day("2023-01-20")),
        (3, "Cy", "C", None, None, day("2023-01-31")),
        (4, "Di", "D", None, None, day("2022-12-15")),
        (5, "Ed", "E", None, None, day("2023-04-01")),
    ],
    "store_master": [
        (1, "Alpha", None, "North", None),
        (2, "Beta", None, "South", None),
        (3, "Beta", None, "South", None),
        (4, "Gamma", None, None, None),
    ],
    "product_master": [
        (1, "Pen", "Office", None, to_decimal(6), to_decimal(10)),
        (2, "Pen", "Office", None, to_decimal(12), to_decimal(20)),
        (3, "Ball", "Toys", None, to_decimal(18), to_decimal(30)),
        (4, "Kite", "Toys", None, to_decimal(18), to_decimal(30)),
        (5, "Lamp", None, None, to_decimal(24), to_decimal(40)),
        (6, "Mug", "Home", None, to_decimal(3), to_decimal(5)),
    ],
    "sales_transactions": [
        sale(1, 1, 1, 1, "2023-01-05", 3, 10),
        sale(2, 1, 2, 1, "2023-01-05", 1, 20),
        sale(3, 2, 3, 1, "2023-01-31", 1, 30),
        sale(4, 1, 4, 1, "2023-02-01", 1, 30),
        sale(5, 4, 5, 1, "2023-01-10", 1, 40),
        sale(6, 4, 6, 1, "2023-02-10", 1, 5),
        sale(7, 5, 1, 2, "2023-02-15", 10, 10),
        sale(8, 2, 3, 3, "2023-04-02", 1, "10.01"),
        sale(8, 1, 99, 4, "2024-01-15", 2, 30),
    ],
}
