"""Definitions of the star schema and the CSV feeds that populate it."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    """A column definition. ``max_length`` is in code points; ``default`` applies when the column is omitted."""

    name: str
    data_type: str
    required: bool = False
    max_length: int | None = None
    default: int | None = None
    comment: str | None = None


@dataclass(frozen=True)
class Table:
    """A table definition. The first field is the primary key; ``parents`` are the tables its foreign keys reference."""

    name: str
    comment: str
    fields: tuple[Field, ...]
    parents: tuple["Table", ...] = ()

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def required(self) -> list[str]:
        return [field.name for field in self.fields if field.required]

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]


LOAD_TIME = Field("created_at", "timestamp_ntz", comment="When the row arrived")

DIM_CUSTOMER = Table(
    "dim_customer",
    "Customer accounts as they are now",
    (
        Field("customer_id", "bigint", required=True),
        Field("first_name", "string", required=True, max_length=100),
        Field("last_name", "string", required=True, max_length=100),
        Field("email", "string", max_length=255),
        Field("city", "string", max_length=100),
        Field("signup_date", "date", required=True),
        LOAD_TIME,
    ),
)

DIM_STORE = Table(
    "dim_store",
    "Stores with their region and manager",
    (
        Field("store_id", "bigint", required=True),
        Field("store_name", "string", required=True, max_length=255),
        Field("city", "string", max_length=100),
        Field("region", "string", max_length=50),
        Field("manager_name", "string", max_length=255),
        LOAD_TIME,
    ),
)

DIM_PRODUCT = Table(
    "dim_product",
    "The catalogue with current costs and list prices",
    (
        Field("product_id", "bigint", required=True),
        Field("product_name", "string", required=True, max_length=255),
        Field("category", "string", max_length=100),
        Field("brand", "string", max_length=100),
        Field("unit_cost", "decimal(10,2)", required=True),
        Field("unit_price", "decimal(10,2)", required=True, comment="List price"),
        LOAD_TIME,
    ),
)

DIM_DATE = Table(
    "dim_date",
    "The calendar, one row per day",
    (
        Field("date_id", "date", required=True),
        Field("full_date", "date", required=True),
        Field("year", "int"),
        Field("quarter", "int"),
        Field("month", "int"),
        Field("month_name", "string", max_length=10),
        Field("day_of_month", "int"),
        Field("day_of_week", "int", comment="Monday is 1 and Sunday 7"),
        Field("day_name", "string", max_length=10),
        Field("is_weekend", "boolean"),
    ),
)

SALES_FACT = Table(
    "sales_fact",
    "One row per sale of one product",
    (
        Field("transaction_id", "bigint", required=True),
        Field("customer_id", "bigint", required=True),
        Field("product_id", "bigint", required=True),
        Field("store_id", "bigint", required=True),
        Field("sale_date", "date", required=True),
        Field("quantity", "int", required=True, comment="Negative for a return"),
        Field(
            "unit_price", "decimal(10,2)", required=True, comment="The price charged"
        ),
        Field(
            "total_amount",
            "decimal(12,2)",
            comment="quantity * unit_price, before discount",
        ),
        Field(
            "profit",
            "decimal(12,2)",
            comment="total_amount - quantity * dim_product.unit_cost; discounts play no part",
        ),
        Field("discount_amount", "decimal(10,2)", default=0),
        Field("promotion_id", "bigint"),
        LOAD_TIME,
    ),
    parents=(DIM_CUSTOMER, DIM_PRODUCT, DIM_STORE),
)

DIMENSIONS = (DIM_CUSTOMER, DIM_STORE, DIM_PRODUCT)
LOADED_TABLES = (*DIMENSIONS, SALES_FACT)
STAR_SCHEMA = (*DIMENSIONS, DIM_DATE, SALES_FACT)

# CSV header names that differ from their target column names.
HEADING_TO_COLUMN = {"date": "sale_date"}


@dataclass(frozen=True)
class Feed:
    """A CSV file layout and its target table."""

    name: str
    table: Table
    header: str

    @property
    def fields(self) -> dict[str, Field]:
        """Mapping of CSV header names to field definitions, in file order."""
        return {
            header_name: self.table.field(
                HEADING_TO_COLUMN.get(header_name, header_name)
            )
            for header_name in self.header.split(",")
        }


CUSTOMERS_FEED = Feed(
    "customers", DIM_CUSTOMER, "customer_id,first_name,last_name,email,city,signup_date"
)
STORES_FEED = Feed("stores", DIM_STORE, "store_id,store_name,city,region,manager_name")
PRODUCTS_FEED = Feed(
    "products",
    DIM_PRODUCT,
    "product_id,product_name,category,brand,unit_cost,unit_price",
)
SALES_FEED = Feed(
    "sales",
    SALES_FACT,
    "transaction_id,customer_id,product_id,store_id,date,quantity,unit_price,total_amount",
)
PROMO_SALES_FEED = Feed(
    "promo_sales", SALES_FACT, f"{SALES_FEED.header},discount_amount,promotion_id"
)

FEEDS = (CUSTOMERS_FEED, STORES_FEED, PRODUCTS_FEED, SALES_FEED, PROMO_SALES_FEED)

# Columns recorded at the point of sale for every transaction.
SALE_COLUMNS = [field.name for field in SALES_FEED.fields.values()]


def get_table_feeds(table: Table) -> list[Feed]:
    """Return the feeds that populate ``table``."""
    return [feed for feed in FEEDS if feed.table == table]
