"""Streaming customer metrics and sessions.

State holds only sums, minima and maxima, which are partially aggregated before the shuffle, so
high-volume customers cause no skew. Each micro-batch writes only the customers that changed.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.defaults import AS_OF
from tillhouse.functions.money import total, sum_or_zero
from tillhouse.sources.scratch import materialize_temporarily
from tillhouse.sources.tables import SourceTables
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runner import StreamJob, replay
from tillhouse.streaming.tables import ChangeTable

CUSTOMER_PROFILES = ChangeTable("customer_profiles", ("customer_id",))
CUSTOMER_DATE_BUCKETS = ChangeTable("customer_stretches", ("customer_id", "stretch"))
CUSTOMER_SESSIONS = ChangeTable("customer_spells", ("customer_id",))

# Determines the width of the stored date buckets, so it must not change for the lifetime of a stream.
MAX_GAP_DAYS = 90


def stream_customer_metrics(sales: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Maintain each customer's order count, first and last sale dates and total spend in ``customer_profiles``."""
    profiles = (
        sales.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("frequency"),
            F.min("sale_date").alias("first_sale"),
            F.max("sale_date").alias("last_sale"),
            total("total_amount").alias("monetary"),
        )
    )

    def write_batch(updates_df: DataFrame, batch_id: int) -> None:
        CUSTOMER_PROFILES.upsert(warehouse, updates_df, batch_id)

    return StreamJob(profiles, "update", write_batch)


def read_customer_metrics(warehouse: Warehouse, as_of: date) -> DataFrame:
    """Return the stored profiles with recency, which is computed at read time because it changes daily."""
    recency = F.datediff(F.lit(as_of), "last_sale").alias("recency_days")
    profiles = CUSTOMER_PROFILES.read(warehouse)
    return profiles.select(
        "customer_id", "frequency", "first_sale", "last_sale", recency, "monetary"
    )


def _merge_buckets_into_sessions(
    date_buckets: DataFrame, max_gap_days: int
) -> DataFrame:
    """Merge each customer's date buckets into a session array (``spells``), splitting at gaps over ``max_gap_days``."""
    customer_window = Window.partitionBy("customer_id").orderBy("first_sale")
    gap_days = F.datediff("first_sale", F.lag("last_sale").over(customer_window))
    return (
        date_buckets.withColumn("follows_lapse", gap_days > max_gap_days)
        .withColumn("spell", F.count_if("follows_lapse").over(customer_window))
        .groupBy("customer_id", "spell")
        .agg(
            F.min("first_sale").alias("first_sale"),
            F.max("last_sale").alias("last_sale"),
            F.sum("orders").alias("orders"),
            sum_or_zero("revenue").alias("revenue"),
        )
        .groupBy("customer_id")
        .agg(
            F.collect_list(
                F.struct("first_sale", "last_sale", "orders", "revenue")
            ).alias("spells")
        )
    )


def stream_customer_sessions(
    sales: DataFrame, warehouse: Warehouse, max_gap_days: int = MAX_GAP_DAYS
) -> StreamJob:
    """Sessionize sales into ``customer_spells``, starting a new session after a gap of more than ``max_gap_days``.

    Dates are grouped into buckets too narrow to contain such a gap, with one state row per customer
    and bucket. Sessions are rebuilt from those rows, so an arbitrarily late sale can merge two
    sessions, which a watermarked session window would not allow. Sessions are recomputed only for
    the customers in the micro-batch.
    """
    date_buckets = (
        sales.dropna(subset=["customer_id", "sale_date"])
        .groupBy(
            "customer_id",
            F.floor(F.unix_date("sale_date") / (max_gap_days + 1)).alias("stretch"),
        )
        .agg(
            F.min("sale_date").alias("first_sale"),
            F.max("sale_date").alias("last_sale"),
            F.count("*").alias("orders"),
            total("total_amount").alias("revenue"),
        )
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with materialize_temporarily(batch_df) as updates_df:
            CUSTOMER_DATE_BUCKETS.upsert(warehouse, updates_df, batch_id)
            customer_buckets = warehouse.read(CUSTOMER_DATE_BUCKETS.name).join(
                updates_df, "customer_id", "left_semi"
            )
            sessions = _merge_buckets_into_sessions(
                CUSTOMER_DATE_BUCKETS.current(
                    customer_buckets.repartition("customer_id")
                ),
                max_gap_days,
            )
            CUSTOMER_SESSIONS.upsert(warehouse, sessions, batch_id)

    return StreamJob(date_buckets, "update", write_batch)


def customer_spells(
    warehouse: Warehouse, as_of: date, max_gap_days: int = MAX_GAP_DAYS
) -> DataFrame:
    """Return the stored sessions, flagged ``lapsed`` if their last sale is over ``max_gap_days`` before ``as_of``."""
    is_lapsed = F.datediff(F.lit(as_of), "last_sale") > max_gap_days
    return (
        CUSTOMER_SESSIONS.read(warehouse)
        .select("customer_id", F.inline("spells"))
        .withColumn("lapsed", is_lapsed)
    )


def run_stream_customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all sales and return every customer's final recency, frequency and spend."""
    warehouse = Warehouse.scratch(spark)
    replay(
        SourceTables(spark, data_dir).sales,
        lambda sales: stream_customer_metrics(sales, warehouse),
    )
    return read_customer_metrics(warehouse, AS_OF)


def run_stream_customer_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all sales and return every customer's final purchase sessions."""
    warehouse = Warehouse.scratch(spark)
    replay(
        SourceTables(spark, data_dir).sales,
        lambda sales: stream_customer_sessions(sales, warehouse),
    )
    return customer_spells(warehouse, AS_OF)
