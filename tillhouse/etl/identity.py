"""Identity resolution for customers with multiple accounts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.components import connected_components
from tillhouse.operators.lookup import join_dimension
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import SourceTables


def _normalize_text(column: str) -> Column:
    """Trim and lowercase the column, replacing null with an empty string."""
    return F.lower(F.trim(F.coalesce(column, F.lit(""))))


def _build_match_keys(customers_df: DataFrame) -> DataFrame:
    """Return up to two match key rows per account: its email address, and its full name plus city."""
    email, name = F.col("email"), F.col("name")
    match_keys = F.array(
        F.when(email.contains("@"), F.array(email)),
        F.when(~F.array_contains(name, ""), name),
    )
    return (
        customers_df.select(
            "customer_id",
            _normalize_text("email").alias("email"),
            F.array(*map(_normalize_text, ["first_name", "last_name", "city"])).alias(
                "name"
            ),
        )
        .select("customer_id", F.explode(match_keys).alias("identifier"))
        .filter(F.col("identifier").isNotNull())
    )


def customer_identity_groups(customers_df: DataFrame) -> DataFrame:
    """Map each account to a ``person_id``, with that person's account count and earliest signup date.

    Accounts match on email address, or on full name and city when all parts are present, ignoring case
    and surrounding spaces. Each connected component is one person, identified by its minimum customer ID.
    For each match key, accounts get an edge to the minimum ID only, rather than to every other match.
    """
    match_keys_df = materialize(_build_match_keys(customers_df))
    shared_keys_df = materialize(
        match_keys_df.groupBy("identifier")
        .agg(F.min("customer_id").alias("lowest_id"), F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    edges_df = join_dimension(match_keys_df, shared_keys_df, "identifier", "inner")
    components_df = connected_components(edges_df, "customer_id", "lowest_id").toDF(
        "customer_id", "person_id"
    )
    person_id = F.coalesce("person_id", "customer_id").alias("person_id")
    mapped_df = materialize(
        customers_df.join(components_df, "customer_id", "left").select(
            "customer_id", person_id, "signup_date"
        )
    )
    stats_df = mapped_df.groupBy("person_id").agg(
        F.count("*").alias("accounts"), F.min("signup_date").alias("first_signup")
    )
    return join_dimension(mapped_df, stats_df, "person_id").select(
        "customer_id", "person_id", "accounts", "first_signup"
    )


def merge_customer_accounts(
    sales_df: DataFrame, customers_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return sales and customers with duplicate accounts merged, so reports count people rather than accounts.

    Each person keeps the record with their minimum customer ID, updated with their earliest signup
    date. Sales with no matching customer keep their original customer IDs.
    """
    groups_df = materialize(customer_identity_groups(customers_df))
    is_merged = F.col("customer_id") != F.col("person_id")
    joined_df = join_dimension(
        sales_df,
        groups_df.filter(is_merged).select("customer_id", "person_id"),
        "customer_id",
    )
    canonical_df = customers_df.join(groups_df.filter(~is_merged), "customer_id")
    return (
        joined_df.withColumn(
            "customer_id", F.coalesce("person_id", "customer_id")
        ).select(*sales_df.columns),
        canonical_df.withColumn("signup_date", F.col("first_signup")).select(
            *customers_df.columns
        ),
    )


def run_customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every customer account to a ``person_id``."""
    return customer_identity_groups(SourceTables(spark, data_dir).customers)
