"""Helpers for the corpus tables, each stored as a Parquet file or directory under one data directory.

* ``documents``: doc_id bigint, text string, lang string, source string, n_chars bigint
* ``pages``: page_id bigint, url string, html string
* ``embeddings``: vec_id bigint, embedding array of float or double, label int
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )


def hash_columns(*columns: str) -> Column:
    """Return a null-safe 128-bit hash of the columns, to avoid shuffling their full values."""
    hash_inputs = [expr for name in columns for expr in (F.isnull(name), F.col(name))]
    return F.unhex(
        F.concat(
            *[
                F.lpad(F.hex(F.xxhash64(F.lit(salt), *hash_inputs)), 16, "0")
                for salt in (0, 1)
            ]
        )
    )


def wrap_in_struct(df: DataFrame, **keys: Column) -> DataFrame:
    """Nest all columns in a ``row`` struct and add the given keys, so temporary columns cannot collide with the input's."""
    return df.select(
        F.struct("*").alias("row"), *[key.alias(name) for name, key in keys.items()]
    )
