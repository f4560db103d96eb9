"""Predefined jobs that take ``(spark, data_dir)`` and run an operator on a full table with production settings."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.embedding_dedup import find_near_duplicate_vectors
from tillhouse.llm.histogram_packing import pack_documents
from tillhouse.llm.jaccard_join import jaccard_join
from tillhouse.llm.language_id import identify_languages, train_language_model
from tillhouse.llm.line_dedup import delete_repeated_lines
from tillhouse.llm.mixing import plan_mix, round_robin_weights
from tillhouse.llm.packed_shards import read_packed_shards, write_packed_shards
from tillhouse.llm.tables import read_table
from tillhouse.llm.tokens import Tokenization, tokenizer_file
from tillhouse.llm.warc_reader import read_index, read_records, resolve_revisits
from tillhouse.llm.warc_writer import write_archives
from tillhouse.sources.scratch import materialize, create_scratch_dir

SOURCE_WEIGHTS = (5, 2, 1)

# The pages table has no crawl timestamp, so use a fixed one.
CAPTURED_AT = datetime(2025, 1, 1)


def default_tokenization() -> Tokenization:
    return Tokenization(
        tokenizer_file("word_bpe_49k.json"), end_id=1, sequence_length=4096
    )


def run_archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives and return the record metadata for each page."""
    archives = write_archives(
        read_table(spark, data_dir, "pages"),
        create_scratch_dir(spark, "archives"),
        CAPTURED_AT,
    )
    records = read_records(read_index(archives)).select(
        *("page_id", "record_type", "record_id", "refers_to_record"),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
    )
    resolved = resolve_revisits(
        materialize(records), ["payload_bytes", "payload_digest"]
    )
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def run_packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return pack_documents(
        read_table(spark, data_dir, "documents"), default_tokenization()
    )


def run_packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as packed shards and read back the stored sequences."""
    docs = read_table(spark, data_dir, "documents")
    return read_packed_shards(
        write_packed_shards(
            docs, create_scratch_dir(spark, "shards"), default_tokenization()
        )
    )


def run_vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def run_deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned = delete_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return cleaned.withColumn("n_removed_lines", F.size("removed_lines").cast("long"))


def run_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan_mix(
        read_table(spark, data_dir, "documents"), round_robin_weights(SOURCE_WEIGHTS)
    )


def run_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return jaccard_join(read_table(spark, data_dir, "documents"))


def run_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, excluding a quarter (``held_out``) from training for evaluation."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", held_out)
    model = train_language_model(docs.filter(~F.col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )
