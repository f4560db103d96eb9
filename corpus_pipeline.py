"""From raw documents to packed training sequences, in five stages of ``tillhouse.llm`` operators.

A stage takes the session, the documents that the stage before it kept, and the folder of tables.
All stages but the last return the columns that they were given.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.histogram_packing import pack_documents
from tillhouse.llm.jaccard_join import drop_near_duplicates
from tillhouse.llm.language_id import filter_by_language_score, train_language_model
from tillhouse.llm.line_dedup import delete_repeated_lines
from tillhouse.llm.mixing import mix_sources, round_robin_weights
from tillhouse.llm.queries import SOURCE_WEIGHTS, default_tokenization
from tillhouse.llm.tables import read_table
from tillhouse.llm.words import WORD_PATTERN
from tillhouse.sources.scratch import materialize


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on ``lang`` and keep documents that score above 0.5 for one of its languages.

    Documents whose text is null or contains no letters are dropped. A null ``lang`` does not exclude a document
    unless there are no labels to train on. Duplicate rows are kept or dropped together. Empty input returns no rows.
    """
    return filter_by_language_score(docs, train_language_model(docs))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen line sequences and drop documents left with no words as a result.

    ``n_chars`` is recomputed for modified text. Null or empty input text passes through unchanged,
    and duplicate rows receive the same edits. Empty input returns no rows.
    """
    # Nest the input columns in a struct to avoid name collisions, blanking its text so it isn't carried twice.
    passthrough_struct = F.struct("*").withField("text", F.lit("")).alias("row")
    deduplicated_df = delete_repeated_lines(
        docs.select(passthrough_struct, "doc_id", "text")
    )
    row = F.col("row").withField("text", F.col("text"))
    is_unchanged = F.size("removed_lines") == 0
    updated_row = row.withField("n_chars", F.length("text").cast("long"))
    filtered_df = deduplicated_df.filter(
        is_unchanged | F.col("text").rlike(WORD_PATTERN)
    )
    return filtered_df.select(
        F.when(is_unchanged, row).otherwise(updated_row).alias("row")
    ).select("row.*")


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster.

    Documents with no words are not clustered and are kept. Duplicate rows collapse to one. Empty input returns no rows.
    """
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to match the target source weights. Copies keep their ``doc_id``.

    Documents with no words are dropped, and null is treated as a separate source. Empty input returns no rows.
    """
    return mix_sources(docs, round_robin_weights(SOURCE_WEIGHTS))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each chunk of every row, including duplicates, a position in a training sequence.

    Null or empty text counts as one token. Empty input returns no rows.
    """
    return pack_documents(docs, default_tokenization())


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", deduplicate_lines),
    ("jaccard_join", deduplicate_documents),
    ("source_mixing", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
