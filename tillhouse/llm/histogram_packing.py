"""Corpus-wide best-fit sequence packing, planned from a histogram of chunk lengths.

Chunks of equal length are interchangeable, so best-fit decreasing can run on counts alone
(Krell et al., "Efficient Sequence Packing without Cross-contamination", 2021). The sizes of the
histogram and the plan depend only on the sequence length. Each chunk is then assigned a planned slot
by its rank among chunks of the same length. Neither text nor token IDs are shuffled.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.tables import select_id_and_text
from tillhouse.llm.tasks import Columns, lengths_to_offsets, map_batches
from tillhouse.llm.tokens import Tokenization, ids_crc32
from tillhouse.operators.ordering import with_row_number
from tillhouse.sources.scratch import materialize

_SLOTS_PER_BLOCK = 50_000


class SlotRun(NamedTuple):
    """Slots for equal-length chunks in consecutive sequences: ``per_sequence`` each, starting at ``first_offset``."""

    length: int
    first_rank: int
    slots: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotRun]:
    """Run best-fit decreasing on the length histogram, with the same result as packing chunks individually.

    Identically packed sequences are tracked as one range. Each length adds at most three ranges, and a
    sequence holds fewer than ``sqrt(2 * capacity)`` distinct lengths, which bounds the plan size.
    """
    ranges: list[tuple[int, int, int]] = []
    runs, total_sequences = [], 0
    for length in sorted(histogram, reverse=True):
        num_packed = 0
        while num_remaining := histogram[length] - num_packed:
            best_fit_idx = bisect_left(ranges, (length,))
            if best_fit_idx < len(ranges):
                free_space, start_id, num_sequences = ranges.pop(best_fit_idx)
            else:
                free_space = capacity
                start_id = total_sequences
                num_sequences = -(-num_remaining // (capacity // length))
                total_sequences += num_sequences
            per_sequence = min(free_space // length, num_remaining)
            num_filled = min(num_sequences, num_remaining // per_sequence)
            runs.append(
                SlotRun(
                    length,
                    num_packed,
                    num_filled * per_sequence,
                    start_id,
                    per_sequence,
                    capacity - free_space,
                )
            )
            num_packed += num_filled * per_sequence
            insort(ranges, (free_space - per_sequence * length, start_id, num_filled))
            if num_filled < num_sequences:
                insort(
                    ranges,
                    (free_space, start_id + num_filled, num_sequences - num_filled),
                )
    return runs


def _create_bigint_df(
    spark: SparkSession, columns: Mapping[str, list[int]]
) -> DataFrame:
    return spark.createDataFrame(
        pa.table(
            {name: pa.array(values, pa.int64()) for name, values in columns.items()}
        )
    )


def _expand_slot_runs(spark: SparkSession, runs: list[SlotRun]) -> DataFrame:
    """Explode the plan into one row per slot. Long runs are split into blocks and expanded in parallel."""
    plan_df = _create_bigint_df(
        spark,
        {field: [getattr(run, field) for run in runs] for field in SlotRun._fields},
    )
    last_slot = F.col("slots") - 1
    slot = F.col("slot")
    return (
        plan_df.withColumn(
            "block", F.explode(F.sequence(F.lit(0), last_slot, F.lit(_SLOTS_PER_BLOCK)))
        )
        .repartition("length", "first_rank", "block")
        .withColumn(
            "slot",
            F.explode(
                F.sequence(
                    "block", F.least(last_slot, F.col("block") + _SLOTS_PER_BLOCK - 1)
                )
            ),
        )
        .select(
            "length",
            (F.col("first_rank") + slot).alias("rank"),
            (
                F.col("first_sequence")
                + F.call_function("div", slot, F.col("per_sequence"))
            ).alias("sequence_id"),
            (
                F.col("first_offset") + slot % F.col("per_sequence") * F.col("length")
            ).alias("offset"),
        )
    )


def _with_rank(chunks_df: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Add a zero-based ``rank`` within each length. The range-partitioned sort spreads common lengths across tasks."""
    lengths = sorted(histogram)
    offsets = lengths_to_offsets([histogram[length] for length in lengths])[
        :-1
    ].tolist()
    return (
        with_row_number(
            chunks_df,
            [F.col(column) for column in ("length", "doc_id", "piece", "ids_crc32")],
        )
        .join(
            F.broadcast(
                _create_bigint_df(
                    chunks_df.sparkSession, {"length": lengths, "shorter": offsets}
                )
            ),
            "length",
        )
        .select(
            *chunks_df.columns, (F.col("position") - F.col("shorter") - 1).alias("rank")
        )
    )


def measure_pieces(docs_df: DataFrame, tokenization: Tokenization) -> DataFrame:
    """Tokenize documents and return ``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32`` for each chunk."""

    def measure_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunks in tokenization.pieces(batches):
            doc_ids, chunk_indices, starts, token_ids = zip(*chunks, strict=True)
            yield doc_ids, chunk_indices, starts, [*map(len, token_ids)], [
                *map(ids_crc32, token_ids)
            ]

    return map_batches(
        select_id_and_text(docs_df),
        measure_chunks,
        "doc_id long, piece int, start long, length long, ids_crc32 long",
    )


def pack_documents(docs_df: DataFrame, tokenization: Tokenization) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each chunk from :func:`measure_pieces`.

    Only documents longer than the sequence length are split. Sequences are numbered from 0 and filled
    contiguously from offset 0. Null or empty text yields one chunk containing only the EOS token. All rows
    are packed, including duplicates and rows with a null ID. Other columns are ignored, and empty input
    produces empty output. The result is independent of input order and partitioning.
    """
    chunks_df = materialize(measure_pieces(docs_df, tokenization))
    histogram = dict(chunks_df.groupBy("length").count().collect())
    slots_df = _expand_slot_runs(
        docs_df.sparkSession, plan_slots(histogram, tokenization.sequence_length)
    )
    packed_df = _with_rank(chunks_df, histogram).join(
        slots_df.hint("merge"), ["length", "rank"]
    )
    return packed_df.select(*chunks_df.columns, "sequence_id", "offset")
