"""Build the initial regions for the Jaccard join: blocks of documents with no matches between blocks.

Unrelated documents share no shingles, so they are all at distance 1 from any pivot and pivots cannot
separate them. Two exact filters do that first. Both rely on matching documents sharing at least a
``threshold`` fraction of each document's shingles.

* Overlap filter: a document that shares less than that fraction with the whole corpus gets no region.
* Prefix filter: with shingles sorted by ascending frequency, at least that fraction of each document's
  shingles lies at or after a matching pair's first shared shingle. Regions are the connected components
  over these prefix shingles.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tillhouse.llm.links import find_components
from tillhouse.llm.shingles import shingle_sets
from tillhouse.llm.tasks import (
    Columns,
    to_list_array,
    map_batches,
    map_groups,
    run_slices,
    run_starts,
    text_batches,
)
from tillhouse.operators.lookup import join_dimension
from tillhouse.sources.scratch import materialize

_BATCH_BYTES = 3 << 20

# Shingles are counted per hash range: the approximate bytes of text per range, and the minimum number of ranges.
_TEXT_PER_RANGE, _FEWEST_RANGES = 6 << 20, 256

_MULTIPLE_OWNERS = 0

# Each entry pairs an owner (a text hash) with a 32-bit value: a shingle fingerprint or, when
# ``is_tally`` is true, a count of its shared shingles.
_PACKED_ENTRIES_SCHEMA = "range long, is_tally boolean, owners binary, values binary"


def _pack_entries(
    range_ids: np.ndarray, is_count: bool, owners: np.ndarray, values: np.ndarray
) -> Columns:
    """Pack the entries of each range into one row to avoid shuffling a row per entry."""
    order = np.argsort(
        range_ids.astype(np.min_scalar_type(range_ids.max(initial=0))), kind="stable"
    )
    range_ids, columns = range_ids[order], (
        owners[order],
        values.astype(np.int32)[order],
    )
    runs = run_slices(range_ids)
    packed = ([column[run].tobytes() for run in runs] for column in columns)
    return [range_ids[run.start] for run in runs], [is_count] * len(runs), *packed


def _unpack_entries(packed: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    owners, values = (
        b"".join(packed[column].to_pylist()) for column in ("owners", "values")
    )
    return np.frombuffer(owners, np.int64), np.frombuffer(values, np.int32)


def _pack_owner_counts(shared_owners: np.ndarray, num_ranges: int) -> Columns:
    owners, counts = np.unique(shared_owners, return_counts=True)
    return _pack_entries(owners % num_ranges, True, owners, counts)


def _count_shared_shingles(texts: DataFrame, width: int) -> DataFrame:
    """Return, per ``owner``, an upper bound on the number of its shingles ``shared`` with another text.

    Each batch emits a shingle only once, avoiding skew from frequent shingles, and pre-aggregates counts
    for shingles with multiple owners in that batch. Within a range, hashes are truncated to 32-bit
    fingerprints; a collision can only increase a count.
    """
    num_ranges = max(
        _FEWEST_RANGES,
        (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // _TEXT_PER_RANGE,
    )

    def emit_fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in text_batches(batches, "text", _BATCH_BYTES):
            owners, first_indices = np.unique(batch["owner"], return_index=True)
            doc_shingles = shingle_sets(batch["text"].take(first_indices), width)
            hashes = np.concatenate(doc_shingles)
            owners = np.repeat(owners, [len(shingles) for shingles in doc_shingles])
            order = np.argsort(hashes)
            is_first, is_unique = np.empty((2, len(order)), bool)
            is_first[order] = starts = run_starts(hashes[order])
            is_unique[order] = starts & np.roll(starts, -1)
            yield _pack_owner_counts(owners[~is_unique], num_ranges)
            hash_owners = np.where(is_unique, owners, _MULTIPLE_OWNERS)[is_first]
            distinct_hashes = hashes[is_first]
            yield _pack_entries(
                (distinct_hashes >> 32) % num_ranges,
                False,
                hash_owners,
                distinct_hashes,
            )

    def count_shared_fingerprints(
        batch: pa.RecordBatch, groups: list[slice]
    ) -> Iterator[Columns]:
        shared_owners = [np.empty(0, np.int64)]
        for packed in (batch[group] for group in groups):
            owners, fingerprints = _unpack_entries(
                packed.filter(pc.invert(packed["is_tally"]))
            )
            order = np.argsort(fingerprints)
            owners = owners[order]
            starts = run_starts(fingerprints[order])
            shingle_ids = np.cumsum(starts) - 1
            is_shared = (
                np.bincount(shingle_ids, owners != owners[starts][shingle_ids]) > 0
            )
            shared_owners.append(
                owners[is_shared[shingle_ids] & (owners != _MULTIPLE_OWNERS)]
            )
        yield _pack_owner_counts(np.concatenate(shared_owners), num_ranges)
        yield batch.filter(batch["is_tally"]).columns

    def sum_partial_counts(
        batch: pa.RecordBatch, _groups: list[slice]
    ) -> Iterator[Columns]:
        owners, counts = _unpack_entries(batch)
        distinct_owners, owner_indices = np.unique(owners, return_inverse=True)
        yield distinct_owners, np.bincount(owner_indices, counts).astype(np.int64)

    fingerprints = map_batches(
        texts.select("owner", "text"), emit_fingerprints, _PACKED_ENTRIES_SCHEMA
    )
    partial_counts = map_groups(
        fingerprints, ["range"], count_shared_fingerprints, _PACKED_ENTRIES_SCHEMA
    )
    return map_groups(
        partial_counts, ["range"], sum_partial_counts, "owner long, shared long"
    )


def shingle_documents(docs: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Shingle rows of ``doc_id`` and non-null ``text``, and materialize the result.

    Returns ``doc_id``, ``text_hash``, ``n_shingles``, the shingle set's ``digest`` (null if the set is
    empty) and ``shingles``, which is left empty for rows that fail the overlap filter.
    """

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in text_batches(batches, "text", _BATCH_BYTES):
            doc_shingles = shingle_sets(batch["text"], width)
            sizes = np.array([len(shingles) for shingles in doc_shingles])
            shared = batch["shared"].fill_null(0).to_numpy()
            is_candidate = shared * threshold.denominator >= sizes * threshold.numerator
            pruned = [
                shingles if keep else shingles[:0]
                for shingles, keep in zip(doc_shingles, is_candidate, strict=True)
            ]
            digests = [
                xxh3_128_digest(shingles) if len(shingles) else None
                for shingles in doc_shingles
            ]
            yield batch["doc_id"], batch["owner"], sizes, digests, to_list_array(
                pruned, np.int64
            )

    texts = docs.withColumn("owner", F.xxhash64("text"))
    texts_with_counts = join_dimension(
        texts, materialize(_count_shared_shingles(texts, width)), "owner"
    )
    schema = "doc_id long, text_hash long, n_shingles long, digest binary, shingles array<long>"
    return materialize(map_batches(texts_with_counts, shingle_batches, schema))


def assign_initial_regions(nodes: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign a ``region`` to each ``node`` whose ``shingles`` may match another node's.

    Shingles that occur in the same set of nodes are grouped under one negative key, ``holders``.
    """
    postings = nodes.select(
        "node", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle")
    )
    node_set_hash = F.bit_xor(F.xxhash64("node")).bitwiseOR(-(1 << 63))
    shingle_stats = postings.groupBy("shingle").agg(
        F.count("*").alias("frequency"), node_set_hash.alias("holders")
    )
    suffix_size = F.sum("count").over(
        Window.partitionBy("node").orderBy(F.desc("frequency"), F.desc("holders"))
    )
    prefix_groups = (
        join_dimension(
            postings,
            materialize(shingle_stats.filter(F.col("frequency") > 1)),
            "shingle",
            "inner",
        )
        .groupBy("node", "size", "frequency", "holders")
        .count()
        .withColumn(
            "is_early",
            suffix_size * threshold.denominator >= F.col("size") * threshold.numerator,
        )
        .filter("is_early")
    )
    components = find_components(materialize(prefix_groups.select("node", "holders")))
    return components.filter(F.col("node") >= 0).withColumnRenamed(
        "component", "region"
    )
