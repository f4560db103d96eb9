"""Find near-duplicate embeddings with p-stable LSH (Datar, Immorlica, Indyk and Mirrokni, 2004).

For unit vectors, a cosine similarity threshold is equivalent to a Euclidean radius. Each hash quantizes a
Gaussian random projection into cells. A hash table combines several hashes into a bucket ID, and there
are enough tables that a pair at the radius collides in at least one with high probability. Candidate
pairs that share a bucket are linked if their exact cosine similarity meets the threshold.

In a large label, almost every vector shares its bucket, so partitioning by bucket would shuffle the data
once per table. Instead, each label is split into a few large blocks, and a task searches all tables for a
pair of blocks (a tile). Only labels with too many blocks are shuffled by bucket, table by table.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import islice, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.links import (
    BOTH,
    LINK_STATS_SCHEMA,
    distinct_nodes,
    summarise_links,
    assign_tiles,
    label_components,
    with_components,
)
from tillhouse.llm.tables import hash_columns
from tillhouse.llm.tasks import (
    Columns,
    to_list_array,
    map_column,
    map_groups,
    run_slices,
    run_starts,
)
from tillhouse.operators.groups import union_by_name
from tillhouse.operators.lookup import join_dimension
from tillhouse.session import override_sql_conf
from tillhouse.sources.scratch import materialize

# Quantization cell width as a multiple of the search radius, as recommended in the paper.
_CELL_WIDTH = 4.0

_VECTORS_PER_MATMUL = 512
_LINK_STATS_PER_BATCH = 128

# Enumerate pairs for buckets up to this size. Matrix multiplication is faster for larger buckets.
_SMALL_BUCKET_SIZE = 24

# When sizing blocks, a high-dimensional vector counts as one row per this many dimensions.
_COMPONENTS_PER_MEMBER = 64

# Above this block count, hashing a vector for all tables once per block costs more than shuffling it once per table.
_MOST_BLOCKS = 24

# Shuffled copies of each vector per pass. Each pass is materialized so its shuffle files can be deleted before the next.
_MOVES_PER_PASS = 2
_SETTINGS = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

_Pairs = Iterator[tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class StableHashing:
    """LSH tables with a false negative rate of at most ``miss_rate`` at ``min_cosine``, and lower for closer pairs.

    Each additional hash per table roughly halves collisions between unrelated vectors and requires
    about 25% more tables. Add one each time the largest label doubles beyond about 10,000 vectors.
    """

    min_cosine: float = 0.93
    hashes_per_table: int = 12
    miss_rate: float = 0.001
    seed: int = 0

    def __post_init__(self):
        if not (
            -1 < self.min_cosine < 1
            and 0 < self.miss_rate < 1
            and self.hashes_per_table >= 1
        ):
            raise ValueError(
                "need -1 < min_cosine < 1, 0 < miss_rate < 1 and at least one hash per table"
            )

    @property
    def tables(self) -> int:
        boundary_term = (
            math.sqrt(2 / math.pi) / _CELL_WIDTH * (1 - math.exp(-(_CELL_WIDTH**2) / 2))
        )
        collision_prob = math.erf(_CELL_WIDTH / math.sqrt(2)) - boundary_term
        return math.ceil(
            math.log(self.miss_rate)
            / math.log1p(-(collision_prob**self.hashes_per_table))
        )

    def buckets(
        self, unit_vectors: np.ndarray, tables: range | None = None
    ) -> np.ndarray:
        """Return bucket IDs per unit vector (row) and table (column), optionally for a contiguous range of tables."""
        tables = range(self.tables) if tables is None else tables
        hashes = slice(
            tables.start * self.hashes_per_table, tables.stop * self.hashes_per_table
        )
        projections, offsets, coeffs = (
            arr[..., hashes] for arr in _random_projections(self, unit_vectors.shape[1])
        )
        cells = np.floor(unit_vectors @ projections + offsets).astype(np.int64)
        return (
            (cells * coeffs)
            .reshape(len(unit_vectors), len(tables), self.hashes_per_table)
            .sum(axis=2)
        )


@lru_cache(maxsize=4)
def _random_projections(
    hashing: StableHashing, dimensions: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sample the same hash parameters in every task. Projections are drawn last so zero-padding preserves hashes."""
    rng = np.random.default_rng(hashing.seed)
    num_hashes = hashing.tables * hashing.hashes_per_table
    offsets = rng.random(num_hashes)
    coeffs = rng.integers(1 << 62, size=num_hashes) * 2 + 1
    width = _CELL_WIDTH * math.sqrt(2 - 2 * hashing.min_cosine)
    return rng.standard_normal((dimensions, num_hashes)) / width, offsets, coeffs


def _normalize_embeddings(embeddings: pa.ListArray) -> np.ndarray:
    """Return L2-normalized float64 rows, zero-padding shorter vectors."""
    sizes = np.diff(embeddings.offsets)
    vectors = np.zeros((len(sizes), sizes.max()))
    vectors[np.arange(sizes.max()) < sizes[:, None]] = embeddings.flatten().to_numpy()
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _pieces(items: Sequence, size: int = _VECTORS_PER_MATMUL) -> list:
    return [items[start : start + size] for start in range(0, len(items), size)]


def _bucket_prefixes(
    embeddings: pa.ListArray, hashing: StableHashing, tables: range
) -> np.ndarray:
    """Return the upper 32 bits of each bucket ID, which are enough to co-locate the bucket's members."""
    bucket_chunks = (
        hashing.buckets(_normalize_embeddings(chunk), tables)
        for chunk in _pieces(embeddings)
    )
    return np.concatenate(
        [(buckets >> 32).astype(np.int32) for buckets in bucket_chunks]
    )


def _find_similar_pairs(
    unit_vectors: np.ndarray,
    left_idx: np.ndarray,
    right_idx: np.ndarray,
    min_cosine: float,
) -> _Pairs:
    for left_chunk, right_chunk in product(_pieces(left_idx), _pieces(right_idx)):
        left, right = np.nonzero(
            unit_vectors[left_chunk] @ unit_vectors[right_chunk].T >= min_cosine
        )
        yield left_chunk[left], right_chunk[right]


def _find_similar_pairs_in_buckets(
    unit_vectors: np.ndarray,
    bucket_ids: np.ndarray,
    side: np.ndarray,
    clusters: np.ndarray,
    min_cosine: float,
) -> _Pairs:
    """Yield similar pairs that share a bucket. Pairs on the same side or in the same cluster may be skipped."""
    order = np.argsort(bucket_ids)
    starts = np.flatnonzero(run_starts(bucket_ids[order]))
    ends = np.append(starts[1:], len(order))
    is_large = ends - starts > _SMALL_BUCKET_SIZE
    for start, end in zip(starts[is_large], ends[is_large], strict=True):
        members = order[start:end]
        ids, sizes = np.unique(clusters[members], return_counts=True)
        yield from _find_similar_pairs(
            unit_vectors,
            members[clusters[members] != ids[sizes.argmax()]],
            members,
            min_cosine,
        )

    positions = np.arange(len(order))
    distance_to_end = np.repeat(np.where(is_large, 0, ends), ends - starts) - positions
    for offset in range(1, distance_to_end.max()):
        positions = positions[distance_to_end[positions] > offset]
        left = order[positions]
        right = order[positions + offset]
        is_candidate = (side[left] == -side[right]) & (
            clusters[left] != clusters[right]
        )
        left = left[is_candidate]
        right = right[is_candidate]
        is_similar = (
            np.einsum("ij,ij->i", unit_vectors[left], unit_vectors[right]) >= min_cosine
        )
        yield left[is_similar], right[is_similar]


def _assign_clusters(
    embeddings: pa.ListArray, side: np.ndarray, hashing: StableHashing, tables: range
) -> np.ndarray:
    """Assign cluster IDs so that vectors linked in any of the tables share an ID.

    Near-duplicates collide in most tables and are not compared again once they share a cluster. Single
    precision is sufficient because the threshold is lowered by more than the rounding error.
    """
    unit_vectors = np.concatenate(
        [
            _normalize_embeddings(chunk).astype(np.float32)
            for chunk in _pieces(embeddings)
        ]
    )
    min_cosine = (
        hashing.min_cosine - (unit_vectors.shape[1] + 2) * np.finfo(np.float32).eps
    )
    clusters = np.arange(len(unit_vectors))
    for bucket_ids in _bucket_prefixes(embeddings, hashing, tables).T:
        for left, right in _find_similar_pairs_in_buckets(
            unit_vectors, np.ascontiguousarray(bucket_ids), side, clusters, min_cosine
        ):
            if (clusters[left] != clusters[right]).any():
                clusters = label_components(
                    len(clusters), clusters[left], clusters[right]
                )[clusters]
    return clusters


def _first_shared_table(
    buckets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the index of the first table in which each pair shares a bucket, or -1 if there is none."""
    first_table = np.full(len(left), -1)
    unmatched = np.arange(len(left))
    for table, bucket_ids in enumerate(buckets.T):
        if not len(unmatched):
            break
        collides = bucket_ids[left[unmatched]] == bucket_ids[right[unmatched]]
        first_table[unmatched[collides]] = table
        unmatched = unmatched[~collides]
    return first_table


def _compute_tile_link_stats(
    tile: pa.RecordBatch, hashing: StableHashing
) -> Iterator[Columns]:
    """Yield link statistics within each cluster. A pair that collides in several tables counts only in the first."""
    tables = range(tile["first_table"][0].as_py(), tile["last_table"][0].as_py() + 1)
    clusters = _assign_clusters(
        tile["embedding"], tile["side"].to_numpy(), hashing, tables
    )
    candidate_idx = np.flatnonzero(np.bincount(clusters)[clusters] > 1)
    if not len(candidate_idx):
        return
    candidate_idx = candidate_idx[np.argsort(clusters[candidate_idx])]
    node_ids, copies, side = (
        tile[name].to_numpy()[candidate_idx] for name in ("node", "copies", "side")
    )
    unit_vectors = _normalize_embeddings(tile["embedding"].take(candidate_idx))
    buckets = np.concatenate(
        [hashing.buckets(chunk, range(tables.stop)) for chunk in _pieces(unit_vectors)]
    )
    for members in run_slices(clusters[candidate_idx]):
        left_idx = np.flatnonzero(side[members] <= BOTH)
        right_idx = np.flatnonzero(side[members] >= BOTH)
        for left, right in _find_similar_pairs(
            unit_vectors[members], left_idx, right_idx, hashing.min_cosine
        ):
            if side[0] == BOTH:
                left, right = left[left < right], right[left < right]
            is_first_collision = (
                _first_shared_table(buckets[members], left, right) >= tables.start
            )
            yield summarise_links(
                node_ids[members],
                copies[members],
                left[is_first_collision],
                right[is_first_collision],
            )


def _find_large_regions(vectors_df: DataFrame, block_size: int) -> DataFrame:
    """Return each ``region`` that spans multiple blocks, with its block count in ``blocks``."""
    row_weight = F.greatest(F.size("embedding") / _COMPONENTS_PER_MEMBER, F.lit(1))
    block_counts_df = vectors_df.groupBy("region").agg(
        F.ceil(F.sum(row_weight) / block_size).alias("blocks")
    )
    return materialize(block_counts_df.filter(F.col("blocks") > 1))


def _with_block_counts(vectors_df: DataFrame, large_regions_df: DataFrame) -> DataFrame:
    # Use a left join so Spark cannot broadcast the vectors: it underestimates the size of arrays and exploded rows.
    return join_dimension(vectors_df, large_regions_df, "region").fillna({"blocks": 1})


def _assign_self_join_tiles(vectors_df: DataFrame) -> DataFrame:
    blocks = F.col("blocks")
    return assign_tiles(
        vectors_df.withColumns(
            {"side": F.lit(BOTH), "left_blocks": blocks, "right_blocks": blocks}
        )
    )


def _passes_by_blocks(
    vectors_df: DataFrame, max_blocks: int, hashing: StableHashing
) -> Iterator[DataFrame]:
    """Yield passes of per-label tiles covering all tables. Each round pairs every block with one other or itself."""
    tiles_df = _assign_self_join_tiles(vectors_df).withColumns(
        {"first_table": F.lit(0), "last_table": F.lit(hashing.tables - 1)}
    )
    round_id = (F.col("left_block") + F.col("right_block")) % F.col("blocks")
    for round_ids in _pieces(range(max_blocks), _MOVES_PER_PASS):
        yield tiles_df.filter(round_id.isin(*round_ids))


def _passes_by_buckets(
    vectors_df: DataFrame, hashing: StableHashing, block_size: int
) -> Iterator[DataFrame]:
    """Yield passes of per-table tiles, partitioning each label by bucket into regions of about half a block."""

    def assign_regions(tables: range) -> DataFrame:
        def hash_vectors(embeddings: pa.ListArray) -> pa.ListArray:
            return to_list_array(
                _bucket_prefixes(embeddings, hashing, tables), np.int32
            )

        table = F.col("place") + tables.start
        region = F.xxhash64("region", table, F.pmod("bucket", 2 * F.col("blocks")))
        return (
            vectors_df.withColumn(
                "buckets", map_column("embedding", hash_vectors, "array<int>")
            )
            .select(
                *vectors_df.columns,
                F.posexplode_outer("buckets").alias("place", "bucket"),
            )
            .withColumns({"region": region, "first_table": table, "last_table": table})
            .drop("blocks")
        )

    large_regions_df = _find_large_regions(
        assign_regions(range(hashing.tables)), block_size
    )
    for tables in _pieces(range(hashing.tables), _MOVES_PER_PASS):
        yield _assign_self_join_tiles(
            _with_block_counts(assign_regions(tables), large_regions_df)
        )


def _compute_link_stats(
    nodes_df: DataFrame, hashing: StableHashing, block_size: int
) -> DataFrame:
    def process_tiles(batch: pa.RecordBatch, tiles: list[slice]) -> Iterator[Columns]:
        link_stats = (
            stats
            for tile in tiles
            for stats in _compute_tile_link_stats(batch[tile], hashing)
        )
        while chunk := list(islice(link_stats, _LINK_STATS_PER_BATCH)):
            yield [np.concatenate(column) for column in zip(*chunk, strict=True)]

    def execute_pass(tiles_df: DataFrame) -> DataFrame:
        tile_id = F.xxhash64("region", "left_block", "right_block").alias("tile")
        tiles_df = tiles_df.select(
            tile_id, "first_table", "last_table", "side", "node", "copies", "embedding"
        )
        return materialize(
            map_groups(tiles_df, ["tile"], process_tiles, LINK_STATS_SCHEMA)
        )

    vectors_df = nodes_df.select(
        "node",
        "copies",
        "embedding",
        F.xxhash64("label", F.size("embedding")).alias("region"),
    )
    large_labels_df = _find_large_regions(vectors_df, block_size)
    within_block_limit = F.col("blocks") <= _MOST_BLOCKS
    max_blocks, num_oversized_labels = large_labels_df.agg(
        F.max(F.when(within_block_limit, F.col("blocks"))),
        F.count_if(~within_block_limit),
    ).first()
    vectors_df = _with_block_counts(vectors_df, large_labels_df)
    passes = list(
        _passes_by_blocks(
            vectors_df.filter(within_block_limit), max_blocks or 1, hashing
        )
    )
    if num_oversized_labels:
        passes += _passes_by_buckets(
            vectors_df.filter(~within_block_limit), hashing, block_size
        )
    return union_by_name(map(execute_pass, passes))


def find_near_duplicate_vectors(
    embeddings_df: DataFrame,
    hashing: StableHashing = StableHashing(),
    block_size: int = 65_536,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` (the connected component's minimum ID) and ``kept`` per row.

    Two rows are linked if they have the same non-null label and dimensionality, share a bucket, and have
    a double-precision cosine similarity of at least ``hashing.min_cosine``. Vectors that are null, empty
    or zero, or contain null or non-finite values, are never linked. Identical vectors, including duplicate
    rows, are compared once but counted individually. ``kept`` is true when a row's ID equals its component
    ID; for a null ID, this requires that the component has no non-null IDs. Other columns are ignored,
    and empty input produces empty output.

    Labels or buckets with more than ``block_size`` vectors are searched in full, in tiles spread across
    tasks. Each task holds about two blocks in memory at a time. The result is independent of block size.
    """
    is_finite = F.forall(
        "embedding", lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    is_valid = (
        F.col("label").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    vectors_df = embeddings_df.select(
        F.col("vec_id").cast("long"),
        "label",
        "embedding",
        F.when(is_valid, hash_columns("label", "embedding")).alias("digest"),
    )
    with override_sql_conf(embeddings_df.sparkSession, _SETTINGS):
        nodes_df = distinct_nodes(vectors_df, "vec_id", ["label", "embedding"])
        link_stats_df = _compute_link_stats(nodes_df, hashing, block_size)
        components_df = with_components(
            vectors_df.select("vec_id", "digest"), "vec_id", nodes_df, link_stats_df
        )
    is_canonical = F.col("vec_id").eqNullSafe(F.col("component_id"))
    return components_df.select(
        "vec_id", "n_links", "component_id", is_canonical.alias("kept")
    )
