"""Exact Jaccard similarity self-join on word shingles, implemented as a metric-space join.

``neighbourhoods`` assigns the initial regions. Regions too large for one task are recursively partitioned
around pivots into Voronoi cells and boundary windows, with one Spark job per level. Regions that fit in a
task are partitioned further in memory, and the remaining candidate pairs are verified exactly (see ``voronoi``).
Large, dense regions where pivots prune too few pairs are tiled across multiple tasks instead.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.links import (
    BOTH,
    LINK_STATS_SCHEMA,
    LEFT,
    RIGHT,
    distinct_nodes,
    summarise_links,
    assign_tiles,
    with_components,
)
from tillhouse.llm.neighbourhoods import shingle_documents, assign_initial_regions
from tillhouse.llm.tables import wrap_in_struct, select_id_and_text
from tillhouse.llm.tasks import Columns, to_numpy_views, map_groups
from tillhouse.llm.voronoi import (
    PIVOT_CANDIDATES,
    SPLIT_COST_THRESHOLD,
    join_region,
    split_region,
)
from tillhouse.operators.groups import union_by_name, top_per_group
from tillhouse.operators.lookup import join_dimension
from tillhouse.session import override_sql_conf
from tillhouse.sources.scratch import materialize

# When sizing blocks, a long document counts as one member per this many shingles.
_SHINGLES_PER_MEMBER = 2048

# Every step is materialized, so its shuffle files can be cleaned up as soon as it finishes.
_SETTINGS = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

_MEMBER_COLUMNS = ["region", "side", "node", "copies", "load"]
_SUBREGION_SCHEMA = "parent long, parent_pairs double, node long, copies long, load double, part long, side int, certain boolean"


def _region_sizes(members: DataFrame, block_size: int, *extra_keys: str) -> DataFrame:
    """Count each region's candidate ``pairs`` and the blocks needed per side, dropping regions with no pairs."""
    side = F.col("side")
    n_both, n_left, n_right = (
        F.count_if(side == value).cast("double") for value in (BOTH, LEFT, RIGHT)
    )
    sizes = members.groupBy("region", *extra_keys).agg(
        (n_left * n_right + n_both * (n_both - 1) / 2).alias("pairs"),
        F.ceil(F.sum(F.when(side != RIGHT, F.col("load"))) / block_size).alias(
            "left_blocks"
        ),
        F.ceil(F.sum(F.when(side != LEFT, F.col("load"))) / block_size).alias(
            "right_blocks"
        ),
    )
    return sizes.filter(F.col("pairs") > 0)


def _split_regions(
    members: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Assign members to subregions. The same sampled pivot candidates are replicated to every block of a ``parent``."""

    def split_blocks(
        batch: pa.RecordBatch, block_slices: list[slice]
    ) -> Iterator[Columns]:
        for block in (batch[block_slice] for block_slice in block_slices):
            is_candidate = block["is_drawn"].to_numpy(zero_copy_only=False)
            sides = block["side"].to_numpy()
            member_indices = np.flatnonzero(~is_candidate)
            candidate_indices = np.flatnonzero(is_candidate)
            indices, *assignments = split_region(
                to_numpy_views(block["shingles"]),
                sides,
                member_indices,
                candidate_indices,
                threshold,
            )
            yield *block.select(["region", "pairs", "node", "copies", "load"]).take(
                indices
            ).columns, *assignments

    n_blocks = F.greatest("left_blocks", "right_blocks")
    candidates = top_per_group(
        members,
        ["region"],
        [F.xxhash64("region", "node"), F.col("node")],
        PIVOT_CANDIDATES,
    )
    block_rows = union_by_name(
        [
            members.withColumns(
                {
                    "is_drawn": F.lit(False),
                    "block": F.pmod(F.xxhash64("node"), n_blocks),
                }
            ),
            candidates.withColumn("is_drawn", F.lit(True)).withColumn(
                "block", F.explode(F.sequence(F.lit(0), n_blocks - 1))
            ),
        ]
    )
    subregions = map_groups(
        block_rows.join(shingle_sets, "node"),
        ["region", "block"],
        split_blocks,
        _SUBREGION_SCHEMA,
        order=["node"],
    )
    return subregions.withColumn("region", F.xxhash64("parent", "part"))


def _compute_clique_link_stats(members: DataFrame) -> DataFrame:
    """Compute link stats for regions where every pair matches. Counts suffice, regardless of region size."""
    side, copies = F.col("side"), F.col("copies")
    totals = members.groupBy("region").agg(
        F.sum(F.when(side != RIGHT, copies)).alias("lefts"),
        F.sum(F.when(side != LEFT, copies)).alias("rights"),
        F.min("node").alias("root"),
    )
    links = (
        F.when(side == LEFT, F.col("rights"))
        .when(side == RIGHT, F.col("lefts"))
        .otherwise(F.col("lefts") - copies)
    )
    return (
        join_dimension(members, totals, "region")
        .select("node", links.alias("links"), "root")
        .filter(F.col("links") > 0)
    )


def _compute_tile_link_stats(
    members: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    def join_tiles(batch: pa.RecordBatch, tiles: list[slice]) -> Iterator[Columns]:
        node, copies, side = (
            batch[name].to_numpy() for name in ("node", "copies", "side")
        )
        shingles = to_numpy_views(batch["shingles"])
        link_stats = []
        for tile in tiles:
            links = np.hstack(
                [
                    np.empty((2, 0), int),
                    *join_region(shingles[tile], side[tile], threshold),
                ]
            )
            link_stats.append(summarise_links(node[tile], copies[tile], *links))
        yield [np.concatenate(column) for column in zip(*link_stats, strict=True)]

    tile_keys = ["region", "left_block", "right_block"]
    tiles = assign_tiles(members.join(shingle_sets, "node")).select(
        *tile_keys, "side", "node", "copies", "shingles"
    )
    return map_groups(tiles, tile_keys, join_tiles, LINK_STATS_SCHEMA)


def _compute_link_stats(
    nodes: DataFrame, threshold: Fraction, block_size: int
) -> DataFrame:
    shingle_sets = nodes.filter(F.size("shingles") > 0).select("node", "shingles")
    load = F.greatest(F.lit(1.0), F.col("n_shingles") / _SHINGLES_PER_MEMBER)
    members = (
        assign_initial_regions(shingle_sets, threshold)
        .join(nodes, "node")
        .withColumns({"side": F.lit(BOTH), "load": load})
    )
    is_large = F.greatest("left_blocks", "right_blocks") > 1
    regions_to_tile = []
    clique_stats = []
    while True:
        members = materialize(members.select(*_MEMBER_COLUMNS))
        with_sizes = materialize(
            join_dimension(
                members, _region_sizes(members, block_size), "region", "inner"
            )
        )
        regions_to_tile.append(with_sizes.filter(~is_large))
        if with_sizes.filter(is_large).isEmpty():
            break
        subregions = materialize(
            _split_regions(with_sizes.filter(is_large), shingle_sets, threshold)
        )
        too_dense = materialize(
            _region_sizes(
                subregions.filter(~F.col("certain")),
                block_size,
                "parent",
                "parent_pairs",
            )
            .groupBy("parent")
            .agg((F.sum("pairs") / F.first("parent_pairs")).alias("share_left"))
            .filter(F.col("share_left") > SPLIT_COST_THRESHOLD)
        )
        regions_to_tile.append(
            join_dimension(
                with_sizes.filter(is_large),
                too_dense.toDF("region", "share_left"),
                "region",
                "left_semi",
            )
        )
        subregions = materialize(
            join_dimension(subregions, too_dense, "parent", "left_anti")
        )
        if subregions.isEmpty():
            break
        clique_stats.append(_compute_clique_link_stats(subregions.filter("certain")))
        members = subregions.filter(~F.col("certain"))
    return union_by_name(
        [
            _compute_tile_link_stats(
                union_by_name(regions_to_tile), shingle_sets, threshold
            ),
            *clique_stats,
        ]
    )


def _group_near_duplicates(
    docs: DataFrame, threshold: float, width: int, block_size: int
) -> DataFrame:
    if not 0 < threshold <= 1 or width < 1 or block_size < 1:
        raise ValueError(
            "need 0 < threshold <= 1, and a width and block_size of at least 1"
        )
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    with override_sql_conf(docs.sparkSession, _SETTINGS):
        shingled = shingle_documents(select_id_and_text(docs), width, exact_threshold)
        nodes = distinct_nodes(shingled, "doc_id", ["n_shingles", "shingles"])
        return with_components(
            shingled.drop("shingles"),
            "doc_id",
            nodes,
            _compute_link_stats(nodes, exact_threshold, block_size),
        )


def jaccard_join(
    docs: DataFrame, threshold: float = 0.75, width: int = 5, block_size: int = 512
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each input row.

    Two rows are linked if and only if the Jaccard similarity of their ``width``-word shingle sets is at
    least ``threshold``. Shingles are compared by 64-bit hash. Text shorter than ``width`` words forms one
    shingle; text that is null or has no words has no shingles and no links. Rows with identical shingle
    sets, including duplicate rows, are compared once but counted individually.

    ``component_id`` is the smallest id in the connected component, and is null only if all its ids are
    null. Other columns are ignored, and empty input produces empty output.

    ``block_size`` is the approximate maximum number of documents a task compares at once. It does not
    affect the result.
    """
    return _group_near_duplicates(docs, threshold, width, block_size).select(
        "doc_id", "n_shingles", "component_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, width: int = 5, block_size: int = 512
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`jaccard_join` component, preserving all columns.

    Rows with the same id and text are deduplicated to one. Rows that tie for the smallest id but have
    different texts are all kept.
    """
    canonical = _group_near_duplicates(docs, threshold, width, block_size).filter(
        F.col("doc_id").eqNullSafe(F.col("component_id"))
    )
    key = F.struct(
        F.col("doc_id").cast("long"),
        F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"),
    )
    canonical_keys = canonical.select(F.struct("doc_id", "text_hash").alias("key"))
    return (
        wrap_in_struct(docs, key=key)
        .dropDuplicates(["key"])
        .join(canonical_keys, "key", "left_semi")
        .select("row.*")
    )
