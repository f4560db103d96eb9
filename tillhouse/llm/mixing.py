"""Mix sources to target weights using pivotal dependent rounding (Deville and Tillé, 1998).

A source's target implies a fractional number of copies of each of its documents. Each pivotal step
randomly transfers word count between two fractions so that one becomes an integer. This preserves the
total word count and each document's expected copies, so the source meets its target, which
independent Bernoulli sampling would not guarantee.

Documents are hashed into leaf buckets of a few hundred. Each leaf passes at most one unrounded fraction
to the next level of a reduction tree, so per-task memory does not grow with the size of a source.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.tables import wrap_in_struct, hash_columns
from tillhouse.llm.tasks import Columns, map_groups
from tillhouse.llm.words import WORD_PATTERN
from tillhouse.operators.groups import union_by_name
from tillhouse.operators.lookup import join_dimension
from tillhouse.operators.ordering import with_row_number
from tillhouse.sources.scratch import materialize

# Takes one row per ``source``, with its ``source_size``, and adds the column ``weight``.
WeightFunction = Callable[[DataFrame], DataFrame]

_DOCUMENT_KEY_COLUMNS = ("doc_id", "source", "text")


def round_robin_weights(weights: Sequence[float]) -> WeightFunction:
    """Return a function that assigns weights round-robin to sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        weight_index = ((F.col("position") - 1) % len(weights)).cast("int")
        ordered = with_row_number(sources, [F.asc_nulls_last("source")])
        return ordered.select(
            *sources.columns,
            F.lit([float(weight) for weight in weights])[weight_index].alias("weight"),
        )

    return assign_weights


def _with_targets(sources: DataFrame, volume: float, max_copies: int) -> DataFrame:
    """Allocate ``target`` word counts by weight, iteratively redistributing any excess over a source's limit."""
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    limit = F.col("source_size") * max_copies
    words_per_weight = 0.0
    while True:
        is_capped = (weight > 0) & (weight * words_per_weight >= limit)
        remaining_words = F.sum("source_size") * volume - F.sum(
            F.when(is_capped, limit).otherwise(0)
        )
        next_rate = sources.agg(
            F.try_divide(remaining_words, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_rate is None or next_rate <= words_per_weight:
            return sources.withColumn(
                "target", F.least(weight * words_per_weight, limit.cast("double"))
            )
        words_per_weight = next_rate


def pivotal_round(
    fractions: Sequence[float], sizes: Sequence[int], draws: Sequence[float]
) -> list[float]:
    """Round all but at most one fraction to 0 or 1, preserving their expected values and size-weighted sum.

    ``draws`` holds one uniform random value in [0, 1) per fraction.
    """
    word_counts = [
        fraction * size for fraction, size in zip(fractions, sizes, strict=True)
    ]
    pending = None
    for current, draw in enumerate(draws):
        if not 0 < word_counts[current] < sizes[current]:
            continue
        if pending is None:
            pending = current
            continue
        pending_gain = min(sizes[pending] - word_counts[pending], word_counts[current])
        current_gain = min(sizes[current] - word_counts[current], word_counts[pending])
        receiver, donor = (
            (pending, current)
            if draw * (pending_gain + current_gain) < current_gain
            else (current, pending)
        )
        pair_total = word_counts[pending] + word_counts[current]
        word_counts[receiver] = min(pair_total, sizes[receiver])
        word_counts[donor] = pair_total - word_counts[receiver]
        pending = next(
            (
                index
                for index in (receiver, donor)
                if 0 < word_counts[index] < sizes[index]
            ),
            None,
        )
    return [
        count / size if size else 0.0
        for count, size in zip(word_counts, sizes, strict=True)
    ]


def _round_within_nodes(batch: pa.RecordBatch, nodes: list[slice]) -> Iterator[Columns]:
    fractions, sizes, draws = (
        batch[name].to_pylist() for name in ("fraction", "size", "draw")
    )
    rounded = np.concatenate(
        [pivotal_round(fractions[node], sizes[node], draws[node]) for node in nodes]
    )
    yield [
        rounded if name == "fraction" else batch[name] for name in batch.schema.names
    ]


def _uniform(*salts: int) -> Column:
    """Return a uniform value in [0, 1) determined only by the document digest and the salts."""
    return F.shiftrightunsigned(F.xxhash64("digest", *map(F.lit, salts)), 11) / float(
        1 << 53
    )


def _round_hierarchically(
    docs: DataFrame, max_leaves: int, fan_in: int, seed: int
) -> DataFrame:
    """Apply pivotal rounding per tree node, level by level, until each source has at most one unrounded ``fraction``."""
    is_fractional = (F.col("fraction") > 0) & (F.col("fraction") < 1)
    finalized = []
    level = 0
    while True:
        # Round large documents first, so the remaining fraction tends to belong to a small one.
        docs = docs.withColumns({"draw": _uniform(seed, level), "turn": -F.col("size")})
        rounded = materialize(
            map_groups(
                docs,
                ["source_number", "node"],
                _round_within_nodes,
                docs.schema.toDDL(),
                ["turn", "digest"],
            )
        )
        if fan_in**level >= max_leaves:
            return union_by_name([*finalized, rounded])
        finalized.append(rounded.filter(~is_fractional))
        docs = rounded.filter(is_fractional).withColumn(
            "node", F.floor(F.col("node") / fan_in)
        )
        level = level + 1


def _plan_document_copies(
    docs: DataFrame,
    weight_fn: WeightFunction,
    volume: float,
    max_copies: int,
    fan_in: int,
    seed: int,
) -> DataFrame:
    """Return one row per distinct document, with its input row count (``rows``) and total planned ``copies``."""
    if volume < 0 or max_copies < 1 or fan_in < 2:
        raise ValueError("a mix needs volume >= 0, max_copies >= 1 and fan_in >= 2")
    distinct_docs = materialize(
        docs.groupBy(
            hash_columns(*_DOCUMENT_KEY_COLUMNS).alias("digest"),
            hash_columns("source").alias("source_key"),
            "doc_id",
            "source",
            F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0))
            .cast("long")
            .alias("size"),
        ).agg(F.count("*").alias("rows"))
    )
    source_sizes = distinct_docs.groupBy("source_key", "source").agg(
        F.sum(F.col("size") * F.col("rows")).alias("source_size"),
        F.ceil(F.count("*") / fan_in).alias("leaves"),
    )
    sources = materialize(
        weight_fn(source_sizes).withColumn(
            "source_number", F.monotonically_increasing_id()
        )
    )
    expected_copies = (
        F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
        * F.col("rows")
        * F.signum("size")
    )
    leaves = join_dimension(
        distinct_docs.drop("source"),
        _with_targets(sources, volume, max_copies),
        "source_key",
        "inner",
    ).select(
        *(
            "digest",
            "doc_id",
            "source",
            "source_number",
            "size",
            "rows",
            "source_size",
            "target",
        ),
        F.floor(_uniform(seed) * F.col("leaves")).alias("node"),
        F.floor(expected_copies).alias("whole"),
        (expected_copies - F.floor(expected_copies)).alias("fraction"),
    )
    rounded = _round_hierarchically(
        leaves, sources.agg(F.max("leaves")).first()[0] or 1, fan_in, seed
    )
    return rounded.withColumn(
        "copies", F.col("whole") + F.round("fraction").cast("long")
    )


def plan_mix(
    docs: DataFrame,
    weight_fn: WeightFunction,
    volume: float = 1.5,
    max_copies: int = 2,
    fan_in: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of copies of each input row in the mix.

    Returns ``doc_id``, ``size``, ``source_size``, the source's ``target``, ``taken``, ``copies`` and ``source``.

    Sizes are word counts. A budget of ``volume`` times the total word count is split among sources by
    weight, with each capped at ``max_copies`` times its own size. A source's last fraction is rounded to
    the nearest copy, so its total ``taken`` is within half a document of the target. The plan depends
    on the seed, but not on row order or partitioning.

    A text that is null or has no words has size 0 and no copies. Null sources and ids are treated as
    regular values; null or negative weights are treated as 0. Duplicate rows (same id, source and text)
    are all counted and split their copies evenly. Other columns are ignored. Empty input gives empty output.
    """
    copy_plan = _plan_document_copies(docs, weight_fn, volume, max_copies, fan_in, seed)
    return (
        _repeat_rows(copy_plan, "rows")
        .withColumn(
            "copies",
            F.call_function("div", F.col("copies") + F.col("repeat"), F.col("rows")),
        )
        .withColumn("taken", F.col("copies") * F.col("size"))
        .select("doc_id", "size", "source_size", "target", "taken", "copies", "source")
    )


def mix_sources(
    docs: DataFrame,
    weight_fn: WeightFunction,
    volume: float = 1.5,
    max_copies: int = 2,
    fan_in: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Resample the documents according to :func:`plan_mix`, preserving all columns.

    Rows are deduplicated on id, source and text, and the retained row receives all of the group's copies.
    """
    copies = _plan_document_copies(
        docs, weight_fn, volume, max_copies, fan_in, seed
    ).select("digest", "copies")
    distinct_docs = wrap_in_struct(
        docs, digest=hash_columns(*_DOCUMENT_KEY_COLUMNS)
    ).dropDuplicates(["digest"])
    return _repeat_rows(
        distinct_docs.join(copies.filter(F.col("copies") > 0), "digest"), "copies"
    ).select("row.*")


def _repeat_rows(df: DataFrame, count_col: str, block_size: int = 10_000) -> DataFrame:
    """Repeat each row by its positive ``count_col`` value, adding a zero-based ``repeat`` index.

    Explodes in two steps so that large counts are expanded ``block_size`` elements at a time.
    """
    last_index = F.col(count_col) - 1
    blocks = df.withColumn(
        "block", F.explode(F.sequence(F.lit(0), last_index, F.lit(block_size)))
    )
    return blocks.withColumn(
        "repeat",
        F.explode(
            F.sequence("block", F.least(last_index, F.col("block") + block_size - 1))
        ),
    )
