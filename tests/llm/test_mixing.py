"""Test source mixing against hand-computed targets, and check that pivotal rounding preserves sums and expectations."""

from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparison import collect_sorted
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    with_conflicting_columns,
)
from tillhouse.llm.mixing import (
    mix_sources,
    plan_mix,
    round_robin_weights,
    pivotal_round,
)

WEIGHT_FN = round_robin_weights([5, 2, 1])


def make_source_documents(spark, rows):
    return documents(spark, rows, "source string")


@pytest.fixture(scope="module")
def rows():
    rng = Random(4)
    sources = ["a"] * 5 + ["B", "é", "￿", "\U0001f600", "", None]
    random_rows = [
        (100 + i, "word " * rng.randint(1, 60), rng.choice(sources)) for i in range(600)
    ]
    return [
        *random_rows,
        *[(*row, "odd") for row in make_edge_case_documents()],
        *[(7, "the same row", "B")] * 200,
    ]


def test_pivotal_rounding_preserves_weighted_sum_and_expectations():
    rng = Random(0)
    fractions = [0.1, 0.5, 0.0, 0.9, 0.3, 0.7, 0.5]
    sizes = [5, 1, 4, 9, 2, 20, 0]
    outcomes = np.array(
        [
            pivotal_round(fractions, sizes, [rng.random() for _ in sizes])
            for _ in range(20_000)
        ]
    )
    assert np.allclose(outcomes @ sizes, np.dot(fractions, sizes))
    assert ((outcomes > 0) & (outcomes < 1)).sum(axis=1).max() == 1
    assert outcomes.mean(axis=0)[:-1] == pytest.approx(fractions[:-1], abs=0.015)


def test_redistributes_excess_from_capped_sources_iteratively(spark):
    sizes = {"A": 10, "a": 25, "é": 100, None: 65}
    docs = make_source_documents(
        spark, [(i, "w", source) for source, size in sizes.items() for i in range(size)]
    )
    totals_df = (
        plan_mix(docs, WEIGHT_FN)
        .groupBy("source", "source_size", F.round("target", 6))
        .agg(F.sum("taken"))
    )
    assert collect_sorted(totals_df) == [
        ("A", 10, 20, 20),
        ("a", 25, 50, 50),
        ("é", 100, 100, 100),
        (None, 65, 130, 130),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_deep_reduction_tree_meets_targets_within_half_a_document(spark, rows):
    plan = plan_mix(
        with_conflicting_columns(make_source_documents(spark, rows)),
        WEIGHT_FN,
        volume=0.25,
        fan_in=4,
    ).collect()
    assert Counter((row.doc_id, row.size) for row in plan) == Counter(
        (doc_id, len((text or "").encode().split())) for doc_id, text, _ in rows
    )
    assert all(
        row.taken == row.copies * row.size and 0 <= row.copies <= 2 for row in plan
    )
    targets = {row.source: row.target for row in plan}
    assert sum(targets.values()) == pytest.approx(0.25 * sum(row.size for row in plan))
    for source, target in targets.items():
        source_rows = [row for row in plan if row.source == source]
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
    repartitioned_plan = plan_mix(
        make_source_documents(spark, rows[::-1]).repartition(3),
        WEIGHT_FN,
        volume=0.25,
        fan_in=4,
    ).collect()
    assert Counter(repartitioned_plan) == Counter(plan)


def test_mix_matches_planned_copies_and_preserves_columns(spark, rows):
    docs = with_conflicting_columns(make_source_documents(spark, rows))
    planned_copies = Counter()
    for row in plan_mix(docs, WEIGHT_FN, volume=0.25).collect():
        planned_copies[row.doc_id] += row.copies
    mixed_df = mix_sources(docs, WEIGHT_FN, volume=0.25)
    assert mixed_df.columns == docs.columns
    assert (
        Counter(row.doc_id for row in mixed_df.select("doc_id").collect())
        == +planned_copies
    )


def test_source_without_weight_or_words_is_not_sampled(spark):
    def assign_weights(sources_df):
        return sources_df.withColumn("weight", F.when(F.col("source") != "unwanted", 1))

    docs = make_source_documents(
        spark, [(1, "a b", "wanted"), (2, "c d", "unwanted"), (3, None, "empty")]
    )
    assert collect_sorted(
        plan_mix(docs, assign_weights).select("doc_id", "target", "copies")
    ) == [(1, 4, 2), (2, 0, 0), (3, 0, 0)]


def test_empty_input_returns_no_rows(spark):
    assert (
        plan_mix(make_source_documents(spark, []), WEIGHT_FN).collect()
        == mix_sources(make_source_documents(spark, []), WEIGHT_FN).collect()
        == []
    )
