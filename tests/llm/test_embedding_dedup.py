"""Test near-duplicate vector detection against a brute-force pairwise comparison."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparison import sort_rows, collect_sorted
from tests.llm.corpus import brute_force_components, with_conflicting_columns
from tests.usage import capture_task_metrics
from tillhouse.llm import embedding_dedup
from tillhouse.llm.embedding_dedup import StableHashing, find_near_duplicate_vectors

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>, label int"


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_at_cosine(rng, unit_vectors, cosine):
    noise = rng.normal(size=unit_vectors.shape)
    orthogonal = normalize_vectors(
        noise - (noise * unit_vectors).sum(axis=-1, keepdims=True) * unit_vectors
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_vector_groups(rows, within_buckets):
    def to_unit_vector(vector):
        is_valid = (
            vector
            and all(value is not None and math.isfinite(value) for value in vector)
            and any(vector)
        )
        return np.array(vector) / math.hypot(*vector) if is_valid else np.zeros(0)

    unit_vectors = [to_unit_vector(vector) for _, vector, _ in rows]
    labels = [label for *_, label in rows]
    buckets = [StableHashing().buckets(vector[None]) for vector in unit_vectors]

    def is_linked(i, j):
        if within_buckets and (buckets[i] != buckets[j]).all():
            return False
        is_comparable = (
            labels[i] is not None
            and labels[i] == labels[j]
            and len(unit_vectors[i]) == len(unit_vectors[j])
        )
        return is_comparable and unit_vectors[i] @ unit_vectors[j] >= 0.93

    components = brute_force_components([row[0] for row in rows], is_linked)
    return sort_rows(
        (row[0], degree, min_id, row[0] == min_id)
        for row, (degree, min_id) in zip(rows, components, strict=True)
    )


def test_lsh_has_high_recall_at_threshold_and_few_false_positives():
    rng = np.random.default_rng(0)
    hashing = StableHashing()
    vectors = normalize_vectors(rng.normal(size=(3000, 64)))
    collision_rates = {
        cosine: (
            hashing.buckets(vectors)
            == hashing.buckets(make_vectors_at_cosine(rng, vectors, cosine))
        )
        .any(axis=1)
        .mean()
        for cosine in (0.93, 0)
    }
    assert collision_rates[0.93] > 0.995 and collision_rates[0] < 0.01


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("block_size", [16, 512])
def test_links_and_components_match_brute_force(spark, block_size):
    rng = np.random.default_rng(1)
    anchors = normalize_vectors(rng.normal(size=(40, 24)))
    chain = [anchors[0]]
    for _ in range(8):
        chain.append(make_vectors_at_cosine(rng, chain[-1], 0.94))
    cluster = make_vectors_at_cosine(rng, np.tile(anchors[1], (90, 1)), 0.965)
    vectors = [
        *anchors,
        *3 * make_vectors_at_cosine(rng, anchors, 0.9301),
        *make_vectors_at_cosine(rng, anchors, 0.9299),
        *chain,
        *cluster,
    ]
    duplicate = anchors[2].tolist()
    edge_cases = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [1e300, 1e300],
        [1e-300, 1e-300],
    ]
    rows = [
        *[(100 + i, vector.tolist(), 1) for i, vector in enumerate(vectors)],
        *[(i, vector, 1) for i, vector in enumerate(edge_cases * 2)],
        *[
            (50, duplicate, 1),
            (50, duplicate, 1),
            (None, duplicate, 1),
            (51, duplicate, 2),
            (52, duplicate, None),
            (53, duplicate, None),
        ],
        *[(54, [*duplicate, 0.0], 1), (None, duplicate, 3)],
    ]
    result_df = find_near_duplicate_vectors(
        with_conflicting_columns(spark.createDataFrame(rows, EMBEDDING_SCHEMA)),
        block_size=block_size,
    )
    expected_lsh = brute_force_vector_groups(rows, within_buckets=True)
    expected_exact = brute_force_vector_groups(rows, within_buckets=False)
    assert collect_sorted(result_df) == expected_lsh
    assert sum(row[1] for row in expected_lsh) >= 0.999 * sum(
        row[1] for row in expected_exact
    )
    assert [row[2:] for row in expected_lsh] == [row[2:] for row in expected_exact]


def test_bucket_and_block_strategies_find_same_links(spark, monkeypatch):
    rng = np.random.default_rng(2)
    hashing = StableHashing(hashes_per_table=3, miss_rate=0.05)
    anchors = normalize_vectors(rng.normal(size=(60, 24)))
    vectors = [
        *anchors,
        *make_vectors_at_cosine(rng, anchors, 0.94),
        *make_vectors_at_cosine(rng, np.tile(anchors[0], (150, 1)), 0.965),
    ]
    vectors_df = spark.createDataFrame(
        [(i, vector.tolist(), int(i % 10 == 0)) for i, vector in enumerate(vectors)],
        EMBEDDING_SCHEMA,
    )
    single_block_rows = collect_sorted(find_near_duplicate_vectors(vectors_df, hashing))
    monkeypatch.setattr(embedding_dedup, "_MOST_BLOCKS", 2)
    assert (
        collect_sorted(find_near_duplicate_vectors(vectors_df, hashing, block_size=20))
        == single_block_rows
    )
    assert max(row[1] for row in single_block_rows) > 20


def test_hash_tables_are_not_broadcast_or_shuffled(spark, tmp_path):
    num_vectors, dimensions = 20_000, 32
    embedding = F.array(
        *[F.randn(seed=100 * dim).cast("float") for dim in range(dimensions)]
    )
    vectors_df = spark.range(num_vectors).select(
        F.col("id").alias("vec_id"), embedding.alias("embedding")
    )
    vectors_df.withColumn("label", F.lit(1)).write.parquet(
        path := str(tmp_path / "vectors")
    )
    with capture_task_metrics(spark, tmp_path) as metrics:
        assert (
            find_near_duplicate_vectors(spark.read.parquet(path)).filter("kept").count()
            == num_vectors
        )
    vector_bytes = num_vectors * dimensions * 4
    assert metrics.collected_bytes < vector_bytes / 2
    assert metrics.shuffled_bytes < 4 * vector_bytes


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicate_vectors(
            spark.createDataFrame([], EMBEDDING_SCHEMA)
        ).collect()
        == []
    )
