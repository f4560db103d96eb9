"""Test the Jaccard join against a brute-force pairwise comparison of shingle sets."""

from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest

from tests.comparison import sort_rows, collect_sorted
from tests.llm.corpus import (
    documents,
    replace_random_words,
    brute_force_components,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tillhouse.llm import links
from tillhouse.llm.jaccard_join import drop_near_duplicates, jaccard_join
from tillhouse.llm.links import BOTH, LEFT, RIGHT, find_components
from tillhouse.llm.voronoi import join_region, split_region

THRESHOLD = Fraction(3, 4)


def brute_force_jaccard_join(rows, threshold_pct=75, shingle_size=5):
    tokenized_docs = [(text or "").encode().lower().split() for _, text in rows]
    sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
            if words
        }
        for words in tokenized_docs
    ]
    components = brute_force_components(
        [doc_id for doc_id, _ in rows],
        lambda i, j: 100 * len(sets[i] & sets[j])
        >= threshold_pct * len(sets[i] | sets[j])
        > 0,
    )
    results = zip(rows, sets, components, strict=True)
    return sort_rows(
        (doc_id, len(shingles), min_id, degree)
        for (doc_id, _), shingles, (degree, min_id) in results
    )


def make_overlapping_sets(rng, num_sets):
    """Generate overlapping integer ranges so that similar pairs cross any Voronoi cell boundaries."""
    starts = [rng.randrange(150) for _ in range(num_sets)]
    return [np.arange(start, start + rng.randint(24, 32)) for start in starts]


@pytest.fixture(scope="module")
def rows():
    rng = Random(5)
    words = generate_text(rng, 400).split()
    template = generate_text(rng, 100)
    original = generate_text(rng, 150)
    texts = [
        *(generate_text(rng, rng.randint(1, 80)) for _ in range(40)),
        *(" ".join(words[start : start + 60]) for start in range(0, 300, 3)),
        *(f"{template} {generate_text(rng, rng.randint(5, 40))}" for _ in range(30)),
        *(
            replace_random_words(rng, original, rng.choice([0, 1, 1, 2, 3, 5]))
            for _ in range(90)
        ),
        *(
            "a b c d e f g",
            "A  b\tc d e f g h",
            "a b c d e f g h i j",
            "x y",
            "X\nY ",
            "x y z",
            "É",
            "é",
        ),
    ]
    return [
        *make_edge_case_documents(),
        *zip(rng.sample(range(100, 9999), len(texts)), texts, strict=True),
    ]


@pytest.mark.parametrize("kinds", [[BOTH], [LEFT, RIGHT]])
@pytest.mark.parametrize("seed", range(5))
def test_join_region_finds_each_link_exactly_once(seed, kinds):
    rng = Random(seed)
    sets = make_overlapping_sets(rng, 150)
    sides = np.array(rng.choices(kinds, k=150))
    py_sets = [set(array.tolist()) for array in sets]
    expected = [
        [i, j]
        for i, j in combinations(range(len(sets)), 2)
        if sides[i] == -sides[j]
        and 4 * len(py_sets[i] & py_sets[j]) >= 3 * len(py_sets[i] | py_sets[j])
    ]
    assert (
        sorted(np.sort(np.hstack(list(join_region(sets, sides, THRESHOLD))).T).tolist())
        == expected
    )


def test_split_region_replicates_only_members_near_boundary():
    sets = [np.arange(start, start + 100) for start in (0, 60, 1, 59, 30)]
    split = split_region(
        sets, np.full(5, BOTH), np.arange(5), np.array([0, 1]), THRESHOLD
    )
    partitions = [set(split.part[split.member == member]) for member in range(5)]
    assert (
        partitions[0] == partitions[2]
        and partitions[1] == partitions[3]
        and not partitions[0] & partitions[1]
    )
    assert split.side[split.member == 4].tolist() == [BOTH, LEFT]
    assert split.member[split.certain].tolist() == [0, 1, 2, 3]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("percent", "width", "block_size"), [(75, 5, 512), (75, 5, 8), (50, 2, 40)]
)
def test_links_and_components_match_brute_force(
    spark, rows, percent, width, block_size
):
    result_df = jaccard_join(
        with_conflicting_columns(documents(spark, rows)),
        percent / 100,
        width,
        block_size,
    )
    assert collect_sorted(result_df) == brute_force_jaccard_join(rows, percent, width)


def test_keeps_one_document_per_component(spark, rows):
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    representatives = {
        (doc_id, size)
        for doc_id, size, min_id, _ in brute_force_jaccard_join(rows)
        if doc_id == min_id
    }
    assert collect_sorted(deduplicated_df.select("doc_id")) == sort_rows(
        [doc_id] for doc_id, _ in representatives
    )


def test_connected_components_merge_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(links, "_EDGES_PER_TASK", 20)
    edges = Random(0).sample([(node, node + 2) for node in range(100)], 100)
    components_df = find_components(
        spark.createDataFrame(edges, "one long, other long")
    )
    assert collect_sorted(components_df) == [(node, node % 2) for node in range(2, 102)]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, ""), (3, "")]])
def test_documents_without_words_have_no_links(spark, rows):
    assert collect_sorted(jaccard_join(documents(spark, rows))) == [
        (doc_id, 0, doc_id, 0) for doc_id, _ in rows
    ]
