"""Test fingerprints against the definition of winnowing and its match guarantee."""

from random import Random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tests.comparison import sort_rows, collect_sorted
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tillhouse.llm import winnowing
from tillhouse.llm.winnowing import (
    compare_texts,
    build_fingerprint_index,
    rolling_hashes,
    window_minima,
    winnow,
)


def kept(text, gram_size=4, window_size=5):
    return list(
        zip(
            *(column.tolist() for column in winnow(text, gram_size, window_size)),
            strict=True
        )
    )


@given(st.lists(st.integers(-3, 3), min_size=9, max_size=60), st.integers(1, 9))
def test_selects_rightmost_minimum_of_each_window(hashes, window_size):
    windows = [
        range(start, start + window_size)
        for start in range(len(hashes) - window_size + 1)
    ]
    expected = {
        min(positions, key=lambda position: (hashes[position], -position))
        for positions in windows
    }
    assert window_minima(np.array(hashes), window_size).tolist() == sorted(expected)


@given(st.lists(st.sampled_from([0, 97, 0x10FFFF]), min_size=3, max_size=80))
def test_rolling_hash_identifies_ngram_regardless_of_position(code_points):
    ngrams = [
        tuple(code_points[start : start + 3]) for start in range(len(code_points) - 2)
    ]
    hashes = rolling_hashes(np.array(code_points, np.uint32), 3).tolist()
    assert (
        len(set(zip(ngrams, hashes, strict=True)))
        == len(set(ngrams))
        == len(set(hashes))
    )


@given(
    st.text(min_size=8, max_size=8),
    st.lists(st.text(max_size=30), min_size=4, max_size=4),
)
def test_shared_passage_at_guarantee_threshold_yields_common_fingerprint(
    passage, affixes
):
    left, right = (
        {
            (hash_value, position - len(prefix))
            for hash_value, position in kept(prefix + passage + suffix)
        }
        for prefix, suffix in (affixes[:2], affixes[2:])
    )
    assert any(0 <= position <= 4 for _, position in left & right)


def test_fingerprints_are_independent_of_chunk_size(monkeypatch):
    text = generate_text(Random(1), 300) + "a" * 100
    expected = kept(text)
    monkeypatch.setattr(winnowing, "_WINDOWS_PER_STRETCH", 7)
    assert kept(text) == expected


def test_index_contains_fingerprints_of_every_row(spark):
    index = build_fingerprint_index(
        with_conflicting_columns(documents(spark, make_edge_case_documents()))
    )
    expected = [
        (doc_id, *entry)
        for doc_id, text in make_edge_case_documents()
        for entry in kept(text, 16, 35)
    ]
    assert collect_sorted(index) == sort_rows(expected)
    assert build_fingerprint_index(documents(spark, [])).collect() == []


def test_similarity_reflects_text_overlap(spark):
    first, second, third = (generate_text(Random(seed), 400) for seed in range(3))
    pairs = [
        (first, first),
        (None, ""),
        ("x", "x"),
        (first + second, first + third),
        (first, second),
        ("x", None),
    ]
    df = with_conflicting_columns(
        spark.createDataFrame(pairs, "text string, other string")
    )
    similarities = [
        round(row.near_other, 1)
        for row in compare_texts(df, "text", ["other"]).collect()
    ]
    assert similarities == [1, 1, 1, 0.3, 0, 0]
