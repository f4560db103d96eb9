"""Test line deduplication against a brute-force search of every line sequence in every document."""

from random import Random

import pytest

from tests.comparison import sort_rows, collect_sorted
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tillhouse.llm.line_dedup import delete_repeated_lines, winnow_lines


def brute_force_line_dedup(rows, min_lines, min_words):
    seen = set()
    for doc_id, text in sorted(rows):
        lines, removed = text.split("\n"), set()
        nonblank_indices = [i for i, line in enumerate(lines) if line.strip()]
        for start in range(len(nonblank_indices)):
            for end in range(start, len(nonblank_indices)):
                sequence = tuple(
                    lines[i].strip() for i in nonblank_indices[start : end + 1]
                )
                if sequence in seen and (
                    len(sequence) >= min_lines
                    or len(" ".join(sequence).split()) >= min_words
                ):
                    removed.update(
                        range(nonblank_indices[start], nonblank_indices[end] + 1)
                    )
                seen.add(sequence)
        yield doc_id, "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        ), sorted(removed)


def test_winnowing_selects_rightmost_minimum_and_treats_long_line_as_window():
    assert winnow_lines([5, 1, 1, 7, 8, 9], [0, 1, 2, 3, 4, 5, 6], 3, 10) == [2, 3]
    assert winnow_lines([1, 9, 2], [0, 1, 11, 12], 3, 10) == [0, 1]
    assert winnow_lines([1, 2], [0, 1, 2], 3, 10) == []


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(("min_lines", "min_words"), [(3, 25), (5, 40), (2, 1)])
def test_removes_duplicate_line_sequences_and_keeps_first_occurrence(
    spark, min_lines, min_words
):
    rng = Random(min_lines)
    common_lines = [
        "",
        " ",
        *(generate_text(rng, num_words) for num_words in (1, 2, 3, 8, 12, 13, 30)),
    ]

    def generate_line():
        return (
            generate_text(rng, 6)
            if rng.random() < 0.2
            else rng.choice(common_lines) + rng.choice(["", "", " \r"])
        )

    ids = rng.sample(range(999), 150)
    rows = [
        (doc_id, "\n".join(generate_line() for _ in range(rng.randint(1, 25))))
        for doc_id in ids
    ]
    deduplicated_df = delete_repeated_lines(
        documents(spark, rows), min_lines, min_words
    )
    assert collect_sorted(deduplicated_df) == list(
        brute_force_line_dedup(rows, min_lines, min_words)
    )


def test_preserves_edge_case_rows_and_extra_columns(spark):
    rows = make_edge_case_documents()
    duplicate_text = rows[4][1]
    long_text = rows[-1][1]
    docs = with_conflicting_columns(
        documents(
            spark,
            [*rows, (None, duplicate_text), (2**62 + 1, f"new\n{long_text}\nend")],
        )
    )
    deduplicated_df = delete_repeated_lines(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [
        (doc_id, "" if (doc_id, text) == (6, duplicate_text) else text)
        for doc_id, text in rows
    ]
    expected += [(None, ""), (2**62 + 1, "new\nend")]
    assert collect_sorted(
        deduplicated_df.select("doc_id", "text", "digest")
    ) == sort_rows((*row, "extra") for row in expected)


def test_empty_input_returns_no_rows(spark):
    assert delete_repeated_lines(documents(spark, [])).collect() == []
