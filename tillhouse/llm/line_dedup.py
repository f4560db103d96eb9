"""Deduplicate runs of lines across a corpus by winnowing over line hashes.

1. Starting at each line, take the shortest window that meets the removal threshold: ``min_lines`` lines
   or ``min_words`` words. Its minimum line hash (rightmost on ties) is a fingerprint. Any duplicate run
   that meets the threshold contains a full window, so all its occurrences share a fingerprint.
2. Join positions on fingerprint. Most fingerprints are unique and are filtered out.
3. Extend each remaining match left and right, one line at a time, up to the window length. Positions
   still match if their extensions have the same hash, and longer matches are chains of these. Grouping
   by extension compares each position with all earlier ones without generating pairs.
4. Remove every match that meets the threshold, except the first occurrence.

Only the last step shuffles document text.
"""

from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tillhouse.llm.tables import wrap_in_struct, hash_columns
from tillhouse.llm.tasks import Columns, map_batches, text_batches
from tillhouse.operators.lookup import join_dimension
from tillhouse.sources.scratch import materialize

_BATCH_BYTES = 4 << 20


def winnow_lines(
    hashes: list[int], words_before: list[int], min_lines: int, min_words: int
) -> list[int]:
    """Return the fingerprint positions. ``words_before`` is a prefix sum with one entry per line plus the total."""
    positions, end = set(), 0
    for start in range(len(hashes)):
        while (
            end - start < min_lines
            and words_before[end] - words_before[start] < min_words
        ):
            end += 1
            if end > len(hashes):
                return sorted(positions)
        positions.add(min(reversed(range(start, end)), key=hashes.__getitem__))
    return sorted(positions)


def _fingerprint_documents(
    docs: DataFrame, min_lines: int, min_words: int
) -> DataFrame:
    """Fingerprint the non-blank lines of each distinct document.

    Return their line ``numbers``, ``hashes``, ``words_before`` and the fingerprint positions (``chosen``).
    """

    def fingerprint_text(text: bytes) -> tuple[list[int], ...]:
        lines = {
            number: stripped
            for number, line in enumerate(text.split(b"\n"))
            if (stripped := line.strip())
        }
        hashes = [xxh3_64_intdigest(line) - (1 << 63) for line in lines.values()]
        words_before = [
            0,
            *accumulate(len(line.split(maxsplit=min_words)) for line in lines.values()),
        ]
        return (
            list(lines),
            hashes,
            words_before,
            winnow_lines(hashes, words_before, min_lines, min_words),
        )

    def fingerprint_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in text_batches(batches, "text", _BATCH_BYTES):
            yield batch["digest"], batch["doc_id"], *zip(
                *map(fingerprint_text, batch["text"].to_pylist()), strict=True
            )

    texts = docs.filter(F.col("text").isNotNull()).select(
        hash_columns("doc_id", "text").alias("digest"),
        F.col("doc_id").cast("long"),
        F.col("text").cast("binary"),
    )
    array_fields = "numbers array<int>, hashes array<long>, words_before array<int>, chosen array<int>"
    return map_batches(
        texts, fingerprint_batches, f"digest binary, doc_id long, {array_fields}"
    ).dropDuplicates(["digest"])


def _matched_positions(fingerprinted: DataFrame) -> DataFrame:
    """Collect each document's positions of non-unique fingerprints into ``matched``."""
    fingerprints = F.transform(
        "chosen",
        lambda pos: F.struct(
            pos.alias("position"), F.col("hashes")[pos].alias("fingerprint")
        ),
    )
    positions = fingerprinted.select("digest", F.inline(fingerprints))
    duplicates = materialize(
        positions.groupBy("fingerprint")
        .count()
        .filter(F.col("count") > 1)
        .select("fingerprint")
    )
    matched = join_dimension(positions, duplicates, "fingerprint", "left_semi")
    return matched.groupBy("digest").agg(F.collect_list("position").alias("matched"))


def _extend_matches(matches: DataFrame, min_lines: int, min_words: int) -> DataFrame:
    """Extend matches to runs that meet the threshold, returning each ``run`` hash and its ``first`` and ``last`` line numbers."""
    extensions = [
        (left, right) for left in range(min_lines) for right in range(min_lines - left)
    ]
    hashes = F.col("hashes")
    line_numbers = F.col("numbers")
    words_before = F.col("words_before")

    def build_spans(pos: Column) -> Column:
        return F.array(
            *[
                F.struct((pos - left).alias("low"), (pos + right).alias("high"))
                for left, right in extensions
            ]
        )

    def is_long_enough(span: Column) -> Column:
        n_words = F.get(words_before, span.high + 1) - F.get(words_before, span.low)
        return n_words.isNotNull() & (
            (span.high - span.low + 1 >= min_lines) | (n_words >= min_words)
        )

    def span_to_run(span: Column) -> Column:
        run_hash = F.xxhash64(F.slice(hashes, span.low + 1, span.high - span.low + 1))
        return F.struct(
            run_hash.alias("run"),
            line_numbers[span.low].alias("first"),
            line_numbers[span.high].alias("last"),
        )

    spans = F.filter(F.flatten(F.transform("matched", build_spans)), is_long_enough)
    return matches.select("digest", "doc_id", F.inline(F.transform(spans, span_to_run)))


def _find_duplicate_lines(runs: DataFrame) -> DataFrame:
    """Return the sorted line numbers, per document, of runs that have an earlier occurrence."""
    sort_key = F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "digest", "first")
    earliest = runs.groupBy("run").agg(
        F.min(sort_key).alias("earliest"), F.count("*").alias("occurrences")
    )
    return (
        join_dimension(
            runs, materialize(earliest.filter(F.col("occurrences") > 1)), "run", "inner"
        )
        .filter(sort_key != F.col("earliest"))
        .select("digest", F.explode(F.sequence("first", "last")).alias("line"))
        .groupBy("digest")
        .agg(F.sort_array(F.collect_set("line")).alias("removed"))
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(
            F.transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    # The single-element array binds the lines to a lambda variable, so the text is split once instead of per line.
    return F.transform(F.array(F.split(text, "\n")), join_remaining_lines)[0]


def delete_repeated_lines(
    docs: DataFrame, min_lines: int = 3, min_words: int = 25
) -> DataFrame:
    """Remove duplicate runs of lines from ``text`` and add their zero-based line numbers as ``removed_lines``.

    A line is removed if and only if it belongs to a run of at least ``min_lines`` lines or ``min_words``
    words that also starts earlier in the same document, or in one with a smaller id. Comparison ignores
    leading and trailing whitespace. Blank lines are not counted and are removed only inside such a run.
    All other text, rows and columns are preserved, and null text stays null.

    Null ids sort last, and different texts with the same id are ordered deterministically. Rows with the
    same id and text are treated as one document and get the same result. An existing ``removed_lines``
    column is overwritten. Empty input produces empty output.
    """
    if min_lines < 2 or min_words < 1:
        raise ValueError("a window needs min_lines >= 2 and min_words >= 1")
    fingerprinted = materialize(_fingerprint_documents(docs, min_lines, min_words))
    runs = materialize(
        _extend_matches(
            fingerprinted.join(_matched_positions(fingerprinted), "digest"),
            min_lines,
            min_words,
        )
    )
    # The deletions grow with the corpus, so never broadcast them. A shuffle hash join avoids sorting the texts.
    deletions = materialize(_find_duplicate_lines(runs)).hint("shuffle_hash")
    joined = wrap_in_struct(docs, digest=hash_columns("doc_id", "text")).join(
        deletions, "digest", "left"
    )
    row, removed = F.col("row"), F.col("removed")
    text = F.when(removed.isNull(), row["text"]).otherwise(
        _remove_lines(row["text"], removed)
    )
    cleaned = row.withField("text", text).withField(
        "removed_lines", F.coalesce(removed, F.array())
    )
    return joined.select(cleaned.alias("row")).select("row.*")
