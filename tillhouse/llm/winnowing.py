"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003).

A rolling hash is computed for every n-gram of ``ngram_size`` code points. The minimum of each window of
``window_size`` hashes is selected along with its position, taking the rightmost on a tie. Two texts with
a common passage of ``ngram_size + window_size - 1`` code points are guaranteed to share a selected hash
at the same offset in that passage, while nothing shorter than ``ngram_size`` is matched. No shuffle is needed.
"""

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.tasks import to_list_array, map_column

_HASH_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)

# Long texts are processed in overlapping chunks of this many windows, which does not affect the result.
_WINDOWS_PER_STRETCH = 1 << 15


@lru_cache(maxsize=4)
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the first ``count`` powers of the hash base and of its inverse, modulo 2^64."""
    powers, inverse_powers = (
        np.cumprod(np.full(count, base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
    )
    return powers, inverse_powers


def rolling_hashes(codes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Compute the Karp-Rabin hash of each n-gram of codes as the difference of two prefix sums."""
    powers, inverse_powers = _powers(max(len(codes), 2 * _WINDOWS_PER_STRETCH))
    prefix_sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum((codes + 1) * powers[: len(codes)], out=prefix_sums[1:])
    hashes = prefix_sums[ngram_size:] - prefix_sums[:-ngram_size]
    hashes *= inverse_powers[: len(hashes)]
    hashes ^= hashes >> np.uint64(32)
    hashes *= _MIX_MULTIPLIER
    return hashes.view(np.int64)


def window_minima(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the sorted, distinct positions of the rightmost minimum in each sliding window."""
    minima, span = hashes, 1
    while step := min(span, window_size - span):
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step
    # The selection changes when the incoming hash is a minimum, or when the selected hash leaves the window.
    is_selected = np.zeros(len(hashes), bool)
    is_selected[window_size - 1 :] = hashes[window_size - 1 :] == minima
    window_ends = np.append(
        window_size - 1, np.flatnonzero(minima[1:] > minima[:-1]) + window_size
    )
    is_selected[
        window_ends
        - hashes[window_ends[:, None] - np.arange(window_size)].argmin(axis=1)
    ] = True
    return np.flatnonzero(is_selected)


def winnow(
    text: str, ngram_size: int, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the selected hashes of a text and their positions."""
    if not text:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    ngram_size = min(ngram_size, len(text))
    window_size = min(window_size, len(text) - ngram_size + 1)
    overlap = ngram_size + window_size - 2
    selected_hashes = []
    positions = []
    last_position = -1
    for start in range(0, len(text) - overlap, _WINDOWS_PER_STRETCH):
        chunk = text[start : start + _WINDOWS_PER_STRETCH + overlap]
        hashes = rolling_hashes(
            np.frombuffer(chunk.encode("utf-32-le"), "<u4"), ngram_size
        )
        indices = window_minima(hashes, window_size)
        new_indices = indices[indices > last_position - start]
        last_position = start + indices[-1]
        selected_hashes.append(hashes[new_indices])
        positions.append(new_indices + start)
    return np.concatenate(selected_hashes), np.concatenate(positions)


def fingerprint(
    text: Column | str, ngram_size: int = 16, window_size: int = 35
) -> Column:
    """Fingerprint the full text as a struct of selected ``hashes`` and their zero-based code point ``positions``.

    The defaults detect every shared passage of at least 50 code points. Null or empty text has no hashes.
    Text shorter than an n-gram or a window is treated as a single one, so non-empty text always has a hash.
    """
    if ngram_size < 1 or window_size < 1:
        raise ValueError("gram and window must be at least 1")

    def winnow_batch(texts: pa.Array) -> pa.Array:
        fingerprints = [
            winnow(value.as_py(), ngram_size, window_size) for value in texts
        ]
        hashes = to_list_array([hashes for hashes, _ in fingerprints], np.int64)
        positions = to_list_array(
            [positions for _, positions in fingerprints], np.int32
        )
        return pa.StructArray.from_arrays([hashes, positions], ["hashes", "positions"])

    return map_column(text, winnow_batch, "hashes array<long>, positions array<int>")


def format_fingerprint(fingerprint_col: Column) -> Column:
    """Format a fingerprint as space-separated hexadecimal hashes, in text order."""
    return F.array_join(
        F.transform(fingerprint_col["hashes"], lambda value: F.hex(value)), " "
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, from 0 to 1. Two empty fingerprints score 1."""
    intersection_size = F.size(F.array_intersect(left["hashes"], right["hashes"]))
    return F.coalesce(
        F.try_divide(
            intersection_size, F.size(F.array_union(left["hashes"], right["hashes"]))
        ),
        F.lit(1.0),
    )


def build_fingerprint_index(
    docs: DataFrame, ngram_size: int = 16, window_size: int = 35
) -> DataFrame:
    """Build a passage lookup index with the ``doc_id``, ``hash`` and ``position`` of every selected hash.

    Rows are indexed independently, including duplicates and rows with a null id. Other columns are
    ignored, and empty input returns no rows.
    """
    fingerprints = docs.select(
        "doc_id", fingerprint("text", ngram_size, window_size).alias("kept")
    )
    entries = F.arrays_zip("kept.hashes", "kept.positions")
    return fingerprints.select("doc_id", F.inline(entries).alias("hash", "position"))


def compare_texts(
    df: DataFrame,
    text: str,
    other_cols: list[str],
    ngram_size: int = 16,
    window_size: int = 35,
) -> DataFrame:
    """Fingerprint the given text columns and compute the similarity of each of ``other_cols`` to ``text``.

    Adds ``<column>_fingerprint`` for all of them and ``near_<column>`` for ``other_cols``, overwriting existing
    columns with those names. Rows are processed independently; see :func:`fingerprint` for edge cases.
    """
    fingerprinted = df.withColumns(
        {
            f"{name}_fingerprint": fingerprint(name, ngram_size, window_size)
            for name in (text, *other_cols)
        }
    )
    reference = F.col(f"{text}_fingerprint")
    return fingerprinted.withColumns(
        {
            f"near_{name}": fingerprint_similarity(
                reference, F.col(f"{name}_fingerprint")
            )
            for name in other_cols
        }
    )
