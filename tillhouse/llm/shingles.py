"""Convert documents to sets of hashed word shingles."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tillhouse.llm.tasks import run_starts
from tillhouse.llm.words import split_words

_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each non-null text's ``width``-word shingles.

    Only ASCII letters are lowercased. A text with fewer than ``width`` words yields one shingle,
    and a text with no words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    vocab_hashes = np.fromiter(
        map(xxh3_64_intdigest, words.distinct.cast(pa.binary()).to_numpy(False)),
        np.uint64,
    )
    word_hashes = vocab_hashes[words.codes]
    doc_shingles = []
    for start, end in pairwise(words.bounds.tolist()):
        span = max(min(width, end - start), 1)
        hashes = word_hashes[start : end - span + 1].copy()
        for offset in range(1, span):
            hashes *= _HASH_BASE
            hashes += word_hashes[start + offset : end - span + 1 + offset]
        hashes = np.sort(hashes.view(np.int64))
        doc_shingles.append(hashes[run_starts(hashes)])
    return doc_shingles
