"""Tokenize documents and split their token ids into chunks that fit a training sequence."""

import os
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillhouse.llm.tasks import lengths_to_offsets, text_batches
from tillhouse.llm.words import split_words

_BATCH_BYTES = 3 << 20
_WORDS_PER_CALL = 2000
_REMEMBERED_WORDS = 1_500_000


def tokenizer_file(name: str) -> str:
    """Return the path of a tokenizer file in the directory set by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def ids_crc32(ids: np.ndarray) -> int:
    """Return the CRC-32 checksum of the token ids encoded as little-endian uint32."""
    return zlib.crc32(np.ascontiguousarray(ids, "<u4"))


class _CachingEncoder:
    """A tokenizer wrapper with a bounded cache of token ids per word.

    If the tokenizer discards whitespace, encoding a text is equivalent to concatenating the ids of its
    words. Most words repeat, so caching them avoids most of the work. Other tokenizers bypass the
    cache and encode whole texts.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        probe = " It's  of the\t12 ,\nends.\r\n"
        self.by_word = self._ids(probe) == [
            token for word in probe.split() for token in self._ids(word)
        ]
        self.words = pa.array([], pa.string())
        self.ids = np.empty(0, np.uint32)
        self.bounds = lengths_to_offsets([])

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _forget_rare_words(self) -> None:
        """Shrink the cache to half its limit, evicting the newest entries since frequent words appear early."""
        keep_count = _REMEMBERED_WORDS // 2
        self.words, self.ids, self.bounds = (
            self.words[:keep_count],
            self.ids[: self.bounds[keep_count]],
            self.bounds[: keep_count + 1],
        )

    def _learn(self, words: pa.Array) -> None:
        ids, lengths = [self.ids], [np.diff(self.bounds)]
        for start in range(0, len(words), _WORDS_PER_CALL):
            word_batch = words[start : start + _WORDS_PER_CALL].to_pylist()
            encoded = self.tokenizer.encode(
                word_batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoded.ids, np.uint32))
            lengths.append(
                np.bincount(
                    np.array(encoded.word_ids, np.int64), minlength=len(word_batch)
                )
            )
        self.words = pa.concat_arrays([self.words, words])
        self.ids, self.bounds = np.concatenate(ids), lengths_to_offsets(
            np.concatenate(lengths)
        )

    def _entries(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, encoding and caching any misses."""
        if len(self.words) > _REMEMBERED_WORDS:
            self._forget_rare_words()
        input_indices = pc.index_in(self.words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self.words) + np.arange(len(misses))
        self._learn(words.take(misses))
        return cache_indices

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        if not self.by_word:
            return [np.array(self._ids(text), np.uint32) for text in texts.to_pylist()]
        words = split_words(texts.cast(pa.string()))
        cache_indices = self._entries(words.distinct)
        ids_per_word = (
            pa.LargeListArray.from_arrays(self.bounds, self.ids)
            .take(cache_indices)
            .take(words.codes)
        )
        ids = ids_per_word.values.to_numpy()
        return [
            ids[start:end]
            for start, end in pairwise(ids_per_word.offsets.to_numpy()[words.bounds])
        ]


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _CachingEncoder:
    return _CachingEncoder(definition)


class Piece(NamedTuple):
    """A chunk of a document's token ids, with its chunk index (``number``) and token offset (``start``)."""

    doc_id: int | None
    number: int
    start: int
    ids: np.ndarray


class Tokenization:
    """Tokenizes texts, appends ``end_id`` and splits the result into chunks of up to ``sequence_length`` ids.

    The tokenizer's JSON file is read on the driver and serialized with the tasks, so executors do not
    need a local copy.
    """

    def __init__(
        self, tokenizer_path: str, end_id: int = 1, sequence_length: int = 4096
    ):
        if sequence_length < 1:
            raise ValueError("a sequence must hold at least one token")
        self.definition = Path(tokenizer_path).read_text(encoding="utf-8")
        self.end_id = end_id
        self.sequence_length = sequence_length

    def id_type(self) -> np.dtype:
        """Return the smallest unsigned dtype that can represent every token id."""
        return np.min_scalar_type(
            max(
                self.end_id,
                *_get_encoder(self.definition).tokenizer.get_vocab().values(),
            )
        )

    def pieces(self, batches: Iterable[pa.RecordBatch]) -> Iterator[list[Piece]]:
        """Yield token chunks for rows of ``doc_id`` and non-null ``text``, a few megabytes at a time."""
        for batch in text_batches(batches, "text", _BATCH_BYTES):
            ids_with_eos = [
                np.append(ids, np.uint32(self.end_id))
                for ids in _get_encoder(self.definition).encode(batch["text"])
            ]
            yield [
                Piece(
                    doc_id,
                    chunk_index,
                    start,
                    ids[start : start + self.sequence_length],
                )
                for doc_id, ids in zip(
                    batch["doc_id"].to_pylist(), ids_with_eos, strict=True
                )
                for chunk_index, start in enumerate(
                    range(0, len(ids), self.sequence_length)
                )
            ]
