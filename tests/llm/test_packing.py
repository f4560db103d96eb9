"""Test token chunking, histogram packing and packed shards against a reference tokenizer and best-fit packing."""

import struct
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tests.comparison import sort_rows, collect_sorted
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tillhouse.llm import histogram_packing, tokens
from tillhouse.llm.histogram_packing import pack_documents, plan_slots
from tillhouse.llm.packed_shards import (
    best_fit_decreasing,
    read_packed_shards,
    write_packed_shards,
)
from tillhouse.llm.tokens import Tokenization, tokenizer_file

WORD_BPE = tokenizer_file("word_bpe_49k.json")
TOKENIZER = Tokenizer.from_file(WORD_BPE)
SHORT = Tokenization(WORD_BPE, sequence_length=256)
LENGTHS = st.lists(st.integers(1, 32), max_size=120)


def reference_pieces(rows, tokenizer=TOKENIZER):
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece_index, start in enumerate(range(0, len(ids), 256)):
            yield doc_id, piece_index, start, ids[start : start + 256]


def tokenize_rows(tokenization, rows):
    batches = [
        pa.record_batch({"doc_id": [doc_id], "text": [text or ""]})
        for doc_id, text in rows
    ]
    return [
        (*piece[:3], piece.ids.tolist())
        for pieces in tokenization.pieces(batches)
        for piece in pieces
    ]


def reference_best_fit(lengths, capacity):
    bin_sizes = []
    for length in sorted(lengths, reverse=True):
        best_size = max(
            (size for size in bin_sizes if size + length <= capacity), default=0
        )
        if best_size:
            bin_sizes.remove(best_size)
        bin_sizes.append(best_size + length)
    return sorted(bin_sizes)


@pytest.fixture(scope="module")
def rows():
    rng = Random(2)
    random_rows = [
        (100 + n, generate_text(rng, rng.randint(1, 150))) for n in range(200)
    ]
    return [
        *make_edge_case_documents(),
        *random_rows,
        *[(1000 + n, "one common length") for n in range(150)],
    ]


@settings(deadline=None)
@given(st.text() | st.text(" \t\n'sSΣé 1.<|>"))
def test_cached_word_tokenization_matches_full_text_tokenization(text):
    assert tokenize_rows(SHORT, [(1, text)]) == list(reference_pieces([(1, text)]))


def test_token_ids_are_correct_when_word_cache_overflows(monkeypatch, rows):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 50)
    assert tokenize_rows(SHORT, rows) == list(reference_pieces(rows))


def test_whitespace_preserving_tokenizer_encodes_full_text(rows):
    path = tokenizer_file("byte_bpe_50k.json")
    expected = list(reference_pieces(rows[:11], Tokenizer.from_file(path)))
    assert tokenize_rows(Tokenization(path, sequence_length=256), rows[:11]) == expected


@given(LENGTHS)
def test_histogram_plan_matches_reference_best_fit(lengths):
    sequence_lengths = Counter()
    ranks = defaultdict(list)
    for run in plan_slots(Counter(lengths), 32):
        for slot in range(run.slots):
            sequence_id = run.first_sequence + slot // run.per_sequence
            assert (
                sequence_lengths[sequence_id]
                == run.first_offset + slot % run.per_sequence * run.length
            )
            sequence_lengths[sequence_id] += run.length
            ranks[run.length].append(run.first_rank + slot)
    assert sorted(sequence_lengths.values()) == reference_best_fit(lengths, 32)
    assert ranks == {
        length: list(range(count)) for length, count in Counter(lengths).items()
    }


def test_histogram_plan_size_is_bounded_for_large_counts():
    rng = Random(3)
    assert (
        len(
            plan_slots(
                {length: rng.randrange(1, 10**12) for length in range(1, 4097)}, 4096
            )
        )
        < 20_000
    )


@given(LENGTHS)
def test_segment_tree_packing_matches_reference_best_fit(lengths):
    sequences = best_fit_decreasing(lengths, 32)
    assert sorted(index for sequence in sequences for index in sequence) == list(
        range(len(lengths))
    )
    assert sorted(
        sum(lengths[index] for index in sequence) for sequence in sequences
    ) == reference_best_fit(lengths, 32)


@pytest.mark.usefixtures("as_if_large")
def test_packs_each_piece_once_at_contiguous_offsets(spark, monkeypatch, rows):
    monkeypatch.setattr(histogram_packing, "_SLOTS_PER_BLOCK", 7)
    packed = collect_sorted(
        pack_documents(with_conflicting_columns(documents(spark, rows)), SHORT)
    )
    expected = [
        (*key, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for *key, ids in reference_pieces(rows)
    ]
    assert sort_rows(row[:5] for row in packed) == sort_rows(expected)

    sequences = defaultdict(list)
    for *_, length, _, sequence_id, offset in packed:
        sequences[sequence_id].append((offset, length))
    for slots in sequences.values():
        offsets, lengths = zip(*sorted(slots), strict=True)
        assert list(offsets) == [0, *accumulate(lengths[:-1])] and sum(lengths) <= 256
    assert sorted(sequences) == list(
        range(len(reference_best_fit([row[3] for row in expected], 256)))
    )
    assert (
        collect_sorted(
            pack_documents(documents(spark, rows[::-1]).repartition(3), SHORT)
        )
        == packed
    )


def test_shard_round_trip_preserves_all_token_ids(spark, tmp_path, rows):
    docs = with_conflicting_columns(documents(spark, rows))
    manifest = write_packed_shards(
        docs, str(tmp_path / "my shards"), SHORT, shard_tokens=50_000
    )
    segments = []
    for row in read_packed_shards(manifest).collect():
        assert len(row.input_ids) == row.cu_seqlens[-1] <= 256
        for doc_id, start, (low, high) in zip(
            row.doc_ids, row.starts, pairwise(row.cu_seqlens), strict=True
        ):
            assert row.position_ids[low:high] == list(range(high - low))
            segments.append((doc_id, start // 256, start, row.input_ids[low:high]))
    assert sort_rows(segments) == sort_rows(reference_pieces(rows))

    for shard in manifest.collect():
        matrix = np.load(f"{shard.shard}.npy", mmap_mode="r")
        assert matrix.shape == (shard.sequences, 256) and matrix.dtype == np.uint16
        assert shard.tokens < 50_000 + 256
    with pytest.raises(AnalysisException):
        write_packed_shards(docs, str(tmp_path / "my shards"), SHORT)


def test_empty_input_produces_no_sequences(spark, tmp_path):
    assert pack_documents(documents(spark, []), SHORT).collect() == []
    assert (
        read_packed_shards(
            write_packed_shards(documents(spark, []), str(tmp_path), SHORT)
        ).collect()
        == []
    )
