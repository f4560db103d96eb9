"""Pack token ids into matrices that a trainer can memory-map.

Each task tokenizes its own documents and packs them one shard at a time using best-fit decreasing, with
a segment tree over remaining capacity (Ding et al., "Fewer Truncations Improve Language Modeling",
2024). No shuffle is required. Each shard consists of two files:

* ``<shard>.npy``: the token ids, one right-padded sequence per row.
* ``<shard>.npz``: ``position_ids``, a matrix of the same shape that restarts at 0 with each segment
  and is 0 on padding; ``row_bounds``, the range of segments in each row; and, per segment, its
  cumulative length in the row (``cu_seqlens``) and its source ``doc_id``, ``has_doc_id`` and ``start``.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.storage import (
    commit_manifest,
    open_atomic_writer,
    open_file,
    unique_path,
)
from tillhouse.llm.tables import select_id_and_text
from tillhouse.llm.tasks import Columns, lengths_to_offsets, to_list_array, map_batches
from tillhouse.llm.tokens import Piece, Tokenization
from tillhouse.session import get_shuffle_partitions

_SEQUENCES_PER_BATCH = 128


class _CapacityTree:
    """Segment tree of open sequences keyed by remaining capacity. Each node stores the maximum in its subtree."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.most = [0] * (2 * self.leaves)
        self.sequences: dict[int, list[int]] = defaultdict(list)

    def _refresh(self, remaining: int) -> None:
        node = self.leaves + remaining
        self.most[node] = remaining if self.sequences[remaining] else 0
        while node := node // 2:
            self.most[node] = max(self.most[2 * node], self.most[2 * node + 1])

    def put(self, sequence_id: int, remaining: int) -> None:
        self.sequences[remaining].append(sequence_id)
        self._refresh(remaining)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit sequence and return its id and remaining capacity, or None if ``length`` does not fit."""
        if self.most[1] < length:
            return None
        node = 1
        while node < self.leaves:
            node = 2 * node + (self.most[2 * node] < length)
        remaining = node - self.leaves
        sequence_id = self.sequences[remaining].pop()
        self._refresh(remaining)
        return sequence_id, remaining


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Bin-pack ``lengths``, each from 1 to ``capacity``, and return the indices assigned to each sequence."""
    tree = _CapacityTree(capacity)
    sequences = defaultdict(list)
    for index in sorted(range(len(lengths)), key=lambda index: -lengths[index]):
        sequence_id, remaining = tree.take_tightest(lengths[index]) or (
            len(sequences),
            capacity,
        )
        sequences[sequence_id].append(index)
        tree.put(sequence_id, remaining - lengths[index])
    return list(sequences.values())


def _group_into_shards(
    segments: Iterable[Piece], shard_tokens: int
) -> Iterator[list[Piece]]:
    shard, token_count = [], 0
    for segment in segments:
        shard.append(segment)
        token_count += len(segment.ids)
        if token_count >= shard_tokens:
            yield shard
            shard, token_count = [], 0
    if shard:
        yield shard


def _write_shard(
    path: str,
    rows: list[list[Piece]],
    sequence_length: int,
    id_dtype: np.dtype,
    pad_id: int,
) -> None:
    input_ids = np.full((len(rows), sequence_length), pad_id, id_dtype)
    position_ids = np.zeros(input_ids.shape, np.min_scalar_type(sequence_length))
    cu_seqlens = []
    for row_index, row in enumerate(rows):
        offsets = lengths_to_offsets([len(segment.ids) for segment in row])
        cu_seqlens.extend(offsets[1:])
        for segment, (start, end) in zip(row, pairwise(offsets), strict=True):
            input_ids[row_index, start:end] = segment.ids
            position_ids[row_index, start:end] = np.arange(end - start)
    segments = list(chain.from_iterable(rows))
    with open_atomic_writer(f"{path}.npy") as file:
        np.save(file, input_ids)
    with open_atomic_writer(f"{path}.npz") as file:
        np.savez_compressed(
            file,
            position_ids=position_ids,
            row_bounds=lengths_to_offsets([len(row) for row in rows]),
            cu_seqlens=np.array(cu_seqlens, np.int32),
            doc_id=np.array([segment.doc_id or 0 for segment in segments], np.int64),
            has_doc_id=np.array([segment.doc_id is not None for segment in segments]),
            start=np.array([segment.start for segment in segments], np.int64),
        )


def write_packed_shards(
    docs: DataFrame,
    output_dir: str,
    tokenization: Tokenization,
    shard_tokens: int = 1 << 23,
    pad_id: int = 0,
) -> DataFrame:
    """Write documents as packed shards and return the manifest: ``shard``, ``sequences``, ``segments``, ``tokens``.

    Documents longer than a sequence are split, not truncated. A null or empty text becomes one segment
    containing only the end token. Every row is written, including duplicates and rows with a null id. Other
    columns are ignored, and empty input produces no shards. ``shard_tokens`` bounds per-task memory.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        sequence_length = tokenization.sequence_length
        for segments in _group_into_shards(
            chain.from_iterable(tokenization.pieces(batches)), shard_tokens
        ):
            lengths, path = [len(segment.ids) for segment in segments], unique_path(
                output_dir, "shard"
            )
            rows = [
                [segments[index] for index in row]
                for row in best_fit_decreasing(lengths, sequence_length)
            ]
            id_dtype = np.promote_types(
                tokenization.id_type(), np.min_scalar_type(pad_id)
            )
            _write_shard(path, rows, sequence_length, id_dtype, pad_id)
            yield [path], [len(rows)], [len(segments)], [sum(lengths)]

    shards = map_batches(
        select_id_and_text(docs),
        write_partition,
        "shard string, sequences long, segments long, tokens long",
    )
    return commit_manifest(shards, output_dir)


def _read_shard(path: str) -> Iterator[Columns]:
    with open_file(f"{path}.npy") as ids_file, open_file(f"{path}.npz") as layout_file:
        input_ids = np.load(ids_file)
        layout = dict(np.load(layout_file))
    doc_ids = pa.array(layout["doc_id"], mask=~layout["has_doc_id"])
    for first_row in range(0, len(input_ids), _SEQUENCES_PER_BATCH):
        offsets = layout["row_bounds"][
            first_row : first_row + _SEQUENCES_PER_BATCH + 1
        ].astype(np.int32)
        cu_seqlens = {
            row: layout["cu_seqlens"][start:end]
            for row, (start, end) in enumerate(pairwise(offsets), first_row)
        }
        yield (
            [path] * len(cu_seqlens),
            list(cu_seqlens),
            pa.ListArray.from_arrays(offsets, doc_ids),
            pa.ListArray.from_arrays(offsets, layout["start"]),
            to_list_array(
                [np.append(0, cu_seqlens[row]) for row in cu_seqlens], np.int32
            ),
            to_list_array(
                [input_ids[row, : cu_seqlens[row][-1]] for row in cu_seqlens], np.int32
            ),
            to_list_array(
                [
                    layout["position_ids"][row, : cu_seqlens[row][-1]]
                    for row in cu_seqlens
                ],
                np.int32,
            ),
        )


def read_packed_shards(manifest: DataFrame) -> DataFrame:
    """Read the manifest's shards as one row per packed sequence, with padding removed.

    Segment ``i`` is ``input_ids[cu_seqlens[i]:cu_seqlens[i + 1]]``: the tokens of document ``doc_ids[i]``
    starting at offset ``starts[i]``. ``position_ids`` restart at 0 with each segment.
    """
    return map_batches(
        manifest.select("shard").repartition(
            get_shuffle_partitions(manifest.sparkSession), "shard"
        ),
        lambda batches: (
            columns
            for batch in batches
            for path in batch["shard"]
            for columns in _read_shard(path.as_py())
        ),
        "shard string, row int, doc_ids array<long>, starts array<long>, cu_seqlens array<int>, "
        "input_ids array<int>, position_ids array<int>",
    )
