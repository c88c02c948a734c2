"""Token-id matrices for training: whole documents packed side by side into fixed-length rows.

Each partition packs its own pieces by best-fit decreasing and writes ready
rows: the ids, the cumulative lengths of the segments in them and positions
that restart with every segment, as attention kernels for packed sequences
expect. The sequence with the least sufficient room is found in a segment tree
over the rooms of the sequences opened so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclelens.llm.tokens import document_ids, text_encoder, tokenizer_path

SEQUENCE_TOKENS = 2048
BATCH_TOKENS = 2_000_000  # tokens packed together, which bounds a task's memory
PADDING = 0

SCHEMA = (
    "doc_ids array<long>, pieces array<int>, input_ids array<int>, cu_seqlens array<int>, "
    "position_ids array<int>, n_tokens int"
)
COLUMNS = [column.split()[0] for column in SCHEMA.split(", ")]


class RoomTree:
    """Sequences by the room left in them: leaf r counts those with room r, inner nodes their sums."""

    def __init__(self, capacity: int) -> None:
        self.leaves = 1 << capacity.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.sequences: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _add(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.counts[node] += change
            node >>= 1

    def put(self, room: int, sequence: int) -> None:
        self.sequences[room].append(sequence)
        self._add(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return (room, sequence) with the least room of at least ``length``, if there is any."""
        node = length + self.leaves
        while not self.counts[node]:
            while node & 1:  # a right child: its parent holds no larger room
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.counts[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._add(room, -1)
        return room, self.sequences[room].pop()


def best_fit_sequences(lengths: list[int], capacity: int) -> list[list[int]]:
    """Piece numbers of every sequence: longest piece first, each into the least sufficient room."""
    tree, sequences = RoomTree(capacity), []
    for at in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = tree.take(lengths[at])
        room, sequence = found or (capacity, len(sequences))
        if found is None:
            sequences.append([])
        sequences[sequence].append(at)
        if room > lengths[at]:
            tree.put(room - lengths[at], sequence)
    return sequences


def packed_rows(pieces: list[tuple[int | None, int, np.ndarray]], capacity: int) -> pa.RecordBatch:
    """Packed rows of (doc_id, piece, ids) pieces; a row ends with padding that belongs to no segment."""
    rows = []
    for members in best_fit_sequences([len(ids) for _, _, ids in pieces], capacity):
        ids = np.full(capacity, PADDING, np.int32)
        positions = np.zeros(capacity, np.int32)
        ends = np.cumsum([0, *(len(pieces[m][2]) for m in members)], dtype=np.int32)
        for m, start, end in zip(members, ends[:-1], ends[1:], strict=True):
            ids[start:end] = pieces[m][2]
            positions[start:end] = np.arange(end - start)
        rows.append(([pieces[m][0] for m in members], [pieces[m][1] for m in members], ids, ends, positions, int(ends[-1])))
    lists = [pa.list_(pa.int64())] + [pa.list_(pa.int32())] * 4 + [pa.int32()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), lists, strict=True)], COLUMNS)


def token_batches(docs: DataFrame, tokenizer: str | None = None, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every token of ``docs(doc_id, text)`` in packed rows of ``capacity`` ids, ready to be written as a matrix.

    ``input_ids`` and ``position_ids`` have ``capacity`` numbers each;
    ``cu_seqlens`` has the segments' borders, so segment i of the row holds
    piece ``pieces[i]`` of document ``doc_ids[i]``, and ``n_tokens`` ids are not
    padding. A document is its text's ids and then id 0; a longer document than
    a row is cut without loss. Null texts count as empty, null doc_ids and
    repeated rows are packed like any other.
    """
    path = tokenizer or tokenizer_path()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(path)
        pieces, tokens = [], 0
        for batch in batches:
            for doc_id, text in zip(*(batch.column(k).to_pylist() for k in range(2)), strict=True):
                for piece, ids in enumerate(document_ids(encode, text, capacity)):
                    pieces.append((doc_id, piece, ids))
                    tokens += len(ids)
                    if tokens >= BATCH_TOKENS:
                        yield packed_rows(pieces, capacity)
                        pieces, tokens = [], 0
        if pieces:
            yield packed_rows(pieces, capacity)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, SCHEMA)


def write_batches(batches: DataFrame, path: str) -> None:
    """Write packed rows as Parquet, a matrix row per record; ``path`` must not exist yet."""
    batches.write.mode("errorifexists").parquet(path)
