"""Packing documents into as few fixed-length sequences as possible, certified by lower bounds.

Pieces are spread over partitions and each partition is packed by best-fit
decreasing. Dual-feasible functions give a number of sequences that no packing
of the same pieces can go below; a partition that reaches its bound is proven
optimal and final. A partition with a gap gives up the pieces of its least
filled sequences and of some made of small pieces; those are dealt out anew among fewer partitions, so pieces
meet partners from elsewhere, and are packed again.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclelens.llm.tokens import document_pieces, tokenizer_path
from cyclelens.sources.storage import shared_dir

SEQUENCE_TOKENS = 2048
PARTITION_PIECES = 20_000
RELEASED_SHARE = 0.5  # most of a partition's pieces that may leave it in one exchange


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """A number of sequences that no packing of ``lengths`` (1 to ``capacity``) can go below.

    The largest bound over two families of dual-feasible functions: one counts
    pieces longer than ``capacity - t`` as full and ignores those shorter than
    ``t``; the other rounds lengths down to multiples of ``1 / k``.
    """
    if not len(lengths):
        return 0
    counts = np.bincount(lengths, minlength=capacity + 1)
    tokens = np.cumsum(counts * np.arange(capacity + 1))
    pieces = np.cumsum(counts)
    t = np.arange(1, capacity // 2 + 1)
    middle = tokens[capacity - t] - tokens[t - 1]
    best = int(np.max(-(-middle // capacity) + pieces[-1] - pieces[capacity - t]))
    sizes = np.arange(capacity + 1)
    for k in range(1, 21):
        scaled = (k + 1) * sizes
        rounded = np.where(scaled % capacity == 0, sizes * k, scaled // capacity * capacity)  # in units of 1 / (k * capacity)
        best = max(best, -(-int((counts * rounded).sum()) // (k * capacity)))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Sequence number of every piece: longest first, each into the fullest sequence that still holds it."""
    placed = np.empty(len(lengths), np.int64)
    open_by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while some sequence has room for exactly r more tokens
    sequences = 0
    for at in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[at])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            sequence = open_by_room[room].pop()
            if not open_by_room[room]:
                rooms ^= 1 << room
        else:
            room, sequence = capacity, sequences
            sequences += 1
        placed[at] = sequence
        left = room - length
        if left:
            if not open_by_room[left]:
                rooms |= 1 << left
            open_by_room[left].append(sequence)
    return placed


def pack_partition(lengths: np.ndarray, capacity: int, final: bool) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, kept) of every piece of a partition; pieces not kept are to be exchanged."""
    sequence = best_fit_decreasing(lengths, capacity)
    filled = np.bincount(sequence, lengths) if len(lengths) else np.zeros(0)
    kept = np.ones(len(filled), bool)
    if not final and len(filled) > lower_bound(lengths, capacity):
        pieces = np.bincount(sequence)
        # The emptiest sequences, and as partners for their pieces those made of the most and so smallest ones.
        for order in (np.argsort(filled, kind="stable"), np.argsort(-pieces, kind="stable")):
            kept[order[np.cumsum(pieces[order]) <= max(1, RELEASED_SHARE / 2 * len(lengths))]] = False
    return sequence, kept[sequence]


def _packer(capacity: int, final: bool) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["__length", "__row"], ascending=[False, True], ignore_index=True)
        sequence, kept = pack_partition(group["__length"].to_numpy(), capacity, final)
        first = group["__row"].groupby(sequence).transform("min")  # a row is in one sequence only: a unique name
        offset = group["__length"].groupby(sequence).cumsum() - group["__length"]
        return group.assign(sequence_id=first, offset=offset, __kept=kept)

    return pack


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: which sequence holds each piece, and where it starts there.

    ``length`` must be 1 to ``capacity``. Pieces of a sequence follow each
    other without gaps from offset 0. Repeated rows are packed one by one.
    Partitions have a bounded number of pieces whatever the input's size.
    """
    shared_dir(pieces.sparkSession)
    numbered = pieces.withColumn("__row", F.monotonically_increasing_id()).checkpoint()
    waiting = numbered.select("__row", F.col("length").cast("long").alias("__length"))
    count, placed = numbered.count(), None
    while count:
        partitions = -(-count // PARTITION_PIECES)
        dealt = waiting.withColumn("__part", F.pmod(F.xxhash64("__row", F.lit(count)), F.lit(partitions)))
        packed = dealt.groupBy("__part").applyInPandas(
            _packer(capacity, partitions == 1),
            "__row long, __length long, __part long, sequence_id long, offset long, __kept boolean",
        ).checkpoint()
        done = packed.where("__kept").select("__row", "sequence_id", "offset")
        placed = done if placed is None else placed.unionByName(done)
        waiting = packed.where("NOT __kept").select("__row", "__length")
        count = waiting.count()
    if placed is None:
        return pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")})
    return numbered.join(placed, "__row").drop("__row")


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Place every token of ``docs(doc_id, text)`` in sequences of at most ``capacity`` tokens.

    One row for each piece of a document: doc_id, piece, start, length,
    ids_crc32 (of the ids as little-endian unsigned 32-bit numbers),
    sequence_id, offset. A null or empty text is one token, the end of the
    document. Null doc_ids and repeated rows are packed like any other.
    ``tokenizer`` is the tokenizer file's path.
    """
    pieces = document_pieces(docs, tokenizer or tokenizer_path(), capacity)
    return pack_pieces(pieces, capacity)
