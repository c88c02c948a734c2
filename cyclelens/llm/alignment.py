"""How the tokens of two tokenizers correspond, document by document and over a whole corpus.

Both tokenizers cut the same bytes. Wherever a token of each ends at the same
byte, a group of tokens closes, and the tokens of a group are linked with each
other. Tokens are handled as flat Arrow arrays with their parents: cumulative
byte lengths give the ends, a hash join finds the shared ones, and grouped
counts of linked id pairs from every task are added up by Spark.

The counts come back to the documents in two ways. Pairs linked in very many
documents can only be few, so they are broadcast; all others meet their
documents in a shuffled join, in which no pair is then a hot key.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclelens.llm.tokens import byte_letters
from cyclelens.sources.storage import new_run_dir, stored

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
BROADCAST_PAIRS = 200_000  # most id pairs that are sent to every executor
_SLICE = 1 << 20  # characters aligned at once; a longer text is a slice of its own
_HELD = 1 << 20  # pairs that a task counts before it hands them on
# How the byte-level tokenizer splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

ALIGNED = (
    "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
    "links array<struct<pair: long, times: long>>"
)
_LINK = pa.struct([("pair", pa.int64()), ("times", pa.int64())])


class ByteTokens:
    """A byte-level tokenizer read from its JSON file; it never takes a text's own words for special tokens."""

    def __init__(self, path: str) -> None:
        import tiktoken

        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        special = {token["content"] for token in described["added_tokens"]}
        byte_of = {letter: byte for byte, letter in byte_letters().items()}
        vocabulary = described["model"]["vocab"]
        self.pieces = [b""] * (max(vocabulary.values()) + 1)
        for word, number in vocabulary.items():
            if word not in special:
                self.pieces[number] = bytes(byte_of[letter] for letter in word)
        ranks = {piece: number for number, piece in enumerate(self.pieces) if piece}
        self._encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [self._encoding.encode_to_numpy(" " + text, disallowed_special=()) for text in texts]


class PieceTokens:
    """A sentence-piece tokenizer, which puts the leading space before a text itself."""

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        self._model = SentencePieceProcessor(model_file=path)
        names = [self._model.id_to_piece(i) for i in range(self._model.get_piece_size())]
        self.pieces = [
            bytes([int(name[3:-1], 16)]) if self._model.is_byte(i) else name.replace("▁", " ").encode()
            for i, name in enumerate(names)
        ]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(ids, np.uint32) for ids in self._model.encode(texts, num_threads=1)]


class _Side:
    """One tokenizer's vocabulary as lookup arrays."""

    def __init__(self, tokenizer: ByteTokens | PieceTokens, closing: str) -> None:
        self.tokenizer = tokenizer
        self.pieces = pa.array(tokenizer.pieces, pa.large_binary())
        self.lengths = np.array([len(piece) for piece in tokenizer.pieces])
        # Every id as text before another token of its group, and as the last one.
        self.written = pa.array([f"{i}{mark}" for i in range(len(self.lengths)) for mark in (",", closing)], pa.large_string())


@lru_cache(maxsize=2)
def _sides(byte_path: str, piece_path: str) -> tuple[_Side, _Side]:
    return _Side(ByteTokens(byte_path), "|"), _Side(PieceTokens(piece_path), ";")


def _listed(arrays: list[np.ndarray]) -> pa.LargeListArray:
    offsets = np.concatenate([[0], np.cumsum([len(a) for a in arrays], dtype=np.int64)])
    values = np.concatenate(arrays).astype(np.int64) if arrays else np.zeros(0, np.int64)
    return pa.LargeListArray.from_arrays(pa.array(offsets, pa.int64()), pa.array(values))


def _counted_by_group(group: np.ndarray, ids: np.ndarray, name: str) -> pa.Table:
    """(group, id, how often) of the tokens in groups that hold more than one of a side."""
    return pa.table({"group": group, name: ids}).group_by(["group", name], use_threads=False).aggregate([([], "count_all")]).rename_columns(["group", name, f"{name}_times"])


def align(texts: list[str], byte_path: str, piece_path: str) -> list[tuple[int, int, int, int, str, list[tuple[int, int]]] | None]:
    """For each text: tokens of both sides, groups, links, the groups' digest, and (pair, times) of its links.

    None for texts that the tokenizers do not give back byte for byte, and for
    empty ones. A pair is the first side's id times the second vocabulary's
    size plus the second side's id.
    """
    a_side, b_side = _sides(byte_path, piece_path)
    result: list = [None] * len(texts)
    b_lists = _listed(b_side.tokenizer.encode(texts))
    spelt = pc.binary_join(pa.LargeListArray.from_arrays(b_lists.offsets, b_side.pieces.take(b_lists.flatten())), pa.scalar(b"", pa.large_binary()))
    same = pc.equal(spelt, pa.array([b" " + text.encode() for text in texts], pa.large_binary()))
    whole = [i for i, (text, equal) in enumerate(zip(texts, same.to_pylist(), strict=True)) if text and equal]
    if not whole:
        return result
    a_lists, b_lists = _listed(a_side.tokenizer.encode([texts[i] for i in whole])), b_lists.take(pa.array(whole))
    a, b = (pc.list_flatten(lists).to_numpy() for lists in (a_lists, b_lists))
    parents = pc.list_parent_indices(a_lists).to_numpy()
    # The texts follow each other without gaps, so one running sum gives every end of every document its own number.
    ends = [np.cumsum(side.lengths[ids]) for side, ids in ((a_side, a), (b_side, b))]
    tables = [pa.table({"end": end, name: np.arange(len(end))}) for end, name in zip(ends, ("a_last", "b_last"), strict=True)]
    shared = tables[0].join(tables[1], "end", join_type="inner", use_threads=False)
    a_last, b_last = (np.sort(shared[name].to_numpy()) for name in ("a_last", "b_last"))
    a_size, b_size = np.diff(a_last, prepend=-1), np.diff(b_last, prepend=-1)
    text_of = parents[a_last]

    single = (a_size == 1) & (b_size == 1)
    larger = [np.repeat(~single, size) for size in (a_size, b_size)]
    groups = np.arange(len(single))
    counted = _counted_by_group(np.repeat(groups, a_size)[larger[0]], a[larger[0]], "a").join(
        _counted_by_group(np.repeat(groups, b_size)[larger[1]], b[larger[1]], "b"), "group", join_type="inner", use_threads=False
    )
    width, height = len(b_side.lengths), len(a_side.lengths)
    several = {name: counted[name].to_numpy() for name in counted.column_names}
    keys = np.concatenate([
        (text_of[single] * height + a[a_last[single]]) * width + b[b_last[single]],
        (text_of[several["group"]] * height + several["a"]) * width + several["b"],
    ])
    times = np.concatenate([np.ones(single.sum(), np.int64), several["a_times"] * several["b_times"]])
    links = pa.table({"key": keys, "times": times}).group_by("key", use_threads=False).aggregate([("times", "sum")])
    order = np.argsort(links["key"].to_numpy())
    keys, times = links["key"].to_numpy()[order], links["times_sum"].to_numpy()[order]
    borders = np.searchsorted(keys, np.arange(len(whole) + 1) * (height * width))

    # The groups as text: each group's first-side ids, then its second-side ids, every id followed by its mark.
    a_at = np.arange(len(a)) + np.repeat(np.cumsum(b_size) - b_size, a_size)
    b_at = np.arange(len(b)) + np.repeat(np.cumsum(a_size), b_size)
    written = np.empty(len(a) + len(b), np.int64)
    written[a_at], written[b_at] = a * 2, b * 2 + len(a_side.written)
    written[a_at[a_last]] += 1
    written[b_at[b_last]] += 1
    text = pa.concat_arrays([a_side.written, b_side.written]).take(pa.array(written))
    starts = np.frombuffer(text.buffers()[1], np.int64, len(text) + 1)[a_lists.offsets.to_numpy() + b_lists.offsets.to_numpy()]
    letters = memoryview(text.buffers()[2])

    n_groups = np.bincount(text_of, minlength=len(whole))
    n_links = np.bincount(text_of, a_size * b_size, len(whole)).astype(np.int64)
    for i, at in enumerate(whole):
        digest = sha256(letters[starts[i] : starts[i + 1] - 1]).hexdigest()
        found = slice(borders[i], borders[i + 1])
        counts = (len(a_lists[i]), len(b_lists[i]), int(n_groups[i]), int(n_links[i]))
        result[at] = (*counts, digest, (keys[found] - i * height * width, times[found]))
    return result


def _slices(texts: list[str | None]) -> Iterator[list[str]]:
    held, size = [], 0
    for text in texts:
        if held and size + len(text or "") > _SLICE:
            yield held
            held, size = [], 0
        held.append(text or "")
        size += len(text or "")
    if held:
        yield held


def _aligned(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [column.split()[0] for column in ALIGNED.split(", ")[:7]] + ["links"]
        for batch in batches:
            start = 0
            for texts in _slices(batch.column("text").to_pylist()):
                found = [f or (0, 0, 0, 0, "", (np.zeros(0, np.int64),) * 2) for f in align(texts, byte_path, piece_path)]
                offsets = np.concatenate([[0], np.cumsum([len(f[5][0]) for f in found])]).astype(np.int32)
                values = pa.StructArray.from_arrays([pa.array(np.concatenate([f[5][k] for f in found])) for k in range(2)], fields=list(_LINK))
                columns = [batch.column(name).slice(start, len(texts)) for name in ("row", "doc_id")]
                columns += [pa.array([f[k] for f in found], pa.int64() if k < 4 else pa.string()) for k in range(5)]
                yield pa.RecordBatch.from_arrays([*columns, pa.ListArray.from_arrays(pa.array(offsets), values)], names)
                start += len(texts)

    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    return numbered.mapInArrow(run, ALIGNED)


def _partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(pair, docs): in how many of a task's documents each pair is linked."""

    def added(tables: list[pa.Table]) -> pa.Table:
        sums = pa.concat_tables(tables).group_by("pair", use_threads=False).aggregate([("docs", "sum")])
        return sums.rename_columns(["pair", "docs"])

    held: list[pa.Table] = []
    for batch in batches:
        pairs = pc.struct_field(batch.column("links").flatten(), "pair")
        held.append(added([pa.table({"pair": pairs, "docs": pa.array(np.ones(len(pairs), np.int64))})]))
        if sum(map(len, held)) > _HELD:
            held = [added(held)]
            if len(held[0]) > _HELD // 2:
                yield from held.pop().combine_chunks().to_batches()
    if held:
        yield from added(held).combine_chunks().to_batches()


def aligned_documents(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """How every text of ``docs(doc_id, text)`` is cut by the byte-level (A) and by the piece tokenizer (B).

    Columns: doc_id; n_a and n_b tokens; n_groups; n_links, the linked pairs of
    token occurrences; n_best, the links whose pair of ids is linked in as many
    documents as any pair with that A id; count_sum, over all links the number
    of documents in which their pair is linked; groups_sha256 of the groups as
    ``a1,a2|b1;a3|b2,b3``.

    A text is read with a space before it, and names of special tokens in it
    are plain text. Null and empty texts, and texts that the tokenizers do not
    give back byte for byte, have no tokens: zeros and an empty digest. Null
    doc_ids and repeated rows are documents like any other. ``tokenizers`` is
    the folder of the two files, by default the one that TOKENIZER_DIR names.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    paths = [os.path.join(folder, name) for name in (BYTE_TOKENIZER, PIECE_TOKENIZER)]
    spark, out = docs.sparkSession, new_run_dir(docs.sparkSession, "alignment")
    aligned = stored(spark, f"{out}/documents", _aligned(docs, *paths))
    parts = aligned.select("links").mapInArrow(_partial_counts, "pair long, docs long")
    counts = stored(spark, f"{out}/pairs", parts.groupBy("pair").agg(F.sum("docs").alias("docs")))

    # The best count of each A id: as many rows as the vocabulary has at most.
    a_id = F.floor(F.col("pair") / len(_sides(*paths)[1].lengths)).alias("a")
    best = counts.groupBy(a_id).agg(F.max("docs").alias("most"))
    ranked = counts.withColumn("a", a_id).join(F.broadcast(best), "a").select("pair", "docs", (F.col("docs") == F.col("most")).alias("best"))
    # At most BROADCAST_PAIRS pairs can each hold more than this share of all documents' pairs.
    total = counts.agg(F.sum("docs")).first()[0] or 0
    often = F.col("docs") > total // BROADCAST_PAIRS
    frequent = F.broadcast(ranked.where(often))
    links = aligned.select("row", F.explode("links").alias("link")).select("row", "link.*")
    looked_up = links.join(frequent, "pair").unionByName(
        links.join(frequent.select("pair"), "pair", "left_anti").join(ranked.where(~often), "pair")
    )
    sums = looked_up.groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("docs")).alias("count_sum"),
    )
    zero = F.lit(0).cast("long")
    return aligned.drop("links").join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", zero).alias("n_best"),
        F.coalesce("count_sum", zero).alias("count_sum"), "groups_sha256",
    )
