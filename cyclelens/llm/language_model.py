"""How probable texts are under an n-gram model with modified Kneser-Ney smoothing.

Spark counts the word sequences of the training texts by a hash of the
sequence. Each shard of hashes is merged, sorted and written once as plain
arrays to the shared folder. From the longest sequences it also hands on what
the next shorter ones need: the number of different words seen before them,
and how the words after each context are spread. Scoring workers map the
arrays into memory, so all workers of a machine share one copy and read only
the parts they look up.

Every count of the corpus is kept, so the arrays grow with it: two-word
sequences take about as much space as the text, and each further word of order
adds as much again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from urllib.parse import urlparse
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cyclelens.sources.storage import new_run_dir, stored

ORDER = 2
SHARD_BYTES = 8 << 20  # text whose word sequences are merged by one task
WORD_BYTES = 6  # of a word's hash, which one word in 300,000 shares with any of a billion others
START, END = np.uint64(0xF42D4C957F2D), np.uint64(0x7B7EF767814F)  # stand for the borders of a text
_MIX = np.uint64(0x9E3779B97F4A7C15)
_SLICE = 4 << 20  # bytes of text handled at once
BLOCK = "shard int, words binary, counts array<long>"
CONTEXTS, SHORTER, TOTALS = 0, 1, 2  # what a merged shard hands on


def _location(uri: str) -> tuple[fs.FileSystem, str]:
    """A mounted path stays a path; other schemes go through their own file system."""
    parsed = urlparse(uri)
    return (fs.LocalFileSystem(), parsed.path) if parsed.scheme in ("", "file") else fs.FileSystem.from_uri(uri)


def _write(uri: str, array: np.ndarray) -> None:
    """Write raw numbers under their final name only when whole, so a task may die and run again."""
    store, path = _location(uri)
    store.create_dir(path.rsplit("/", 1)[0], recursive=True)
    draft = f"{path}.{uuid4().hex}"
    with store.open_output_stream(draft) as out:
        out.write(np.ascontiguousarray(array).data if array.size else b"")
    store.move(draft, path)


def _read(uri: str) -> pa.Buffer:
    """A file's bytes: mapped into memory where the folder is mounted, read whole elsewhere."""
    store, path = _location(uri)
    opened = pa.memory_map(path) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(path)
    return opened.read_buffer()


def _key(words: np.ndarray) -> np.ndarray:
    """One number for each row of word hashes."""
    key = np.zeros(len(words), np.uint64)
    for word in words.T:
        key = (key + word) * _MIX
        key ^= key >> np.uint64(32)
    return key


def _merged(words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(keys in order, words, summed counts) with equal rows of words made one."""
    keys = _key(words)
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    sums = np.add.reduceat(counts[order], first, axis=0) if len(keys) else counts
    return keys[first], words[order[first]], sums


def _blocks(words: np.ndarray, counts: np.ndarray, bits: int) -> dict[str, pa.Array]:
    """Merged rows as one row of arrays for each shard; the shard is the first ``bits`` bits of the key."""
    keys, words, counts = _merged(words, counts)
    shards = (keys >> np.uint64(63 - bits) >> np.uint64(1)).astype(np.int32)
    found, starts = np.unique(shards, return_index=True)
    borders = np.append(starts, len(keys))

    packed = np.ascontiguousarray(words).view(np.uint8).reshape(len(words), -1, 8)[..., :WORD_BYTES]
    texts = [packed[start:end].tobytes() for start, end in zip(borders[:-1], borders[1:])]
    offsets = pa.array((borders * counts.shape[1]).astype(np.int32))
    numbers = pa.ListArray.from_arrays(offsets, pa.array(counts.astype(np.int64).ravel()))
    return {"shard": pa.array(found), "words": pa.array(texts, pa.binary()), "counts": numbers}


def _rows(group: pa.Table, length: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The word hashes, ``length`` a row, and the counts, ``width`` a row, of a shard's blocks."""
    counts = pc.list_flatten(group["counts"]).to_numpy().reshape(-1, width)
    words = np.zeros((len(counts), length, 8), np.uint8)
    packed = np.frombuffer(b"".join(group["words"].to_pylist()), np.uint8)
    words[..., :WORD_BYTES] = packed.reshape(len(counts), length, WORD_BYTES)
    return words.view(np.uint64).reshape(len(counts), length), counts


def word_hash(word: str) -> int:
    return xxh64_intdigest(word) & ((1 << 8 * WORD_BYTES) - 1)


def text_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(hashes of all words, each text's closed by END; where each text begins) for non-null texts.

    Words are separated by ASCII white space, and A-Z count as a-z.
    """
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words, parents = lists.flatten(), pc.list_parent_indices(lists).to_numpy()
    real = pc.not_equal(words, "").to_numpy(zero_copy_only=False)
    coded = words.dictionary_encode()
    hashes = np.fromiter(map(word_hash, coded.dictionary.to_pylist()), np.uint64, len(coded.dictionary))
    per_text = np.bincount(parents[real], minlength=len(texts)) + 1
    ends = np.cumsum(per_text)
    found = np.full(int(per_text.sum()), END)
    inside = np.ones(len(found), bool)
    inside[ends - 1] = False
    found[inside] = hashes[coded.indices.to_numpy()[real]]
    return found, ends - per_text


def _histories(words: np.ndarray, starts: np.ndarray, order: int) -> np.ndarray:
    """For every word, the ``order - 1`` words before it and itself; before a text stands START."""
    rows = np.empty((len(words), order), np.uint64)
    rows[:, -1] = words
    place = np.arange(len(words)) - np.repeat(starts, np.diff(np.append(starts, len(words))))
    for back in range(1, order):
        rows[back:, -1 - back] = words[:-back] if back < len(words) else words[:0]
        rows[place < back, -1 - back] = START
    return rows


def _slices(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """(place of the first, texts) in pieces of about ``_SLICE`` bytes; nulls become empty texts."""
    texts = pc.fill_null(texts, "")
    sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(sizes, _SLICE + (sizes[start - 1] if start else 0))))
        yield start, texts.slice(start, end - start)
        start = end


@dataclass
class Table:
    """Sorted keys with ``width`` counts each, in one pair of files for each shard.

    A shard's counts have as many bytes as its largest one needs.
    """

    folder: str
    bits: int
    width: int
    shards: list[int] = field(default_factory=list)

    def write(self, shard: int, keys: np.ndarray, values: np.ndarray) -> None:
        _write(f"{self.folder}/{shard}.values", values.astype(np.min_scalar_type(values.max())))
        _write(f"{self.folder}/{shard}.keys", keys)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The numbers of every key, zeros for unknown ones."""
        wanted, place = np.unique(keys, return_inverse=True)
        found = np.zeros((len(wanted), self.width))
        shards = (wanted >> np.uint64(63 - self.bits) >> np.uint64(1)).astype(np.int64)
        for shard in self.shards:
            first, last = np.searchsorted(shards, [shard, shard + 1])
            if first < last:
                known, values = _arrays(self.folder, shard, self.width)
                at = np.minimum(np.searchsorted(known, wanted[first:last]), len(known) - 1)
                hit = known[at] == wanted[first:last]
                found[first:last][hit] = values[at[hit]]
        return found[place]


@lru_cache(maxsize=None)
def _arrays(folder: str, shard: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    keys, values = np.frombuffer(_read(f"{folder}/{shard}.keys"), np.uint64), _read(f"{folder}/{shard}.values")
    return keys, np.frombuffer(values, f"u{len(values) // (len(keys) * width)}").reshape(-1, width)


def discounts(times: list[int]) -> np.ndarray:
    """What is taken off counts of 0, 1, 2, and 3 or more, given how many counts are 1, 2, 3 and 4."""
    one, two, three, four = times
    if not (one and two and three):  # too few texts to estimate from
        return np.array([0, 0.5, 0.75, 0.75])
    share = one / (one + 2 * two)
    taken = [1 - 2 * share * two / one, 2 - 3 * share * three / two, 3 - 4 * share * four / three]
    return np.array([0, *(min(max(d, 0.05), most) for d, most in zip(taken, (1, 2, 3), strict=True))])


@dataclass
class LanguageModel:
    """Counts and contexts of every length of word sequence, shortest first."""

    grams: list[Table]
    contexts: list[Table]
    discounts: list[np.ndarray]
    tokens: int
    vocabulary: int

    def chances(self, words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(probability, times seen in training) of every word of some texts, given the words before it."""
        rows = _histories(words, starts, len(self.grams))
        chance, seen = np.full(len(words), 1 / (self.vocabulary + 1)), np.zeros(len(words))
        for length, (grams, contexts, taken) in enumerate(zip(self.grams, self.contexts, self.discounts, strict=True), 1):
            found = grams.find(_key(rows[:, -length:]))
            total, *spread = contexts.find(_key(rows[:, -length:-1])).T
            if length == 1:
                seen = found[:, 1]
            count = found[:, 0]
            left = np.maximum(count - taken[np.minimum(count, 3).astype(int)], 0)
            passed_on = sum(times * off for times, off in zip(spread, taken[1:], strict=True))
            chance = np.where(total > 0, (left + passed_on * chance) / np.maximum(total, 1), chance)
        return chance, seen


def _count(docs: DataFrame, order: int, bits: int) -> DataFrame:
    """The texts' word sequences of length ``order``, added up slice by slice: blocks with counts (n, n)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in _slices(batch.column("text")):
                rows = _histories(*text_words(texts), order)
                yield pa.RecordBatch.from_pydict(_blocks(rows, np.ones((len(rows), 2), np.int64), bits))

    return docs.select("text").mapInArrow(run, BLOCK)


def _merge_grams(blocks: DataFrame, length: int, table: Table) -> DataFrame:
    """Write the sequences' table shard by shard; the result has the blocks for shorter ones, by ``kind``."""

    def merge(group: pa.Table) -> pa.Table:
        keys, words, counts = _merged(*_rows(group, length, 2))
        shard = group["shard"][0].as_py()
        table.write(shard, keys, counts[:, : table.width])
        n = counts[:, 0]
        spread = np.stack([n, n == 1, n == 2, n > 2], axis=1).astype(np.int64)
        shorter = np.stack([np.ones_like(n), counts[:, 1]], axis=1)
        totals = [[*((n == times).sum() for times in (1, 2, 3, 4)), len(n), counts[:, 1].sum(), shard]]
        parts = [(CONTEXTS, words[:, :-1], spread), (TOTALS, np.zeros((1, 0), np.uint64), np.array(totals, np.int64))]
        if length > 1:
            parts.append((SHORTER, words[:, 1:], shorter))
        tables = []
        for kind, rows, numbers in parts:
            block = pa.table(_blocks(rows, numbers, table.bits))
            tables.append(block.add_column(0, "kind", pa.array(np.full(len(block), kind, np.int32))))
        return pa.concat_tables(tables)

    return blocks.groupBy("shard").applyInArrow(merge, f"kind int, {BLOCK}")


def _merge_contexts(blocks: DataFrame, length: int, table: Table) -> list[int]:
    """Write the table of contexts of ``length`` words and return its shards."""

    def merge(group: pa.Table) -> pa.Table:
        keys, _, counts = _merged(*_rows(group, length, table.width))
        table.write(group["shard"][0].as_py(), keys, counts)
        return group.select(["shard"]).slice(0, 1)

    return sorted(row.shard for row in blocks.groupBy("shard").applyInArrow(merge, "shard int").collect())


def train(docs: DataFrame, order: int = ORDER) -> LanguageModel:
    """Count every text of ``docs(text)`` and write the model's arrays to a new place in the shared folder.

    Null texts count as empty; an empty text is a text that ends at once.
    """
    spark, out = docs.sparkSession, new_run_dir(docs.sparkSession, "language-model")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(0, (int(size) // SHARD_BYTES).bit_length())
    model = LanguageModel([], [], [], 0, 0)
    blocks = _count(docs, order, bits)
    for length in range(order, 0, -1):
        grams = Table(f"{out}/{length}-grams", bits, 2 if length == 1 else 1)
        contexts = Table(f"{out}/{length}-contexts", bits, 4)
        lower = stored(spark, f"{out}/{length}-parts", _merge_grams(blocks, length, grams))
        totals = [row.counts for row in lower.where(F.col("kind") == TOTALS).select("counts").collect()]
        *times, model.vocabulary, model.tokens = (sum(t[i] for t in totals) for i in range(6))
        model.discounts.insert(0, discounts(times))
        grams.shards = sorted(t[6] for t in totals)
        contexts.shards = _merge_contexts(lower.where(F.col("kind") == CONTEXTS), length - 1, contexts)
        model.grams.insert(0, grams)
        model.contexts.insert(0, contexts)
        blocks = lower.where(F.col("kind") == SHORTER).drop("kind")
    return model


SCORED = "n_tokens long, n_known long, train_tokens long, base_score double, score double"


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, and how probable each text of ``docs(doc_id, text)`` is.

    n_tokens counts the words and the end of the text, n_known those that the
    model was trained on; train_tokens is the size of the training texts.
    ``score`` is the text's log10 probability under the model, and
    ``base_score`` the one under single-word counts with one added to each.
    Null texts count as empty. Repeated rows and null doc_ids are kept.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in _slices(batch.column("text")):
                words, starts = text_words(texts)
                chance, seen = model.chances(words, starts)
                base = np.log10((seen + 1) / (model.tokens + model.vocabulary + 1))
                sizes = np.diff(np.append(starts, len(words)))
                columns = [
                    batch.column("doc_id").slice(start, len(texts)), pa.array(sizes),
                    pa.array(np.add.reduceat((seen > 0).astype(np.int64), starts)), pa.array(np.full(len(texts), model.tokens)),
                    pa.array(np.add.reduceat(base, starts)), pa.array(np.add.reduceat(np.log10(chance), starts)),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", *(c.split()[0] for c in SCORED.split(", "))])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, f"doc_id long, {SCORED}")


def held_out(doc_id: Column) -> Column:
    """True for the seventh of documents that the model is not trained on; false for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 7 == 2, F.lit(False))


def text_scores(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """Train on all documents outside the held-out seventh, and score every document."""
    model = train(docs.where(~held_out(F.col("doc_id"))), order)
    scored = score_documents(docs, model)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), *(c.split()[0] for c in SCORED.split(", ")))
