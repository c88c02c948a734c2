"""Nearest neighbours by inner product over randomly rotated one-bit codes.

Every vector is turned by a fixed random rotation and kept as one sign bit per
direction, with its length and the inner product between the vector and its own
code. These two scalars turn the packed bits into an unbiased estimate of any
inner product and a bound on its error. A query is rounded to four bits per
direction, so an estimate is a few bitwise ANDs and bit counts over 64
directions at a time. In each block of vectors, those whose upper bound reaches
the block's k-th best lower bound are reranked exactly.

Queries and vectors meet block by block, so a task's memory is bounded and
every vector is considered for every query.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VECTOR_BLOCK = 16_384
QUERY_BLOCK = 4_096
BITS_PER_DIMENSION = 8
QUERY_BITS = 4
ERROR_WIDTH = 3.0  # standard errors; about one estimate in a thousand lies further off
RESULT = "query_id long, vec_id long, score double, asks long"  # asks tells queries with the same id apart


@lru_cache(maxsize=4)
def rotation(dimensions: int) -> np.ndarray:
    """The first ``dimensions`` rows of a random orthogonal matrix, one column for each code bit."""
    bits = -(-dimensions * BITS_PER_DIMENSION // 64) * 64
    square = np.random.default_rng(dimensions).normal(size=(bits, bits))
    return np.linalg.qr(square)[0][:dimensions].astype(np.float32)


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(packed sign bits, length, inner product of the unit vector and its unit code) of every row."""
    turned = vectors.astype(np.float32) @ rotation(vectors.shape[1])
    length = np.linalg.norm(vectors, axis=1)
    fit = np.abs(turned).sum(axis=1) / np.sqrt(turned.shape[1]) / length
    return np.packbits(turned > 0, axis=1), length, fit


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


class Codes:
    """Packed sign bits of many vectors, and what turns them into inner products."""

    def __init__(self, codes: np.ndarray, length: np.ndarray, fit: np.ndarray) -> None:
        self.words = np.ascontiguousarray(np.ascontiguousarray(codes).view(np.uint64).T)  # 64 directions a row
        self.bits = 64 * len(self.words)
        self.ones = np.bitwise_count(self.words).sum(axis=0, dtype=np.int32)
        self.scale = length / fit / np.sqrt(self.bits)
        self.spread = length * np.sqrt(np.maximum(1 - fit**2, 0)) / fit / np.sqrt(self.bits - 1) * ERROR_WIDTH

    def estimate(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(estimated inner product with the query, how far it may be off) for every vector."""
        turned = query.astype(np.float32) @ rotation(len(query))
        low = float(turned.min())
        step = max((float(turned.max()) - low) / (2**QUERY_BITS - 1), np.finfo(np.float32).tiny)
        levels = np.rint((turned - low) / step).astype(np.uint8)
        shared = np.zeros(self.words.shape[1], np.int32)
        for bit in range(QUERY_BITS):
            plane = np.packbits(levels >> bit & 1).view(np.uint64)
            for word, wanted in zip(self.words, plane, strict=True):
                shared += np.bitwise_count(word & wanted).astype(np.int32) << bit
        signed = 2 * (low * self.ones + step * shared) - float(turned.sum())
        rounding = step / np.sqrt(12) * np.sqrt(self.bits) * self.scale * ERROR_WIDTH
        return signed * self.scale, self.spread * np.linalg.norm(query) + rounding


def search_block(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, codes: Codes, k: int
) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(query ids, vector ids, exact scores) of each query's ``k`` best in one block, itself excluded."""
    found = []
    for query_id, query in zip(query_ids, queries, strict=True):
        estimate, error = codes.estimate(query)
        own = ids == query_id
        lower = np.where(own, -np.inf, estimate - error)
        least = np.partition(lower, len(lower) - k)[len(lower) - k] if len(lower) > k else -np.inf
        near = np.flatnonzero((estimate + error >= least) & ~own)
        exact = np.einsum("ij,j->i", vectors[near], query)
        best = np.lexsort((ids[near], -exact))[:k]
        found.append((np.full(len(best), query_id), ids[near][best], exact[best]))
    return found


def _index(vectors: DataFrame) -> DataFrame:
    """``vectors(vec_id, embedding)`` with ``code``, ``length`` and ``fit`` of every row."""

    def add_codes(batches):
        for batch in batches:
            for width in set(pa.compute.list_value_length(batch.column("embedding")).to_pylist()):
                rows = batch.filter(pa.compute.equal(pa.compute.list_value_length(batch.column("embedding")), width))
                codes, length, fit = encode(_matrix(pa.chunked_array([rows.column("embedding")])))
                packed = pa.array([c.tobytes() for c in codes], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, packed, pa.array(length, pa.float64()), pa.array(fit, pa.float64())],
                    [*rows.schema.names, "code", "length", "fit"],
                )

    return vectors.mapInArrow(add_codes, "vec_id long, embedding array<double>, code binary, length double, fit double")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """query_id, rank (from 1), vec_id, score: the ``k`` vectors with the largest inner product for each query.

    Both inputs have vec_id and embedding; a query is not its own neighbour.
    Scores are exact, in double precision; ties go to the smaller vec_id. Rows
    without an id, and vectors that are null, zero, or hold null or non-finite
    numbers take no part. Vectors of different lengths are not compared. A
    query with fewer than ``k`` candidates gets them all, one with none no row.

    Rows equal in id and embedding count once. Different vectors that share an
    id all take part: each can be found under it, and each asks for its own
    ``k`` neighbours.
    """
    numbers = F.col("embedding").cast("array<double>")
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = sound & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull()

    def clean(df: DataFrame) -> DataFrame:
        return df.select(F.col("vec_id").cast("long"), numbers.alias("embedding")).where(usable).distinct()

    vectors, queries = clean(vectors), clean(queries)
    counts = [max(1, -(-df.count() // size)) for df, size in ((vectors, VECTOR_BLOCK), (queries, QUERY_BLOCK))]
    own = [F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(count)).cast("int") for count in counts]
    every = [F.explode(F.sequence(F.lit(0), F.lit(count - 1))) for count in counts]
    width = F.size("embedding")
    keys = ["width", "vector_block", "query_block"]
    left = _index(vectors).withColumns({"width": width, "vector_block": own[0]}).withColumn("query_block", every[1])
    asks = F.xxhash64("embedding")
    right = queries.withColumns({"width": width, "query_block": own[1], "asks": asks}).withColumn("vector_block", every[0])

    def search(block: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if len(block) and len(asked):
            codes = np.frombuffer(b"".join(block["code"].to_pylist()), np.uint8).reshape(len(block), -1)
            found = search_block(
                asked["vec_id"].to_numpy(), _matrix(asked["embedding"]), block["vec_id"].to_numpy(), _matrix(block["embedding"]),
                Codes(codes, block["length"].to_numpy(), block["fit"].to_numpy()), k,
            )
        parts = [np.concatenate(c) for c in zip(*found)] if found else [[], [], []]
        parts.append(np.repeat(asked["asks"].to_numpy(), [len(ids) for ids, _, _ in found]) if found else [])
        kinds = (pa.int64(), pa.int64(), pa.float64(), pa.int64())
        return pa.table([pa.array(c, t) for c, t in zip(parts, kinds, strict=True)], ["query_id", "vec_id", "score", "asks"])

    near = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(search, RESULT)
    order = Window.partitionBy("query_id", "asks").orderBy(F.desc("score"), "vec_id")
    ranked = near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
