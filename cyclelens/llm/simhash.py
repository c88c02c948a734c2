"""Near-duplicate documents by SimHash fingerprints, found through deletion-variant signatures.

A fingerprint is cut into two 32-bit segments. Two fingerprints that differ
in at most two bits agree in one segment up to a single bit, so they share at
least one *one-wildcard variant*: that segment with one bit position masked.
Every distinct fingerprint is indexed under its 64 variants; an equality join
proposes pairs and the full distance verifies them.

A variant shared by very many distinct fingerprints (a large family of near
copies) would propose a quadratic number of pairs. Its members are linked
exactly by another equality instead: two fingerprints are within two bits of
each other if and only if some 64-bit value is within one bit of both, and at
most 65 fingerprints are within one bit of any value.
"""

from __future__ import annotations

from functools import partial
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cyclelens.llm.components import connected_components
from cyclelens.sources.storage import shared_dir

MAX_BITS = 2  # what two segments with one wildcard each can guarantee
JOINED_MEMBERS = 32  # variants with more members are linked through shared neighbours
_BLOCK = 1 << 16


def text_fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed long.

    A-Z are lower-cased and words are separated by ASCII white space. A bit is
    set when it is set in more than half of the shingles' XXH64 values (seed
    42), repeated shingles included. A text shorter than one shingle counts as
    a single shingle; a null text or one without words gives 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    total = max(1, len(words) - shingle_words + 1)
    shingles = map(b" ".join, zip(*(islice(words, k, None) for k in range(min(shingle_words, len(words))))))
    hashes = np.fromiter(map(partial(xxh64_intdigest, seed=42), shingles), np.uint64, count=total)
    ones = np.zeros(64, np.int64)
    for start in range(0, total, _BLOCK):
        block = hashes[start : start + _BLOCK]
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > total, bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Column form of :func:`text_fingerprint`."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: text_fingerprint(t, shingle_words)).astype("int64")

    return of(text)


def fingerprint_hex(value: Column) -> Column:
    return F.lpad(F.lower(F.hex(value)), 16, "0")


def _variants(fingerprints: DataFrame) -> DataFrame:
    """Each fingerprint under its 64 one-wildcard segment variants: position, then the masked segment."""
    # Fingerprints are small but grow 64-fold here: an explicit count keeps them from being joined into a few tasks.
    tasks = int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    positions = fingerprints.repartition(tasks).select("fp", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("position"))
    segment = "(CASE WHEN position < 32 THEN fp & 4294967295L ELSE shiftrightunsigned(fp, 32) END)"
    masked = f"({segment} & ~shiftleft(1L, position % 32))"
    return positions.select("fp", F.expr(f"shiftleft(CAST(position AS BIGINT), 32) | {masked}").alias("variant"))


def _shared_variants(fingerprints: DataFrame) -> DataFrame:
    """The variants that at least two fingerprints have, with their number of members.

    Size estimates do not count the variants' growth, so without the hint Spark
    would take them for small and collect them on the driver for a broadcast.
    """
    variants = _variants(fingerprints)
    # Counted in part before the shuffle and joined back, so no task has to hold a crowded variant whole.
    members = variants.groupBy("variant").agg(F.count("*").alias("members")).where("members > 1")
    return variants.join(members.hint("merge"), "variant")


def _pairs_by_variant(shared: DataFrame, max_bits: int) -> DataFrame:
    left = shared.select("variant", F.col("fp").alias("node"))
    right = shared.select("variant", F.col("fp").alias("other"))
    close = F.bit_count(F.col("node").bitwiseXOR(F.col("other"))) <= max_bits
    return left.join(right.hint("merge"), (left.variant == right.variant) & (F.col("node") < F.col("other")) & close).select("node", "other")


def _pairs_by_neighbour(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Links that connect the same fingerprints as all pairs within ``max_bits`` would."""
    if max_bits == 0:
        return fingerprints.select(F.col("fp").alias("node"), F.col("fp").alias("other"))
    flips = fingerprints.select("fp", F.explode(F.sequence(F.lit(-1), F.lit(63))).alias("bit"))
    near = flips.select(
        "fp", F.expr("CASE WHEN bit < 0 THEN fp ELSE fp ^ shiftleft(1L, bit) END").alias("value")
    )
    if max_bits == 1:  # only values that are fingerprints themselves connect
        near = near.join(fingerprints.select(F.col("fp").alias("value")).hint("merge"), "value", "left_semi")
        return near.select(F.col("fp").alias("node"), F.col("value").alias("other"))
    first = F.min("fp").over(Window.partitionBy("value"))
    return near.select(F.col("fp").alias("node"), first.alias("other")).where("node != other").distinct()


def fingerprint_links(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(node, other) links over the distinct longs in ``fp``.

    Their connected components equal those of all pairs that differ in at most
    ``max_bits`` bits (0, 1 or 2), and no link joins fingerprints of different
    components.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be 0 to {MAX_BITS}")
    shared_dir(fingerprints.sparkSession)
    shared = _shared_variants(fingerprints).checkpoint()
    few = _pairs_by_variant(shared.where(F.col("members") <= JOINED_MEMBERS), max_bits)
    crowded = shared.where(F.col("members") > JOINED_MEMBERS).select("fp").distinct()
    return few.unionByName(_pairs_by_neighbour(crowded, max_bits))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fp, component_id) for every row of ``docs(doc_id, text)``.

    ``component_id`` is the smallest doc_id that links of at most ``max_bits``
    differing bits can reach, the row's own included. Texts without words share
    the fingerprint 0 and are linked like any other. Rows with a null doc_id
    keep their row and never name a component, unless it holds no other id
    (then null). Repeated rows stay repeated; further columns are not returned.
    """
    shared_dir(docs.sparkSession)
    prints = docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fp")).checkpoint()
    classes = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    linked = connected_components(fingerprint_links(classes.select("fp"), max_bits)).withColumnRenamed("node", "fp")
    named = classes.join(linked.hint("merge"), "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    ids = named.join(smallest.hint("merge"), "component").select("fp", "component_id")
    return prints.join(ids.hint("merge"), "fp").select("doc_id", "fp", "component_id")


def first_of_each_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of ``docs`` for each near-duplicate component: the one with the smallest doc_id.

    Rows are told apart by doc_id and text, so unrelated texts that share a
    doc_id each count. A row without a doc_id stays only if its component has
    none with one. Of rows that repeat both, one stays. Every column of
    ``docs`` is kept.
    """
    text = F.coalesce("text", F.lit(""))
    # Two hashes with different seeds: rows without a doc_id are told apart by the text alone.
    key = F.struct(F.col("doc_id").isNull(), "doc_id", F.xxhash64(text), F.xxhash64(F.lit(1), text))
    groups = near_duplicates(docs.select(key.alias("doc_id"), "text"), shingle_words, max_bits)
    keep = groups.where("doc_id = component_id").select(F.col("doc_id").alias("__key")).distinct()
    turn = F.row_number().over(Window.partitionBy("__key").orderBy("__key"))
    numbered = docs.withColumn("__key", key).join(keep, "__key").withColumn("__turn", turn)
    return numbered.where("__turn = 1").select(*docs.columns)
