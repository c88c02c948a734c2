"""Labelled training samples for the text classifiers, and the split that keeps test rows out of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def held_out(doc_id: Column) -> Column:
    """True for the fifth of documents whose labels no classifier may learn from; false for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def training_sample(
    docs: DataFrame, labels: DataFrame, label: str, per_class: tuple[int, int], max_chars: int
) -> tuple[list[str], list[int]]:
    """Texts and 0/1 labels of at most ``per_class[y]`` documents of each class y, for fitting on one machine.

    Labels are taken in an order given by a hash of the doc_id, from rows
    outside the held-out fold with a label of 0 or 1. The chosen ids are few by
    construction, so they are broadcast and the texts are never shuffled.
    Longer texts than ``max_chars`` are scored but not learnt from, which
    bounds the sample's size. Null texts and null ids do not train, and of
    several texts with one id the first in order does.
    """
    usable = labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1) & ~held_out(F.col("doc_id")))
    usable = usable.select("doc_id", F.col(label).cast("int").alias("y"))
    order = [F.xxhash64("doc_id"), F.col("doc_id"), F.col("y")]
    chosen = [usable.where(F.col("y") == y).orderBy(*order).limit(per_class[y]) for y in (0, 1)]
    short = docs.select("doc_id", "text").where(F.length("text") <= max_chars)
    joined = short.join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")
    rows = joined.groupBy("doc_id", "y").agg(F.min("text").alias("text")).collect()
    rows.sort(key=lambda r: (r.doc_id, r.y, r.text))  # the same sample gives the same model
    return [r.text for r in rows], [r.y for r in rows]
