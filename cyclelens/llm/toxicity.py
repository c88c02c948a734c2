"""Toxicity of documents from averaged subword embeddings and a linear softmax.

Each text is cut into passages of half a dozen words; a passage is the bag of
character n-grams of its words, every n-gram has a learnt vector, and the
average vector feeds a two-class softmax. Vectors and softmax weights are
trained together, so a misspelt or inflected insult scores through the n-grams
it shares with known ones. A document is as toxic as its most toxic passages,
which keeps a few insults visible in a long text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclelens.llm.labels import held_out, training_sample

BUCKET_BITS = 18
DIMENSIONS = 8
NGRAMS = (3, 4, 5, 6)
PASSAGE_WORDS = 6  # few, so that one insult is not averaged away
TOXIC_WEIGHT = 3.0
_SLICE = 1 << 20  # code points hashed at once, which bounds memory on very long texts


def _slices(text: str) -> Iterator[str]:
    """The text in pieces of about ``_SLICE`` characters, cut at spaces where there are any."""
    start = 0
    while start < len(text):
        end = start + _SLICE
        if end < len(text):
            space = text.rfind(" ", start + 1, end)
            end = space if space > start else end
        yield text[start:end]
        start = end


def _hashed(piece: str) -> tuple[np.ndarray, np.ndarray]:
    """(bucket, word number from 0) of every n-gram of a piece's words, the marks of word ends included."""
    points = np.frombuffer(f" {piece.lower()} ".encode("utf-32-le", "replace"), np.uint32)
    letter = ((points >= 97) & (points <= 122)) | ((points >= 48) & (points <= 57))
    letter |= (points >= 0xC0) & ((points < 0x2000) | (points > 0x206F)) & (points != 0x3000)
    points = np.where(letter, points, 32).astype(np.uint32)
    gaps = np.cumsum(~letter)
    word = np.cumsum(letter[1:] & ~letter[:-1]) - 1
    buckets, words = [], []
    mixed = points
    for n in range(2, max(NGRAMS) + 1):
        mixed = (mixed[:-1] * np.uint32(0x01000193)) ^ points[n - 1 :]
        if n in NGRAMS:
            at = np.flatnonzero(gaps[n - 2 : n - 2 + len(mixed)] == gaps[: len(mixed)])  # no gap inside the n-gram
            buckets.append((mixed[at] * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS))
            words.append(word[at])
    return np.concatenate(buckets).astype(np.int64), np.concatenate(words)


def text_bags(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """(bucket, passage number from 0) of every n-gram of a text."""
    buckets, numbers, first = [], [], 0
    for piece in _slices(text or ""):
        bucket, word = _hashed(piece)
        if len(bucket):
            buckets.append(bucket)
            numbers.append(word // PASSAGE_WORDS + first)
            first = int(numbers[-1].max()) + 1
    if not buckets:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(buckets), np.concatenate(numbers)


@dataclass
class ToxicityModel:
    """Subword vectors, and the softmax weights and biases of the classes (clean, toxic)."""

    vectors: np.ndarray
    softmax: np.ndarray
    bias: np.ndarray

    @property
    def informed(self) -> bool:
        """Whether there were documents of both classes to learn from."""
        return bool(self.vectors.any())

    def scorer(self) -> Callable[[str | None], float]:
        """A function giving the toxic class's probability in a text's most toxic passage.

        A text without words has the biases alone. The softmax is linear, so
        each n-gram's part of the outcome is worked out once, not per text.
        """
        parts = (self.vectors @ (self.softmax[:, 1] - self.softmax[:, 0])).astype(np.float32)
        offset = float(self.bias[1] - self.bias[0])

        def score(text: str | None) -> float:
            buckets, numbers = text_bags(text)
            top = (np.bincount(numbers, parts[buckets]) / np.bincount(numbers)).max() if len(buckets) else 0.0
            return float(1 / (1 + np.exp(-np.clip(offset + top, -40, 40))))

        return score


def fit(
    texts: list[str], toxic: list[int], epochs: int = 8, rate: float = 0.2, seed: int = 7, weight: float = TOXIC_WEIGHT
) -> ToxicityModel:
    """Train vectors and softmax together by Adagrad on the passage that decides each document.

    A toxic document counts ``weight`` times, as there are fewer of them.

    With no rows, or rows of one class, the model gives that class's share
    (one half without rows) for every text.
    """
    rng = np.random.default_rng(seed)
    size = 1 << BUCKET_BITS
    vectors = rng.normal(0, 0.001, (size, DIMENSIONS)).astype(np.float32)
    softmax = np.stack([-np.ones(DIMENSIONS), np.ones(DIMENSIONS)], axis=1) / np.sqrt(DIMENSIONS)
    bias = np.zeros(2)
    labels = np.asarray(toxic, np.int64)
    if len(set(toxic)) < 2:
        share = (labels.sum() + 0.5) / (len(labels) + 1)
        return ToxicityModel(np.zeros_like(vectors), softmax, np.array([0.0, np.log(share / (1 - share))]))
    bags = [(b.astype(np.int32), p.astype(np.int32)) for b, p in map(text_bags, texts)]
    known = np.flatnonzero([len(b) > 0 for b, _ in bags])
    seen_v, seen_w, seen_b = np.full((size, DIMENSIONS), 1e-6, np.float32), np.full(softmax.shape, 1e-6), np.full(2, 1e-6)
    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(known), max(1, len(known) // 32)):
            contribution = vectors @ (softmax[:, 1] - softmax[:, 0])
            chosen = []
            for i in batch:
                buckets, numbers = bags[i]
                means = np.bincount(numbers, contribution[buckets]) / np.bincount(numbers)
                chosen.append(buckets[numbers == means.argmax()])
            lengths = np.array([len(c) for c in chosen])
            every = np.concatenate(chosen)
            owner = np.repeat(np.arange(len(batch)), lengths)
            starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
            mean = np.add.reduceat(vectors[every], starts, axis=0) / lengths[:, None]
            score = mean @ softmax + bias
            chance = np.exp(score - score.max(axis=1, keepdims=True))
            chance /= chance.sum(axis=1, keepdims=True)
            error = (chance - np.eye(2)[labels[batch]]) / len(batch) * np.where(labels[batch], weight, 1)[:, None]
            rows, slot = np.unique(every, return_inverse=True)
            push = (error @ softmax.T / lengths[:, None])[owner]
            grad = np.stack([np.bincount(slot, push[:, d], len(rows)) for d in range(DIMENSIONS)], axis=1)
            for value, seen, step, at in (
                (vectors, seen_v, grad, rows),
                (softmax, seen_w, mean.T @ error, slice(None)),
                (bias, seen_b, error.sum(axis=0), slice(None)),
            ):
                seen[at] += step**2
                value[at] -= rate * step / np.sqrt(seen[at])
    return ToxicityModel(vectors, softmax, bias)


def train(
    docs: DataFrame, labels: DataFrame, clean: int = 3600, toxic: int = 1500, max_chars: int = 6000
) -> ToxicityModel:
    """Fit on at most ``clean`` + ``toxic`` labelled documents (``labels.toxic``) outside the held-out fold."""
    return fit(*training_sample(docs, labels, "toxic", (clean, toxic), max_chars))


def score_documents(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """Every row of ``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on).

    Only the text is read. Null and empty texts get the score of a text
    without words. Columns of ``docs`` named score or predicted are replaced.
    """

    score = model.scorer()

    @F.pandas_udf("double")
    def toxicity(texts: pd.Series) -> pd.Series:
        return texts.map(score).astype("float64")

    scored = docs.withColumn("score", toxicity(F.col("text")))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on ``labels`` and score every document: doc_id, held_out, score, predicted."""
    scored = score_documents(docs.select("doc_id", "text"), train(docs, labels))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
