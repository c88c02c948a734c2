"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages. Each passage is encoded from how it is
written (word lengths, repeated words, kinds of characters), a gated attention
layer learnt from the document labels weighs the passages, and the weighted
passage representation is scored. A page of good prose with one block of junk
is thus judged by the passages that matter, without passage labels.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclelens.llm.labels import held_out, training_sample

PASSAGE_WORDS = 64
HIDDEN = 12
FEATURES = 12
_SLICE = 1 << 20  # code points encoded at once, which bounds memory on very long texts


def _character_kinds() -> np.ndarray:
    """Kind of every code point up to 255: 0 letter, 1 space, then the kinds counted by passage."""
    kinds = np.zeros(256, np.uint8)
    kinds[:33] = kinds[127] = kinds[0xA0] = 1
    other = [c for c in range(33, 127) if not chr(c).isalnum()]
    for kind, points in enumerate(
        (range(65, 91), range(48, 58), map(ord, ".!?"), map(ord, "',-:;"), [c for c in other if chr(c) not in ".!?',-:;"]), 2
    ):
        kinds[list(points)] = kind
    return kinds


_KINDS = _character_kinds()


def _encode_slice(piece: str) -> np.ndarray:
    points = np.frombuffer(f" {piece}  ".encode("utf-32-le", "replace"), np.uint32)
    kinds = _KINDS[np.minimum(points, 255)]
    inside = kinds != 1
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros((0, FEATURES))
    first = starts[::PASSAGE_WORDS]  # where each passage begins
    passage = np.arange(len(starts)) // PASSAGE_WORDS
    words = np.bincount(passage).astype(float)

    def per_word(chosen: np.ndarray) -> np.ndarray:
        at = np.maximum(np.searchsorted(first, np.flatnonzero(chosen), "right") - 1, 0)
        return np.bincount(at, minlength=len(first)) / words

    shares = [per_word(kinds == kind) for kind in range(2, 7)] + [per_word(points == 10), per_word(points > 127) / 4]
    pairs = (points[:-1] * np.uint32(0x9E3779B1)) ^ (points[1:] * np.uint32(0x85EBCA6B))
    names = np.add.reduceat((pairs ^ (pairs >> np.uint32(15))) * np.uint32(0x2C1B3C6D), edges, dtype=np.uint32)[::2]
    sorted_names = np.sort((passage.astype(np.uint64) << np.uint64(32)) | names)
    repeats = (sorted_names[1:][sorted_names[1:] == sorted_names[:-1]] >> np.uint64(32)).astype(np.int64)
    distinct = 1 - np.bincount(repeats, minlength=len(first)) / words
    lengths = (ends - starts).astype(float)
    mean = np.bincount(passage, lengths) / words
    spread = np.sqrt(np.maximum(np.bincount(passage, lengths**2) / words - mean**2, 0))
    short = np.bincount(passage, lengths <= 3) / words
    columns = [*shares, distinct * 4, mean / 8, spread / 4, short, np.log1p(words) / 4]
    return np.minimum(np.stack(columns, axis=1), 5)


def encode_passages(text: str | None) -> np.ndarray:
    """One row of ``FEATURES`` numbers for every passage of a text; no rows for a text without words."""
    text = text or ""
    return np.concatenate([_encode_slice(text[k : k + _SLICE]) for k in range(0, max(1, len(text)), _SLICE)])


@dataclass
class QualityModel:
    """Encoder, gated attention and scoring weights; ``empty`` is the score of a text without words."""

    weights: dict[str, np.ndarray]
    empty: float

    @property
    def informed(self) -> bool:
        """Whether there were documents of both classes to learn from."""
        return bool(self.weights["out"].any())

    def score(self, text: str | None) -> float:
        """Probability that a text is of good quality."""
        rows = encode_passages(text)
        if not len(rows):
            return self.empty
        return float(_forward(self.weights, rows[None], np.ones((1, len(rows)), bool))["chance"][0])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _forward(w: dict[str, np.ndarray], bags: np.ndarray, real: np.ndarray) -> dict[str, np.ndarray]:
    """Encode, attend and score padded bags (document, passage, feature)."""
    code = np.tanh((bags - w["mean"]) / w["scale"] @ w["encode"] + w["encode_bias"])
    seen, gate = np.tanh(code @ w["attend"]), _sigmoid(code @ w["gate"])
    energy = np.where(real, (seen * gate) @ w["pool"], -1e9)
    share = np.exp(energy - energy.max(axis=1, keepdims=True))
    share /= share.sum(axis=1, keepdims=True)
    pooled = np.einsum("np,nph->nh", share, code)
    return {"code": code, "seen": seen, "gate": gate, "share": share, "pooled": pooled, "chance": _sigmoid(pooled @ w["out"] + w["out_bias"])}


def _gradients(w: dict[str, np.ndarray], bags: np.ndarray, real: np.ndarray, good: np.ndarray) -> dict[str, np.ndarray]:
    f = _forward(w, bags, real)
    error = (f["chance"] - good) / len(good)
    pooled = error[:, None] * w["out"]
    share = np.einsum("nh,nph->np", pooled, f["code"])
    energy = f["share"] * (share - (share * f["share"]).sum(axis=1, keepdims=True))
    gated = energy[..., None] * w["pool"]
    seen = gated * f["gate"] * (1 - f["seen"] ** 2)
    gate = gated * f["seen"] * f["gate"] * (1 - f["gate"])
    code = f["share"][..., None] * pooled[:, None] + seen @ w["attend"].T + gate @ w["gate"].T
    code = code * (1 - f["code"] ** 2)
    inputs = (bags - w["mean"]) / w["scale"]
    return {
        "out": f["pooled"].T @ error,
        "out_bias": error.sum(keepdims=True),
        "pool": np.einsum("np,nph->h", energy, f["seen"] * f["gate"]),
        "attend": np.einsum("nph,npk->hk", f["code"], seen),
        "gate": np.einsum("nph,npk->hk", f["code"], gate),
        "encode": np.einsum("npf,nph->fh", inputs, code),
        "encode_bias": code.sum(axis=(0, 1)),
    }


def fit(texts: list[str], good: list[int], epochs: int = 30, rate: float = 0.01, seed: int = 7) -> QualityModel:
    """Train all layers together by Adam on document labels.

    With no rows, or rows of one class, every text scores that class's share
    (one half without rows).
    """
    rng = np.random.default_rng(seed)
    labels = np.asarray(good, float)
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    w = {
        "mean": np.zeros(FEATURES),
        "scale": np.ones(FEATURES),
        "encode": rng.normal(0, 0.4, (FEATURES, HIDDEN)),
        "encode_bias": np.zeros(HIDDEN),
        "attend": rng.normal(0, 0.3, (HIDDEN, HIDDEN)),
        "gate": rng.normal(0, 0.3, (HIDDEN, HIDDEN)),
        "pool": rng.normal(0, 0.3, HIDDEN),
        "out": np.zeros(HIDDEN),
        "out_bias": np.array([np.log(share / (1 - share))]),
    }
    bags = [encode_passages(t) for t in texts]
    kept = [i for i, b in enumerate(bags) if len(b)]
    if len(set(good)) < 2 or not kept:
        return QualityModel(w, float(share))
    every = np.concatenate([bags[i] for i in kept])
    w["mean"], w["scale"] = every.mean(axis=0), every.std(axis=0) + 0.05
    first = {k: np.zeros_like(v) for k, v in w.items()}
    second = {k: np.zeros_like(v) for k, v in w.items()}
    kept = np.array(sorted(kept, key=lambda i: len(bags[i])))  # bags of like size are padded together
    step = 0
    for _ in range(epochs):
        for batch in rng.permutation(max(1, len(kept) // 32)):
            rows = np.array_split(kept, max(1, len(kept) // 32))[batch]
            width = max(len(bags[i]) for i in rows)
            padded, real = np.zeros((len(rows), width, FEATURES)), np.zeros((len(rows), width), bool)
            for at, i in enumerate(rows):
                padded[at, : len(bags[i])], real[at, : len(bags[i])] = bags[i], True
            step += 1
            for k, g in _gradients(w, padded, real, labels[rows]).items():
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g**2
                w[k] = w[k] - rate * first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    blank = [y for b, y in zip(bags, good, strict=True) if not len(b)]
    return QualityModel(w, (sum(blank) + share) / (len(blank) + 1))


def train(docs: DataFrame, labels: DataFrame, per_class: int = 2500, max_chars: int = 20_000) -> QualityModel:
    """Fit on at most ``per_class`` labelled documents of each class (``labels.quality``) outside the held-out fold."""
    return fit(*training_sample(docs, labels, "quality", (per_class, per_class), max_chars))


def score_documents(docs: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """Every row of ``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on).

    Only the text is read. Null and empty texts get the score learnt for texts
    without words. Columns of ``docs`` named score or predicted are replaced.
    """

    @F.pandas_udf("double")
    def quality(texts: pd.Series) -> pd.Series:
        return texts.map(model.score).astype("float64")

    scored = docs.withColumn("score", quality(F.col("text")))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on ``labels`` and score every document: doc_id, held_out, score, predicted."""
    scored = score_documents(docs.select("doc_id", "text"), train(docs, labels))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
