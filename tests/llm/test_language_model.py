"""The n-gram model against its own definition, counted by hand."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cyclelens.llm import language_model as lm

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, score string"


def _words(text):
    return WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]


def _model_by_hand(texts, order):
    """A function giving p(word | words before it), from counts kept in dictionaries."""
    counts = Counter()
    for text in texts:
        padded = ["<start>"] * (order - 1) + _words(text)
        counts.update(tuple(padded[i : i + order]) for i in range(len(padded) - order + 1))
    levels = []
    while True:
        spread = defaultdict(Counter)
        for gram, n in counts.items():
            spread[gram[:-1]][gram[-1]] = n
        taken = lm.discounts([sum(n == k for n in counts.values()) for k in (1, 2, 3, 4)])
        levels.insert(0, (spread, taken))
        if len(next(iter(counts), ("",))) == 1:
            break
        counts = Counter(gram[1:] for gram in counts)
    size = len(counts)

    def chance(word, before):
        p = 1 / (size + 1)
        for length, (spread, taken) in enumerate(levels):
            after = spread.get(tuple(before[len(before) - length :]))
            if after:
                rest = sum(taken[min(n, 3)] for n in after.values())
                n = after.get(word, 0)
                p = (max(n - taken[min(n, 3)], 0) + rest * p) / sum(after.values())
        return p

    return chance, {gram[0] for gram in counts}


def _texts(number=150, seed=2):
    rng = random.Random(seed)
    words = [f"w{int(rng.paretovariate(0.7))}" for _ in range(60)] + ["The", "the", "É", "a b", "x"]
    return [" ".join(rng.choice(words) for _ in range(rng.randrange(25))) for _ in range(number)]


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_match_the_definition(spark, order, monkeypatch):
    monkeypatch.setattr(lm, "SHARD_BYTES", 512)  # several shards even here
    monkeypatch.setattr(lm, "_SLICE", 900)
    texts = _texts()
    train = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    model = lm.train(train, order)
    chance, vocabulary = _model_by_hand(texts, order)
    total = sum(len(_words(t)) for t in texts)
    seen = Counter(w for t in texts for w in _words(t))
    assert (model.tokens, model.vocabulary) == (total, len(vocabulary))
    asked = texts[:20] + [None, "", "  ", "never seen words", "the The\tthe\x0b\nw1\x1cw2", *_texts(20, 9)]
    rows = lm.score_documents(spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string"), model).collect()
    assert len(rows) == len(asked)
    for row in rows:
        words = _words(asked[row.doc_id])
        padded = ["<start>"] * (order - 1) + words
        expected = sum(math.log10(chance(w, padded[i : i + order - 1])) for i, w in enumerate(words))
        assert row.score == pytest.approx(expected, rel=1e-5)
        assert row.base_score == pytest.approx(sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in words))
        assert (row.n_tokens, row.n_known) == (len(words), sum(w in seen for w in words))
    # After any context, the chances of all known words and of an unknown one make one.
    before = ["<start>"] * (order - 1)
    assert sum(chance(w, before) for w in vocabulary) + chance("never", before) == pytest.approx(1)


def test_words_of_texts():
    texts = ["", " A  b\x0b", "x\x1cy　z", "\n"]
    words, starts = lm.text_words(pa.array(texts))
    assert starts.tolist() == [0, 1, 4, 6] and len(words) == 7
    assert words[2] == lm.word_hash("b") and words[3] == lm.END


def test_held_out_documents_do_not_train(spark):
    docs = spark.createDataFrame([(i, "only here %d" % i, "s") for i in range(200)] + [(None, None, None)] * 2, SCHEMA)
    rows = lm.text_scores(docs).collect()
    unseen = [r for r in rows if r.held_out]
    assert len(rows) == 202 and unseen and all(r.n_known == 3 for r in unseen)
    assert {r.train_tokens for r in rows} == {4 * (200 - len(unseen)) + 2}
    assert docs.where(lm.held_out(F.col("doc_id"))).count() == len(unseen)
    assert lm.text_scores(docs.limit(0)).count() == 0
    alone = docs.where(lm.held_out(F.col("doc_id")))  # nothing to learn from
    assert {(r.train_tokens, r.score) for r in lm.text_scores(alone).collect()} == {(0, 0.0)}
