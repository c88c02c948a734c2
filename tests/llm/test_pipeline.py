"""The corpus pipeline from stored tables to packed sequences, on invented documents."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

DOCS = "doc_id long, text string, source string, score string, predicted string"
LABELS = "doc_id long, quality int, toxic int"


def _prose(rng: random.Random, n: int = 60) -> str:
    return " ".join("".join(rng.choices("aeiourstln", k=rng.randint(2, 8))) for _ in range(n)) + "."


def _save(spark, folder: str, docs: list, labels: list) -> str:
    spark.createDataFrame(docs, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, LABELS).write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.fixture(scope="module")
def corpus():
    """Every sixth text holds a made-up insult, every fifth is symbols, and odd rows follow."""
    rng = random.Random(5)
    docs, labels = [], []
    for i in range(420):
        words = _prose(rng).split()
        toxic, good = i % 6 == 0, i % 5 != 0
        if toxic:
            for at in rng.sample(range(len(words)), 5):
                words[at] = "zogwurm"
        docs.append((i, " ".join(words) if good else " | ".join(w + "%%" for w in words), f"s{i % 3}", "mine", "too"))
        labels.append((i, int(good), int(toxic)))
    copied = _prose(rng)
    docs += [(1000 + i, copied, "s0", "mine", "too") for i in range(8)]
    docs += [(2000, None, "s1", None, None), (2001, "", None, None, None), (None, _prose(rng), "s2", "mine", None)]
    docs.append((3000, _prose(rng, 6000), "s1", "mine", "too"))
    return docs, labels


def test_all_stages_do_their_work(spark, corpus, scratch):
    docs, labels = corpus
    folder = _save(spark, scratch, docs, labels)
    rows, sizes = spark.read.parquet(f"{folder}/documents.parquet"), []
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, rows, folder).write.parquet(f"{scratch}/{number}")
        rows = spark.read.parquet(f"{scratch}/{number}")
        sizes.append(rows.count())
        if name != "packing":
            assert rows.columns == ["doc_id", "text", "source", "score", "predicted"]
            assert {r.score for r in rows.select("score").distinct().collect()} <= {"mine", None}
        if name == "near duplicates":
            kept = {r.doc_id for r in rows.collect()}
    clean = {i for i, good, toxic in labels if good and not toxic}
    assert len(kept & clean) > 0.97 * len(clean) and len(kept - clean - {1000, 2000, 2001, 3000, None}) < 12
    assert 1000 in kept and 3000 in kept and not kept & set(range(1001, 1008))
    assert sizes[0] < len(docs) and sizes[1] < sizes[0] and sizes[2] < sizes[1]
    ends = rows.groupBy("sequence_id").agg({"length": "sum"}).collect()
    assert ends and all(0 < r[1] <= 2048 for r in ends)


def test_without_labels_nothing_is_dropped(spark, corpus, scratch):
    docs, _ = corpus
    one_class = [(i, 1, 1) for i in range(50)]
    for number, labels in enumerate(([], one_class)):
        folder = _save(spark, f"{scratch}/{number}", docs, labels)
        rows = spark.read.parquet(f"{folder}/documents.parquet")
        for stage in (corpus_pipeline.drop_toxic, corpus_pipeline.drop_poor_quality):
            assert stage(spark, rows, folder).count() == len(docs)


def test_no_documents(spark, scratch):
    assert corpus_pipeline.run(spark, _save(spark, scratch, [], [])).count() == 0
