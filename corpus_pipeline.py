"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, tables folder) and returns a DataFrame that is
written as Parquet and read again as the next stage's documents, so a stopped
run can go on from its last finished stage and no plan spans two stages.
"""

from __future__ import annotations

from types import ModuleType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclelens.llm import mixture, packing, quality, simhash, toxicity
from cyclelens.sources.storage import new_run_dir


def _labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet")


def _chosen(docs: DataFrame, classifier: ModuleType, model: object, predicted: int) -> DataFrame:
    """The rows of ``docs`` with this prediction, every column as it came; all rows if the model learnt nothing."""
    if not model.informed:
        return docs
    rows = docs.select(F.struct("*").alias("doc"), "text")
    return classifier.score_documents(rows, model).where(F.col("predicted") == predicted).select("doc.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the toxicity model does not reject; all of them if no labels tell the classes apart."""
    return _chosen(docs, toxicity, toxicity.train(docs, _labels(spark, sf_dir)), predicted=0)


def drop_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the quality model accepts; all of them if no labels tell the classes apart."""
    return _chosen(docs, quality, quality.train(docs, _labels(spark, sf_dir)), predicted=1)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.first_of_each_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as often as the mix by source weight takes them."""
    return mixture.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where every token of the mix stands in the training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor_quality),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; their outputs stay in the shared folder."""
    out = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{out}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
