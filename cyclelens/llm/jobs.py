"""The corpus operators as jobs over a folder of stored tables: each takes (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclelens.llm import alignment, batches, language_model, licenses, main_text, mixture, packing, quality, rules, simhash
from cyclelens.llm import toxicity, whitening
from cyclelens.llm import vectors as vector_search


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest doc_id that near-duplicate links reach from it."""
    groups = simhash.near_duplicates(_table(spark, root, "documents"))
    return groups.select("doc_id", simhash.fingerprint_hex(F.col("fp")).alias("fingerprint"), "component_id")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document, learnt from the labelled ones."""
    return toxicity.toxicity_scores(_table(spark, root, "documents"), _table(spark, root, "labels"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, learnt from the labelled ones."""
    return quality.quality_scores(_table(spark, root, "documents"), _table(spark, root, "labels"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The sequence and offset of every document, or piece of a long one, with as few sequences as possible."""
    return packing.pack_documents(_table(spark, root, "documents"))


def rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every document's measurements, failed quality rules and verdict."""
    return rules.rule_verdicts(_table(spark, root, "documents"))


def token_batches(spark: SparkSession, root: str) -> DataFrame:
    """Packed rows of token ids with segment borders and positions, over all documents."""
    return batches.token_batches(_table(spark, root, "documents"))


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix by source weight takes."""
    return mixture.taken_words(_table(spark, root, "documents"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page, without the parts its site repeats."""
    return main_text.main_texts(_table(spark, root, "pages"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, among all others."""
    vectors = _table(spark, root, "embeddings")
    return vector_search.nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)


def license_labels(spark: SparkSession, root: str) -> DataFrame:
    """Licence statements found in every document."""
    return licenses.license_scan(_table(spark, root, "documents"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding along the first eight principal components, in standard deviations."""
    return whitening.whiten(_table(spark, root, "embeddings"))


def text_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """How probable every document is under an n-gram model of the documents outside a held-out seventh."""
    return language_model.text_scores(_table(spark, root, "documents"))


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document."""
    return alignment.aligned_documents(_table(spark, root, "documents"))
