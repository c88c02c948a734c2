"""Quality rules as a ledger of failure bits, from which any policy can be applied later.

Every rule is evaluated once per document. The ledger keeps the measurements
and one bit for each failed rule; a policy is a mask of the rules it enforces,
so a new policy version, or the question what a single rule costs, needs only
bitwise operations on the ledger, not another pass over the texts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORD = r"[^\x20\x09-\x0D]"
SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class Rule:
    """A named condition, in terms of the measurements, under which a document fails."""

    name: str
    fails: str


# The order fixes each rule's bit and is part of stored ledgers: append new rules, never reorder.
RULES = (
    Rule("too_few_words", "n_words < 50"),
    Rule("repeated_words", "100 * n_repeat_words > 50 * n_words"),
    Rule("many_symbols", "5 * n_symbols > 2 * n_words"),
    Rule("repeated_lines", "n_lines >= 4 AND 2 * n_dup_lines > n_lines"),
    Rule("short_words", "word_chars < 2 * n_words"),
    Rule("long_words", "word_chars > 25 * n_words"),
)
# Rules enforced by each policy version.
POLICIES = {
    1: ("too_few_words", "repeated_words"),
    2: tuple(rule.name for rule in RULES),
}
BASE_POLICY = 1


def policy_mask(version: int) -> int:
    return sum(1 << bit for bit, rule in enumerate(RULES) if rule.name in POLICIES[version])


def _settled(df: DataFrame, name: str, value: Column) -> DataFrame:
    """``df`` with ``value`` computed once per row.

    An array that a lambda reads by position must be a finished column: as a
    plain expression the optimizer may move it into the lambda, to be computed
    for every element. A generator of one row keeps it apart.
    """
    return df.withColumn(name, F.explode(F.array(value)))


def measure(docs: DataFrame) -> DataFrame:
    """``docs`` with the measurements that the rules read; a null text counts as empty.

    ``n_repeat_words`` counts words in a window of three that stands in the
    text more than once. Windows are compared by a 64-bit hash: sorting (hash,
    position) brings equal windows together, the positions of those with a
    twin are put back in order, and each adds the words that the one before
    does not cover.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD))
    df = docs.withColumns(
        {
            "word_chars": F.length(F.translate(text, " \t\n\x0b\x0c\r", "")).cast("long"),
            "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"),
        }
    )
    df = _settled(df, "__lines", lines)
    df = df.withColumns(
        {
            "n_lines": F.size("__lines").cast("long"),
            "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"),
        }
    )
    df = _settled(df, "__words", F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), ""))
    df = df.withColumn("n_words", F.size("__words").cast("long"))
    windows = F.transform(
        F.expr("CASE WHEN n_words >= 3 THEN sequence(0, size(__words) - 3) ELSE array() END"),
        lambda i: F.struct(
            F.xxhash64(*(F.get("__words", i + k) for k in range(3))).alias("h"), i.cast("int").alias("at")
        ),
    )
    df = _settled(df, "__windows", F.sort_array(windows))
    twins = F.expr(
        "filter(__windows, (w, i) -> w.h <=> get(__windows, i - 1).h OR w.h <=> get(__windows, i + 1).h)"
    )
    df = _settled(df, "__twins", F.sort_array(F.transform(twins, lambda w: w["at"])))
    covered = F.transform(
        F.col("__twins"), lambda at, i: F.least(F.lit(3), F.coalesce(at - F.get("__twins", i - 1), F.lit(3)))
    )
    repeated = F.aggregate(covered, F.lit(0).cast("long"), lambda total, more: total + more)
    return df.withColumn("n_repeat_words", repeated).drop("__lines", "__words", "__windows", "__twins")


def ledger(docs: DataFrame) -> DataFrame:
    """``docs`` with all measurements and ``failed``: bit k is set if the document fails ``RULES[k]``.

    Columns of ``docs`` with the name of a measurement are replaced.
    """
    bits = [F.when(F.expr(rule.fails), F.lit(1 << bit)).otherwise(0) for bit, rule in enumerate(RULES)]
    total = bits[0]
    for bit in bits[1:]:
        total = total.bitwiseOR(bit)
    return measure(docs).withColumn("failed", total.cast("long"))


def passes(failed: Column, version: int) -> Column:
    """Whether a document with these failure bits meets a policy version."""
    return failed.bitwiseAND(F.lit(policy_mask(version))) == 0


def ablation(entries: DataFrame, version: int) -> DataFrame:
    """For every rule of a policy: rule, documents failing it, and those that only it keeps out.

    Reads only the ledger's bits, aggregated by distinct combination first.
    """
    mask = policy_mask(version)
    combinations = entries.groupBy(F.col("failed").bitwiseAND(F.lit(mask)).alias("bits")).count()
    enforced = [
        F.struct(F.lit(rule.name).alias("rule"), F.lit(1 << bit).cast("long").alias("bit"))
        for bit, rule in enumerate(RULES)
        if mask >> bit & 1
    ]
    by_rule = combinations.select("bits", "count", F.inline(F.array(*enforced)))
    return by_rule.groupBy("rule").agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("count")).otherwise(0)).alias("failing"),
        F.sum(F.when(F.col("bits") == F.col("bit"), F.col("count")).otherwise(0)).alias("only_this_rule"),
    )


def rule_verdicts(docs: DataFrame, version: int = max(POLICIES)) -> DataFrame:
    """Per document of ``docs(doc_id, text)``: its measurements, base_failed, kept and the failure bits.

    ``base_failed`` is the verdict of the base policy, ``kept`` that of
    ``version`` and the base policy together.
    """
    entries = ledger(docs.select("doc_id", "text"))
    base_failed = ~passes(F.col("failed"), BASE_POLICY)
    return entries.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & passes(F.col("failed"), version)).alias("kept"),
        "failed",
    )
