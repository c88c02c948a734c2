"""Mixing sources to target weights by a low-discrepancy schedule.

Each source's documents are shuffled by a hash and laid end to end, the stream
is cut into blocks of equal words, and training slots are dealt to sources by
golden-ratio points thrown through the sources' cumulative shares: any stretch
of the schedule, short or long, then holds the sources close to their shares.
The n-th slot of a source takes the n-th block of its stream, which starts
again from its beginning when it ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cyclelens.sources.storage import shared_dir

WEIGHTS = (5.0, 2.0, 1.0)
BUDGET = 1.5  # words of the mix, as a multiple of all words
MOST_EPOCHS = 2  # how often a document may be taken
BLOCK_WORDS = 4096
STREAM_PARTS = 64  # least number of parts in which one source's stream is ordered
PART_ROWS = 200_000  # one more part for so many documents
SLOT_STRETCH = 4096  # consecutive slots ranked together
SHARE_CELLS = 4096  # cells of the unit interval by which points meet sources
# Fractional part of the golden ratio in units of 2**-32, rounded to an odd number.
_GOLDEN = 2654435769


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long"), F.lit(0).cast("long"))


def source_targets(
    sizes: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    budget: float = BUDGET,
    most_epochs: int = MOST_EPOCHS,
) -> DataFrame:
    """``sizes(source, source_size)`` with each source's ``target`` words.

    Sources in code-point order, null last, weigh ``weights`` in turn and share
    ``budget`` times all words by weight. No target exceeds ``most_epochs``
    times its source; what is cut off is shared among the others by weight,
    until none is above. The source nearest its limit per weight is capped
    first, so one pass in that order finds the end state.
    """
    everything = Window.partitionBy(F.lit(0))
    order = everything.orderBy(F.col("source").isNull(), "source")
    turn = (F.row_number().over(order) - 1) % len(weights)
    limit = F.col("source_size") * F.lit(float(most_epochs))
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
    weighed = weighed.withColumns({"limit": limit, "ratio": limit / F.col("weight")})
    tightest = everything.orderBy("ratio", F.col("source").isNull(), "source")
    before = tightest.rowsBetween(Window.unboundedPreceding, -1)
    left = F.lit(float(budget)) * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(tightest.rowsBetween(0, Window.unboundedFollowing))
    # Words per weight if the sources before this one are capped; the first that its source can take is the end state.
    level = weighed.withColumns({"level": left / open_weight, "at": F.row_number().over(tightest)})
    reached = F.min(F.when(F.col("level") <= F.col("ratio"), F.struct("at", "level"))).over(everything)["level"]
    target = F.coalesce(F.least("limit", F.col("weight") * reached), F.col("limit"))
    return level.withColumn("target", target).select("source", "source_size", "target")


def _stream(docs: DataFrame, plan: DataFrame, parts: int) -> DataFrame:
    """Each row's ``part`` and ``place`` in its source's shuffled stream, the word it ``begins`` at, and the plan.

    The source's ``plan`` row is first joined to the few parts and reaches the
    documents by (source, part), so a large source is no hot key.
    """
    parted = docs.withColumn("part", F.pmod(F.xxhash64("doc_id", "size"), F.lit(parts)))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ahead = parted.groupBy("source", "part").agg(F.sum("size").alias("words")).select(
        F.col("source").alias("of_source"),
        F.col("part").alias("of_part"),
        F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("ahead"),
    )
    ahead = ahead.join(plan.withColumnRenamed("of_source", "planned"), F.col("of_source").eqNullSafe(F.col("planned")))
    inside = Window.partitionBy("source", "part").orderBy(F.xxhash64("doc_id", F.lit("mix")), "doc_id", "size")
    before = F.coalesce(F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = parted.withColumns({"place": F.row_number().over(inside), "before": before})
    same = F.col("source").eqNullSafe(F.col("of_source")) & (F.col("part") == F.col("of_part"))
    return placed.join(ahead, same).withColumn("begins", F.col("before") + F.col("ahead")).drop(
        "of_source", "of_part", "planned", "ahead", "before"
    )


def slot_schedule(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """(slot, source, turn): which source each training slot takes its next block from.

    Slot k goes to the source whose interval of cumulative shares holds the
    fractional part of k times the golden ratio; ``turn`` counts the slots of
    one source from 0. A source too small to be hit gets one slot at the end.
    """
    everything = Window.partitionBy(F.lit(0))
    order = everything.orderBy(F.col("source").isNull(), "source")
    whole = F.sum("target").over(everything)
    until = F.sum("target").over(order.rowsBetween(Window.unboundedPreceding, 0)) / whole
    start = F.coalesce(F.sum("target").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)) / whole
    shares = targets.where("target > 0").select("source", start.alias("start"), until.alias("until"), F.row_number().over(order).alias("number"))
    words = targets.agg(F.sum("target")).first()[0] or 0
    slots = -(-int(words) // block_words)
    last_cell = F.lit(SHARE_CELLS - 1)
    cells = F.sequence(F.least((F.col("start") * SHARE_CELLS).cast("int"), last_cell), F.least((F.col("until") * SHARE_CELLS).cast("int"), last_cell))
    by_cell = shares.withColumn("cell", F.explode(cells))
    point = F.pmod(F.col("id") * F.lit(_GOLDEN), F.lit(1 << 32)) / F.lit(float(1 << 32))
    points = targets.sparkSession.range(slots).select(F.col("id").alias("slot"), point.alias("point"))
    points = points.withColumn("cell", (F.col("point") * SHARE_CELLS).cast("int"))
    hit = points.join(by_cell, "cell").where("point >= start AND point < until").select("slot", "source", "number")
    missed = shares.join(hit.select("number").distinct(), "number", "left_anti").select(
        (F.col("number") + F.lit(slots)).cast("long").alias("slot"), "source", "number"
    )
    dealt = hit.unionByName(missed).withColumn("stretch", F.floor(F.col("slot") / SLOT_STRETCH))
    earlier = Window.partitionBy("number").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    ahead = dealt.groupBy("number", "stretch").agg(F.count("*").alias("slots"))
    ahead = ahead.select("number", "stretch", F.coalesce(F.sum("slots").over(earlier), F.lit(0)).alias("ahead"))
    inside = F.row_number().over(Window.partitionBy("number", "stretch").orderBy("slot")) - 1
    return dealt.withColumn("inside", inside).join(ahead, ["number", "stretch"]).select(
        "slot", "source", (F.col("ahead") + F.col("inside")).alias("turn")
    )


def mix_schedule(
    docs: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    budget: float = BUDGET,
    most_epochs: int = MOST_EPOCHS,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """The mix in training order: which words of which document fill each slot.

    Takes ``docs(doc_id, source, size)``, sizes in words. Returns doc_id,
    source, size, source_size, target, part and place (a row's own position in
    its source), slot, ``first_word`` and ``words``. A document cut by a block
    border or taken again has several rows; one that the mix leaves out has a
    row with a null slot and 0 words. The same rows always give the same mix.
    """
    shared_dir(docs.sparkSession)
    docs = docs.select("doc_id", "source", "size").checkpoint()
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, budget, most_epochs).checkpoint()
    slots = slot_schedule(targets, block_words).checkpoint()
    blocks = slots.groupBy("source").agg(F.count("*").alias("blocks"))
    plan = targets.alias("t").join(blocks.alias("b"), F.col("t.source").eqNullSafe(F.col("b.source")), "left").select(
        F.col("t.source").alias("of_source"),
        "source_size",
        "target",
        F.round("target").cast("long").alias("wanted"),
        F.greatest(F.ceil(F.round("target") / F.col("blocks")), F.lit(1)).cast("long").alias("block"),
    )
    stream = _stream(docs, plan, STREAM_PARTS + docs.count() // PART_ROWS).checkpoint()
    epoch = F.explode(F.sequence(F.lit(0), F.lit(most_epochs - 1)))
    passes = stream.where("size > 0").withColumn("epoch", epoch)
    passes = passes.withColumn("from", F.col("begins") + F.col("epoch") * F.col("source_size"))
    passes = passes.withColumn("to", F.least(F.col("from") + F.col("size"), F.col("wanted"))).where("from < to")
    turns = F.sequence(F.expr("from div block"), F.expr("(to - 1) div block"))
    pieces = passes.withColumn("turn", F.explode(turns))
    pieces = pieces.withColumns(
        {
            "first_word": F.greatest("from", F.col("turn") * F.col("block")) - F.col("from"),
            "words": F.least("to", (F.col("turn") + 1) * F.col("block")) - F.greatest("from", F.col("turn") * F.col("block")),
        }
    )
    same = F.col("source").eqNullSafe(F.col("of_source")) & (F.col("turn") == F.col("of_turn"))
    taken = pieces.join(slots.select("slot", F.col("source").alias("of_source"), F.col("turn").alias("of_turn")), same)
    columns = ["doc_id", "source", "size", "source_size", "target", "part", "place", "slot", "first_word", "words"]
    left_out = stream.where("size = 0 OR begins >= wanted").withColumns(
        {"slot": F.lit(None).cast("long"), "first_word": F.lit(None).cast("long"), "words": F.lit(0).cast("long")}
    )
    return taken.select(*columns).unionByName(left_out.select(*columns))


def taken_words(docs: DataFrame, **settings) -> DataFrame:
    """One row for each row of ``docs(doc_id, text, source)``: doc_id, source, size, source_size, target, taken.

    ``taken`` counts the words that the mix takes of the document, repeats
    included. Null texts have size 0 and are never taken; a null source is a
    source of its own, the last one. ``settings`` are those of
    :func:`mix_schedule`.
    """
    schedule = mix_schedule(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), **settings)
    row = ["doc_id", "source", "size", "source_size", "target", "part", "place"]
    return schedule.groupBy(*row).agg(F.sum("words").alias("taken")).drop("part", "place")


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` as the mix takes them: a row for every time a document is taken, none for one left out.

    Documents stay whole: one that a target's end cuts is taken if at least
    half of it is. Empty texts are left out. Every column of ``docs`` is kept.
    """
    taken = taken_words(docs, **settings).where("taken > 0").groupBy("doc_id", "source", "size").agg(
        F.round(F.sum("taken") / F.count("*") / F.col("size")).cast("int").alias("__times")
    )
    taken = taken.select(F.col("doc_id").alias("__doc"), F.col("source").alias("__source"), F.col("size").alias("__size"), "__times")
    same = (
        F.col("doc_id").eqNullSafe(F.col("__doc"))
        & F.col("source").eqNullSafe(F.col("__source"))
        & (word_count(F.col("text")) == F.col("__size"))
    )
    repeated = docs.join(taken.where("__times > 0"), same).withColumn("__turn", F.explode(F.sequence(F.lit(1), "__times")))
    return repeated.select(*docs.columns)
