"""Mixing the sources of a corpus to target weights by a low-discrepancy schedule.

The mix is a sequence of slots, each holding one block of equally many words;
only a source's last block may be smaller, so that each source gives its target.
Van der Corput points spread the slots of every source evenly over the whole
sequence: slot ``k`` belongs to the source whose share of the cumulative
weights holds the ``k``-th point.  The ``r``-th slot of a source takes the
``r``-th block of its documents, which are laid end to end in a shuffled but
repeatable order, and start over when the source is used up.

Sizes are in words, maximal runs of characters other than ASCII white space.
Null sources form a source of their own, documents without text have size 0
and are never taken, and repeated rows each take part by themselves.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.workspace import Workspace

WHITE_SPACE = r"[\x20\x09-\x0D]"


@dataclass(frozen=True)
class MixPlan:
    """How much each source gives to the mix.

    ``weights`` are dealt to the sources in code-point order (null last) and
    repeat.  ``share`` is the mix's size as a share of all words, and
    ``max_repeats`` how often a source may be used.  ``slots`` is the number of
    whole blocks the schedule aims at; each source may add a smaller one.
    """

    weights: Sequence[float] = (5, 2, 1)
    share: float = 1.5
    max_repeats: int = 2
    slots: int = 1 << 17
    shuffle_buckets: int = 4096


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for null."""
    parts = F.size(F.split(text, f"{WHITE_SPACE}+"))
    edges = F.when(text.rlike(f"^{WHITE_SPACE}"), 1).otherwise(0) + F.when(text.rlike(rf"{WHITE_SPACE}\z"), 1).otherwise(0)
    blank = text.isNull() | ~text.rlike(r"[^\x20\x09-\x0D]")
    return F.when(blank, 0).otherwise(parts - edges).cast("long")


def source_targets(sizes: DataFrame, plan: MixPlan) -> DataFrame:
    """Target words per source from ``sizes`` (source, source_size).

    Weights share out the mix; a target never passes ``max_repeats`` times its
    source, and the excess goes to the others by weight.  This is filling to a
    common level: taken in order of capacity per weight, sources are full
    until the level left for the rest is below their own.
    """
    every = Window.partitionBy()
    order = Window.orderBy(F.col("source").asc_nulls_last())
    filling = Window.orderBy("per_weight", F.col("source").asc_nulls_last())
    weights = F.array(*[F.lit(float(w)) for w in plan.weights])
    return (
        sizes.withColumn("weight", F.element_at(weights, (F.row_number().over(order) - 1) % len(plan.weights) + 1))
        .withColumn("capacity", F.col("source_size") * F.lit(float(plan.max_repeats)))
        .withColumn("per_weight", F.col("capacity") / F.col("weight"))
        .withColumn("mix_words", F.sum("source_size").over(every) * F.lit(plan.share))
        .withColumn("full_before", F.sum("capacity").over(filling.rowsBetween(Window.unboundedPreceding, 0)) - F.col("capacity"))
        .withColumn("weight_left", F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", F.max((F.col("mix_words") - F.col("full_before")) / F.col("weight_left")).over(every))
        .select("source", "source_size", F.least("capacity", F.col("weight") * F.col("level")).alias("target"))
    )


def _whole_words(target: str) -> Column:
    return F.round(target).cast("long")


def slot_schedule(targets: DataFrame, plan: MixPlan) -> DataFrame:
    """The slots of the mix: position, source, its block number and the words of a whole block.

    The first 2^m van der Corput points are the multiples of 2^-m, and point
    ``j * 2^-m`` comes at the position whose m binary digits are those of
    ``j`` reversed.  So every source takes a run of ``j`` as long as its target
    in blocks, and ranks its slots by position.
    """
    every, order = Window.partitionBy(), Window.orderBy(F.col("source").asc_nulls_last())
    runs = (
        targets.withColumn("block_words", F.greatest(F.ceil(F.sum("target").over(every) / plan.slots), F.lit(1)).cast("long"))
        .withColumn("blocks", F.ceil(_whole_words("target") / F.col("block_words")))
        .withColumn("end", F.sum("blocks").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("digits", F.length(F.bin(F.sum("blocks").over(every) - 1)))
        .where("blocks > 0")
    )
    points = runs.select("source", "block_words", "digits", F.explode(F.sequence(F.col("end") - F.col("blocks"), F.col("end") - 1)).alias("point"))
    position = F.conv(F.reverse(F.lpad(F.bin("point"), F.col("digits"), F.lit("0"))), 2, 10).cast("long")
    ranked = points.withColumn("position", position)
    rank = F.row_number().over(Window.partitionBy("source").orderBy("position")) - 1
    return ranked.select("position", "source", "block_words", rank.cast("long").alias("block"))


def mix_sources(documents: DataFrame, plan: MixPlan = MixPlan()) -> tuple[DataFrame, DataFrame]:
    """Schedule a mix of ``documents`` (doc_id, source, text).

    Returns the sized documents (doc_id, source, size, source_size, target,
    start) and the schedule's pieces (position, doc_id, source, size, start,
    pass_no, first_word, words): slot ``position`` holds those words of the
    document, on the source's ``pass_no``-th use.  ``start`` is the document's
    place on its source's line.  An empty corpus gives two empty tables.
    """
    work = Workspace(documents.sparkSession)
    key = F.xxhash64("doc_id")
    sized = work.keep(
        documents.select("doc_id", "source", word_count(F.col("text")).alias("size"))
        .withColumn("shuffled", key).withColumn("bucket", F.pmod(key, F.lit(plan.shuffle_buckets))),
        "sized",
    )
    # Running totals go bucket by bucket, so that no task orders a whole source.
    buckets = sized.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size"))
    targets = work.keep(source_targets(buckets.groupBy("source").agg(F.sum("bucket_size").alias("source_size")), plan), "targets")
    slots = work.keep(slot_schedule(targets, plan), "slots")
    block_words = slots.groupBy("source").agg(F.max("block_words").alias("block_words"))
    before = F.sum("bucket_size").over(Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0))
    laid = buckets.withColumn("before", before - F.col("bucket_size"))
    for table, columns in ((targets, ("source_size", "target")), (block_words, ("block_words",))):
        other = table.select(F.col("source").alias("other"), *columns)
        laid = laid.join(other, laid["source"].eqNullSafe(other["other"]), "left").drop("other")
    laid = laid.select(F.col("source").alias("laid_source"), F.col("bucket").alias("laid_bucket"), "before", "source_size", "target", "block_words")

    inside = Window.partitionBy("source", "bucket").orderBy("shuffled", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = (
        sized.withColumn("inside", F.sum("size").over(inside) - F.col("size"))
        .join(laid, F.col("source").eqNullSafe(F.col("laid_source")) & (F.col("bucket") == F.col("laid_bucket")))
        .withColumn("start", F.col("before") + F.col("inside"))
    )
    passes = F.explode(F.sequence(F.lit(0), F.lit(plan.max_repeats - 1))).alias("pass_no")
    spans = (
        placed.where("size > 0 AND block_words > 0").select("doc_id", "source", "size", "source_size", "target", "block_words", "start", passes)
        .withColumn("from_word", F.col("start") + F.col("pass_no") * F.col("source_size"))
        .withColumn("end", F.least(F.col("from_word") + F.col("size"), _whole_words("target")))
        .where("end > from_word")
        .withColumn("block", F.explode(F.sequence(F.expr("from_word div block_words"), F.expr("(end - 1) div block_words"))))
    )
    at = slots.select(F.col("source").alias("slot_source"), F.col("block").alias("slot_block"), "position")
    begin = F.greatest("from_word", F.col("block") * F.col("block_words"))
    pieces = spans.join(at, F.col("source").eqNullSafe(F.col("slot_source")) & (F.col("block") == F.col("slot_block"))).select(
        "position", "doc_id", "source", "size", "start", "pass_no",
        (begin - F.col("from_word")).alias("first_word"),
        (F.least("end", (F.col("block") + 1) * F.col("block_words")) - begin).alias("words"),
    )
    return placed.select("doc_id", "source", "size", "source_size", "target", "start"), pieces


def words_taken(documents: DataFrame, plan: MixPlan = MixPlan()) -> DataFrame:
    """How many words the mix takes of each document: doc_id, size, source_size, target, taken."""
    sized, pieces = mix_sources(documents, plan)
    taken = pieces.groupBy(F.col("source").alias("taken_source"), F.col("start").alias("taken_start")).agg(F.sum("words").alias("taken"))
    same = F.col("source").eqNullSafe(F.col("taken_source")) & (F.col("start") == F.col("taken_start")) & (F.col("size") > 0)
    return sized.join(taken, same, "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
    )


def mixed_documents(documents: DataFrame, plan: MixPlan = MixPlan()) -> DataFrame:
    """The mix as documents: one row for each use of a document, with the columns of ``documents``.

    Rows come in the schedule's order, each at the slot where its use begins, so
    every stretch of them holds the sources near their weights.
    The target of a source may end inside a document, which is then taken whole
    or left out, whichever is nearer; a source's first document always stays.
    """
    _, pieces = mix_sources(documents, plan)
    uses = pieces.groupBy("doc_id", "size", "source", "start", "pass_no").agg(
        F.sum("words").alias("used_words"), F.min(F.struct("first_word", "position"))["position"].alias("position"))
    # Rows that share an id and a size are matched to their uses by number.
    copy = F.dense_rank().over(Window.partitionBy("doc_id", "size").orderBy("source", "start"))
    uses = uses.withColumn("copy", copy).where("2 * used_words >= size OR (start = 0 AND pass_no = 0)")
    uses = uses.select(F.struct("doc_id", "size", "copy").alias("use"), "position", "start", "pass_no")
    rows = documents.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.col("source").alias("from"), word_count(F.col("text")).alias("size"))
    rows = rows.withColumn("copy", F.row_number().over(Window.partitionBy("id", "size").orderBy("from")))
    mixed = rows.join(uses, F.col("id").eqNullSafe(F.col("use.doc_id")) & (F.col("size") == F.col("use.size")) & (F.col("copy") == F.col("use.copy")))
    order = ["position", "pass_no", "start"]
    return mixed.repartitionByRange(*order).sortWithinPartitions(*order).select("row.*")
