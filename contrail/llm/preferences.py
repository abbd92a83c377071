"""Preference pairs: a shared prompt, and a chosen and a rejected completion with loss masks.

The prompt is the longest run of turns with which both conversations begin.
It is rendered once; the turns behind it are the completions.  The loss of a
completion counts only where the assistant speaks, which its ``trained`` spans
say in characters.

Turns are ordered by number (null last), then role and text, and a turn that is
stored twice counts once.  Null roles render as ``user`` and null texts as
empty.  A conversation that only one side has gives a pair with an empty prompt
and an empty other completion; equal conversations are all prompt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A rendered turn is its role in marks, its text and an end mark.
OPEN, SHUT, END = "<|", "|>\n", "<|end|>\n"


def _rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(F.lit(OPEN), t["role"], F.lit(SHUT), t["text"], F.lit(END))), "")


def _trained(turns: Column) -> Column:
    """Spans (start, end) of the assistant's words and end marks in the rendered turns."""
    def add(state: Column, turn: Column) -> Column:
        start = state["at"] + F.char_length(turn["role"]) + len(OPEN) + len(SHUT)
        end = start + F.char_length(turn["text"]) + len(END)
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(turn["role"] == "assistant", F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
    return F.aggregate(turns, nothing, add)["spans"]


def preference_pairs(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """Pair conversations (conv_id, turn, role, text) by conv_id.

    Returns conv_id, prompt_turns, prompt, chosen, chosen_trained, rejected and
    rejected_trained.  A turn that both sides have is stored once, so the
    shared prompt isn't shuffled twice.
    """
    def turns(side: DataFrame, number: int) -> DataFrame:
        role, text = F.coalesce("role", F.lit("user")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
        return side.select("conv_id", F.col("turn").isNull().alias("unnumbered"), F.col("turn").cast("long").alias("turn"), role, text, F.lit(number).alias("side"))

    turn = F.struct("unnumbered", "turn", "role", "text")
    sides = turns(chosen, 1).unionByName(turns(rejected, 2)).groupBy("conv_id", turn.alias("turn")).agg(F.max(F.col("side") == 1).alias("in_chosen"), F.max(F.col("side") == 2).alias("in_rejected"))
    both = F.struct("turn.*", "in_chosen", "in_rejected")
    pairs = sides.groupBy("conv_id").agg(F.array_sort(F.collect_list(both)).alias("turns"))
    # The prompt ends before the first turn that only one side has.
    split = F.array_position(F.transform("turns", lambda t: t["in_chosen"] & t["in_rejected"]), F.lit(False)).cast("int")
    pairs = pairs.withColumn("prompt_turns", F.when(split == 0, F.size("turns")).otherwise(split - 1))
    rest = F.slice("turns", F.col("prompt_turns") + 1, F.greatest(F.size("turns"), F.lit(1)))
    pairs = pairs.withColumn("chosen_turns", F.filter(rest, lambda t: t["in_chosen"])).withColumn("rejected_turns", F.filter(rest, lambda t: t["in_rejected"]))
    return pairs.select(
        "conv_id", "prompt_turns", _rendered(F.slice("turns", F.lit(1), F.col("prompt_turns"))).alias("prompt"),
        *[c for side in ("chosen", "rejected") for c in (_rendered(F.col(f"{side}_turns")).alias(side), _trained(F.col(f"{side}_turns")).alias(f"{side}_trained"))],
    )
