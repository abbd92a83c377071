"""Repairing damaged conversations with as few changes as possible.

A whole conversation may open with a system turn; then user and assistant take
turns, and the assistant has the last word.  Turns can be deleted or given
another role, and empty turns put in.  Each change has a price, and the
cheapest way through a conversation is found turn by turn, for each role that
could have come last.

What a way has cost and which edits it took are one whole number: the cost in
its high digits, then a digit for each edit, in the order of the edits, with
zeros behind the last.  The smaller of two numbers is the cheaper way, or the
first in ASCII order if both cost the same, so that the least number decides
everything.  Two ways to the same last role have the same number of turns
behind them, so neither's edits can be the beginning of the other's.

Conversations are read as sorted streams.  Their texts are hashed as they pass
and never gathered, however many turns a conversation has.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.workspace import bound_batches, send_package

WHITE_SPACE = " \t\n\v\f\r"
#: Digits of the edits, in ASCII order: Delete, Insert, Keep, Rerole.  Zero pads.
EDITS = " DIKR"
DELETE, INSERT, KEEP, REROLE = 1, 2, 3, 4
COSTS = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
TRUNCATED_COST = 1
DIGIT_BITS = 3
ROLES = {"u": "user", "a": "assistant"}


class Way(NamedTuple):
    """The best way to a last role: its number, how many edit digits are in use, and the hash of its turns."""

    number: int
    edits: int
    lines: Any  # a hashlib object; only copies of it are updated


class CheapestRepair:
    """The cheapest edits of one conversation, fed turn by turn."""

    def __init__(self) -> None:
        self.digits = 64
        self.settled = ""  # edits that all ways have in common, taken out of their numbers
        self.ways = {"": Way(0, 0, hashlib.sha256())}

    def _offer(self, ways: dict[str, Way], role: str, last: str, way: Way, edit: int, extra: int = 0, line: str | None = None) -> None:
        """Go on from ``way``, whose last role is ``last``, if this is the best way to ``role``."""
        number = way.number + (COSTS[edit] + extra << DIGIT_BITS * self.digits) + (edit << DIGIT_BITS * (self.digits - way.edits - 1))
        if role in ways and ways[role].number <= number:
            return
        lines = way.lines
        if line is not None:
            lines = lines.copy()
            lines.update(("\n" * bool(last) + line).encode())
        ways[role] = Way(number, way.edits + 1, lines)

    @staticmethod
    def _due(last: str) -> str:
        return "a" if last == "u" else "u"

    def _insert(self) -> None:
        for _ in range(2):  # an inserted pair leads back to the same last role
            for last, way in list(self.ways.items()):
                due = self._due(last)
                self._offer(self.ways, due, last, way, INSERT, line=f"{ROLES[due]}:")

    def add(self, role: str, text: str, must_go: bool, truncated: bool) -> None:
        """Take in the next turn."""
        self._insert()
        after: dict[str, Way] = {}
        for last, way in self.ways.items():
            self._offer(after, last, last, way, DELETE)
            if not must_go:
                due, extra = self._due(last), TRUNCATED_COST * truncated
                if role[:1] == due or (role[:1] == "s" and not last):
                    self._offer(after, role[:1], last, way, KEEP, extra, f"{role}:{text}")
                self._offer(after, due, last, way, REROLE, extra, f"{ROLES[due]}:{text}")
        self.ways = after
        if max(x.edits for x in after.values()) + 4 > self.digits:
            self._make_room()

    def _low(self, number: int) -> int:
        return number & (1 << DIGIT_BITS * self.digits) - 1

    def _letters(self, number: int, count: int) -> str:
        low = self._low(number)
        return "".join(EDITS[low >> DIGIT_BITS * (self.digits - i - 1) & 7] for i in range(count))

    def _make_room(self) -> None:
        """Take out the edits that all ways begin with; if that is little, add zeros at the end."""
        numbers = [self._low(x.number) for x in self.ways.values()]
        differ = max(x ^ numbers[0] for x in numbers)
        common = min(self.digits - -(-differ.bit_length() // DIGIT_BITS), *(x.edits for x in self.ways.values()))
        self.settled += self._letters(numbers[0], common)
        more = self.digits if 2 * common < self.digits else 0
        ways = {}
        for role, (number, edits, lines) in self.ways.items():
            cost, low = number >> DIGIT_BITS * self.digits, self._low(number)
            low = low << DIGIT_BITS * common & (1 << DIGIT_BITS * self.digits) - 1
            ways[role] = Way(((cost << DIGIT_BITS * self.digits) + low) << DIGIT_BITS * more, edits - common, lines)
        self.digits += more
        self.ways = ways

    def result(self) -> tuple[int, str, str]:
        """Cost, edits and the hash of the repaired conversation."""
        self._insert()
        number, edits, lines = min(self.ways[x] for x in ("", "a") if x in self.ways)
        return number >> DIGIT_BITS * self.digits, self.settled + self._letters(number, edits), lines.hexdigest()


@dataclass
class Conversation:
    """What is known of a conversation after the turns read so far."""

    turns: int = 0
    first: int | None = None
    last: int | None = None
    distinct: int = 0
    faults: dict[str, int] = field(default_factory=lambda: {"blank": 0, "duplicate": 0, "truncated": 0})
    illegal: int = 0
    before: str = ""
    repair: CheapestRepair = field(default_factory=CheapestRepair)

    def add(self, turn: int | None, role: str, text: str, seen: bool) -> None:
        if turn is not None:
            self.distinct += turn != self.last
            self.first = turn if self.first is None else self.first
            self.last = turn
        written = text.rstrip(WHITE_SPACE)
        fault = "blank" if not written else "duplicate" if seen else "truncated" if written[-1] not in ".!?" else None
        if fault:
            self.faults[fault] += 1
        self.illegal += self.turns > 0 and self.before + role[:1] not in ("su", "ua", "au")
        self.turns, self.before = self.turns + 1, role[:1]
        self.repair.add(role, text, fault in ("blank", "duplicate"), fault == "truncated")

    def row(self) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.distinct
        return gaps, *self.faults.values(), self.illegal, *self.repair.result()


_RESULT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repair the conversations of a sorted partition, one after the other."""
    names = ["conv_id", *[x.split()[0] for x in _RESULT.split(", ")]]
    types = [pa.int64()] * 6 + [pa.string()] * 2
    current, key, ids, done = None, None, None, []

    def finished() -> pa.RecordBatch:
        columns = [pa.array(x, t) for x, t in zip(zip(*(x[1:] for x in done)), types, strict=True)]
        batch = pa.RecordBatch.from_arrays([pa.array([x[0] for x in done], ids), *columns], names)
        done.clear()
        return batch

    for batch in batches:
        ids = batch.column("conv_id").type
        for conv_id, turn, role, text, copy in _rows(batch):
            if current is None or conv_id != key:
                if current is not None:
                    done.append((key, *current.row()))
                current, key = Conversation(), conv_id
            if copy is not None:
                current.add(turn, role, text, copy > 1)
        if done:
            yield finished()
    if current is not None:
        done.append((key, *current.row()))
        yield finished()


def _rows(batch: pa.RecordBatch) -> Iterable[tuple]:
    return zip(*[batch.column(x).to_pylist() for x in ("conv_id", "turn", "role", "text", "copy")], strict=True)


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults and cheapest repair of every conversation.

    Takes conv_id, turn, role and text.  Turns count in ascending order, nulls
    first; those with the same number are ordered by role and text.  A null
    role or text is one space.  ``conversations`` may name (in conv_id) more
    conversations that have lost all their turns.

    Returns for each conv_id: gaps (missing turn numbers); how many turns are
    blank, duplicate (of an earlier one) or truncated (no mark ends them), each
    counted once by its first fault; illegal (neighbours whose roles can't
    follow each other); cost and audit (the initials of the edits Delete,
    Insert, Keep and Rerole); and repaired_sha256 of the repaired lines
    ``role:text``.  A conversation without turns has no faults and no edits.
    """
    spark = turns.sparkSession
    send_package(spark)
    bound_batches(spark)
    space = F.lit(" ")
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"), F.lit(True).alias("is_turn"))
    if conversations is not None:
        nothing = F.lit(None)
        rows = rows.unionByName(conversations.select("conv_id").distinct().select(
            "conv_id", nothing.cast("long").alias("turn"), nothing.cast("string").alias("role"), nothing.cast("string").alias("text"), F.lit(False).alias("is_turn")))
    # Both sorts below use this one shuffle.
    together = rows.repartition("conv_id")
    equal = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    counted = together.withColumn("copy", F.when(F.col("is_turn"), F.row_number().over(equal)))
    ordered = counted.sortWithinPartitions(F.col("conv_id").asc_nulls_first(), F.col("turn").asc_nulls_first(), "role", "text", "copy")
    kind = turns.schema["conv_id"].dataType.simpleString()
    return ordered.select("conv_id", "turn", "role", "text", "copy").mapInArrow(_repair, f"conv_id {kind}, {_RESULT}")
