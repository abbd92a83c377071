"""Conversation repair against every possible series of edits, and on odd conversations."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from contrail.llm.conversation_repair import CheapestRepair, repair_conversations

TURNS = "conv_id long, turn int, role string, text string, copy string"
EMPTY = hashlib.sha256(b"").hexdigest()


def brute_force(turns: list[tuple[str, str]]) -> tuple[int, str, str]:
    """Try all edits of all turns, with up to two inserted turns in every gap."""
    seen, choices = set(), []
    for role, text in turns:
        blank, duplicate = not text.strip(), (role, text) in seen
        seen.add((role, text))
        cut = not blank and not duplicate and text.rstrip()[-1] not in ".!?"
        row = [("D", 3, None)]
        if not blank and not duplicate:
            row += [("K", cut, (role, text)), ("R", 2 + cut, ("user", text)), ("R", 2 + cut, ("assistant", text))]
        choices += [INSERTS, row]
    best = None
    for ways in itertools.product(*choices, INSERTS):
        lines = [x for _, _, line in ways if line for x in ([line] if isinstance(line, tuple) else line)]
        if re.fullmatch("(s?(ua)+)?", "".join(r[:1] for r, _ in lines)):
            found = (sum(c for _, c, _ in ways), "".join(a for a, _, _ in ways), "\n".join(f"{r}:{t}" for r, t in lines))
            best = found if best is None else min(best, found)
    return best[0], best[1], hashlib.sha256(best[2].encode()).hexdigest()


USER, ASSISTANT = ("user", ""), ("assistant", "")
INSERTS = [("", 0, None), ("I", 2, [USER]), ("I", 2, [ASSISTANT]), ("II", 4, [USER, ASSISTANT]), ("II", 4, [ASSISTANT, USER])]


def test_against_all_edits(spark):
    rng = random.Random(11)
    # Made-up turns with every kind of fault.
    talks = [[(rng.choice(["user", "assistant", "system", "tool"]), rng.choice(["Yes.", "No!", "Why", "", "Go on?"])) for _ in range(n % 4)] for n in range(120)]
    rows = [(c, t, role, text, "x") for c, talk in enumerate(talks) for t, (role, text) in enumerate(talk)]
    every = spark.range(len(talks)).withColumnRenamed("id", "conv_id")
    got = {r.conv_id: r for r in repair_conversations(spark.createDataFrame(rows, TURNS), every).collect()}
    assert len(got) == len(talks)
    for c, talk in enumerate(talks):
        assert (got[c].cost, got[c].audit, got[c].repaired_sha256) == brute_force(talk), talk


def test_faults_and_odd_rows(spark):
    rows = [
        # Made-up talk: turn 2 is missing, 3 repeats 1, 5 is blank and 6 breaks off.
        (1, 1, "user", "Hi.", ""), (1, 3, "user", "Hi.", ""), (1, 4, "assistant", "Hello!", ""), (1, 5, "user", "\t \n", ""), (1, 6, "user", "And then \n", ""),
        (2, None, None, None, ""), (2, None, "user", "Hi.", ""), (None, 1, "user", "Hi.", ""),
    ]
    got = {r.conv_id: r.asDict() for r in repair_conversations(spark.createDataFrame(rows, TURNS)).collect()}
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    assert [got[1][x] for x in counts] == [1, 1, 1, 1, 2, 9, "KDKDD"]
    assert got[1]["repaired_sha256"] == hashlib.sha256(b"user:Hi.\nassistant:Hello!").hexdigest()
    assert [got[2][x] for x in counts] == [0, 1, 0, 0, 1, 5, "DKI"]
    assert got[None]["audit"] == "KI"


def test_long_conversation_and_text(spark):
    roles = ["user", "assistant"]
    rows = [(1, i, roles[i % 2], f"Turn {i}.", "") for i in range(5000)] + [(2, 0, "user", "word " * 400_000 + ".", ""), (2, 1, "assistant", "Yes.", "")]
    got = {r.conv_id: r for r in repair_conversations(spark.createDataFrame(rows, TURNS)).collect()}
    assert (got[1].cost, got[1].audit) == (0, "K" * 5000)
    assert got[1].repaired_sha256 == hashlib.sha256("\n".join(f"{r[2]}:{r[3]}" for r in rows[:5000]).encode()).hexdigest()
    assert (got[2].cost, got[2].audit) == (0, "KK")


def test_undecided_edits_stay_in_order():
    """All turns from users: two ways stay open to the end, which needs more digits than at first."""
    repair = CheapestRepair()
    for i in range(300):
        repair.add("user", f"{i}.", False, False)
    cost, audit, _ = repair.result()
    assert (cost, len(audit)) == (300, 300) and set(audit) == set("KR")


def test_empty_table(spark):
    none = spark.createDataFrame([], TURNS)
    assert repair_conversations(none).count() == 0
    only = repair_conversations(none, spark.range(1).withColumnRenamed("id", "conv_id")).first()
    assert tuple(only) == (0, 0, 0, 0, 0, 0, 0, "", EMPTY)
