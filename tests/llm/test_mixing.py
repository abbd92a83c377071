"""The source mix against targets that are filled by hand, and odd rows."""

from __future__ import annotations

import os
import random
import re
from collections import defaultdict

import pytest
from corpus import documents, words
from pyspark.sql import functions as F

from contrail.llm.mixing import MixPlan, mixed_documents, word_count, words_taken
from contrail.llm.records import index_records, write_records


def filled_targets(sizes: dict[str | None, int], plan: MixPlan) -> dict[str | None, float]:
    """Share out the mix by weight and move what is above a source's limit to the others, again and again."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: plan.weights[i % len(plan.weights)] for i, s in enumerate(names)}
    left, free, target = plan.share * sum(sizes.values()), set(names), {}
    while free:
        level = left / sum(weight[s] for s in free)
        full = {s for s in free if weight[s] * level > plan.max_repeats * sizes[s]}
        if not full:
            return target | {s: weight[s] * level for s in free}
        for s in full:
            target[s] = plan.max_repeats * sizes[s]
            left -= target[s]
        free -= full
    return target


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    made = [(i, " ".join(words(rng, rng.choice([1, 5, 40, 300]))), rng.choice(["a", "a", "a", "b", "é", None])) for i in range(300)]
    return made + [(300, None, "a"), (301, "", "b"), (302, " \t\n", None), (5, made[5][1], made[5][2])]


def test_word_count(spark):
    texts = [None, "", " ", "a", " a", "a\n", "\x0ba b\r\n c ", "a b c\u0085"]
    got = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select("i", word_count(F.col("t"))).collect()
    assert {i: n for i, n in got} == {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in enumerate(texts)}


def test_taken_words_reach_the_targets(spark, rows):
    docs = documents(spark, rows).withColumn("target", F.lit("x")).withColumn("size", F.lit(0))
    plan = MixPlan(slots=1 << 12, shuffle_buckets=4)
    got = words_taken(docs, plan).collect()
    assert len(got) == len(rows)
    source = {r[0]: r[2] for r in rows}
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in got:
        assert 0 <= r.taken <= 2 * r["size"]
        sizes[source[r.doc_id]] += r["size"]
        taken[source[r.doc_id]] += r.taken
    targets = filled_targets(sizes, plan)
    for r in got:
        assert r.source_size == sizes[source[r.doc_id]]
        assert r.target == pytest.approx(targets[source[r.doc_id]])
    block = -(-sum(targets.values()) // plan.slots)
    assert all(abs(taken[s] - targets[s]) <= block + 1 for s in sizes)
    assert sorted(map(tuple, words_taken(docs, plan).collect())) == sorted(map(tuple, got))


def test_small_sources_beside_large_ones_reach_their_targets(spark):
    rows = [(i, "word " * 4000, "large") for i in range(5)] + [(100 + i, "word " * (20 + i), f"small {i}") for i in range(30)]
    plan = MixPlan(slots=16)
    taken, targets = defaultdict(int), {}
    source = {r[0]: r[2] for r in rows}
    for r in words_taken(documents(spark, rows), plan).collect():
        taken[source[r.doc_id]] += r.taken
        targets[source[r.doc_id]] = r.target
    assert len(taken) == 31 and all(abs(taken[s] - targets[s]) <= 0.5 for s in taken)


def test_mixed_documents_are_whole_and_hold_the_taken_words(spark, rows):
    docs, plan = documents(spark, rows), MixPlan(slots=1 << 12, shuffle_buckets=4)
    mixed = mixed_documents(docs, plan)
    assert mixed.schema.simpleString() == docs.schema.simpleString()
    whole, got = {r[0]: r[1] for r in rows}, defaultdict(int)
    for r in mixed.collect():
        assert whole[r.doc_id] == r.text and r.n_chars == len(r.text)
        got[r.doc_id] += len(r.text.split())
    want = defaultdict(int)
    for r in words_taken(docs, plan).collect():
        # A use of which the target covers a part counts whole from half of the document on.
        uses, rest = divmod(r.taken, r["size"] or 1)
        want[r.doc_id] += r["size"] * (uses + (2 * rest >= r["size"]))
    assert got == {i: n for i, n in want.items() if n}


def test_every_stretch_of_the_mix_holds_the_sources_near_their_weights(spark, tmp_path):
    rng = random.Random(13)
    docs = documents(spark, [(i, " ".join(words(rng, 20)), "abc"[i % 3]) for i in range(3000)])
    mixed_documents(docs, MixPlan(share=0.5)).write.parquet(str(tmp_path / "mixed"))
    write_records(spark.read.parquet(str(tmp_path / "mixed")), str(tmp_path / "records"), f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", 2, as_stored=True)
    index = index_records(spark, str(tmp_path / "records")).orderBy("file_no", "offset").collect()
    order = ["abc"[r.doc_id % 3] for r in index]
    assert len(order) == pytest.approx(1500, abs=3)
    for at in range(0, 1500 - 80, 80):
        stretch = order[at:at + 80]
        assert [stretch.count(s) for s in "abc"] == pytest.approx([50, 20, 10], abs=5)


def test_empty_corpus(spark):
    assert words_taken(documents(spark, [])).count() == 0
    assert mixed_documents(documents(spark, [(1, None)])).count() == 0
