"""Near-duplicates and components against brute force, also where groups are crowded."""

from __future__ import annotations

import random

import pytest
from corpus import documents, words

from contrail.llm.components import connected_components
from contrail.llm.near_duplicates import ForestParams, _mostly_wanted, near_duplicates, one_of_each
from contrail.llm.workspace import Workspace


def components(nodes, links) -> dict:
    low = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(low[a], low[b])
            changed |= low[a] != least or low[b] != least
            low[a] = low[b] = least
    return low


def shingle_set(text: str | None) -> frozenset:
    found = (text or "").lower().split()
    return frozenset(tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))) if found else frozenset()


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    made = [" ".join(words(rng, rng.choice([3, 30, 200]))) for _ in range(60)]
    # A crowd: many different copies of one text, some of them linked through others only.
    template = words(rng, 150)
    for _ in range(80):
        copy = list(template)
        for at in rng.sample(range(150), rng.randint(0, 5)):
            copy[at] = rng.choice(["x", "y", "z"])
        made.append(" ".join(copy))
    made += [made[3], made[3].upper(), made[4] + " more", None, "", " ", "one", "one", "ONE\n"]
    rng.shuffle(made)
    return list(enumerate(made, 10))


@pytest.mark.parametrize("params", [ForestParams(), ForestParams(neighbours=1, block_members=16)])
def test_against_brute_force(spark, rows, params):
    sets = {i: shingle_set(t) for i, t in rows}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    links = [(a, b) for a, b in links if sets[b]]
    low = components(sets, links)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(documents(spark, rows), params).collect()}
    assert got == {i: (len(sets[i]), low[i], low[i] == i) for i in sets}


def test_one_of_each_keeps_columns_and_rows_without_id(spark):
    docs = documents(spark, [(2, "a b c d e f"), (1, "A b c d e f"), (None, "a b c d e f"), (3, None)]).selectExpr("*", "1 AS component_id", "'x' AS dropped")
    kept = one_of_each(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {1, 3, None}
    assert one_of_each(documents(spark, [])).count() == 0


@pytest.mark.parametrize("last_id", [8, 2**63 - 1])
def test_texts_under_a_shared_id_are_judged_apart(spark, last_id):
    rng = random.Random(21)
    copied, alone, other, twice = (" ".join(words(rng, 60)) for _ in range(4))
    rows = [(5, copied), (5, alone), (7, copied + " end"), (6, twice), (6, twice), (last_id, other)]
    kept = one_of_each(documents(spark, rows).selectExpr("*", "1 AS node", "2 AS shared")).collect()
    got = {(r.doc_id, r.text) for r in kept}
    copies = {(5, copied), (7, copied + " end")}
    assert len(kept) == 4 and got - copies == {(5, alone), (6, twice), (last_id, other)}
    assert last_id > 8 or (7, copied + " end") in got


def test_connected_components(spark):
    rng = random.Random(2)
    edges = [(i, i + 1) for i in range(100, 140)] + [(0, i) for i in range(1, 60)] + [(rng.randint(200, 300), rng.randint(200, 300)) for _ in range(70)]
    want = components({n for e in edges for n in e}, edges)
    got = connected_components(spark.createDataFrame(edges, "a long, b long"), Workspace(spark), "test")
    assert dict(map(tuple, got.collect())) == {n: c for n, c in want.items() if n != c}


def test_filter_before_the_shuffle_passes_every_wanted_text_and_few_others(spark):
    texts = spark.range(50_000).selectExpr("id - 25000 AS doc_id", "'x' AS text").unionByName(spark.sql("SELECT CAST(NULL AS BIGINT) AS doc_id, 'x' AS text"))
    wanted = spark.range(-25_000, 25_000, 7).withColumnRenamed("id", "wanted")
    passed = {row["doc_id"] for row in _mostly_wanted(texts, wanted).collect()}
    expected = set(range(-25_000, 25_000, 7))
    assert expected <= passed
    assert len(passed) < 1.02 * len(expected)
