"""Quality votes, benchmark leaks and licence notices."""

from __future__ import annotations

import itertools
import random
import zlib

import pytest
from corpus import documents, words
from pyspark.sql import functions as F

from contrail.llm.decontamination import find_leaks, without_leaks
from contrail.llm.licenses import scan_licences
from contrail.llm.licenses import train as train_licences
from contrail.llm.quality import keep_good, score_quality, train


def test_quality_of_held_out_documents(spark):
    rng = random.Random(4)
    rows, labels = [], []
    for i in range(400):
        text, good = words(rng, rng.randint(10, 200)), i % 4 > 0
        if not good:
            # Made-up junk: one word over and over, or marks behind every word.
            text = text[:2] + [text[0]] * 40 if i % 8 else [w.upper() + "!!" for w in text]
        rows.append((i, " ".join(text).capitalize()))
        labels.append((i, int(good), 0))
    labels += [(1000, None, None), (None, 1, 0)]
    rows += [(1001, None), (1002, ""), (1003, "a")]
    docs, table = documents(spark, rows).selectExpr("*", "0 AS score", "1 AS quality"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = {r.doc_id: r for r in score_quality(docs, train(docs, table)).collect()}
    assert len(got) == len(rows) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in got.values())
    held = [i for i in range(400) if zlib.crc32(str(i).encode()) % 5 == 0]
    assert sum(got[i].predicted == (i % 4 > 0) for i in held) >= 0.97 * len(held)
    kept = keep_good(docs, table)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i, r in got.items() if r.predicted}
    none = table.where("false")
    assert {r.score for r in score_quality(docs, train(docs, none)).collect()} == {0.5}


def test_leaks(spark):
    rng = random.Random(6)
    item = "Anna buys 12 apples for 3 euros each and gives 12 of them to her brother Paul before she walks 5 km back home"
    around = [" ".join(words(rng, 30)) for _ in range(2)]
    texts = {
        1: f"{around[0]}. {item}. {around[1]}",
        2: item.upper() + " " + around[0],
        3: item.replace("12", "40").replace("Paul", "Otto").replace("3", "7"),  # other values in the same places
        4: item.replace("12 of", "13 of"),  # a value that no longer repeats
        5: " ".join(item.split()[:9]) + " " + around[0],  # too short a run
        6: around[1], 7: None, 8: "",
        9: f"{around[1]} the red fox ran",
    }
    docs = documents(spark, list(texts.items())).selectExpr("*", "1 AS item_id", "2 AS at")
    benchmark = spark.createDataFrame([(1, item), (1, item), (2, None), (3, ""), (4, "the red fox ran"), (5, "the")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.reworded for r in find_leaks(docs, benchmark).collect()}
    assert got == {(1, 1): False, (2, 1): False, (3, 1): True, (9, 4): False}
    clean = without_leaks(docs, benchmark)
    assert clean.columns == docs.columns and {r.doc_id for r in clean.collect()} == {4, 5, 6, 7, 8}
    assert find_leaks(docs, benchmark.where("false")).count() == 0 and find_leaks(docs.where("false"), benchmark).count() == 0


def test_leaks_with_other_names_at_the_start_of_sentences(spark):
    apples = "Tom has 3 apples. Tom buys 5 more apples. How many apples does Tom have now?"
    clips = "Natalia sold 48 clips in April and half as many in May."
    capital = "What is the capital of France?"
    texts = {
        1: apples.replace("Tom", "Anna").replace("3", "4").replace("5", "9"),
        2: "So it was. " + clips.replace("Natalia", "Maria").replace("48", "30"),
        3: apples.replace("Tom buys", "Anna buys"),  # a name that no longer repeats
        4: "Paris is the capital of France.",
        5: clips.upper(),
    }
    benchmark = spark.createDataFrame([(1, apples), (2, clips), (3, capital)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.reworded for r in find_leaks(documents(spark, list(texts.items())), benchmark).collect()}
    assert got == {(1, 1): True, (2, 2): True}


def test_leaks_behind_units_and_names(spark):
    item = "Anna buys 12 apples for 3 euros each and gives 12 of them to her brother Paul before she walks 5 km back home"
    texts = [f"It took 30 days Microsoft said. {item}", f"The click \u01c0 is a letter. {item}"]
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    got = find_leaks(documents(spark, list(enumerate(texts))), benchmark).collect()
    assert sorted((r.doc_id, r.reworded) for r in got) == [(0, False), (1, False)]


def test_tables_and_lists_are_no_leaks(spark):
    benchmark = spark.createDataFrame([
        (1, "Continue the list: 2, 4, 8, 16, 32, 64, 128, 256, 512, 1024, 2048, 4096, 8192, 16384"),
        (2, "Who of them won: Anna, Bert, Carl, Dora, Emil, Fritz, Gerd, Hans, Ida, Jonas, Karl, Lena, Maria or Nora?"),
        (3, "How far does Tom walk in 5 hours if he walks 4 km in every hour and rests for 1 of them?"),
        (4, "Why not?"),
    ], "item_id long, text string")
    texts = {
        1: "Rainfall by month was 71, 52, 60, 43, 49, 66, 80, 75, 58, 90, 85, 77, 64, 59 and 81",
        2: "we met Otto, Paul, Quirin, Rosa, Sven, Tina, Ulf, Vera, Willi, Xenia, Yvonne, Zoe, Adam, Berta and Cora",
        3: "How far does Eva walk in 7 hours if she walks 3 km in every hour and rests for 2 of them?",  # a word differs in the middle
        4: "How far does Eva walk in 7 hours if he walks 3 km in every hour and rests for 2 of them?",
        5: "Why not?", 6: "And why not? Nobody knows.",
    }
    got = {(r.doc_id, r.item_id): (r.n_words, r.reworded) for r in find_leaks(documents(spark, list(texts.items())), benchmark).collect()}
    assert got == {(4, 3): (22, True), (5, 4): (2, False)}


def _plain_leaks(texts: dict, items: dict, min_words: int = 13) -> dict:
    """The longest run of equal words of every text and item, from trying all pairs of places."""
    found = {}
    for (i, text), (k, item) in itertools.product(texts.items(), items.items()):
        a, b, longest = text.lower().split(), item.lower().split(), 0
        for x, y in itertools.product(range(len(a)), range(len(b))):
            longest = max(longest, sum(1 for _ in itertools.takewhile(lambda p: p[0] == p[1], zip(a[x:], b[y:]))))
        if longest >= min(min_words, len(b)):
            found[i, k] = longest
    return found


def test_leaks_equal_a_search_of_all_places(spark):
    rng = random.Random(12)
    vocabulary = words(rng, 300)
    items = {k: " ".join(rng.choices(vocabulary, k=rng.randint(5, 40))) for k in range(12)}
    texts = {}
    for i in range(60):
        item = items[rng.randrange(12)].split()
        at = rng.randrange(len(item))
        part = item[at:at + rng.randint(8, 30)] if i % 3 else item
        texts[i] = " ".join(rng.choices(vocabulary, k=20) + part + rng.choices(vocabulary, k=20))
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.n_words for r in find_leaks(documents(spark, list(texts.items())), benchmark).collect()}
    assert got == _plain_leaks(texts, items) and len(got) > 20


def test_licence_notices(spark):
    rng = random.Random(8)
    lines = {
        "mit": "Released under the MIT License.",
        "apache": "Licensed under the Apache License, Version 2.0.",
        "cc_by_nc": "  Licensed under CC BY-NC 4.0",
        "gpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
    }
    rows = [(i, "\n".join([" ".join(words(rng, 40)), line, " ".join(words(rng, 9))])) for i, line in enumerate(lines.values())]
    clean = [(i, "\n".join(" ".join(rng.choices(["the", "of", "under", "and", *words(rng, 5)], k=30)) for _ in range(4))) for i in range(10, 60)]
    found = scan_licences(documents(spark, rows + clean + [(90, None), (91, ""), rows[0]]).selectExpr("*", "1 AS paragraph")).collect()
    assert sorted((r.doc_id, r.paragraph, r.family) for r in found) == sorted([(i, 1, f) for i, f in enumerate(lines)] + [(0, 1, "mit")])


def test_short_licence_notices_in_long_lines(spark):
    rng = random.Random(11)
    notices = {"cc_by": "Licensed under CC BY 4.0.", "mit": "Released under the MIT License.", "all_rights_reserved": "All rights reserved."}
    around = [" ".join(words(rng, 60)).capitalize() + "." for _ in range(20)]
    rows = [(i, f"{around[i]} {notice} {around[i + 1]}") for i, notice in enumerate(notices.values())]
    rows += [(3, " ".join([around[4], *notices.values(), around[5]]))] + [(10 + i, text) for i, text in enumerate(around)]
    found = scan_licences(documents(spark, rows)).collect()
    assert sorted((r.doc_id, r.family) for r in found) == sorted([*enumerate(notices), *((3, f) for f in notices)])


def test_licence_classifier_learns_from_every_document(spark):
    """Whichever of 300 documents holds made-up sentences with words of notices, the classifier is the same."""
    rng = random.Random(12)
    plain = [" ".join(words(rng, 20)) + "." for _ in range(300)]
    speaking = " ".join(f"Room {i} has a copy of this map for any person in the town." for i in range(20))
    ids = [r.id for r in spark.range(300).orderBy(F.xxhash64("id")).collect()]
    first, last, none = (
        train_licences(documents(spark, [(i, speaking if i == holder else text) for i, text in enumerate(plain)])).intercepts for holder in (ids[0], ids[-1], None))
    assert last == pytest.approx(first, abs=1e-6) and last != pytest.approx(none, abs=1e-3)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_licences_of_an_empty_corpus(spark, rows):
    assert scan_licences(documents(spark, rows)).count() == 0
