"""Exact duplicates against a grouping of whole texts, with runs of copies across many ranges."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from corpus import documents

from compare import compare, duckdb_for
from contrail.llm.exact_duplicates import EXACT_DUPLICATES_SQL, exact_duplicates
from contrail.llm.queries import exact_duplicate_groups


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    assert not compare(exact_duplicate_groups(spark, tables), duckdb_for(tables), EXACT_DUPLICATES_SQL)


def test_hot_and_odd_texts(spark):
    rng = random.Random(5)
    long = "a" * 100
    # Made-up texts: one with 700 copies, some that differ only behind the ordering bytes, and one of 3 MB.
    texts = ["one text\tmany  times"] * 700 + [f"{long}{i % 40}" for i in range(200)] + [None, "", " ", "\n\t", "é", "é", "x" * 3_000_000, "x" * 3_000_000]
    rng.shuffle(texts)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # leaves the copies in many ranges
    try:
        got = {r.doc_id: r for r in exact_duplicates(documents(spark, list(enumerate(texts)))).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    groups: dict[str, list[int]] = {}
    for i, text in enumerate(texts):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(i)
    for text, ids in groups.items():
        for i in ids:
            row = got.pop(i)
            assert (row.keep_id, row.group_size, row.kept) == (min(ids), len(ids), i == min(ids))
            assert row.text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert not got


def test_missing_and_repeated_ids(spark):
    rows = [(None, "a"), (3, "a"), (3, "a"), (4, "b"), (4, "c"), (None, "d")]
    got = exact_duplicates(documents(spark, rows).selectExpr("*", "'x' AS kept", "1 AS range")).collect()
    assert sorted((r.text_sha256[:2], r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in got) == sorted(
        (hashlib.sha256(t.encode()).hexdigest()[:2], *rest) for t, *rest in
        [("a", 3, 3, 3, True), ("a", 3, 3, 3, False), ("a", 0, 3, 3, False), ("b", 4, 4, 1, True), ("c", 4, 4, 1, True), ("d", 0, 0, 1, True)])


def test_empty_table(spark):
    assert exact_duplicates(documents(spark, [])).count() == 0
