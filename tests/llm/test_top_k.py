"""Top-k search against all scores, with ties, odd vectors and few candidates."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from contrail.llm.top_k import SearchParams, top_k


def test_against_all_scores(spark):
    rng = np.random.default_rng(3)
    vectors = {i: rng.normal(size=6).tolist() for i in range(300)}
    vectors |= {i: vectors[7] for i in range(300, 360)}  # one vector many times over: ties beyond k
    odd = {400: None, 401: [1.0, None, 0, 0, 0, 0], 402: [math.nan] * 6, 403: [math.inf] * 6, 410: [1.0, 2.0], 420: [3.0, -1.0], 430: []}
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v], 0) for i, v in (vectors | odd).items()]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, rank int")
    got: dict[int, list] = {}
    for r in top_k(table, F.col("vec_id") % 10 == 0, SearchParams(k=5, block_rows=50, query_rows=7, bits=4)).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    whole = {i: np.floor(256 * np.array(v, np.float32).astype(float)).astype(int) for i, v in vectors.items()} | {410: np.array([256, 512]), 420: np.array([768, -256])}
    for query in [i for i in whole if i % 10 == 0]:
        scores = sorted((-int(whole[query] @ v), i) for i, v in whole.items() if i != query and len(v) == len(whole[query]))[:5]
        assert got.pop(query) == [(rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    assert not got


def test_empty_table(spark):
    assert top_k(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.col("vec_id") > 0).count() == 0


def test_blocks_of_vectors_are_not_broadcast(spark):
    table = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(20)], "vec_id long, embedding array<float>")
    plan = top_k(table, F.col("vec_id") % 5 == 0)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" in plan and "BroadcastExchange" not in plan
