"""Hard negatives against all scores, with ties, odd vectors and windows that hold nothing."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from contrail.llm.hard_negatives import MiningParams, hard_negatives

TABLE = "vec_id long, embedding array<float>, label int, rank int"


def test_against_all_scores(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(3, 12))
    vectors = {i: (centres[i % 3] + 0.4 * rng.normal(size=12)).tolist() for i in range(400)}
    vectors |= {i: vectors[10] for i in range(400, 450)}  # one vector many times over: ties beyond every limit
    labels = {i: int(rng.integers(0, 3)) if i % 4 == 0 else i % 3 for i in vectors}
    odd = [(500, None, 1, 0), (510, [1.0] * 11 + [None], 1, 0), (520, [math.nan] * 12, 1, 0), (530, [math.inf] * 12, 0, 0), (540, [1.0] * 12, None, 0), (550, [1.0, 2.0], 1, 0), (None, [1.0] * 12, 1, 0), (560, [], 1, 0)]
    table = spark.createDataFrame([(i, [float(x) for x in v], labels[i], 0) for i, v in vectors.items()] + odd, TABLE)
    found = hard_negatives(table, F.col("vec_id") % 10 == 0, MiningParams(block_rows=60, anchor_rows=7, columns=3)).collect()
    got = {(r.anchor_id, r.positive_id, r["rank"]): (r.negative_id, r.positive_score, r.negative_score) for r in found}
    assert len(got) == len(found)
    whole = {i: np.floor(256 * np.array(v, np.float32).astype(float)).astype(int) for i, v in vectors.items()}
    expected = {}
    for anchor in (i for i in whole if i % 10 == 0):
        scores = sorted((-int(whole[anchor] @ v), i) for i, v in whole.items() if i != anchor)
        for positive, p in [(-s, i) for s, i in scores if labels[i] == labels[anchor]][:5]:
            fitting = [(i, positive, -s) for s, i in scores if labels[i] != labels[anchor] and 50 * positive <= -100 * s <= 95 * positive]
            expected |= {(anchor, p, rank): x for rank, x in enumerate(fitting[:3], 1)}
    assert expected and got == expected


def test_empty_table(spark):
    assert hard_negatives(spark.createDataFrame([], TABLE), F.col("vec_id") > 0).count() == 0


def test_blocks_of_vectors_are_not_broadcast(spark):
    table = spark.createDataFrame([(i, [float(i), 1.0], i % 2, 0) for i in range(20)], TABLE)
    plan = hard_negatives(table, F.col("vec_id") % 5 == 0)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" in plan
