"""The whole pipeline on a small corpus: every stage's decisions take effect."""

from __future__ import annotations

import random

from corpus import documents, words

import corpus_pipeline
from contrail.sources.tables import read_input


def test_stages(spark, data_root):
    tables = f"{data_root}/sf0.001"
    docs = read_input(spark, tables, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, tables)
        assert kept.columns == docs.columns, name
        assert {r[0] for r in kept.select("doc_id").collect()} <= {r[0] for r in docs.select("doc_id").collect()}, name
        docs = kept
    records = corpus_pipeline.run(spark, tables)
    assert records.count() == docs.count() > 0


def test_near_duplicates_from_four_fifths_of_overlap(spark, data_root):
    rng = random.Random(9)
    text = words(rng, 100)
    # Each new word at the end changes one of 96 runs of five words: 87 of 105 are common, then 84 of 108.
    near, far = (" ".join(text[:-n] + words(rng, n)) for n in (9, 12))
    docs = documents(spark, [(1, " ".join(text)), (2, near), (3, far)])
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, f"{data_root}/sf0.001")
    assert {r.doc_id for r in kept.collect()} == {1, 3}
