"""From raw documents to training records: filter, deduplicate, decontaminate, mix and tokenize a corpus.

Every stage takes (spark, docs, tables_dir) and works on all that the stage
before it kept.  ``tables_dir`` holds the tables that stages look things up in
(``labels`` and ``benchmark``).  ``run`` applies the stages to the
``documents`` table and writes what each returns as Parquet, so a lost
executor never sends a stage back to an earlier one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from contrail.llm.decontamination import without_leaks
from contrail.llm.mixing import mixed_documents
from contrail.llm.near_duplicates import ForestParams, one_of_each
from contrail.llm.quality import keep_good
from contrail.llm.records import tokenize_to_records
from contrail.llm.workspace import Workspace, bound_batches
from contrail.sources.tables import read_input


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that resemble those labelled as good."""
    return keep_good(docs, read_input(spark, tables_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, linked from 80% of overlap; looser links need more trees."""
    return one_of_each(docs, ForestParams(min_percent=80, trees=32))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that hold no benchmark item."""
    return without_leaks(docs, read_input(spark, tables_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Weigh the sources against each other; a document comes up once for each use, in the mix's order."""
    return mixed_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write token ids as binary records, in the order of the mix, and return their index."""
    return tokenize_to_records(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2, as_stored=True)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix),
    ("token records", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return what the last one returns."""
    bound_batches(spark)
    work, docs = Workspace(spark), read_input(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = work.keep(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
