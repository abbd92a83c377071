"""The corpus jobs: each takes a session and a folder of tables and returns its whole result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm import decontamination, exact_duplicates, html_text, licenses, mixing, near_duplicates, quality, records, token_counts, top_k
from contrail.sources.tables import read_input


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence notice in the corpus, with its licence family."""
    return licenses.scan_licences(read_input(spark, tables_dir, "documents"))


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a weighted mix of all sources takes of each document."""
    return mixing.words_taken(read_input(spark, tables_dir, "documents"))


def tokenized_records(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize the corpus to binary records and return their index: place, length and checksum of each document."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    index = records.tokenize_to_records(read_input(spark, tables_dir, "documents"), path, end_id=2)
    return index.select("doc_id", "start", "n_tokens", "ids_crc32", "file", "offset", "length")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark items that documents hold, also with other numbers or names."""
    return decontamination.find_leaks(read_input(spark, tables_dir, "documents"), read_input(spark, tables_dir, "benchmark"))


def unigram_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Words and unigram tokens of every document."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts.count_tokens(read_input(spark, tables_dir, "documents"), path)


def quality_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, by a vote of labelled documents that resemble it."""
    documents = read_input(spark, tables_dir, "documents")
    model = quality.train(documents, read_input(spark, tables_dir, "labels"))
    scored = quality.score_quality(documents, model)
    return scored.select("doc_id", quality.held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to, and which document of it stays."""
    return near_duplicates.near_duplicates(read_input(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_text(read_input(spark, tables_dir, "pages"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches, by exact inner product over the whole table, of every vector whose id is divisible by 50."""
    vectors = read_input(spark, tables_dir, "embeddings")
    return top_k.top_k(vectors, F.col("vec_id") % 50 == 0)


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The copies of every text in the corpus, and which of them stays."""
    return exact_duplicates.exact_duplicates(read_input(spark, tables_dir, "documents"))
