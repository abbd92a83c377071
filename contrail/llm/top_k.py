"""Exact top-k search by inner product, with thresholds from global score histograms.

Every query is scored against every candidate, in blocks of vectors.  The k-th
best score of each query is located by histograms: a first round counts the
scores in wide bins, summed over the whole table, and finds the bin that holds
the k-th; each further round counts finer bins inside it, until a bin is one
score wide.  A last pass keeps what reaches the k-th score and breaks ties by
the smaller id.  What leaves a block is at most k rows per query, however many
candidates tie.

Components are whole numbers: ``floor(scale * x)``.  Vectors that are null or
hold a null, infinite or NaN component take no part, nor do rows without an
id.  Only vectors of equal length are compared.  A query doesn't find rows with
its own id; if an id asks twice, its least vector is the query.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.workspace import Workspace, block_pairs, send_package


@dataclass(frozen=True)
class SearchParams:
    """The ``k`` best per query.  Blocks hold ``block_rows`` vectors, queries are dealt to groups of ``query_rows``,
    and every histogram round splits a bin in 2 to the power of ``bits``."""

    k: int = 5
    scale: int = 256
    block_rows: int = 4096
    query_rows: int = 1024
    bits: int = 12


def _whole(vectors: DataFrame, params: SearchParams) -> DataFrame:
    """Ids and scaled whole-number vectors of the rows that take part."""
    x = F.col("embedding")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    scaled = F.transform(x, lambda v: F.floor(v.cast("double") * params.scale).cast("double"))
    return vectors.where(F.col("vec_id").isNotNull() & x.isNotNull() & finite).select(F.col("vec_id").cast("long").alias("id"), scaled.alias("vector"))


_BLOCK = "size int, ids binary, vectors binary, floors binary"


def _pack(rows: int):
    """Gather vectors of equal length in blocks: ids, components and score floors as bytes."""
    def block(size: int, held: list[tuple]) -> pa.RecordBatch:
        columns = [np.array(x, kind).tobytes() for x, kind in zip(zip(*held), (np.int64, np.float64, np.float64), strict=True)]
        return pa.RecordBatch.from_arrays([pa.array([size], pa.int32()), *[pa.array([x], pa.binary()) for x in columns]], ["size", "ids", "vectors", "floors"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[tuple]] = {}
        for batch in batches:
            for row in zip(*[batch.column(x).to_pylist() for x in ("id", "vector", "floor")], strict=True):
                held = waiting.setdefault(len(row[1]), [])
                held.append(row)
                if len(held) == rows:
                    yield block(len(row[1]), held)
                    held.clear()
        yield from (block(size, held) for size, held in waiting.items() if held)

    return pack


def _scored(keep: Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]):
    """Score pairs of blocks; ``keep`` picks (query row, score or bin, id or count) from scores, candidate ids and floors."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                ids, asked = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["query_ids"], np.int64)
                vectors = np.frombuffer(row["vectors"]).reshape(len(ids), row["size"])
                queries = np.frombuffer(row["queries"]).reshape(len(asked), row["size"])
                # Whole numbers are exact in single precision while no sum can pass 2^24.
                bound = row["size"] * np.abs(vectors).max(initial=0) * np.abs(queries).max(initial=0)
                kind = np.float32 if bound < 1 << 24 else np.float64
                scores = queries.astype(kind) @ vectors.astype(kind).T
                scores[asked[:, None] == ids] = -np.inf
                query, value, other = keep(scores, ids, np.frombuffer(row["query_floors"]))
                yield pa.RecordBatch.from_arrays([pa.array(asked[query]), pa.array(value.astype(np.int64)), pa.array(other.astype(np.int64))], ["query_id", "value", "other"])

    return score


def _reaching(scores: np.ndarray, k: int, floors: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Where scores are in or above the bin of both the query's floor and its k-th best of this block."""
    if scores.shape[1] > k:
        floors = np.maximum(floors, np.partition(scores, -k, axis=1)[:, -k])
    starts = np.where(np.isfinite(floors), np.floor(floors / width) * width, -np.inf)
    return np.nonzero((scores >= starts[:, None]) & (scores > -np.inf))


def _count_bins(k: int, width: int):
    """A block's histogram per query, from the highest bin down to where its k-th best lies."""
    def count(scores, ids, floors):
        query, column = _reaching(scores, k, floors, width)
        bins = np.floor(scores[query, column].astype(np.float64) / width)
        found, counts = np.unique(np.column_stack([query, bins.astype(np.int64)]), axis=0, return_counts=True)
        return found[:, 0], found[:, 1], counts

    return count


def _take_best(k: int):
    """A block's k best per query that reach the floor, ties to the smaller id."""
    def take(scores, ids, floors):
        query, column = _reaching(scores, k, floors, 1)
        value, found = scores[query, column].astype(np.float64), ids[column]
        order = np.lexsort((found, -value, query))
        query, value, found = query[order], value[order], found[order]
        first = np.arange(len(query)) - np.searchsorted(query, query) < k
        return query[first], value[first], found[first]

    return take


def top_k(vectors: DataFrame, is_query: Column, params: SearchParams = SearchParams()) -> DataFrame:
    """The best matches among all rows for every row that ``is_query`` picks.

    Takes vec_id and embedding; returns query_id, rank (from 1), vec_id and
    score.  A query with fewer than k candidates gets them all.
    """
    spark, work = vectors.sparkSession, Workspace(vectors.sparkSession)
    send_package(spark)
    lowest = F.lit(float("-inf")).alias("floor")
    packed = _whole(vectors, params).select("id", "vector", lowest).mapInArrow(_pack(params.block_rows), _BLOCK)
    candidates = work.keep(packed.select("size", "ids", "vectors").repartition("ids"), "candidates")
    queries = work.keep(_whole(vectors.where(is_query), params).groupBy("id").agg(F.min("vector").alias("vector")), "queries")
    groups = max(1, -(-queries.count() // params.query_rows))
    largest = F.aggregate("vector", F.lit(1.0), lambda most, x: F.greatest(most, F.abs(x)))
    reach = _whole(vectors, params).agg(F.max(F.size("vector") * largest * largest)).first()[0] or 1.0

    def scored(keep, floors: DataFrame | None, name: str) -> DataFrame:
        asked = queries.withColumn("floor", lowest) if floors is None else queries.join(floors, "id")
        asked = asked.select("id", "vector", "floor").repartition(groups, "id").mapInArrow(_pack(params.query_rows), _BLOCK)
        asked = asked.select("size", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"), F.col("floors").alias("query_floors"))
        return block_pairs(candidates, work.keep(asked, name)).mapInArrow(_scored(keep), "query_id long, value long, other long")

    floors = None
    for number in range(max(1, math.ceil(math.log2(2 * reach + 1) / params.bits)) - 1, -1, -1):
        width = 1 << number * params.bits
        bins = scored(_count_bins(params.k, width), floors, f"queries-{number}").groupBy("query_id", "value").agg(F.sum("other").alias("scores"))
        above = F.sum("scores").over(Window.partitionBy("query_id").orderBy(F.desc("value"))) - F.col("scores")
        # The k-th best lies in the lowest bin with fewer than k scores above it.
        kth = bins.withColumn("above", above).where(F.col("above") < params.k).groupBy(F.col("query_id").alias("id"))
        floors = work.keep(kth.agg((F.min("value") * float(width)).alias("floor")), f"floors-{number}")
    best = scored(_take_best(params.k), floors, "queries-last")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("value"), "other"))
    return best.withColumn("rank", rank).where(F.col("rank") <= params.k).select("query_id", "rank", F.col("other").alias("vec_id"), F.col("value").alias("score"))
