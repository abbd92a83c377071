"""Exact duplicates, found by sorting the contents of all documents.

Texts are equal if they are identical once every run of white space is one
space.  Sampled splitters deal the normalised bytes out to ranges, an external
sort inside each range puts equal texts next to each other, smallest id first,
and each text is then compared in full with the one before it.

Texts are ordered by their leading bytes, then by SHA-256, then by id, so the
splitters (which Spark holds on the driver) stay short however long the texts
are.  As the id is part of the order, copies of one text may fill many ranges.
Each range counts its own part of such a run; the runs at the ends of ranges,
at most two a range, are joined afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.workspace import Workspace, bound_batches, send_package

#: Leading bytes of a text that order it; equal ones are ordered by SHA-256.
ORDERING_BYTES = 64

_RUNS = "doc_id long, keep_id long, group_size long, kept boolean, text_sha256 string, range int, edge boolean"

#: The same result as one window over all copies of a text, in DuckDB's SQL.
EXACT_DUPLICATES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content FROM documents
)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = min(doc_id) OVER copies AS kept, sha256(content) AS text_sha256
FROM texts
WINDOW copies AS (PARTITION BY content)
"""


class _Run:
    """The ids of one text's copies, in order, as far as a range has been read."""

    def __init__(self, text: pa.Scalar, digest: str):
        self.text, self.digest, self.ids = text, digest, []

    def rows(self, number: int, edge: bool) -> Iterator[pa.RecordBatch]:
        size, keep = sum(map(len, self.ids)), self.ids[0][0]
        for i, ids in enumerate(self.ids):
            kept = np.zeros(len(ids), bool)
            kept[0] = i == 0
            yield _rows(ids, pa.repeat(keep, len(ids)), np.full(len(ids), size), kept, pa.repeat(self.digest, len(ids)), number, edge)


def _rows(ids, keep, sizes, kept, digests, number: int, edge: bool) -> pa.RecordBatch:
    columns = [ids, keep, pa.array(sizes, pa.int64()), pa.array(kept), digests, pa.repeat(pa.scalar(number, pa.int32()), len(ids)), pa.repeat(edge, len(ids))]
    return pa.RecordBatch.from_arrays(columns, [x.split()[0] for x in _RUNS.split(", ")])


def _find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the sorted texts of one range with their neighbours; holds one text and the ids of its copies."""
    number, run, first = TaskContext.get().partitionId(), None, True
    for batch in batches:
        if not batch.num_rows:
            continue
        ids, texts, digests = (batch.column(x) for x in ("doc_id", "content", "text_sha256"))
        new = np.ones(batch.num_rows, bool)
        new[0] = run is None or run.text != texts[0]
        new[1:] = ~pc.equal(texts[1:], texts[:-1]).to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(new)
        if run is not None:
            going_on = starts[0] if len(starts) else batch.num_rows
            if going_on:
                run.ids.append(ids[:going_on])
            if not len(starts):
                continue
            yield from run.rows(number, first)
            first = False
        # Runs that begin and end inside the batch; the last may go on in the next.
        sizes = np.diff(starts)
        if len(sizes):
            edges = 1 if first else 0
            for begin, end, edge in ((0, edges, True), (edges, len(sizes), False)):
                if begin < end:
                    part = slice(starts[begin], starts[end])
                    heads = np.repeat(starts[begin:end], sizes[begin:end])
                    yield _rows(ids[part], ids.take(heads), np.repeat(sizes[begin:end], sizes[begin:end]), new[part], digests[part], number, edge)
            first = False
        run = _Run(texts[starts[-1]], digests[starts[-1]].as_py())
        run.ids.append(ids[starts[-1]:])
    if run is not None:
        yield from run.rows(number, True)


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """The copies of every text, of which the row with the smallest doc_id stays.

    Takes doc_id and text; returns for each row doc_id, keep_id (the id of the
    row that stays), group_size, kept and text_sha256 (of the normalised text,
    in UTF-8).  A null text counts as empty, a null id as larger than any
    other.  Of rows that share an id and a text, one stays.
    """
    spark, work = documents.sparkSession, Workspace(documents.sparkSession)
    send_package(spark)
    bound_batches(spark)
    texts = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ").alias("content"),
    )
    keyed = texts.select("*", F.substring(F.col("content").cast("binary"), 1, ORDERING_BYTES).alias("head"), F.sha2("content", 256).alias("text_sha256"))
    order = ["head", "text_sha256", F.col("doc_id").asc_nulls_last()]
    ordered = keyed.repartitionByRange(*order).sortWithinPartitions(*order)
    runs = work.keep(ordered.select("doc_id", "content", "text_sha256").mapInArrow(_find_runs, _RUNS), "runs")
    # One row for each run at an end of a range: at most two a range, so it can be broadcast.
    edges = runs.where("edge AND kept").groupBy(F.col("text_sha256").alias("digest"))
    joined = edges.agg(F.min_by("keep_id", "range").alias("smallest"), F.sum("group_size").alias("copies"), F.min("range").alias("first_range"))
    found = runs.join(F.broadcast(joined), F.col("edge") & (F.col("text_sha256") == F.col("digest")), "left")
    return found.select(
        "doc_id", F.when(F.col("digest").isNull(), F.col("keep_id")).otherwise(F.col("smallest")).alias("keep_id"),
        F.coalesce("copies", "group_size").alias("group_size"),
        (F.col("kept") & F.coalesce(F.col("range") == F.col("first_range"), F.lit(True))).alias("kept"), "text_sha256",
    )
