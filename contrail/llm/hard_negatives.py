"""Hard negatives for contrastive training: close to the anchor, but of another label.

An anchor's positives are its best matches of the same label.  A hard negative
of such a pair scores almost as well as the positive, but not as well: its
score lies in a window below the positive's.

Vectors are scanned dimension by dimension.  A block holds its candidates as
columns with each dimension's smallest and largest value.  Every anchor reads
the columns in the order of its own components, largest magnitude first.  What
the unread dimensions can still add lies between two bounds, so candidates that
can no longer be among the best, or fall into a window, leave the candidate
bitmap early.  The scores of those that remain are exact.

Components are whole numbers: ``floor(scale * x)``.  Rows without an id or a
label, without a vector, or with a null, infinite or NaN component take no
part.  Only vectors of equal length are compared.  A row is never matched with
rows of its own id; if an id asks twice, its least label and vector ask.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.workspace import Workspace, block_pairs, bound_batches, send_package


@dataclass(frozen=True)
class MiningParams:
    """How many positives an anchor has, how many negatives a pair gets, and the window as percentages of its score.

    Blocks hold ``block_rows`` candidates or ``anchor_rows`` anchors;
    ``columns`` dimensions are read between two looks at the bitmap.
    """

    positives: int = 5
    negatives: int = 3
    from_percent: int = 50
    to_percent: int = 95
    scale: int = 256
    block_rows: int = 8192
    anchor_rows: int = 512
    columns: int = 8


class Block:
    """Candidates of one length as columns, with the range of each."""

    def __init__(self, size: int, ids: bytes, labels: bytes, columns: bytes):
        self.ids, self.labels = np.frombuffer(ids, np.int64), np.frombuffer(labels, np.int64)
        self.columns = np.frombuffer(columns).reshape(size, len(self.ids))
        self.least, self.most = self.columns.min(axis=1, initial=np.inf), self.columns.max(axis=1, initial=-np.inf)

    def scan(self, vector: np.ndarray, among: np.ndarray, step: int, wanted: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Rows of ``among`` that ``wanted`` keeps to the end, and their exact scores.

        ``wanted`` gets a lower and an upper bound of each remaining row's score
        and returns the bitmap of those that may still count.
        """
        order = np.argsort(-np.abs(vector), kind="stable")
        reach = np.sort(np.stack([vector * self.least, vector * self.most]), axis=0)[:, order]
        unread = np.concatenate([np.cumsum(reach[:, ::-1], axis=1)[:, ::-1], np.zeros((2, 1))], axis=1)
        rows, scores = among, np.zeros(len(among))
        for at in range(0, len(order), step):
            if not len(rows):
                break
            read = order[at:at + step]
            scores = scores + vector[read] @ self.columns[np.ix_(read, rows)]
            low, high = unread[:, min(at + step, len(order))]
            alive = wanted(scores + low, scores + high)
            rows, scores = rows[alive], scores[alive]
        return rows, scores


def best(k: int) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Keep what can still be among the k highest scores."""
    def wanted(low: np.ndarray, high: np.ndarray) -> np.ndarray:
        return high >= np.partition(low, -k)[-k] if len(low) > k else np.ones(len(low), bool)

    return wanted


def best_within(windows: list[tuple[int, int]], k: int) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Keep what can still be among the k highest scores inside one of the windows."""
    def wanted(low: np.ndarray, high: np.ndarray) -> np.ndarray:
        kept = np.zeros(len(low), bool)
        for least, most in windows:
            sure = low[(low >= least) & (high <= most)]
            kept |= (low <= most) & (high >= (np.partition(sure, -k)[-k] if len(sure) >= k else least))
        return kept

    return wanted


def _first(k: int, ids: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Places of the k highest scores, ties to the smaller id."""
    return np.lexsort((ids, -scores))[:k]


_BLOCK = "size int, ids binary, labels binary, columns binary"


def _pack(rows: int):
    """Gather vectors of equal length in column blocks."""
    def block(size: int, held: list[tuple]) -> pa.RecordBatch:
        ids, labels, vectors = zip(*held)
        data = [np.array(ids, np.int64).tobytes(), np.array(labels, np.int64).tobytes(), np.array(vectors, np.float64).T.tobytes()]
        return pa.RecordBatch.from_arrays([pa.array([size], pa.int32()), *[pa.array([x], pa.binary()) for x in data]], ["size", "ids", "labels", "columns"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[tuple]] = {}
        for batch in batches:
            for row in zip(*[batch.column(x).to_pylist() for x in ("id", "label", "vector")], strict=True):
                held = waiting.setdefault(len(row[2]), [])
                held.append(row)
                if len(held) == rows:
                    yield block(len(row[2]), held)
                    held.clear()
        yield from (block(size, held) for size, held in waiting.items() if held)

    return pack


def _against_blocks(find: Callable[[Block, dict], Iterator[tuple[int, int, int, int]]]):
    """Run ``find`` for every anchor of a group against the block beside it."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                block = Block(*(row.column(x)[0].as_py() for x in ("size", "ids", "labels", "columns")))
                found = [x for anchor in row.column("anchors")[0].as_py() for x in find(block, anchor)]
                columns = zip(*found) if found else [[]] * 4
                yield pa.RecordBatch.from_arrays([pa.array(list(x), pa.int64()) for x in columns], ["anchor_id", "pair", "found_id", "score"])

    return search


def _positives(params: MiningParams):
    def find(block: Block, anchor: dict) -> Iterator[tuple[int, int, int, int]]:
        same = np.flatnonzero((block.labels == anchor["label"]) & (block.ids != anchor["id"]))
        rows, scores = block.scan(np.array(anchor["vector"]), same, params.columns, best(params.positives))
        for i in _first(params.positives, block.ids[rows], scores):
            yield anchor["id"], 0, int(block.ids[rows[i]]), int(scores[i])

    return find


def _negatives(params: MiningParams):
    def find(block: Block, anchor: dict) -> Iterator[tuple[int, int, int, int]]:
        others = np.flatnonzero((block.labels != anchor["label"]) & (block.ids != anchor["id"]))
        windows = [(x["least"], x["most"]) for x in anchor["windows"]]
        rows, scores = block.scan(np.array(anchor["vector"]), others, params.columns, best_within(windows, params.negatives))
        for pair, (least, most) in enumerate(windows):
            inside = np.flatnonzero((scores >= least) & (scores <= most))
            for i in inside[_first(params.negatives, block.ids[rows[inside]], scores[inside])]:
                yield anchor["id"], anchor["windows"][pair]["pair"], int(block.ids[rows[i]]), int(scores[i])

    return find


def hard_negatives(vectors: DataFrame, is_anchor: Column, params: MiningParams = MiningParams()) -> DataFrame:
    """The best negatives of every anchor and positive: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    Takes vec_id, label and embedding.  Anchors are the rows that ``is_anchor``
    picks.  Ranks count from 1; ties go to the smaller id.  A pair without
    negatives gives no row.
    """
    spark, work = vectors.sparkSession, Workspace(vectors.sparkSession)
    send_package(spark)
    bound_batches(spark)
    x = F.col("embedding")
    usable = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    whole = F.transform(x, lambda v: F.floor(v.cast("double") * params.scale).cast("double"))
    columns = [F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), whole.alias("vector")]
    taking_part = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & x.isNotNull() & usable

    blocks = work.keep(vectors.where(taking_part).select(*columns).mapInArrow(_pack(params.block_rows), _BLOCK).repartition("ids"), "blocks")
    asked = vectors.where(taking_part & is_anchor).select(*columns).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("a"))
    anchors = work.keep(asked.select("id", "a.label", "a.vector"), "anchors")
    groups = max(1, -(-anchors.count() // params.anchor_rows))

    def search(asking: DataFrame, find, name: str) -> DataFrame:
        grouped = asking.groupBy(F.size("vector").alias("size"), F.pmod(F.xxhash64("id"), F.lit(groups)).alias("group"))
        sent = grouped.agg(F.collect_list(F.struct(*asking.columns)).alias("anchors")).select("size", "anchors")
        return block_pairs(blocks, work.keep(sent, name)).mapInArrow(_against_blocks(find), "anchor_id long, pair long, found_id long, score long")

    def ranked(found: DataFrame, k: int) -> DataFrame:
        place = F.row_number().over(Window.partitionBy("anchor_id", "pair").orderBy(F.desc("score"), "found_id"))
        return found.withColumn("rank", place).where(F.col("rank") <= k)

    positives = work.keep(ranked(search(anchors, _positives(params), "asking-positives"), params.positives), "positives")
    least = F.ceil(F.col("score") * params.from_percent / F.lit(100)).cast("long")
    most = F.floor(F.col("score") * params.to_percent / F.lit(100)).cast("long")
    windows = positives.select("anchor_id", F.struct(F.col("rank").cast("long").alias("pair"), least.alias("least"), most.alias("most")).alias("w"))
    windows = windows.where("w.least <= w.most").groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list("w").alias("windows"))
    negatives = ranked(search(anchors.join(windows, "id"), _negatives(params), "asking-negatives"), params.negatives)
    pairs = positives.select("anchor_id", F.col("rank").cast("long").alias("pair"), F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return negatives.join(pairs, ["anchor_id", "pair"]).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
