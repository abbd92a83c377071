"""Text quality by a vote of the nearest labelled documents.

Documents become vectors of terms of three kinds: their words, the pairs of
letters inside words, and their surface (three-character patterns of letter
cases, digits, marks and breaks, and the length of text that repeats the word
before it or an earlier passage).  Counts are damped by how common a term is, and a truncated singular
value decomposition turns them into short latent-semantic vectors.  A bounded
sample of labelled documents is compared with every document by exact cosine
products, in blocks, and its labels vote, weighted by similarity.

Labelled documents show only the junk that someone came across.  So some good
ones of the sample also vote as spoiled copies, labelled bad: with the letters
of their words shuffled, with their first words over and over, or stuttering.

Only the text and the labels enter a score.  A text without terms (null, empty
or blank) is like no other, and gets the share of good documents in the
sample; with no labelled document at all, every score is 0.5.
"""

from __future__ import annotations

import random
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.workspace import send_package

_CLASSES, _LETTERS, _WORDS = 16, 32, 4096
REPEATED_WORD = _CLASSES**3
REPEATED_PASSAGE = REPEATED_WORD + 1
#: Where each kind of term begins and ends: surface, pairs of letters, words (by a hash).
KINDS = (slice(0, REPEATED_PASSAGE + 1),
         slice(REPEATED_PASSAGE + 1, REPEATED_PASSAGE + 1 + _LETTERS**2),
         slice(REPEATED_PASSAGE + 1 + _LETTERS**2, REPEATED_PASSAGE + 1 + _LETTERS**2 + _WORDS))
N_TERMS = KINDS[-1].stop
#: Surface and letters tell junk apart best, so they count twice as much as words.
_KIND_WEIGHTS = (2, 2, 1)
#: Texts are read in pieces of this many bytes.
_PIECE = 1 << 20

#: Character classes: 0 other, 1 lower case (and all beyond ASCII), 2 upper case, 3 digit, 4 space, 5 line break, then single marks.
_CLASS_OF = np.zeros(256, np.uint16)
_CLASS_OF[[*range(ord("a"), ord("z") + 1), *range(128, 256)]] = 1
_CLASS_OF[ord("A"):ord("Z") + 1] = 2
_CLASS_OF[ord("0"):ord("9") + 1] = 3
for _number, _marks in enumerate((" \t", "\n\r", ".,", ";:", "!?", "'\"", "()[]{}<>", "-_", "|", "#*", "$%&@", "/\\"), 4):
    _CLASS_OF[list(_marks.encode())] = _number

#: 1 to 26 for the letters of either case, 27 to 31 for bytes of letters beyond ASCII, 0 for all else.
_LETTER_OF = np.zeros(256, np.uint16)
_LETTER_OF[ord("a"):ord("z") + 1] = _LETTER_OF[ord("A"):ord("Z") + 1] = range(1, 27)
_LETTER_OF[128:] = 27 + np.arange(128) % 5


@dataclass(frozen=True)
class VoteParams:
    """``sample`` bounds the labelled documents that are compared with; ``dimensions`` is the length of the
    latent vectors; one in ``spoil_every`` good documents also votes as spoiled copies; ``sharpness`` is how
    fast a neighbour's weight falls with its distance; ``keep_from`` is the least score of a good document."""

    sample: int = 3000
    dimensions: int = 32
    spoil_every: int = 8
    sharpness: float = 40.0
    keep_from: float = 0.3


def count_terms(text: str | None) -> np.ndarray:
    """How often each term occurs in a text; what is repeated counts by its length."""
    data = (text or "").encode("utf-8", "replace")
    counts = np.zeros(N_TERMS, np.float32)
    surface, pairs, words = (counts[kind] for kind in KINDS)
    # Pieces overlap by two characters, so that no pattern is missed.
    for at in range(0, max(len(data) - 2, 0), _PIECE):
        piece = np.frombuffer(data, np.uint8, min(_PIECE + 2, len(data) - at), at)
        c, letter = _CLASS_OF[piece], _LETTER_OF[piece]
        surface[:REPEATED_WORD] += np.bincount((c[:-2] * _CLASSES + c[1:-1]) * _CLASSES + c[2:], minlength=REPEATED_WORD)
        pairs += np.bincount(letter[:-2] * _LETTERS + letter[1:-1], minlength=_LETTERS**2)
    # A letter beside a space or mark says little, and marks are part of the surface.
    pairs[:_LETTERS] = pairs[::_LETTERS] = 0
    found = data.lower().split()
    hashes = np.fromiter(map(zlib.crc32, (w.strip(_EDGES) for w in found)), np.uint64, len(found))
    words += np.bincount((hashes % _WORDS).astype(np.int64), minlength=_WORDS)
    lengths = np.fromiter(map(len, found), np.int64, len(found)) + 1
    surface[REPEATED_WORD] = lengths[1:][hashes[1:] == hashes[:-1]].sum()
    surface[REPEATED_PASSAGE] = _repeated_length(hashes, lengths)
    return counts


_EDGES = b".,;:!?'\"()[]{}<>-_|#*$%&@/\\"


def _repeated_length(words: np.ndarray, lengths: np.ndarray) -> int:
    """Characters of the words that end a run of four words which the text already had."""
    if len(words) < 5:
        return 0
    runs = words[3:].copy()
    for back in (1, 2, 3):
        runs += words[3 - back:-back] * np.uint64(0x9E3779B97F4A7C15 ** back % 2**64)
    first = np.unique(runs, return_index=True)[1]
    return int(lengths[3:].sum() - lengths[3:][first].sum())


def spoil(text: str) -> list[str]:
    """Bad versions of a text: with the letters of each word shuffled, with its first words over and over, and with its first words said twice."""
    rng = random.Random(zlib.crc32(text.encode("utf-8", "replace")))
    words = text.split()
    start = words[:rng.randint(3, 30)]
    return [
        " ".join("".join(rng.sample(w, len(w))) for w in words),
        " ".join(start * max(len(words) // max(len(start), 1), 10)),
        " ".join(w for w in start for _ in range(2)),
    ]


@dataclass(frozen=True)
class VoteModel:
    """The labelled documents' latent vectors, and what turns term counts into such vectors."""

    term_weight: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    params: VoteParams

    def embed(self, counts: np.ndarray) -> np.ndarray:
        """Latent vectors of unit length (or zero) from rows of term counts."""
        return _unit_length(_weighted(counts, self.term_weight) @ self.projection)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """Share of the vote for good quality, rounded so that it doesn't depend on the rows beside it."""
        if not len(self.labels):
            return np.full(len(counts), 0.5)
        weights = np.exp(self.params.sharpness * (self.embed(counts) @ self.vectors.T - 1).astype(np.float64))
        return np.round(weights @ self.labels / weights.sum(axis=1), 6)


def _weighted(counts: np.ndarray, term_weight: np.ndarray, out: np.ndarray | None = None) -> np.ndarray:
    """Relative frequencies within each kind of term, square-rooted so that the commonest don't drown the rest, times the terms' weights.

    They may be written over the counts themselves, as ``out``.
    """
    rows = np.empty(counts.shape, np.float32) if out is None else out
    for kind, weight in zip(KINDS, _KIND_WEIGHTS, strict=True):
        rows[:, kind] = counts[:, kind] * weight**2 / np.maximum(counts[:, kind].sum(axis=1, keepdims=True), 1)
    np.sqrt(rows, out=rows)
    rows *= term_weight
    return rows


def _unit_length(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _leading_directions(rows: np.ndarray, dimensions: int) -> np.ndarray:
    """The leading right singular vectors of ``rows``, by subspace iteration from a fixed start."""
    basis = np.random.default_rng(0).standard_normal((rows.shape[1], dimensions + 16), np.float32)
    for _ in range(6):
        basis = np.linalg.qr(rows.T @ (rows @ basis))[0]
    return basis @ np.linalg.svd(rows @ basis, full_matrices=False)[2][:dimensions].T


def fit(counts: np.ndarray, labels: np.ndarray, params: VoteParams) -> VoteModel:
    """Fit the model to labelled rows of term counts (the same rows give the same model).

    The counts, which are most of what the driver holds, are overwritten with
    weighted ones, some rows at a time, rather than copied.
    """
    if not len(labels):
        return VoteModel(np.zeros(N_TERMS, np.float32), np.zeros((N_TERMS, 1), np.float32), np.zeros((0, 1), np.float32), labels, params)
    blocks = [counts[at:at + 256] for at in range(0, len(counts), 256)]
    term_weight = np.log((1 + len(labels)) / (1 + sum(np.count_nonzero(x, axis=0) for x in blocks))).astype(np.float32) + 1
    for block in blocks:
        _weighted(block, term_weight, out=block)
    basis = _leading_directions(counts, params.dimensions)
    return VoteModel(term_weight, basis, _unit_length(counts @ basis), labels.astype(np.float64), params)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: one in five, by a checksum of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def _count_sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Labelled term counts, packed as bytes: as lists of numbers the sample would take ten times the room on the driver."""
    for batch in batches:
        for quality, spoiled, text in zip(*(batch.column(name).to_pylist() for name in ("quality", "spoiled", "text")), strict=True):
            versions = [(quality, text)] + [(0, bad) for bad in (spoil(text or "") if spoiled else [])]
            counts = [count_terms(version) for _, version in versions]
            terms = [np.flatnonzero(x) for x in counts]
            yield pa.RecordBatch.from_arrays(
                [pa.array([label for label, _ in versions], pa.int32()),
                 pa.array([t.astype(np.uint16).tobytes() for t in terms], pa.binary()),
                 pa.array([x[t].tobytes() for x, t in zip(counts, terms, strict=True)], pa.binary())],
                ["quality", "terms", "counts"],
            )


def train(documents: DataFrame, labels: DataFrame, params: VoteParams = VoteParams()) -> VoteModel:
    """Fit the vote to at most ``params.sample`` labelled documents that aren't held out.

    They are chosen by a hash of their id, so reruns choose the same.  Labels
    that are null are passed over.  One in ``params.spoil_every`` good ones adds
    its spoiled copies.
    """
    send_package(documents.sparkSession)
    order = F.xxhash64("label_id")
    chosen = labels.select(F.col("doc_id").alias("label_id"), F.col("quality").cast("int").alias("quality"))
    chosen = chosen.where(F.col("quality").isNotNull() & ~held_out(F.col("label_id")))
    chosen = chosen.orderBy(order, "label_id", "quality").limit(params.sample)
    chosen = chosen.withColumn("spoiled", (F.col("quality") > 0) & (F.pmod(order, F.lit(params.spoil_every)) == 0))
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("label_id"))
    rows = texts.select("quality", "spoiled", "text").mapInArrow(_count_sample, "quality int, terms binary, counts binary").collect()
    rows.sort(key=lambda r: (r["quality"], r["terms"], r["counts"]))
    counts = np.zeros((len(rows), N_TERMS), np.float32)
    for i, row in enumerate(rows):
        counts[i, np.frombuffer(row["terms"], np.uint16)] = np.frombuffer(row["counts"], np.float32)
    return fit(counts, np.array([float(r["quality"] > 0) for r in rows]), params)


def score_texts(texts: Column, model: VoteModel) -> Column:
    """The model's score of each whole text."""
    @F.pandas_udf("double")
    def score(values: pd.Series) -> pd.Series:
        blocks = [values.iloc[at:at + 256] for at in range(0, len(values), 256)]
        scores = [model.score(np.stack([count_terms(x) for x in block])) for block in blocks]
        return pd.Series(np.concatenate([np.zeros(0), *scores]))

    return score(texts)


def score_quality(documents: DataFrame, model: VoteModel) -> DataFrame:
    """Score every document: doc_id, score (0 to 1, higher is better) and predicted (1 keeps, 0 rejects)."""
    scored = documents.select("doc_id", score_texts(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", F.when(F.col("score") >= model.params.keep_from, 1).otherwise(0))


def keep_good(documents: DataFrame, labels: DataFrame, params: VoteParams = VoteParams()) -> DataFrame:
    """The rows of ``documents`` whose text the vote accepts, all columns as they were."""
    return documents.where(score_texts(F.col("text"), train(documents, labels, params)) >= params.keep_from)
