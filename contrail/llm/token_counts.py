"""Unigram token counts of whole texts, worked out once per word prefix.

A unigram model cuts a word into the pieces whose scores add up highest.  The
best cut of a prefix doesn't depend on what follows, so the distinct words of
a batch are walked in order like a trie: a word starts from the scores of the
prefix it shares with the word before it, and its count is stored at its end.
A text has as many tokens as its words together.

Words are parted by white space and begin with the mark ``▁``.  Characters
that are in no piece count one token per UTF-8 byte.  Null and empty texts
have no tokens.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.workspace import send_package

START = "▁"


class UnigramCounter:
    """Token counts of words under piece scores; at most ``max_words`` words are held at a time."""

    def __init__(self, scores: dict[str, float], max_words: int = 1_000_000):
        self.scores = scores
        self.longest = max(map(len, scores), default=1)
        self.unknown = min(scores.values(), default=0.0) - 10
        self.max_words = max_words
        self.counts: dict[str, int] = {}

    def learn(self, words: Iterable[str]) -> None:
        """Store the counts of distinct new words."""
        get, longest = self.scores.get, self.longest
        path, best, tokens = "", [0.0], [0]  # scores and token counts of the prefixes of the last word
        for word in sorted(words):
            marked = START + word
            shared = 0
            for a, b in zip(path, marked):
                if a != b:
                    break
                shared += 1
            del best[shared + 1:], tokens[shared + 1:]
            for end in range(shared + 1, len(marked) + 1):
                # An unknown character is spelled in bytes.
                top, count = best[end - 1] + self.unknown, tokens[end - 1] + len(marked[end - 1].encode("utf-8", "replace"))
                for start in range(max(0, end - longest), end):
                    score = get(marked[start:end])
                    if score is not None and best[start] + score > top:
                        top, count = best[start] + score, tokens[start] + 1
                best.append(top)
                tokens.append(count)
            path = marked
            self.counts[word] = tokens[-1]

    def count(self, texts: list[str | None]) -> list[int]:
        """The number of tokens in each text."""
        if len(self.counts) > self.max_words:
            self.counts.clear()
        split = [(text or "").split() for text in texts]
        self.learn({word for words in split for word in words} - self.counts.keys())
        return [sum(map(self.counts.__getitem__, words)) for words in split]


def zipf_scores(pieces: Iterable[str]) -> dict[str, float]:
    """Log-probabilities of pieces that are listed from common to rare, by Zipf's law."""
    return {piece: -math.log(rank) for rank, piece in enumerate(pieces, 2)}


@lru_cache(maxsize=2)
def _counter(model_path: str) -> UnigramCounter:
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_path)
    ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    # Merged pieces have their rank as score; single characters follow them.
    return UnigramCounter(zipf_scores(model.id_to_piece(i) for i in sorted(ids, key=lambda i: -model.get_score(i))))


def count_tokens(documents: DataFrame, model_path: str) -> DataFrame:
    """Token counts under the vocabulary of a SentencePiece model: doc_id, n_words, n_tokens."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(model_path)
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                texts = part.column("text").to_pylist()
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([len((x or "").split()) for x in texts], pa.int64()), pa.array(counter.count(texts), pa.int64())],
                    ["doc_id", "n_words", "n_tokens"],
                )

    send_package(documents.sparkSession)
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(count, "doc_id long, n_words long, n_tokens long")
