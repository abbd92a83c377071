"""Token records: exact round trip, random access by the index, and damage."""

from __future__ import annotations

import os
import random
import sys
import zlib

import numpy as np
import pytest
from corpus import documents, words
from tokenizers import Tokenizer

from contrail.llm.records import frame, read_frame, tokenize_to_records
from contrail.llm.word_encoder import WordEncoder


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_round_trip(spark, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    rng = random.Random(1)
    texts = [" ".join(words(rng, n)) for n in (1, 3, 50, 3000)]
    texts += [None, "", "  \n\t ", "Don't stop, ÉCOLE. Straße 12.5!", "ΑΣ é x\x85y", "<|endoftext|> a", "x" * 5000, texts[2]]
    rows = [(7 * i % 101, t) for i, t in enumerate(texts)]
    got = sorted(tokenize_to_records(documents(spark, rows + [(None, "no id")]), path, end_id=2).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == [None, *sorted(i for i, _ in rows)]
    tokenizer, text_of, start = Tokenizer.from_file(path), dict(rows) | {None: "no id"}, 0
    for r in got:
        ids = np.array([*tokenizer.encode(text_of[r.doc_id] or "", add_special_tokens=False).ids, 2], "<u4")
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
        with open(r.file.removeprefix("file:"), "rb") as f:
            f.seek(r.offset)
            doc_id, stored, length = read_frame(f.read(r.length))
        assert (doc_id, stored.tolist(), length) == (r.doc_id, ids.tolist(), r.length)


def test_damage_is_noticed():
    record = frame(5, b"\x01\x00\x02\x00", 2)
    assert read_frame(record)[1].tolist() == [1, 2]
    for at in range(len(record) - 1):
        with pytest.raises(ValueError):
            read_frame(record[:at] + bytes([record[at] ^ 1]) + record[at + 1:])
    with pytest.raises(ValueError):
        read_frame(record[:-3])


def test_empty_corpus(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert tokenize_to_records(documents(spark, []), path, end_id=2).count() == 0


def test_held_words_stay_within_their_bound():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    small, large = WordEncoder(path, max_bytes=20_000), WordEncoder(path)
    texts = [" ".join(words(random.Random(i), 400)) for i in range(5)]
    for text in texts:
        assert small.encode([text]) == large.encode([text])
        assert sum(sys.getsizeof(k) + sys.getsizeof(v) + 100 for k, v in small._words.items()) <= 20_000
    assert len(large._words) > 1500
