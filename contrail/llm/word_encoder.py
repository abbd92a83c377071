"""Encoding texts with a public tokenizer, word by word where that gives the same ids."""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Sequence

import numpy as np
from tokenizers import Tokenizer

#: A word of plain letters, with at most one mark behind it.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]?)")
_LONGEST_HELD = 64
#: What a dictionary takes for an entry beside its key and value.
_ENTRY_BYTES = 100


class WordEncoder:
    """Packed token ids of whole texts.

    Some tokenizers drop white space and lower-case, so a text's ids are those
    of its words in a row, and a word needs encoding only once.  Others encode
    whole texts.  The words held take up to ``max_bytes``.  Common words come
    up early, so those already held stay, and further ones are encoded each time.
    """

    def __init__(self, path: str, max_bytes: int = 128 << 20):
        with open(path, encoding="utf-8") as f:
            definition = f.read()
        self.tokenizer = Tokenizer.from_str(definition)
        self.width = 2 if self.tokenizer.get_vocab_size(with_added_tokens=True) <= 1 << 16 else 4
        self.max_bytes = max_bytes
        self.by_word = self._drops_white_space(json.loads(definition))
        self._words = _Words(self)

    @staticmethod
    def _drops_white_space(definition: dict) -> bool:
        """Whether the definition lower-cases and splits off letters, so that words stand alone."""
        def steps(part: dict | None, name: str) -> list[dict]:
            return [] if part is None else part.get(name, [part])

        kinds = {x["type"] for x in steps(definition["normalizer"], "normalizers")}
        splits = [x for x in steps(definition["pre_tokenizer"], "pretokenizers") if x["type"] == "Split"]
        drops = any(x["behavior"] == "Removed" and x["invert"] and r"[\p{L}]+|" in x["pattern"].get("Regex", "") for x in splits)
        return drops and kinds <= {"NFC", "Replace", "Lowercase"} and "Lowercase" in kinds and definition["post_processor"] is None

    def pack(self, ids: Sequence[int]) -> bytes:
        """Ids as little-endian integers of ``width`` bytes."""
        return np.asarray(ids, f"<u{self.width}").tobytes()

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """The packed ids of each text, without special tokens around it."""
        if not self.by_word:
            return [self.pack(x.ids) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        word = self._words.__getitem__
        return [b"".join(map(word, text.replace("\n", " ").split(" "))) for text in texts]


class _Words(dict):
    """Packed ids by word, encoded when first asked for."""

    def __init__(self, encoder: WordEncoder):
        super().__init__()
        self.encoder, self.model = encoder, encoder.tokenizer.model
        self.letters: dict[int, str] = _Letters(encoder.tokenizer)
        self.held_bytes = 0

    def __missing__(self, word: str) -> bytes:
        plain = _PLAIN.fullmatch(word)
        if plain is None or len(word) == 1:
            ids = self.encoder.pack(self.encoder.tokenizer.encode(word, add_special_tokens=False).ids)
        elif plain[2] or not word.islower():
            ids = self[plain[1].lower()] + (self[plain[2]] if plain[2] else b"")
        else:
            ids = self.encoder.pack([x.id for x in self.model.tokenize(word.translate(self.letters))])
        if len(word) <= _LONGEST_HELD:
            size = sys.getsizeof(word) + sys.getsizeof(ids) + _ENTRY_BYTES
            if self.held_bytes + size <= self.encoder.max_bytes:
                self[word] = ids
                self.held_bytes += size
        return ids


class _Letters(dict):
    """How the tokenizer spells a letter before it looks up word pieces."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    def __missing__(self, code: int) -> str:
        self[code] = spelled = "".join(x for x, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(chr(code)))
        return spelled
