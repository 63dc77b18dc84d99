"""Word-level BPE encoding that cuts the text where no vocabulary token can cross.

A BPE merge always produces a vocabulary token.  Two neighbouring bytes that
stand next to each other in no token therefore never end up in the same
token: the text may be cut between them, the fragments encoded independently
and the ids concatenated.  White space is in no token at all, so it always
cuts; rare byte pairs give further cuts inside words.  Text between white space
repeats so often that its ids are remembered, and so are those of each word in it,
which comes with different punctuation and capitals.  Spark keeps its Python
processes for later work of any kind, so an encoder that isn't used is given up.
"""

from __future__ import annotations

import gc
import json
import re
import threading
import time
import unicodedata
from array import array

import numpy as np
from tokenizers import Tokenizer
from tokenizers.models import BPE

# Latin text and common punctuation, on whose normal form and word bounds
# Python's and the library's Unicode tables agree.
_LATIN = re.compile("[!-~\u00c0-\u024f\u2010-\u2027\u20ac]*").fullmatch
# For such text, the same words as the split pattern of the tokenizer file.
_LATIN_WORDS = re.compile(r"'(?:[stmd]|re|ve|ll)|[^\W\d_]+|\d|(?:[^\s\w]|_)+").findall


class _Remembered(dict):
    """Results of ``compute`` by key.  Those not asked for lately are forgotten, so that ``most`` are kept."""

    def __init__(self, compute, most: int):
        super().__init__()
        self._compute = compute
        self._most = most
        self._older = {}

    def __missing__(self, key):
        value = self._older.pop(key, None)
        if value is None:
            value = self._compute(key)
        if 2 * len(self) >= self._most:
            self._older = dict(self)
            self.clear()
        self[key] = value
        return value


class WordBpe:
    """Encoder and decoder for a tokenizer file whose BPE tokens mark word ends.

    The ids equal those of the tokenizers library for the same file without
    added special tokens.  Special tokens written out in a text become their
    ids, as in the library.  ``most_remembered`` bounds the memory taken by
    ids that are remembered; it has no effect on the result.
    """

    def __init__(self, path: str, most_remembered: int = 500_000):
        library = Tokenizer.from_file(path)
        self._normalize = library.normalizer.normalize_str
        self._split = library.pre_tokenizer.pre_tokenize_str
        self._word_model = library.model
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        vocabulary, word_end = model["vocab"], model["end_of_word_suffix"]
        # The same merges without word ends, for fragments that end inside a word.
        self._inner_model = BPE(vocabulary, [tuple(merge) for merge in model["merges"]])
        self._letters = _byte_letters()
        self._joined = {pair for token in vocabulary for pair in _pairs(token.removesuffix(word_end))}

        special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self._special = {text.encode(): array("I", [i]).tobytes() for text, i in special.items()}
        self._split_special = re.compile(b"(" + b"|".join(map(re.escape, self._special)) + b")").split
        tokens = {i: token for token, i in (vocabulary | special).items()}
        self._tokens = np.array([tokens.get(i, "") for i in range(max(tokens) + 1)], dtype=object)
        self._ids = _Remembered(self._encode_chunk, most_remembered)
        self._word_ids = _Remembered(self._encode_word, most_remembered)
        self.last_used = time.monotonic()

    def encode(self, text: str | None) -> bytes:
        """Ids of the whole text (null: none) as little-endian unsigned 32-bit integers."""
        self.last_used = time.monotonic()
        data = (text or "").encode()
        if not any(token in data for token in self._special):
            return b"".join(map(self._ids.__getitem__, data.split()))
        return b"".join(self._special.get(part) or b"".join(map(self._ids.__getitem__, part.split()))
                        for part in self._split_special(data))

    def decode(self, ids: bytes) -> str:
        """Tokens of the ids, joined as the library joins them (by a space)."""
        return " ".join(self._tokens[np.frombuffer(ids, "<u4")])

    def _encode_chunk(self, chunk: bytes) -> bytes:
        """Ids of text without ASCII white space."""
        text = chunk.decode()
        words = self._words(text)
        if words == [text]:
            return self._encode_word(text)
        # A word of plain letters is a chunk of its own elsewhere, and remembered as such.
        return b"".join([self._ids[word.encode()] if word.isascii() and word.isalpha() else self._word_ids[word]
                         for word in words])

    def _encode_word(self, word: str) -> bytes:
        """Ids of one word, as _words gives it."""
        *inner, last = self.fragments(word)
        ids = array("I", [token.id for fragment in inner for token in self._inner_model.tokenize(fragment)])
        ids.extend([token.id for token in self._word_model.tokenize(last)])
        return ids.tobytes()

    def _words(self, text: str) -> list[str]:
        """Normalised words, in the letters that stand for bytes in the vocabulary."""
        if not _LATIN(text):
            return [word for word, _ in self._split(self._normalize(text))]
        if text.isascii():
            return _LATIN_WORDS(text.lower())
        return [word if word.isascii() else word.encode().decode("latin-1").translate(self._letters)
                for word in _LATIN_WORDS(unicodedata.normalize("NFC", text).lower())]

    def fragments(self, word: str) -> list[str]:
        """A word, cut between any two bytes that no token holds side by side."""
        pairs = _pairs(word)
        if self._joined.issuperset(pairs):
            return [word]
        cuts = [i for i, pair in enumerate(pairs, 1) if pair not in self._joined]
        return [word[a:b] for a, b in zip([0, *cuts], [*cuts, len(word)])]


def _pairs(letters: str) -> list[str]:
    return [a + b for a, b in zip(letters, letters[1:])]


def _byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the other bytes in
    order for the characters from U+0100.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(byte if byte in own else next(others)) for byte in range(256)]


IDLE_SECONDS = 5
_encoders: dict[str, WordBpe] = {}


def encoder(path: str) -> WordBpe:
    """The encoder of a file, shared by all tasks of a process until none has used it for IDLE_SECONDS."""
    found = _encoders.get(path)
    if found is None:
        found = _encoders[path] = WordBpe(path)
        threading.Thread(target=_give_up_when_idle, args=(path,), daemon=True).start()
    found.last_used = time.monotonic()
    return found


def _give_up_when_idle(path: str) -> None:
    while (left := _encoders[path].last_used + IDLE_SECONDS - time.monotonic()) > 0:
        time.sleep(left)
    del _encoders[path]  # a task that still holds it goes on with it
    gc.collect()  # its parts refer to each other
