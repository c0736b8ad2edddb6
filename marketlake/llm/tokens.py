"""Token ids of whole texts by the ``tokenizers`` library, with a bounded cache of words.

A byte-level BPE tokenizer never joins the two sides of a single space between two visible
characters: the space opens the next piece. Texts are therefore cut at those spaces, each
new word is encoded once by the library, and a text's ids are the joined ids of its words.
That equals encoding the whole text (tests compare both) at several times the speed.
Tokenizers of any other kind encode whole texts.
"""

from __future__ import annotations

import json
import re
from array import array
from codecs import charmap_decode

import numpy as np

_SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")
# Marks that end many words; behind a letter they are always a piece of their own.
_MARKS = ".,;:!?*#$%&|"


def _byte_characters() -> str:
    """The characters by which byte-level vocabularies write the bytes 0 to 255.

    Visible Latin-1 characters stand for themselves, the other bytes, in ascending order, for
    the characters from 256 on.
    """
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in visible]
    written = {b: 256 + k for k, b in enumerate(others)}
    return "".join(chr(written.get(b, b)) for b in range(256))


class _Spaced(Exception):
    """White-space characters meet, so the words around them don't stand alone."""


class _Words(dict):
    """Ids of words, each learned when it is first asked for. ``space`` stands before them.

    Once the cache holds ``most`` words it ages: words that come up again move to the new
    one, the others are dropped when that is full.
    """

    def __init__(self, tokenizer, number: str, space: str, most: int, starts: _Words | None):
        super().__init__()
        self.tokenizer, self.model, self.number = tokenizer, tokenizer.model, number
        self.space, self.most, self.older = space, most, {}
        self.characters = _byte_characters()
        self.before = self.written(space)
        self.new_line = self.whole("\n")
        self.starts = self if starts is None else starts  # words without a space before them

    def written(self, text: str) -> str:
        return charmap_decode(text.encode(), "strict", self.characters)[0]

    def age(self) -> None:
        if len(self) > self.most:
            self.older = dict(self)
            self.clear()

    def __missing__(self, word: str) -> bytes:
        found = self.older.get(word)
        if found is None:
            found = self._learn(word)
        self[word] = found
        return found

    def _learn(self, word: str) -> bytes:
        if word.isalpha():  # one piece, which the model takes as it is
            raw = self.before + (word if word.isascii() else self.written(word))
            return array(self.number, [x.id for x in self.model.tokenize(raw)]).tobytes()
        if not word or word[0].isspace() or word[-1].isspace():
            raise _Spaced
        stem = word.rstrip(_MARKS)
        if stem != word and stem.isalpha():
            return self[stem] + self.starts[word[len(stem) :]]
        line, found, rest = word.partition("\n")
        if found and not line[-1].isspace() and not rest[0].isspace():
            return self[line] + self.new_line + self.starts[rest]
        return self.whole(self.space + word)

    def whole(self, text: str) -> bytes:
        found = self.tokenizer.encode(text, add_special_tokens=False).ids
        return array(self.number, found).tobytes()


class TextEncoder:
    """Encodes texts with the tokenizer file at ``path``; ids come as numbers of ``dtype``.

    ``cached_words`` bounds the cache. A text that contains the string of a special token gets
    its id there, as the library gives it; such a text is encoded whole.
    """

    def __init__(self, path: str, dtype: str = "<u4", cached_words: int = 1_000_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        if self.tokenizer.get_vocab_size() - 1 > np.iinfo(dtype).max:
            raise ValueError(f"the ids of {path} don't fit {dtype}")
        settings = json.loads(self.tokenizer.to_str())
        pre = settings["pre_tokenizer"] or {}
        self.by_word = (
            settings["normalizer"] is None
            and pre.get("type") == "ByteLevel"
            and pre.get("use_regex", True)
            and not pre.get("add_prefix_space", True)
        )
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        number = np.dtype(dtype).char
        self.starts = _Words(self.tokenizer, number, "", cached_words // 8, None)
        self.words = _Words(self.tokenizer, number, " ", cached_words // 2, self.starts)

    def encode(self, text: str) -> bytes:
        if not self.by_word or any(token in text for token in self.special):
            return self.starts.whole(text)
        self.starts.age()
        self.words.age()
        if not text:
            return b""
        first, *words = text.split(" ")
        try:
            return self.starts[first] + b"".join(map(self.words.__getitem__, words))
        except _Spaced:
            first, *words = _SINGLE_SPACE.split(text)
        return self.starts.whole(first) + b"".join(
            self.words[w] if w.isalpha() else self.words.whole(f" {w}") for w in words
        )
