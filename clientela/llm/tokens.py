"""Token ids of whole texts, with the ids of recurring words remembered."""

from __future__ import annotations

import os
import re
import sys
from array import array
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

#: Id that closes every document.
END_ID = 2
#: Words in each half of a task's memory.
MAX_WORDS = 600_000

# White space as tokenizers see it: Python also counts the separators 1C to 1F.
_CROSSING = re.compile(r" (?:[^\S\x1c-\x1f]|\Z)")
_PIECES = re.compile(r" ?[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+(?![\S\x1c-\x1f])|[^\S\x1c-\x1f]+")
_MARKS = ".,;:!?"
# Words with punctuation up to this length recur often enough to be remembered as they are.
_SHORT = 8


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, which defaults to the variable ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class _Words(dict):
    """Ids, as little-endian 32-bit integers, of words that follow ``before``.

    When full, the words become the older half of the memory, and those of
    the half before that are forgotten unless they have occurred again.
    """

    def __init__(self, encoder: TextEncoder, before: str) -> None:
        super().__init__()
        self.encoder, self.before, self.older = encoder, before, {}

    def __missing__(self, word: str) -> bytes:
        if word[-1:] in self.encoder.ends:
            core = word.rstrip(_MARKS)
            if core.isalpha():
                ids = self[core] + self.encoder.marks[word[len(core):]]
                if len(word) <= _SHORT:
                    self[word] = ids
                return ids
        if "\n" in word:
            lines = word.split("\n")
            if all(lines) and not any(c.isspace() for c in "".join(lines)):
                first, feed = self.encoder.first, self.encoder.marks["\n"]
                return self[lines[0]] + b"".join([feed + first[line] for line in lines[1:]])
        ids = self.older.get(word)
        if ids is None:
            ids = self.encoder.word(self.before, word)
        if len(self) >= MAX_WORDS:
            self.older = dict(self)
            self.clear()
        self[word] = ids
        return ids


class _Spelling(dict):
    """How the model spells each character, by code point."""

    def __init__(self, split) -> None:
        super().__init__()
        self.split = split

    def __missing__(self, code: int) -> str:
        self[code] = spelled = "".join(piece for piece, _ in self.split.pre_tokenize_str(chr(code)))
        return spelled


class _Marks(dict):
    """Ids of punctuation and line breaks."""

    def __init__(self, encoder: TextEncoder) -> None:
        super().__init__()
        self.encoder = encoder

    def __missing__(self, text: str) -> bytes:
        self[text] = ids = self.encoder.direct(text)
        return ids


def _packed(numbers: list[int]) -> bytes:
    """Little-endian unsigned 32-bit integers, whatever the machine's own order."""
    ids = array("I", numbers)
    if sys.byteorder == "big":
        ids.byteswap()
    return ids.tobytes()


class TextEncoder:
    """Encodes texts exactly as the tokenizer in a file does, adding no special tokens.

    Tokenizers of this kind never join characters across a space, nor letters
    with punctuation, so a text is encoded word by word.  A text that spells
    one of the file's added tokens, such as ``<|endoftext|>``, goes to the
    tokenizer as a whole, which gives that token its own id.
    """

    def __init__(self, path: str) -> None:
        tokenizer = Tokenizer.from_file(path)
        self._normalizer, self._split = tokenizer.normalizer, tokenizer.pre_tokenizer
        self._model, self._spelling = tokenizer.model, _Spelling(tokenizer.pre_tokenizer)
        self._whole, self._space, self.ends = tokenizer, self._spelling[32], frozenset(_MARKS)
        self._added = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
        self.keeps_space = bool(self.direct(" "))
        self.marks, self.first = _Marks(self), _Words(self, "")
        self.later = _Words(self, " ") if self.keeps_space else self.first

    def direct(self, text: str) -> bytes:
        """Ids of a text by the tokenizer's own steps, nothing remembered."""
        if self._normalizer:
            text = self._normalizer.normalize_str(text)
        return self._ids([piece for piece, _ in self._split.pre_tokenize_str(text)])

    def _ids(self, pieces: list[str]) -> bytes:
        return _packed([token.id for piece in pieces for token in self._model.tokenize(piece)])

    def word(self, before: str, word: str) -> bytes:
        """Ids of a word: letters only are one piece, whose split is known beforehand."""
        text = self._normalizer.normalize_str(word) if self._normalizer else word
        if not text.isalpha():
            return self.direct(before + word)
        spelled = text if text.isascii() else text.translate(self._spelling)
        return _packed([token.id for token in self._model.tokenize(self._space + spelled if before else spelled)])

    def __call__(self, text: str | None) -> bytes:
        """Ids of a whole text as little-endian unsigned 32-bit integers; none for null."""
        if not text:
            return b""
        for token in self._added:
            if token in text:
                return _packed(self._whole.encode(text, add_special_tokens=False).ids)
        if self.keeps_space and _CROSSING.search(text):  # a run of white space around a space
            return b"".join(map(self.first.__getitem__, _PIECES.findall(text)))
        head, *rest = text.split(" ")
        return self.first[head] + b"".join(map(self.later.__getitem__, rest))


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The encoder for a tokenizer file, one per process."""
    return TextEncoder(path)
