"""Exact SentencePiece ids of whole texts, by matching instead of merging.

A merging model splits a text in one way only, and that split is the only one
in which every two neighbouring pieces stay apart when they alone are merged
again.  So the longest piece at each place is tried first, found by an
Aho-Corasick automaton; a piece that doesn't get on with the one before gives
way to the next shorter one; and a place from which no piece leads on is marked
in a bitfield and never tried again.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Callable, Iterable
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from clientela.llm.tokens import tokenizer_path
from clientela.sources.tables import read_table

#: Stands for a space inside pieces.
SPACE = "▁"
#: Words and pairs of pieces that a process remembers, and the longest word that it does.
MAX_WORDS, MAX_PAIRS, LONGEST_WORD = 500_000, 1_000_000, 40

_MARKS, _LETTER = ".,;:!?|\n", r"[^\W\d_]"


def _word_pattern(pieces: Iterable[str]) -> re.Pattern[str]:
    """Cuts a text where no piece crosses: before spaces, and between letters and most marks."""
    joined = {pair for piece in pieces for pair in zip(piece, piece[1:])}
    if any(right == SPACE != left for left, right in joined):
        raise ValueError("a piece of this model crosses the space between two words")
    taken = {mark for pair in joined for mark, other in (pair, pair[::-1]) if other.isalpha()}
    marks = "".join(mark for mark in _MARKS if mark not in taken) or SPACE
    return re.compile(f"{SPACE}*+{_LETTER}++(?=[{marks}])|[{marks}]++(?={_LETTER})|{SPACE}+[^{SPACE}]*|[^{SPACE}]+")


class _Memory(dict):
    """Ids of words.  When full, words that don't occur again are forgotten."""

    def __init__(self, encode: Callable[[str], list[int]]) -> None:
        super().__init__()
        self.encode, self.older = encode, {}

    def __missing__(self, word: str) -> list[int]:
        ids = self.older.get(word) or self.encode(word)
        if len(word) <= LONGEST_WORD:
            if len(self) >= MAX_WORDS:
                self.older = dict(self)
                self.clear()
            self[word] = ids
        return ids


class PieceEncoder:
    """Encodes texts exactly as a merging (BPE) SentencePiece model does, without sampling."""

    def __init__(self, path: str) -> None:
        self.model = model = SentencePieceProcessor(model_file=path)
        special = {k for k in range(len(model)) if model.is_control(k) or model.is_unknown(k) or model.is_byte(k)}
        self.ids = {model.id_to_piece(k): k for k in range(len(model)) if k not in special}
        self.cut = _word_pattern(self.ids).findall
        self.scores = {piece: model.get_score(k) for piece, k in self.ids.items()}
        self.names = [str(k) for k in range(len(model))]
        self.bytes = [model.piece_to_id(f"<0x{k:02X}>") for k in range(256)]
        self.automaton = ahocorasick.Automaton()
        self.shorter: dict[str, str | None] = {}
        for piece in self.ids:
            self.automaton.add_word(piece, (len(piece), piece))
            self.shorter[piece] = next((piece[:k] for k in range(len(piece) - 1, 0, -1) if piece[:k] in self.ids), None)
        self.automaton.make_automaton()
        self.pairs: dict[tuple[str, str], bool] = {}
        self.words = _Memory(self.word)

    def merged(self, text: str) -> list[str]:
        """Pieces of a short text by merging its best neighbours, the leftmost of equals, until none merge."""
        parts: list[str | None] = list(text)
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        queue: list[tuple[float, int, int, str]] = []

        def offer(left: int, right: int) -> None:
            if left >= 0 and right < len(parts):
                piece = parts[left] + parts[right]
                if piece in self.scores:
                    heapq.heappush(queue, (-self.scores[piece], left, right, piece))

        for left in range(len(parts) - 1):
            offer(left, left + 1)
        while queue:
            _, left, right, piece = heapq.heappop(queue)
            if parts[left] is None or parts[right] is None or parts[left] + parts[right] != piece:
                continue
            parts[left], parts[right] = piece, None
            after[left] = after[right]
            if after[right] < len(parts):
                before[after[right]] = left
            offer(before[left], left)
            offer(left, after[left])
        return [part for part in parts if part is not None]

    def compatible(self, left: str, right: str) -> bool:
        """Whether two pieces stay as they are when their characters are merged anew; remembered."""
        if len(self.pairs) >= MAX_PAIRS:
            self.pairs.clear()
        self.pairs[left, right] = fits = self.merged(left + right) == [left, right]
        return fits

    def split(self, text: str) -> list[str]:
        """The pieces of a text whose characters are all pieces."""
        longest: list[str] = [""] * len(text)
        for end, (size, piece) in self.automaton.iter(text):
            longest[end + 1 - size] = piece  # matches come by their end, so the last one is the longest
        pieces, place, last, end = [], 0, None, len(text)
        failed, pairs, shorter = bytearray(end // 8 + 1), self.pairs, self.shorter
        piece: str | None = longest[0] if text else None
        while place < end:
            while piece:
                after = place + len(piece)
                if not failed[after >> 3] >> (after & 7) & 1:
                    fits = last is None or pairs.get((last, piece))
                    if self.compatible(last, piece) if fits is None else fits:
                        break
                piece = shorter[piece]
            if piece:
                pieces.append(piece)
                place, last = after, piece
                piece = longest[place] if place < end else None
            else:
                failed[place >> 3] |= 1 << (place & 7)
                dropped = pieces.pop()
                place, last = place - len(dropped), pieces[-1] if pieces else None
                piece = shorter[dropped]
        return pieces

    def word(self, word: str) -> list[int]:
        """Ids of a word: characters without a piece become bytes, which nothing merges with."""
        ids, start = [], 0
        for place, char in enumerate(word):
            if char not in self.ids:
                ids += [self.ids[p] for p in self.split(word[start:place])]
                ids += [self.bytes[b] for b in char.encode()]
                start = place + 1
        return ids + [self.ids[p] for p in self.split(word[start:])]

    def __call__(self, text: str | None) -> list[int]:
        """Ids of a whole text without an end; none for null or empty."""
        words = self.cut(self.model.normalize(text)) if text else ()
        return list(chain.from_iterable(map(self.words.__getitem__, words)))


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    """The encoder for a model file, one per process."""
    return PieceEncoder(path)


ENCODED = (T.StructType().add("n_tokens", T.LongType()).add("ids_sha256", T.StringType())
           .add("decoded_sha256", T.StringType()))


def encode_pieces(text: str | Column, model: str, end: bool = True) -> Column:
    """Ids of a text column, an array of integers, closed by the model's end id if wanted."""
    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def encode(texts: pd.Series) -> pd.Series:
        encoder = piece_encoder(model)
        last = [encoder.model.eos_id()] if end else []
        return pd.Series([np.array(encoder(text) + last, np.int32) for text in texts], dtype=object)

    return encode(text)


def decode_pieces(ids: str | Column, model: str) -> Column:
    """Texts of a column of ids; an end id leaves no trace, null gives an empty text."""
    @F.pandas_udf(T.StringType())
    def decode(rows: pd.Series) -> pd.Series:
        decoder = piece_encoder(model).model
        return pd.Series([decoder.decode([] if row is None else row.tolist()) for row in rows], dtype=object)

    return decode(ids)


def encoding_report(docs: DataFrame, model: str) -> DataFrame:
    """Number of ids of every document, with checksums of the ids and of the text that they decode to.

    Each row gives one row; a null or empty text has the end id alone.
    """
    @F.pandas_udf(ENCODED)
    def report(texts: pd.Series) -> pd.DataFrame:
        encoder = piece_encoder(model)
        names, last = encoder.names, encoder.model.eos_id()
        rows = []
        for text in texts:
            ids = [*encoder(text), last]
            rows.append((len(ids), sha256(" ".join([names[k] for k in ids]).encode()).hexdigest(),
                         sha256(encoder.model.decode(ids).encode()).hexdigest()))
        return pd.DataFrame(rows, columns=ENCODED.names)

    return docs.select("doc_id", report("text").alias("encoded")).select("doc_id", "encoded.*")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents into SentencePiece ids and decode them again."""
    return encoding_report(read_table(spark, data_dir, "documents"), tokenizer_path("piece_bpe_32k.model"))
