"""Finding benchmark items in training text.

Test items form an inverted index with BM25 weights, scaled so that an item
scores 1 against itself.  Every passage of every document queries it by
block-max WAND: bounds per block of items rule out most of the index, and
inside the remaining blocks a pivot skips items that cannot reach the
threshold.  Each hit is then verified by the word shingles of its question and
of its answer.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clientela.sources.tables import read_table

#: Least scaled BM25 score of a hit; an item copied whole scores 1.
LEAST_SCORE = 0.6
#: Words per shingle; least share of an item's shingles in the passage, and of either half's.
SHINGLE_WORDS, LEAST_OVERLAP, LEAST_HALF = 5, 0.8, 0.5
#: Items per block of the index, and items per index; more items make further indexes.
BLOCK_ITEMS, INDEX_ITEMS = 8, 20_000
_K1, _B = 1.2, 0.75
_WORD = re.compile(r"\w+")
#: Words of documents that are bounded together.
_BATCH_WORDS = 400_000

LEAKS = ("array<struct<item_id:long,passage_start:int,score:double,"
         "question_overlap:double,answer_overlap:double>>")


def words_of(text: str | None) -> list[str]:
    """Lower-case words of a text."""
    return _WORD.findall((text or "").lower())


def _shingles(words: list[str]) -> set[tuple[str, ...]]:
    return {tuple(words[k:k + SHINGLE_WORDS]) for k in range(max(len(words) - SHINGLE_WORDS + 1, 1))}


class ItemIndex:
    """Inverted index of items ``(item_id, question, answer)``; items without words are left out."""

    def __init__(self, items: list[tuple[int, str, str]]) -> None:
        split = [(i, words_of(q), words_of(a)) for i, q, a in items]
        self.items = [(i, [_shingles(part) for part in (q, a) if part] if q or a else [], len(q) > 0, len(a) > 0)
                      for i, q, a in split if q or a]
        texts = [q + a for _, q, a in split if q or a]
        self.longest = max(map(len, texts), default=0)
        counts = [Counter(t) for t in texts]
        spread = Counter(w for c in counts for w in c)
        self.terms = {w: k for k, w in enumerate(spread)}
        mean = sum(map(len, texts)) / max(len(texts), 1)
        postings: list[list[tuple[int, float]]] = [[] for _ in self.terms]
        for item, count in enumerate(counts):
            long = _K1 * (1 - _B + _B * len(texts[item]) / mean)
            impact = {w: np.log1p((len(texts) - spread[w] + 0.5) / (spread[w] + 0.5)) * n * (_K1 + 1) / (n + long)
                      for w, n in count.items()}
            whole = sum(impact.values())
            for w, x in impact.items():
                postings[self.terms[w]].append((item, x / whole))
        self.postings = postings
        # Per term, the blocks it occurs in and its largest weight there.
        blocks = [sorted({i // BLOCK_ITEMS for i, _ in p}) for p in postings]
        self.first = np.cumsum([0, *map(len, blocks)])
        self.block = np.array([b for bs in blocks for b in bs], np.int64)
        self.most = np.array([max(x for i, x in p if i // BLOCK_ITEMS == b)
                              for p, bs in zip(postings, blocks) for b in bs])
        self.blocks = -(-len(texts) // BLOCK_ITEMS)

    def live_blocks(self, passage: np.ndarray, term: np.ndarray, passages: int) -> list[tuple[int, int]]:
        """Passages and blocks whose summed largest weights reach the threshold.

        ``passage`` and ``term`` are parallel: the distinct terms of each passage.
        """
        counts = self.first[term + 1] - self.first[term]
        ends = np.cumsum(counts)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.first[term] - (ends - counts), counts)
        bounds = np.bincount(np.repeat(passage, counts) * self.blocks + self.block[at], self.most[at],
                             passages * self.blocks)
        return [divmod(int(k), self.blocks) for k in np.flatnonzero(bounds >= LEAST_SCORE - 1e-9)]

    def search_block(self, terms: np.ndarray, block: int) -> list[tuple[int, float]]:
        """Items of one block that reach the threshold, with their scores, by WAND."""
        low, high = block * BLOCK_ITEMS, (block + 1) * BLOCK_ITEMS
        cursors = []
        for term in terms.tolist():
            own = [p for p in self.postings[term] if low <= p[0] < high]
            if own:
                cursors.append([own[0][0], 0, own, max(x for _, x in own)])
        hits = []
        while cursors:
            cursors.sort(key=lambda c: c[0])
            bound, pivot = 0.0, None
            for item, _, _, most in cursors:
                bound += most
                if bound >= LEAST_SCORE - 1e-9:
                    pivot = item
                    break
            if pivot is None:
                break
            if cursors[0][0] == pivot:
                score = sum(c[2][c[1]][1] for c in cursors if c[0] == pivot)
                if score >= LEAST_SCORE - 1e-9:
                    hits.append((pivot, score))
                pivot += 1
            for cursor in cursors:
                while cursor[1] < len(cursor[2]) and cursor[2][cursor[1]][0] < pivot:
                    cursor[1] += 1
                cursor[0] = cursor[2][cursor[1]][0] if cursor[1] < len(cursor[2]) else -1
            cursors = [c for c in cursors if c[0] >= 0]
        return hits

    def overlap(self, item: int, passage: set[tuple[str, ...]], words: list[str]) -> tuple[float, float] | None:
        """Shares of the question's and answer's shingles in a passage, or None if they are too few."""
        _, parts, has_question, has_answer = self.items[item]
        found = []
        for part in parts:
            size = len(next(iter(part)))
            own = passage if size == SHINGLE_WORDS else {tuple(words[k:k + size]) for k in range(len(words))}
            found.append(len(part & own))
        sizes = [len(p) for p in parts]
        shares = [n / m for n, m in zip(found, sizes)]
        if sum(found) < LEAST_OVERLAP * sum(sizes) or min(shares) < LEAST_HALF:
            return None
        return shares[0] if has_question else 1.0, shares[-1] if has_answer else 1.0

    def find_leaks(self, texts: list[str | None]) -> list[list[tuple[int, int, float, float, float]]]:
        """For each text its leaked items: id, first word of the passage, score and overlaps.

        Passages are twice as long as the longest item and overlap by half, so
        every copy lies within one; an item is reported once per text, from
        the passage that holds most of it.
        """
        leaks: list[list] = [[] for _ in texts]
        if not self.items:
            return leaks
        start = 0
        while start < len(texts):
            batch, size = [], 0
            while start + len(batch) < len(texts) and size < _BATCH_WORDS:
                batch.append(words_of(texts[start + len(batch)]))
                size += len(batch[-1])
            self._search(batch, leaks, start)
            start += len(batch)
        return leaks

    def _search(self, batch: list[list[str]], leaks: list[list], shift: int) -> None:
        stride, get, many = self.longest, self.terms.get, len(self.terms)
        term = np.array([get(w, -1) for words in batch for w in words], np.int64)
        lengths = np.array([len(words) for words in batch])
        cells = -(-lengths // stride)
        begin = np.cumsum(cells) - cells
        place = np.arange(len(term)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        cell = np.repeat(begin, lengths) + place // stride
        known = term >= 0
        term, cell, place = term[known], cell[known], place[known]
        later = place >= stride  # a word lies in the passage that begins in its cell and in the one before
        keys = np.unique(np.concatenate([cell * many + term, (cell[later] - 1) * many + term[later]]))
        passage, term = np.divmod(keys, many)
        edges, doc_of = np.searchsorted(passage, np.arange(cells.sum() + 1)), np.repeat(np.arange(len(batch)), cells)
        best: dict[tuple[int, int], tuple] = {}
        seen, shingles, own = -1, set(), []
        for number, block in self.live_blocks(passage, term, int(cells.sum())):
            for item, score in self.search_block(term[edges[number]:edges[number + 1]], block):
                doc = int(doc_of[number])
                first = int(number - begin[doc]) * stride
                if number != seen:
                    own = batch[doc][first:first + 2 * stride]
                    seen, shingles = number, _shingles(own)
                shares = self.overlap(item, shingles, own)
                if shares and sum(shares) > sum(best.get((doc, item), (0, 0, 0, 0))[2:]):
                    best[doc, item] = (first, score, *shares)
        for (doc, item), (first, score, question, answer) in sorted(best.items()):
            leaks[shift + doc].append((self.items[item][0], first, float(score), question, answer))


def halves(text: Column | str) -> tuple[Column, Column]:
    """Question and answer for items that are one text: its first and its second half of words."""
    words = F.split(F.trim(F.coalesce(text if isinstance(text, Column) else F.col(text), F.lit(""))), r"\s+")
    half = F.ceil(F.size(words) / 2).cast("int")
    return (F.array_join(F.slice(words, 1, half), " "),
            F.array_join(F.slice(words, half + 1, F.size(words)), " "))


def leaked_items(text: Column | str, items: DataFrame) -> Column:
    """Column with the benchmark items found in ``text``; empty for clean and null texts.

    ``items`` has ``item_id``, ``question`` and ``answer``.  They are sent to the
    tasks in indexes of ``INDEX_ITEMS`` at most, each of which every text queries.
    """
    numbered = items.select(F.col("item_id").cast("long"), "question", "answer").distinct()
    groups = -(-numbered.count() // INDEX_ITEMS)
    found = []
    for group in range(groups):
        own = numbered.filter(F.expr(f"pmod(xxhash64(item_id, question, answer), {groups}) = {group}"))
        index = ItemIndex([tuple(r) for r in own.orderBy("item_id", "question", "answer").collect()])
        found.append(_search_column(text, index))
    return F.concat(*found) if found else F.array().cast(LEAKS)


def _search_column(text: Column | str, index: ItemIndex) -> Column:
    names = ("item_id", "passage_start", "score", "question_overlap", "answer_overlap")

    @F.pandas_udf(LEAKS)
    def leaks(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(names, x)) for x in own] for own in index.find_leaks(list(texts))],
                         dtype=object)

    return leaks(text)


def benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``benchmark`` table as questions and answers."""
    question, answer = halves("text")
    return read_table(spark, data_dir, "benchmark").select(
        "item_id", question.alias("question"), answer.alias("answer"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, once per item, with score and overlaps."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    leaks = docs.select("doc_id", F.explode(leaked_items("text", benchmark_items(spark, data_dir))).alias("leak"))
    return leaks.select("doc_id", "leak.*")
