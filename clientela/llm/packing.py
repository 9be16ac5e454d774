"""Packing documents into full training sequences of several lengths.

Every sequence is a window whose size is a power of two.  Documents are routed
by length to the smallest window that holds them; each window is opened by a
document of its own tier and its gap is filled with shorter ones, cut only
where nothing fits.  Windows of every size are then dealt evenly over steps.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientela.llm.tokens import END_ID, text_encoder, tokenizer_path
from clientela.sources.tables import read_table

#: Largest window, and the smallest that is opened while there is more to pack.
LONGEST, SHORTEST = 4096, 512
#: Tokens packed together in a task, and tokens per training step.
BUFFER_TOKENS, STEP_TOKENS = 4_000_000, 262_144

PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long, window int, step long")


def pack_lengths(lengths: list[int], longest: int = LONGEST,
                 shortest: int = SHORTEST) -> tuple[list[tuple[int, int, int, int, int]], list[int]]:
    """Pack documents of these lengths into completely full windows.

    Returns pieces ``(document, start, length, sequence, offset)`` and the size
    of every sequence.  The last tokens, fewer than ``shortest``, go to ever
    smaller windows, so nothing is padded.
    """
    pieces, windows, pool = [], [], []
    for doc, length in enumerate(lengths):
        start = 0
        while length - start >= longest:
            pieces.append((doc, start, longest, len(windows), 0))
            windows.append(longest)
            start += longest
        if length > start:
            pool.append((length - start, doc, start))
    pool.sort()
    left, size = sum(p[0] for p in pool), longest
    while left:
        if left < size or size > shortest and pool[-1][0] <= size // 2:
            size //= 2
            continue
        gap = size
        while gap:
            at = bisect_right(pool, (gap, len(lengths), 0)) - 1
            length, doc, start = pool.pop(max(at, 0))
            used = min(length, gap)
            pieces.append((doc, start, used, len(windows), size - gap))
            if used < length:
                insort(pool, (length - used, doc, start + used))
            gap -= used
        windows.append(size)
        left -= size
    return pieces, windows


def deal_steps(windows: list[int], step_tokens: int = STEP_TOKENS) -> list[int]:
    """A step for every window: steps differ by at most one window of each size."""
    steps, dealt = max(round(sum(windows) / step_tokens), 1), {}
    out = []
    for size in windows:
        dealt[size] = dealt.get(size, -1) + 1
        out.append(dealt[size] % steps)
    return out


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = END_ID, longest: int = LONGEST,
                   shortest: int = SHORTEST, buffer_tokens: int = BUFFER_TOKENS) -> DataFrame:
    """Pieces of all documents in their training sequences, with their token ids.

    Each task packs its own documents, some millions of tokens at a time.
    ``ids`` are little-endian unsigned 32-bit integers; ``window`` is the size
    of the sequence and ``step`` the training step it belongs to.  Null texts
    count as empty and consist of ``end_id`` alone.
    """
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, end = text_encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        sequence = step = TaskContext.get().partitionId() << 32
        ids, texts, size = [], [], 0

        def flush() -> pd.DataFrame:
            nonlocal sequence, step
            lengths = [len(t) // 4 for t in texts]
            pieces, windows = pack_lengths(lengths, longest, shortest)
            steps = deal_steps(windows)
            doc, start, length, order, offset = (np.array(c, np.int64) for c in zip(*pieces))
            out = pd.DataFrame({
                "doc_id": pd.array(ids, "Int64")[doc], "start": start, "length": length,
                "ids": [texts[d][4 * s:4 * (s + n)] for d, s, n in zip(doc, start, length)],
                "doc_tokens": np.array(lengths)[doc], "sequence_id": sequence + order, "offset": offset,
                "window": np.array(windows)[order], "step": step + np.array(steps)[order]})
            sequence, step = sequence + len(windows), step + max(steps) + 1
            return out

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype(object), batch["text"]):
                ids.append(None if pd.isna(doc_id) else int(doc_id))
                texts.append(encode(text) + end)
                size += len(texts[-1]) // 4
                if size >= buffer_tokens:
                    yield flush()
                    ids, texts, size = [], [], 0
        if ids:
            yield flush()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(pack, PIECES)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in the training sequences, with a checksum."""
    packed = pack_documents(read_table(spark, data_dir, "documents"), tokenizer_path("word_bpe_49k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "window", "step")
