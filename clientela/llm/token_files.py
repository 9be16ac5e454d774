"""Token files that answer questions without being unpacked.

A file holds the ids of consecutive documents as a wavelet matrix: one plane
of bits per binary digit, each stably sorted by the digits before it.  Planes
are compressed in short blocks, and a table of the ones before each block is
stored beside them.  So the token at a place, the count of a token before a
place and the place of its n-th occurrence each take a few blocks of the file.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clientela.llm import files
from clientela.llm.tokens import END_ID, text_encoder, tokenizer_path
from clientela.session import checkpointed, work_dir
from clientela.sources.tables import read_table

#: Tokens after which a file is closed.
FILE_TOKENS = 4_000_000
#: Bytes of a plane that are compressed together and share a rank entry.
BLOCK = 8_192


class WaveletMatrix:
    """A sequence of non-negative integers as bit planes with rank support.

    ``block`` gives the bytes of a plane's block, ``before`` the ones of each
    plane before each block, and ``zeros`` the zeros of each plane.
    """

    def __init__(self, block: Callable[[int, int], np.ndarray], before: np.ndarray, zeros: np.ndarray,
                 size: int) -> None:
        self.block, self.before, self.zeros, self.size = block, before, zeros, size

    @classmethod
    def build(cls, values: np.ndarray) -> WaveletMatrix:
        """From an array of non-negative integers."""
        digits = max(int(values.max(initial=0)).bit_length(), 1)
        values = values.astype(np.uint16 if digits <= 16 else np.uint32)
        planes = np.zeros((digits, -(-max(len(values), 1) // (8 * BLOCK)), BLOCK), np.uint8)
        zeros = np.zeros(digits, np.int64)
        for plane, digit in enumerate(reversed(range(digits))):
            bits = (values >> digit & 1).astype(bool)
            packed = np.packbits(bits)
            planes[plane].reshape(-1)[:len(packed)] = packed
            low, high = np.flatnonzero(~bits), np.flatnonzero(bits)
            values, zeros[plane] = np.concatenate([values[low], values[high]]), len(low)
        ones = np.bitwise_count(planes.view(np.uint64)).sum(2, dtype=np.int64)
        return cls(lambda plane, block: planes[plane, block], np.pad(np.cumsum(ones, 1), ((0, 0), (1, 0))),
                   zeros, len(values))

    def _ones(self, plane: int, place: int) -> int:
        """Ones of a plane before ``place``."""
        block, inside = divmod(place, 8 * BLOCK)
        ones = int(self.before[plane, block])
        if inside:
            byte, bit = divmod(inside, 8)
            data = self.block(plane, block)
            ones += int(np.bitwise_count(data[:byte]).sum(dtype=np.int64))
            ones += (int(data[byte]) >> (8 - bit)).bit_count() if bit else 0
        return ones

    def __getitem__(self, place: int) -> int:
        """The value at ``place``."""
        value = 0
        for plane, zeros in enumerate(self.zeros):
            block, inside = divmod(place, 8 * BLOCK)
            bit = int(self.block(plane, block)[inside // 8]) >> (7 - inside % 8) & 1
            ones = self._ones(plane, place)
            place = int(zeros) + ones if bit else place - ones
            value = value << 1 | bit
        return value

    def _path(self, value: int, place: int) -> tuple[int, int]:
        """Where a value's run begins below the last plane, and its length before ``place``."""
        begin = 0
        for plane, zeros in enumerate(self.zeros):
            low, high = self._ones(plane, begin), self._ones(plane, place)
            if value >> (len(self.zeros) - 1 - plane) & 1:
                begin, place = int(zeros) + low, int(zeros) + high
            else:
                begin, place = begin - low, place - high
        return begin, place - begin

    def count(self, value: int, place: int | None = None) -> int:
        """Occurrences of ``value`` before ``place``, by default in the whole sequence."""
        if value >> len(self.zeros):
            return 0
        return self._path(value, self.size if place is None else place)[1]

    def find(self, value: int, number: int) -> int:
        """Place of the occurrence with this number, counted from 0; -1 if there is none."""
        if not 0 <= number < self.count(value):
            return -1
        place = self._path(value, 0)[0] + number
        for plane in reversed(range(len(self.zeros))):
            bit = value >> (len(self.zeros) - 1 - plane) & 1
            place = self._select(plane, bit, place - int(self.zeros[plane]) * bit)
        return place

    def _select(self, plane: int, bit: int, number: int) -> int:
        """Place of the ``number``-th zero or one of a plane: its block by rank, then inside it."""
        ones = self.before[plane]
        ranks = ones if bit else 8 * BLOCK * np.arange(len(ones)) - ones
        block = int(np.searchsorted(ranks, number, "right")) - 1
        inside = np.flatnonzero(np.unpackbits(self.block(plane, block)) == bit)[number - int(ranks[block])]
        return 8 * BLOCK * block + int(inside)

    def values(self) -> np.ndarray:
        """The whole sequence."""
        values = np.zeros(self.size, np.uint16 if len(self.zeros) <= 16 else np.uint32)
        for plane in reversed(range(len(self.zeros))):
            packed = np.concatenate([self.block(plane, k) for k in range(self.before.shape[1] - 1)])
            bits = np.unpackbits(packed, count=self.size).astype(bool)
            above = np.empty_like(values)
            above[np.flatnonzero(~bits)] = values[:self.zeros[plane]]
            digit = values.dtype.type(1 << (len(self.zeros) - 1 - plane))
            above[np.flatnonzero(bits)] = values[self.zeros[plane]:] | digit
            values = above
        return values


def save_tokens(path: str, tokens: np.ndarray, doc_ids: list, lengths: list[int]) -> None:
    """Write one file: the wavelet matrix, the documents' ids (null allowed) and lengths.

    The file starts with the size of its index.  The index holds everything
    but the planes, and where each of their blocks begins after it.
    """
    matrix, index, compress = WaveletMatrix.build(tokens), io.BytesIO(), zstandard.ZstdCompressor(1).compress
    blocks = [compress(matrix.block(plane, block).data) for plane in range(len(matrix.zeros))
              for block in range(matrix.before.shape[1] - 1)]
    np.savez(index, begins=np.cumsum([0, *map(len, blocks)]), before=matrix.before, zeros=matrix.zeros,
             size=matrix.size, lengths=lengths, doc_ids=[0 if d is None else d for d in doc_ids],
             known=[d is not None for d in doc_ids])
    packed = compress(index.getvalue())
    with files.create(path) as out:
        out.write(len(packed).to_bytes(8, "little") + packed)
        out.write(b"".join(blocks))


def load_tokens(path: str, whole: bool = False) -> tuple[WaveletMatrix, list, np.ndarray]:
    """Matrix, document ids and document lengths of one file.

    The matrix reads a block when a question needs it, or everything at once
    if the ``whole`` file is wanted.
    """
    source = files.random_access(path, whole)
    end = 8 + int.from_bytes(source.read_at(8, 0), "little")
    index = np.load(io.BytesIO(zstandard.decompress(source.read_at(end - 8, 8))))
    begins, before = index["begins"], index["before"]
    unpack = zstandard.ZstdDecompressor().decompress

    def block(plane: int, number: int) -> np.ndarray:
        at = plane * (before.shape[1] - 1) + number
        return np.frombuffer(unpack(source.read_at(int(begins[at + 1] - begins[at]), end + int(begins[at]))), np.uint8)

    ids = [int(d) if known else None for d, known in zip(index["doc_ids"], index["known"])]
    return (WaveletMatrix(block if whole else lru_cache(64)(block), before, index["zeros"], int(index["size"])),
            ids, index["lengths"])


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID,
                      file_tokens: int = FILE_TOKENS) -> DataFrame:
    """Encode all documents in ascending ``doc_id`` order; returns the list of files.

    Each row ``(path, start, tokens)`` names a file and how many tokens all
    files before it hold.  Only listed files count: a repeated task leaves
    others behind.  Null texts count as empty, null ids come first, and every
    document ends with ``end_id``.
    """
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, end = text_encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        task, number, ids, parts = TaskContext.get().partitionId(), 0, [], []

        def close() -> pd.DataFrame:
            path, lengths = files.new_file(folder, ".tokens"), [len(p) // 4 for p in parts]
            save_tokens(path, np.frombuffer(b"".join(parts), "<u4"), ids, lengths)
            return pd.DataFrame({"task": [task], "number": [number], "path": [path], "tokens": [sum(lengths)]})

        size = 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype(object), batch["text"]):
                ids.append(None if pd.isna(doc_id) else int(doc_id))
                parts.append(encode(text) + end)
                size += len(parts[-1]) // 4
                if size >= file_tokens:
                    yield close()
                    number, ids, parts, size = number + 1, [], [], 0
        if ids:
            yield close()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
    listed = checkpointed(ordered.sortWithinPartitions("doc_id", "text").mapInPandas(
        write, "task int, number int, path string, tokens long"))
    before = Window.orderBy("task", "number").rowsBetween(Window.unboundedPreceding, -1)
    return listed.select("path", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"), "tokens")


def read_token_files(listed: DataFrame) -> DataFrame:
    """Documents of the listed files: ``(doc_id, start, n_tokens, ids)``.

    ``start`` counts the tokens of all documents before; ``ids`` are
    little-endian unsigned 32-bit integers.
    """
    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start in zip(batch["path"], batch["start"]):
                matrix, doc_ids, lengths = load_tokens(path, whole=True)
                data, ends = matrix.values().astype("<u4").tobytes(), np.cumsum(lengths)
                yield pd.DataFrame({
                    "doc_id": pd.array(doc_ids, "Int64"), "start": start + ends - lengths, "n_tokens": lengths,
                    "ids": [data[4 * (e - n):4 * e] for e, n in zip(ends, lengths)]})

    return listed.repartition(max(listed.count(), 1)).mapInPandas(
        unpack, "doc_id long, start long, n_tokens long, ids binary")


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files and read them back: place, size and checksum of each."""
    listed = write_token_files(read_table(spark, data_dir, "documents"), work_dir(spark, "tokens"),
                               tokenizer_path("byte_bpe_50k.json"))
    return read_token_files(listed).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
