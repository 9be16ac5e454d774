"""Near-duplicate documents by the bit distance of their SimHash fingerprints.

Distinct fingerprints are cut into tiles by their population count.  Two
fingerprints within a few bits have population counts within as many, so only
tiles that close meet; inside a pair of tiles numpy compares everything by
exclusive-or and bit counts.  No candidate is guessed or capped.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientela.llm.components import connected_components
from clientela.session import checkpointed
from clientela.sources.tables import read_table

#: Words per shingle and the largest number of differing bits that links two texts.
SHINGLE_WORDS = 3
RADIUS = 3
#: Fingerprints per tile; a task holds two tiles.
TILE = 32_768

_HASH = partial(xxhash.xxh64_intdigest, seed=42)
_BLOCK = 100_000


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit fingerprint of a whole text: a bit is set if most shingle hashes set it.

    Letters A-Z are lower-cased and words are split at ASCII white space.  A
    text shorter than a shingle is one shingle; one without words gives 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    many = max(len(words) - shingle_words + 1, 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, many, _BLOCK):
        part = words[start:min(start + _BLOCK, many) + shingle_words - 1]
        shingles = map(b" ".join, zip(*(part[k:] for k in range(min(shingle_words, len(words))))))
        hashes = np.fromiter(map(_HASH, shingles), np.uint64)
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > many, bitorder="little").view("<u8")[0])


def _merge(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Join the groups of each pair; ``roots`` gives every item's first group member."""
    while True:
        a, b = roots[left], roots[right]
        if (a == b).all():
            return roots
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots = roots[roots]


def group_tiles(left: np.ndarray, right: np.ndarray | None, radius: int = RADIUS,
                block: int = 256) -> tuple[np.ndarray, np.ndarray]:
    """Link fingerprints of two tiles (or within one) that differ in ``radius`` bits at most.

    Returns pairs (fingerprint, first member of its group): as many as there
    are linked fingerprints, however many pairs are close.  Blocks of rows are
    skipped when the population counts of their 16-bit quarters are too far
    apart.
    """
    def prepared(prints):
        quarters = np.bitwise_count(prints.astype("<u8").view("<u2").reshape(-1, 4)).astype(np.int16)
        order = np.lexsort(quarters.T)
        starts = np.arange(0, len(prints), block)
        quarters = quarters[order]
        return (prints[order], np.minimum.reduceat(quarters, starts), np.maximum.reduceat(quarters, starts))

    a, a_low, a_high = prepared(left)
    b, b_low, b_high = (a, a_low, a_high) if right is None else prepared(right)
    shift = 0 if right is None else len(a)
    roots = np.arange(len(a) + (0 if right is None else len(b)))
    for i in range(len(a_low)):
        gap = np.maximum(np.maximum(a_low[i] - b_high, b_low - a_high[i]), 0).sum(1)
        own = a[i * block:(i + 1) * block, None]
        for j in np.flatnonzero(gap <= radius):
            if right is None and j < i:
                continue
            near = np.bitwise_count(own ^ b[j * block:(j + 1) * block]) <= radius
            if near.any():
                x, y = np.nonzero(near)
                roots = _merge(roots, x + i * block, y + j * block + shift)
    every = a if right is None else np.concatenate([a, b])
    moved = np.flatnonzero(roots != np.arange(len(roots)))
    return every[moved], every[roots[moved]]


def fingerprint_links(prints: DataFrame, radius: int = RADIUS, tile: int = TILE) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct ``fingerprint`` values within ``radius`` bits."""
    counts = {r["ones"]: r["count"] for r in
              prints.groupBy(F.bit_count("fingerprint").alias("ones")).count().collect()}
    tiles = F.array(*[F.lit(-(-counts.get(k, 0) // tile)) for k in range(65)])
    placed = (prints.select("fingerprint", F.bit_count("fingerprint").alias("ones"))
              .withColumn("part", F.expr("pmod(xxhash64(fingerprint), 1000000007)")
                          % F.get(tiles, F.col("ones")))
              .withColumn("other_ones", F.explode(F.sequence(
                  F.greatest(F.col("ones") - radius, F.lit(0)), F.least(F.col("ones") + radius, F.lit(64)))))
              .filter(F.get(tiles, F.col("other_ones")) > 0)
              .withColumn("other_part", F.explode(F.sequence(
                  F.lit(0).cast("long"), (F.get(tiles, F.col("other_ones")) - 1).cast("long")))))
    own, other = F.struct("ones", "part"), F.struct(F.col("other_ones").alias("ones"),
                                                   F.col("other_part").alias("part"))
    met = placed.select("fingerprint", F.least(own, other).alias("low"), F.greatest(own, other).alias("high"),
                        (own > other).alias("right"))

    def linked(rows: pd.DataFrame) -> pd.DataFrame:
        values, right = rows["fingerprint"].to_numpy().view(np.uint64), rows["right"].to_numpy()
        same = rows["low_ones"].iat[0] == rows["high_ones"].iat[0] and (
            rows["low_part"].iat[0] == rows["high_part"].iat[0])
        if not same and (right.all() or not right.any()):
            return pd.DataFrame({"a": [], "b": []}, dtype=np.int64)
        a, b = group_tiles(values[~right], None if same else values[right], radius)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    flat = met.select("fingerprint", "right", *[F.col(f"{s}.{c}").alias(f"{s}_{c}")
                                                for s in ("low", "high") for c in ("ones", "part")])
    return flat.groupBy("low_ones", "low_part", "high_ones", "high_part").applyInPandas(
        linked, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """Fingerprint and group of every document: ``(doc_id, fingerprint, component_id)``.

    ``fingerprint`` is a long, ``component_id`` the smallest ``doc_id`` that can
    be reached over fingerprints at most ``radius`` bits apart.  Each row gives
    one row; null texts count as empty, and a group without any id has a null
    component.
    """
    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    prints = checkpointed(docs.select("doc_id", fingerprint("text").alias("fingerprint")))
    distinct = checkpointed(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    nodes = connected_components(fingerprint_links(distinct, radius)).withColumnRenamed("node", "fingerprint")
    nodes = nodes.join(distinct, "fingerprint")
    firsts = nodes.groupBy("component").agg(F.min("first").alias("component_id"))
    groups = distinct.join(nodes.join(firsts, "component").select("fingerprint", "component_id"),
                           "fingerprint", "left")
    return prints.join(groups.select("fingerprint", F.coalesce("component_id", "first").alias("component_id")),
                       "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint in hexadecimal and its near-duplicate group."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
