"""Spreading documents over shards by a consistent-hash ring with bounded loads.

Every shard owns many places on a ring.  A document belongs to the next place
clockwise from the hash of its text, so copies stay together; when that shard
is full, the document continues clockwise to the next one with room.
"""

from __future__ import annotations

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clientela.session import checkpointed
from clientela.sources.tables import read_table

#: Shards, places of each on the ring, and how far a shard may exceed the mean load.
SHARDS, PLACES, SLACK = 24, 128, 0.001
#: The ring has this many arcs (as a power of two); a fuller arc is cut into parts.
_ARC_BITS, _PARTS = 14, 1000
#: Equal texts stay together up to this share of a shard.
COPIES_SHARE = 0.05


def assign_cells(loads: list[tuple[int, int]], shards: int = SHARDS, places: int = PLACES,
                 slack: float = SLACK) -> list[int]:
    """Shard of every cell ``(arc, size)``, taken in the given order.

    A cell goes to the first shard clockwise that it doesn't push over
    ``1 + slack`` times the mean load, or, if there is none, to the emptiest.
    """
    ring = sorted((xxhash.xxh64_intdigest(f"{shard}/{k}") >> (64 - _ARC_BITS), shard)
                  for shard in range(shards) for k in range(places))
    after, at = [0] * (1 << _ARC_BITS), len(ring)
    for arc in reversed(range(1 << _ARC_BITS)):
        while at and ring[at - 1][0] >= arc:
            at -= 1
        after[arc] = at
    room = [(1 + slack) * sum(size for _, size in loads) / shards] * shards
    out = []
    for arc, size in loads:
        for step in range(len(ring)):
            shard = ring[(after[arc] + step) % len(ring)][1]
            if room[shard] >= size:
                break
        else:
            shard = max(range(shards), key=room.__getitem__)
        room[shard] -= size
        out.append(shard)
    return out


def shard_documents(docs: DataFrame, shards: int = SHARDS, places: int = PLACES,
                    slack: float = SLACK) -> DataFrame:
    """Place all documents: ``(doc_id, size, text_crc32, shard, slot)``.

    ``size`` is the text's UTF-8 bytes plus 8; shards are equal in it up to
    ``slack``.  ``slot`` numbers the documents of a shard from 0 without gaps.
    The plan works on the loads of ring arcs, whose number is fixed; an arc
    that holds much is first cut by more digits of the text's hash, so equal
    texts share a shard.  Only a text whose copies would fill over
    ``COPIES_SHARE`` of one is spread by document id.  Large parts are placed
    first and small ones even the shards out.  Null texts count as empty.
    """
    text = F.coalesce("text", F.lit(""))
    slim = checkpointed(docs.select(
        "doc_id", (F.octet_length(text) + F.lit(8)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("hash")).withColumn("arc", F.shiftrightunsigned("hash", 64 - _ARC_BITS)))
    arcs = slim.groupBy("arc").agg(F.sum("size").alias("load")).toPandas()
    most = max(int(arcs["load"].sum()) // (shards * _PARTS), 1)
    arcs["parts"] = -(-arcs["load"] // most)
    session = docs.sparkSession
    parts = session.createDataFrame(arcs[["arc", "parts"]].astype("int64"), "arc long, parts long")
    # At most shards / COPIES_SHARE texts.
    spread = slim.groupBy("hash").agg(F.sum("size").alias("load")).where(
        F.col("load") > int(most * _PARTS * COPIES_SHARE)).select("hash", F.ceil(F.col("load") / most).alias("pieces"))
    part = F.expr("if(pieces is null, pmod(hash, parts), -1 - pmod(xxhash64(doc_id), pieces))")
    cells = (slim.join(F.broadcast(parts), "arc").join(F.broadcast(spread), "hash", "left")
             .withColumn("part", part).drop("parts", "pieces", "hash"))
    loads = (cells.groupBy("arc", "part").agg(F.sum("size").alias("load"), F.count("*").alias("rows"))
             .toPandas().astype("int64").sort_values(["load", "arc", "part"], ascending=False, ignore_index=True))
    loads["shard"] = pd.Series(assign_cells(list(zip(loads["arc"], loads["load"])), shards, places, slack),
                               dtype="int64")
    loads["before"] = loads.groupby("shard")["rows"].cumsum() - loads["rows"]
    plan = session.createDataFrame(loads[["arc", "part", "shard", "before"]],
                                   "arc long, part long, shard long, before long")
    order = F.row_number().over(Window.partitionBy("arc", "part").orderBy("doc_id", "text_crc32"))
    return cells.withColumn("order", order).join(F.broadcast(plan), ["arc", "part"]).select(
        "doc_id", "size", "text_crc32", F.col("shard").cast("int"),
        (F.col("before") + F.col("order") - 1).alias("slot"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard and slot, shards being near equal in bytes."""
    return shard_documents(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
