"""Document fingerprints as Merkle trees over sections and paragraphs.

Blank lines part sections, line breaks part paragraphs, and paragraphs are
hashed in short pieces.  Equal roots mean equal texts; where roots differ, the
differing branches tell which paragraphs were edited, and the share of common
pieces tells how alike two texts are.  Everything is a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters of a paragraph that are hashed together.
PIECE_CHARS = 32


def with_merkle_tree(docs: DataFrame, text: str, name: str) -> DataFrame:
    """Add the tree of column ``text`` as struct ``name``, replacing a column of that name.

    ``root`` is the fingerprint, ``paragraphs`` holds each paragraph's section,
    number and node, and ``pieces`` the distinct hashes of all pieces.  A null
    text counts as empty.
    """
    def node(kind: str, children: Column) -> Column:
        return F.sha2(F.concat(F.lit(kind), F.array_join(children, "")), 256)

    def pieces(paragraph: Column) -> Column:
        found = F.regexp_extract_all(paragraph, F.lit(f"(?s).{{1,{PIECE_CHARS}}}"), F.lit(0))
        return F.transform(found, lambda piece: F.sha2(piece, 256))

    leaves = F.transform(F.split(F.coalesce(F.col(text), F.lit("")), "\n\n", -1),
                         lambda section: F.transform(F.split(section, "\n", -1), pieces))
    nodes = F.transform("_leaves", lambda section: F.transform(section, lambda p: node("p", p)))
    places = F.flatten(F.transform("_nodes", lambda section, s: F.transform(
        section, lambda p, k: F.struct(s.alias("section"), k.alias("paragraph"), p.alias("node")))))
    return (docs.withColumn("_leaves", leaves).withColumn("_nodes", nodes)
            .withColumn(name, F.struct(
                node("r", F.transform("_nodes", lambda section: node("s", section))).alias("root"),
                places.alias("paragraphs"),
                F.array_distinct(F.flatten(F.flatten("_leaves"))).alias("pieces")))
            .drop("_leaves", "_nodes"))


def edited_paragraphs(tree: str, other: str) -> Column:
    """Sections and numbers of the paragraphs of ``tree`` that ``other`` has not in their place."""
    return F.transform(F.array_except(f"{tree}.paragraphs", f"{other}.paragraphs"),
                       lambda p: F.struct(p["section"], p["paragraph"]))


def likeness(tree: str, other: str) -> Column:
    """Share of common pieces, from 0 to 1, in the tree that has more of them."""
    most = F.greatest(F.size(f"{tree}.pieces"), F.size(f"{other}.pieces"))
    common = F.size(F.array_intersect(f"{tree}.pieces", f"{other}.pieces"))
    return F.when(F.col(f"{tree}.root") == F.col(f"{other}.root"), 1.0).when(
        most > 0, common / most).otherwise(0.0)
