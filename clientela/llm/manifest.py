"""A Merkle manifest of a whole data set, which proves single documents unaltered.

Every document is a leaf.  The leaves of a source form a tree, and the roots of
all sources, in order, form the tree above.  A node is the hash of up to three
consecutive nodes below it.

Trees are cut into aligned subtrees of a fixed height.  Each is built by one
task and stored as one row, its nodes in van Emde Boas order: a tree is split
at half its height, the upper part comes first, then the lower ones one after
the other, each laid out the same way.  So a path crosses few cache lines or
pages whatever their size, and a node's place follows from arithmetic alone.
The roots of the subtrees are the leaves of the next round.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain, groupby

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientela.operators.ordering import global_rank
from clientela.session import materialize

#: Nodes hashed together, and levels below the root of a stored subtree.
FAN, HEIGHT = 3, 5
#: What a leaf is made of.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_DIGEST = 64  # hexadecimal digits


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


@lru_cache(maxsize=None)
def addresses(levels: int, depth: int) -> np.ndarray:
    """Places of all nodes at ``depth`` of a full tree with so many levels, in van Emde Boas order."""
    if levels == 1:
        return np.zeros(1, np.int64)
    upper = levels // 2
    if depth < upper:
        return addresses(upper, depth)
    size = lambda height: (FAN ** height - 1) // (FAN - 1)
    below = addresses(levels - upper, depth - upper)
    return (size(upper) + size(levels - upper) * np.arange(FAN ** upper)[:, None] + below).reshape(-1)


def build_subtree(leaves: list[str], height: int) -> list[str]:
    """All nodes of a subtree in van Emde Boas order; places without a node stay empty."""
    nodes = [""] * ((FAN ** (height + 1) - 1) // (FAN - 1))
    for depth in range(height, -1, -1):
        for at, digest in zip(addresses(height + 1, depth).tolist(), leaves):
            nodes[at] = digest
        leaves = [_hash("".join(leaves[k:k + FAN])) for k in range(0, len(leaves), FAN)]
    return nodes


def paths(nodes: list[str], height: int, above: str) -> list[str]:
    """Path of every leaf of a subtree whose own root has the path ``above``.

    A path has one line per level from the leaf up: the siblings in order, and
    ``*`` where the node itself stands.
    """
    own = [above]
    for depth in range(1, height + 1):
        level = [nodes[at] for at in addresses(height + 1, depth).tolist()]
        level = level[:next((k for k, digest in enumerate(level) if not digest), len(level))]
        own = [f"{''.join(run[:k])}*{''.join(run[k + 1:])}\n{own[at // FAN]}" for at in range(0, len(level), FAN)
               for run in [level[at:at + FAN]] for k in range(len(run))]
    return own


def siblings(path: str) -> str:
    """The siblings along a path, from the leaf to the root."""
    return path.replace("*", "").replace("\n", "")


def folded(leaf: str, path: str) -> str:
    """The root that a leaf leads to along a path."""
    for level in path.splitlines():
        leaf = _hash(level.replace("*", leaf))
    return leaf


def _by_subtree(rows: DataFrame, height: int, handle: Callable[[list[tuple]], Iterable[tuple]],
                schema: str) -> DataFrame:
    """Hand the rows of each subtree, in order of place, to ``handle``; a task holds one subtree at a time.

    A row arrives as ``(tree, subtree, place, ...)`` with the other columns in their order.
    """
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept: list[tuple] = []
        for batch in batches:
            groups = [list(group) for _, group in groupby(
                chain(kept, batch.itertuples(index=False, name=None)), lambda row: row[:2])]
            kept = groups.pop() if groups else []
            yield pd.DataFrame([made for group in groups for made in handle(group)], columns=names)
        if kept:
            yield pd.DataFrame(list(handle(kept)), columns=names)

    subtree = F.floor(F.col("place") / FAN ** height).alias("subtree")
    return (rows.select("tree", subtree, "place", *[c for c in rows.columns if c not in ("tree", "place")])
            .repartition("tree", "subtree").sortWithinPartitions("tree", "subtree", "place", "kind")
            .mapInPandas(run, schema))


def _levels(leaves: int, subtree: int, height: int) -> int:
    """Levels below the root of a subtree: only a tree that fits one whole can be lower than the others."""
    return height if subtree else next(levels for levels in range(height + 1) if FAN ** levels >= leaves)


def build_trees(leaves: DataFrame, height: int = HEIGHT) -> list[DataFrame]:
    """Stored subtrees of all trees, one table per round, from leaves ``(tree, place, digest)``.

    Places of a tree run from 0 without gaps.  Each row ``(tree, place, nodes,
    digest)`` holds a subtree's nodes, one after another, and its root; the
    last table has one row per tree.
    """
    def build(group: list[tuple]) -> Iterator[tuple]:
        tree, subtree = group[0][:2]
        nodes = build_subtree([row[3] for row in group], _levels(len(group), subtree, height))
        yield tree, subtree, "".join(node or " " * _DIGEST for node in nodes), nodes[0]

    rounds: list[DataFrame] = []
    while not rounds or not leaves.filter("place > 0").isEmpty():
        rows = leaves.select("tree", "place", "digest", F.lit(1).alias("kind"))
        leaves = materialize(_by_subtree(rows, height, build, "tree string, place long, nodes string, digest string"),
                             "manifest-subtrees")
        rounds.append(leaves)
    return rounds


def leaf_paths(rounds: list[DataFrame], tops: DataFrame, leaves: DataFrame,
               use: Callable[[tuple, str, str], tuple], schema: str, height: int = HEIGHT) -> DataFrame:
    """What ``use`` makes of every leaf, its path and its tree's ``note``, in rows of ``schema``.

    ``tops`` gives the path and note ``(tree, path, note)`` of each root, and
    ``leaves`` the rows ``(tree, place, a, b, note)`` of strings that ``use``
    takes as ``(a, b, note)``.  Subtrees are read from the top down.
    """
    def handler(own: Callable[[tuple, str, str], tuple]) -> Callable[[list[tuple]], Iterator[tuple]]:
        def handle(group: list[tuple]) -> Iterator[tuple]:
            (_, subtree, _, _, stored, path, note), *rows = group
            nodes = [stored[k:k + _DIGEST].strip() for k in range(0, len(stored), _DIGEST)]
            for row, way in zip(rows, paths(nodes, _levels(len(rows), subtree, height), path), strict=True):
                yield own(row, way, note)
        return handle

    above = tops.select("tree", F.lit(0).cast("long").alias("place"), "path", "note")
    for number in reversed(range(len(rounds))):
        heads = rounds[number].select("tree", "place", "nodes").join(above, ["tree", "place"]).select(
            "tree", (F.col("place") * FAN ** height).alias("place"), F.lit(0).alias("kind"),
            F.col("nodes").alias("a"), F.col("path").alias("b"), "note")
        below = leaves if number == 0 else rounds[number - 1].select(
            "tree", "place", *[F.lit("").alias(c) for c in ("a", "b", "note")])
        rows = heads.unionByName(below.withColumn("kind", F.lit(1)))
        if number:
            above = materialize(_by_subtree(rows, height, handler(lambda row, way, note: (row[0], row[2], way, note)),
                                            "tree string, place long, path string, note string"), "manifest-paths")
    return _by_subtree(rows, height, handler(lambda row, way, note: use(row[4:], way, note)), schema)


def leaf_digest(**replaced: str) -> Column:
    """Leaf of a document; ``text="copy"`` takes its text from the column ``copy``."""
    def part(name: str) -> Column:
        value = F.col(replaced.get(name, name)).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))
    return F.sha2(F.concat(*[part(name) for name in FIELDS]), 256)


def prove_documents(docs: DataFrame, delivered: str = "text", height: int = HEIGHT) -> DataFrame:
    """Check delivered texts against the manifest of the original documents.

    Returns for every row ``doc_id``, its ``leaf``, the ``subroot`` of its
    source, the ``root`` of all, ``proof_sha256`` (a hash of the siblings on
    its path), ``folded_root`` (where the leaf of the text in column
    ``delivered`` leads along that path) and whether it was ``verified`` by
    arriving at the root.  Leaves of a source are ordered by id, missing ids
    first and repeated ones by leaf.  A null is a value of its own.
    """
    order = ["doc_id", "leaf", "copy"]
    slim = docs.select(F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("tree"),
                       "doc_id", leaf_digest().alias("leaf"), leaf_digest(text=delivered).alias("copy"))
    place = (F.col("rank") - 1).alias("place")
    leaves = materialize(global_rank(slim, order, ["tree"]).select("tree", place, *order), "manifest-leaves")
    trees = build_trees(leaves.select("tree", "place", F.col("leaf").alias("digest")), height)

    sources = materialize(global_rank(trees[-1].select("tree", "digest"), ["tree"]).select(
        F.lit("").alias("tree"), place, F.col("tree").alias("source"), "digest"), "manifest-sources")
    top = build_trees(sources, height)
    first = top[-1].first()
    root = first["digest"] if first else ""
    start = docs.sparkSession.createDataFrame([("", "", "")], "tree string, path string, note string")
    tops = materialize(leaf_paths(
        top, start, sources.select("tree", "place", F.col("source").alias("a"), F.col("digest").alias("b"),
                                   F.lit("").alias("note")),
        lambda row, path, _: (row[0], path, row[1]), "tree string, path string, note string", height), "manifest-tops")

    def check(row: tuple, path: str, subroot: str) -> tuple:
        leaf, copy, doc_id = row
        end = folded(copy, path)
        return doc_id, leaf, subroot, root, _hash(siblings(path)), end, end == root

    pairs = leaves.select("tree", "place", F.col("leaf").alias("a"), F.col("copy").alias("b"),
                          F.col("doc_id").cast("string").alias("note"))
    found = leaf_paths(
        trees, tops, pairs, check, "doc_id string, leaf string, subroot string, root string, proof_sha256 string, "
               "folded_root string, verified boolean", height)
    return found.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))
