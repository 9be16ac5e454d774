"""Proofs of single documents against a tree built plainly in Python."""

import hashlib
from collections import defaultdict

from clientela.llm import manifest as M

digest = lambda text: hashlib.sha256(text.encode()).hexdigest()


def leaf(row, text):
    values = (row[0], row[2], row[3], row[4], text)
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes):
    """Root of some nodes, and for each the runs that it passes with its place in them."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[k:k + 3] for k in range(0, len(nodes), 3)]
        for way, k in zip(ways, at):
            way.append((runs[k // 3], k % 3))
        nodes, at = [digest("".join(run)) for run in runs], [k // 3 for k in at]
    return nodes[0], ways


def plain_proofs(rows):
    sources = defaultdict(list)
    for row in rows:
        sources[row[2]].append(row)
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in order:
        rows = sorted(sources[source], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r, r[1]), leaf(r, r[5])))
        trees.append((rows, *climb([leaf(r, r[1]) for r in rows])))
    root, tops = climb([subroot for _, subroot, _ in trees])
    for (rows, subroot, ways), top in zip(trees, tops):
        for row, way in zip(rows, ways):
            end, siblings = leaf(row, row[5]), ""
            for run, k in way + top:
                siblings += "".join(run[:k] + run[k + 1:])
                end = digest("".join(run[:k] + [end] + run[k + 1:]))
            yield row[0], leaf(row, row[1]), subroot, root, digest(siblings), end, end == root


def test_proofs_match_a_plain_tree(spark):
    rows = []
    for source, count in ((None, 1), ("", 2), ("b", 100), ("é", 9), ("a", 10), ("zz", 28), ("many", 400)):
        for k in range(count):
            text = f"{source}\ntext {k % 7}" * (k % 50)
            rows.append((k * 7 % 1000, text, source, "en", len(text), text.replace("\n", "") if k % 3 else text))
    rows += [(f, f"s{f}", f"s{f}", None, None, f"s{f}") for f in range(20)]
    rows += [(None, None, "b", None, None, None), (None, "", "b", None, None, "x"), (5, "again", "b", "en", 5, "again"),
             (5, "again", "b", "en", 5, "again"), (-3, "long " * 100_000, "b", "en", 5, "long " * 100_000)]
    names = "doc_id long, text string, source string, lang string, n_chars int, delivered string"
    docs = spark.createDataFrame(rows, names).selectExpr("*", "1 as tree", "2 as place").repartition(7)
    got = M.prove_documents(docs, "delivered", height=2).collect()
    assert sorted(map(tuple, got), key=str) == sorted(plain_proofs(rows), key=str)
    higher = M.prove_documents(docs, "delivered").collect()
    assert sorted(higher, key=str) == sorted(got, key=str)
    assert 0 < sum(r.verified for r in got) < len(rows)
    assert M.prove_documents(docs.limit(0), "delivered").count() == 0


def test_layout_keeps_halves_together():
    for levels in range(1, 8):
        places = [at for depth in range(levels) for at in M.addresses(levels, depth).tolist()]
        assert sorted(places) == list(range(len(places)))
    assert M.addresses(4, 0).tolist() + M.addresses(4, 1).tolist() == [0, 1, 2, 3]
    assert M.addresses(4, 2)[:2].tolist() == [4, 8] and M.addresses(4, 3)[:4].tolist() == [5, 6, 7, 9]
