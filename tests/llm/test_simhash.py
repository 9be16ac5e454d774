"""SimHash fingerprints and groups against brute force."""

import random

import numpy as np
import xxhash

from clientela.llm import simhash as H
from clientela.llm.components import connected_components


def plain_simhash(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\v\f\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[k:k + 3]) for k in range(max(len(words) - 2, 1))]
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def plain_groups(prints):
    """Smallest id reachable over links of at most three bits."""
    group = dict.fromkeys(prints)
    for start in sorted(prints):
        todo = [start] if group[start] is None else []
        while todo:
            at = todo.pop()
            if group[at] is None:
                group[at] = start
                todo += [k for k in prints if (prints[k] ^ prints[at]).bit_count() <= 3]
    return group


def test_groups_match_brute_force(spark, tmp_path):
    rng = random.Random(3)
    words = ["Sun", "moon", "ÄÖ", "tide", "wind", "x", " nbsp", "rain\tand", "snow\r\n"]
    texts = [" ".join(rng.choice(words) for _ in range(rng.choice([0, 1, 2, 3, 40]))) for _ in range(150)]
    texts += [t + " end" for t in texts[:40]] + texts[:30] + [None, ""] + ["long " * 150_000 + "tail"]
    docs = spark.createDataFrame(list(enumerate(texts, 5)), "doc_id long, text string").selectExpr(
        "*", "'clash' as fingerprint", "1 as first")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = H.near_duplicate_groups(spark, str(tmp_path)).collect()
    prints = {k: plain_simhash(t) for k, t in enumerate(texts, 5)}
    assert {r.doc_id: int(r.fingerprint, 16) for r in rows} == prints and len(rows) == len(texts)
    assert all(len(r.fingerprint) == 16 for r in rows)
    assert {r.doc_id: r.component_id for r in rows} == plain_groups(prints)


def test_tiles_lose_no_link(spark):
    rng = np.random.default_rng(4)
    base = rng.integers(0, 2**63, 200, np.uint64)
    near = base[:80] ^ (np.uint64(1) << rng.integers(0, 63, 80, np.uint64))
    prints = {int(v): int(v) for v in np.unique(np.concatenate([base, near, near ^ np.uint64(7)]))}
    table = spark.createDataFrame([(v,) for v in prints], "fingerprint long")
    for tile in (3, 1000):  # many tiles per population count, then one
        got = connected_components(H.fingerprint_links(table, tile=tile)).collect()
        want = plain_groups(prints)
        alone = {k for k in prints if list(want.values()).count(want[k]) == 1}
        assert {r.node: r.component for r in got} == {k: g for k, g in want.items() if k not in alone}


def test_components_of_a_long_path_and_a_star(spark):
    path = [(k, k + 1) for k in range(100, 160)]
    links = spark.createDataFrame(path + [(7, k) for k in range(200, 400)] + [(3, 3)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {k: 100 for k in range(100, 161)} | {k: 7 for k in [7, *range(200, 400)]}
    assert connected_components(links.limit(0)).count() == 0


def test_ids_may_be_missing_or_repeated(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (4, "a b c d"), (4, "a b c d"), (None, "other words")],
                                 "doc_id long, text string")
    rows = sorted((str(r.doc_id), str(r.component_id)) for r in H.near_duplicates(docs).collect())
    assert rows == [("4", "4"), ("4", "4"), ("None", "4"), ("None", "None")]
    assert H.near_duplicates(docs.limit(0)).count() == 0
