"""Benchmark items in documents: against brute-force BM25 and shingle overlap."""

import random

import numpy as np
import pytest

from clientela.llm import decontamination as D


def made_up_texts(rng, count, words):
    vocabulary = [a + b for a in ("ka", "lo", "mi", "ne", "pu", "ra") for b in ("b", "d", "f", "st", "n", "")]
    return [" ".join(rng.choice(vocabulary) for _ in range(rng.randrange(*words))) for _ in range(count)]


def test_search_equals_scoring_every_item():
    rng = random.Random(6)
    items = made_up_texts(rng, 60, (6, 30))
    index = D.ItemIndex([(k, t, "") for k, t in enumerate(items)])
    weights = np.zeros((len(index.terms), len(items)))
    for term, postings in enumerate(index.postings):
        for item, weight in postings:
            weights[term, item] = weight
    assert np.allclose(weights.sum(0), 1)
    for text in made_up_texts(rng, 300, (1, 60)):
        terms = np.unique([index.terms[w] for w in text.split() if w in index.terms])
        live = index.live_blocks(np.zeros(len(terms), np.int64), terms, 1)
        got = {i: s for _, block in live for i, s in index.search_block(terms, block)}
        scores = weights[terms].sum(0)
        assert set(got) == set(np.flatnonzero(scores >= D.LEAST_SCORE - 1e-9))
        assert all(np.isclose(s, scores[i]) for i, s in got.items())


@pytest.fixture(scope="module")
def leaky(spark, tmp_path_factory):
    rng = random.Random(7)
    items = [(k, t) for k, t in enumerate(made_up_texts(rng, 40, (12, 50)))] + [(90, None), (91, ""), (92, "zig zag"),
                                                                              (None, "an item without id number")]
    filler = made_up_texts(rng, 60, (1, 400)) + made_up_texts(rng, 1, (60_000, 60_001))
    docs, want = [], set()
    for doc_id, text in enumerate(filler):
        words = text.split()
        if doc_id % 2 == 0:
            item, copy = rng.choice(items[:40])
            at = rng.randrange(len(words) + 1)
            words[at:at] = copy.upper().replace(" ", ", ", 3).split()
            want.add((doc_id, item))
        docs.append((doc_id, " ".join(words), "x"))
    docs += [(100, None, "x"), (101, "", "x"), (102, "a zig zag b", "x"), (None, items[0][1], None)]
    want |= {(102, 92), (None, 0)}
    folder = str(tmp_path_factory.mktemp("leaks"))
    table = spark.createDataFrame(docs, "doc_id long, text string, leak string")
    table.write.parquet(f"{folder}/a/documents.parquet")
    table.limit(0).write.parquet(f"{folder}/b/documents.parquet")
    table.write.parquet(f"{folder}/c/documents.parquet")
    for name, rows in (("a", items), ("b", items), ("c", [])):
        spark.createDataFrame(rows, "item_id long, text string").write.parquet(f"{folder}/{name}/benchmark.parquet")
    return folder, want


def test_every_copy_is_found_and_nothing_else(spark, leaky, monkeypatch):
    folder, want = leaky
    rows = D.contaminated_documents(spark, f"{folder}/a").collect()
    assert {(r.doc_id, r.item_id) for r in rows} == want and len(rows) == len(want)
    assert all(r.question_overlap == r.answer_overlap == 1 and r.score > 0.99 for r in rows)
    monkeypatch.setattr(D, "INDEX_ITEMS", 15)
    again = D.contaminated_documents(spark, f"{folder}/a").collect()
    assert {(r.doc_id, r.item_id) for r in again} == want
    assert D.contaminated_documents(spark, f"{folder}/b").count() == 0
    assert D.contaminated_documents(spark, f"{folder}/c").count() == 0


def test_edited_copies_need_most_of_both_halves():
    text = " ".join(f"w{k}" for k in range(40))
    index = D.ItemIndex([(1, text[:text.index("w20")], text[text.index("w20"):])])
    one_edit = text.replace("w10", "other")
    half = text[:text.index("w20")] + " ".join(f"v{k}" for k in range(20))
    assert [len(x) for x in index.find_leaks([text, one_edit, half])] == [1, 1, 0]
