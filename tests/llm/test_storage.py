"""WARC archives, ring sharding and Merkle fingerprints on small, odd tables."""

import hashlib
import io
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from clientela.llm import merkle as M
from clientela.llm import sharding as R
from clientela.llm import warc as A


@pytest.fixture(scope="module")
def pages(spark, tmp_path_factory):
    long, other = "<p>ä</p>" * 40, "<b>x</b>" * 30_000
    rows = [(5, "http://a.example/ü?q=1", long, 1), (3, "http://b.example/\r\nX: y", long, 1), (9, None, long, 1),
            (None, "http://c.example", long, 1), (4, "u", "short", 1), (2, "u", "short", 1), (1, "u", None, 1),
            (7, "u", other, 1), (8, "u", other, 1), (8, "u", other, 1), (6, "u", "", 1)]
    folder = str(tmp_path_factory.mktemp("pages"))
    table = spark.createDataFrame(rows, "page_id long, url string, html string, digest int")
    table.write.parquet(f"{folder}/a/pages.parquet")
    table.limit(0).write.parquet(f"{folder}/b/pages.parquet")
    return folder, rows


def test_archives_round_trip(spark, pages, tmp_path):
    folder, rows = pages
    got = Counter(map(tuple, A.archived_pages(spark, f"{folder}/a").collect()))
    want = Counter()
    for page_id, _, html, _ in rows:
        data = (html or "").encode()
        first = min(p for p, _, h, _ in rows if p and h == html)
        refers = first if len(data) >= 100 and page_id != first else None
        want[page_id, len(data), hashlib.sha256(data).hexdigest(), "revisit" if refers else "response", refers] += 1
    assert got == want
    listed = A.write_archives(spark.read.parquet(f"{folder}/a/pages.parquet"), str(tmp_path), file_bytes=200)
    assert listed.count() > 1
    stored = {r.page_id: bytes(r.payload).decode() for r in A.read_archives(listed).collect() if r.payload is not None}
    assert stored[3] == rows[0][2] and stored[1] == "" and 5 not in stored
    assert A.archived_pages(spark, f"{folder}/b").count() == 0


def test_damaged_archives_are_refused():
    record = A.format_record(1, "u", b"payload", hashlib.sha256(b"payload").hexdigest(), None, "2020-01-01T00:00:00Z")
    packed = zlib.compress(record, wbits=31)
    members = list(A.read_members(io.BytesIO(packed * 3), chunk=7))
    assert members == [record] * 3 and A.parse_record(record)["payload"] == b"payload"
    with pytest.raises(ValueError):
        list(A.read_members(io.BytesIO(packed[:-9])))
    with pytest.raises(ValueError):
        A.parse_record(record.replace(b"payload\r\n", b"pay1oad\r\n"))
    with pytest.raises(ValueError):
        A.parse_record(record[:-3])


def test_shards_are_full_gapless_and_stable(spark, tmp_path):
    pairs = [f"pair {k} " * 90 for k in range(40)] * 2
    texts = ["copy " * 20] * 1500 + [f"text {k} " * (k % 40) for k in range(3000)] + [None, "", "é" * 900] + pairs
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("size", F.lit("x"))
    table.write.parquet(f"{tmp_path}/a/documents.parquet")
    table.limit(0).write.parquet(f"{tmp_path}/b/documents.parquet")
    rows = R.sharded_documents(spark, f"{tmp_path}/a").collect()
    assert len(rows) == len(texts) and R.sharded_documents(spark, f"{tmp_path}/b").count() == 0
    loads, slots = Counter(), defaultdict(list)
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32, r.grown_shard) == (len(data) + 8, zlib.crc32(data), None)
        loads[r.shard] += r.size
        slots[r.shard].append(r.slot)
    home = {r.doc_id: r.shard for r in rows}
    assert all(home[len(texts) - 80 + k] == home[len(texts) - 40 + k] for k in range(40))
    assert set(loads) == set(range(24)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    mean = sum(loads.values()) / 24
    assert max(loads.values()) < 1.02 * mean and min(loads.values()) > 0.9 * mean


def test_one_more_shard_moves_little():
    cells = [(arc, 100 + arc % 7) for arc in range(0, 1 << 14, 3)]
    before, after = (R.assign_cells(cells, n, slack=0.1) for n in (24, 25))
    assert sum(a != b for a, b in zip(before, after)) < 0.25 * len(cells)


def test_merkle_trees_find_edits(spark):
    text = "First one.\nSecond one, rather longer than a single piece of text is.\n\nNext section.\nLast."
    rows = [(text, text), (text, text.replace("rather", "RATHER")), (text, "New.\n\n" + text), (None, ""),
            ("a\n\nb", "a\nb"), ("", "x"), ("\n", ""), ("😀" * 70, "😀" * 69 + "x"), ("w " * 200_000, "w " * 200_000)]
    table = spark.createDataFrame(rows, "a string, b string")
    trees = M.with_merkle_tree(M.with_merkle_tree(table, "a", "x"), "b", "y").select(
        (F.col("x.root") == F.col("y.root")).alias("same"), M.likeness("x", "y").alias("near"),
        M.edited_paragraphs("x", "y").alias("edited"))
    got = trees.collect()
    assert [r.same for r in got] == [(a or "") == (b or "") for a, b in rows]
    assert [r.near for r in got][:2] == [1.0, 4 / 5] and got[2].near == 5 / 6
    assert [tuple(p) for p in got[1].edited] == [(0, 1)] and not got[0].edited and got[3].near == 1.0
    assert got[5].near == got[6].near == 0.0 and 0 < got[7].near < 1
    assert M.with_merkle_tree(table.limit(0), "a", "x").count() == 0
