"""Small report tables, checked on invented sales lines."""

import pytest
from pyspark.sql import functions as F

from clientela import jobs
from clientela.functions.parsing import hour_from_text
from clientela.operators import sketches, stores as ST
from conftest import GOLDEN_LINES, landed

EXTRA = [("P1", "C06", "2015-12-03", "09:00:00", "grifos", "Snacks", 5.0),
         ("P2", "C06", "2015-12-03", "19:00:00", "GRIFOS", None, 7.0),
         ("P3", "C06", "2015-12-03", "junk", "Abierto", "Snacks", 9.0),
         ("P4", "C06", None, "07:00:00", None, "Snacks", 11.0)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    landed(spark, GOLDEN_LINES + EXTRA).write.parquet(f"{root}/a/txn_lines.parquet")
    landed(spark, GOLDEN_LINES).limit(0).write.parquet(f"{root}/b/txn_lines.parquet")
    return root


def test_hour_store_matrix_can_be_stored(spark, folder, tmp_path):
    jobs.store_hour_matrix_long(spark, f"{folder}/a").write.parquet(f"{tmp_path}/matrix")
    rows = {(r.hour, r.store): float(r.sales) for r in spark.read.parquet(f"{tmp_path}/matrix").collect()}
    read = [(int(t[:2]), s, v) for *_, t, s, _, v in GOLDEN_LINES + EXTRA if s and t != "junk"]
    assert rows == {(h, s): sum(v for a, b, v in read if (a, b) == (h, s))
                    for h in {r[0] for r in read} for s in {r[1] for r in read}}


def test_daily_sales_by_category(spark, folder):
    rows = {(str(r.date), r.category): float(r.sales)
            for r in jobs.daily_sales_by_category(spark, f"{folder}/a").collect()}
    assert rows["2015-12-01", "Abarrotes"] == 120 and rows["2015-12-03", "Snacks"] == 5
    assert len(rows) == len({(d, c) for _, _, d, t, _, c, _ in GOLDEN_LINES + EXTRA if d and c and t != "junk"})


def test_peak_and_valley_lines(spark, folder):
    rows = {r.kind: r.hours for r in jobs.peak_valley_text(spark, f"{folder}/a").collect()}
    assert rows == {"peak": "18:00, 8:00, 7:00", "valley": "9:00, 0:00, 23:00"}
    assert {tuple(r) for r in jobs.peak_valley_text(spark, f"{folder}/b").collect()} == {("peak", ""), ("valley", "")}


def test_store_scores_ranked_and_rounded(spark, folder):
    scores = spark.createDataFrame([("b", 8.125), ("a", 8.125), ("c", None), ("d", 3.0)], "store string, mean_score double")
    assert [tuple(r) for r in ST.ranked_store_scores(scores).orderBy("rank").collect()] == [
        (1, "d", 3.0), (2, "a", 8.125), (3, "b", 8.125), (4, "c", None)]
    shares = spark.createDataFrame([("a", 8.375), ("b", None), ("x", 1.0)], "store string, share_pct double")
    assert {tuple(r) for r in ST.store_chart_labels(shares, scores).collect()} == {
        ("a", 8.38, 8.12), ("b", None, 8.12), ("x", 1.0, None)}
    assert jobs.ranked_store_scores(spark, f"{folder}/a").count() == 4
    assert jobs.store_chart_labels(spark, f"{folder}/a").count() == 4


def test_segmentation_preview_is_the_head_of_the_table(spark, folder):
    rows = jobs.segmentation_preview(spark, f"{folder}/a").orderBy("rank").collect()
    assert [(r["rank"], r.customer_id) for r in rows] == [(k, f"C0{k}") for k in range(1, 7)]


def test_profiles_keep_stores_without_readable_hours_in_their_place(spark, folder):
    profiled = {(r.store, r.position) for r in jobs.store_hour_profiles(spark, f"{folder}/a").collect()}
    assert profiled == {("GRIFOS", 2), ("Grifos", 3), ("Supermercados", 4)}


def test_times_end_where_the_text_ends(spark):
    rows = spark.createDataFrame([("09:05:00",), ("09:05:00\n",)], "t string")
    assert [r[0] for r in rows.select(hour_from_text("t")).collect()] == [9, None]


def test_heavy_customers_are_counted_exactly(spark):
    tx = spark.range(1000).select(F.when(F.col("id") < 10, "ten").when(F.col("id") < 19, "nine").otherwise(
        F.col("id").cast("string")).alias("customer_id"))
    assert [tuple(r) for r in sketches.heavy_customers(tx).collect()] == [("ten", 10)]
    assert sketches.heavy_customers(tx.limit(0)).count() == 0
