"""Streaming jobs survive a stop and restart without losing or double counting."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from clientela import jobs
from clientela.streaming import landing, receipts


@pytest.fixture(scope="module")
def feed(spark, data_root):
    """The sf0.001 till feed cut into arrival-ordered files, as a feed folder would hold."""
    folder = tempfile.mkdtemp(prefix="clientela-feed-")
    src = os.path.join(data_root, "sf0.001", "pos_receipts.parquet")
    events = spark.read.parquet(src).withColumn("_part", F.ntile(4).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy("received_at", "event_id")))
    for k in range(1, 5):
        events.where(F.col("_part") == k).drop("_part").coalesce(1).write.parquet(
            os.path.join(folder, f"part{k}"))
    return folder, src


def _expected_net_by_store(src):
    con = duckdb.connect()
    rows = con.execute(f"""
        SELECT store, count(*), sum(CASE WHEN kind = 'void' THEN -amount ELSE amount END)
        FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) k
              FROM '{src}') WHERE k = 1 GROUP BY store""").fetchall()
    return {s: (n, float(v)) for s, n, v in rows}


def _follow(spark, source, root, files=1):
    receipts.run_event_table(receipts.receipt_stream(spark, source, files), root,
                             receipts.net_sales_by_store).awaitTermination()
    totals = receipts.current_totals(spark, root, receipts.net_sales_by_store, ["store"])
    return {r.store: (r.events, float(r.net)) for r in totals.collect()}


def test_restart_does_not_double_count(spark, feed):
    folder, src = feed
    root = tempfile.mkdtemp(prefix="clientela-stream-")
    for _ in range(2):
        assert _follow(spark, os.path.join(folder, "part*"), root) == _expected_net_by_store(src)
    events = receipts.event_table(spark, root)
    assert events.count() == events.select("event_id").distinct().count()
    raw = spark.read.parquet(src)
    copies = receipts.events_with_copies(spark, root)
    want = receipts.earliest_copies(raw).select(*copies.columns)
    assert copies.exceptAll(want).count() == 0 and copies.count() == want.count()


def test_stop_midway_then_resume(spark, feed):
    folder, src = feed
    root = tempfile.mkdtemp(prefix="clientela-stream-")
    inbox = tempfile.mkdtemp(prefix="clientela-inbox-")
    # First run sees only the first two files, as if the feed stopped there.
    for parts in ((1, 2), (3, 4)):
        for k in parts:
            os.symlink(os.path.join(folder, f"part{k}"), os.path.join(inbox, f"part{k}"))
        got = _follow(spark, os.path.join(inbox, "part*"), root)
    assert got == _expected_net_by_store(src)


def test_first_arrival_counts_when_copies_share_a_batch(spark):
    """Till events made up for the test: on time first, then re-sent hours later."""
    at = dt.datetime(2015, 5, 1, 10, 0)
    rows = [(i, "r", "t", "Grifos", "c", "Snacks", "sale", None, Decimal("2.00"), at,
             at + dt.timedelta(hours=late)) for i in range(200) for late in (5, 0)]
    folder = tempfile.mkdtemp(prefix="clientela-feed-")
    spark.createDataFrame(rows, receipts.RECEIPT_SCHEMA).repartition(2).write.parquet(f"{folder}/in")
    root = tempfile.mkdtemp(prefix="clientela-stream-")
    receipts.run_event_table(receipts.receipt_stream(spark, f"{folder}/in"), root,
                             receipts.late_arrivals).awaitTermination()
    late = receipts.current_totals(spark, root, receipts.late_arrivals, ["store", "date"])
    assert late.count() == 0 and receipts.event_table(spark, root).count() == 200


def test_reversals_meet_their_sale(spark):
    """Till events made up for the test."""
    at = dt.datetime(2015, 5, 1, 10, 0)

    def event(i, kind, ref, amount):
        return (i, "r", "t", "Grifos", "c", "Snacks", kind, ref, Decimal(amount), at, at)
    events = spark.createDataFrame(
        [event(1, "sale", None, "10.00"), event(2, "refund", 1, "-3.00"), event(3, "void", 1, "4.00"),
         event(4, "sale", None, "5.00"), event(5, "void", 99, "1.00"), event(6, "refund", None, "-1.00")],
        receipts.RECEIPT_SCHEMA)
    matched, unmatched = receipts.match_reversals(events)
    got = {r.event_id: (r.reversals, float(r.refunds), float(r.voids), float(r.net_amount))
           for r in matched.collect()}
    assert got == {1: (2, -3.0, 4.0, 3.0), 4: (0, 0.0, 0.0, 5.0)}
    assert {r.event_id for r in unmatched.collect()} == {5, 6}


def test_jobs_resume_in_their_folder(spark, feed):
    folder, src = feed
    data = tempfile.mkdtemp(prefix="clientela-data-")
    state = tempfile.mkdtemp(prefix="clientela-state-")
    os.makedirs(f"{data}/pos_receipts.parquet")
    for parts in ((1, 2), (3, 4)):
        for k in parts:
            for name in os.listdir(f"{folder}/part{k}"):
                if name.endswith(".parquet"):
                    os.symlink(f"{folder}/part{k}/{name}", f"{data}/pos_receipts.parquet/{k}-{name}")
        out = jobs.stream_net_sales_by_store(spark, data, state_dir=state)
    assert {r.store: (r.events, float(r.net)) for r in out.collect()} == _expected_net_by_store(src)


def test_window_sales_count_on_time_events(spark, feed):
    folder, src = feed
    root = tempfile.mkdtemp(prefix="clientela-stream-")
    source = os.path.join(folder, "part*")
    q = receipts.run_append(receipts.window_sales(receipts.receipt_stream(spark, source, 1)),
                            f"{root}/w", f"{root}/ckpt")
    q.awaitTermination()
    marks = [p["eventTime"].get("watermark") for p in q.recentProgress if "eventTime" in p]
    closed = spark.read.parquet(f"{root}/w")
    rest = receipts.close_open_windows(spark, source, marks[-1] if marks else None)
    both = closed.unionByName(rest)
    assert both.groupBy("store", "window_start").count().where("count > 1").count() == 0
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    bounds = con.execute(f"""
        SELECT store, time_bucket(INTERVAL 1 HOUR, event_ts) AS w,
               count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(event_ts) <= 86400000000),
               count(*)
        FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) k
              FROM '{src}') WHERE k = 1 AND store IS NOT NULL GROUP BY 1, 2""").fetchall()
    got = {(r.store, r.window_start.replace(tzinfo=None)): r.events for r in both.collect()}
    for store, w, on_time, everything in bounds:
        counted = got.get((store, w.astimezone(dt.timezone.utc).replace(tzinfo=None)), 0)
        assert on_time <= counted <= everything, (store, w)


def test_landing_stream_matches_batch(spark, data_root):
    from clientela.sources.tables import parse_transactions
    src = os.path.join(data_root, "sf0.001", "txn_lines.parquet")
    root = tempfile.mkdtemp(prefix="clientela-land-")
    rows = landing.landed_rows_stream(spark, src[:-1] + "[" + src[-1] + "]")
    for _ in range(2):
        landing.start_landing(rows, f"{root}/tx", f"{root}/q", f"{root}/ckpt").awaitTermination()
    got = spark.read.parquet(f"{root}/tx").drop("batch")
    want = parse_transactions(spark.read.parquet(src), keep_raw=True)
    assert got.count() == want.count()
    assert got.exceptAll(want.select(*got.columns)).count() == 0


def test_window_sink_restart_writes_each_window_once(spark, feed):
    folder, _src = feed
    root = tempfile.mkdtemp(prefix="clientela-stream-")
    source = os.path.join(folder, "part*")
    for _ in range(2):
        q = receipts.run_append(receipts.window_sales(receipts.receipt_stream(spark, source, 2)),
                                f"{root}/w", f"{root}/ckpt")
        q.awaitTermination()
    closed = spark.read.parquet(f"{root}/w")
    assert closed.count() > 0
    assert closed.groupBy("store", "window_start").count().where("count > 1").count() == 0


def test_window_job_gives_each_window_once_however_often_it_runs(spark, feed, tmp_path):
    folder, src = feed
    table, root = f"{tmp_path}/pos_receipts.parquet", f"{tmp_path}/state"
    for parts in ("part[12]", "part*", None):
        if parts:
            spark.read.parquet(f"{folder}/{parts}").write.mode("append").parquet(table)
        runs = [jobs.stream_window_sales(spark, str(tmp_path), root).collect() for _ in range(2)]
        assert sorted(runs[0]) == sorted(runs[1])
        keys = {(r.store, r.window_start) for r in runs[0]}
        assert len(keys) == len(runs[0]) > 0
    on_time = spark.read.parquet(src).where("store is not null and received_at - event_ts <= interval 1 day")
    want = on_time.select("store", F.date_trunc("hour", "event_ts").alias("window_start")).distinct()
    assert {(r.store, r.window_start) for r in want.collect()} <= keys
