"""Snapshot history and segment migration against per-date recomputation."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from clientela.operators import rfm as R
from clientela.operators.filters import filter_hours
from clientela.plans import history
from clientela.sources.tables import read_transactions


@pytest.fixture(scope="module")
def tx(spark, data_root):
    rows = read_transactions(spark, os.path.join(data_root, "sf0.001")).persist()
    yield rows
    rows.unpersist()


def _upto(tx, day):
    limit = F.lit(str(day + dt.timedelta(days=1))).cast("timestamp_ntz")
    return tx.where(F.col("order_ts").isNotNull() & (F.col("order_ts") < limit))


def test_snapshots_equal_per_month_scoring(tx):
    snaps = history.month_end_snapshots(filter_hours(tx)).persist()
    assert snaps.select("snapshot").distinct().count() == 36
    for day in (dt.date(2013, 6, 30), dt.date(2014, 2, 28), dt.date(2015, 12, 31)):
        rows = _upto(filter_hours(tx), day)
        expected = R.additive_scores(R.rfm_by_rows(rows, dt.datetime.combine(day, dt.time())))
        got = snaps.where(F.col("snapshot") == F.lit(day)).drop("snapshot")
        cols = expected.columns
        assert got.select(*cols).exceptAll(expected.select(*cols)).count() == 0
        assert expected.select(*cols).exceptAll(got.select(*cols)).count() == 0


def test_migration_counts(tx):
    a, b = dt.date(2014, 12, 31), dt.date(2015, 12, 31)
    got = {(r.from_segment, r.to_segment): r.customers
           for r in history.segment_migration(tx, a, b).collect()}

    def segments(day):
        scored = R.code_scores(R.rfm_by_orders(_upto(tx, day), dt.datetime.combine(day, dt.time())))
        return {r.customer_id: r.segment for r in R.assign_segments(scored).collect()}

    before, after = segments(a), segments(b)
    expected = {}
    for customer, seg in after.items():
        key = (before.get(customer), seg)
        expected[key] = expected.get(key, 0) + 1
    assert got == expected
    assert sum(got.values()) == len(after)


def test_store_scores_equal_scoring_each_store_alone(tx):
    undated = tx.limit(3).withColumn("store", F.lit("Undated")).withColumn(
        "order_ts", F.lit(None).cast("timestamp_ntz"))
    rows = tx.unionByName(undated)
    got = history.rfm_per_store(rows).persist()
    for store in [r.store for r in rows.where("store is not null").select("store").distinct().collect()]:
        alone = filter_hours(rows.where(F.col("store") == store))
        expected = R.additive_scores(R.rfm_by_rows(alone))
        mine = got.where(F.col("store") == store).select(*expected.columns)
        assert sorted(map(str, mine.collect())) == sorted(map(str, expected.collect()))
