"""Approximate operators stay within their stated error bounds."""

import os

import numpy as np
from pyspark.sql import functions as F

from clientela.operators import rfm as R, sketches
from clientela.operators.filters import filter_stores_hours
from clientela.sources.tables import read_transactions


def test_bounds(spark, data_root):
    tx = filter_stores_hours(read_transactions(spark, os.path.join(data_root, "sf0.01")))
    metrics = R.rfm_by_rows(tx).persist()
    for row in sketches.approx_quintile_edges(metrics).collect():
        vals = np.array([r[0] for r in metrics.select(F.col(row.metric).cast("double"))
                         .collect() if r[0] is not None])
        n = len(vals)
        assert row.edge in set(vals)
        assert (vals < row.edge).sum() <= (row.p + 0.001) * n
        assert (vals <= row.edge).sum() >= (row.p - 0.001) * n
    exact = {r.store: r.n for r in tx.where("store IS NOT NULL").groupBy("store")
             .agg(F.countDistinct("customer_id").alias("n")).collect()}
    for r in sketches.approx_customers_per_store(tx).collect():
        e = exact[r.store]
        assert abs(r.customers - e) <= (5 if e < 100 else 0.05 * e)
    counts = {r.customer_id: r["count"] for r in tx.where("customer_id IS NOT NULL")
              .groupBy("customer_id").count().collect()}
    n = sum(counts.values())
    heavy = {r.customer_id: r.rows_est for r in sketches.heavy_customers(tx).collect()}
    assert {c for c, k in counts.items() if k >= 0.01 * n} <= set(heavy)
    assert all(counts[c] >= 0.009 * n and abs(heavy[c] - counts[c]) <= 0.001 * n for c in heavy)
