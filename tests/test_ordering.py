"""Exact quantiles and ranks agree with numpy however the rows are partitioned."""

import os

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from clientela.operators import rfm as R
from clientela.operators.ordering import exact_quantiles, global_rank
from clientela.sources.tables import read_transactions

PROBS = (0.0, 0.2, 0.4, 0.6, 0.8, 1.0)


def _check(spark, groups, buckets=3):
    rows = [(g, f"id{i:04d}", v) for g, vals in groups.items() for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "g string, id string, v double")
    got = {(r.g, r.p): (r.edge, r.n) for r in
           exact_quantiles(df, "v", PROBS, ["g"], buckets=buckets).collect()}
    for g, vals in groups.items():
        arr = np.array([v for v in vals if v is not None])
        for p in PROBS:
            edge, n = got[(g, p)]
            assert n == len(arr)
            assert abs(edge - np.quantile(arr, p)) <= 1e-9 * max(1.0, abs(edge))
    ranks = global_rank(df, ["v", "id"], ["g"], buckets=buckets).collect()
    for g in groups:
        mine = sorted((r["rank"], r.id) for r in ranks if r.g == g)
        assert [k for k, _ in mine] == list(range(1, len(mine) + 1))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.dictionaries(st.sampled_from(["a", "b", "c"]),
                       st.lists(st.one_of(st.integers(-5, 5).map(float),
                                          st.floats(-1e6, 1e6, allow_nan=False)),
                                min_size=1, max_size=40),
                       min_size=1, max_size=3))
def test_distributed_path_matches_numpy(spark, groups):
    _check(spark, groups)


def test_repeated_values_match_numpy(spark):
    rng = np.random.default_rng(3)
    groups = {"a": [1.0], "b": [2.0, 2.0, 2.0, 7.0],
              "c": [float(x) for x in rng.choice([1.0, 2.0, 3.5], 50)]
              + [float(x) for x in rng.normal(size=50)]}
    _check(spark, groups, buckets=None)
    _check(spark, groups, buckets=7)


def test_ranks_in_key_order(spark):
    df = spark.createDataFrame([(k % 3, f"k{k:03d}") for k in range(200)], "f long, id string")
    for buckets in (None, 5):
        got = global_rank(df, ["f", "id"], buckets=buckets).collect()
        expected = {key: i + 1 for i, key in enumerate(sorted((r.f, r.id) for r in got))}
        assert all(r["rank"] == expected[(r.f, r.id)] for r in got)


def test_customer_metrics_match_numpy_and_a_plain_window(spark, data_root):
    tx = read_transactions(spark, os.path.join(data_root, "sf0.01"))
    metrics = R.rfm_by_orders(tx).persist()
    got = {(r.metric, r.p): r.edge for r in
           exact_quantiles(R.metrics_long(metrics), "value", PROBS, ["metric"], buckets=6).collect()}
    values = metrics.toPandas()
    for metric in ("recency", "frequency", "monetary"):
        arr = values[metric].dropna().astype(float)
        for p in PROBS:
            assert np.isclose(got[(metric, p)], np.quantile(arr, p), rtol=1e-12)
    window = Window.orderBy("frequency", "customer_id")
    plain = metrics.select("customer_id", F.row_number().over(window).cast("long").alias("rank"))
    spread = global_rank(metrics, ["frequency", "customer_id"], buckets=6).select(
        "customer_id", "rank")
    assert plain.exceptAll(spread).count() == 0 and spread.count() == plain.count()
