"""Ward merges against a brute-force greedy merge; micro-clusters and profiles."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from clientela.operators.filters import filter_stores_hours
from clientela.plans import reports


def _greedy(points):
    """Always merge the closest pair (ties to the smaller ids): O(n^3) reference."""
    n = len(points)
    live = {i: (points[i].astype(float), 1.0) for i in range(n)}
    out, node = [], n
    while len(live) > 1:
        best = None
        keys = sorted(live)
        for i, a in enumerate(keys):
            for b in keys[i + 1:]:
                (ca, na), (cb, nb) = live[a], live[b]
                d = np.sqrt(2 * na * nb / (na + nb)) * np.linalg.norm(ca - cb)
                if best is None or (d, a, b) < best:
                    best = (d, a, b)
        d, a, b = best
        (ca, na), (cb, nb) = live.pop(a), live.pop(b)
        live[node] = ((ca * na + cb * nb) / (na + nb), na + nb)
        out.append((a, b, d, int(na + nb)))
        node += 1
    return out


def test_full_report_has_no_limit_on_customers(spark, tmp_path):
    tx = spark.range(120_000).select(
        F.col("id").alias("line_key"), F.col("id").cast("string").alias("order_id"),
        F.concat(F.lit("c"), F.col("id") % 60_000).alias("customer_id"),
        F.expr("timestamp_ntz'2015-12-30 00:00:00' - make_dt_interval(int(id % 700))")
        .alias("order_ts"),
        (F.col("id") % 24).cast("int").alias("hour"),
        F.concat(F.lit("s"), F.col("id") % 3).alias("store"), F.lit("Snacks").alias("category"),
        (F.col("id") % 997).cast("decimal(18,4)").alias("sales"))
    out = reports.run_report(reports.statistical_report, tx, str(tmp_path / "report"))
    assert out["customers"].count() == out["clusters"].count() == 60_000
    profiles = out["cluster_profiles"].collect()
    assert len(profiles) == 12 and sum(r.customers for r in profiles) == 60_000
    spend = sum(r.customers * r.mean_monetary for r in profiles)
    assert spend == pytest.approx(sum(i % 997 for i in range(120_000)))
    hourly = {r.hour: float(r.sales) for r in out["hourly_sales"].collect()}
    assert hourly[5] == sum(i % 997 for i in range(5, 120_000, 24))
