"""Approximate operators for very large customer bases.

* quintile edges from Spark's mergeable quantile summary
  (``percentile_approx``), whose rank error is at most n / accuracy;
* distinct customers per store from HyperLogLog++ (``approx_count_distinct``);
* heavy customers (a share of all rows above a threshold) by exact counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientela.operators.rfm import metrics_long
from clientela.schema import METRICS, QUINTILE_PROBS

#: Quantile-summary accuracy: rank error at most n / 10,000 (0.01 %).
DEFAULT_ACCURACY = 10_000


def approx_quintile_edges(rfm: DataFrame, probs: Sequence[float] = QUINTILE_PROBS,
                          accuracy: int = DEFAULT_ACCURACY,
                          metrics: Sequence[str] = METRICS) -> DataFrame:
    """Per metric and p, a data value whose rank is within n/accuracy of p*n.

    One aggregation with map-side partial summaries; the final merge handles
    one small summary per partition.
    """
    spark = rfm.sparkSession
    long = metrics_long(rfm, metrics=metrics)
    qs = (long.where(F.col("value").isNotNull()).groupBy("metric")
          .agg(F.percentile_approx("value", [float(p) for p in probs], accuracy).alias("q")))
    exploded = qs.select("metric", F.posexplode("q").alias("_i", "edge"))
    grid = spark.createDataFrame([(m, i, float(p)) for m in metrics for i, p in enumerate(probs)],
                                 "metric string, _i int, p double")
    return grid.join(exploded, ["metric", "_i"], "left").select("metric", "p", "edge")


def approx_distinct_by(tx: DataFrame, key: str, value: str, name: str,
                       rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null ``value`` per non-null ``key`` (HLL++, rsd 1 %)."""
    return (tx.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.approx_count_distinct(value, rsd).alias(name)))


def approx_customers_per_store(tx: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per store."""
    return approx_distinct_by(tx, "store", "customer_id", "customers", rsd)


def heavy_customers(tx: DataFrame, share: float = 0.01) -> DataFrame:
    """Customers holding at least ``share`` of the rows that have a customer.

    Rows are counted per customer before the shuffle, so a walk-in account
    costs one row per task; at most ``1 / share`` customers can qualify.
    """
    counts = (tx.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
              .agg(F.count(F.lit(1)).alias("rows_est")))
    total = tx.agg(F.count("customer_id").alias("total"))
    return (counts.join(F.broadcast(total), F.col("rows_est") >= share * F.col("total"))
            .select("customer_id", "rows_est"))
