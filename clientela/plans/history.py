"""Customers followed over time and across stores.

* monthly snapshots of the additive model, each with its own quintile edges;
* migration between code-model segments from one year end to the next;
* additive scores computed separately inside each store.

All three stay single Spark jobs: snapshots and stores are group keys of the
same aggregation, quantile and ranking steps, never a driver-side loop.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clientela.functions.dates import days_since
from clientela.operators import rfm as R
from clientela.operators.filters import filter_hours
from clientela.schema import MONEY_SUM_TYPE
from clientela.session import materialize

SNAPSHOT_COLUMNS = ["snapshot", "customer_id", "recency", "frequency", "monetary", "r", "f", "m",
                    "rfm_score"]


def month_end_snapshots(tx: DataFrame, first: _dt.date = _dt.date(2013, 1, 31),
                        last: _dt.date = _dt.date(2015, 12, 31)) -> DataFrame:
    """Additive RFM of every customer as of each month end from ``first`` to ``last``.

    A snapshot M uses the rows dated before M + 1 day; recency is measured
    from M 00:00.  Rows are reduced to (customer, month) totals, a running
    window per customer turns them into cumulative metrics, and each
    cumulative row is repeated for the snapshots until the customer's next
    active month -- so the work is proportional to the output.
    """
    months = (last.year - first.year) * 12 + last.month - first.month + 1
    base = _dt.date(first.year, first.month, 1)
    dated = tx.where(F.col("customer_id").isNotNull() & F.col("order_ts").isNotNull())
    idx = F.greatest(F.lit(0), F.months_between(
        F.trunc(F.to_date("order_ts"), "month"), F.lit(base)).cast("int"))
    monthly = (dated.withColumn("_m", idx).where(F.col("_m") < months)
               .groupBy("customer_id", "_m")
               .agg(F.max("order_ts").alias("_last"), F.count(F.lit(1)).alias("_rows"),
                    F.sum("sales").alias("_sales")))
    w = Window.partitionBy("customer_id").orderBy("_m")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = monthly.select(
        "customer_id", "_m",
        F.max("_last").over(running).alias("_last"),
        F.sum("_rows").over(running).alias("frequency"),
        F.coalesce(F.sum("_sales").over(running), F.lit(0)).cast(MONEY_SUM_TYPE).alias("monetary"),
        F.coalesce(F.lead("_m").over(w), F.lit(months)).alias("_next"))
    per_snapshot = cum.select(
        "customer_id", "_last", "frequency", "monetary",
        F.explode(F.sequence(F.col("_m"), F.col("_next") - 1)).alias("_s"))
    snap = F.last_day(F.add_months(F.lit(base), F.col("_s")))
    metrics = per_snapshot.select(
        snap.alias("snapshot"), "customer_id",
        days_since(F.col("_last"), snap.cast("timestamp_ntz")).alias("recency"),
        F.col("frequency").cast("long").alias("frequency"), "monetary")
    # The metrics feed the edges and the scores: computed once.
    metrics = materialize(metrics, "snapshot-metrics")
    return R.additive_scores(metrics, group_cols=["snapshot"]).select(*SNAPSHOT_COLUMNS)


def write_snapshots(snapshots: DataFrame, path: str) -> None:
    """Write snapshots partitioned by date into the snapshot table at ``path``.

    This is the table's update operation: the snapshot months present in
    ``snapshots`` replace the same months already stored (dynamic partition
    overwrite); other months are left as they are.
    """
    (snapshots.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("snapshot").parquet(path))


def code_model_at(tx: DataFrame, dates: Sequence[_dt.date]) -> DataFrame:
    """Code-model segments of the customers as of each date (group key ``as_of``).

    For as-of date D, rows dated before D + 1 day count and recency is
    measured from D 00:00.  Each date is one group of the same job.
    """
    dated = tx.where(F.col("order_ts").isNotNull() & F.col("customer_id").isNotNull())
    stacked = (dated.withColumn("as_of", F.explode(F.array(*[F.lit(d) for d in dates])))
               .where(F.col("order_ts") < F.date_add("as_of", 1).cast("timestamp_ntz")))
    metrics = materialize(
        R.rfm_by_orders(stacked, F.col("as_of").cast("timestamp_ntz"), group_cols=["as_of"]),
        "as-of-metrics")
    scored = R.code_scores(metrics, group_cols=["as_of"])
    return R.assign_segments(scored)


def segment_migration(tx: DataFrame, start: _dt.date = _dt.date(2014, 12, 31),
                      end: _dt.date = _dt.date(2015, 12, 31)) -> DataFrame:
    """Customers per (segment at ``start``, segment at ``end``); null when new."""
    seg = code_model_at(tx, [start, end])
    before = seg.where(F.col("as_of") == F.lit(start)).select(
        "customer_id", F.col("segment").alias("from_segment"))
    after = seg.where(F.col("as_of") == F.lit(end)).select(
        "customer_id", F.col("segment").alias("to_segment"))
    return (after.join(before, "customer_id", "left")
            .groupBy("from_segment", "to_segment").agg(F.count(F.lit(1)).alias("customers")))


def rfm_per_store(tx: DataFrame, lo: int = 0, hi: int = 23) -> DataFrame:
    """Additive RFM inside each store, with that store's own quintile edges."""
    rows = filter_hours(tx.where(F.col("store").isNotNull()), lo, hi)
    metrics = materialize(R.rfm_by_rows(rows, group_cols=["store"]), "store-metrics")
    return R.additive_scores(metrics, group_cols=["store"]).select(
        "store", "customer_id", "recency", "frequency", "monetary", "r", "f", "m", "rfm_score")


def cohort_retention(tx: DataFrame) -> DataFrame:
    """Of the customers who first bought in a month, how many buy again in each later month.

    Returns ``(cohort, month_offset, customers, cohort_size, retention_pct)``
    for every month with a buyer; the first has offset 0 and 100 percent.  A
    customer is reduced to the distinct months of their purchases at once, so
    an account with very many rows weighs no more than its months.
    """
    bought = tx.where("customer_id is not null and order_ts is not null").select(
        "customer_id", F.trunc(F.to_date("order_ts"), "month").alias("month"))
    months = bought.groupBy("customer_id").agg(F.collect_set("month").alias("months"))
    visits = months.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month"))
    calendar = lambda day: F.year(day) * 12 + F.month(day)
    counts = visits.groupBy("cohort", (calendar("month") - calendar("cohort")).alias("month_offset")).agg(
        F.count("*").alias("customers"))
    size = F.max(F.when(F.col("month_offset") == 0, F.col("customers"))).over(Window.partitionBy("cohort"))
    return counts.withColumn("cohort_size", size).withColumn(
        "retention_pct", 100.0 * F.col("customers") / F.col("cohort_size"))
