"""Are exported sales complete?  Late rows per month, and sheets against tills."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clientela.operators.store_labels import store_key
from clientela.schema import MONEY_SUM_TYPE
from clientela.streaming.receipts import NET_TYPE, earliest_copies, net_amount, utc_date


def sales_restatements(tx: DataFrame) -> DataFrame:
    """How the sales of each month grew with every month of loading.

    ``known_sales`` is what a report at the end of ``load_month`` shows, and
    ``complete_pct`` the share of the month's rows that had landed by then.
    """
    months = tx.where("order_ts is not null").groupBy(
        F.trunc(F.to_date("order_ts"), "month").alias("sales_month"),
        F.trunc(utc_date("loaded_at"), "month").alias("load_month")).agg(
            F.count("*").alias("rows"), F.coalesce(F.sum("sales"), F.lit(0)).cast(MONEY_SUM_TYPE).alias("sales"))
    month = Window.partitionBy("sales_month")
    so_far = month.orderBy("load_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return months.select("*", F.sum("sales").over(so_far).cast(MONEY_SUM_TYPE).alias("known_sales"),
                         (100.0 * F.sum("rows").over(so_far) / F.sum("rows").over(month)).alias("complete_pct"))


def sheets_against_tills(tx: DataFrame, events: DataFrame) -> DataFrame:
    """Rows and sales of landed sheets beside events and net sales of the tills, per store and day.

    Spellings of a store are brought together after each side is summed up, so
    only totals pass through Python.  A missing store or date is a value of its
    own, and a side without rows counts 0.
    """
    none, no_sales, no_till = (F.lit(0).cast(kind) for kind in ("long", MONEY_SUM_TYPE, NET_TYPE))
    sheets = tx.groupBy("store", F.to_date("order_ts").alias("date")).agg(
        F.count("*").alias("sheet_rows"), none.alias("till_events"),
        F.coalesce(F.sum("sales"), no_sales).alias("sheet_sales"), no_till.alias("till_sales"))
    tills = earliest_copies(events).groupBy("store", utc_date("event_ts").alias("date")).agg(
        none.alias("sheet_rows"), F.count("*").alias("till_events"), no_sales.alias("sheet_sales"),
        F.coalesce(F.sum(net_amount()), no_till).alias("till_sales"))
    both = sheets.unionByName(tills).withColumn("store", store_key("store")).groupBy("store", "date").agg(
        F.sum("sheet_rows").alias("sheet_rows"), F.sum("till_events").alias("till_events"),
        F.sum("sheet_sales").cast(MONEY_SUM_TYPE).alias("sheet_sales"),
        F.sum("till_sales").cast(NET_TYPE).alias("till_sales"))
    return both.withColumn("difference", (F.col("sheet_sales") - F.col("till_sales")).cast(MONEY_SUM_TYPE))
