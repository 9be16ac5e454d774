"""What is known of each customer: purchases, habits and their own rhythm."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientela.schema import DEFAULT_AS_OF


def usual_values(tx: DataFrame) -> DataFrame:
    """The store, hour and category found in the most of each customer's orders.

    An order counts once for every value that it holds.  Ties go to the lower
    hour and to the text that comes first in byte order.  Each kind of value is
    counted on its own, from the few columns it needs, so that a task holds
    the distinct values of one kind only.
    """
    def count(kind: str, number: str, text: str) -> DataFrame:
        held = (tx.where("customer_id is not null and order_id is not null").where(F.col(kind).isNotNull())
                .select("customer_id", "order_id", kind).distinct())
        return held.groupBy("customer_id", kind).agg((-F.count("*")).alias("rank")).select(
            "customer_id", F.lit(kind).alias("kind"), F.expr(number).cast("int").alias("number"),
            F.expr(text).cast("string").alias("text"), "rank")

    counts = (count("store", "null", "store").unionByName(count("hour", "hour", "null"))
              .unionByName(count("category", "null", "category")))

    def first(kind: str, field: str) -> F.Column:
        best = F.min(F.when(F.col("kind") == kind, F.struct("rank", field)))
        return best[field].alias(f"usual_{kind}")

    return counts.groupBy("customer_id").agg(first("store", "text"), first("hour", "number"), first("category", "text"))


def customer_profiles(tx: DataFrame, segments: DataFrame) -> DataFrame:
    """One record per customer: first and last date, orders, spend, ``segment`` and usual values."""
    day = F.to_date("order_ts")
    totals = tx.where("customer_id is not null").groupBy("customer_id").agg(
        F.min(day).alias("first_date"), F.max(day).alias("last_date"), F.count_distinct("order_id").alias("orders"),
        F.coalesce(F.sum("sales"), F.lit(0)).cast("decimal(28,4)").alias("spend"))
    return (totals.join(segments.select("customer_id", "segment"), "customer_id", "left")
            .join(usual_values(tx), "customer_id", "left")
            .select("customer_id", "first_date", "last_date", "orders", "spend", "segment",
                    "usual_store", "usual_hour", "usual_category"))


def overdue_customers(tx: DataFrame, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Customers who have stayed away for longer than between any two of their purchase days.

    A customer is reduced to distinct days at once, so the work per account is
    bounded by the calendar.  ``usual_gap`` is the median gap in days; one
    purchase day gives no gap and no row.
    """
    days = tx.where("customer_id is not null and order_ts is not null").groupBy("customer_id").agg(
        F.array_sort(F.collect_set(F.to_date("order_ts"))).alias("days")).where(F.size("days") > 1)
    gaps = F.expr("array_sort(transform(slice(days, 2, size(days) - 1), (d, i) -> datediff(d, days[i])))")
    middle = F.expr("(gaps[(size(gaps) - 1) div 2] + gaps[size(gaps) div 2]) / 2.0D")
    return (days.withColumn("gaps", gaps).select(
        "customer_id", F.size("days").cast("long").alias("purchase_days"), F.array_max("days").alias("last_date"),
        F.datediff(F.lit(as_of.date()), F.array_max("days")).alias("days_away"), middle.alias("usual_gap"),
        F.array_max("gaps").alias("longest_gap")).where("days_away > longest_gap"))
