"""Which product categories are bought together in one order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientela.session import materialize

#: Categories of an order that are paired in one row; a fuller order is spread over several.
BASKET_PART = 64


def category_affinity(tx: DataFrame, part: int = BASKET_PART) -> DataFrame:
    """Pairs of categories found together, and how much more often than by chance.

    Returns ``(category_a, category_b, orders, orders_a, orders_b, lift)`` for
    every pair in byte order that shares an order; lift is the number of shared
    orders divided by what independent categories would share.  A category
    counts once per order.

    Each order becomes a basket, and equal baskets are counted before their
    pairs are formed.  An order with more than ``part`` categories is dealt
    into several parts by the hash of the category, and every two parts meet
    in a row of their own, so that no row holds more than about two parts.
    """
    held = materialize(tx.where("order_id is not null and category is not null")
                       .select("order_id", "category").distinct(), "order-categories")
    sizes = materialize(held.groupBy("order_id").agg(F.ceil(F.count("*") / part).alias("parts")), "order-sizes")
    dealt = held.join(sizes, "order_id").withColumn("own", F.expr("pmod(xxhash64(category), parts)"))
    met = dealt.select("order_id", "category", "own", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
                       .alias("other"))
    sides = met.select("order_id", "category", F.least("own", "other").alias("first"),
                       F.greatest("own", "other").alias("second"), (F.col("own") > F.col("other")).alias("upper"))

    def members(side: F.Column) -> F.Column:
        return F.array_sort(F.collect_list(F.when(side, F.col("category"))))

    baskets = (sides.groupBy("order_id", "first", "second")
               .agg(members(~F.col("upper")).alias("low"), members(F.col("upper")).alias("high"))
               .groupBy("low", "high", (F.col("first") == F.col("second")).alias("alone"))
               .agg(F.count("*").alias("orders")))
    within = F.expr("flatten(transform(low, (a, i) -> transform(slice(low, i + 2, size(low)), b -> struct(a, b))))")
    across = F.expr("flatten(transform(low, a -> transform(high, b -> struct(least(a, b) as a, greatest(a, b) as b))))")
    pairs = (baskets.select(F.explode(F.when(F.col("alone"), within).otherwise(across)).alias("pair"), "orders")
             .groupBy(F.col("pair.a").alias("category_a"), F.col("pair.b").alias("category_b"))
             .agg(F.sum("orders").alias("orders")))
    single = held.groupBy("category").agg(F.count("*").alias("n"))
    for letter in "ab":
        pairs = pairs.join(single.select(F.col("category").alias(f"category_{letter}"),
                                         F.col("n").alias(f"orders_{letter}")), f"category_{letter}")
    together = F.col("orders").cast("double") * F.lit(sizes.count())
    return pairs.select("category_a", "category_b", "orders", "orders_a", "orders_b",
                        (together / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"))
