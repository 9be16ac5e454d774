"""Customer scores seen per store and per segment.

The customer table is as large as the customer base, so it is never
broadcast by hint; adaptive execution picks a broadcast only when the
measured size is small, and splits a skewed customer (such as a generic
walk-in account) across tasks in a sort-merge join.  Where only per-store
figures are wanted, transactions are first reduced to one row per
(customer, store) so the join carries pairs, not every transaction row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clientela.operators.filters import customer_stores, ranked, with_rank
from clientela.operators.sales import money_sum
from clientela.schema import MARGIN_RATE, SEGMENTS


def attach_scores(tx: DataFrame, rfm: DataFrame) -> DataFrame:
    """Each transaction row with its customer's metrics and additive scores."""
    scores = rfm.select("customer_id", "recency", "frequency", "monetary", "r", "f", "m",
                        "rfm_score")
    rows = tx.where(F.col("customer_id").isNotNull()).select(
        "line_key", "customer_id", "store", "hour", "sales")
    return rows.join(scores, "customer_id").select(
        "line_key", "customer_id", "store", "hour", "sales", "recency", "frequency",
        "monetary", "r", "f", "m", "rfm_score")


def customer_store_scores(tx: DataFrame, rfm: DataFrame) -> DataFrame:
    """Each distinct (customer, store) pair with the customer's metrics and total."""
    return customer_stores(tx).join(
        rfm.select("customer_id", "recency", "frequency", "monetary", "rfm_score"),
        "customer_id")


def attach_segment(tx: DataFrame, segments: DataFrame) -> DataFrame:
    """Each transaction row with its customer's code-model segment."""
    rows = tx.where(F.col("customer_id").isNotNull()).select(
        "line_key", "customer_id", "store", "hour", "sales")
    return rows.join(segments.select("customer_id", "segment"), "customer_id").select(
        "line_key", "customer_id", "store", "hour", "sales", "segment")


def customer_store_totals(tx: DataFrame) -> DataFrame:
    """Rows and sales per (customer, store), null customers and stores kept."""
    return tx.groupBy("customer_id", "store").agg(
        F.count(F.lit(1)).alias("rows"), money_sum().alias("sales"))


def store_score_by_rows(tx: DataFrame, rfm: DataFrame) -> DataFrame:
    """Mean additive score per store, each transaction row weighing one.

    Equivalent to averaging the score over the rows of :func:`attach_scores`,
    computed from (customer, store) row counts instead.
    """
    pairs = customer_store_totals(tx.where(F.col("customer_id").isNotNull()
                                           & F.col("store").isNotNull()))
    joined = pairs.join(rfm.select("customer_id", "rfm_score"), "customer_id")
    scored_rows = F.when(F.col("rfm_score").isNotNull(), F.col("rows"))
    agg = joined.groupBy("store").agg(
        F.sum(F.col("rows") * F.col("rfm_score")).alias("_weighted"),
        F.coalesce(F.sum(scored_rows), F.lit(0)).alias("rows"))
    return agg.select("store", F.try_divide(F.col("_weighted").cast("double"),
                                            F.col("rows").cast("double")).alias("mean_score"),
                      F.col("rows").cast("long").alias("rows"))


def store_score_by_customers(tx: DataFrame, rfm: DataFrame) -> DataFrame:
    """Mean additive score per store, each customer who bought there weighing one."""
    pairs = customer_store_scores(tx, rfm).where(F.col("store").isNotNull())
    return pairs.groupBy("store").agg(
        F.avg("rfm_score").alias("mean_score"),
        F.count("rfm_score").alias("customers"))


def competitive_map(tx: DataFrame, rfm: DataFrame, margin_rate: float = MARGIN_RATE) -> DataFrame:
    """Per store: fanned-out customer spend, row-weighted score, margin and sales.

    ``monetary_sum`` adds a customer's total spend once per row they have in
    the store, as the competitive-map chart plots it; it is not store sales, which are
    reported beside it.
    """
    pairs = customer_store_totals(tx.where(F.col("store").isNotNull()))
    joined = pairs.join(rfm.select("customer_id", "monetary", "rfm_score"), "customer_id", "left")
    matched = F.col("monetary").isNotNull()
    agg = joined.groupBy("store").agg(
        F.sum(F.col("rows") * F.col("monetary")).alias("_fanned"),
        F.sum(F.col("rows") * F.col("rfm_score")).alias("_weighted"),
        F.sum(F.when(F.col("rfm_score").isNotNull(), F.col("rows"))).alias("_scored"),
        F.max(matched.cast("int")).alias("_matched"),
        money_sum().alias("sales"))
    monetary_sum = F.col("_fanned").cast("double")
    return (agg.where(F.col("_matched") == 1)
            .select("store", monetary_sum.alias("monetary_sum"),
                    F.try_divide(F.col("_weighted").cast("double"),
                                 F.col("_scored").cast("double")).alias("mean_score"),
                    (monetary_sum * margin_rate).alias("estimated_margin"), "sales"))


def store_customer_overlap(tx: DataFrame) -> DataFrame:
    """For each pair of stores, the customers who bought in both.

    Customers are first reduced to their sorted set of stores and the sets
    are counted, so pairs are expanded once per distinct store set rather
    than once per customer.
    """
    sets = (customer_stores(tx).where(F.col("store").isNotNull())
            .groupBy("customer_id").agg(F.array_sort(F.collect_set("store")).alias("stores"))
            .where(F.size("stores") >= 2)
            .groupBy("stores").agg(F.count(F.lit(1)).alias("customers")))
    pairs = F.expr("flatten(transform(stores, (a, i) -> "
                   "transform(slice(stores, i + 2, size(stores)), b -> struct(a, b))))")
    return (sets.select(F.explode(pairs).alias("_p"), "customers")
            .groupBy(F.col("_p.a").alias("store_a"), F.col("_p.b").alias("store_b"))
            .agg(F.sum("customers").cast("long").alias("customers")))


def segment_sales_matrix(tx: DataFrame, segments: DataFrame, by: str,
                         names: Sequence[str] = SEGMENTS) -> DataFrame:
    """Sales with rows = ``by`` (store or hour) and one column per segment, holes 0."""
    per_customer = (tx.where(F.col("customer_id").isNotNull() & F.col(by).isNotNull())
                    .groupBy("customer_id", by).agg(money_sum().alias("sales")))
    joined = per_customer.join(segments.select("customer_id", "segment"), "customer_id")
    wide = joined.groupBy(by).pivot("segment", list(names)).agg(money_sum())
    return wide.na.fill(0, subset=list(names))


def segment_sales(tx: DataFrame, segments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sales per segment and combination of ``keys``, null keys kept.

    Each customer is first reduced to one row per combination, so an account
    with very many rows adds few rows to the join.
    """
    per_customer = (tx.where(F.col("customer_id").isNotNull())
                    .groupBy("customer_id", *keys).agg(money_sum().alias("sales")))
    return (per_customer.join(segments.select("customer_id", "segment"), "customer_id")
            .groupBy(*keys, "segment").agg(money_sum().alias("sales")))


def segment_sales_grid(tx: DataFrame, segments: DataFrame | None, by: str,
                       names: Sequence[str] = SEGMENTS) -> DataFrame:
    """Long form of :func:`segment_sales_matrix`: every (``by``, segment) cell, 0 for holes.

    Without ``segments``, ``tx`` is a table of :func:`segment_sales`, which
    serves several grids.
    """
    kept = tx.where(F.col(by).isNotNull())
    cells = kept if segments is None else segment_sales(kept, segments, [by])
    sums = [money_sum(F.when(F.col("segment") == s, F.col("sales"))) for s in names]
    row = F.array(*[F.struct(F.lit(s).alias("segment"), total.alias("sales"))
                    for s, total in zip(names, sums)])
    return cells.groupBy(by).agg(row.alias("_row")).select(by, F.inline("_row"))


def segment_sizes(segments: DataFrame) -> DataFrame:
    """Customers per observed segment."""
    return segments.groupBy("segment").agg(F.count(F.lit(1)).alias("customers"))


def segment_mean_monetary(segments: DataFrame) -> DataFrame:
    """Mean customer spend per observed segment, each customer weighing one."""
    return segments.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg(F.col("monetary").cast("double")).alias("mean_monetary"))


def ranked_segments(segments: DataFrame) -> DataFrame:
    """Segments ranked by customer count, largest first, ties by name (four rows)."""
    return ranked(segment_sizes(segments), "customers", "segment", descending=True)


def rfm_code_distribution(segments: DataFrame) -> DataFrame:
    """Customers per 3-digit code (null code as one row), with its segment."""
    return segments.groupBy("rfm_code").agg(
        F.first("segment").alias("segment"), F.count(F.lit(1)).alias("customers"))


def rfm_score_distribution(scored: DataFrame) -> DataFrame:
    """Customers per additive total score and their share of all customers."""
    counts = scored.groupBy("rfm_score").agg(F.count(F.lit(1)).alias("customers"))
    # At most 14 rows (scores 3..15 and null): the total is a tiny window.
    total = F.sum("customers").over(Window.partitionBy())
    return counts.withColumn("share_pct", F.col("customers") * 100.0 / total)


def ranked_store_scores(scores: DataFrame) -> DataFrame:
    """Stores ``(store, mean_score)`` ranked from the lowest score; missing scores come last."""
    return with_rank(scores, [F.asc_nulls_last("mean_score"), F.asc("store")]).select(
        "rank", "store", "mean_score")


def store_chart_labels(shares: DataFrame, scores: DataFrame) -> DataFrame:
    """Each store's share and mean score to two decimals, exact halves to the even digit."""
    return (shares.join(scores, "store", "left")
            .select("store", F.bround("share_pct", 2).alias("share_label"),
                    F.bround("mean_score", 2).alias("score_label")))
