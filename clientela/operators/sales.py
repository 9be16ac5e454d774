"""Sales tables: by store, hour, date, category and their shares and grids.

Every table drops rows whose group key is null for that table only (a row
without a store still counts by hour) and sums money exactly, an empty sum
being 0.  All of them are one partial-then-final aggregation, so a store or
hour holding a large share of rows costs one row per map task in the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clientela.functions.dates import hour_label
from clientela.operators.filters import first_stores, ranked, top_k
from clientela.schema import MONEY_SUM_TYPE


def money_sum(col: str = "sales"):
    """Exact sum with nulls as 0, as ``decimal(28,4)``."""
    return F.coalesce(F.sum(col), F.lit(0)).cast(MONEY_SUM_TYPE)


def sales_by(tx: DataFrame, *keys: str) -> DataFrame:
    """Sales per combination of ``keys``, rows with any null key left out."""
    kept = tx
    for k in keys:
        kept = kept.where(F.col(k).isNotNull())
    return kept.groupBy(*keys).agg(money_sum().alias("sales"))


def sales_summary(tx: DataFrame, keys: Sequence[str] = ("store", "hour", "category")) -> DataFrame:
    """Sales per combination of those ``keys`` that ``tx`` has, null keys kept.

    Every sales table over these keys, and every filter on them, gives the
    same result on this small table as on the transactions.
    """
    return tx.groupBy(*[k for k in keys if k in tx.columns]).agg(money_sum().alias("sales"))


def sales_by_store(tx: DataFrame) -> DataFrame:
    """Total sales per non-null store (rows with or without customer)."""
    return sales_by(tx, "store")


def sales_by_hour(tx: DataFrame) -> DataFrame:
    """Total sales per observed hour of day."""
    return sales_by(tx, "hour")


def sales_by_hour_store(tx: DataFrame) -> DataFrame:
    """Sales per observed (hour, store) pair, long form."""
    return sales_by(tx, "hour", "store")


def daily_sales_by_store(tx: DataFrame) -> DataFrame:
    """Sales per calendar date of the order and store; gaps are not filled."""
    dated = tx.withColumn("date", F.to_date("order_ts"))
    return sales_by(dated, "date", "store")


def daily_sales_by_category(tx: DataFrame) -> DataFrame:
    """Sales per calendar date of the order and category; gaps are not filled."""
    dated = tx.withColumn("date", F.to_date("order_ts"))
    return sales_by(dated, "date", "category")


def store_hour_profiles(tx: DataFrame, stores: Sequence[str] | None = None,
                        limit: int = 4) -> DataFrame:
    """Hourly sales of the first ``limit`` stores of the selection, in its order.

    The default selection is the non-null store labels in binary string
    order.  One grouped aggregation covers all profiled stores.
    """
    chosen = list(stores)[:limit] if stores is not None else first_stores(tx, limit)
    if not chosen:
        return tx.sparkSession.createDataFrame(
            [], "store string, position int, hour int, sales decimal(28,4)")
    position = None
    for i, s in enumerate(chosen):
        cond = F.col("store") == s
        position = F.when(cond, i + 1) if position is None else position.when(cond, i + 1)
    kept = tx.where(F.col("store").isin(chosen))
    return (sales_by(kept, "store", "hour")
            .select("store", position.cast("int").alias("position"), "hour", "sales"))


def sales_hierarchy(tx: DataFrame, path: Sequence[str] = ("store", "category")) -> DataFrame:
    """Store/category tree: leaf totals plus store subtotals, no grand total.

    ``rollup`` computes both levels in one aggregation; ``grouping`` tells a
    subtotal from a leaf whose category is null, which stays a leaf.
    """
    top, leaf = path
    rolled = (tx.where(F.col(top).isNotNull())
              .rollup(top, leaf)
              .agg(money_sum().alias("sales"), F.grouping(leaf).alias("_sub"),
                   F.grouping(top).alias("_all")))
    return (rolled.where(F.col("_all") == 0)
            .select(F.when(F.col("_sub") == 1, F.lit(top)).otherwise(F.lit(leaf)).alias("level"),
                    F.col(top), F.col(leaf), "sales"))


def sales_breakdown(tx: DataFrame) -> DataFrame:
    """The store/category tree when the input has a category, else store totals."""
    if "category" in tx.columns:
        return sales_hierarchy(tx)
    return sales_by_store(tx).select(F.lit("store").alias("level"), "store",
                                     F.lit(None).cast("string").alias("category"), "sales")


def with_share(df: DataFrame, part: str = "sales", over: Sequence[str] = (),
               name: str = "share_pct") -> DataFrame:
    """Add 100 * part / sum(part) over ``over`` groups; null when that sum is 0.

    Meant for already aggregated tables (one row per store or category), so
    the window holds a handful of rows per group.
    """
    total = F.sum(part).over(Window.partitionBy(*over))
    share = F.try_divide(F.col(part).cast("double") * 100.0, total.cast("double"))
    return df.withColumn(name, F.when(total != 0, share))


def store_sales_share(tx: DataFrame) -> DataFrame:
    """Each store's percentage of the sales of all returned stores."""
    return with_share(sales_by_store(tx))


def category_share_by_store(tx: DataFrame) -> DataFrame:
    """Each category leaf's percentage of its store's subtotal."""
    leaves = sales_hierarchy(tx).where(F.col("level") == "category").drop("level")
    return with_share(leaves, over=["store"])


def hour_store_matrix(tx: DataFrame, stores: Sequence[str] | None = None) -> DataFrame:
    """Wide matrix: one row per observed hour, one column per store, holes 0.

    The pivot values are the store labels, so they are listed first (a small
    distinct query) unless given.
    """
    kept = tx.where(F.col("hour").isNotNull() & F.col("store").isNotNull())
    if stores is None:
        stores = [r["store"] for r in kept.select("store").distinct().orderBy("store").collect()]
    wide = kept.groupBy("hour").pivot("store", list(stores)).agg(money_sum())
    # Store labels may differ only in case, so columns are filled by position.
    slots = [f"_s{i}" for i in range(len(stores))]
    filled = wide.toDF("hour", *slots).na.fill(0, subset=slots)
    return filled.toDF("hour", *stores).orderBy("hour")


def hour_store_grid(tx: DataFrame) -> DataFrame:
    """Long form of the hour-by-store matrix: observed hours x observed stores, 0 for holes.

    The observed hours (at most 24) are listed first and exploded onto each
    observed store; the cell sums are joined onto that grid.
    """
    cells = sales_by_hour_store(tx)
    hours = sorted(r["hour"] for r in cells.select("hour").distinct().collect())
    if not hours:
        return cells
    grid = cells.select("store").distinct().select(
        F.explode(F.array(*[F.lit(h) for h in hours])).alias("hour"), "store")
    return (grid.join(cells, ["hour", "store"], "left")
            .select("hour", "store", F.coalesce("sales", F.lit(0).cast(MONEY_SUM_TYPE))
                    .alias("sales")))


def sales_density(tx: DataFrame) -> DataFrame:
    """Full hour x store grid of sales, 0 for cells without rows.

    Hours run from the smallest to the largest observed hour.  The grid is
    built by exploding the hour range on each observed store, then the cell
    sums are joined onto it.
    """
    kept = tx.where(F.col("hour").isNotNull())
    bounds = kept.agg(F.min("hour").alias("lo"), F.max("hour").alias("hi")).first()
    cells = sales_by_hour_store(kept)
    if bounds is None or bounds["lo"] is None:
        return cells
    stores = kept.where(F.col("store").isNotNull()).select("store").distinct()
    grid = stores.select(F.explode(F.sequence(F.lit(bounds["lo"]), F.lit(bounds["hi"])))
                         .alias("hour"), "store")
    return (grid.join(cells, ["hour", "store"], "left")
            .select("hour", "store", F.coalesce("sales", F.lit(0).cast(MONEY_SUM_TYPE))
                    .alias("sales")))


def peak_hours(tx: DataFrame, k: int = 3) -> DataFrame:
    """The k hours with the highest sales, ties to the lower hour."""
    ranked = top_k(sales_by_hour(tx), [F.desc("sales"), F.asc("hour")], k)
    return ranked.select("rank", "hour", hour_label("hour").alias("hour_label"), "sales")


def valley_hours(tx: DataFrame, k: int = 3) -> DataFrame:
    """The k observed hours with the lowest sales, ties to the lower hour."""
    ranked = top_k(sales_by_hour(tx), [F.asc("sales"), F.asc("hour")], k)
    return ranked.select("rank", "hour", hour_label("hour").alias("hour_label"), "sales")


def peak_valley_text(tx: DataFrame, k: int = 3) -> DataFrame:
    """The labels of the k busiest and the k quietest hours in rank order, one line each.

    A table without readable hours gives empty lines.
    """
    kinds = tx.sparkSession.createDataFrame([("peak",), ("valley",)], "kind string")
    hours = peak_hours(tx, k).withColumn("kind", F.lit("peak")).unionByName(
        valley_hours(tx, k).withColumn("kind", F.lit("valley")))
    lines = hours.groupBy("kind").agg(F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("rank", "hour_label"))), lambda h: h["hour_label"]),
        ", ").alias("hours"))
    return kinds.join(lines, "kind", "left").select("kind", F.coalesce("hours", F.lit("")).alias("hours"))


def peak_valley_by_store(tx: DataFrame, k: int = 3) -> DataFrame:
    """Per store, the k busiest and k quietest observed hours.

    Each store has at most 24 hourly rows, so the per-store windows are small.
    """
    cells = sales_by_hour_store(tx)
    peak = F.row_number().over(Window.partitionBy("store").orderBy(F.desc("sales"), "hour"))
    valley = F.row_number().over(Window.partitionBy("store").orderBy(F.asc("sales"), "hour"))
    both = cells.select("store", "hour", "sales", peak.alias("_peak"), valley.alias("_valley"))
    kinds = F.explode(F.array(
        F.struct(F.lit("peak").alias("kind"), F.col("_peak").alias("rank")),
        F.struct(F.lit("valley").alias("kind"), F.col("_valley").alias("rank"))))
    return (both.select("store", "hour", "sales", kinds.alias("_k"))
            .where(F.col("_k.rank") <= k)
            .select("store", "_k.kind", F.col("_k.rank").cast("int").alias("rank"), "hour", "sales"))


def ranked_store_sales(tx: DataFrame) -> DataFrame:
    """Stores ranked by total sales, highest first, ties by name (one row per store)."""
    return ranked(sales_by_store(tx), "sales", "store", descending=True)
