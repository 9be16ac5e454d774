"""Store and hour filters, store lists, projections and previews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def store_predicate(stores: Sequence[str | None] | None):
    """Predicate selecting ``stores`` exactly; ``None`` in the list keeps null stores.

    ``stores=None`` selects everything (null store included); an empty list
    selects nothing.
    """
    if stores is None:
        return F.lit(True)
    values = [s for s in stores if s is not None]
    cond = F.col("store").isin(values) if values else F.lit(False)
    if any(s is None for s in stores):
        cond = cond | F.col("store").isNull()
    return cond


def filter_stores(tx: DataFrame, stores: Sequence[str | None] | None = None) -> DataFrame:
    """Keep the rows of the selected stores (see :func:`store_predicate`)."""
    if stores is None:
        return tx
    return tx.where(store_predicate(stores))


def filter_hours(tx: DataFrame, lo: int = 0, hi: int = 23) -> DataFrame:
    """Keep rows whose hour lies in ``lo..hi``; a null hour is never kept."""
    return tx.where(F.col("hour").between(lo, hi))


def filter_stores_hours(tx: DataFrame, stores: Sequence[str | None] | None = None,
                        lo: int = 0, hi: int = 23) -> DataFrame:
    """The filter every filtered report applies first: stores AND hour range."""
    return filter_hours(filter_stores(tx, stores), lo, hi)


def list_stores(tx: DataFrame) -> DataFrame:
    """Distinct store labels of the (unfiltered) table, compared exactly."""
    return tx.select("store").distinct()


def first_stores(tx: DataFrame, limit: int) -> list[str]:
    """The first ``limit`` non-null store labels in binary string order.

    Only ``limit`` labels reach the driver, whatever the number of stores.
    """
    rows = (tx.where(F.col("store").isNotNull()).select("store").distinct()
            .orderBy("store").limit(limit).collect())
    return [r["store"] for r in rows]


def customer_stores(tx: DataFrame) -> DataFrame:
    """Distinct (customer, store) pairs among rows with a customer."""
    return tx.where(F.col("customer_id").isNotNull()).select("customer_id", "store").distinct()


def select_metrics(rfm: DataFrame, columns: Sequence[str] = ("recency", "monetary")) -> DataFrame:
    """The customer id plus the chosen metric columns, in the given order."""
    return rfm.select("customer_id", *columns)


def with_rank(df: DataFrame, order_by: Sequence, name: str = "rank") -> DataFrame:
    """Number the rows of a small, already limited result 1..n in ``order_by`` order.

    The window has no partition key, so it is only applied to bounded tables
    (top-k results, one row per store, segment or score).
    """
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order_by)).cast("int"))


def top_k(df: DataFrame, order_by: Sequence, k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order_by`` order with their rank.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by one
    merge of k rows per partition, so no task ever sorts the whole input.
    """
    return with_rank(df.orderBy(*order_by).limit(k), order_by, name)


def preview(df: DataFrame, order_by: Sequence, n: int = 5) -> DataFrame:
    """The first ``n`` rows of any table in ``order_by`` order, ranked 1..n."""
    return top_k(df, list(order_by), n).select("rank", *df.columns)


def ranked(df: DataFrame, measure: str, key: str, descending: bool = True) -> DataFrame:
    """An aggregated table ordered by ``measure`` (ties by ``key``) with ranks 1..n.

    Meant for small result tables (one row per store, segment or hour): the
    ranking window holds all their rows in one task.
    """
    order = [F.desc(measure) if descending else F.asc(measure), F.asc(key)]
    return with_rank(df, order).select("rank", *df.columns)


def transaction_preview(tx: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest line key, ranked 1..n."""
    cols = ["line_key", "order_id", "customer_id", "order_ts", "hour",
            "store", "category", "sales"]
    ranked = top_k(tx.select(*cols), [F.col("line_key")], n)
    return ranked.select("rank", *cols)
