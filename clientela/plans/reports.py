"""Reports: the set of tables each analysis screen shows, built as one Spark job each.

Every report filters the transactions once, materializes the customer table
once (it feeds the quantile edges, the scores and the joins) and derives the
side tables from the same filtered rows.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientela.operators import campaigns, rfm as R, sales as S, stores as ST
from clientela.operators.filters import filter_hours, filter_stores, filter_stores_hours, list_stores
from clientela.schema import DEFAULT_AS_OF
from clientela.session import materialize
from clientela.sources.csv import write_campaign_csv, write_rfm_csv

ADDITIVE_COLUMNS = ["customer_id", "recency", "frequency", "monetary", "r", "f", "m", "rfm_score"]
CODE_COLUMNS = ["customer_id", "recency", "frequency", "monetary", "r", "f", "m", "rfm_code",
                "segment", "recommendation"]

#: Where a row was landed from; no report reads these columns.
LANDING_COLUMNS = ["line_key", "source_file", "loaded_at"]


def additive_customers(tx: DataFrame, as_of: _dt.datetime | None = DEFAULT_AS_OF,
                       keep: bool = True) -> DataFrame:
    """Additive-model customer table of already filtered transactions.

    With ``keep`` the metrics are materialized first, so the edges and the
    scores read them instead of re-aggregating the transactions.
    """
    metrics = R.rfm_by_rows(tx, as_of)
    if keep:
        metrics = materialize(metrics, "additive-metrics")
    return R.additive_scores(metrics).select(*ADDITIVE_COLUMNS)


def code_customers(tx: DataFrame, as_of: _dt.datetime | None = DEFAULT_AS_OF,
                   on_duplicate_edges: str = "raise", keep: bool = True) -> DataFrame:
    """Code-model customer table with segment and recommendation (no filter)."""
    metrics = R.rfm_by_orders(tx, as_of)
    if keep:
        metrics = materialize(metrics, "code-metrics")
    scored = R.code_scores(metrics, on_duplicate_edges=on_duplicate_edges)
    return R.recommend(R.assign_segments(scored)).select(*CODE_COLUMNS)


def additive_rfm_report(tx: DataFrame, stores: Sequence[str | None] | None = None,
                        lo: int = 0, hi: int = 23,
                        as_of: _dt.datetime | None = DEFAULT_AS_OF,
                        promotion_csv: str | None = None) -> dict[str, DataFrame]:
    """The main filtered report.

    Returns the scored customer table (``customers``) and, from the same
    filtered rows: metric histograms, store sales shares, the hour-by-store
    matrix, the store/category tree, the competitive map, peak and valley
    hours and the promotion grid (also written as CSV when a path is given).
    """
    from clientela.operators.stats import metric_histogram

    filtered = filter_stores_hours(tx, stores, lo, hi)
    # Metrics are materialized inside; the scores are a projection over them.
    customers = additive_customers(filtered, as_of)
    # Sales tables and the store list need no customers: they share one pass over the transactions.
    summary = materialize(S.sales_summary(filter_stores(tx, stores)), "sales-summary")
    sales = filter_hours(summary, lo, hi)
    if stores is None:
        selected = list_stores(summary).where(F.col("store").isNotNull())
    else:
        selected = tx.sparkSession.createDataFrame(
            [(s,) for s in stores if s is not None], "store string")
    grid = campaigns.promotion_grid(selected, lo, hi)
    if promotion_csv:
        write_campaign_csv(grid, promotion_csv)
    return {
        "customers": customers,
        "histograms": metric_histogram(customers),
        "store_share": S.store_sales_share(sales),
        "hour_store": S.sales_by_hour_store(sales),
        "hierarchy": S.sales_breakdown(sales),
        "competitive_map": ST.competitive_map(filtered, customers),
        "peak_hours": S.peak_hours(sales),
        "valley_hours": S.valley_hours(sales),
        "promotion_grid": grid,
    }


def code_rfm_segmentation(tx: DataFrame, offers: DataFrame | None = None,
                          as_of: _dt.datetime | None = DEFAULT_AS_OF,
                          customers_csv: str | None = None,
                          playbook_csv: str | None = None) -> dict[str, DataFrame]:
    """Segmentation and campaigns over all transactions (no filter).

    Fails before writing anything when quintile edges repeat.  Returns the
    customer table, segment sizes, store-by-segment and hour-by-segment sales
    and the playbook; the customer table and playbook are written as CSV
    when paths are given.
    """
    customers = materialize(code_customers(tx, as_of), "code-customers")
    if customers_csv:
        write_rfm_csv(customers, customers_csv)
    # A few rows per store and hour: both grids add them up instead of joining every customer again.
    sold = materialize(ST.segment_sales(tx, customers, ["store", "hour"]), "segment-sales")
    out = {
        "customers": customers,
        "segment_sizes": ST.segment_sizes(customers),
        "store_segment": ST.segment_sales_grid(sold, None, "store"),
        "hour_segment": ST.segment_sales_grid(sold, None, "hour"),
    }
    if offers is not None:
        playbook = campaigns.segment_playbook(offers)
        if playbook_csv:
            write_campaign_csv(playbook, playbook_csv)
        out["playbook"] = playbook
    return out


def store_hour_sales_report(tx: DataFrame, stores: Sequence[str | None] | None = None,
                            lo: int = 0, hi: int = 23) -> dict[str, DataFrame]:
    """Store totals with percentage shares, and the hour-by-store matrix.

    The matrix is kept in long form (observed hour x observed store, 0 for
    holes), which stores safely whatever the store labels; use
    :func:`clientela.operators.sales.hour_store_matrix` for the wide view.
    """
    filtered = filter_stores_hours(tx, stores, lo, hi)
    return {
        "store_share": S.store_sales_share(filtered),
        "hour_store_matrix": S.hour_store_grid(filtered),
    }


def write_tables(tables: dict[str, DataFrame], root: str, skip: Sequence[str] = (),
                 parallel: int = 4, mode: str = "errorifexists") -> None:
    """Write every table of a report as Parquet below ``root`` (one folder each).

    The tables are independent, so up to ``parallel`` write jobs are
    submitted at once; Spark schedules their tasks side by side instead of
    leaving executors idle between small jobs.
    """
    from concurrent.futures import ThreadPoolExecutor

    def write(name: str) -> None:
        tables[name].write.mode(mode).parquet(f"{root.rstrip('/')}/{name}")

    names = [n for n in tables if n not in skip]
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        for future in [pool.submit(write, n) for n in names]:
            future.result()


def run_report(build, tx: DataFrame, root: str, *args, **kwargs) -> dict[str, DataFrame]:
    """Build a report over ``tx`` kept in memory, write all its tables, release ``tx``.

    Several tables scan the same rows, so they are parsed once, without the
    columns of :data:`LANDING_COLUMNS`.  Returns the written tables read back.
    """
    kept = tx.drop(*LANDING_COLUMNS).persist()
    try:
        tables = build(kept, *args, **kwargs)
        write_tables(tables, root)
    finally:
        kept.unpersist()
    spark = tx.sparkSession
    return {name: spark.read.parquet(f"{root.rstrip('/')}/{name}") for name in tables}


def statistical_report(tx: DataFrame, stores: Sequence[str | None] | None = None,
                       lo: int = 0, hi: int = 23,
                       as_of: _dt.datetime | None = DEFAULT_AS_OF, clusters: int = 12,
                       promotion_csv: str | None = None) -> dict[str, DataFrame]:
    """The full statistical report: the main report plus distributions and clusters.

    Adds round-width histograms, density curves, the correlation matrix, the
    Ward tree over customer micro-clusters with every customer's cluster and
    the cluster profiles, mean scores per store (both weightings), hourly and
    daily sales.
    """
    from clientela.operators import clustering, stats

    out = additive_rfm_report(tx, stores, lo, hi, as_of, promotion_csv)
    filtered = filter_stores_hours(tx, stores, lo, hi)
    customers = out["customers"]
    tree, labels = clustering.merge_micro_clusters(clustering.micro_clusters(customers), clusters)
    out.update({
        "histograms_nice": stats.metric_histogram_nice(customers),
        "density": stats.metric_density(customers),
        "correlation": stats.metric_correlation(customers),
        "ward_tree": tree,
        "clusters": labels,
        "cluster_profiles": clustering.cluster_profiles(labels.join(customers, "customer_id")),
        "store_score_by_rows": ST.store_score_by_rows(filtered, customers),
        "store_score_by_customers": ST.store_score_by_customers(filtered, customers),
        "hourly_sales": S.sales_by_hour(filtered),
        "daily_sales": S.daily_sales_by_store(filtered),
    })
    return out
