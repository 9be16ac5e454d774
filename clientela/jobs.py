"""Runnable jobs: each takes a session and a folder of Parquet tables.

Every function here reads the landed tables of ``data_dir`` (``txn_lines``,
``pos_receipts``, ``workbook_files``, ``playbook_offers``), runs one analysis
with its default parameters and returns the result DataFrame.  Jobs with
side outputs (CSV exports, Parquet tables, streaming sinks) write them below
the session's checkpoint folder, unless given an ``out_dir``.  Jobs that can
resume keep their state in ``state_dir``: called again with the same folder,
they handle only what is new.  The operators they compose live in
:mod:`clientela.operators`, :mod:`clientela.plans` and
:mod:`clientela.streaming` and take DataFrames and parameters directly.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientela.operators import (baskets, campaigns, clustering, filters, profiles, quality,
                                 rfm as R, sales as S, sketches, stats, store_labels, stores as ST)
from clientela.plans import history, incremental, reconciliation, reports
from clientela.schema import DEFAULT_AS_OF, TXN_LINES_SCHEMA
from clientela.session import materialize, work_dir
from clientela.sources.csv import dated_folder, read_csv_text, write_campaign_csv, write_rfm_csv
from clientela.sources.tables import (parse_transactions, read_table, read_transactions,
                                      table_glob, write_transactions)
from clientela.sources import workbooks
from clientela.streaming import landing, receipts


def _filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions with the default report filter: every store, hours 0-23."""
    return filters.filter_stores_hours(read_transactions(spark, data_dir))


def _additive(spark: SparkSession, data_dir: str, keep: bool = False) -> DataFrame:
    """Additive customer table (metrics are materialized; ``keep`` also stores the scores)."""
    customers = reports.additive_customers(_filtered(spark, data_dir))
    return materialize(customers, "additive-customers") if keep else customers


def _code(spark: SparkSession, data_dir: str, keep: bool = False) -> DataFrame:
    """Code-model customer table (``keep`` stores it for several readers)."""
    customers = reports.code_customers(read_transactions(spark, data_dir))
    return materialize(customers, "code-customers") if keep else customers


# --- landing and parsing ----------------------------------------------------

def land_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse landed sheet rows into the typed table and write it as Parquet.

    The written table keeps the raw date and time text beside the parsed
    values; the returned rows are the typed columns read back.
    """
    typed = parse_transactions(read_table(spark, data_dir, "txn_lines"), keep_raw=True)
    path = work_dir(spark, "tx")
    write_transactions(typed, path)
    return spark.read.parquet(path).drop("order_date", "txn_time")


def harmonise_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed table with one label for all spellings of a store."""
    path = work_dir(spark, "tx-harmonised")
    write_transactions(store_labels.harmonise_stores(read_transactions(spark, data_dir)), path)
    return spark.read.parquet(path).select("line_key", "order_id", "customer_id", "order_ts", "hour",
                                           "raw_store", "store", "category", "sales")


def parse_order_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed row's order-date text and its parsed timestamp."""
    raw = read_table(spark, data_dir, "txn_lines")
    return parse_transactions(raw, keep_raw=True).select("line_key", "order_date", "order_ts")


def parse_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed row's time text and its parsed hour of day."""
    raw = read_table(spark, data_dir, "txn_lines")
    return parse_transactions(raw, keep_raw=True).select("line_key", "txn_time", "hour")


def list_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct store labels of the whole table (the default selection)."""
    return filters.list_stores(read_transactions(spark, data_dir))


def filter_stores_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction rows kept by the default filter (all stores, hours 0-23)."""
    return _filtered(spark, data_dir).select(
        "line_key", "order_id", "customer_id", "order_ts", "hour", "store", "category", "sales")


def transaction_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five transactions by line key."""
    return filters.transaction_preview(read_transactions(spark, data_dir))


def customer_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (customer, store) pairs of the filtered transactions."""
    return filters.customer_stores(_filtered(spark, data_dir))


# --- RFM metrics and scores ---------------------------------------------------

def rfm_by_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Additive-model metrics per customer of the filtered transactions."""
    return R.rfm_by_rows(_filtered(spark, data_dir), DEFAULT_AS_OF)


def rfm_by_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code-model metrics per customer of all transactions."""
    return R.rfm_by_orders(read_transactions(spark, data_dir), DEFAULT_AS_OF)


def quintile_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 12 quintile edges of the additive customer metrics."""
    metrics = materialize(R.rfm_by_rows(_filtered(spark, data_dir)), "additive-metrics")
    return R.edge_grid(spark, R.quintile_edges(metrics))


def additive_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Additive 1-5 scores and their total per customer."""
    return reports.additive_customers(_filtered(spark, data_dir))


def additive_rfm_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main filtered report; returns its customer table.

    The side tables are built from the same rows, and the promotion grid is
    written as CSV below the checkpoint folder.
    """
    out = reports.run_report(reports.additive_rfm_report, read_transactions(spark, data_dir),
                             work_dir(spark, "additive-report"),
                             promotion_csv=work_dir(spark, "promotion-grid"))
    return out["customers"]


def select_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer id with recency and monetary of the additive metrics."""
    return filters.select_metrics(R.rfm_by_rows(_filtered(spark, data_dir)))


def frequency_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unique rank of every customer by distinct-order frequency, then id."""
    metrics = materialize(R.rfm_by_orders(read_transactions(spark, data_dir)), "code-metrics")
    return R.frequency_rank(metrics).select("customer_id", "frequency", "rank")


def code_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code-model r, f, m and 3-digit code per customer."""
    return _code(spark, data_dir).select(
        "customer_id", "recency", "frequency", "monetary", "r", "f", "m", "rfm_code")


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's code and named segment."""
    return _code(spark, data_dir).select("customer_id", "rfm_code", "segment")


def segment_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's segment and recommended action."""
    return _code(spark, data_dir).select("customer_id", "segment", "recommendation")


def code_rfm_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segmentation with side tables; the customer table and playbook go to CSV."""
    tx = read_transactions(spark, data_dir)
    offers = read_table(spark, data_dir, "playbook_offers")
    out = reports.run_report(reports.code_rfm_segmentation, tx,
                             work_dir(spark, "segmentation-report"), offers,
                             customers_csv=work_dir(spark, "segmentation-csv"),
                             playbook_csv=work_dir(spark, "playbook-csv"))
    return out["customers"]


def segmentation_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first twenty customers of the segmentation table."""
    customers = _code(spark, data_dir).select(
        "customer_id", "recency", "frequency", "monetary", "r", "f", "m", "rfm_code", "segment",
        "recommendation")
    return filters.preview(customers, ["customer_id"], 20)


def segment_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per observed segment."""
    return ST.segment_sizes(_code(spark, data_dir))


def segment_mean_monetary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and mean spend per observed segment."""
    return ST.segment_mean_monetary(_code(spark, data_dir))


def ranked_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments ranked by customer count."""
    return ST.ranked_segments(_code(spark, data_dir))


def rfm_code_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per 3-digit code with its segment."""
    return ST.rfm_code_distribution(_code(spark, data_dir))


def rfm_score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per additive total score and their share."""
    return ST.rfm_score_distribution(_additive(spark, data_dir))


# --- sales tables -------------------------------------------------------------

def sales_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total sales per store of the filtered transactions."""
    return S.sales_by_store(_filtered(spark, data_dir))


def sales_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total sales per observed hour."""
    return S.sales_by_hour(_filtered(spark, data_dir))


def sales_by_hour_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total sales per observed (hour, store)."""
    return S.sales_by_hour_store(_filtered(spark, data_dir))


def store_hour_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly sales of the first four stores in name order, of all that the table names."""
    stores = filters.first_stores(read_transactions(spark, data_dir), 4)
    return S.store_hour_profiles(_filtered(spark, data_dir), stores)


def daily_sales_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per calendar date and store."""
    return S.daily_sales_by_store(_filtered(spark, data_dir))


def sales_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and category sales tree."""
    return S.sales_hierarchy(_filtered(spark, data_dir))


def sales_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store/category tree, or store totals when there is no category."""
    return S.sales_breakdown(_filtered(spark, data_dir))


def store_sales_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each store's share of total sales."""
    return S.store_sales_share(_filtered(spark, data_dir))


def store_hour_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store shares for the default selection; the hour matrix is built beside it."""
    out = reports.run_report(reports.store_hour_sales_report, read_transactions(spark, data_dir),
                             work_dir(spark, "store-hour-report"))
    return out["store_share"]


def store_hour_matrix_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour-by-store sales matrix, one row per cell, 0 for holes.

    Store labels that differ only in case are different stores, which columns
    of a stored table could not be.
    """
    return S.hour_store_grid(_filtered(spark, data_dir).where("store is not null"))


def daily_sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per calendar date and category."""
    return S.daily_sales_by_category(_filtered(spark, data_dir))


def peak_valley_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The busiest and the quietest hours, each as one line of text."""
    return S.peak_valley_text(_filtered(spark, data_dir))


def store_segment_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide store-by-segment sales matrix over all transactions."""
    return ST.segment_sales_matrix(read_transactions(spark, data_dir), _code(spark, data_dir),
                                   "store")


def hour_segment_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide hour-by-segment sales matrix over all transactions."""
    return ST.segment_sales_matrix(read_transactions(spark, data_dir), _code(spark, data_dir),
                                   "hour")


def category_share_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's share of its store's sales."""
    return S.category_share_by_store(_filtered(spark, data_dir))


def sales_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full hour-by-store sales grid."""
    return S.sales_density(_filtered(spark, data_dir))


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three hours with the highest sales."""
    return S.peak_hours(_filtered(spark, data_dir))


def valley_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three observed hours with the lowest sales."""
    return S.valley_hours(_filtered(spark, data_dir))


def peak_valley_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three peak and three valley hours inside each store."""
    return S.peak_valley_by_store(_filtered(spark, data_dir))


def ranked_store_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores ranked by total sales."""
    return S.ranked_store_sales(_filtered(spark, data_dir))


# --- scores per store ---------------------------------------------------------

def attach_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filtered transaction rows with their customer's additive scores."""
    tx = _filtered(spark, data_dir)
    return ST.attach_scores(tx, reports.additive_customers(tx))


def customer_store_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer-store pairs with the customer's metrics and total score."""
    tx = _filtered(spark, data_dir)
    return ST.customer_store_scores(tx, reports.additive_customers(tx))


def attach_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """All transaction rows with their customer's code-model segment."""
    return ST.attach_segment(read_transactions(spark, data_dir), _code(spark, data_dir))


def store_score_by_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean additive score per store, weighted by transaction rows."""
    tx = _filtered(spark, data_dir)
    return ST.store_score_by_rows(tx, reports.additive_customers(tx))


def store_score_by_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean additive score per store, each customer weighing one."""
    tx = _filtered(spark, data_dir)
    return ST.store_score_by_customers(tx, reports.additive_customers(tx))


def ranked_store_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores ranked by mean additive score, lowest first."""
    scores = store_score_by_rows(spark, data_dir).select("store", "mean_score")
    return ST.ranked_store_scores(scores)


def store_chart_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of sales and mean score per store, rounded as charts print them."""
    return ST.store_chart_labels(store_sales_share(spark, data_dir),
                                 store_score_by_customers(spark, data_dir))


def competitive_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fanned-out spend, row-weighted score, margin and sales per store."""
    tx = _filtered(spark, data_dir)
    return ST.competitive_map(tx, reports.additive_customers(tx))


def store_customer_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers shared by each pair of stores."""
    return ST.store_customer_overlap(_filtered(spark, data_dir))


def customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase history, segment and habits of every customer."""
    return profiles.customer_profiles(read_transactions(spark, data_dir), _code(spark, data_dir))


def overdue_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers who have stayed away for longer than ever before."""
    return profiles.overdue_customers(read_transactions(spark, data_dir))


def category_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories bought together in one order, and their lift over chance."""
    return baskets.category_affinity(read_transactions(spark, data_dir))


# --- campaigns and exports ------------------------------------------------------

def promotion_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promotion line for every store and hour 0-23."""
    stores = filters.list_stores(read_transactions(spark, data_dir))
    return campaigns.promotion_grid(stores)


def segment_playbook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign playbook per segment and store type, also written as CSV."""
    playbook = campaigns.segment_playbook(read_table(spark, data_dir, "playbook_offers"))
    write_campaign_csv(playbook, work_dir(spark, "playbook-csv"))
    return playbook


def campaign_contact_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's offers at the playbook stores they buy in, also written as CSV."""
    contacts = materialize(campaigns.contact_list(
        read_transactions(spark, data_dir), _code(spark, data_dir),
        read_table(spark, data_dir, "playbook_offers")), "contacts")
    write_campaign_csv(contacts, work_dir(spark, "contacts-csv"))
    return contacts


def campaign_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of every segment held back, to measure a campaign's effect."""
    return campaigns.holdout(_code(spark, data_dir, keep=True))


def rfm_csv_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the additive customer table as CSV and return the rows read back.

    Every run puts its files into a dated folder of its own below ``out_dir``:
    the newest is the current export, and earlier ones are left alone.
    """
    customers = _additive(spark, data_dir)
    path = dated_folder(out_dir) if out_dir else work_dir(spark, "rfm-csv")
    write_rfm_csv(customers, path)
    return read_csv_text(spark, path, customers.columns)


def campaign_csv_export(spark: SparkSession, data_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """Write the promotion grid as CSV, dated like the other exports, and return the rows read back."""
    grid = promotion_grid(spark, data_dir)
    path = dated_folder(out_dir) if out_dir else work_dir(spark, "promotion-csv")
    write_campaign_csv(grid, path)
    return read_csv_text(spark, path, grid.columns)


# --- distributions ------------------------------------------------------------------

def metric_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty equal-width bins per metric of the additive customer table."""
    return stats.metric_histogram(_additive(spark, data_dir))


def metric_histogram_nice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-width bins per metric of the additive customer table."""
    return stats.metric_histogram_nice(_additive(spark, data_dir))


def metric_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel density curve per metric on 200 points."""
    return stats.metric_density(_additive(spark, data_dir))


def metric_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation matrix of the three metrics."""
    return stats.metric_correlation(_additive(spark, data_dir))


# --- data quality -------------------------------------------------------------------

def validate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each data-quality issue in the landed rows, published with the load."""
    raw = read_table(spark, data_dir, "txn_lines")
    counts = quality.validate_transactions(raw)
    load = raw.agg(F.max("loaded_at").alias("loaded_until"),
                   F.count(F.lit(1)).alias("load_rows")).first()
    published = counts.select("*", F.lit(load["loaded_until"]).alias("loaded_until"),
                              F.lit(load["load_rows"]).alias("load_rows"))
    published.write.mode("overwrite").parquet(work_dir(spark, "quality-report"))
    return counts


def quarantine_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean typed table and the quarantine; return the quarantine."""
    raw = read_table(spark, data_dir, "txn_lines")
    clean, bad = quality.split_quarantine(raw)
    write_transactions(parse_transactions(clean, keep_raw=True), work_dir(spark, "tx-clean"))
    path = work_dir(spark, "quarantine")
    bad.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("line_key", "source_file", "reasons")


def dedupe_reexported_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """First landed copy of each distinct sheet line, with its number of copies."""
    return quality.dedupe_reexported_lines(read_table(spark, data_dir, "txn_lines"))


def sales_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each month's sales grow while late rows land."""
    return reconciliation.sales_restatements(read_transactions(spark, data_dir))


def reconcile_sheets_with_tills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported sales beside those of the till feed, per store and day."""
    return reconciliation.sheets_against_tills(read_transactions(spark, data_dir),
                                               read_table(spark, data_dir, "pos_receipts"))


# --- approximations ------------------------------------------------------------------

def approx_quintile_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quintile edges from mergeable quantile summaries (rank error 0.01 %)."""
    return sketches.approx_quintile_edges(R.rfm_by_rows(_filtered(spark, data_dir)))


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Additive scores against approximate quintile edges."""
    metrics = materialize(R.rfm_by_rows(_filtered(spark, data_dir)), "additive-metrics")
    edges = sketches.approx_quintile_edges(metrics)
    return R.additive_scores(metrics, edges).select(*reports.ADDITIVE_COLUMNS)


def approx_customers_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers per store (HyperLogLog++)."""
    return sketches.approx_customers_per_store(_filtered(spark, data_dir))


def approx_heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts holding at least 1 % of the rows, such as walk-in accounts."""
    return sketches.heavy_customers(_filtered(spark, data_dir))


# --- histories -------------------------------------------------------------------------

def rfm_snapshot_history(spark: SparkSession, data_dir: str,
                         state_dir: str | None = None) -> DataFrame:
    """Month-end additive snapshots 2013-2015, written partitioned by snapshot."""
    tx = filters.filter_hours(read_transactions(spark, data_dir))
    path = state_dir or work_dir(spark, "rfm-snapshots")
    snapshots = history.month_end_snapshots(tx)
    history.write_snapshots(snapshots, path)
    return spark.read.schema(snapshots.schema).parquet(path).select(*history.SNAPSHOT_COLUMNS)


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers moving between code-model segments from 2014 to 2015 year end."""
    return history.segment_migration(read_transactions(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each month's new customers buy again in later months."""
    return history.cohort_retention(read_transactions(spark, data_dir))


def rfm_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Additive RFM inside each store with the store's own edges."""
    return history.rfm_per_store(read_transactions(spark, data_dir))


# --- clustering -------------------------------------------------------------------------

def ward_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact Ward merges over the additive customer table."""
    return clustering.ward_tree(_additive(spark, data_dir))


def ward_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's cluster in the last twelve Ward clusters; sizes are written beside."""
    path = work_dir(spark, "ward-clusters")
    clustering.ward_clusters(_additive(spark, data_dir)).write.parquet(f"{path}/labels")
    labels = spark.read.parquet(f"{path}/labels")
    clustering.cluster_sizes(labels).write.parquet(f"{path}/sizes")
    return labels


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers in each of the twelve Ward clusters."""
    return clustering.cluster_sizes(clustering.ward_clusters(_additive(spark, data_dir)))


def customer_cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and mean metrics of each of the twelve Ward clusters."""
    customers = _additive(spark, data_dir, keep=True)
    labelled = clustering.ward_clusters(customers).join(customers, "customer_id")
    return clustering.cluster_profiles(labelled)


def approx_ward_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ward clusters merged from k-means micro-clusters, for very many customers."""
    return clustering.approx_ward_clusters(_additive(spark, data_dir))


def statistical_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full report; returns the customer table with each customer's cluster."""
    out = reports.run_report(reports.statistical_report, read_transactions(spark, data_dir),
                             work_dir(spark, "statistical-report"),
                             promotion_csv=work_dir(spark, "promotion-grid"))
    return out["customers"].join(out["clusters"].select("customer_id", "cluster"),
                                 "customer_id", "left")




# --- incremental and streaming ------------------------------------------------------------

def incremental_rfm_upsert(spark: SparkSession, data_dir: str,
                           state_dir: str | None = None) -> DataFrame:
    """Merge every landed batch not yet applied into a versioned customer table."""
    raw = read_table(spark, data_dir, "txn_lines")
    return incremental.upsert(spark, raw, state_dir or work_dir(spark, "customer-upsert"))


def _drain(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """The Parquet table at ``path``, or an empty one when nothing was written."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath):
        return spark.read.parquet(path)
    return spark.createDataFrame([], schema)


def _follow_feed(spark: SparkSession, data_dir: str, root: str, totals=None) -> None:
    """Bring the clean event table below ``root`` up to date with the till feed."""
    events = receipts.receipt_stream(spark, table_glob(data_dir, "pos_receipts"))
    _drain(receipts.run_event_table(events, root, totals))


def _feed_totals(spark: SparkSession, data_dir: str, root: str, totals, keys) -> DataFrame:
    _follow_feed(spark, data_dir, root, totals)
    return receipts.current_totals(spark, root, totals, keys)


def stream_rfm_aggregates(spark: SparkSession, data_dir: str,
                          state_dir: str | None = None) -> DataFrame:
    """Running per-customer recency, frequency and net spend from the till feed."""
    return _feed_totals(spark, data_dir, state_dir or work_dir(spark, "stream-rfm"),
                        receipts.customer_aggregates, ["customer_id"])


def stream_hourly_store_sales(spark: SparkSession, data_dir: str,
                              state_dir: str | None = None) -> DataFrame:
    """Running net sales per store and hour of day from the till feed."""
    return _feed_totals(spark, data_dir, state_dir or work_dir(spark, "stream-hourly"),
                        receipts.hourly_store_sales, ["store", "hour"])


def stream_net_sales_by_store(spark: SparkSession, data_dir: str,
                              state_dir: str | None = None) -> DataFrame:
    """Running sales, refunds, voids and net per store from the till feed."""
    return _feed_totals(spark, data_dir, state_dir or work_dir(spark, "stream-net"),
                        receipts.net_sales_by_store, ["store"])


def stream_late_arrivals(spark: SparkSession, data_dir: str,
                         state_dir: str | None = None) -> DataFrame:
    """Events that reached the feed over an hour late, per store and day."""
    return _feed_totals(spark, data_dir, state_dir or work_dir(spark, "stream-late"),
                        receipts.late_arrivals, ["store", "date"])


def stream_dedupe_receipts(spark: SparkSession, data_dir: str,
                           state_dir: str | None = None) -> DataFrame:
    """Clean copy of the till feed: each event's earliest copy and its copy count."""
    root = state_dir or work_dir(spark, "stream-dedupe")
    _follow_feed(spark, data_dir, root)
    return receipts.events_with_copies(spark, root)


def stream_match_reversals(spark: SparkSession, data_dir: str,
                           state_dir: str | None = None) -> DataFrame:
    """Every till sale net of its refunds and voids.

    Reversals whose sale has not arrived are written to ``unmatched`` in the
    state folder, each run below its own name.
    """
    root = state_dir or work_dir(spark, "stream-reversals")
    _follow_feed(spark, data_dir, root)
    events = receipts.event_table(spark, root).drop("event_month", "batch")
    matched, unmatched = receipts.match_reversals(events)
    unmatched.write.parquet(f"{root}/unmatched/{uuid.uuid4().hex[:12]}")
    return matched


def stream_window_sales(spark: SparkSession, data_dir: str,
                        state_dir: str | None = None) -> DataFrame:
    """Hourly event-time windows per store, emitted when closed, plus the final close."""
    root = state_dir or work_dir(spark, "stream-windows")
    source = table_glob(data_dir, "pos_receipts")
    _drain(receipts.run_append(receipts.window_sales(receipts.receipt_stream(spark, source)),
                               f"{root}/windows", f"{root}/checkpoint"))
    closed = _read_or_empty(spark, f"{root}/windows",
                            "store string, window_start timestamp, events bigint, "
                            "net_amount decimal(28,2)")
    still_open = receipts.close_open_windows(
        spark, source, receipts.stored_watermark(spark, f"{root}/checkpoint"))
    return closed.unionByName(still_open)


def stream_land_transactions(spark: SparkSession, data_dir: str,
                             state_dir: str | None = None) -> DataFrame:
    """Land sheet rows continuously into the typed table and a quarantine."""
    root = state_dir or work_dir(spark, "stream-landing")
    rows = landing.landed_rows_stream(spark, table_glob(data_dir, "txn_lines"))
    _drain(landing.start_landing(rows, f"{root}/tx", f"{root}/quarantine", f"{root}/checkpoint"))
    typed = _read_or_empty(spark, f"{root}/tx", parse_transactions(
        spark.createDataFrame([], TXN_LINES_SCHEMA), keep_raw=True).schema)
    return typed.drop("order_date", "txn_time", "batch")


# --- workbook ingestion ---------------------------------------------------------------------

def ingest_workbooks(spark: SparkSession, data_dir: str,
                     state_dir: str | None = None) -> DataFrame:
    """Read every uploaded workbook's sheet into typed rows; bad files are quarantined."""
    root = state_dir or work_dir(spark, "workbooks")
    workbooks.ingest_workbooks(read_table(spark, data_dir, "workbook_files"), root)
    return workbooks.ingested(spark, root, "rows")


def score_uploaded_workbooks(spark: SparkSession, data_dir: str,
                             state_dir: str | None = None) -> DataFrame:
    """Additive scores inside each uploaded workbook; unreadable files are listed beside."""
    rows = filters.filter_stores_hours(ingest_workbooks(spark, data_dir, state_dir))
    metrics = materialize(R.rfm_by_rows(rows, group_cols=["path"]), "workbook-metrics")
    return R.additive_scores(metrics, group_cols=["path"]).select("path", *reports.ADDITIVE_COLUMNS)
