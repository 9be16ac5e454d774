"""Incremental maintenance of the per-customer running aggregate table.

Landed rows arrive in batches (one per source workbook).  Each run merges
every batch not yet applied into the current customer table:

1. the pending batches are those of the landed rows that are missing from
   the applied-batch log, whatever their load time;
2. their rows are aggregated per customer (max order time, rows, exact
   sales sum, max load time) -- all associative, so merging batch totals in
   any grouping equals one computation over all rows;
3. the aggregate is full-outer-joined with the current table and written as
   a new version, together with the log of the batches it contains, in
   folders named after the version and a fresh attempt id;
4. a commit marker naming that attempt is written last.

A run that stops before its marker leaves an uncommitted attempt that later
runs ignore (nothing is overwritten or deleted), so no batch is ever applied
twice and none is lost.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientela.schema import MONEY_SUM_TYPE
from clientela.sources.tables import parse_transactions

STATE_COLUMNS = ["customer_id", "last_order_ts", "rows", "monetary", "last_loaded_at"]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _committed_versions(spark: SparkSession, state_dir: str) -> list[tuple[int, str]]:
    """(version, folder name) of every committed version, oldest first."""
    fs, path = _fs(spark, f"{state_dir.rstrip('/')}/commits")
    if not fs.exists(path):
        return []
    found: dict[int, str] = {}
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("v") and "-" in name:
            version = int(name[1:].split("-", 1)[0])
            found.setdefault(version, name)
    return sorted(found.items())


def _commit(spark: SparkSession, state_dir: str, folder: str) -> None:
    fs, path = _fs(spark, f"{state_dir.rstrip('/')}/commits/{folder}")
    fs.create(path, False).close()


def current_state(spark: SparkSession, state_dir: str) -> DataFrame | None:
    """The customer table of the latest committed version (None before the first)."""
    versions = _committed_versions(spark, state_dir)
    if not versions:
        return None
    return spark.read.parquet(f"{state_dir.rstrip('/')}/state/{versions[-1][1]}")


def applied_batches(spark: SparkSession, state_dir: str) -> DataFrame | None:
    """Batch ids applied by committed versions."""
    versions = _committed_versions(spark, state_dir)
    if not versions:
        return None
    paths = [f"{state_dir.rstrip('/')}/applied/{folder}" for _, folder in versions]
    return spark.read.parquet(*paths)


def batch_totals(tx: DataFrame) -> DataFrame:
    """Per-customer totals of typed rows (null customers skipped)."""
    return (tx.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
            .agg(F.max("order_ts").alias("last_order_ts"), F.count(F.lit(1)).alias("rows"),
                 F.coalesce(F.sum("sales"), F.lit(0)).cast(MONEY_SUM_TYPE).alias("monetary"),
                 F.max("loaded_at").alias("last_loaded_at")))


def merge_totals(state: DataFrame | None, new: DataFrame) -> DataFrame:
    """Combine two per-customer total tables key by key."""
    if state is None:
        return new.select(*STATE_COLUMNS)
    s, n = state.alias("s"), new.alias("n")

    def both(fn, c):
        return fn(F.col(f"s.{c}"), F.col(f"n.{c}")).alias(c)

    return s.join(n, "customer_id", "full_outer").select(
        "customer_id",
        both(F.greatest, "last_order_ts"),
        (F.coalesce(F.col("s.rows"), F.lit(0)) + F.coalesce(F.col("n.rows"), F.lit(0)))
        .cast("long").alias("rows"),
        (F.coalesce(F.col("s.monetary"), F.lit(0)) + F.coalesce(F.col("n.monetary"), F.lit(0)))
        .cast(MONEY_SUM_TYPE).alias("monetary"),
        both(F.greatest, "last_loaded_at"))


def upsert(spark: SparkSession, raw: DataFrame, state_dir: str,
           batch_col: str = "source_file") -> DataFrame:
    """Apply all pending batches as one new version; return the customer table.

    Rows without a batch id form one batch of their own.  When nothing is
    pending no version is written.
    """
    root = state_dir.rstrip("/")
    versions = _committed_versions(spark, state_dir)
    version = versions[-1][0] + 1 if versions else 1
    folder = f"v{version}-{uuid.uuid4().hex[:12]}"
    applied = applied_batches(spark, state_dir)
    batches = raw.groupBy(F.col(batch_col).alias("batch")).agg(
        F.min("loaded_at").alias("first_loaded_at"))
    if applied is not None:
        done = applied.select(F.col("batch").alias("_done"))
        batches = batches.join(done, F.col("batch").eqNullSafe(F.col("_done")), "left_anti")
    batches.withColumn("version", F.lit(version)).write.parquet(f"{root}/applied/{folder}")
    pending = spark.read.parquet(f"{root}/applied/{folder}")
    state = current_state(spark, state_dir)
    if pending.isEmpty():
        return state if state is not None else batch_totals(parse_transactions(raw.limit(0)))
    # The rows of exactly the batches that this version's log names.
    rows = raw.join(pending.select(F.col("batch").alias("_new")),
                    F.col(batch_col).eqNullSafe(F.col("_new")), "left_semi")
    merged = merge_totals(state, batch_totals(parse_transactions(rows)))
    merged.write.parquet(f"{root}/state/{folder}")
    _commit(spark, state_dir, folder)
    return current_state(spark, state_dir)
