"""Structured Streaming jobs over the till event feed (``pos_receipts``).

Events arrive in order of ``received_at``; a re-sent event repeats every
column except ``received_at``.  :func:`run_event_table` turns the feed into a
clean event table that the running results are added up from:

* a micro-batch is reduced to each event's earliest copy, events that earlier
  batches stored are left out, and the rest is appended, partitioned by the
  UTC month of the event.  A re-sent copy carries its event's time, so only the
  ids of the batch's months are looked up: the stream keeps no state of its own;
* the added events' totals per key are appended too.  Events are only ever
  added, so a current total is the sum (or maximum) over all batches;
* micro-batch ``b`` overwrites its own folders ``batch=b`` and looks only at
  earlier ones, so a batch retried after a failure replaces, never adds.

With the query's checkpoint a stopped job restarts where it left off without
losing or double counting events.  Hours and dates of event times are taken
in UTC whatever the session time zone.

Net amount = sales plus refunds (already negative) minus voids.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECEIPT_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType(), True),
    T.StructField("receipt_no", T.StringType(), True),
    T.StructField("terminal_id", T.StringType(), True),
    T.StructField("store", T.StringType(), True),
    T.StructField("customer_id", T.StringType(), True),
    T.StructField("category", T.StringType(), True),
    T.StructField("kind", T.StringType(), True),
    T.StructField("ref_event_id", T.LongType(), True),
    T.StructField("amount", T.DecimalType(12, 2), True),
    T.StructField("event_ts", T.TimestampType(), True),
    T.StructField("received_at", T.TimestampType(), True),
])

NET_TYPE = T.DecimalType(28, 2)


def receipt_stream(spark: SparkSession, source: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed as a stream of Parquet files (a folder or a glob) with a fixed schema."""
    reader = spark.readStream.schema(RECEIPT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def net_amount() -> F.Column:
    """Signed contribution of an event: voids subtract the voided amount."""
    return F.when(F.col("kind") == "void", -F.col("amount")).otherwise(F.col("amount"))


def earliest_copies(events: DataFrame) -> DataFrame:
    """Each event once, as its earliest-received copy, with its number of ``copies``."""
    cols = [c for c in events.columns if c != "event_id"]
    return (events.groupBy("event_id")
            .agg(F.min_by(F.struct(*cols), "received_at").alias("_first"),
                 F.count(F.lit(1)).alias("copies"))
            .select("event_id", "_first.*", "copies"))


def utc_hour(ts: str) -> F.Column:
    """Hour of day (0-23) of an instant, in UTC."""
    return (F.pmod(F.unix_seconds(ts), F.lit(86400)) / 3600).cast("int")


def utc_date(ts: str) -> F.Column:
    """Calendar date of an instant, in UTC."""
    days = F.floor(F.unix_seconds(ts) / 86400).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def _money(col: F.Column) -> F.Column:
    return F.coalesce(F.sum(col), F.lit(0)).cast(NET_TYPE)


# --- totals of clean events ------------------------------------------------------

def customer_aggregates(events: DataFrame) -> DataFrame:
    """Per customer: last sale time, distinct sales and voids, net amount."""
    is_sale = F.col("kind") == "sale"
    return (events.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
            .agg(F.max(F.when(is_sale, F.col("event_ts"))).alias("last_sale_ts"),
                 F.count(F.when(is_sale, 1)).alias("sales"),
                 F.count(F.when(F.col("kind") == "void", 1)).alias("voids"),
                 _money(net_amount()).alias("net_amount")))


def hourly_store_sales(events: DataFrame) -> DataFrame:
    """Per store (null its own group) and UTC hour of day: events and net amount."""
    return (events
            .groupBy("store", utc_hour("event_ts").alias("hour"))
            .agg(F.count(F.lit(1)).alias("events"), _money(net_amount()).alias("net_amount")))


def net_sales_by_store(events: DataFrame) -> DataFrame:
    """Per store: sales, refunds, voids, net and distinct events."""
    def part(kind):
        return _money(F.when(F.col("kind") == kind, F.col("amount")))
    agg = (events.groupBy("store")
           .agg(F.count(F.lit(1)).alias("events"), part("sale").alias("sales"),
                part("refund").alias("refunds"), part("void").alias("voids")))
    net = (F.col("sales") + F.col("refunds") - F.col("voids")).cast(NET_TYPE)
    return agg.select("store", "events", "sales", "refunds", "voids", net.alias("net"))


def late_arrivals(events: DataFrame, min_delay_s: float = 3600.0) -> DataFrame:
    """Per store and UTC date: events whose first arrival came over an hour late."""
    delay = (F.unix_micros("received_at") - F.unix_micros("event_ts")) / 1e6
    return (events.withColumn("_delay", delay)
            .where(F.col("_delay") > min_delay_s)
            .groupBy("store", utc_date("event_ts").alias("date"))
            .agg(F.count(F.lit(1)).alias("late_events"), F.max("_delay").alias("max_delay_s")))


def match_reversals(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(sales net of the refunds and voids that name them, reversals without a sale)."""
    sales = events.where("kind = 'sale'").select("event_id", "store", "customer_id", "amount")
    reversals = events.where("kind in ('refund', 'void')")

    def part(kind):
        return _money(F.when(F.col("kind") == kind, F.col("amount")))
    totals = (reversals.where("ref_event_id is not null").groupBy("ref_event_id")
              .agg(F.count(F.lit(1)).alias("reversals"), part("refund").alias("refunds"),
                   part("void").alias("voids"))
              .withColumnRenamed("ref_event_id", "event_id"))
    matched = (sales.join(totals, "event_id", "left")
               .fillna(0, ["reversals", "refunds", "voids"])
               .withColumn("net_amount", (F.col("amount") + F.col("refunds")
                                         - F.col("voids")).cast(NET_TYPE)))
    unmatched = reversals.join(sales.select(F.col("event_id").alias("ref_event_id")),
                               "ref_event_id", "left_anti")
    return matched, unmatched.select(*events.columns)


# --- the clean event table -----------------------------------------------------------

#: Totals that keep their largest value; all others add up.
LARGEST = ("last_sale_ts", "max_delay_s")

_MONTH = "event_month"

EVENT_SCHEMA = T.StructType([*RECEIPT_SCHEMA.fields, T.StructField(_MONTH, T.StringType())])


def _stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A table of ``batch=`` folders, empty while no batch has written to it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def run_event_table(events: DataFrame, root: str, totals: Callable | None = None,
                    available_now: bool = True, processing_time: str | None = None):
    """Start appending the feed's new events, and their ``totals``, below ``root``.

    ``totals`` maps clean events to one row per key, such as
    :func:`net_sales_by_store`.  With ``available_now`` the query processes
    everything present and stops; otherwise it keeps running on
    ``processing_time`` triggers.  Start it again with the same ``root`` to
    resume.
    """
    root = root.rstrip("/")

    def add(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        month = F.coalesce(F.date_format(utc_date("event_ts"), "yyyy-MM"), F.lit("none"))
        arrived = earliest_copies(batch).withColumn(_MONTH, month)
        copies_path = f"{root}/arrivals/batch={batch_id}"
        arrived.write.mode("overwrite").parquet(copies_path)
        arrived = spark.read.schema(arrived.schema).parquet(copies_path)
        # One value per calendar month of the batch's events.
        months = [r[0] for r in arrived.select(_MONTH).distinct().collect()]
        earlier = (event_table(spark, root)
                   .where((F.col("batch") < batch_id) & F.col(_MONTH).isin(months))
                   .select("event_id"))
        same = arrived["event_id"].eqNullSafe(earlier["event_id"])
        added_path = f"{root}/events/batch={batch_id}"
        (arrived.join(earlier, same, "left_anti").drop("copies")
         .write.mode("overwrite").partitionBy(_MONTH).parquet(added_path))
        if totals is not None:
            added = spark.read.schema(EVENT_SCHEMA).parquet(added_path)
            totals(added).write.mode("overwrite").parquet(f"{root}/totals/batch={batch_id}")

    writer = (events.writeStream.option("checkpointLocation", f"{root}/checkpoint")
              .foreachBatch(add))
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=processing_time or "1 minute"))
    return writer.start()


def event_table(spark: SparkSession, root: str) -> DataFrame:
    """Every event stored so far, once, with its ``event_month`` and ``batch``."""
    schema = T.StructType([*EVENT_SCHEMA.fields, T.StructField("batch", T.LongType())])
    return _stored(spark, f"{root.rstrip('/')}/events", schema)


def events_with_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every event stored so far with the number of ``copies`` that arrived."""
    schema = T.StructType([T.StructField("event_id", T.LongType()),
                           T.StructField("copies", T.LongType())])
    copies = (_stored(spark, f"{root.rstrip('/')}/arrivals", schema)
              .groupBy(F.col("event_id").alias("_id")).agg(F.sum("copies").alias("copies")))
    events = event_table(spark, root).select(*RECEIPT_SCHEMA.fieldNames())
    return events.join(copies, events["event_id"].eqNullSafe(copies["_id"])).drop("_id")


def current_totals(spark: SparkSession, root: str, totals: Callable,
                   keys: Sequence[str]) -> DataFrame:
    """The totals of all batches so far, one row per key."""
    schema = totals(spark.createDataFrame([], EVENT_SCHEMA)).schema
    logged = _stored(spark, f"{root.rstrip('/')}/totals", schema)
    return logged.groupBy(*keys).agg(*[
        (F.max(f.name) if f.name in LARGEST else F.sum(f.name).cast(f.dataType)).alias(f.name)
        for f in schema.fields if f.name not in keys])


# --- append-only outputs --------------------------------------------------------------

def run_append(df: DataFrame, path: str, checkpoint: str, available_now: bool = True,
               processing_time: str | None = None):
    """Append ``df`` to a Parquet folder; the file sink's log makes it exactly-once."""
    writer = (df.writeStream.outputMode("append").format("parquet")
              .option("path", path).option("checkpointLocation", checkpoint))
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=processing_time or "1 minute"))
    return writer.start()


def window_sales(events: DataFrame, lateness: str = "24 hours",
                 width: str = "1 hour") -> DataFrame:
    """Tumbling event-time windows of net sales per store, emitted once when closed.

    The watermark trails the latest event time by ``lateness``: an event
    arriving within that allowance is always counted, later ones may be
    dropped; window and de-duplication state older than the watermark is
    evicted, so state stays bounded.
    """
    timed = (events.withWatermark("event_ts", lateness)
             .dropDuplicatesWithinWatermark(["event_id"])
             .where(F.col("store").isNotNull()))
    return (timed.groupBy("store", F.window("event_ts", width))
            .agg(F.count(F.lit(1)).alias("events"), _money(net_amount()).alias("net_amount"))
            .select("store", F.col("window.start").alias("window_start"), "events",
                    "net_amount"))


def stored_watermark(spark: SparkSession, checkpoint: str) -> str | None:
    """The watermark that a stream had reached when it last stopped, from its offset log."""
    mark = F.get_json_object("value", "$.batchWatermarkMs").cast("long")
    reached = spark.read.text(f"{checkpoint}/offsets").agg(F.max(mark)).first()[0]
    return _dt.datetime.fromtimestamp(reached / 1000, _dt.timezone.utc).isoformat() if reached else None


def close_open_windows(spark: SparkSession, source: str, watermark: str | None,
                       width_s: int = 3600) -> DataFrame:
    """At the end of a finite feed, the windows the watermark has not closed yet.

    They hold events newer than the final watermark; they are computed in
    one batch pass over those events, first arrival per event id.
    """
    events = spark.read.schema(RECEIPT_SCHEMA).parquet(source).where(F.col("store").isNotNull())
    if watermark:
        # A window stays open while its end is after the watermark.
        events = events.where(F.col("event_ts") >= F.lit(watermark).cast("timestamp")
                              - F.expr(f"INTERVAL {width_s} SECONDS"))
    first = earliest_copies(events)
    start = F.timestamp_seconds(F.floor(F.unix_seconds("event_ts") / width_s) * width_s)
    out = (first.groupBy("store", start.alias("window_start"))
           .agg(F.count(F.lit(1)).alias("events"), _money(net_amount()).alias("net_amount")))
    if watermark:
        end = F.col("window_start") + F.expr(f"INTERVAL {width_s} SECONDS")
        out = out.where(end > F.lit(watermark).cast("timestamp"))
    return out
