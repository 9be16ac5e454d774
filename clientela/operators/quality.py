"""Data quality of landed sheet rows: issue counts, quarantine and de-duplication.

Re-exported lines repeat every business column of an earlier landed row.
Business content is compared exactly: nulls equal nulls, NaN equals NaN
(Spark normalises NaN in grouping keys), text case and spaces matter.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientela.functions.dates import as_of_literal
from clientela.functions.parsing import hour_from_text, order_ts_from_text
from clientela.schema import DEFAULT_AS_OF

#: The business columns of a sheet row.
BUSINESS_COLUMNS = ("order_id", "customer_id", "order_date", "txn_time", "store", "category",
                    "sales")

#: Issue kinds counted by :func:`validate_transactions`, in report order.
ISSUES = ("customer_missing", "order_missing", "date_missing", "date_invalid", "time_missing",
          "time_invalid", "store_missing", "sales_missing", "sales_negative",
          "date_after_as_of", "repeated_line")

#: Reasons a row cannot be scored, in the order they are listed.
QUARANTINE_REASONS = ("no_customer", "bad_date", "bad_time", "bad_sales")


def _sales_missing():
    return F.col("sales").isNull() | F.isnan("sales")


def issue_flags(raw: DataFrame, as_of: _dt.datetime = DEFAULT_AS_OF) -> dict:
    """Row-level predicates of every issue except repeated lines."""
    ts = order_ts_from_text("order_date")
    date_missing = F.col("order_date").isNull() | (F.trim(F.regexp_replace(
        "order_date", r"\s", "")) == "")
    return {
        "customer_missing": F.col("customer_id").isNull(),
        "order_missing": F.col("order_id").isNull(),
        "date_missing": date_missing,
        "date_invalid": ~date_missing & ts.isNull(),
        "time_missing": F.col("txn_time").isNull(),
        "time_invalid": F.col("txn_time").isNotNull() & hour_from_text("txn_time").isNull(),
        "store_missing": F.col("store").isNull(),
        "sales_missing": _sales_missing(),
        "sales_negative": F.col("sales") < 0,
        "date_after_as_of": ts > as_of_literal(as_of),
    }


def validate_transactions(raw: DataFrame, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """One row per issue kind with the number of landed rows having it (0 kept).

    All row-level issues are counted in one pass; repeated lines need one
    grouping on the business content (copies beyond the first of a group).
    """
    spark = raw.sparkSession
    flags = issue_flags(raw, as_of)
    counts = raw.agg(*[F.count(F.when(c, 1)).alias(k) for k, c in flags.items()]).first()
    repeated = (raw.groupBy(*BUSINESS_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
                .agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("r")).first()["r"])
    values = dict(counts.asDict(), repeated_line=repeated)
    return spark.createDataFrame([(k, int(values[k])) for k in ISSUES], "issue string, rows bigint")


def quarantine_reasons(raw: DataFrame) -> DataFrame:
    """Each landed row with the array of reasons it cannot be scored (may be empty)."""
    reasons = F.array_compact(F.array(
        F.when(F.col("customer_id").isNull(), F.lit("no_customer")),
        F.when(order_ts_from_text("order_date").isNull(), F.lit("bad_date")),
        F.when(hour_from_text("txn_time").isNull(), F.lit("bad_time")),
        F.when(_sales_missing(), F.lit("bad_sales"))))
    return raw.withColumn("reasons", reasons)


def split_quarantine(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows); every row lands in exactly one of the two."""
    tagged = quarantine_reasons(raw)
    bad = F.size("reasons") > 0
    return tagged.where(~bad).drop("reasons"), tagged.where(bad)


def dedupe_reexported_lines(raw: DataFrame) -> DataFrame:
    """One row per distinct business content: its first landed copy plus ``copies``.

    The first copy is the smallest (loaded_at, line_key), taken with a
    struct minimum so the aggregation stays partial-then-final even when one
    content is repeated very often.
    """
    rest = [c for c in raw.columns if c not in ("loaded_at", "line_key")]
    first = F.min(F.struct("loaded_at", "line_key", *[F.col(c).alias("_" + c) for c in rest]))
    grouped = (raw.groupBy(*[F.col(c).alias("_k_" + c) for c in BUSINESS_COLUMNS])
               .agg(first.alias("_first"), F.count(F.lit(1)).alias("copies")))
    return grouped.select(
        F.col("_first.line_key").alias("line_key"), F.col("_first._source_file").alias("source_file"),
        F.col("_first._sheet_row").alias("sheet_row"), F.col("_first.loaded_at").alias("loaded_at"),
        *[F.col(f"_first._{c}").alias(c) for c in BUSINESS_COLUMNS], "copies")
