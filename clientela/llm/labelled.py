"""Choosing labelled documents for training and for checking a classifier."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def remainder(doc_id: str, divisor: int) -> Column:
    """CRC-32 of the id's decimal text modulo ``divisor``: a stable split of the documents."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % divisor


def usable_labels(labels: DataFrame, column: str) -> DataFrame:
    """One row ``(doc_id, label)`` per document whose labels are 0 or 1 and do not disagree."""
    return (labels.filter(F.col("doc_id").isNotNull() & F.col(column).isin(0, 1))
            .groupBy("doc_id").agg(F.min(column).alias("label"), F.max(column).alias("other"))
            .filter("label = other").select("doc_id", "label"))


def bounded_sample(ids: DataFrame, rows: int) -> DataFrame:
    """At most ``rows`` rows, always the same ones: those whose hashed id is smallest."""
    return ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
