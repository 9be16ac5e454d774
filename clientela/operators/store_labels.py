"""One label for every store, however its name was typed."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clientela.session import materialize


def label_key(label: str) -> str:
    """What spellings of one store share: accents composed, outer white space gone, lower case."""
    return unicodedata.normalize("NFC", unicodedata.normalize("NFC", label).strip().lower())


@F.pandas_udf(T.StringType())
def store_key(labels: pd.Series) -> pd.Series:
    """:func:`label_key` of a column; null stays null."""
    return labels.map(label_key, na_action="ignore")


def canonical_labels(tx: DataFrame) -> DataFrame:
    """Every observed label ``raw_store`` with the ``store`` label that stands for its store.

    That is the spelling of most rows; ties go to the first in byte order.
    """
    used = tx.where("store is not null").groupBy("store").agg(F.count("*").alias("rows"))
    keyed = materialize(used.withColumn("key", store_key("store")), "store-labels")
    best = keyed.groupBy("key").agg(F.min(F.struct((-F.col("rows")).alias("rows"), "store")).alias("best"))
    return keyed.join(best, "key").select(F.col("store").alias("raw_store"), F.col("best.store").alias("store"))


def harmonise_stores(tx: DataFrame) -> DataFrame:
    """Transactions with the canonical label as ``store`` and the one they came with as ``raw_store``.

    A null store stays null.  Harmonising the result again changes nothing.
    """
    labels = materialize(canonical_labels(tx), "canonical-stores")
    renamed = tx.drop("raw_store").withColumnRenamed("store", "raw_store").join(labels, "raw_store", "left")
    columns = [c for c in tx.columns if c != "raw_store"]
    columns.insert(columns.index("store"), "raw_store")
    return renamed.select(*columns)
