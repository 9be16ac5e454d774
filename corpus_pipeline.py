"""A training corpus from raw documents: clean, deduplicate, decontaminate, mask and pack.

Every stage takes ``(spark, docs, data_dir)`` and returns a DataFrame that is
stored before the next stage reads it.  All but the last return the columns of
``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientela.llm.addresses import address, stored, without_rows
from clientela.llm.decontamination import benchmark_items, leaked_items
from clientela.llm.packing import pack_documents
from clientela.llm.quality import GOOD, quality_labels, quality_score, train_quality
from clientela.llm.secrets import mask_secrets
from clientela.llm.simhash import near_duplicates
from clientela.llm.tokens import tokenizer_path
from clientela.session import materialize
from clientela.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier scores below its threshold."""
    model = train_quality(docs, quality_labels(read_table(spark, data_dir, "labels")))
    return docs.filter(quality_score("text", model) >= GOOD)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of every near-duplicate group: that with the smallest id, if any has one.

    Rows are told apart by their place in the stored table, so ids may repeat
    or be missing.  Texts stay where they are; only fingerprints are shuffled.
    """
    docs = stored(docs)
    place = address(docs)
    groups = near_duplicates(docs.select(F.struct(
        F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"),
        place["file"].alias("file"), place["row"].alias("row")).alias("doc_id"), "text"))
    return without_rows(docs, groups.filter("doc_id <> component_id").select("doc_id.file", "doc_id.row"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return docs.filter(F.size(leaked_items("text", benchmark_items(spark, data_dir))) == 0)


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials inside the texts; every document stays."""
    return mask_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, storing the result of each."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
