"""Reading the landed tables and turning sheet rows into typed transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientela.functions.parsing import hour_from_text, order_ts_from_text, sales_amount
from clientela.schema import TX_COLUMNS, TX_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def parse_transactions(txn_lines: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Landed sheet rows -> the typed transaction table ``tx``.

    One output row per input row; nothing is de-duplicated, trimmed or
    case-folded except the order date, which is read without its surrounding
    white space.  With ``keep_raw`` the original ``order_date`` and
    ``txn_time`` text stay beside the parsed values.
    """
    parsed = {
        "order_ts": order_ts_from_text("order_date"),
        "hour": hour_from_text("txn_time"),
        "sales": sales_amount("sales"),
    }
    cols = []
    for name in TX_COLUMNS:
        kind = TX_SCHEMA[name].dataType
        if name in parsed:
            cols.append(parsed[name].cast(kind).alias(name))
        elif name in txn_lines.columns:
            cols.append(F.col(name).cast(kind).alias(name))
        else:
            cols.append(F.lit(None).cast(kind).alias(name))
    if keep_raw:
        cols += [F.col("order_date"), F.col("txn_time")]
    return txn_lines.select(*cols)


def read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed transaction table parsed on the fly from ``txn_lines``.

    Parsing is a projection, so column pruning and store predicates still
    reach the Parquet scan of the landed rows.
    """
    return parse_transactions(read_table(spark, data_dir, "txn_lines"))


def write_transactions(tx: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a typed transaction table as Parquet with its explicit schema.

    An existing table is an error unless ``mode`` says otherwise.
    """
    tx.write.mode(mode).parquet(path)


def table_glob(data_dir: str, name: str) -> str:
    """A glob naming exactly one table's files.

    File streams read a folder or a glob; a glob also works when the table is
    a single Parquet file.
    """
    path = table_path(data_dir, name)
    return f"{path[:-1]}[{path[-1]}]"
