"""Dropping rows of a stored table by their address, without moving the rows.

A row of a Parquet table is named by its file and its number in that file.
Rows to drop are stored as lists of such addresses, dealt by file; a task that
reads a file looks up that file's list.  So only addresses are shuffled, and
a task holds the lists of the files it reads.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow.dataset as ds
from pyarrow import fs
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientela.llm import files
from clientela.session import materialize, work_dir

#: Addresses stored together, about.
LIST_ROWS = 1_000_000


def stored(docs: DataFrame) -> DataFrame:
    """``docs`` as a table whose rows have addresses: itself if it comes straight from files."""
    try:
        docs.select(address(docs))
        return docs
    except AnalysisException:
        return materialize(docs, "stored-rows")


def address(docs: DataFrame) -> F.Column:
    """File and number of every row of a stored table, as a struct."""
    place = docs.metadataColumn("_metadata")
    return F.struct(place["file_path"].alias("file"), place["row_index"].alias("row"))


@lru_cache(maxsize=4)
def _rows_of(folder: str, number: int, file: str) -> np.ndarray:
    """Rows of a file in the list with this number."""
    system, place = files.located(f"{folder}/list={number}")
    if system.get_file_info(place).type == fs.FileType.NotFound:
        return np.empty(0, np.int64)
    lists = ds.dataset(place, filesystem=system, format="parquet")
    return lists.to_table(["row"], filter=ds.field("file") == file)["row"].to_numpy()


def without_rows(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """A stored table without the rows whose ``file`` and ``row`` are in ``dropped``."""
    dropped = materialize(dropped.select("file", "row"), "dropped-rows")
    lists = dropped.count() // LIST_ROWS + 1
    folder = work_dir(docs.sparkSession, "dropped-lists")
    dealt = F.expr(f"pmod(xxhash64(file), {lists})").cast("int")
    dropped.withColumn("list", dealt).repartition(lists, "list").write.partitionBy("list").parquet(folder)

    @F.pandas_udf("boolean")
    def kept(numbers: pd.Series, names: pd.Series, rows: pd.Series) -> pd.Series:
        keep = np.ones(len(rows), bool)
        for (number, file), at in rows.groupby([numbers, names]).indices.items():
            keep[at] = ~np.isin(rows.to_numpy()[at], _rows_of(folder, number, file))
        return pd.Series(keep)

    own = address(docs)
    number = F.pmod(F.xxhash64(own["file"]), F.lit(lists)).cast("int")
    return docs.filter(kept(number, own["file"], own["row"]))
