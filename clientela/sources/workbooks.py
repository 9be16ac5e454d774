"""Ingestion of uploaded .xlsx workbooks into typed transaction rows.

A workbook is a zip archive and cannot be split, so files are the unit of
parallelism: ``mapInPandas`` decodes each file's ``Transaction Data`` sheet
into raw cells (text and number side by side) on the executors, and all
typing -- date serials, day fractions, text dates and times, decimal
rounding -- is done afterwards by Spark expressions.  Any DataFrame with
``path`` and ``content`` columns works as input, such as
``spark.read.format("binaryFile")`` over an upload folder.

Files that are not valid workbooks, or have no sheet of that exact name,
produce no rows and one quarantine entry with the reason.
"""

from __future__ import annotations

import io
import posixpath
import uuid
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clientela.functions.parsing import hour_from_text, order_ts_from_text
from clientela.schema import SALES_TYPE, SHEET_COLUMNS, SHEET_NAME
from clientela.session import materialize

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"

_FIELDS = list(SHEET_COLUMNS.values())

#: One decoded sheet row: text and numeric value of every field, or a file error.
CELL_SCHEMA = T.StructType(
    [T.StructField("path", T.StringType()), T.StructField("sheet_row", T.IntegerType()),
     T.StructField("problem", T.StringType())]
    + [T.StructField(f"{f}_text", T.StringType()) for f in _FIELDS]
    + [T.StructField(f"{f}_num", T.DoubleType()) for f in _FIELDS])


def _text_of(node) -> str:
    """All text runs below a shared-string or inline-string node, joined."""
    return "".join(t.text or "" for t in node.iter(f"{_MAIN}t"))


def _column_of(ref: str | None, following: int) -> int:
    """1-based column of a cell reference such as ``AB7``; ``following`` without one."""
    number = 0
    for ch in ref or "":
        if ch.isalpha():
            number = number * 26 + ord(ch.upper()) - ord("A") + 1
    return number or following


def _sheet_part(archive: zipfile.ZipFile, name: str) -> str | None:
    book = ElementTree.fromstring(archive.read("xl/workbook.xml"))
    rel_id = None
    for sheet in book.iter(f"{_MAIN}sheet"):
        if sheet.get("name") == name:
            rel_id = sheet.get(f"{_REL}id")
    if rel_id is None:
        return None
    rels = ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{_PKG_REL}Relationship"):
        if rel.get("Id") == rel_id:
            target = rel.get("Target")
            if target.startswith("/"):
                return target.lstrip("/")
            return posixpath.normpath(posixpath.join("xl", target))
    return None


def _shared_strings(archive: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in archive.namelist():
        return []
    root = ElementTree.fromstring(archive.read("xl/sharedStrings.xml"))
    return [_text_of(si) for si in root.iter(f"{_MAIN}si")]


def _cell_value(cell, shared: list[str]):
    """(text, number) of one cell; blanks give (None, None)."""
    kind = cell.get("t")
    if kind == "inlineStr":
        node = cell.find(f"{_MAIN}is")
        return (_text_of(node) if node is not None else None), None
    value = cell.find(f"{_MAIN}v")
    if value is None or value.text is None:
        return None, None
    if kind == "s":
        index = int(value.text)
        return (shared[index] if 0 <= index < len(shared) else None), None
    if kind in ("str", "e"):
        return value.text, None
    if kind == "b":
        return value.text, None
    try:
        return None, float(value.text)
    except ValueError:
        return value.text, None


def decode_workbook(path: str, content: bytes, sheet: str = SHEET_NAME) -> list[dict]:
    """Raw cells of every non-blank row below the header, or one problem row."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        part = _sheet_part(archive, sheet)
        if part is None:
            return [{"path": path, "problem": "missing_sheet"}]
        shared = _shared_strings(archive)
        rows = []
        columns: dict[int, str] = {}
        number = 0
        with archive.open(part) as stream:
            for _event, row in ElementTree.iterparse(stream):
                if row.tag != f"{_MAIN}row":
                    continue
                # Row and cell numbers are optional: without one, the next in order.
                number = int(row.get("r") or number + 1)
                cells = {}
                column = 0
                for cell in row.iter(f"{_MAIN}c"):
                    column = _column_of(cell.get("r"), column + 1)
                    cells[column] = _cell_value(cell, shared)
                row.clear()
                if number == 1:
                    for column, (text, num) in cells.items():
                        header = text if text is not None else (None if num is None else str(num))
                        if header in SHEET_COLUMNS:
                            columns[column] = SHEET_COLUMNS[header]
                    continue
                record = {"path": path, "sheet_row": number}
                blank = True
                for column, field in columns.items():
                    text, num = cells.get(column, (None, None))
                    if text is not None or num is not None:
                        blank = False
                    record[f"{field}_text"] = text
                    record[f"{field}_num"] = num
                if not blank:
                    rows.append(record)
        return rows
    except Exception as exc:  # Whatever an upload holds, it only sets that file aside.
        return [{"path": path, "problem": f"unreadable: {type(exc).__name__}"}]


def _decoder(sheet: str):
    names = [f.name for f in CELL_SCHEMA.fields]

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                records = (decode_workbook(path, bytes(content), sheet) if content is not None
                           else [{"path": path, "problem": "unreadable: no content"}])
                yield pd.DataFrame.from_records(records, columns=names).astype(object)

    return decode


def workbook_cells(files: DataFrame, sheet: str = SHEET_NAME) -> DataFrame:
    """Decode every file's sheet into raw cells (one task handles whole files)."""
    return files.select("path", "content").mapInPandas(_decoder(sheet), CELL_SCHEMA)


def read_workbooks(spark, path: str, sheet: str = SHEET_NAME,
                   glob: str = "*.xlsx") -> DataFrame:
    """Typed rows of the named sheet of every workbook below a folder.

    Files are listed by Spark's ``binaryFile`` source (recursively, matching
    ``glob``); unreadable files and files without the sheet give no rows.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true").load(path))
    return typed_rows(workbook_cells(files, sheet))


def _id_text(field: str) -> F.Column:
    """Text of an id cell; a numeric id becomes its integer text."""
    num = F.col(f"{field}_num")
    whole = num.try_cast("long")
    return F.coalesce(F.col(f"{field}_text"), F.when(whole == num, whole.cast("string")),
                      num.cast("string"))


_EPOCH = "1899-12-30 00:00:00"

#: Day serials of 0001-01-01 and 10000-01-01.
_FIRST_DAY, _END_DAY = -693593, 2958466


def typed_rows(cells: DataFrame) -> DataFrame:
    """Typed transaction rows from decoded cells.

    Dates: a number is a day serial (day 0 = 1899-12-30), text is parsed like
    landed rows; a serial outside the years 1-9999 gives null.  Times: a number is a day fraction, its hour taken after
    rounding to the nearest second.  Sales: a number rounded to 4 decimals;
    text gives null.
    """
    rows = cells.where(F.col("problem").isNull())
    day = F.col("order_date_num")
    day = F.when((day >= _FIRST_DAY) & (day < _END_DAY), day)
    date_secs = F.round(day * 86400).cast("long")
    serial = (F.lit(_EPOCH).cast("timestamp_ntz")
              + F.make_dt_interval(secs=date_secs.cast("decimal(18,6)")))
    time_secs = F.pmod(F.round(F.col("txn_time_num") * 86400).try_cast("long"), F.lit(86400))
    return rows.select(
        "path", "sheet_row",
        _id_text("order_id").alias("order_id"),
        _id_text("customer_id").alias("customer_id"),
        F.when(F.col("order_date_num").isNotNull(), serial)
        .otherwise(order_ts_from_text(F.col("order_date_text"))).alias("order_ts"),
        F.when(F.col("txn_time_num").isNotNull(), (time_secs / 3600).cast("int"))
        .otherwise(hour_from_text(F.col("txn_time_text"))).alias("hour"),
        _id_text("store").alias("store"),
        _id_text("category").alias("category"),
        F.col("sales_num").try_cast(SALES_TYPE).alias("sales"))


def ingest_workbooks(files: DataFrame, root: str) -> int:
    """Decode new workbooks into the tables below ``root``; return how many there were.

    Each run adds its typed rows (``rows``), files set aside (``quarantine``)
    and, last, the files it handled (``processed``), all under its own
    ``run``.  :func:`ingested` counts only what the processed log names, so a
    run that stops early leaves nothing visible and its files are taken again.
    """
    spark = files.sparkSession
    root = root.rstrip("/")
    run = f"run={uuid.uuid4().hex}"
    done = _logged(spark, root).select("path")
    fresh = files.join(done, "path", "left_anti")
    cells = materialize(workbook_cells(fresh), "workbook-cells")
    # A file listed twice still gives each of its rows once.
    typed_rows(cells).dropDuplicates(["path", "sheet_row"]).write.parquet(f"{root}/rows/{run}")
    (cells.where(F.col("problem").isNotNull())
     .select("path", F.col("problem").alias("reason")).distinct().write.parquet(f"{root}/quarantine/{run}"))
    fresh.select("path").distinct().write.parquet(f"{root}/processed/{run}")
    return spark.read.schema("path string").parquet(f"{root}/processed/{run}").count()


def _logged(spark: SparkSession, root: str) -> DataFrame:
    """(path, run) of every workbook handled so far."""
    log = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/processed")
    if log.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(log):
        return spark.read.schema("path string, run string").parquet(f"{root}/processed")
    return spark.createDataFrame([], "path string, run string")


def ingested(spark: SparkSession, root: str, table: str = "rows") -> DataFrame:
    """The typed ``rows``, or the ``quarantine`` list, of all workbooks handled so far."""
    root = root.rstrip("/")
    empty = typed_rows(spark.createDataFrame([], CELL_SCHEMA)).schema
    schema = (T.StructType(list(empty.fields)) if table == "rows"
              else T.StructType().add("path", "string").add("reason", "string"))
    stored = spark.read.schema(schema.add("run", "string")).parquet(f"{root}/{table}")
    return stored.join(_logged(spark, root), ["path", "run"], "left_semi").drop("run")
