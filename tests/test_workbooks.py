"""Workbook decoding: shared and inline text, serial dates, day fractions, bad files."""

import io
import os
import tempfile
import zipfile

import pytest

from clientela import jobs
from clientela.operators.filters import filter_stores_hours
from clientela.plans.reports import additive_customers
from clientela.sources import workbooks

_NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_R = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def _book(sheet_name="Transaction Data", rows_xml=""):
    """A minimal workbook built for the test, with a summary sheet first."""
    shared = ["Order ID", "Customer ID", "Order Date", "Hr transacc", "Establecimiento",
              "Categoria", "Sales", "Grifos"]
    sst = "".join(f"<si><t>{s}</t></si>" for s in shared)
    header = "".join(f'<c r="{c}1" t="s"><v>{i}</v></c>' for i, c in enumerate("ABCDEFG"))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml",
                   f'<workbook {_NS} {_R}><sheets><sheet name="Resumen" sheetId="1" r:id="rId1"/>'
                   f'<sheet name="{sheet_name}" sheetId="2" r:id="rId2"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/>'
                   '<Relationship Id="rId2" Target="worksheets/sheet2.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f"<sst {_NS}>{sst}</sst>")
        z.writestr("xl/worksheets/sheet1.xml", f"<worksheet {_NS}><sheetData/></worksheet>")
        z.writestr("xl/worksheets/sheet2.xml",
                   f'<worksheet {_NS}><sheetData><row r="1">{header}</row>{rows_xml}'
                   "</sheetData></worksheet>")
    return buf.getvalue()


ROWS = (
    '<row r="2"><c r="A2" t="inlineStr"><is><t>O1</t></is></c><c r="B2"><v>12345</v></c>'
    '<c r="C2"><v>42369.5</v></c><c r="D2"><v>0.7078703704</v></c>'
    '<c r="E2" t="s"><v>7</v></c><c r="G2"><v>15.123456</v></c></row>'
    '<row r="3"/>'
    '<row r="4"><c r="A4" t="inlineStr"><is><t>O2</t></is></c>'
    '<c r="C4" t="inlineStr"><is><t>3/1/2015</t></is></c>'
    '<c r="D4" t="inlineStr"><is><t>9:5:0</t></is></c>'
    '<c r="G4" t="inlineStr"><is><t>12.5</t></is></c></row>'
)


def test_ingest(spark):
    good = _book(rows_xml=ROWS)
    files = spark.createDataFrame(
        [("a.xlsx", good), ("a.xlsx", good), ("b.xlsx", good[: len(good) // 2]),
         ("c.xlsx", _book(sheet_name="Ventas", rows_xml=ROWS))],
        "path string, content binary")
    root = tempfile.mkdtemp(prefix="clientela-wb-")
    assert workbooks.ingest_workbooks(files, root) == 3
    assert workbooks.ingest_workbooks(files, root) == 0
    assert workbooks.ingested(spark, root).count() == 2
    rows = {r.sheet_row: r for r in workbooks.ingested(spark, root).collect()}
    assert sorted(rows) == [2, 4]
    first, second = rows[2], rows[4]
    assert first.customer_id == "12345" and first.store == "Grifos"
    assert str(first.order_ts) == "2015-12-31 12:00:00" and first.hour == 16
    assert float(first.sales) == pytest.approx(15.1235)
    assert str(second.order_ts) == "2015-03-01 00:00:00" and second.hour == 9
    assert second.sales is None and second.category is None
    reasons = {r.path: r.reason for r in workbooks.ingested(spark, root, "quarantine").collect()}
    assert reasons["c.xlsx"] == "missing_sheet" and reasons["b.xlsx"].startswith("unreadable")
    assert "a.xlsx" not in reasons


def test_read_folder(spark):
    folder = tempfile.mkdtemp(prefix="clientela-uploads-")
    os.makedirs(os.path.join(folder, "day1"))
    with open(os.path.join(folder, "day1", "a.xlsx"), "wb") as out:
        out.write(_book(rows_xml=ROWS))
    with open(os.path.join(folder, "notes.txt"), "w") as out:
        out.write("not a workbook")
    rows = workbooks.read_workbooks(spark, folder).collect()
    assert sorted(r.sheet_row for r in rows) == [2, 4]
    assert workbooks.read_workbooks(spark, folder, sheet="Otra").count() == 0


def test_damaged_and_unusual_files(spark):
    """Deliberately damaged and unusual workbooks, made up for the test."""
    good = _book(rows_xml=ROWS)
    unnumbered = ('<row><c t="inlineStr"><is><t>O9</t></is></c><c><v>1e20</v></c>'
                  '<c><v>20151231</v></c><c><v>0.5</v></c></row>')
    packed = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(good)) as old, zipfile.ZipFile(
            packed, "w", zipfile.ZIP_DEFLATED) as new:
        for name in old.namelist():
            new.writestr(name, old.read(name))
    squeezed = bytearray(packed.getvalue())
    at = squeezed.index(b"xl/worksheets/sheet2.xml") + len("xl/worksheets/sheet2.xml")
    squeezed[at:at + 40] = b"\xff" * 40
    files = spark.createDataFrame(
        [("deflate.xlsx", bytes(squeezed)), ("empty.xlsx", b""), ("none.xlsx", None),
         ("plain.xlsx", _book(rows_xml=unnumbered))], "path string, content binary")
    root = tempfile.mkdtemp(prefix="clientela-wb-")
    assert workbooks.ingest_workbooks(files, root) == 4
    row, = workbooks.ingested(spark, root).collect()
    assert (row.path, row.sheet_row, row.order_id, row.hour) == ("plain.xlsx", 2, "O9", 12)
    assert row.order_ts is None and row.customer_id == "1.0E20"
    bad = {r.path for r in workbooks.ingested(spark, root, "quarantine").collect()}
    assert bad == {"deflate.xlsx", "empty.xlsx", "none.xlsx"}


def test_run_stopped_before_its_log_is_taken_again(spark):
    files = spark.createDataFrame([("a.xlsx", _book(rows_xml=ROWS))], "path string, content binary")
    root = tempfile.mkdtemp(prefix="clientela-wb-")
    typed = workbooks.typed_rows(workbooks.workbook_cells(files))
    typed.write.parquet(f"{root}/rows/run=stopped")
    assert workbooks.ingested(spark, root).count() == 0
    assert workbooks.ingest_workbooks(files, root) == 1
    assert workbooks.ingested(spark, root).count() == 2


def test_each_workbook_is_scored_alone(spark, data_root):
    data = os.path.join(data_root, "sf0.001")
    got = jobs.score_uploaded_workbooks(spark, data).collect()
    rows = jobs.ingest_workbooks(spark, data).persist()
    want = []
    for path in [r.path for r in rows.select("path").distinct().collect()]:
        alone = filter_stores_hours(rows.where(rows.path == path))
        want += [(path, *r) for r in additive_customers(alone).collect()]
    assert want and sorted(map(str, map(tuple, got))) == sorted(map(str, want))
