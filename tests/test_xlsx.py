import zipfile
from urllib.parse import urlparse

import pytest
from pyarrow import fs
from pyspark.sql import functions as F

from ordermill.sources import xlsx

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def write_workbook(path, rows, shared=()):
    """A made-up workbook of two sheets; the second one listed is the first file. ``rows`` are the cells' XML."""
    body = "".join(f'<row r="{i}">{cells}</row>' for i, cells in rows)
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {MAIN} xmlns:r="{REL}"><sheets><sheet name="lots" sheetId="2" r:id="b"/><sheet name="x" sheetId="1" r:id="a"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="a" Target="worksheets/sheet1.xml"/><Relationship Id="b" Target="/xl/worksheets/sheet2.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet {MAIN}><sheetData><row r="1"><c r="A1"><v>0</v></c></row></sheetData></worksheet>')
        z.writestr("xl/worksheets/sheet2.xml", f"<worksheet {MAIN}><sheetData>{body}</sheetData></worksheet>")
        if shared:
            z.writestr("xl/sharedStrings.xml", f"<sst {MAIN}>" + "".join(f"<si><t>{s}</t></si>" for s in shared) + "</sst>")


@pytest.fixture
def folder(spark, scratch):
    path = urlparse(scratch("workbooks")).path
    fs.LocalFileSystem().create_dir(path, recursive=True)
    return path


def test_every_workbook_is_one_task(spark, folder):
    for i in range(14):
        write_workbook(f"{folder}/lot {i:02}.xlsx", [(1, '<c r="A1"><v>7</v></c>'), (2, f'<c r="A2"><v>{i}</v></c>')])
    rows = xlsx.read_xlsx_cells(spark, folder).withColumn("task", F.spark_partition_id()).collect()
    assert {r.workbook: r.cells for r in rows} == {f"lot {i:02}.xlsx": {"7": str(i)} for i in range(14)}
    assert len({r.task for r in rows}) == 14


def test_cells_are_text_and_sparse_rows_read_null(spark, folder, monkeypatch):
    monkeypatch.setattr(xlsx, "BATCH_ROWS", 2)
    header = '<c r="A3" t="s"><v>0</v></c><c r="C3" t="inlineStr"><is><r><t>q</t></r><r><t>ty</t></r></is></c><c r="AA3" t="s"><v>1</v></c>'
    data = [(5, '<c r="A5" t="s"><v>2</v></c><c r="C5"><v>012.50</v></c>'), (6, '<c r="B6"><v>no header</v></c><c r="AA6" t="b"><v>1</v></c>'), (7, ""), (9, '<c r="C9"/>')]
    write_workbook(f"{folder}/a.xlsx", [(3, header), *data], ["goods", "open", "x &amp; y"])
    write_workbook(f"{folder}/empty.xlsx", [])
    cells = xlsx.read_xlsx_cells(spark, folder)
    table = xlsx.cells_to_columns(cells, ["goods", "qty", "open", "absent"]).orderBy("row_no")
    assert [tuple(r)[1:] for r in table.collect()] == [
        (2, "x & y", "012.50", None, None), (3, None, None, "TRUE", None), (4, None, None, None, None), (6, None, None, None, None)]
    assert {r.sheet for r in cells.collect()} == {"lots"}


def test_no_workbooks(spark, folder):
    assert xlsx.read_xlsx_cells(spark, folder).count() == 0
