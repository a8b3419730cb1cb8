"""Read many export workbooks (.xlsx) in parallel, as text.

Spark lists the workbooks, and each is read and parsed in a task of its own with
the standard library (``zipfile`` and ``xml.etree``): the first sheet of each
workbook, header row first, data rows below. Rows are handed on in batches, so a
task holds the file and its shared strings, not the sheet. Cells come back as text: shared
and inline strings as themselves, numbers as written in the file, booleans
as ``TRUE``/``FALSE``; a missing cell (a sparse row) is null. The reader is
chosen by file extension, so ``.csv`` exports go to the CSV reader instead.
"""

from __future__ import annotations

import io
import posixpath
import zipfile
from collections.abc import Iterator
from itertools import islice
from urllib.parse import unquote
from xml.etree import ElementTree as ET

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "rel": "http://schemas.openxmlformats.org/package/2006/relationships",
}
#: Rows of a sheet that a task hands on together.
BATCH_ROWS = 5000
CELLS_SCHEMA = "workbook string, sheet string, row_no int, cells map<string, string>"


def _col_index(ref: str) -> int:
    n = 0
    for ch in ref:
        if not ch.isalpha():
            break
        n = n * 26 + (ord(ch.upper()) - 64)
    return n - 1


def _text(el) -> str:
    return "".join(t.text or "" for t in el.iter(f"{{{_NS['m']}}}t"))


def _first_sheet_path(z: zipfile.ZipFile) -> tuple[str, str]:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    sheet = wb.find("m:sheets/m:sheet", _NS)
    rid = sheet.get(f"{{{_NS['r']}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("rel:Relationship", _NS):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
            return sheet.get("name"), path
    raise ValueError("workbook has no first sheet")


def first_sheet_rows(data: bytes) -> Iterator[tuple[str, int, dict[int, str]]]:
    """``sheet name, row number, {column index: text}`` of a workbook's first sheet, row by row."""
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            sst = ET.fromstring(z.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in sst.findall("m:si", _NS)]
        name, path = _first_sheet_path(z)
        with z.open(path) as f:
            parents = []
            for event, el in ET.iterparse(f, ("start", "end")):
                if event == "start":
                    parents.append(el)
                    continue
                parents.pop()
                if el.tag != f"{{{_NS['m']}}}row":
                    continue
                cells = {}
                for c in el.findall("m:c", _NS):
                    kind, v = c.get("t"), c.find("m:v", _NS)
                    if kind == "inlineStr":
                        value = _text(c.find("m:is", _NS))
                    elif v is None:
                        continue
                    elif kind == "s":
                        value = shared[int(v.text)]
                    elif kind == "b":
                        value = "TRUE" if v.text == "1" else "FALSE"
                    else:
                        value = v.text or ""
                    cells[_col_index(c.get("r"))] = value
                yield name, int(el.get("r")), cells
                parents[-1].remove(el)


def _data_rows(path: str, data: bytes) -> Iterator[tuple[str, str, int, dict[str, str]]]:
    header, header_row = None, 0
    for sheet, r, cells in first_sheet_rows(data):
        if header is None:
            header, header_row = cells, r
        else:
            yield posixpath.basename(path), sheet, r - header_row, {header[i]: v for i, v in cells.items() if i in header}


def _parse_workbooks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for path in (p for batch in batches for p in batch["path"]):
        system, name = fs.FileSystem.from_uri(path)
        with system.open_input_file(name) as f:
            rows = _data_rows(unquote(path), f.read())
        while part := list(islice(rows, BATCH_ROWS)):
            yield pd.DataFrame(part, columns=["workbook", "sheet", "row_no", "cells"])


def read_xlsx_cells(spark: SparkSession, path: str, pattern: str = "*.xlsx") -> DataFrame:
    """Rows of every workbook under ``path``: workbook file name, sheet, 1-based
    data row number and a map header -> cell text. Each workbook is one task."""
    files = sorted(spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(path).inputFiles())
    paths = spark.createDataFrame(list(enumerate(files)), "number int, path string")
    return paths.repartitionById(max(1, len(files)), "number").select("path").mapInPandas(_parse_workbooks, CELLS_SCHEMA)


def cells_to_columns(cells: DataFrame, columns: list[str]) -> DataFrame:
    """One text column per header; a header a workbook lacks reads null."""
    return cells.select("workbook", "row_no", *[F.col("cells").getItem(c).alias(c) for c in columns])


def read_exports(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read an export folder, choosing the reader by file extension."""
    if path.lower().endswith(".csv"):
        from ordermill.sinks.csv import read_csv_text

        return read_csv_text(spark, path)
    return cells_to_columns(read_xlsx_cells(spark, path), columns)
