"""Excel workbooks (.xlsx) as tables, read straight from their zipped XML.

A file is one row with its bytes, so files are spread over the cluster and each is
parsed where it lies.  A file that can't be read doesn't stop the others: it comes
back as one row that says why.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from datetime import datetime, timedelta
from xml.etree import ElementTree

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratecast.session import by_group

# Built-in number formats that show a date.
DATE_FORMATS = {14, 15, 16, 17, 22}


def workbook_files(spark: SparkSession, path: str) -> DataFrame:
    """All .xlsx files under ``path`` as ``file_name`` and ``content``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").option("recursiveFileLookup", True).load(path)
    return files.select(F.substring_index("path", "/", -1).alias("file_name"), "content")


def scan_workbooks(files: DataFrame, schema: str) -> DataFrame:
    """Rows of all sheets of all workbooks in ``files`` (``file_name``, ``content``).

    ``schema`` is a DDL list of the wanted columns by their header names (``"Day date,
    `Absence hours` double"``).  A sheet's header is the first row that has them all, in
    any order; rows above it, sheets without one and other columns are ignored.

    Returns ``file_name``, ``sheet``, ``row_no`` (in the sheet), the wanted columns and
    ``error``.  A cell that doesn't fit its type is NULL.  Each file also has one row
    without ``row_no``; its ``error`` is NULL if the file could be read.
    """
    fields = StructType.fromDDL(schema).fields
    names = [f.name for f in fields]

    def run(batches):
        import pandas as pd

        for batch in batches:
            for name, content in zip(batch["file_name"], batch["content"]):
                try:
                    # The whole file first: one that breaks off half-way gives no rows.
                    rows, error = list(_table_rows(content, names)), None
                except Exception as e:
                    rows, error = [], f"{type(e).__name__}: {e}"
                rows.append((None, None, *[None] * len(names), error))
                yield pd.DataFrame([(name, *r) for r in rows], columns=["file_name", "sheet", "row_no", *[f"c{i}" for i in range(len(names))], "error"]).astype({"row_no": "Int64"})

    cells = ", ".join(f"c{i} string" for i in range(len(names)))
    found = by_group(files.select("file_name", "content"), "file_name").mapInPandas(run, f"file_name string, sheet string, row_no long, {cells}, error string")
    typed = [F.expr(f"try_cast(c{i} AS {f.dataType.simpleString()})").alias(f.name) for i, f in enumerate(fields)]
    return found.select("file_name", "sheet", "row_no", *typed, "error")


def _table_rows(content: bytes, names: list[str]) -> Iterator[tuple]:
    for sheet, rows in read_sheets(content):
        at = None
        for number, cells in rows:
            if at is None:
                header = {text.strip(): column for column, text in reversed(cells.items()) if text is not None}
                at = [header[n] for n in names] if all(n in header for n in names) else None
            elif any(cells.get(c) is not None for c in at):
                yield sheet, number, *[cells.get(c) for c in at]


def read_sheets(content: bytes) -> Iterator[tuple[str, Iterator[tuple[int, dict[int, str | None]]]]]:
    """The sheets of a workbook in order: name, and rows as (number, text by column from 0).

    Numbers come as written, dates in ISO form, errors and empty text as None.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        parts = set(book.namelist())
        shared = [_text(x) for x in _elements(book, "xl/sharedStrings.xml", "si")] if "xl/sharedStrings.xml" in parts else []
        dates = _date_styles(book) if "xl/styles.xml" in parts else set()
        root = ElementTree.fromstring(book.read("xl/workbook.xml"))
        old_mac = any(_tag(x) == "workbookPr" and x.get("date1904") in ("1", "true") for x in root.iter())
        links = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
        targets = {x.get("Id"): posixpath.normpath(posixpath.join("/xl", x.get("Target"))).lstrip("/") for x in links}
        for sheet in (x for x in root.iter() if _tag(x) == "sheet"):
            part = targets[next(v for k, v in sheet.attrib.items() if k.endswith("}id"))]
            if "chartsheets/" not in part:
                yield sheet.get("name"), _rows(book, part, shared, dates, datetime(1904, 1, 1) if old_mac else datetime(1899, 12, 30))


def _tag(element: ElementTree.Element) -> str:
    return element.tag.rsplit("}", 1)[-1]


def _elements(book: zipfile.ZipFile, part: str, tag: str) -> Iterator[ElementTree.Element]:
    """Elements of one kind, one after the other; what was read is let go."""
    with book.open(part) as f:
        for _, element in ElementTree.iterparse(f):
            if _tag(element) == tag:
                yield element
                element.clear()


def _text(element: ElementTree.Element) -> str:
    """Text of a cell, in runs or whole, without pronunciation hints."""
    own = [x.text or "" for x in element if _tag(x) == "t"]
    return "".join(own + [_text(x) for x in element if _tag(x) == "r"])


def _date_styles(book: zipfile.ZipFile) -> set[int]:
    """Numbers of the cell styles that show a date."""
    root = ElementTree.fromstring(book.read("xl/styles.xml"))
    plain = lambda code: re.sub(r'"[^"]*"|\\.|\[[^\]]*\]', "", code or "").lower()
    own = {int(x.get("numFmtId")) for x in root.iter() if _tag(x) == "numFmt" and re.search("[yd]", plain(x.get("formatCode")))}
    styles = next((x for x in root if _tag(x) == "cellXfs"), ())
    return {i for i, x in enumerate(styles) if int(x.get("numFmtId") or 0) in DATE_FORMATS | own}


def _column(reference: str) -> int:
    """0 for A1, 26 for AA1."""
    n = 0
    for c in reference.rstrip("0123456789"):
        n = 26 * n + ord(c) - 64
    return n - 1


def _rows(book: zipfile.ZipFile, part: str, shared: list[str], dates: set[int], day_zero: datetime) -> Iterator[tuple[int, dict[int, str | None]]]:
    number = 0
    for row in _elements(book, part, "row"):
        number, column, cells = int(row.get("r") or number + 1), -1, {}
        for cell in (x for x in row if _tag(x) == "c"):
            column = _column(cell.get("r")) if cell.get("r") else column + 1
            kind, value = cell.get("t", "n"), next((x.text for x in cell if _tag(x) == "v"), None)
            if kind == "inlineStr":
                value = "".join(_text(x) for x in cell if _tag(x) == "is")
            elif kind == "e" or value is None:
                value = None
            elif kind == "s":
                value = shared[int(value)]
            elif kind == "n" and int(cell.get("s") or 0) in dates:
                value = (day_zero + timedelta(days=float(value))).isoformat()
            cells[column] = value or None
        yield number, cells
