"""Files read back as tables: workbooks built by hand, CSV files of several layouts, stored models."""

from __future__ import annotations

import datetime as dt
import io
import zipfile
from datetime import date as D
from xml.sax.saxutils import escape

import pytest
from pyspark.sql import functions as F

from ratecast.operators import clean, model
from ratecast.operators.features import ModelSpec
from ratecast.sources.files import scan_csv
from ratecast.sources.models import forecast_from_stored, save_models, stored_models
from ratecast.sources.tables import TableStore
from ratecast.sources.workbooks import read_sheets, scan_workbooks, workbook_files

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'


def workbook(*sheets: list[list], shared: bool = False, mac_dates: bool = False) -> bytes:
    """A minimal .xlsx file; texts go to the sheet or to the shared table, dates get a date format."""
    strings: list[str] = []

    def cell(at: str, v) -> str:
        if v is None:
            return ""
        if isinstance(v, dt.date):
            return f'<c r="{at}" s="1"><v>{(v - (D(1904, 1, 1) if mac_dates else D(1899, 12, 30))).days}</v></c>'
        if not isinstance(v, str):
            return f'<c r="{at}"><v>{v}</v></c>'
        if v == "#N/A":
            return f'<c r="{at}" t="e"><v>#N/A</v></c>'
        if not shared:
            return f'<c r="{at}" t="inlineStr"><is><t>{escape(v)}</t></is></c>'
        strings.append(f"<si><r><t>{escape(v[:1])}</t></r><r><t>{escape(v[1:])}</t></r><rPh><t>hint</t></rPh></si>")
        return f'<c r="{at}" t="s"><v>{len(strings) - 1}</v></c>'

    parts = {}
    for n, rows in enumerate(sheets, 1):
        xml = "".join(f'<row r="{i}">' + "".join(cell(f"{'ABCDEFGH'[j]}{i}", v) for j, v in enumerate(row)) + "</row>" for i, row in enumerate(rows, 1))
        parts[f"xl/worksheets/sheet{n}.xml"] = f"<worksheet {MAIN}><sheetData>{xml}</sheetData></worksheet>"
    ids = range(1, len(sheets) + 1)
    names = "".join(f'<sheet name="S{n}" sheetId="{n}" r:id="rId{n}"/>' for n in ids)
    parts["xl/workbook.xml"] = f'<workbook {MAIN} xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><workbookPr date1904="{int(mac_dates)}"/><sheets>{names}</sheets></workbook>'
    parts["xl/_rels/workbook.xml.rels"] = "<Relationships>" + "".join(f'<Relationship Id="rId{n}" Target="worksheets/sheet{n}.xml"/>' for n in ids) + "</Relationships>"
    parts["xl/styles.xml"] = f'<styleSheet {MAIN}><numFmts><numFmt numFmtId="170" formatCode="yyyy\\-mm\\-dd"/></numFmts><cellXfs><xf numFmtId="0"/><xf numFmtId="170"/></cellXfs></styleSheet>'
    parts["xl/sharedStrings.xml"] = f"<sst {MAIN}>{''.join(strings)}</sst>"
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        for name, text in parts.items():
            z.writestr(name, text)
    return out.getvalue()


HEADER = ["Department", "Day", "Absence hours", "Theoretical hours"]


@pytest.fixture(scope="module")
def books():
    """Made-up monthly workbooks: title rows, two data sheets, turned columns, a reissue, and files that can't be read."""
    first = [["Monthly report"], [], HEADER, ["Press & Co", D(2026, 1, 5), 4.5, 80], [None, D(2026, 1, 6), "n/a", 80], ["Total", None, 4.5, 160], [None, "2026-01-07", "#N/A", None]]
    second = [["Theoretical hours", "Comment", " Day ", "Department", "Absence hours"], [8, "x", D(2026, 1, 5), None, 1], [8, None, D(2026, 1, 5), "Press & Co", 1]]
    whole = workbook([["Notes"], ["none"]], first, second)
    return {
        "a_2026_01.xlsx": whole, "b_2026_01.xlsx": workbook(first), "b_2026_01_v2.xlsx": workbook([HEADER, ["Façade", D(2026, 1, 5), 2, 16]], shared=True, mac_dates=True),
        "c_2026_01.xlsx": workbook([HEADER, ["Façade", D(2026, 1, 5), 1, 16]]), "c_2026_01_v2.xlsx": whole[:700], "d.xlsx": b"",
    }


def test_workbooks_become_department_days(spark, books):
    files = spark.createDataFrame([(k, bytearray(v)) for k, v in books.items()], "file_name string, content binary")
    scanned = scan_workbooks(files, "Department string, Day date, `Absence hours` double, `Theoretical hours` double").cache()
    assert sorted(r["file_name"] for r in scanned.filter("error IS NOT NULL").collect()) == ["c_2026_01_v2.xlsx", "d.xlsx"]
    facts = clean.scanned_workbook_facts(scanned.withColumnsRenamed({"Department": "department", "Day": "day", "Absence hours": "absence_hours", "Theoretical hours": "theoretical_hours"}))
    # The total row has no day, so the next row still belongs to the press.
    assert sorted(map(tuple, facts.collect())) == [
        ("Façade", D(2026, 1, 5), 3.0, 32.0), ("Press & Co", D(2026, 1, 5), 5.5, 88.0), ("Press & Co", D(2026, 1, 6), None, 80.0), ("Press & Co", D(2026, 1, 7), None, None),
    ]


def test_workbooks_are_found_in_folders(spark, books, tmp_path):
    (tmp_path / "site").mkdir()
    (tmp_path / "site" / "a.xlsx").write_bytes(books["a_2026_01.xlsx"])
    (tmp_path / "notes.txt").write_text("no workbook")
    assert [(r["file_name"], bytes(r["content"])) for r in workbook_files(spark, str(tmp_path)).collect()] == [("a.xlsx", books["a_2026_01.xlsx"])]
    assert [name for name, _ in read_sheets(books["a_2026_01.xlsx"])] == ["S1", "S2", "S3"]


def test_csv_files_of_different_layouts_meet_in_one_table(spark, tmp_path):
    (tmp_path / "new").mkdir()
    (tmp_path / "old.csv").write_text('id, name ,spare\n1,"a ""b"", c\\",x\n2," two\nlines ",\n', encoding="utf-8")
    (tmp_path / "new" / "part.csv").write_text('title,id\n"é",3\n,4\n', encoding="utf-8")
    got = scan_csv(spark, str(tmp_path), ["id", "name"], {"title": "name"})
    assert sorted((r["id"], r["name"]) for r in got.collect()) == [("1", 'a "b", c\\'), ("2", " two\nlines "), ("3", "é"), ("4", None)]
    with pytest.raises(ValueError, match="old.csv.*title"):
        scan_csv(spark, str(tmp_path / "old.csv"), ["id", "title"])


def test_stored_models_forecast_as_when_they_were_fitted(spark, tmp_path):
    store, start = TableStore(spark, str(tmp_path)), D(2025, 1, 1)
    days = spark.range(500).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("ds"), F.col("id").alias("k"))
    panel = days.select(F.explode(F.array(*map(F.lit, "abc"))).alias("ID"), "ds", (0.1 + 0.02 * (F.col("k") % 7) + F.col("k") / 10_000).alias("y"))
    panel = panel.withColumn("y", F.when(F.col("ID") != "c", F.col("y")))
    events = spark.createDataFrame([("feast", D(2026, 3, 1)), ("feast", D(2026, 5, 20))], "event string, ds date")
    spec = ModelSpec(yearly_order=2, horizon=14, loss="huber")
    origins, fitted = {"r1": D(2026, 4, 30), "r2": D(2026, 5, 15)}, {}
    for run, origin in origins.items():
        train = panel.filter((F.col("ds") <= F.lit(origin)) & ((F.col("ID") != "b") | F.lit(run == "r1")))
        m, pred = model.forecast(train, spec, events, origin)
        save_models(store, "models", run, m, train, origin)
        fitted |= {(run, r["ID"], r["ds"]): (r["point"], r["lower"], r["upper"]) for r in pred.collect()}
    # Storing a run again replaces its own models only.
    save_models(store, "models", "r2", m, train, origin)
    table = sorted((r["run_id"], r["ID"], r["train_end"], r["n_days"], r["is_latest"]) for r in stored_models(store, "models").collect())
    assert table == [("r1", "a", D(2026, 4, 30), 485, False), ("r1", "b", D(2026, 4, 30), 485, True), ("r2", "a", D(2026, 5, 15), 500, True)]
    again = {(r["run_id"], r["ID"], r["ds"]): (r["point"], r["lower"], r["upper"]) for r in forecast_from_stored(store, "models").collect()}
    assert len(again) == 28 and all(v == pytest.approx(fitted[k]) for k, v in again.items())
    assert {k[:2] for k in again} == {("r1", "b"), ("r2", "a")}
