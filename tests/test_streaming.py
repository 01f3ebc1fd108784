"""The attendance stream: late rows update earlier days, and a restart counts nothing twice."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ratecast.operators import clean, rates
from ratecast.sources.tables import TableStore
from ratecast.streaming import attendance_rates

SCHEMA = (
    "record_id bigint, employee_code string, shift string, work_day date, absence_hours double, "
    "lateness_hours double, day_kind string, year_label string, loaded_at timestamp, remark string"
)


def _rows():
    # Made-up attendance records: variants of shift and day kind, a copy of a
    # record, a late correction for an earlier day, invalid absences.
    d1, d2 = dt.date(2026, 3, 2), dt.date(2026, 3, 3)
    t = dt.datetime(2026, 3, 3, 6)
    first = [
        (1, "E1", "T1", d1, 2.0, 0.0, "WORKDAY", "2026", t, None),
        (2, "E2", " t1", d1, 14.0, None, "work day", "2026", t, None),
        (3, "POOL-TEMP", "T1\t", d1, 0.0, 0.0, "Workday", "2026", t, None),
        (4, "POOL-TEMP", "T1", d1, 6.0, 0.0, "Workday", "2026", t, None),
        (5, "E3", "T2", d1, float("nan"), 0.0, "WORKDAY", "2026", t, "remark é"),
        (6, "E4", "T2", d1, -1.0, 0.0, "WORKDAY", "2026", t, None),
        (7, "E5", "T3", d1, 1.0, 0.0, "REST", "2026", t, None),
    ]
    later = [
        (1, "E1", "T1", d1, 2.0, 0.0, "WORKDAY", "2026", t, None),
        (8, "E6", "T1", d1, 3.0, 0.0, "WORKDAY", "2026", t + dt.timedelta(days=30), None),
        (9, "E1", "T2", d2, 1.5, 0.0, "WORKDAY", "2026", t + dt.timedelta(days=30), None),
    ]
    return first, later


def _batch_rates(spark, rows):
    raw = spark.createDataFrame(rows, SCHEMA)
    cleaned, _ = clean.attendance_ingest(raw)
    return cleaned.groupBy("shift", "work_day").agg(
        (F.sum("absent_hours") / (F.lit(12.0) * F.count(F.lit(1)))).alias("rate"),
        F.count_distinct("employee_code").alias("employees"),
        F.count(F.lit(1)).alias("rows"),
    )


def test_stream_matches_batch_after_restart(spark, tmp_path):
    first, later = _rows()
    inbox = tmp_path / "inbox"
    store = TableStore(spark, str(tmp_path / "tables"))
    checkpoint = str(tmp_path / "checkpoint")
    spark.createDataFrame(first, SCHEMA).coalesce(1).write.parquet(str(inbox / "part1"))
    attendance_rates.start(spark, str(inbox) + "/*", spark.createDataFrame([], SCHEMA).schema, store, checkpoint).awaitTermination()
    after_first = {(r["shift"], r["work_day"]): r["rows"] for r in attendance_rates.current_rates(store).collect()}
    assert after_first == {("T1", dt.date(2026, 3, 2)): 4}
    # Restart after a stop: only the new files are read.
    spark.createDataFrame(later, SCHEMA).coalesce(1).write.parquet(str(inbox / "part2"))
    attendance_rates.start(spark, str(inbox) + "/*", spark.createDataFrame([], SCHEMA).schema, store, checkpoint).awaitTermination()
    got = {(r["shift"], r["work_day"]): (r["rate"], r["employees"], r["rows"]) for r in attendance_rates.current_rates(store).collect()}
    want = {(r["shift"], r["work_day"]): (r["rate"], r["employees"], r["rows"]) for r in _batch_rates(spark, first + later).collect()}
    assert got == want
    assert got[("T1", dt.date(2026, 3, 2))][2] == 5  # the copy of record 1 counted once, the late row added


def test_shift_rate_matches_employee_rates(spark):
    first, later = _rows()
    raw = spark.createDataFrame(first + later, SCHEMA)
    cleaned, quarantine = clean.attendance_ingest(raw)
    reasons = {r["record_id"]: r["reason"] for r in quarantine.collect()}
    assert reasons == {5: "absence_missing", 6: "absence_negative"}
    shift_rates = {(r["ID"], r["ds"]): r for r in rates.rate_from_employees(cleaned).collect()}
    t1 = shift_rates[("T1", dt.date(2026, 3, 2))]
    assert t1["headcount"] == 4 and t1["total"] == 60.0 and t1["absent"] == 2.0 + 12.0 + 0.0 + 6.0 + 3.0
