"""Weekly runs one after another: what a run forecast is frozen by the next and never changes."""

from __future__ import annotations

import os
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from ratecast.operators import ledger
from ratecast.plans import runs
from ratecast.sources.tables import TableStore

TRIOS = [("Forecast_Vintage", "Forecast_Vintage_Lower", "Forecast_Vintage_Upper"), ("Forecast", "Forecast_Lower", "Forecast_Upper")]
DAY_COLUMNS = {"attendance_days": "work_day", "headcount_daily": "dt", "hours_extracts": "work_date", "workbook_rows": "day"}
CUT = date(2026, 10, 17)


def trios(table, of: int) -> dict:
    return {(r["ID"], r["ds"]): tuple(r[c] for c in TRIOS[of]) for r in table.filter(F.col(TRIOS[of][0]).isNotNull()).collect()}


@pytest.fixture(scope="module")
def two_weeks_before(spark, data_root, tmp_path_factory):
    """The small tables as they stood two weeks earlier."""
    folder = str(tmp_path_factory.mktemp("before"))
    source = os.path.join(data_root, "sf0.001")
    for name in [*DAY_COLUMNS, "code_map", "event_dates", "group_schedules", "published_forecast", "forecast_log"]:
        table = spark.read.parquet(f"{source}/{name}.parquet")
        if name in DAY_COLUMNS:
            day = F.col(DAY_COLUMNS[name])
            table = table.filter(day.isNull() | (day.cast("string") <= str(CUT)))
        table.write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job, name", [
    (runs.area_hours_forecast_run, None), (runs.headcount_forecast_run, "headcount"), (runs.workbook_forecast_run, None), (runs.employee_forecast_run, "employee"),
])
def test_the_next_run_freezes_what_this_one_forecast(spark, data_root, two_weeks_before, tmp_path, job, name):
    store = TableStore(spark, str(tmp_path))
    first = job(spark, two_weeks_before, store, as_of=CUT)
    second = job(spark, os.path.join(data_root, "sf0.001"), store)
    promised, old, new = trios(first, 1), trios(first, 0), trios(second, 0)
    if name == "employee":
        # Its total is the mean of what was frozen for the shifts.
        promised = {k: v for k, v in promised.items() if k[0] != "TOTAL"}
    frozen = {k: v for k, v in new.items() if k in promised and k not in old}
    assert len(frozen) >= 5 and frozen == {k: promised[k] for k in frozen}
    assert all(new[k] == old[k] for k in old.keys() & new.keys() if name != "employee" or k[0] != "TOTAL")
    if name:
        job(spark, os.path.join(data_root, "sf0.001"), store)
        history = store.read_parts("run_history", ledger.HISTORY_SCHEMA).orderBy("run_id").collect()
        # Running a day again replaces its row.
        assert len(history) == 2 and {r["job"] for r in history} == {name}
        assert history[1]["n_current"] > 0 and history[1]["mae_current"] < 0.5 and history[1]["loss"] > 0, history


def test_replayed_weeks_build_up_vintages(spark, data_root):
    days = ("2026-10-12", "2026-10-19", "2026-10-26")
    table = runs.consecutive_weekly_runs(spark, os.path.join(data_root, "sf0.001"), days).cache()
    by_run = [table.filter(F.col("run_date") == d) for d in days]
    last = [t.filter("Actual IS NOT NULL").agg(F.max("ds")).first()[0] for t in by_run]
    assert all(date.fromisoformat(d) - timedelta(days=4) < x < date.fromisoformat(d) for d, x in zip(days, last))
    promised = [trios(t, 1) for t in by_run]
    assert trios(by_run[0], 0) == {}
    for k in (1, 2):
        newest = lambda ds: max((j for j in range(k) if last[j] < ds), default=None)
        want = {(i, ds): trio for j in range(k) for (i, ds), trio in promised[j].items() if ds <= last[k] and newest(ds) == j}
        assert trios(by_run[k], 0) == want and want
