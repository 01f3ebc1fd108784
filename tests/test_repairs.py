"""Repairs and reports around the weekly runs, on small rows made up for the tests."""

from __future__ import annotations

from datetime import date

from ratecast.operators import ledger, panel
from ratecast.plans import runs

LOG = "run_id string, run_date date, model_version string, ds date, series_id string, horizon_days int, forecast_value double, actual_value double"
BOUNDS = "run_id string, ds date, series_id string, forecast_lower double, forecast_upper double"


def _logged(run: int, day: int, value: float | None, series: str | None = "A"):
    return (f"r{run}", date(2026, 3, run), "v1", date(2026, 3, day), series, day - run, value, None)


def test_a_masked_forecast_is_not_skipped_when_runs_are_compared(spark):
    log = spark.createDataFrame([_logged(1, 9, 0.1), _logged(2, 9, None), _logged(3, 9, 0.4), _logged(4, 9, 0.3)] * 2, LOG)
    found = {r.run_id: (r.previous_value, r.change and round(r.change, 9)) for r in ledger.forecast_changes(log).collect()}
    assert found == {"r1": (None, None), "r2": (0.1, None), "r3": (None, None), "r4": (0.4, -0.1)}


def test_the_exclusion_report_lists_exactly_what_a_run_drops(spark):
    last = date(2026, 6, 30)
    rows = [("high", last, 0.9), ("high", date(2026, 6, 1), 0.7), ("closed", last, 1.0), ("gone", date(2025, 1, 1), 0.1), ("empty", last, None), ("TOTAL x", last, 0.9), ("fine", last, 0.1)]
    df = spark.createDataFrame(rows, "ID string, ds date, y double")
    report = {r.ID: (r.rule, r.recent_mean, r.last_observed) for r in panel.exclusion_report(df).collect()}
    assert report == {"high": ("implausible", 0.8, last), "gone": ("dormant", None, date(2025, 1, 1)), "empty": ("dormant", None, None)}
    kept, _ = panel.exclude_series(df)
    assert {r.ID for r in kept.collect()} == {"closed", "TOTAL x", "fine"}
    kept, _ = panel.exclude_series(df, drop_dormant=False)
    assert {r.ID for r in kept.collect()} == {"closed", "TOTAL x", "fine", "gone", "empty"}
