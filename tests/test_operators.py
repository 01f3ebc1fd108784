"""Operator cases with small frames built here, including boundary and odd rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ratecast.functions import clip, iso_year_week, round_even, strip, valid_iso_date
from ratecast.operators import accuracy, calendars, clean, ledger, panel, publish, rates

D = dt.date


def test_clip_keeps_null_and_rounding_is_half_even(spark):
    values = [None, -0.5, 1.5, 0.123456, 0.00005, 0.00015, 0.00025, 0.12345]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    out = df.select(clip("x").alias("c"), round_even("x", 4).alias("r")).collect()
    assert [r["c"] for r in out] == [None, 0.0, 1.0, 0.123456, 0.00005, 0.00015, 0.00025, 0.12345]
    assert out[3]["r"] == 0.1235
    # Halves are judged on the decimal number, not on the double beside it.
    assert [r["r"] for r in out[4:]] == [0.0, 0.0002, 0.0002, 0.1234]


def test_iso_week_text_and_dates(spark):
    df = spark.createDataFrame([(D(2027, 1, 1), "\t2026-02-30 "), (D(2026, 2, 2), " 2025-07-01")], "ds date, t string")
    out = df.select(iso_year_week("ds").alias("w"), valid_iso_date("t").alias("d"), strip("t").alias("s")).collect()
    assert out[0]["w"] == "2026-W53" and out[1]["w"] == "2026-W06"
    assert out[0]["d"] is None and out[1]["d"] == D(2025, 7, 1)
    assert out[0]["s"] == "2026-02-30"


def _pairs(spark, rows):
    return spark.createDataFrame(rows, "actual double, forecast_vintage double")


def test_accuracy_examples(spark):
    r = accuracy.accuracy(_pairs(spark, [(0.10, 0.12), (0.20, None), (None, 0.25), (0.30, 0.28)])).first()
    assert r["N"] == 2 and r["MAE"] == 0.02 and r["Bias"] == 0.0 and r["RMSE"] == 0.02 and r["WMAE"] == 0.02
    assert r["SMAPE"] == 12.54
    r = accuracy.accuracy(_pairs(spark, [(None, None)])).first()
    assert r["N"] == 0 and r["MAE"] is None
    r = accuracy.accuracy(_pairs(spark, [(0.2, 0.1), (0.1, 0.14)])).first()
    assert (r["MAE"], r["Bias"], r["WMAE"]) == (0.07, -0.03, 0.08)
    # closed days (actual 1) are not pairs
    assert accuracy.accuracy(_pairs(spark, [(1.0, 0.2)])).first()["N"] == 0


def test_enforce_and_mask_bounds(spark):
    df = spark.createDataFrame([(0.10, 0.15, 0.20), (1.20, 0.90, 0.95), (None, 0.1, 0.3)], "p double, lo double, hi double")
    out = publish.enforce_bounds(df, "p", "lo", "hi").collect()
    assert tuple(out[0]) == (0.10, 0.10, 0.20)
    assert tuple(out[1]) == (1.0, 0.90, 1.0)
    assert tuple(out[2]) == (None, 0.1, 0.3)
    masked = publish.mask_bounds(df, "p", "lo", "hi").collect()
    assert tuple(masked[0]) == (0.10, 0.15, 0.20) and tuple(masked[2]) == (None, None, None)


def test_mask_forecasts_cutoff_is_strict(spark):
    df = spark.createDataFrame([(0.65, 0.6, 0.7), (0.66, 0.6, 0.7)], "forecast double, forecast_lower double, forecast_upper double")
    out = publish.mask_forecasts(df, 0.65).collect()
    assert tuple(out[0]) == (0.65, 0.6, 0.7) and tuple(out[1]) == (None, None, None)


def test_finalize_output_adds_measures_and_rounds(spark):
    df = spark.createDataFrame([(D(2026, 1, 5), "A", 0.123456, 0.2), (D(2026, 1, 6), "A", None, None)], "ds date, ID string, Actual double, Forecast double")
    out = publish.finalize_output(df).collect()
    assert len(out) == 1 and out[0]["Actual"] == 0.1235 and out[0]["Forecast_Lower"] is None
    assert publish.finalize_output(df).columns == ["ds", "ID", "Actual", "Forecast_Vintage", "Forecast", "Forecast_Lower", "Forecast_Upper", "Forecast_Vintage_Lower", "Forecast_Vintage_Upper"]


def test_event_flags_and_future_events(spark):
    ev = spark.createDataFrame(
        [("launch", D(2026, 2, 8), None), ("eve", D(2025, 12, 24), None), ("eve", D(2026, 12, 24), None), ("eve", D(2026, 12, 24), "R1")],
        "event string, ds date, region string",
    )
    pn = spark.createDataFrame([("A", D(2026, 2, 8)), ("A", D(2026, 12, 24))], "ID string, ds date")
    flags = {(r["ds"], r["event"]): r["flag"] for r in calendars.event_flags(pn, ev).collect()}
    assert flags == {(D(2026, 2, 8), "eve"): 0, (D(2026, 2, 8), "launch"): 1, (D(2026, 12, 24), "eve"): 1, (D(2026, 12, 24), "launch"): 0}
    got = calendars.future_events(ev, "2026-01-01", "2026-03-01").collect()
    assert [(r["event"], r["ds"]) for r in got] == [("launch", D(2026, 2, 8))]
    assert calendars.future_events(ev, "2027-06-01", "2027-07-01").count() == 0
    win = {(r["event"], r["ds"]) for r in calendars.event_windows(ev, -1, 1).collect()}
    assert ("launch_minus_1", D(2026, 2, 7)) in win and ("launch_plus_1", D(2026, 2, 9)) in win


def test_national_holidays_of_known_years(spark):
    found = {(r["country"], r["ds"]): (r["holiday"], r["observed"]) for r in calendars.national_holidays(spark, 2021, 2026).collect()}
    # Federal holidays of 2021 and 2022; the New Year's Day of 2022 is a Saturday, so it is kept on the last day of 2021.
    us = sorted(ds for c, ds in found if c == "US" and ds.year in (2021, 2022))
    assert us == [
        D(2021, 1, 1), D(2021, 1, 18), D(2021, 2, 15), D(2021, 5, 31), D(2021, 6, 18), D(2021, 6, 19), D(2021, 7, 4), D(2021, 7, 5), D(2021, 9, 6),
        D(2021, 10, 11), D(2021, 11, 11), D(2021, 11, 25), D(2021, 12, 24), D(2021, 12, 25), D(2021, 12, 31),
        D(2022, 1, 1), D(2022, 1, 17), D(2022, 2, 21), D(2022, 5, 30), D(2022, 6, 19), D(2022, 6, 20), D(2022, 7, 4), D(2022, 9, 5),
        D(2022, 10, 10), D(2022, 11, 11), D(2022, 11, 24), D(2022, 12, 25), D(2022, 12, 26),
    ]
    assert found["US", D(2021, 12, 31)] == ("New Year's Day", True) and found["US", D(2022, 1, 1)] == ("New Year's Day", False)
    assert sum(c == "IT" and ds.year == 2025 for c, ds in found) == 12 and sum(c == "IT" and ds.year == 2026 for c, ds in found) == 13
    assert ("MX", D(2024, 10, 1)) in found and ("MX", D(2025, 10, 1)) not in found
    easter = sorted(ds for (c, ds), (name, _) in found.items() if name == "Pasqua")
    assert easter == [D(2021, 4, 4), D(2022, 4, 17), D(2023, 4, 9), D(2024, 3, 31), D(2025, 4, 20), D(2026, 4, 5)]


def test_the_event_calendar_is_extended_once(spark):
    rules = spark.createDataFrame([calendars.easter("good_friday", -2), calendars.nth("last_monday", 5, calendars.MONDAY, -1), calendars.fixed("leap", 2, 29)], calendars.RULE_SCHEMA)
    listed = [
        ("good_friday", D(2025, 4, 18), None), ("good_friday", D(2027, 3, 1), None), ("good_friday", D(2027, 3, 26), "R1"),
        ("last_monday", D(2030, 5, 27), None), ("Good_Friday", D(2025, 4, 18), None), ("leap", D(2024, 2, 29), "R1"), ("leap", D(2024, 2, 29), "R1"),
    ]
    first = calendars.extend_calendar(spark.createDataFrame(listed, "event string, ds date, region string"), rules, 2028)
    new = {tuple(r)[:3] for r in first.filter("added").collect()}
    # A wrong listed date stays; each region goes on from its own first year; no 29 February, no date.
    assert new == {("good_friday", D(2026, 4, 3), None), ("good_friday", D(2028, 4, 14), None), ("good_friday", D(2028, 4, 14), "R1"), ("leap", D(2028, 2, 29), "R1")}
    assert first.filter("NOT added").count() == 6
    assert calendars.extend_calendar(first, rules, 2028).filter("added").count() == 0


def _stored(spark, rows, with_bounds=True):
    cols = "ds date, series_id string, actual double, forecast_vintage double, forecast double, forecast_lower double, forecast_upper double"
    if with_bounds:
        cols += ", forecast_vintage_lower double, forecast_vintage_upper double"
    return spark.createDataFrame(rows, cols)


def test_rate_from_headcount_cases(spark):
    raw = spark.createDataFrame(
        [(D(2026, 1, 5), "A-1 X", "1st", 10.0, 9.0), (D(2026, 1, 6), "A-1 X", "1st", 10.0, 12.0),
         (D(2026, 1, 7), "A-1 X", "1st", 10.0, 3.0), (D(2026, 1, 8), "A-1 X", "1st", 0.0, 0.0),
         (D(2026, 1, 8), "A-1 X", "1st", 0.0, 0.0)],
        "dt date, department_area string, shift string, roster_hc double, present_hc_with_ot double",
    )
    out = {r["ds"]: r["y"] for r in rates.rate_from_headcount(raw).collect()}
    assert out[D(2026, 1, 5)] == pytest.approx(0.1) and out[D(2026, 1, 6)] == 0.0
    assert out[D(2026, 1, 7)] is None and out[D(2026, 1, 8)] is None


def test_total_weighted_default_and_observed_only(spark):
    p = spark.createDataFrame([("A-1 - 1ST", D(2026, 1, 5), 0.1, 60.0), ("A-2 - 1ST", D(2026, 1, 5), None, 20.0)], "ID string, ds date, y double, roster double")
    tot = rates.total_weighted(p).filter(F.col("ID") == "TOTAL A").first()
    assert tot["y"] == pytest.approx(0.075) and tot["roster"] == 80.0
    assert rates.total_weighted(p, observed_only=True).filter(F.col("ID") == "TOTAL A").first()["y"] == pytest.approx(0.1)


def test_dedupe_latest_never_sums_an_overlap(spark):
    df = spark.createDataFrame([("K", 1, 1, 4.0), ("K", 2, 7, 6.0), ("K", 1, 9, 5.0)], "k string, source_rank int, row_no int, h double")
    out = clean.dedupe_latest(df, ["k"], ["source_rank", "row_no"]).collect()
    assert len(out) == 1 and out[0]["h"] == 6.0


def test_interpolate_and_resample(spark):
    base = D(2026, 1, 1)
    vals = [None, 0.0, None, 2.0, None]
    p = spark.createDataFrame([("A", D.fromordinal(base.toordinal() + i), v) for i, v in enumerate(vals)], "ID string, ds date, y double")
    out = [r["y"] for r in panel.interpolate(p).orderBy("ds").collect()]
    assert out == [0.0, 0.0, 1.0, 2.0, 2.0]
    q = spark.createDataFrame([("A", D(2026, 1, 1), 0.0), ("A", D(2026, 1, 7), 6.0)], "ID string, ds date, y double")
    res = [(r["ds"].day, r["y"]) for r in panel.resample_daily(q).orderBy("ds").collect()]
    assert res == [(1, 0.0), (2, 1.0), (3, 2.0), (4, 3.0), (7, 6.0)]


def test_long_series_are_interpolated_in_one_walk(spark):
    p = spark.createDataFrame([("A", D(2020, 1, 1), 0.0), ("A", D(2026, 1, 1), 2192.0), ("B", D(2023, 1, 1), 5.0)], "ID string, ds date, y double")
    filled = panel.interpolate(panel.densify(p))
    rows = filled.collect()
    first = D(2020, 1, 1).toordinal()
    assert len(rows) == 2 * 2193
    assert all(r["y"] == pytest.approx(r["ds"].toordinal() - first if r["ID"] == "A" else 5.0) for r in rows)
    plan = filled._jdf.queryExecution().executedPlan().toString()
    assert "unboundedfollowing" not in plan  # such a frame is read again for every row
    assert "BroadcastHashJoin" not in plan  # the values of a large panel don't fit one task


def test_under_streak_and_drift(spark):
    w = spark.createDataFrame(
        [("S", "2026-W01", -1.0, 1.0, True), ("S", "2026-W02", -2.0, 2.0, True), ("S", "2026-W03", 3.0, 3.0, False), ("S", "2026-W05", -5.0, 5.0, True)],
        "series_id string, year_week string, error_pp double, abs_error_pp double, under boolean",
    )
    s = accuracy.under_streak(w).first()
    assert (s["weeks"], s["under_weeks"], s["longest_run"]) == (4, 3, 2)
    d = accuracy.error_drift(w).first()
    assert d["drift"] == pytest.approx(2.5) and d["max_error_pp"] == 5.0
    assert accuracy.error_drift(w.filter(F.col("year_week") != "2026-W05")).first()["drift"] is None


def test_verdict_boundaries(spark):
    # Made-up published rows: one series per verdict path.
    def series(name, errs):
        rows = []
        for i, e in enumerate(errs):
            day = D.fromordinal(D(2026, 1, 5).toordinal() + 7 * i)
            rows.append((day, name, 0.10, 0.10 + e, None, None, None, None, None))
        return rows

    rows = series("ready", [0.005] * 4) + series("bias_red", [-0.05] * 4) + series("wmae_red", [0.06, -0.055, 0.06, -0.055])
    rows += series("monitor", [0.045] * 4)
    out = {r["series_id"]: r for r in accuracy.series_verdicts(_stored(spark, rows)).collect()}
    assert out["ready"]["verdict"] == "PRODUCTION_READY"
    assert out["bias_red"]["verdict"] == "REVISE_MODEL_Bias"
    assert out["wmae_red"]["verdict"] == "REVISE_MODEL_WMAE"
    assert out["wmae_red"]["under_grade"] == "WARN" and out["wmae_red"]["maxerr_grade"] == "WARN"
    # 4.5 points of error: WMAE WARN, bias 4.5 is outside [0, 2] so RED bias wins.
    assert out["monitor"]["verdict"] == "REVISE_MODEL_Bias" and out["monitor"]["wmae_grade"] == "WARN"


def test_log_backfill_never_overwrites(spark):
    log = spark.createDataFrame(
        [("r1", D(2026, 5, 4), "v", D(2026, 5, 5), "S", 1, 0.1, None), ("r1", D(2026, 5, 4), "v", D(2026, 5, 6), "S", 2, 0.1, 0.2),
         ("r1", D(2026, 5, 4), "v", D(2026, 5, 7), "S", 3, 0.1, None)],
        ledger.LOG_SCHEMA,
    )
    acts = spark.createDataFrame([("s", D(2026, 5, 5), 0.1), ("S", D(2026, 5, 6), 0.3), ("S", D(2026, 5, 7), 1.0)], "ID string, ds date, y double")
    out = {r["ds"]: r["actual_value"] for r in ledger.log_backfill(log, acts).collect()}
    assert out == {D(2026, 5, 5): 0.1, D(2026, 5, 6): 0.2, D(2026, 5, 7): None}
    fc = spark.createDataFrame([(D(2026, 5, 8), "S", 0.2), (D(2026, 5, 9), "S", None)], "ds date, series_id string, forecast double")
    once = ledger.forecast_log_update(log, acts, fc, "r2", D(2026, 5, 7), "v", D(2026, 5, 7))
    twice = ledger.forecast_log_update(once, acts, fc, "r2", D(2026, 5, 7), "v", D(2026, 5, 7))
    assert once.count() == 5 and twice.count() == 5


def test_a_scope_excludes_pairs_with_missing_values(spark):
    rows = spark.createDataFrame([("a", "1", D(2026, 1, 1)), ("a", None, D(2026, 1, 1)), ("b", None, D(2026, 1, 2)), ("c", "1", D(2025, 1, 1))], "unit string, shift string, ds date")
    gone = spark.createDataFrame([("a", None)], "unit string, shift string")
    assert sorted(r["unit"] for r in clean.filter_scope(rows, exclude=gone).collect()) == ["a", "b", "c"]
    assert [r["unit"] for r in clean.filter_scope(rows, {"unit": ["a", "c"], "shift": None}, gone, "2026-01-01").collect()] == ["a"]


def test_forecasts_in_force_come_from_each_series_newest_run(spark):
    schema = "run string, series_id string, ds date, yhat1 double, `yhat1 5%` double, `yhat1 50.0%` double, `yhat1 95,0 %` double, yhat2 double, `yhat2 5%` double, `yhat2 95%` double"
    none = (None, None, None, None)
    raw = spark.createDataFrame([
        ("r1", "a", D(2026, 1, 1), 0.9, 0.8, 0.9, 1.0, *none[:3]),
        ("r2", "a", D(2026, 1, 2), 0.3, 0.4, 0.3, 7.0, *none[:3]),
        ("r2", "a", D(2026, 1, 3), *none, 0.2, 0.1, float("nan")),
        ("r1", "b", D(2026, 1, 2), *none, None, 0.1, 0.2),
    ], schema)
    got = sorted(map(tuple, publish.extract_latest(raw, ["run"]).collect()), key=str)
    assert got == [("r1", "b", D(2026, 1, 2), None, None, None), ("r2", "a", D(2026, 1, 2), 0.3, 0.3, 1.0), ("r2", "a", D(2026, 1, 3), 0.2, 0.1, None)]
    one = publish.extract_direct(raw.filter("run = 'r1' AND series_id = 'a'"), "Forecast").first()
    assert (one["Forecast"], one["Forecast_Lower"], one["Forecast_Upper"]) == (0.9, 0.8, 1.0)
    with pytest.raises(ValueError, match="yhat1 has fewer than two"):
        publish.extract_direct(raw.drop("yhat1 5%", "yhat1 50.0%"))
    with pytest.raises(ValueError, match="no point column"):
        publish.extract_latest(raw.drop("yhat1", "yhat2"), ["run"])


def test_bias_counts_model_and_last_year_apart(spark):
    day = dt.timedelta(days=1)
    end = D(2026, 10, 30)  # a Friday
    rows = [("a", end - k * day, 0.1, 0.1 + 0.01 * (k < 5)) for k in range(28)] + [("a", end - (364 + k) * day, 0.2, None) for k in range(3)]
    rows += [("b", end, 1.0, 0.5), ("b", end - 30 * day, 0.1, 0.5)]
    df = spark.createDataFrame(rows, "series_id string, ds date, actual double, forecast_vintage double")
    holidays = spark.createDataFrame([(end - day,)], "ds date")
    got = {r["series_id"]: tuple(r)[1:] for r in accuracy.compare_bias(df, holidays).collect()}
    assert got["a"] == (28, 2, 0.0018, 0.1, -0.0982, "model") == got[None]
    assert got["b"] == (0, 0, None, None, None, None)
