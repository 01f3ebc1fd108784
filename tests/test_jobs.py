"""Jobs whose values are learned or written to files, checked where their output is fixed:
sets of keys and days computed independently (DuckDB), bound properties, exact
round trips of written files, and summaries recomputed from the rows they summarise."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import numpy as np
import pandas as pd
import pytest

from helpers import assert_same_rows, duck
from ratecast.plans import diagnostics, models, publishing, selection
from ratecast.sources.tables import TableStore


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def _ordered_in_unit_interval(df: pd.DataFrame, point: str, lower: str, upper: str) -> None:
    rows = df.dropna(subset=[point])
    assert ((rows[lower] >= 0) & (rows[upper] <= 1)).all()
    assert ((rows[lower] <= rows[point]) & (rows[point] <= rows[upper])).all()


def test_many_series_forecast_covers_every_employee_for_28_days(spark, small):
    got = models.many_series_forecast(spark, small).toPandas()
    expected = duck(
        small,
        """
        SELECT DISTINCT regexp_replace(employee_code, '^\\s+|\\s+$', '', 'g') AS employee_code
        FROM attendance_days
        WHERE lower(regexp_replace(day_kind, '\\s+', '', 'g')) = 'workday'
          AND upper(regexp_replace(shift, '\\s+', '', 'g')) IN ('T1', 'T2', 'T3')
          AND NOT isnan(absence_hours) AND absence_hours >= 0
        """,
    )
    last = duck(small, "SELECT max(work_day) AS d FROM attendance_days WHERE lower(regexp_replace(day_kind, '\\s+', '', 'g')) = 'workday'")["d"][0]
    last = pd.Timestamp(last).date()
    assert set(got["employee_code"]) == set(expected["employee_code"])
    assert len(got) == 28 * len(expected)
    days = {pd.Timestamp(d).date() for d in got["ds"]}
    assert days == {last + dt.timedelta(days=i) for i in range(1, 29)}
    assert got[["forecast", "lower", "upper"]].notna().all().all()
    _ordered_in_unit_interval(got, "forecast", "lower", "upper")


def test_export_snapshot_round_trips_the_finalized_table(spark, small, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    returned = publishing.export_snapshot(spark, small, store=store)
    folders = glob.glob(str(tmp_path / "store" / "snapshots" / "*" / "forecast_*"))
    assert len(folders) == 1
    finalized = duck(small, publishing.FINALIZE_OUTPUT_SQL)
    last = pd.Timestamp(finalized.loc[finalized["Actual"].notna(), "ds"].max()).date()
    assert folders[0].endswith(f"forecast_{last.strftime('%m-%d-%Y')}")
    parts = [pd.read_csv(p) for p in sorted(glob.glob(os.path.join(folders[0], "part-*.csv")))]
    written = pd.concat(parts, ignore_index=True)
    assert list(written.columns) == publishing.PUBLISHED_COLUMNS
    written["ds"] = pd.to_datetime(written["ds"])
    assert_same_rows(spark.createDataFrame(written), finalized, tol=0)
    assert_same_rows(returned, finalized, tol=0)


def test_stationarity_verdict_follows_both_tests(spark, small):
    verdicts = diagnostics.stationarity_verdict(spark, small).toPandas()
    adf = diagnostics.adf_test(spark, small).toPandas()
    kpss = diagnostics.kpss_test(spark, small).toPandas()
    j = adf.merge(kpss, on="ID")
    assert set(verdicts["ID"]) == set(j["ID"])
    for _, r in j.iterrows():
        if r["adf_p"] < 0.05 and r["kpss_p"] >= 0.05:
            want = "stationary"
        elif r["adf_p"] >= 0.05 and r["kpss_p"] < 0.05:
            want = "non-stationary"
        else:
            want = "mixed"
        assert verdicts.loc[verdicts["ID"] == r["ID"], "verdict"].item() == want


def test_cv_summary_recomputes_from_the_fold_scores(spark, small):
    folds = selection.cross_validate(spark, small).toPandas()
    summary = selection.cv_summary(spark, small).toPandas()
    scored = folds[folds["N"] > 0]
    for metric in ("WMAE", "MAE", "Bias", "RMSE"):
        for ident, g in scored.groupby("ID"):
            row = summary[(summary["ID"] == ident) & (summary["metric"] == metric)]
            assert len(row) == 1
            vals = g[metric].astype(float)
            assert row["folds"].item() == len(vals)
            assert row["mean"].item() == pytest.approx(round(vals.mean(), 4), abs=1e-4)
            assert row["min"].item() == pytest.approx(round(vals.min(), 4), abs=1e-4)
            assert row["max"].item() == pytest.approx(round(vals.max(), 4), abs=1e-4)
            if len(vals) > 1:
                assert row["std"].item() == pytest.approx(round(vals.std(ddof=1), 4), abs=1e-4)
    for ident, g in summary.groupby("ID"):
        wmae = scored.loc[scored["ID"] == ident, "WMAE"].astype(float)
        if len(wmae) > 1 and wmae.mean() != 0:
            cv = 100 * wmae.std(ddof=1) / wmae.mean()
            assert g["wmae_cv_pct"].iloc[0] == pytest.approx(cv, rel=1e-6)
            want = "stable" if cv < 30 else ("moderate" if cv < 50 else "unstable")
            assert (g["stability"] == want).all()
        assert not math.isnan(g["folds"].iloc[0])
