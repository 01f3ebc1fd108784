"""Numeric tests: planted effects are recovered, bounds are ordered and cover,
the pooled fit equals one joint solve, and the diagnostics tell known
processes apart.  All series are made up here."""

from __future__ import annotations

import datetime as dt
import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ratecast.operators import kernels, model
from ratecast.operators.features import ModelSpec

START = dt.date(2023, 1, 2)


def planted(n_days=900, n_series=3, seed=0, event_days=()):
    rng = np.random.default_rng(seed)
    rows = []
    for s in range(n_series):
        for i in range(n_days):
            day = START + dt.timedelta(days=i)
            wk = 0.03 if day.weekday() == 0 else (0.0 if day.weekday() < 5 else -0.02)
            yr = 0.02 * math.sin(2 * math.pi * day.toordinal() / 365.25)
            ev = 0.10 if day in event_days else 0.0
            y = 0.08 + 0.00002 * i + wk + yr + ev + rng.normal(0, 0.005) + 0.01 * s
            rows.append((f"S{s}", day, float(y)))
    return rows


def test_additive_fit_recovers_planted_signal_and_covers(spark):
    events_days = [START + dt.timedelta(days=d) for d in range(40, 900, 97)]
    rows = planted(event_days=set(events_days))
    df = spark.createDataFrame(rows, "ID string, ds date, y double")
    ev = spark.createDataFrame([("plant_day", d, None) for d in events_days], "event string, ds date, region string")
    cut = START + dt.timedelta(days=839)
    train = df.filter(F.col("ds") <= F.lit(cut))
    spec = ModelSpec(yearly_order=3, weekly_order=3, n_changepoints=5, horizon=60, trend_penalty=0.5, season_penalty=0.1, event_penalty=0.1)
    m, pred = model.forecast(train, spec, ev, cut)
    j = pred.join(df.withColumnRenamed("y", "actual"), ["ID", "ds"]).toPandas()
    err = (j["point"] - j["actual"]).abs().mean()
    assert err < 0.012
    assert (j["lower"] <= j["point"]).all() and (j["point"] <= j["upper"]).all()
    coverage = ((j["actual"] >= j["lower"]) & (j["actual"] <= j["upper"])).mean()
    assert 0.75 <= coverage <= 1.0
    # the event regressor is the last feature; its effect is close to the planted 0.10
    coefs = m.coefs.toPandas()
    assert all(abs(c[-1] - 0.10) < 0.03 for c in coefs["coef"])


def test_ridge_solve_matches_dense_numpy():
    rng = np.random.default_rng(1)
    X = np.column_stack([np.ones(200), rng.normal(size=(200, 4))])
    y = X @ np.array([0.1, 0.2, -0.1, 0.05, 0.0]) + rng.normal(0, 0.01, 200)
    pen = np.array([0.0, 1.0, 1.0, 1.0, 1.0])
    got = model.ridge_solve(X, y, pen)
    n = len(y)
    scale = np.maximum((X * X).sum(axis=0) / n, 1e-6)
    A = X.T @ X / n + np.diag(model.RIDGE_SCALE * pen * scale + model.MIN_RIDGE)
    want = np.linalg.solve(A, X.T @ y / n)
    assert np.allclose(got, want)


def test_absolute_loss_resists_outliers():
    rng = np.random.default_rng(2)
    X = np.column_stack([np.ones(300), np.linspace(0, 1, 300)])
    y = 0.1 + 0.05 * X[:, 1] + rng.normal(0, 0.002, 300)
    y[::25] += 0.5
    pen = np.zeros(2)
    sq = model.ridge_solve(X, y, pen)
    ab, _ = model.robust_fit(X, y, pen, "absolute")
    hu, _ = model.robust_fit(X, y, pen, "huber")
    assert abs(ab[0] - 0.1) < abs(sq[0] - 0.1)
    assert abs(hu[0] - 0.1) < abs(sq[0] - 0.1)


def test_autoregressive_forecast_beats_plain_on_ar_data(spark):
    rng = np.random.default_rng(3)
    rows = []
    for s in range(30):
        e = 0.0
        for i in range(700):
            e = 0.8 * e + rng.normal(0, 0.01)
            rows.append((f"A{s}", START + dt.timedelta(days=i), 0.1 + e))
    df = spark.createDataFrame(rows, "ID string, ds date, y double")
    cut = START + dt.timedelta(days=689)
    train = df.filter(F.col("ds") <= F.lit(cut))
    base = ModelSpec(yearly_order=0, weekly_order=0, n_changepoints=0, horizon=3, use_events=False)
    _, plain = model.forecast(train, base, None, cut)
    _, ar = model.forecast(train, replace(base, n_lags=7, lag_penalty=0.01), None, cut)
    truth = df.withColumnRenamed("y", "actual")
    e_plain = plain.join(truth, ["ID", "ds"]).select(F.avg(F.abs(F.col("point") - F.col("actual")))).first()[0]
    e_ar = ar.join(truth, ["ID", "ds"]).select(F.avg(F.abs(F.col("point") - F.col("actual")))).first()[0]
    assert e_ar < e_plain
    got = ar.toPandas()
    assert (got["lower"] <= got["point"]).all() and (got["point"] <= got["upper"]).all()


def test_sine_series_bounds_are_ordered_with_and_without_lags(spark):
    # y = (sin(i / 7) + 2) / 10 over 200 days, horizon 7, weekly season.
    rows = [("S", START + dt.timedelta(days=i), (math.sin(i / 7) + 2) / 10) for i in range(200)]
    df = spark.createDataFrame(rows, "ID string, ds date, y double")
    last = START + dt.timedelta(days=199)
    for lags in (0, 14):
        spec = ModelSpec(yearly_order=0, weekly_order=3, n_changepoints=3, n_lags=lags, horizon=7, use_events=False)
        _, pred = model.forecast(df, spec, None, last)
        p = pred.toPandas()
        assert len(p) == 7
        assert (p["lower"] <= p["point"] + 1e-12).all() and (p["point"] <= p["upper"] + 1e-12).all()


def test_pooled_fit_equals_one_joint_solve(spark):
    events_days = {START + dt.timedelta(days=d) for d in range(30, 400, 50)}
    rows = planted(n_days=400, n_series=2, seed=5, event_days=events_days)
    # Series of unequal length: the shared weight carries the penalties of both, whichever comes first.
    short = max(r[0] for r in rows)
    rows = [r for r in rows if r[0] != short or r[1] < START + dt.timedelta(days=250)]
    df = spark.createDataFrame(rows, "ID string, ds date, y double").withColumn("group", F.lit("G"))
    ev = spark.createDataFrame([("e", d, None) for d in sorted(events_days)], "event string, ds date, region string")
    spec = ModelSpec(yearly_order=2, weekly_order=2, n_changepoints=2, use_events=True, horizon=5)
    m = model.fit_pooled(df, spec, ev, "group")
    got = {r["ID"]: np.array(r["coef"]) for r in m.coefs.collect()}
    # Joint solve in numpy: block-diagonal local parts, one shared event weight.
    from ratecast.operators.features import with_features, regressor_calendar, series_scaling

    active, names = regressor_calendar(ev, 0, 0)
    feats = with_features(df, series_scaling(df), spec.capped(), active, names).select("ID", "ds", "y", "features", "_pen").toPandas()
    ids = sorted(feats["ID"].unique())
    p = len(feats["features"].iloc[0])
    n_loc = p - 1
    blocks, ys, pen_rows = [], [], []
    for k, ident in enumerate(ids):
        part = feats[feats["ID"] == ident]
        X = np.stack(part["features"].to_numpy())
        n = len(part)
        Z = np.zeros((n, n_loc * len(ids) + 1))
        Z[:, k * n_loc : (k + 1) * n_loc] = X[:, :n_loc]
        Z[:, -1] = X[:, -1]
        blocks.append(Z)
        ys.append(part["y"].to_numpy())
        pen = np.asarray(part["_pen"].iloc[0])
        scale = np.maximum((X * X).sum(axis=0) / n, 1e-6)
        pen_rows.append((model.RIDGE_SCALE * pen * scale + model.MIN_RIDGE) * n)
    Z = np.vstack(blocks)
    y = np.concatenate(ys)
    lam = np.concatenate([pr[:n_loc] for pr in pen_rows] + [np.array([sum(pr[-1] for pr in pen_rows)])])
    beta = np.linalg.solve(Z.T @ Z + np.diag(lam), Z.T @ y)
    for k, ident in enumerate(ids):
        want = np.concatenate([beta[k * n_loc : (k + 1) * n_loc], beta[-1:]])
        assert np.allclose(got[ident], want, atol=1e-6)


def test_adf_and_kpss_tell_noise_from_random_walk():
    rng = np.random.default_rng(7)
    noise = rng.normal(size=600)
    walk = np.cumsum(rng.normal(size=600))
    assert kernels.adf(noise)["adf_p"] < 0.05
    assert kernels.adf(walk)["adf_p"] > 0.05
    assert kernels.kpss(noise)["kpss_p"] >= 0.05
    assert kernels.kpss(walk)["kpss_p"] < 0.05
    # MacKinnon: the 5% critical value with a constant is about -2.86
    assert abs(kernels.mackinnon_p(-2.86) - 0.05) < 0.005


def test_stl_parts_sum_to_input_and_find_the_season():
    t = np.arange(280)
    y = 0.1 + 0.0005 * t + 0.03 * np.sin(2 * np.pi * t / 7) + np.random.default_rng(4).normal(0, 0.002, 280)
    trend, season, resid = kernels.stl(y, 7, 13, True)
    assert np.allclose(trend + season + resid, y)
    assert np.corrcoef(season, 0.03 * np.sin(2 * np.pi * t / 7))[0, 1] > 0.95


def test_pacf_matches_numpy_yule_walker():
    rng = np.random.default_rng(8)
    x = np.zeros(500)
    for i in range(2, 500):
        x[i] = 0.5 * x[i - 1] - 0.3 * x[i - 2] + rng.normal()
    d = x - x.mean()
    K = 10
    acov = np.array([(d[: len(d) - k] * d[k:]).sum() / (len(d) - k) for k in range(K + 1)])
    got = kernels.pacf_yule_walker(acov, K)
    assert abs(got[1] - (-0.3)) < 0.1
    r = acov / acov[0]
    for k in (1, 3, 5):
        T = np.array([[r[abs(i - j)] for j in range(k)] for i in range(k)])
        assert got[k - 1] == pytest.approx(np.linalg.solve(T, r[1 : k + 1])[-1])


def test_acf_spark_matches_numpy(spark):
    from ratecast.operators import diagnostics

    rng = np.random.default_rng(9)
    vals = rng.normal(size=90)
    rows = [("A", START + dt.timedelta(days=i), float(v)) for i, v in enumerate(vals)]
    obs = spark.createDataFrame(rows, "ID string, ds date, y double")
    got = diagnostics.acf(obs, 10).orderBy("lag").toPandas()
    d = vals - vals.mean()
    c = [(d[: len(d) - k] * d[k:]).sum() / len(d) for k in range(11)]
    assert np.allclose(got["acf"].to_numpy(), np.array(c) / c[0])
    assert len(got) == 11
    assert got["band"].iloc[1] == pytest.approx(1.96 / math.sqrt(90))


def test_results_ignore_partitioning(spark):
    rows = planted(n_days=300, n_series=4, seed=11)
    df = spark.createDataFrame(rows, "ID string, ds date, y double")
    spec = ModelSpec(yearly_order=2, weekly_order=2, n_changepoints=2, use_events=False, horizon=3)
    cut = START + dt.timedelta(days=299)
    a = model.forecast(df.repartition(1), spec, None, cut)[1].toPandas().sort_values(["ID", "ds"]).reset_index(drop=True)
    b = model.forecast(df.repartition(7, "ds"), spec, None, cut)[1].toPandas().sort_values(["ID", "ds"]).reset_index(drop=True)
    pd.testing.assert_frame_equal(a, b, check_exact=False, rtol=1e-9)


def test_later_data_cannot_change_an_earlier_cutoff(spark):
    rows = planted(n_days=300, n_series=1, seed=12)
    df = spark.createDataFrame(rows, "ID string, ds date, y double")
    cut = START + dt.timedelta(days=250)
    spec = ModelSpec(yearly_order=2, weekly_order=2, n_changepoints=2, use_events=False, horizon=5)
    changed = df.withColumn("y", F.when(F.col("ds") > F.lit(cut), F.lit(0.9)).otherwise(F.col("y")))
    a = model.forecast(df.filter(F.col("ds") <= F.lit(cut)), spec, None, cut)[1].toPandas()
    b = model.forecast(changed.filter(F.col("ds") <= F.lit(cut)), spec, None, cut)[1].toPandas()
    assert np.allclose(a.sort_values("ds")["point"], b.sort_values("ds")["point"])


def test_trend_and_seasonal_features_match_numpy(spark):
    from ratecast.operators.features import seasonal_features, trend_features

    days = [START + dt.timedelta(days=i) for i in range(0, 100, 3)]
    # Series B has a NULL target at its start: scaling uses observed days only.
    rows = [("A", d, 0.1) for d in days] + [("B", days[0], None)] + [("B", d, 0.2) for d in days[5:]]
    df = spark.createDataFrame(rows, "ID string, ds date, y double")
    got = seasonal_features(trend_features(df, n_changepoints=4, changepoint_range=0.8), 2, 5).toPandas()
    assert len(got) == len(rows)
    for ident, first in (("A", days[0]), ("B", days[5])):
        part = got[got["ID"] == ident]
        span = (days[-1] - first).days
        for _, r in part.iterrows():
            t = (r["ds"] - first).days / span
            assert r["t"] == pytest.approx(t)
            assert r["trend_hinges"] == pytest.approx([max(t - 0.8 * j / 4, 0.0) for j in range(1, 5)])
            day = (r["ds"] - dt.date(1970, 1, 1)).days
            yearly = [f(2 * math.pi * k * day / 365.25) for k in (1, 2) for f in (math.sin, math.cos)]
            weekly = [f(2 * math.pi * k * day / 7.0) for k in (1, 2, 3) for f in (math.sin, math.cos)]
            assert r["yearly_terms"] == pytest.approx(yearly, abs=1e-9)
            assert r["weekly_terms"] == pytest.approx(weekly, abs=1e-9)


def test_quantile_fit_bounds_cover_and_follow_the_season(spark):
    rows = planted(n_days=800, n_series=2, seed=3)
    df = spark.createDataFrame(rows, "ID string, ds date, y double")
    cut = START + dt.timedelta(days=739)
    spec = ModelSpec(yearly_order=2, weekly_order=3, n_changepoints=3, horizon=60, use_events=False)
    m, pred = model.fit_quantiles(df.filter(F.col("ds") <= F.lit(cut)), spec, None, cut, levels=(0.05, 0.95))
    assert m.spec.interval == "pinball"
    j = pred.join(df.withColumnRenamed("y", "actual"), ["ID", "ds"]).toPandas()
    assert len(j) == 2 * 60
    assert (j["lower"] < j["upper"]).all()
    coverage = ((j["actual"] >= j["lower"]) & (j["actual"] <= j["upper"])).mean()
    assert 0.75 <= coverage <= 1.0
    # The Monday bump is in the bounds too, not only in the point.
    j["monday"] = pd.to_datetime(j["ds"]).dt.weekday == 0
    assert j[j["monday"]]["lower"].mean() > j[~j["monday"]]["lower"].mean() + 0.01
