"""Distributed penalised regression forecasting.

Model family: y(t) = trend(t) + seasonality(t) + events(t) [+ autoregression],
fitted per series as ridge-penalised least squares, with Huber or absolute
loss by iteratively reweighted least squares (IRLS).  Intervals are either
residual quantiles per step or pinball (quantile) fits of the residuals on
level, seasonality and events, which keep the point's trend.
Autoregression is a second stage: future residuals are regressed on lagged
residuals directly for every step (a direct multi-step model), a missing
lag counting as 0 and a missing target carrying no loss.

Spark groups training rows by series key and runs one small numpy solve per
group (``applyInPandas``); the result is a coefficient table.  Prediction is
a join of future feature rows with that table and a dot product in Spark.

The pooled variant shares the event (and optionally seasonal) weights of a
group of series: each series eliminates its local block from its normal
equations and emits a small matrix (a Schur complement); Spark sums these per
group, the shared block is solved per group, and each series back-substitutes.
No group of series is ever materialised in one task.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecast.functions import dot
from ratecast.operators.features import ModelSpec, regressor_calendar, series_scaling, with_features
from ratecast.session import attach, by_group, cut_lineage

RIDGE_SCALE = 0.1
MIN_RIDGE = 1e-8
MAX_IRLS = 30
# Everything but the level is pulled to 0 with the weight of so many days, so
# that short series shrink towards their level by degrees.
PRIOR_DAYS = 10

MODEL_SCHEMA = (
    "coef array<double>, coef_lo array<double>, coef_hi array<double>, q_lo array<double>, q_hi array<double>, "
    "ar array<array<double>>, last_resid array<double>, n_obs int, loss double, iterations int, status string"
)


# ----------------------------------------------------------------------------- numpy solvers


def ridge_solve(X: np.ndarray, y: np.ndarray, pen: np.ndarray, w: np.ndarray | None = None) -> np.ndarray:
    """argmin (1/n) sum w (y - X b)^2 + sum_j pen_j * s_j * b_j^2, s_j = mean(x_j^2) (scale-free ridge)."""
    n = max(len(y), 1)
    w = np.ones(len(y)) if w is None else w
    Xw = X * w[:, None]
    A = X.T @ Xw / n
    b = Xw.T @ y / n
    scale = np.maximum(np.einsum("ij,ij->j", X, X) / n, 1e-6)
    lam = RIDGE_SCALE * pen * scale + MIN_RIDGE
    A[np.diag_indices_from(A)] += lam
    try:
        return np.linalg.solve(A, b)
    except np.linalg.LinAlgError:
        return np.linalg.lstsq(A, b, rcond=None)[0]


def robust_fit(X: np.ndarray, y: np.ndarray, pen: np.ndarray, loss: str, tau: float | None = None, start=None):
    """IRLS for Huber, absolute or pinball loss (``tau``); returns (beta, iterations)."""
    beta = ridge_solve(X, y, pen) if start is None else start
    if loss == "squared" and tau is None:
        return beta, 1
    eps = 1e-4
    it = 0
    for it in range(1, MAX_IRLS + 1):
        r = y - X @ beta
        a = np.maximum(np.abs(r), eps)
        if tau is not None:
            w = np.where(r > 0, tau, 1 - tau) / a
        elif loss == "huber":
            mad = np.median(np.abs(r - np.median(r)))
            delta = max(1.345 * 1.4826 * mad, eps)
            w = np.minimum(1.0, delta / a)
        elif loss == "absolute":
            w = 1.0 / a
        else:
            raise ValueError(f"unknown loss {loss!r}")
        w = w / np.mean(w)
        new = ridge_solve(X, y, pen, w)
        if np.max(np.abs(new - beta)) < 1e-7:
            beta = new
            break
        beta = new
    return beta, it


def loss_value(r: np.ndarray, loss: str) -> float:
    if len(r) == 0:
        return float("nan")
    if loss == "absolute":
        return float(np.mean(np.abs(r)))
    if loss == "huber":
        mad = np.median(np.abs(r - np.median(r)))
        d = max(1.345 * 1.4826 * mad, 1e-4)
        a = np.abs(r)
        return float(np.mean(np.where(a <= d, 0.5 * r * r, d * (a - 0.5 * d))))
    return float(np.mean(r * r))


def ar_direct(resid: np.ndarray, observed: np.ndarray, n_lags: int, horizon: int, penalty: float):
    """Direct multi-step AR on a dense daily residual vector.

    Returns (coefficients H x n_lags, in-sample step residuals per step).
    """
    n = len(resid)
    r0 = np.where(observed, resid, 0.0)
    # L[t] = [r_t, r_{t-1}, ..., r_{t-n_lags+1}]
    L = np.zeros((n, n_lags))
    for k in range(n_lags):
        L[k:, k] = r0[: n - k] if k else r0
    coefs = np.zeros((horizon, n_lags))
    step_resid = []
    for h in range(1, horizon + 1):
        if n - h <= n_lags:
            step_resid.append(np.array([]))
            continue
        rows = np.arange(n_lags - 1, n - h)
        tgt_ok = observed[rows + h]
        rows = rows[tgt_ok]
        if len(rows) <= n_lags:
            step_resid.append(np.array([]))
            continue
        X = L[rows]
        yv = resid[rows + h]
        phi = ridge_solve(X, yv, np.full(n_lags, penalty))
        coefs[h - 1] = phi
        step_resid.append(yv - X @ phi)
    return coefs, step_resid


def _quantiles(r: np.ndarray, levels) -> tuple[float, float]:
    if len(r) == 0:
        return 0.0, 0.0
    return float(np.quantile(r, levels[0])), float(np.quantile(r, levels[1]))


def fit_series(pdf: pd.DataFrame, spec: ModelSpec, origin_day: int | None) -> dict:
    """Fit one series from rows (ds, y, features, _pen). Rows may include NULL y (dense grid)."""
    pdf = pdf.sort_values("ds")
    y_all = pdf["y"].to_numpy(dtype=float)
    obs = ~np.isnan(y_all)
    H = spec.horizon
    if obs.sum() == 0:
        return {"status": "no_observations", "n_obs": 0}
    X_all = np.stack(pdf["features"].to_numpy())
    pen = np.asarray(pdf["_pen"].iloc[0], dtype=float)
    X, y = X_all[obs], y_all[obs]
    pen = pen + PRIOR_DAYS / (RIDGE_SCALE * len(y)) * (np.arange(len(pen)) > 0)
    beta, iters = robust_fit(X, y, pen, spec.loss)
    resid_all = y_all - X_all @ beta
    r = resid_all[obs]
    out = {"coef": beta.tolist(), "n_obs": int(obs.sum()), "loss": loss_value(r, spec.loss), "iterations": int(iters), "status": "ok"}
    if spec.interval == "pinball":
        coef_lo, coef_hi = _pinball_bounds(X, y, pen, beta, spec)
        # Widened by what the same fit without the latest days misses on those days.
        held = min(3 * H, len(y) // 5)
        if held:
            Xe, ye = X[:-held], y[:-held]
            lo, hi = _pinball_bounds(Xe, ye, pen, robust_fit(Xe, ye, pen, spec.loss)[0], spec)
            outside = np.maximum(X[-held:] @ lo - y[-held:], y[-held:] - X[-held:] @ hi)
            wider = max(float(np.quantile(outside, spec.levels[1] - spec.levels[0])), 0.0)
            coef_lo[0] -= wider
            coef_hi[0] += wider
        out["coef_lo"], out["coef_hi"] = coef_lo.tolist(), coef_hi.tolist()
    if spec.n_lags > 0:
        days = (pd.to_datetime(pdf["ds"]).to_numpy().astype("datetime64[D]").astype(np.int64))
        first = int(days.min())
        last = int(origin_day if origin_day is not None else days.max())
        n = last - first + 1
        dense = np.zeros(n)
        seen = np.zeros(n, dtype=bool)
        idx = days - first
        keep = (idx >= 0) & (idx < n) & obs
        dense[idx[keep]] = resid_all[keep]
        seen[idx[keep]] = True
        coefs, step_res = ar_direct(dense, seen, spec.n_lags, H, spec.lag_penalty)
        lags = np.where(seen, dense, 0.0)[::-1][: spec.n_lags]
        lags = np.pad(lags, (0, spec.n_lags - len(lags)))
        out["ar"] = coefs.tolist()
        out["last_resid"] = lags.tolist()
        qs = [_quantiles(sr, spec.levels) if len(sr) else _quantiles(r, spec.levels) for sr in step_res]
        out["q_lo"] = [q[0] for q in qs]
        out["q_hi"] = [q[1] for q in qs]
    else:
        qlo, qhi = _quantiles(r, spec.levels)
        out["q_lo"] = [qlo] * H
        out["q_hi"] = [qhi] * H
    return out


def _pinball_bounds(X: np.ndarray, y: np.ndarray, pen: np.ndarray, beta: np.ndarray, spec: ModelSpec) -> tuple[np.ndarray, np.ndarray]:
    """Coefficients of both bounds: pinball fits of the point's residuals on level, seasonality and events.

    The bounds share the point's trend, so they cannot drift apart when the trend is extended past the data.
    """
    keep = _offset_columns(X.shape[1], spec.n_changepoints)
    bounds = []
    for tau in spec.levels:
        coef = beta.copy()
        coef[keep] += robust_fit(X[:, keep], y - X @ beta, pen[keep], "squared", tau=tau)[0]
        bounds.append(coef)
    return bounds[0], bounds[1]


def _offset_columns(n_features: int, n_changepoints: int) -> np.ndarray:
    """Design positions a bound may move: all but the slope and the changepoint hinges."""
    keep = np.ones(n_features, dtype=bool)
    keep[1 : 2 + n_changepoints] = False
    return keep


def _empty_model_row() -> dict:
    return {k: None for k in ("coef", "coef_lo", "coef_hi", "q_lo", "q_hi", "ar", "last_resid", "n_obs", "loss", "iterations", "status")}


def _kernel(spec: ModelSpec, key: list[str], origin_day: int | None):
    def run(k, pdf):
        row = _empty_model_row()
        try:
            own = replace(spec, n_lags=int(pdf["_lags"].iloc[0])) if "_lags" in pdf else spec
            row.update(fit_series(pdf, own, origin_day))
        except Exception as exc:
            row["status"] = f"failed: {type(exc).__name__}: {exc}"[:500]
        for name, v in zip(key, k):
            row[name] = v
        return pd.DataFrame([row])

    return run


# ----------------------------------------------------------------------------- Spark API


@dataclass
class FittedModel:
    """Coefficient rows per series key plus what prediction needs to rebuild features."""

    coefs: DataFrame
    scaling: DataFrame
    spec: ModelSpec
    names: list[str]
    active: DataFrame | None
    key: list[str]
    mask_col: str | None = None


def _key_schema(df: DataFrame, key: list[str]) -> str:
    types = dict(df.dtypes)
    return ", ".join(f"{k} {types[k]}" for k in key)


def fit(
    train: DataFrame,
    spec: ModelSpec,
    events: DataFrame | None = None,
    key: list[str] = ("ID",),
    origin=None,
    spec_cols: dict | None = None,
    mask_col: str | None = None,
) -> FittedModel:
    """Fit ``spec`` to every series of ``train`` (ID, ds, y[, other key columns]).

    ``origin`` (a date) is where autoregressive lags are read; by default the
    last training day of each series.  Missing targets carry no loss.
    ``spec_cols`` names columns of ``train`` that override spec values per key;
    with ``n_lags`` among them, the spec's own value must be above 0.
    """
    key = list(key)
    spec = spec.capped()
    active, names = regressor_calendar(events if spec.use_events else None, spec.event_lower, spec.event_upper)
    scaling = series_scaling(train, key).cache()  # a row per series, counted here and joined below
    # Series are brought together before their features exist: only keys, days, values and trial settings are shuffled and sorted.
    spread = by_group(train, *key, groups=scaling.count())
    rows = with_features(spread, scaling, spec, active, names, _spec_columns(spec_cols), key, by_series=True)
    if mask_col:
        rows = rows.withColumn("features", _masked("features", mask_col))
    origin_day = None
    if origin is not None:
        origin_day = int(np.datetime64(str(origin), "D").astype(np.int64))
    schema = _key_schema(train, key) + ", " + MODEL_SCHEMA
    lags = [F.col(spec_cols["n_lags"]).alias("_lags")] if "n_lags" in (spec_cols or {}) else []
    coefs = rows.select(*key, "ds", "y", "features", "_pen", *lags).groupBy(*key).applyInPandas(_kernel(spec, key, origin_day), schema)
    # The coefficient table is small and read by prediction and summaries:
    # checkpoint it so the per-series solves run once and later plans start
    # from the stored table instead of repeating the fitting lineage.
    fitted, stored = cut_lineage(coefs), cut_lineage(scaling)
    scaling.unpersist()
    return FittedModel(fitted, stored, spec, names, active, key, mask_col)


def _masked(features: str, mask: str):
    """Zero the feature positions a trial leaves out (their coefficients fit to 0)."""
    return F.zip_with(F.col(features), F.col(mask), lambda x, m: x * m)


def _spec_columns(spec_cols: dict | None) -> dict | None:
    if not spec_cols:
        return None
    return {k: (F.col(v) if isinstance(v, str) else v) for k, v in spec_cols.items()}


def future_frame(series: DataFrame, origin, horizon: int, key: list[str] = ("ID",), weekdays_only: bool = False) -> DataFrame:
    """Rows (key, ds, step) for the ``horizon`` days after ``origin`` (a date or a column)."""
    o = F.lit(str(origin)).cast("date") if not hasattr(origin, "_jc") else origin
    f = series.select(*key, F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    f = f.withColumn("ds", F.date_add(o, F.col("step")))
    if weekdays_only:
        f = f.filter(F.weekday("ds") < 5)
    return f


def predict(model: FittedModel, future: DataFrame, spec_cols: dict | None = None) -> DataFrame:
    """Point and bounds for every future row (key, ds, step) of a fitted model."""
    key = model.key
    # A series whose fit failed keeps its rows, with NULL values.  Joined first: a join may sort, and features are wide.
    rows = future.join(model.coefs, key, "left")
    j = with_features(rows, model.scaling, model.spec, model.active, model.names, _spec_columns(spec_cols), key)
    if model.mask_col:
        j = j.withColumn("features", _masked("features", model.mask_col))
    point = dot("features", "coef")
    spec = model.spec
    if spec.n_lags > 0:
        ar_part = dot(F.get("ar", F.col("step") - 1), "last_resid")  # none past the fitted horizon
        point = point + F.coalesce(ar_part, F.lit(0.0))
    else:
        ar_part = F.lit(0.0)
    if spec.interval == "pinball":
        lower = dot("features", "coef_lo") + F.coalesce(ar_part, F.lit(0.0))
        upper = dot("features", "coef_hi") + F.coalesce(ar_part, F.lit(0.0))
    else:
        # Past the fitted horizon the last step's bounds hold.
        at = lambda q: F.get(q, F.least(F.col("step"), F.size(q)) - 1)
        lower = point + at("q_lo")
        upper = point + at("q_hi")
    return j.select(*key, "ds", "step", point.alias("point"), lower.alias("lower"), upper.alias("upper"))


def fitted_values(model: FittedModel, rows: DataFrame) -> DataFrame:
    """In-sample (or holdout) values of the trend/season/event part for rows (key, ds, y)."""
    feats = with_features(rows, model.scaling, model.spec, model.active, model.names, None, model.key)
    j = feats.join(model.coefs.filter(F.col("coef").isNotNull()).select(*model.key, "coef"), model.key)
    return j.select(*model.key, "ds", "y", dot("features", "coef").alias("yhat"))


def forecast(
    train: DataFrame,
    spec: ModelSpec,
    events: DataFrame | None,
    origin,
    key: list[str] = ("ID",),
) -> tuple[FittedModel, DataFrame]:
    """Fit on ``train`` and predict ``spec.horizon`` days after ``origin``: (model, ID, ds, point, lower, upper)."""
    model = fit(train, spec, events, key, origin=origin)
    fut = future_frame(train.select(*key).distinct(), origin, spec.horizon, key)
    return model, predict(model, fut)


def fit_quantiles(
    train: DataFrame,
    spec: ModelSpec,
    events: DataFrame | None,
    origin,
    levels: tuple[float, float] = (0.05, 0.95),
    key: list[str] = ("ID",),
) -> tuple[FittedModel, DataFrame]:
    """Lower and upper forecasts under pinball loss at ``levels``, with the point forecast.

    Each bound is its own fit of the full design (reweighted least squares
    per series), so the interval follows trend, season and events instead
    of being a constant band around the point.
    """
    return forecast(train, replace(spec, interval="pinball", levels=tuple(levels)), events, origin, key)


def fit_summary(model: FittedModel) -> DataFrame:
    """Final loss, iterations, observations, parameter count and status per series."""
    c = model.coefs
    return c.select(
        *model.key,
        "loss",
        "iterations",
        "n_obs",
        (F.size("coef") + F.coalesce(F.size("ar") * F.lit(model.spec.n_lags), F.lit(0))).alias("n_params"),
        "status",
    )


# ----------------------------------------------------------------------------- pooled fit


def _schur_kernel(key: list[str]):
    def run(k, pdf):
        pdf = pdf.sort_values("ds")
        y = pdf["y"].to_numpy(dtype=float)
        obs = ~np.isnan(y)
        X = np.stack(pdf["features"].to_numpy())[obs]
        y = y[obs]
        pen = np.asarray(pdf["_pen"].iloc[0], dtype=float)
        shared = np.asarray(pdf["_shared"].iloc[0], dtype=float) > 0.5
        n = max(len(y), 1)
        scale = np.maximum(np.einsum("ij,ij->j", X, X) / n, 1e-6) if len(y) else np.ones(len(pen))
        lam = RIDGE_SCALE * pen * scale + MIN_RIDGE
        A = X.T @ X / n
        A[np.diag_indices_from(A)] += np.where(shared, 0.0, lam)
        b = X.T @ y / n
        loc, sh = ~shared, shared
        All, Als, Ass = A[np.ix_(loc, loc)], A[np.ix_(loc, sh)], A[np.ix_(sh, sh)]
        bl, bs = b[loc], b[sh]
        try:
            Ainv_ls = np.linalg.solve(All, Als)
            Ainv_bl = np.linalg.solve(All, bl)
        except np.linalg.LinAlgError:
            Ainv_ls = np.linalg.lstsq(All, Als, rcond=None)[0]
            Ainv_bl = np.linalg.lstsq(All, bl, rcond=None)[0]
        # Normal equations are weighted by n so that every observation counts once in the pool.
        S = (Ass - Als.T @ Ainv_ls) * n
        r = (bs - Als.T @ Ainv_bl) * n
        row = {name: v for name, v in zip(key, k)}
        row.update(
            {
                "S": S.ravel().tolist(),
                "r": r.tolist(),
                "shared_pen": (lam[sh] * n).tolist(),
                "solve_ls": Ainv_ls.ravel().tolist(),
                "solve_l": Ainv_bl.tolist(),
                "n_obs": int(obs.sum()),
            }
        )
        return pd.DataFrame([row])

    return run


def _sum_arrays(df: DataFrame, group: str, col: str) -> DataFrame:
    """Element-wise sum of equal-length arrays per group (posexplode, then sum; partial aggregation)."""
    ex = df.select(group, F.posexplode(col).alias("_i", "_v"))
    s = ex.groupBy(group, "_i").agg(F.sum("_v").alias("_v"))
    return s.groupBy(group).agg(F.array_sort(F.collect_list(F.struct("_i", "_v"))).alias("_p")).select(
        group, F.transform("_p", lambda x: x["_v"]).alias(col)
    )


def fit_pooled(train: DataFrame, spec: ModelSpec, events: DataFrame | None, group_col: str = "group", origin=None) -> FittedModel:
    """Local trend per series; event weights (and seasonality when ``shared_seasonality``) shared per group.

    Squared loss.  Residual quantiles and autoregressive terms are then fitted
    per series on the pooled residuals.
    """
    spec = spec.capped()
    active, names = regressor_calendar(events if spec.use_events else None, spec.event_lower, spec.event_upper)
    if not names and not spec.shared_seasonality:
        return fit(train.drop(group_col), spec, events, ["ID"], origin)
    key = ["ID"]
    scaling = series_scaling(train, key)
    rows = with_features(by_group(train.select("ID", group_col, "ds", "y"), "ID"), scaling, spec, active, names, None, key)
    n_ev = len(names)
    # shared positions: events, plus seasonality if requested
    base = F.transform("features", lambda x: F.lit(0.0))
    n_feat = F.size("features")
    ev_mask = F.transform(F.sequence(F.lit(0), n_feat - 1), lambda i: F.when(i >= n_feat - n_ev, F.lit(1.0)).otherwise(F.lit(0.0)))
    shared = ev_mask if not spec.shared_seasonality else F.zip_with(ev_mask, F.col("_season"), lambda a, b: F.greatest(a, b))
    rows = rows.withColumn("_shared", shared if n_ev or spec.shared_seasonality else base)
    pieces_schema = "ID string, S array<double>, r array<double>, shared_pen array<double>, solve_ls array<double>, solve_l array<double>, n_obs int"
    pieces = rows.select("ID", "ds", "y", "features", "_pen", "_shared").groupBy("ID").applyInPandas(_schur_kernel(key), pieces_schema)
    groups = train.select("ID", group_col).distinct()
    pieces = cut_lineage(pieces.join(groups, "ID"))
    S = _sum_arrays(pieces, group_col, "S")
    r = _sum_arrays(pieces, group_col, "r")
    pen = _sum_arrays(pieces, group_col, "shared_pen")
    systems = S.join(r, group_col).join(pen, group_col)

    def solve(batches):
        for pdf in batches:
            out = []
            for g, s_, r_, p_ in zip(pdf[group_col], pdf["S"], pdf["r"], pdf["shared_pen"]):
                k = len(r_)
                if k == 0:
                    out.append((g, []))
                    continue
                A = np.array(s_, dtype=float).reshape(k, k)
                A[np.diag_indices_from(A)] += np.asarray(p_, dtype=float)
                try:
                    beta = np.linalg.solve(A, np.asarray(r_, dtype=float))
                except np.linalg.LinAlgError:
                    beta = np.linalg.lstsq(A, np.asarray(r_, dtype=float), rcond=None)[0]
                out.append((g, beta.tolist()))
            yield pd.DataFrame(out, columns=[group_col, "beta_s"])

    shared_beta = systems.mapInPandas(solve, f"{group_col} string, beta_s array<double>")
    per = pieces.join(shared_beta, group_col)

    def back(batches):
        for pdf in batches:
            out = []
            for ident, M, m, bs in zip(pdf["ID"], pdf["solve_ls"], pdf["solve_l"], pdf["beta_s"]):
                m = np.asarray(m, dtype=float)
                bs = np.asarray(bs, dtype=float)
                Mm = np.asarray(M, dtype=float).reshape(len(m), len(bs)) if len(bs) else np.zeros((len(m), 0))
                bl = m - Mm @ bs
                out.append((ident, bl.tolist(), bs.tolist()))
            yield pd.DataFrame(out, columns=["ID", "beta_l", "beta_s"])

    betas = per.select("ID", "solve_ls", "solve_l", "beta_s").mapInPandas(back, "ID string, beta_l array<double>, beta_s array<double>")
    # Reassemble the full coefficient vector in feature order from the shared mask of each series.
    masks = rows.groupBy("ID").agg(F.first("_shared").alias("_shared"))
    full = cut_lineage(betas.join(masks, "ID").select("ID", _interleave("beta_l", "beta_s", "_shared").alias("coef")))
    resid_rows = rows.join(full, "ID").select("ID", "ds", "y", (F.col("y") - dot("features", "coef")).alias("resid"))
    stage2 = _residual_stage(resid_rows, spec, origin)
    coefs = full.join(stage2, "ID", "left").select(
        "ID",
        "coef",
        F.lit(None).cast("array<double>").alias("coef_lo"),
        F.lit(None).cast("array<double>").alias("coef_hi"),
        "q_lo",
        "q_hi",
        "ar",
        "last_resid",
        "n_obs",
        "loss",
        F.lit(1).alias("iterations"),
        F.coalesce("status", F.lit("ok")).alias("status"),
    )
    return FittedModel(cut_lineage(coefs), cut_lineage(scaling), spec, names, active, key)


def _interleave(local: str, shared: str, mask: str):
    """Place local and shared coefficients back at their positions given a 0/1 mask."""
    flags = F.transform(F.col(mask), lambda v: (v > 0.5).cast("int"))
    # running count of shared/local positions before each index
    idx = F.sequence(F.lit(0), F.size(mask) - 1)
    n_sh_before = F.transform(idx, lambda i: F.aggregate(F.slice(flags, 1, i + 1), F.lit(0), lambda a, x: a + x))
    return F.transform(
        idx,
        lambda i: F.when(
            F.element_at(flags, i + 1) == 1, F.element_at(F.col(shared), F.element_at(n_sh_before, i + 1))
        ).otherwise(F.element_at(F.col(local), i + 1 - F.element_at(n_sh_before, i + 1))),
    )


def _residual_stage(resid_rows: DataFrame, spec: ModelSpec, origin) -> DataFrame:
    """Per-series residual quantiles and (optional) autoregression on residuals."""
    origin_day = None if origin is None else int(np.datetime64(str(origin), "D").astype(np.int64))

    def run(k, pdf):
        pdf = pdf.sort_values("ds")
        res = pdf["resid"].to_numpy(dtype=float)
        obs = ~np.isnan(res)
        r = res[obs]
        row = {"ID": k[0], "n_obs": int(obs.sum()), "loss": loss_value(r, "squared"), "status": "ok"}
        H = spec.horizon
        if spec.n_lags > 0 and obs.sum() > spec.n_lags + 2:
            days = pd.to_datetime(pdf["ds"]).to_numpy().astype("datetime64[D]").astype(np.int64)
            first = int(days.min())
            last = int(origin_day if origin_day is not None else days.max())
            n = last - first + 1
            dense = np.zeros(n)
            seen = np.zeros(n, dtype=bool)
            idx = days - first
            keep = (idx >= 0) & (idx < n) & obs
            dense[idx[keep]] = res[keep]
            seen[idx[keep]] = True
            coefs, step_res = ar_direct(dense, seen, spec.n_lags, H, spec.lag_penalty)
            lags = np.where(seen, dense, 0.0)[::-1][: spec.n_lags]
            row["ar"] = coefs.tolist()
            row["last_resid"] = np.pad(lags, (0, spec.n_lags - len(lags))).tolist()
            qs = [_quantiles(sr, spec.levels) if len(sr) else _quantiles(r, spec.levels) for sr in step_res]
        else:
            row["ar"] = None
            row["last_resid"] = None
            qs = [_quantiles(r, spec.levels)] * H
        row["q_lo"] = [q[0] for q in qs]
        row["q_hi"] = [q[1] for q in qs]
        return pd.DataFrame([row])

    schema = "ID string, n_obs int, loss double, status string, ar array<array<double>>, last_resid array<double>, q_lo array<double>, q_hi array<double>"
    return by_group(resid_rows, "ID").groupBy("ID").applyInPandas(run, schema)


def fit_by_group(train: DataFrame, specs: dict[str, ModelSpec], default: ModelSpec, events: DataFrame | None, origin, group_col: str = "group"):
    """A spec per series group; each series is fitted and scored with its group's spec.

    Returns a list of (FittedModel, predictions) and the union of predictions.
    """
    groups = [r[group_col] for r in train.select(group_col).distinct().collect()]
    results = []
    preds = None
    for g in sorted(groups, key=str):
        spec = specs.get(g, default)
        part = train.filter(F.col(group_col) == g)
        if spec.shared_seasonality or spec.extra.get("pooled"):
            model = fit_pooled(part, spec, events, group_col, origin)
        else:
            model = fit(part.drop(group_col), spec, events, ["ID"], origin)
        fut = future_frame(part.select("ID").distinct(), origin, spec.horizon)
        p = predict(model, fut).withColumn(group_col, F.lit(g))
        results.append((g, model))
        preds = p if preds is None else preds.unionByName(p)
    return results, preds


__all__ = [
    "FittedModel",
    "ModelSpec",
    "attach",
    "fit",
    "fit_by_group",
    "fit_pooled",
    "fit_quantiles",
    "fit_summary",
    "fitted_values",
    "forecast",
    "future_frame",
    "predict",
]
