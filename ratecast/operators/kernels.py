"""Numeric kernels that run inside Spark tasks on one series at a time.

Spark groups the panel by series and hands each group to these functions
as a pandas frame (Arrow batches).  A group is one series, at most one row
per calendar day, so its size is bounded by the calendar, not the data.
Only small per-series results come back.
"""

from __future__ import annotations

import math

import numpy as np

# ----------------------------------------------------------------------------- distributions


def norm_cdf(x: float) -> float:
    return 0.5 * (1.0 + math.erf(x / math.sqrt(2.0)))


# MacKinnon (1994) response-surface constants for the Dickey-Fuller tau
# statistic with a constant term and one series: the statistic range, the
# switch point, and the polynomial coefficients (in increasing powers) of
# the small-p and large-p approximations.
ADF_C_TAU_MAX = 2.74
ADF_C_TAU_MIN = -18.83
ADF_C_TAU_STAR = -1.61
ADF_C_SMALL_P = [2.1659, 1.4412, 0.038269]
ADF_C_LARGE_P = [1.7339, 0.93202, -0.12745, -0.010368]

# KPSS critical values around a linear trend and their upper-tail p-values.
KPSS_CT_CRITICAL = [0.119, 0.146, 0.176, 0.216]
KPSS_CT_PVALUES = [0.10, 0.05, 0.025, 0.01]


def mackinnon_p(stat: float) -> float:
    if stat > ADF_C_TAU_MAX:
        return 1.0
    if stat < ADF_C_TAU_MIN:
        return 0.0
    coef = ADF_C_SMALL_P if stat <= ADF_C_TAU_STAR else ADF_C_LARGE_P
    return norm_cdf(sum(c * stat**k for k, c in enumerate(coef)))


# ----------------------------------------------------------------------------- stationarity


def _ols(y: np.ndarray, X: np.ndarray):
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    resid = y - X @ beta
    return beta, resid


def adf(x: np.ndarray) -> dict:
    """Augmented Dickey-Fuller with a constant; lag order chosen by AIC on a common sample."""
    x = np.asarray(x, dtype=float)
    n = len(x)
    maxlag = int(math.ceil(12.0 * (n / 100.0) ** 0.25))
    maxlag = min(n // 2 - 2, maxlag)
    if maxlag < 0 or n < 6:
        return {"adf_stat": None, "adf_p": None, "adf_lag": None, "adf_nobs": n}
    dx = np.diff(x)

    def design(lags: int, nobs: int):
        cols = [x[-nobs - 1 : -1]]
        for k in range(1, lags + 1):
            cols.append(dx[-nobs - k : len(dx) - k])
        X = np.column_stack(cols + [np.ones(nobs)])
        return X, dx[-nobs:]

    nobs_common = len(dx) - maxlag
    best, best_aic = 0, np.inf
    for lags in range(0, maxlag + 1):
        X, yy = design(lags, nobs_common)
        _, r = _ols(yy, X)
        ssr = float(r @ r)
        if ssr <= 0:
            continue
        llf = -nobs_common / 2.0 * (math.log(2 * math.pi) + math.log(ssr / nobs_common) + 1)
        aic = -2 * llf + 2 * X.shape[1]
        if aic < best_aic:
            best, best_aic = lags, aic
    nobs = len(dx) - best
    X, yy = design(best, nobs)
    beta, r = _ols(yy, X)
    dof = nobs - X.shape[1]
    if dof <= 0:
        return {"adf_stat": None, "adf_p": None, "adf_lag": best, "adf_nobs": nobs}
    s2 = float(r @ r) / dof
    try:
        cov = s2 * np.linalg.inv(X.T @ X)
    except np.linalg.LinAlgError:
        return {"adf_stat": None, "adf_p": None, "adf_lag": best, "adf_nobs": nobs}
    se = math.sqrt(cov[0, 0]) if cov[0, 0] > 0 else float("nan")
    stat = float(beta[0] / se) if se and np.isfinite(se) else None
    return {"adf_stat": stat, "adf_p": None if stat is None else mackinnon_p(stat), "adf_lag": best, "adf_nobs": nobs}


def kpss(x: np.ndarray) -> dict:
    """KPSS around a linear trend, Bartlett kernel, automatic lag (Hobijn et al.)."""
    x = np.asarray(x, dtype=float)
    n = len(x)
    if n < 4:
        return {"kpss_stat": None, "kpss_p": None, "kpss_lag": None}
    t = np.arange(1, n + 1, dtype=float)
    _, e = _ols(x, np.column_stack([np.ones(n), t]))
    covlags = int(n ** (2.0 / 9.0))
    s0 = float(e @ e) / n
    s1 = 0.0
    for i in range(1, covlags + 1):
        prod = float(e[i:] @ e[: n - i]) / (n / 2.0)
        s0 += prod
        s1 += i * prod
    if s0 <= 0:
        return {"kpss_stat": None, "kpss_p": None, "kpss_lag": None}
    s_hat = s1 / s0
    lags = int(1.1447 * (s_hat * s_hat) ** (1.0 / 3.0) * n ** (1.0 / 3.0))
    lags = min(lags, n - 1)
    eta = float(np.sum(np.cumsum(e) ** 2)) / (n * n)
    sigma = float(e @ e)
    for i in range(1, lags + 1):
        sigma += 2.0 * float(e[i:] @ e[: n - i]) * (1.0 - i / (lags + 1.0))
    sigma /= n
    if sigma <= 0:
        return {"kpss_stat": None, "kpss_p": None, "kpss_lag": lags}
    stat = eta / sigma
    p = float(np.interp(stat, KPSS_CT_CRITICAL, KPSS_CT_PVALUES))
    return {"kpss_stat": float(stat), "kpss_p": p, "kpss_lag": lags}


# ----------------------------------------------------------------------------- Yule-Walker


def pacf_yule_walker(acov: np.ndarray, max_lag: int) -> np.ndarray:
    """Partial autocorrelations 1..max_lag: last coefficient of each order-k Yule-Walker solve."""
    out = np.full(max_lag, np.nan)
    if acov[0] <= 0:
        return out
    r = acov / acov[0]
    for k in range(1, max_lag + 1):
        idx = np.abs(np.subtract.outer(np.arange(k), np.arange(k)))
        try:
            phi = np.linalg.solve(r[idx], r[1 : k + 1])
        except np.linalg.LinAlgError:
            break
        out[k - 1] = phi[-1]
    return out


# ----------------------------------------------------------------------------- STL


def _loess(y: np.ndarray, q: int, at: np.ndarray, w: np.ndarray | None = None) -> np.ndarray:
    """Local linear loess of equally spaced ``y`` (positions 0..n-1) evaluated at positions ``at``."""
    n = len(y)
    q = max(q, 2)
    qq = min(q, n)
    w = np.ones(n) if w is None else w
    starts = np.clip(np.round(at - (qq - 1) / 2.0).astype(int), 0, n - qq)
    idx = starts[:, None] + np.arange(qq)[None, :]
    d = np.abs(idx - at[:, None])
    h = np.max(d, axis=1)
    if q > n:
        h = h + (q - n) / 2.0
    h = np.maximum(h, 1e-12)[:, None]
    r = d / h
    tri = np.where(r <= 0.001, 1.0, np.where(r > 0.999, 0.0, (1 - r**3) ** 3))
    ww = tri * w[idx]
    sw = ww.sum(axis=1)
    xs = idx.astype(float)
    mx = (ww * xs).sum(axis=1) / np.where(sw > 0, sw, 1)
    my = (ww * y[idx]).sum(axis=1) / np.where(sw > 0, sw, 1)
    sxx = (ww * (xs - mx[:, None]) ** 2).sum(axis=1)
    sxy = (ww * (xs - mx[:, None]) * (y[idx] - my[:, None])).sum(axis=1)
    slope = np.where(sxx > 1e-12 * np.maximum(sw, 1e-12), sxy / np.where(sxx > 0, sxx, 1), 0.0)
    fit = my + slope * (at - mx)
    fallback = np.where(sw > 0, fit, np.nan)
    return fallback


def _moving_average(x: np.ndarray, k: int) -> np.ndarray:
    c = np.cumsum(np.insert(x, 0, 0.0))
    return (c[k:] - c[:-k]) / k


def stl(y: np.ndarray, period: int = 7, seasonal: int = 13, robust: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Seasonal-trend decomposition by loess (Cleveland et al. 1990); returns trend, seasonal, resid."""
    y = np.asarray(y, dtype=float)
    n = len(y)
    trend_w = int(math.ceil(1.5 * period / (1 - 1.5 / seasonal)))
    trend_w += trend_w % 2 == 0
    low_w = period + 1
    low_w += low_w % 2 == 0
    inner, outer = (2, 15) if robust else (5, 0)
    T = np.zeros(n)
    S = np.zeros(n)
    rw = np.ones(n)
    for it in range(outer + 1):
        for _ in range(inner):
            detr = y - T
            C = np.zeros(n + 2 * period)
            for k in range(period):
                sub = detr[k::period]
                m = len(sub)
                if m == 0:
                    continue
                at = np.arange(-1, m + 1, dtype=float)
                sm = _loess(sub, seasonal, at, rw[k::period])
                pos = np.arange(-1, m + 1) * period + k + period
                keep = (pos >= 0) & (pos < n + 2 * period)
                C[pos[keep]] = sm[keep]
            L = _moving_average(_moving_average(_moving_average(C, period), period), 3)
            L = _loess(L, low_w, np.arange(n, dtype=float))
            S = C[period : period + n] - L
            T = _loess(y - S, trend_w, np.arange(n, dtype=float), rw)
        if it < outer:
            R = np.abs(y - T - S)
            h = 6.0 * np.median(R)
            u = R / h if h > 0 else np.zeros(n)
            rw = np.where(u < 1, (1 - u**2) ** 2, 0.0)
    return T, S, y - T - S
