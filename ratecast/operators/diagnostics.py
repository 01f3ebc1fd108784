"""Time-series diagnostics for every series of a panel.

Moments, quantiles, rolling means, histograms and autocovariances are
Spark aggregates and windows partitioned by series.  Only the small
recursions (Yule-Walker, ADF/KPSS regressions, STL) run in numpy, one
series per task group, on inputs Spark has already reduced.

From the rolling mean on, the input is the observed working days of each
series, so a lag counts observations, not calendar days.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratecast.functions import weekday
from ratecast.operators import kernels
from ratecast.session import attach, by_group
MAX_ACF_LAG = 60


def series_window() -> Window:
    """Rows of one series in date order."""
    return Window.partitionBy("ID").orderBy("ds")


def observations(panel: DataFrame, weekdays_only: bool = True) -> DataFrame:
    """Observed values (y not NULL), Monday-Friday by default."""
    out = panel.filter(F.col("y").isNotNull())
    return out.filter(weekday("ds") < 5) if weekdays_only else out


def describe_series(panel: DataFrame) -> DataFrame:
    """Count, missing, mean, median, sample std, range, corrected skew and kurtosis, IQR, CV%."""
    y = F.col("y")
    agg = panel.groupBy("ID").agg(
        F.count(y).alias("n"),
        F.count_if(y.isNull()).alias("missing"),
        F.count(F.lit(1)).alias("_rows"),
        F.avg(y).alias("mean"),
        F.percentile(y, 0.5).alias("median"),
        F.stddev_samp(y).alias("std"),
        F.min(y).alias("min"),
        F.max(y).alias("max"),
        F.skewness(y).alias("_g1"),
        F.kurtosis(y).alias("_g2"),
        F.percentile(y, 0.25).alias("_q1"),
        F.percentile(y, 0.75).alias("_q3"),
    )
    n = F.col("n").cast("double")
    skew = F.when(n >= 3, F.col("_g1") * F.sqrt(n * (n - 1)) / (n - 2))
    kurt = F.when(n >= 4, ((n + 1) * F.col("_g2") + 6) * (n - 1) / ((n - 2) * (n - 3)))
    return agg.select(
        "ID",
        "n",
        "missing",
        (F.lit(100.0) * F.col("missing") / F.col("_rows")).alias("missing_pct"),
        "mean",
        "median",
        "std",
        "min",
        "max",
        skew.alias("skew"),
        kurt.alias("kurtosis"),
        (F.col("_q3") - F.col("_q1")).alias("iqr"),
        (F.lit(100.0) * F.try_divide(F.col("std"), F.when(F.col("mean") != 0, F.col("mean")))).alias("cv_pct"),
    )


def rolling_mean(obs: DataFrame, n: int = 30, min_n: int = 10) -> DataFrame:
    """Trailing mean of the last ``n`` observations; NULL with fewer than ``min_n``."""
    frame = series_window().rowsBetween(-(n - 1), 0)
    return obs.select(
        "ID", "ds", F.when(F.count("y").over(frame) >= min_n, F.avg("y").over(frame)).alias("rolling_mean")
    )


def histogram(obs: DataFrame, bins: int = 50) -> DataFrame:
    """Equal-width bins from each series' min to max; the last bin holds the maximum."""
    rng = obs.groupBy("ID").agg(F.min("y").alias("_lo"), F.max("y").alias("_hi"))
    j = obs.join(rng, "ID")
    width = (F.col("_hi") - F.col("_lo")) / F.lit(bins)
    raw = F.floor((F.col("y") - F.col("_lo")) / width).cast("int") + 1
    b = F.when(F.col("_hi") == F.col("_lo"), F.lit(1)).otherwise(F.least(F.greatest(raw, F.lit(1)), F.lit(bins)))
    agg = j.withColumn("bin", b).groupBy("ID", "bin").agg(
        F.count(F.lit(1)).alias("count"), F.first("_lo").alias("_lo"), F.first("_hi").alias("_hi")
    )
    w = (F.col("_hi") - F.col("_lo")) / F.lit(bins)
    return agg.select(
        "ID",
        "bin",
        (F.col("_lo") + (F.col("bin") - 1) * w).alias("lower"),
        (F.col("_lo") + F.col("bin") * w).alias("upper"),
        "count",
    )


def weekday_profile(obs: DataFrame) -> DataFrame:
    """Quartiles, 1.5 x IQR fences, whiskers and outlier count per series and weekday."""
    g = obs.withColumn("weekday", weekday("ds"))
    q = g.groupBy("ID", "weekday").agg(
        F.percentile("y", 0.25).alias("q1"), F.percentile("y", 0.5).alias("median"), F.percentile("y", 0.75).alias("q3")
    )
    iqr = F.col("q3") - F.col("q1")
    q = q.withColumn("_lf", F.col("q1") - 1.5 * iqr).withColumn("_uf", F.col("q3") + 1.5 * iqr)
    j = g.join(q, ["ID", "weekday"])
    inside = (F.col("y") >= F.col("_lf")) & (F.col("y") <= F.col("_uf"))
    return j.groupBy("ID", "weekday").agg(
        F.first("q1").alias("q1"),
        F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.min(F.when(inside, F.col("y"))).alias("whisker_low"),
        F.max(F.when(inside, F.col("y"))).alias("whisker_high"),
        F.count_if(~inside).alias("outliers"),
    )


def lag_sums(obs: DataFrame, max_lag: int = MAX_ACF_LAG) -> DataFrame:
    """Per series: n, mean and S_k = sum_t (y_t - m)(y_{t+k} - m) for k = 0..max_lag (observation lags).

    One window operator computes all lags, one aggregate sums them.
    """
    wall = Window.partitionBy("ID")
    # The mean of a constant series can differ from its value in the last bit.
    constant = F.min("y").over(wall) == F.max("y").over(wall)
    d = obs.withColumn("_d", F.when(constant & F.col("y").isNotNull(), F.lit(0.0)).otherwise(F.col("y") - F.avg("y").over(wall)))
    prods = [(F.col("_d") * (F.col("_d") if k == 0 else F.lag("_d", k).over(series_window()))).alias(f"_p{k}") for k in range(max_lag + 1)]
    p = d.select("ID", *prods)
    agg = p.groupBy("ID").agg(F.count("_p0").alias("n"), *[F.sum(f"_p{k}").alias(f"_s{k}") for k in range(max_lag + 1)])
    return agg.select("ID", "n", F.array(*[F.coalesce(F.col(f"_s{k}"), F.lit(0.0)) for k in range(max_lag + 1)]).alias("sums"))


def acf(obs: DataFrame, max_lag: int = MAX_ACF_LAG) -> DataFrame:
    """acf_k = c_k / c_0 with c_k = S_k / n, for k up to min(max_lag, n div 3), with Bartlett bands."""
    s = lag_sums(obs, max_lag)
    k_max = F.least(F.lit(max_lag), F.floor(F.col("n") / 3).cast("int"))
    rows = s.select("ID", "n", "sums", F.explode(F.sequence(F.lit(0), k_max)).alias("lag"))
    c0 = F.element_at("sums", 1)
    ck = F.element_at("sums", F.col("lag") + 1)
    val = F.when(F.col("lag") == 0, F.lit(1.0)).otherwise(F.when(c0 > 0, ck / c0))
    rows = rows.withColumn("acf", val)
    prior = Window.partitionBy("ID").orderBy("lag").rowsBetween(Window.unboundedPreceding, -1)
    sq = F.sum(F.when(F.col("lag") >= 1, F.col("acf") * F.col("acf"))).over(prior)
    band = F.lit(1.96) * F.sqrt((F.lit(1.0) + F.lit(2.0) * F.coalesce(sq, F.lit(0.0))) / F.col("n"))
    return rows.select("ID", F.col("lag").cast("int").alias("lag"), "acf", band.alias("band"))


def pacf(obs: DataFrame, max_lag: int = MAX_ACF_LAG) -> DataFrame:
    """Yule-Walker partial autocorrelations on autocovariances with n - k denominators."""
    s = lag_sums(obs, max_lag)

    def solve(batches):
        for pdf in batches:
            out = []
            for ident, n, sums in zip(pdf["ID"], pdf["n"], pdf["sums"]):
                n = int(n)
                K = min(max_lag, n // 3)
                if K < 1:
                    continue
                ks = np.arange(K + 1)
                acov = np.asarray(sums, dtype=float)[: K + 1] / (n - ks)
                vals = kernels.pacf_yule_walker(acov, K)
                thr = 1.96 / np.sqrt(n)
                sig = np.abs(vals) > thr
                suggested = int(np.max(np.nonzero(sig)[0]) + 1) if sig.any() else 0
                for k in range(K):
                    v = vals[k]
                    out.append((ident, k + 1, None if np.isnan(v) else float(v), bool(sig[k]), suggested))
            yield pd.DataFrame(out, columns=["ID", "lag", "pacf", "significant", "suggested_lags"])

    return s.mapInPandas(solve, "ID string, lag int, pacf double, significant boolean, suggested_lags int")


def _series_kernel(fn, schema: str):
    def run(key, pdf):
        pdf = pdf.sort_values("ds")
        res = fn(pdf["y"].to_numpy(dtype=float))
        return pd.DataFrame([{"ID": key[0], **res}])

    return run, schema


def adf_test(obs: DataFrame) -> DataFrame:
    """ADF statistic, MacKinnon p-value and AIC-chosen lag per series."""
    run, schema = _series_kernel(kernels.adf, "ID string, adf_stat double, adf_p double, adf_lag int, adf_nobs int")
    return by_group(obs.select("ID", "ds", "y"), "ID").groupBy("ID").applyInPandas(run, schema)


def kpss_test(obs: DataFrame) -> DataFrame:
    """KPSS statistic around a linear trend, interpolated p-value and automatic lag per series."""
    run, schema = _series_kernel(kernels.kpss, "ID string, kpss_stat double, kpss_p double, kpss_lag int")
    return by_group(obs.select("ID", "ds", "y"), "ID").groupBy("ID").applyInPandas(run, schema)


def stationarity_verdict(adf_df: DataFrame, kpss_df: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Stationary if ADF rejects and KPSS does not; non-stationary if both say so; else mixed."""
    j = adf_df.join(kpss_df, "ID", "full")
    a_ok, k_ok = F.col("adf_p") < alpha, F.col("kpss_p") >= alpha
    verdict = (
        F.when(a_ok & k_ok, "stationary")
        .when((F.col("adf_p") >= alpha) & (F.col("kpss_p") < alpha), "non-stationary")
        .otherwise("mixed")
    )
    return j.select("ID", "adf_stat", "adf_p", "kpss_stat", "kpss_p", verdict.alias("verdict"))


def stl_decompose(daily: DataFrame, period: int = 7, seasonal: int = 13, robust: bool = True) -> DataFrame:
    """Trend, seasonal and residual per series and day (rows of ``resample_daily``, in order)."""

    def run(key, pdf):
        pdf = pdf.sort_values("ds")
        y = pdf["y"].to_numpy(dtype=float)
        if len(y) < 2 * period + 1:
            t = s = r = np.full(len(y), np.nan)
        else:
            t, s, r = kernels.stl(y, period, seasonal, robust)
        return pd.DataFrame({"ID": key[0], "ds": pdf["ds"].to_numpy(), "observed": y, "trend": t, "seasonal": s, "resid": r})

    schema = "ID string, ds date, observed double, trend double, seasonal double, resid double"
    out = by_group(daily.select("ID", "ds", "y"), "ID").groupBy("ID").applyInPandas(run, schema)
    return out.select("ID", "ds", *[F.when(~F.isnan(c), F.col(c)).alias(c) for c in ("observed", "trend", "seasonal", "resid")])


def variance_shares(components: DataFrame) -> DataFrame:
    """Seasonal and residual sample variance as % of the observed variance, per series."""
    agg = components.groupBy("ID").agg(
        F.var_samp("observed").alias("_vo"), F.var_samp("seasonal").alias("_vs"), F.var_samp("resid").alias("_vr")
    )
    return agg.select(
        "ID",
        (F.lit(100.0) * F.try_divide(F.col("_vs"), F.col("_vo"))).alias("seasonal_share_pct"),
        (F.lit(100.0) * F.try_divide(F.col("_vr"), F.col("_vo"))).alias("resid_share_pct"),
    )


def forecastability(
    adf_df: DataFrame,
    kpss_df: DataFrame,
    acf_df: DataFrame,
    shares: DataFrame,
    described: DataFrame,
    variability_limit: float = 100.0,
) -> DataFrame:
    """One point each: ADF p < 0.05, KPSS p >= 0.05, |ACF1| > 0.1, seasonal share > 5%, std/mean < limit."""
    acf1 = acf_df.filter(F.col("lag") == 1).select("ID", F.col("acf").alias("acf1"))
    ratio = F.try_divide(F.col("std"), F.when(F.col("mean") != 0, F.col("mean")))
    j = (
        described.select("ID", ratio.alias("variability"))
        .join(adf_df.select("ID", "adf_p"), "ID", "left")
        .join(kpss_df.select("ID", "kpss_p"), "ID", "left")
        .join(acf1, "ID", "left")
        .join(shares.select("ID", "seasonal_share_pct"), "ID", "left")
    )

    def pt(c):
        return F.coalesce(c, F.lit(False)).cast("int")

    score = (
        pt(F.col("adf_p") < 0.05)
        + pt(F.col("kpss_p") >= 0.05)
        + pt(F.abs("acf1") > 0.1)
        + pt(F.col("seasonal_share_pct") > 5)
        + pt(F.col("variability") < variability_limit)
    )
    j = j.withColumn("score", score)
    grade = F.when(F.col("score") >= 4, "good").when(F.col("score") == 3, "moderate").otherwise("poor")
    return j.withColumn("forecastability", grade)


def attach_global_max(df: DataFrame, col: str = "ds", name: str = "_max") -> DataFrame:
    return attach(df, df.agg(F.max(col).alias(name)))
