"""Accuracy and monitoring of published forecasts.

Metrics are built-in aggregates, so every grain (overall, per series, per
ISO week, per week and series) is one partial+final aggregation.  Inputs use
the stored layout: ``ds, series_id, actual, forecast_vintage, ...``.

Pairs are rows with both values present and an actual below 1 (1 marks a
closed day).  e = forecast - actual.  WMAE weighs under-forecasts twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratecast.functions import is_weekend, iso_year_week, round_even
from ratecast.operators.panel import mask_non_working
from ratecast.session import attach


def pairs(df: DataFrame, actual: str = "actual", forecast: str = "forecast_vintage") -> DataFrame:
    """Rows with actual and forecast present and actual < 1, with ``_a``, ``_f``, ``_e``."""
    a, f = F.col(actual), F.col(forecast)
    return (
        df.filter(a.isNotNull() & f.isNotNull() & (a < 1))
        .withColumn("_a", a.cast("double"))
        .withColumn("_f", f.cast("double"))
        .withColumn("_e", f.cast("double") - a.cast("double"))
    )


def metric_aggs(rounded: bool = True, smape: bool = True, prefix: str = "") -> list[Column]:
    """N, MAE, Bias, RMSE, SMAPE, WMAE over the pair columns ``_a``, ``_f``, ``_e``."""
    e, a, f = F.col("_e"), F.col("_a"), F.col("_f")
    k = F.when(f < a, F.lit(2.0)).otherwise(F.lit(1.0))
    den = F.abs(a) + F.abs(f)
    r4 = (lambda c: round_even(c, 4)) if rounded else (lambda c: c)
    r2 = (lambda c: round_even(c, 2)) if rounded else (lambda c: c)
    out = [
        F.count(e).alias(prefix + "N"),
        r4(F.avg(F.abs(e))).alias(prefix + "MAE"),
        r4(F.avg(e)).alias(prefix + "Bias"),
        r4(F.sqrt(F.avg(e * e))).alias(prefix + "RMSE"),
    ]
    if smape:
        out.append(r2(F.lit(100.0) * F.avg(F.when(den != 0, F.lit(2.0) * F.abs(e) / den))).alias(prefix + "SMAPE"))
    out.append(r4(F.try_divide(F.sum(k * F.abs(e)), F.sum(F.when(e.isNotNull(), k)))).alias(prefix + "WMAE"))
    return out


def accuracy(df: DataFrame, actual: str = "actual", forecast: str = "forecast_vintage", rounded: bool = True) -> DataFrame:
    """One row: N, MAE, Bias, RMSE, SMAPE, WMAE (no pairs: N = 0, metrics NULL)."""
    return pairs(df, actual, forecast).agg(*metric_aggs(rounded))


def accuracy_breakdown(df: DataFrame, rounded: bool = True) -> DataFrame:
    """Metrics per level: all, series, week, series_week; mean actual per series."""
    p = pairs(df).withColumn("year_week", iso_year_week("ds"))
    cube = p.cube("series_id", "year_week").agg(F.grouping_id().alias("_g"), *metric_aggs(rounded))
    level = (
        F.when(F.col("_g") == 3, F.lit("all"))
        .when(F.col("_g") == 1, F.lit("series"))
        .when(F.col("_g") == 2, F.lit("week"))
        .otherwise(F.lit("series_week"))
    )
    cube = cube.withColumn("level", level)
    mean_actual = (
        df.filter(F.col("actual").isNotNull() & (F.col("actual") < 1))
        .groupBy("series_id")
        .agg(F.avg("actual").alias("_ma"))
        .withColumn("level", F.lit("series"))
    )
    r4 = (lambda c: round_even(c, 4)) if rounded else (lambda c: c)
    out = cube.join(mean_actual, ["level", "series_id"], "left")
    return out.select(
        "level", "series_id", "year_week", "N", "MAE", "Bias", "RMSE", "SMAPE", "WMAE", r4(F.col("_ma")).alias("mean_actual")
    )


# Inclusive horizon bands; 'all' overlaps the others.
HORIZON_BANDS = [("1-7", 1, 7), ("8-14", 8, 14), ("15-28", 15, 28), ("29-56", 29, 56), ("57-9999", 57, 9999), ("all", 1, 9999)]


def _in_bands(df: DataFrame, bands) -> DataFrame:
    """Each row once per band that holds its ``horizon_days``: the literal bands are expanded in place, without a join."""
    lit_bands = F.array(*[F.struct(F.lit(n).alias("band"), F.lit(lo).alias("lo"), F.lit(hi).alias("hi")) for n, lo, hi in bands])
    h = F.col("horizon_days")
    return df.withColumn("_b", F.explode(F.filter(lit_bands, lambda b: (h >= b["lo"]) & (h <= b["hi"])))).withColumn("band", F.col("_b.band"))


def accuracy_by_horizon(log: DataFrame, bands=HORIZON_BANDS, min_n: int = 5, by: tuple[str, ...] = ()) -> DataFrame:
    """Metrics of logged forecasts per horizon band, for bands with at least ``min_n`` pairs.

    ``by`` adds grouping columns of the log (such as ``model_version``).
    """
    p = pairs(log.distinct(), "actual_value", "forecast_value")
    agg = _in_bands(p, bands).groupBy(*by, "band").agg(*metric_aggs(True, smape=False))
    return agg.filter(F.col("N") >= min_n)


def _misses(actual: Column, lower: Column, upper: Column) -> list[Column]:
    """Shares of actuals below, inside (ends included) and above their bounds."""
    return [
        F.avg((actual < lower).cast("double")).alias("below"),
        F.avg(((actual >= lower) & (actual <= upper)).cast("double")).alias("inside"),
        F.avg((actual > upper).cast("double")).alias("above"),
    ]


def interval_calibration_by_horizon(log: DataFrame, bounds: DataFrame, bands=HORIZON_BANDS, min_n: int = 5) -> DataFrame:
    """Whether logged intervals hold at every distance from the run: shares below, inside and above, and the mean width.

    ``bounds`` has the log's key (run_id, ds, series_id) with both bounds.
    Rows without an actual below 1 or with crossed bounds don't count, and
    neither do bands with fewer than ``min_n`` rows.
    """
    key = ["run_id", "ds", "series_id"]
    a, lo, hi = F.col("actual_value"), F.col("forecast_lower"), F.col("forecast_upper")
    # Repeated rows are dropped on the partitioning that the join needs anyway.
    scored = log.filter(a < 1).repartition(*key).distinct()
    usable = bounds.filter(lo <= hi).select(*key, lo, hi).distinct()
    agg = _in_bands(scored.join(usable, key), bands).groupBy("band").agg(F.count("*").alias("n"), *_misses(a, lo, hi), F.avg(hi - lo).alias("mean_width"))
    return agg.filter(F.col("n") >= min_n)


def interval_calibration(df: DataFrame, lower: str = "forecast_vintage_lower", upper: str = "forecast_vintage_upper") -> DataFrame:
    """Shares of actuals below, inside and above the bounds, per series and overall (series_id NULL).

    Coverage alone hides which side an interval misses on; a 90% interval
    should miss about equally often on each side.
    """
    a, lo, hi = F.col("actual"), F.col(lower), F.col(upper)
    rows = df.filter(a.isNotNull() & (a < 1) & lo.isNotNull() & hi.isNotNull())
    return rows.rollup("series_id").agg(F.count(F.lit(1)).alias("n"), *_misses(a, lo, hi))


def monthly_bias(df: DataFrame) -> DataFrame:
    """Per month: mean error over complete rows, mean actual, mean vintage (each skips its own NULLs)."""
    rows = df.filter(F.col("actual").isNull() | (F.col("actual") < 1))
    a, f = F.col("actual"), F.col("forecast_vintage")
    agg = rows.groupBy(F.date_format("ds", "yyyy-MM").alias("month")).agg(
        F.avg(F.when(a.isNotNull() & f.isNotNull(), f - a)).alias("mean_error"),
        F.avg(a).alias("mean_actual"),
        F.avg(f).alias("mean_vintage"),
    )
    return agg.filter(F.col("mean_error").isNotNull() | F.col("mean_actual").isNotNull() | F.col("mean_vintage").isNotNull())


def weekly_errors(df: DataFrame) -> DataFrame:
    """Per series and ISO week: 100 x (mean forecast - mean actual), its size, under flag."""
    p = pairs(df).withColumn("year_week", iso_year_week("ds"))
    agg = p.groupBy("series_id", "year_week").agg((F.lit(100.0) * (F.avg("_f") - F.avg("_a"))).alias("error_pp"))
    return agg.select("series_id", "year_week", "error_pp", F.abs("error_pp").alias("abs_error_pp"), (F.col("error_pp") < 0).alias("under"))


def under_streak(weekly: DataFrame) -> DataFrame:
    """Weeks, under-forecast weeks and the longest run of consecutive scored under weeks."""
    w = Window.partitionBy("series_id").orderBy("year_week")
    wu = Window.partitionBy("series_id", "under").orderBy("year_week")
    islands = weekly.withColumn("_i", F.row_number().over(w) - F.row_number().over(wu))
    runs = islands.filter("under").groupBy("series_id", "_i").agg(F.count(F.lit(1)).alias("_len"))
    longest = runs.groupBy("series_id").agg(F.max("_len").alias("longest_run"))
    counts = weekly.groupBy("series_id").agg(F.count(F.lit(1)).alias("weeks"), F.count_if("under").alias("under_weeks"))
    return counts.join(longest, "series_id", "left").select(
        "series_id", "weeks", "under_weeks", F.coalesce("longest_run", F.lit(0)).cast("bigint").alias("longest_run")
    )


def error_drift(weekly: DataFrame, method: str = "ends") -> DataFrame:
    """Worst weekly error and drift (mean of the last two minus the first two, with 4+ weeks).

    ``method='fourth_first'`` is the variant week 4 minus week 1.
    """
    w_asc = Window.partitionBy("series_id").orderBy("year_week")
    w_desc = Window.partitionBy("series_id").orderBy(F.desc("year_week"))
    r = weekly.withColumn("_a", F.row_number().over(w_asc)).withColumn("_d", F.row_number().over(w_desc))
    v = F.col("abs_error_pp")
    n = F.count(F.lit(1))
    if method == "ends":
        drift = F.when(n >= 4, F.avg(F.when(F.col("_d") <= 2, v)) - F.avg(F.when(F.col("_a") <= 2, v)))
    elif method == "fourth_first":
        drift = F.when(n >= 4, F.max(F.when(F.col("_a") == 4, v)) - F.max(F.when(F.col("_a") == 1, v)))
    else:
        raise ValueError(method)
    return r.groupBy("series_id").agg(F.max(v).alias("max_error_pp"), drift.alias("drift"))


# Grade limits in points (100 x rate).
VERDICT_LIMITS = {
    "wmae_warn": 4.0,
    "wmae_red": 5.0,
    "bias_ok_low": 0.0,
    "bias_ok_high": 2.0,
    "bias_warn_low": -2.0,
    "maxerr_warn": 5.0,
    "maxerr_red": 7.0,
    "drift_red": 1.5,
}


def series_verdicts(df: DataFrame, limits: dict | None = None) -> DataFrame:
    """Five graded signals and a verdict per series from unrounded metrics."""
    lim = {**VERDICT_LIMITS, **(limits or {})}
    per = accuracy_breakdown(df, rounded=False).filter(F.col("level") == "series").select("series_id", "WMAE", "Bias")
    weekly = weekly_errors(df)
    j = per.join(under_streak(weekly), "series_id", "left").join(error_drift(weekly), "series_id", "left")
    wm, bi = F.col("WMAE") * 100, F.col("Bias") * 100
    wmae = F.when(wm < lim["wmae_warn"], "OK").when(wm < lim["wmae_red"], "WARN").otherwise("RED")
    bias = (
        F.when((bi >= lim["bias_ok_low"]) & (bi <= lim["bias_ok_high"]), "OK")
        .when((bi >= lim["bias_warn_low"]) & (bi < lim["bias_ok_low"]), "WARN")
        .otherwise("RED")
    )
    uw, lr = F.coalesce(F.col("under_weeks"), F.lit(0)), F.coalesce(F.col("longest_run"), F.lit(0))
    under = F.when(uw <= 1, "OK").when(lr >= 2, "RED").otherwise("WARN")
    me = F.col("max_error_pp")
    maxerr = F.when(me.isNull() | (me < lim["maxerr_warn"]), "OK").when(me < lim["maxerr_red"], "WARN").otherwise("RED")
    dr = F.col("drift")
    drift = F.when(dr.isNull() | (dr <= lim["drift_red"]), "OK").otherwise("RED")
    g = j.select(
        "series_id",
        wmae.alias("wmae_grade"),
        bias.alias("bias_grade"),
        under.alias("under_grade"),
        maxerr.alias("maxerr_grade"),
        drift.alias("drift_grade"),
    )
    names = [("WMAE", "wmae_grade"), ("Under", "under_grade"), ("MaxErr", "maxerr_grade"), ("Drift", "drift_grade")]
    failed = F.concat_ws("_", *[F.when(F.col(c) == "RED", F.lit(n)) for n, c in names])
    any_red = F.lit(False)
    for _, c in names:
        any_red = any_red | (F.col(c) == "RED")
    any_warn = F.col("bias_grade") == "WARN"
    for _, c in names:
        any_warn = any_warn | (F.col(c) == "WARN")
    verdict = (
        F.when(F.col("bias_grade") == "RED", F.lit("REVISE_MODEL_Bias"))
        .when(any_red, F.concat(F.lit("REVISE_MODEL_"), failed))
        .when(any_warn, F.lit("MONITOR"))
        .otherwise(F.lit("PRODUCTION_READY"))
    )
    return g.withColumn("verdict", verdict)


def quality_flag(verdicts: DataFrame, df: DataFrame, total_prefix: str = "TOTAL") -> DataFrame:
    """RED / YELLOW / GREEN from the total series' verdicts, totals' bias and verdict counts."""
    is_total = F.col("series_id").startswith(total_prefix)
    v = F.col("verdict")
    counts = verdicts.agg(
        F.coalesce(F.bool_or(is_total & v.startswith("REVISE")), F.lit(False)).alias("_red"),
        F.coalesce(F.bool_or(is_total & (v == "MONITOR")), F.lit(False)).alias("_yellow"),
        F.count_if(v == "PRODUCTION_READY").alias("ready"),
        F.count_if(v == "MONITOR").alias("monitor"),
        F.count_if(v.startswith("REVISE")).alias("revise"),
        F.count(v).alias("evaluated"),
    )
    p = pairs(df)
    bias = p.agg(
        round_even(F.avg(F.when(is_total, F.col("_e"))), 4).alias("_tb"), round_even(F.avg("_e"), 4).alias("_ab")
    )
    out = attach(counts, bias)
    flag = F.when(F.col("_red"), "RED").when(F.col("_yellow"), "YELLOW").otherwise("GREEN")
    return out.select(
        flag.alias("flag"), F.coalesce("_tb", "_ab").alias("totals_bias"), "ready", "monitor", "revise", "evaluated"
    )


def interval_coverage(df: DataFrame, lower: str = "forecast_vintage_lower", upper: str = "forecast_vintage_upper") -> DataFrame:
    """Share of actuals inside the bounds, per series and overall (series_id NULL)."""
    a = F.col("actual")
    rows = df.filter(a.isNotNull() & (a < 1) & F.col(lower).isNotNull() & F.col(upper).isNotNull())
    inside = ((a >= F.col(lower)) & (a <= F.col(upper))).cast("double")
    return rows.rollup("series_id").agg(F.count(F.lit(1)).alias("n"), F.avg(inside).alias("coverage"))


def _side(b: Column, band: float = 0.005) -> Column:
    return F.when(b > band, "over").when(b < -band, "under").otherwise("neutral")


def compare_to_baseline(df: DataFrame, base_rate: float = 0.05) -> DataFrame:
    """Model vintage vs a flat baseline, per series and overall (series_id NULL)."""
    p = pairs(df).withColumn("_be", F.lit(base_rate) - F.col("_a"))
    agg = p.rollup("series_id").agg(
        F.avg(F.abs("_e")).alias("model_mae"),
        F.avg("_e").alias("model_bias"),
        F.avg(F.abs("_be")).alias("base_mae"),
        F.avg("_be").alias("base_bias"),
    )
    return agg.select(
        "series_id",
        "model_mae",
        "model_bias",
        "base_mae",
        "base_bias",
        (F.col("model_mae") < F.col("base_mae")).alias("model_wins"),
        (F.lit(100.0) * F.try_divide(F.col("base_mae") - F.col("model_mae"), F.col("base_mae"))).alias("gain_pct"),
        _side(F.col("model_bias")).alias("bias_side"),
    )


def compare_bias(df: DataFrame, holidays: DataFrame, days: int = 28, similar: float = 0.002) -> DataFrame:
    """Bias of the frozen vintages and of repeating last year, over the last ``days`` days, per series and overall.

    Last year is the same weekday 52 weeks earlier, and nothing on weekends, ``holidays`` and
    24 December.  Each bias has its own rows, since one may be missing where the other
    isn't.  ``less_biased`` names the one nearer to 0, or ``similar``.
    """
    rows = df.select("series_id", "ds", F.when(F.col("actual") != 1, F.col("actual")).alias("actual"), "forecast_vintage")
    before = rows.select("series_id", F.date_add("ds", 364).alias("ds"), F.col("actual").alias("last_year"))
    recent = attach(rows, rows.agg(F.max(F.when(F.col("actual").isNotNull(), F.col("ds"))).alias("_end")))
    recent = recent.filter((F.col("ds") > F.date_sub("_end", days)) & (F.col("ds") <= F.col("_end"))).join(before, ["series_id", "ds"], "left")
    errors = mask_non_working(recent, ["last_year"], holidays).select(
        "series_id", (F.col("forecast_vintage") - F.col("actual")).alias("model"), (F.col("last_year") - F.col("actual")).alias("base")
    )
    both = errors.rollup("series_id").agg(
        F.count("model").alias("n_model"), F.count("base").alias("n_base"), round_even(F.avg("model")).alias("model_bias"), round_even(F.avg("base")).alias("base_bias")
    )
    both = both.withColumn("bias_diff", round_even(F.col("model_bias") - F.col("base_bias")))
    model, base = F.abs("model_bias"), F.abs("base_bias")
    nearer = F.when((F.abs("bias_diff") < similar) | (model == base), "similar").when(model < base, "model").when(base < model, "last_year")
    return both.withColumn("less_biased", nearer)


def weekly_scorecard(df: DataFrame, base_rate: float = 0.05) -> DataFrame:
    """Winner and gain per series and ISO week; wins per series and the dominant side."""
    p = pairs(df).withColumn("_be", F.lit(base_rate) - F.col("_a")).withColumn("year_week", iso_year_week("ds"))
    wk = p.groupBy("series_id", "year_week").agg(F.avg(F.abs("_e")).alias("model_mae"), F.avg(F.abs("_be")).alias("base_mae"))
    wk = wk.withColumn("winner", F.when(F.col("model_mae") < F.col("base_mae"), "model").otherwise("baseline")).withColumn(
        "gain_pct", F.lit(100.0) * F.try_divide(F.col("base_mae") - F.col("model_mae"), F.col("base_mae"))
    )
    w = Window.partitionBy("series_id")
    wk = wk.withColumn("model_weeks", F.count_if(F.col("winner") == "model").over(w)).withColumn(
        "baseline_weeks", F.count_if(F.col("winner") == "baseline").over(w)
    )
    return wk.withColumn("dominant", F.when(F.col("model_weeks") > F.col("baseline_weeks"), "model").otherwise("baseline"))


def weekly_outlook(df: DataFrame, weeks: int = 6) -> DataFrame:
    """Mean weekday forecast per series and ISO week, from the first Monday after the last actual."""
    m = df.agg(F.next_day(F.max(F.when(F.col("actual").isNotNull(), F.col("ds"))), "Mon").alias("_start"))
    rows = attach(df.filter(F.col("forecast").isNotNull() & ~is_weekend("ds")), m)
    rows = rows.filter((F.col("ds") >= F.col("_start")) & (F.col("ds") < F.date_add("_start", 7 * weeks)))
    return rows.groupBy("series_id", iso_year_week("ds").alias("year_week")).agg(F.avg("forecast").alias("mean_forecast"))


def evaluation_rows(df: DataFrame, split=None, days: int = 30, schedules: DataFrame | None = None) -> DataFrame:
    """Rows scored by the monitor: (split - days, split], scheduled days, actual < 1, vintage present.

    Without ``split`` every row with an actual and a vintage is scored.
    """
    from ratecast.operators.panel import on_schedule, with_schedule

    out = df.filter(F.col("actual").isNotNull() & (F.col("actual") < 1) & F.col("forecast_vintage").isNotNull())
    if split is not None:
        s = F.lit(str(split)).cast("date")
        out = out.filter((F.col("ds") > F.date_sub(s, days)) & (F.col("ds") <= s))
    if schedules is not None:
        out = with_schedule(out.withColumnRenamed("series_id", "ID"), schedules).filter(on_schedule()).drop("work_days")
        out = out.withColumnRenamed("ID", "series_id")
    return out
