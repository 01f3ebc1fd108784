"""Model selection and validation: folds, parameter search, cross-validation, backtests, ablation.

Every trial is a key column (config, fold, origin, experiment, window).
Panel rows are replicated only into the trials they belong to (a bounded
factor: the number of folds, origins or configurations), the fit is grouped
by (series, trial), and scoring is one aggregate of built-in metrics, so
the same scoring path serves search, cross-validation and backtests, and a
trial never sees data after its own cut-off.
"""

from __future__ import annotations

import itertools
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratecast.functions import clip, round_even
from ratecast.operators import model
from ratecast.operators.accuracy import metric_aggs
from ratecast.operators.features import ModelSpec
from ratecast.session import attach, by_group, cut_lineage, fan_out


# ----------------------------------------------------------------------------- folds


def cv_folds(obs: DataFrame, n: int = 5, holdout: int = 30, step: int = 60, gap: int = 2, min_train: int = 100, min_holdout: int = 5) -> DataFrame:
    """Per series: fold windows stepped back from its last observation, with row counts.

    For i = 0..n-1: end = last - (step i + gap); holdout (end - holdout, end];
    training ds <= end - holdout; fold = n - i.  Folds with too few rows are dropped.
    """
    o = obs.filter(F.col("y").isNotNull()).withColumn("_last", F.max("ds").over(Window.partitionBy("ID")))
    ex = o.withColumn("_i", F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
    end = F.date_sub("_last", F.col("_i") * step + gap)
    ex = ex.withColumn("_end", end).withColumn("_tend", F.date_sub("_end", holdout))
    agg = ex.groupBy("ID", "_i").agg(
        F.first("_tend").alias("train_end"),
        F.first("_end").alias("holdout_end"),
        F.count_if(F.col("ds") <= F.col("_tend")).alias("train_rows"),
        F.count_if((F.col("ds") > F.col("_tend")) & (F.col("ds") <= F.col("_end"))).alias("holdout_rows"),
    )
    agg = agg.filter((F.col("train_rows") >= min_train) & (F.col("holdout_rows") >= min_holdout))
    return agg.select(
        "ID",
        (F.lit(n) - F.col("_i")).cast("int").alias("fold"),
        "train_end",
        F.col("train_end").alias("holdout_start"),
        "holdout_end",
        "train_rows",
        "holdout_rows",
    )


def fold_rows(obs: DataFrame, folds: DataFrame) -> DataFrame:
    """Observed rows tagged with each fold they train or score (bounded by the fold count)."""
    j = obs.filter(F.col("y").isNotNull()).join(folds.select("ID", "fold", "train_end", "holdout_end"), "ID")
    role = F.when(F.col("ds") <= F.col("train_end"), "train").when(F.col("ds") <= F.col("holdout_end"), "holdout")
    return j.withColumn("role", role).filter(F.col("role").isNotNull()).drop("holdout_end")


# ----------------------------------------------------------------------------- generic trial scoring


def fit_and_predict(rows: DataFrame, spec: ModelSpec, events: DataFrame | None, trial: list[str], spec_cols: dict | None = None, mask_col: str | None = None):
    """Fit on ``role = 'train'`` rows per (ID, trial) and predict the ``holdout`` rows.

    Returns (model, predictions with y).  ``step`` counts days after each
    trial's last training day, which is where autoregressive lags are read.
    """
    key = ["ID", *trial]
    extra = [c for c in (spec_cols or {}).values() if isinstance(c, str)] + ([mask_col] if mask_col else [])
    train = rows.filter(F.col("role") == "train").select(*key, "ds", "y", *extra)
    hold = rows.filter(F.col("role") == "holdout").select(*key, "ds", "y", *extra)
    m = model.fit(train, spec, events, key, spec_cols=spec_cols, mask_col=mask_col)
    last = train.groupBy(*key).agg(F.max("ds").alias("_origin"))
    fut = hold.join(last, key).withColumn("step", F.datediff("ds", "_origin")).drop("_origin")
    pred = model.predict(m, fut.drop("y"), spec_cols=spec_cols)
    out = pred.join(hold.select(*key, "ds", "y"), [*key, "ds"])
    return m, out


def score(pred: DataFrame, by: list[str], clip_forecast: bool = True) -> DataFrame:
    """N, MAE, Bias, RMSE, WMAE per ``by`` (unrounded) over (y, point) pairs."""
    f = clip("point") if clip_forecast else F.col("point")
    p = pred.filter(F.col("y").isNotNull()).withColumn("_a", F.col("y")).withColumn("_f", f).filter(F.col("_f").isNotNull())
    p = p.withColumn("_e", F.col("_f") - F.col("_a"))
    return p.groupBy(*by).agg(*metric_aggs(rounded=False, smape=False))


# ----------------------------------------------------------------------------- parameter search

# The search grid: 4 x 3 x 3 x 3 x 3 = 324 configurations.
SEARCH_GRID = {
    "n_lags": [7, 12, 16, 21],
    "n_changepoints": [0, 5, 10],
    "trend_penalty": [0.1, 0.5, 1.0],
    "season_penalty": [0.1, 1.0, 10.0],
    "yearly_order": [6, 15, 25],
}
SHORT_NAMES = {"n_lags": "lags", "n_changepoints": "changepoints", "trend_penalty": "trend", "season_penalty": "season", "yearly_order": "yearly"}
CONFIG_SCHEMA = "config_id string, n_lags int, n_changepoints int, trend_penalty double, season_penalty double, yearly_order int"


def config_grid(spark, grid: dict = SEARCH_GRID) -> DataFrame:
    """Every combination of the grid, with a readable ``config_id``."""
    combos = [dict(zip(grid, values)) for values in itertools.product(*grid.values())]
    return spark.createDataFrame([(config_id(c), *c.values()) for c in combos], CONFIG_SCHEMA)


def config_id(config: dict) -> str:
    """A readable name, such as ``lags7_changepoints5_trend0.5_season1.0_yearly6``."""
    return "_".join(f"{SHORT_NAMES[k]}{v}" for k, v in config.items())


def sample_configs(grid: DataFrame, n: int = 30, seed: int = 42, incumbents: DataFrame | None = None) -> DataFrame:
    """``n`` configurations drawn without replacement (seeded hash order) plus the incumbents."""
    ranked = grid.withColumn("_h", F.md5(F.concat(F.lit(str(seed)), F.lit(":"), F.col("config_id"))))
    picked = ranked.orderBy("_h").limit(n).drop("_h").withColumn("incumbent", F.lit(False))
    if incumbents is not None:
        inc = incumbents.withColumn("incumbent", F.lit(True))
        picked = picked.join(inc.select("config_id"), "config_id", "left_anti").unionByName(inc)
    return picked


SPEC_COLUMNS = {k: k for k in SEARCH_GRID}


def search_configs(
    panel: DataFrame,
    configs: DataFrame,
    spec: ModelSpec,
    events: DataFrame | None,
    lag_days: int = 2,
    holdout: int = 30,
    min_train: int = 50,
    min_holdout: int = 5,
) -> DataFrame:
    """WMAE per series and configuration on (max - lag - holdout, max - lag].

    ``panel`` holds observed working-day rows (y NULL elsewhere).  A series
    without enough training or holdout rows, or a failed fit, scores NULL.
    """
    bounds = panel.agg(F.date_sub(F.max("ds"), lag_days).alias("_split"))
    obs = attach(panel.filter(F.col("y").isNotNull()), bounds)
    role = F.when(F.col("ds") <= F.date_sub("_split", holdout), "train").when(F.col("ds") <= F.col("_split"), "holdout")
    obs = obs.withColumn("role", role).filter(F.col("role").isNotNull()).drop("_split")
    counts = obs.groupBy("ID").agg(
        F.count_if(F.col("role") == "train").alias("train_rows"), F.count_if(F.col("role") == "holdout").alias("holdout_rows")
    )
    counts = cut_lineage(counts)
    eligible = counts.filter((F.col("train_rows") >= min_train) & (F.col("holdout_rows") >= min_holdout)).select("ID")
    # Spread first: each task copies its rows once per configuration.
    spread = by_group(obs.join(eligible, "ID", "left_semi"), "ID", groups=counts.count() * configs.count())
    rows = fan_out(spread, configs)
    # Lags reach as far as the holdout does; each configuration has its own number of them.
    spec = replace(spec, n_lags=max(spec.n_lags, 1), horizon=holdout)
    _, pred = fit_and_predict(rows, spec, events, ["config_id"], spec_cols=SPEC_COLUMNS)
    scores = score(pred, ["ID", "config_id"])
    grid_ids = fan_out(counts.select("ID"), configs.select("config_id", "incumbent"))
    out = grid_ids.join(scores, ["ID", "config_id"], "left")
    return out.select("ID", "config_id", "incumbent", "WMAE", "MAE", "Bias", "N")


def best_configs(scores: DataFrame, k: int = 10, default_config: str | None = None) -> DataFrame:
    """Top ``k`` configurations per series by WMAE, the winner and its gain on the incumbent.

    A series with no valid score gets ``default_config`` as its winner.
    """
    w = Window.partitionBy("ID").orderBy(F.col("WMAE").asc_nulls_last(), "config_id")
    ranked = scores.filter(F.col("WMAE").isNotNull()).withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    inc = scores.filter("incumbent").groupBy("ID").agg(F.min("WMAE").alias("incumbent_wmae"))
    out = ranked.join(inc, "ID", "left")
    gain = F.lit(100.0) * F.try_divide(F.col("incumbent_wmae") - F.col("WMAE"), F.col("incumbent_wmae"))
    out = out.select(
        "ID", "rank", "config_id", "WMAE", "MAE", "Bias", "N", (F.col("rank") == 1).alias("winner"), "incumbent_wmae",
        F.when(F.col("rank") == 1, gain).alias("gain_pct"), F.lit(False).alias("default_used"),
    )
    if default_config is not None:
        none = scores.select("ID").distinct().join(ranked.select("ID").distinct(), "ID", "left_anti")
        fallback = none.select(
            "ID", F.lit(1).alias("rank"), F.lit(default_config).alias("config_id"),
            *[F.lit(None).cast(t).alias(c) for c, t in (("WMAE", "double"), ("MAE", "double"), ("Bias", "double"), ("N", "bigint"))],
            F.lit(True).alias("winner"), F.lit(None).cast("double").alias("incumbent_wmae"), F.lit(None).cast("double").alias("gain_pct"),
            F.lit(True).alias("default_used"),
        )
        out = out.unionByName(fallback)
    return out


# ----------------------------------------------------------------------------- cross-validation


def cross_validate(obs: DataFrame, folds: DataFrame, spec: ModelSpec, events: DataFrame | None) -> DataFrame:
    """Refit per (series, fold), clip to [0, 1], score WMAE, MAE, Bias, RMSE and N; failed folds N = 0."""
    rows = fold_rows(obs, folds)
    _, pred = fit_and_predict(rows, spec, events, ["fold"])
    s = score(pred, ["ID", "fold"])
    out = folds.select("ID", "fold").join(s, ["ID", "fold"], "left")
    return out.select("ID", "fold", "WMAE", "MAE", "Bias", "RMSE", F.coalesce("N", F.lit(0)).cast("bigint").alias("N"))


def cv_summary(results: DataFrame) -> DataFrame:
    """Mean, sample std, min and max per metric and series; WMAE stability and bias direction."""
    metrics = ["WMAE", "MAE", "Bias", "RMSE"]
    ok = results.filter(F.col("N") > 0)
    long = ok.select("ID", F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in metrics])).alias("m")).select(
        "ID", "m.metric", "m.value"
    )
    stats = long.groupBy("ID", "metric").agg(
        F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"), F.min("value").alias("min"), F.max("value").alias("max"),
        F.count("value").alias("folds"),
    )
    per = stats.groupBy("ID").agg(
        F.max(F.when(F.col("metric") == "WMAE", F.lit(100.0) * F.try_divide(F.col("std"), F.col("mean")))).alias("wmae_cv_pct"),
        F.max(F.when(F.col("metric") == "Bias", F.col("mean"))).alias("_bias"),
    )
    cls = F.when(F.col("wmae_cv_pct") < 30, "stable").when(F.col("wmae_cv_pct") < 50, "moderate").otherwise("unstable")
    direction = F.when(F.col("_bias") > 0, "over").when(F.col("_bias") < 0, "under").otherwise("neutral")
    per = per.select("ID", "wmae_cv_pct", cls.alias("stability"), direction.alias("bias_direction"))
    return stats.join(per, "ID").select(
        "ID", "metric", "folds", *[round_even(F.col(c), 4).alias(c) for c in ("mean", "std", "min", "max")], "wmae_cv_pct", "stability", "bias_direction"
    )


# ----------------------------------------------------------------------------- rolling backtest


def backtest_origins(panel: DataFrame, weeks: int = 8) -> DataFrame:
    """The last ``weeks`` Mondays: the Monday of max_date's week (the one before if max_date is a Monday)."""
    m = panel.agg(F.max(F.when(F.col("y").isNotNull(), F.col("ds"))).alias("_max"))
    monday = F.date_sub("_max", F.weekday("_max"))
    last = F.when(F.weekday("_max") == 0, F.date_sub(monday, 7)).otherwise(monday)
    return m.select(F.explode(F.transform(F.sequence(F.lit(0), F.lit(weeks - 1)), lambda k: F.date_sub(last, k * 7))).alias("origin"))


def rolling_backtest(panel: DataFrame, spec: ModelSpec, events: DataFrame | None, weeks: int = 8, base_rate: float = 0.05) -> DataFrame:
    """Per origin Monday and series: model and flat-baseline MAE and bias on that week's working days.

    Training is strictly before each Monday; ``panel`` has NULL y on days not scored.
    """
    obs = fan_out(panel.filter(F.col("y").isNotNull()), backtest_origins(panel, weeks))
    role = F.when(F.col("ds") < F.col("origin"), "train").when(F.col("ds") < F.date_add("origin", 7), "holdout")
    rows = obs.withColumn("role", role).filter(F.col("role").isNotNull())
    _, pred = fit_and_predict(rows, spec, events, ["origin"])
    p = pred.withColumn("_f", clip("point")).withColumn("_e", F.col("_f") - F.col("y")).withColumn("_be", F.lit(base_rate) - F.col("y"))
    agg = p.rollup("origin", "ID").agg(
        F.count("_e").alias("N"),
        F.avg(F.abs("_e")).alias("model_mae"),
        F.avg("_e").alias("model_bias"),
        F.avg(F.abs("_be")).alias("base_mae"),
        F.avg("_be").alias("base_bias"),
    )
    agg = agg.filter(F.col("origin").isNotNull() | F.col("ID").isNull())
    return agg.withColumn("model_wins", F.col("model_mae") < F.col("base_mae"))


# ----------------------------------------------------------------------------- ablation


def ablation_rows(panel: DataFrame, experiments: DataFrame, windows: DataFrame) -> DataFrame:
    """Rows tagged per (experiment, window): training before the window, scoring inside it (inclusive)."""
    obs = panel.filter(F.col("y").isNotNull())
    j = fan_out(obs, fan_out(experiments, windows))
    role = F.when(F.col("ds") < F.col("window_start"), "train").when(F.col("ds") <= F.col("window_end"), "holdout")
    return j.withColumn("role", role).filter(F.col("role").isNotNull())


def run_ablation(rows: DataFrame, spec: ModelSpec, events: DataFrame | None) -> DataFrame:
    """MAE, bias and RMSE per experiment, window and series, plus the overall row (ID NULL).

    Each experiment's feature mask switches its event regressors on; a failed
    fit is kept as a row with its status and NULL metrics.
    """
    m, pred = fit_and_predict(rows, spec, events, ["experiment", "window"], mask_col="mask")
    p = pred.withColumn("_f", clip("point")).withColumn("_e", F.col("_f") - F.col("y"))
    agg = p.rollup("experiment", "window", "ID").agg(
        F.count("_e").alias("N"), F.avg(F.abs("_e")).alias("MAE"), F.avg("_e").alias("Bias"), F.sqrt(F.avg(F.col("_e") ** 2)).alias("RMSE")
    )
    agg = agg.filter(F.col("window").isNotNull())
    status = m.coefs.groupBy("experiment", "window").agg(
        F.count_if(F.col("status").startswith("failed")).alias("failed_fits"), F.first(F.when(F.col("status").startswith("failed"), F.col("status")), ignorenulls=True).alias("error")
    )
    trials = rows.select("experiment", "window").distinct()
    overall = trials.join(agg.filter(F.col("ID").isNull()), ["experiment", "window"], "left").withColumn("ID", F.lit(None).cast("string"))
    per = agg.filter(F.col("ID").isNotNull())
    both = overall.select(per.columns).unionByName(per)
    return both.join(status, ["experiment", "window"], "left")


def rank_experiments(results: DataFrame, baseline: str = "baseline", n_windows: int | None = None) -> DataFrame:
    """Mean window metrics per experiment, difference and % from the baseline, rank; incomplete last."""
    overall = results.filter(F.col("ID").isNull())
    ok = F.col("MAE").isNotNull()
    agg = overall.groupBy("experiment").agg(
        F.avg(F.when(ok, F.col("MAE"))).alias("MAE"),
        F.avg(F.when(ok, F.col("Bias"))).alias("Bias"),
        F.avg(F.when(ok, F.col("RMSE"))).alias("RMSE"),
        F.count_if(ok).alias("n_windows"),
        F.count(F.lit(1)).alias("windows"),
    )
    expected = F.max("windows").over(Window.partitionBy()) if n_windows is None else F.lit(n_windows)
    agg = agg.withColumn("complete", F.col("n_windows") == expected)
    # One row even without a baseline; the differences are then NULL.
    base = agg.agg(F.max(F.when(F.col("experiment") == baseline, F.col("MAE"))).alias("_bmae"))
    j = attach(agg, base)
    j = j.withColumn("mae_diff", F.col("MAE") - F.col("_bmae")).withColumn(
        "mae_pct", F.lit(100.0) * F.try_divide(F.col("MAE") - F.col("_bmae"), F.col("_bmae"))
    )
    # One row per experiment here, so a window over all rows is small.  MAE is
    # compared at 12 decimals: equal scores that differ only by summation
    # order tie and fall to the experiment name.
    w = Window.orderBy(F.col("complete").desc(), F.round("MAE", 12).asc_nulls_last(), "experiment")
    j = j.withColumn("rank", F.row_number().over(w))
    return j.withColumn("winner", F.col("rank") == 1).drop("_bmae", "windows")


def experiment_by_series(results: DataFrame, baseline: str = "baseline") -> DataFrame:
    """Mean MAE per experiment and series and its % change from the baseline experiment."""
    per = results.filter(F.col("ID").isNotNull()).groupBy("experiment", "ID").agg(F.avg("MAE").alias("mean_mae"))
    base = per.filter(F.col("experiment") == baseline).select("ID", F.col("mean_mae").alias("_b"))
    j = per.join(base, "ID", "left")
    return j.select("experiment", "ID", "mean_mae", (F.lit(100.0) * F.try_divide(F.col("mean_mae") - F.col("_b"), F.col("_b"))).alias("pct_change"))
