"""Model-selection jobs: folds, parameter search, cross-validation, backtest and ablation."""

from __future__ import annotations

import re
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecast.operators import panel, selection
from ratecast.operators.features import MAX_WEEKLY_ORDER, ModelSpec, regressor_calendar
from ratecast.plans import inputs
from ratecast.plans.models import PRESETS, headcount_panel
from ratecast.session import cut_lineage

SEARCH_SPEC = replace(PRESETS["headcount_a"], loss="squared", name="search")
CV_SPEC = replace(PRESETS["shift_hours"], loss="squared", n_lags=7, horizon=30, name="cv")
BACKTEST_SPEC = replace(PRESETS["area_hours"], name="backtest")
ABLATION_SPEC = replace(PRESETS["employee"], n_lags=0, loss="squared", event_lower=-2, event_upper=2, name="ablation")
# The configuration of the current production model, always scored beside the sample.
INCUMBENT = {"n_lags": 21, "n_changepoints": 10, "trend_penalty": 0.5, "season_penalty": 1.0, "yearly_order": 25}


def _hours_obs(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.hours_rates(spark, data_dir).filter(F.col("y").isNotNull())


def _masked_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.mask_non_working(inputs.hours_rates(spark, data_dir), ["y"], inputs.holidays(spark, data_dir))


def cv_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five 30-day holdout folds per hours series, stepped back 60 days."""
    return selection.cv_folds(_hours_obs(spark, data_dir))


def _configs(spark: SparkSession, n: int = 30, seed: int = 42) -> DataFrame:
    grid = selection.config_grid(spark)
    inc = spark.createDataFrame([(selection.config_id(INCUMBENT), *INCUMBENT.values())], grid.schema)
    return selection.sample_configs(grid, n, seed, inc)


def search_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """WMAE per headcount series and sampled configuration on the last 30 scheduled days before the split."""
    p = headcount_panel(spark, data_dir).select("ID", "ds", "y")
    return selection.search_configs(p, _configs(spark), SEARCH_SPEC, inputs.events(spark, data_dir))


def best_configs(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top configurations per series, the winner and its gain on the incumbent."""
    scores = search_configs(spark, data_dir)
    return selection.best_configs(scores, k, selection.config_id(INCUMBENT))


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit per series and fold; WMAE, MAE, bias, RMSE and N on each holdout."""
    obs = _masked_hours(spark, data_dir).filter(F.col("y").isNotNull())
    folds = selection.cv_folds(obs)
    return selection.cross_validate(obs, folds, CV_SPEC, inputs.events(spark, data_dir))


def cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold metric statistics, WMAE stability class and bias direction per series."""
    return selection.cv_summary(cross_validate(spark, data_dir))


def rolling_backtest(spark: SparkSession, data_dir: str, weeks: int = 8) -> DataFrame:
    """Eight weekly origins: train before each Monday, score that week's working days, against a flat 5%."""
    return selection.rolling_backtest(_masked_hours(spark, data_dir), BACKTEST_SPEC, inputs.events(spark, data_dir), weeks)


# ----------------------------------------------------------------------------- ablation


def _base_event(name: str) -> tuple[str, int]:
    m = re.match(r"^(.*)_(minus|plus)_(\d+)$", name)
    if not m:
        return name, 0
    k = int(m.group(3))
    return m.group(1), -k if m.group(2) == "minus" else k


def ablation_experiments(spark: SparkSession, events: DataFrame, spec: ModelSpec) -> DataFrame:
    """Nine event-set and window variants as feature masks over the union of regressors."""
    _, names = regressor_calendar(events, spec.event_lower, spec.event_upper)
    regional = {r["event"] for r in events.filter(F.col("region").isNotNull()).select("event").distinct().collect()}
    plant = {r["event"] for r in events.filter(F.col("region").isNull()).select("event").distinct().collect()}
    everything = regional | plant
    variants = [
        ("baseline", set(), 0),
        ("holidays", regional, 0),
        ("holidays_pm1", regional, 1),
        ("plant_events", plant, 0),
        ("plant_events_pm1", plant, 1),
        ("all_events", everything, 0),
        ("all_events_pm1", everything, 1),
        ("all_events_pm2", everything, 2),
        ("holidays_pm2_plant", regional | plant, 2),
    ]
    s = spec.capped()
    base_len = 2 + s.n_changepoints + 2 * s.yearly_order + 2 * min(s.weekly_order, MAX_WEEKLY_ORDER)
    rows = []
    for name, members, width in variants:
        mask = [1.0] * base_len
        for reg in names:
            ev, k = _base_event(reg)
            mask.append(1.0 if (ev in members and abs(k) <= width) else 0.0)
        rows.append((name, mask))
    return spark.createDataFrame(rows, "experiment string, mask array<double>")


def ablation_windows(spark: SparkSession, last_day, n: int = 3, days: int = 30) -> DataFrame:
    """``n`` consecutive inclusive validation windows of ``days`` ending on ``last_day``."""
    rows = []
    for i in range(n):
        end = last_day - timedelta(days=i * days)
        start = end - timedelta(days=days - 1)
        rows.append((f"w{n - i}", start, end))
    return spark.createDataFrame(rows, "window string, window_start date, window_end date")


def ablation_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment, window and shift series (and overall): MAE, bias and RMSE."""
    rates_ = inputs.employee_rates(spark, data_dir).select("ID", "ds", "y")
    # Stored, so that the attendance rows are read once and not for every step of the fits.
    weekdays = cut_lineage(rates_.filter(F.weekday("ds") < 5))
    ev = inputs.events(spark, data_dir)
    last = weekdays.agg(F.max("ds")).first()[0]
    rows = selection.ablation_rows(weekdays, ablation_experiments(spark, ev, ABLATION_SPEC), ablation_windows(spark, last))
    return selection.run_ablation(rows, ABLATION_SPEC, ev)


def run_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event-set and window variants across three validation windows."""
    return ablation_results(spark, data_dir)


def rank_experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Experiments ranked by mean window MAE against the baseline; incomplete ones last."""
    return selection.rank_experiments(ablation_results(spark, data_dir).cache())


def experiment_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean MAE per experiment and shift series, and its % change from the baseline."""
    return selection.experiment_by_series(ablation_results(spark, data_dir))
