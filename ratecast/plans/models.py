"""Model jobs: fits, quantile forecasts, planner baselines and the many-series forecast.

Model settings per site are presets (``PRESETS``).  Penalty values are
relative weights of the scale-free ridge in ``operators.model``.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecast.functions import christmas_eve, clip, is_weekend, strip
from ratecast.operators import model, panel, publish
from ratecast.operators.features import ModelSpec
from ratecast.operators.panel import series_window
from ratecast.plans import inputs
from ratecast.session import cut_lineage, partitions_for

# Site presets: trend, seasonality, events, loss, lags and horizon of each weekly run.
PRESETS = {
    "shift_hours": ModelSpec(
        yearly_order=6, weekly_order=4, n_changepoints=12, trend_penalty=0.071, season_penalty=0.159,
        event_lower=-1, event_upper=1, loss="absolute", horizon=28, name="shift_hours",
    ),
    "area_hours": ModelSpec(
        yearly_order=6, weekly_order=4, n_changepoints=14, trend_penalty=0.455, season_penalty=0.25,
        event_lower=-1, event_upper=1, loss="huber", horizon=28, name="area_hours",
    ),
    "headcount_a": ModelSpec(
        yearly_order=25, weekly_order=15, n_changepoints=10, trend_penalty=0.5, season_penalty=1.0,
        loss="huber", n_lags=21, horizon=30, name="headcount_a",
    ),
    "headcount_b": ModelSpec(
        yearly_order=10, weekly_order=30, n_changepoints=5, trend_penalty=1.0, season_penalty=1.0,
        loss="squared", n_lags=21, lag_penalty=0.5, horizon=30, shared_seasonality=True, name="headcount_b",
    ),
    "workbook": ModelSpec(
        yearly_order=20, weekly_order=5, n_changepoints=3, trend_penalty=0.5, season_penalty=0.5,
        loss="huber", n_lags=21, horizon=365, name="workbook",
    ),
    "employee": ModelSpec(
        yearly_order=8, weekly_order=7, n_changepoints=5, trend_penalty=0.5, season_penalty=1.0,
        loss="huber", n_lags=21, horizon=30, name="employee",
    ),
    "many_series": ModelSpec(
        yearly_order=3, weekly_order=3, n_changepoints=5, trend_penalty=1.0, season_penalty=1.0,
        use_events=False, loss="squared", horizon=28, name="many_series",
    ),
}


def _last_observed(df: DataFrame, value: str = "y") -> date:
    return df.agg(F.max(F.when(F.col(value).isNotNull(), F.col("ds")))).first()[0]


def _masked_hours_panel(spark: SparkSession, data_dir: str, rows: DataFrame) -> DataFrame:
    return panel.mask_non_working(panel.densify(rows), ["y"], inputs.holidays(spark, data_dir))


def _model_table(m: model.FittedModel) -> DataFrame:
    return model.fit_summary(m).join(m.coefs.select(*m.key, "coef"), m.key)


def fit_additive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend, yearly and weekly seasonality and event effects per hours series (squared loss)."""
    spec = replace(PRESETS["shift_hours"], loss="squared")
    p = _masked_hours_panel(spark, data_dir, inputs.hours_rates(spark, data_dir))
    return _model_table(model.fit(p, spec, inputs.events(spark, data_dir)))


def fit_robust(spark: SparkSession, data_dir: str) -> DataFrame:
    """The additive fit under Huber and under absolute loss, per hours series."""
    p = _masked_hours_panel(spark, data_dir, inputs.hours_rates(spark, data_dir))
    ev = inputs.events(spark, data_dir)
    out = None
    for loss in ("huber", "absolute"):
        m = model.fit(p, replace(PRESETS["area_hours"], loss=loss), ev)
        t = _model_table(m).withColumn("loss_kind", F.lit(loss))
        out = t if out is None else out.unionByName(t)
    return out


def headcount_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headcount rates masked off schedule, on a dense calendar, with the series group."""
    from ratecast.functions import series_group

    rates_ = inputs.headcount_rates(spark, data_dir)
    dense = panel.densify(rates_, value_cols=["y", "roster"])
    masked = panel.mask_off_schedule(dense, ["y"], inputs.schedules(spark, data_dir))
    return masked.withColumn("group", series_group("ID"))


def fit_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local trend per series, seasonality and event weights shared within each schedule group."""
    p = headcount_panel(spark, data_dir)
    m = model.fit_pooled(p, replace(PRESETS["headcount_b"], n_lags=0), inputs.events(spark, data_dir), "group")
    groups = p.select("ID", "group").distinct()
    return _model_table(m).join(groups, "ID", "left")


def fit_autoregressive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direct multi-step model (21 lags, 30 steps) on the headcount panel, with its forecasts."""
    p = headcount_panel(spark, data_dir).drop("group", "roster")
    last = _last_observed(p)
    origin = date.fromordinal(last.toordinal() - 2)
    train = p.filter(F.col("ds") <= F.lit(origin))
    spec = PRESETS["headcount_a"]
    m, pred = model.forecast(train, spec, inputs.events(spark, data_dir), origin)
    summary = model.fit_summary(m)
    return pred.join(summary.select("ID", "n_obs", "n_params", "status"), "ID", "left")


def quantile_forecast(spark: SparkSession, data_dir: str, horizon: int = 28) -> DataFrame:
    """Point, 5% and 95% forecasts per hours series for the days after the panel's last date.

    Weekends and holidays count: a weekend crew works on no other day.
    """
    rates_ = inputs.hours_rates(spark, data_dir)
    p = panel.densify(rates_)
    last = rates_.agg(F.max("ds")).first()[0]
    spec = replace(PRESETS["shift_hours"], interval="pinball", loss="absolute", horizon=horizon)
    _, pred = model.forecast(p, spec, inputs.events(spark, data_dir), last)
    out = pred.select("ID", "ds", F.col("point").alias("forecast"), F.col("lower"), F.col("upper"))
    return publish.enforce_bounds(out, "forecast", "lower", "upper")


def baseline_flat(spark: SparkSession, data_dir: str, rate: float = 0.05, horizon: int = 28) -> DataFrame:
    """A planner's constant rate on working days after the panel's last date."""
    rates_ = inputs.hours_rates(spark, data_dir)
    last = rates_.agg(F.max("ds")).first()[0]
    fut = model.future_frame(rates_.select("ID").distinct(), last, horizon)
    hol = inputs.holidays(spark, data_dir).withColumn("_hol", F.lit(True))
    j = fut.join(hol, "ds", "left")
    off = is_weekend("ds") | christmas_eve("ds") | F.coalesce(F.col("_hol"), F.lit(False))
    return j.select("ID", "ds", F.when(~off, F.lit(float(rate))).alias("forecast"))


def baseline_last_year(spark: SparkSession, data_dir: str, weeks: int = 52) -> DataFrame:
    """The actual 7 x ``weeks`` days earlier (same weekday), NULL on non-working days.

    The input is dense per series, so the value a year back is a fixed-offset
    ``lag`` in the series window: no self join.
    """
    p = panel.mask_non_working(inputs.hours_panel(spark, data_dir), ["y"], inputs.holidays(spark, data_dir), flag="masked_day")
    back = F.lag("y", 7 * weeks).over(series_window())
    return p.select("ID", "ds", F.when(~F.col("masked_day"), back).alias("baseline"))


def many_series_forecast(spark: SparkSession, data_dir: str, horizon: int = 28) -> DataFrame:
    """A 28-day forecast with ordered bounds for every employee as its own series.

    Employee-days are first reduced to one value per (employee, day), so a shared code with several rows a day is one
    series of at most one row per day; every series gets a forecast.
    """
    cleaned = inputs.attendance_clean(spark, data_dir).withColumn("ID", strip("employee_code"))
    spread = cleaned.repartition(partitions_for(inputs.table(spark, data_dir, "attendance_days")), "ID", "work_day")
    # Stored once: the fit reads the series several times (scaling, features,
    # future days), and the large table is then scanned and shuffled once.
    series = cut_lineage(
        spread.groupBy("ID", "work_day").agg(F.try_divide(F.sum("absent_hours"), F.sum("total_hours")).alias("y")).withColumnRenamed("work_day", "ds")
    )
    last = series.agg(F.max("ds")).first()[0]
    spec = replace(PRESETS["many_series"], horizon=horizon)
    _, pred = model.forecast(series, spec, None, last)
    out = pred.select(
        F.col("ID").alias("employee_code"), "ds", clip("point").alias("forecast"), clip("lower").alias("lower"), clip("upper").alias("upper")
    )
    return publish.enforce_bounds(out, "forecast", "lower", "upper")


def _baseline_sql() -> tuple[str, str]:
    from ratecast.plans.rates import HOURS_DAILY_RATE_SQL
    from ratecast.plans.shaping import MASK_NON_WORKING_SQL

    flat = f"""
WITH r AS ({HOURS_DAILY_RATE_SQL}),
m AS (SELECT max(ds) AS mx FROM r),
f AS (SELECT i.ID, (m.mx + s.step * INTERVAL 1 DAY)::DATE AS ds
      FROM (SELECT DISTINCT ID FROM r) i, m, (SELECT unnest(range(1, 29)) AS step) s),
h AS (SELECT DISTINCT ds FROM event_dates WHERE region = 'R1')
SELECT ID, ds,
       CASE WHEN isodow(ds) >= 6 OR (month(ds) = 12 AND day(ds) = 24) OR ds IN (SELECT ds FROM h) THEN NULL ELSE 0.05 END AS forecast
FROM f
"""
    last_year = f"""
WITH m AS ({MASK_NON_WORKING_SQL}),
h AS (SELECT DISTINCT ds FROM event_dates WHERE region = 'R1')
SELECT m.ID, m.ds,
       CASE WHEN isodow(m.ds) >= 6 OR (month(m.ds) = 12 AND day(m.ds) = 24) OR m.ds IN (SELECT ds FROM h) THEN NULL ELSE p.y END AS baseline
FROM m LEFT JOIN m p ON p.ID = m.ID AND p.ds = m.ds - INTERVAL 364 DAY
"""
    return flat, last_year


# DuckDB SQL: the flat 5% planner baseline and the value 364 days earlier.
BASELINE_FLAT_SQL, BASELINE_LAST_YEAR_SQL = _baseline_sql()
