"""Accuracy and monitoring jobs over the published table and the forecast log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratecast.operators import accuracy, ledger
from ratecast.plans import inputs


def accuracy_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE, bias, RMSE, SMAPE, WMAE and pair count of frozen vintages against actuals."""
    return accuracy.accuracy(inputs.published(spark, data_dir))


def accuracy_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same metrics overall, per series, per ISO week and per week and series."""
    return accuracy.accuracy_breakdown(inputs.published(spark, data_dir))


def accuracy_by_horizon(spark: SparkSession, data_dir: str, min_n: int = 5) -> DataFrame:
    """Logged forecast accuracy by horizon band (bands with at least ``min_n`` pairs)."""
    return accuracy.accuracy_by_horizon(inputs.forecast_log(spark, data_dir), min_n=min_n)


def accuracy_by_model_version(spark: SparkSession, data_dir: str, min_n: int = 5) -> DataFrame:
    """Logged forecast accuracy per model version and horizon band (bands with at least ``min_n`` pairs).

    Tells whether a new model version forecast better than the one it
    replaced, at each distance from the run.
    """
    return accuracy.accuracy_by_horizon(inputs.forecast_log(spark, data_dir), min_n=min_n, by=("model_version",))


def interval_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shares of actuals below, inside and above the frozen vintage bounds, per series and overall."""
    return accuracy.interval_calibration(inputs.published(spark, data_dir))


def interval_calibration_by_horizon(spark: SparkSession, data_dir: str, min_n: int = 5) -> DataFrame:
    """Whether the logged 90% intervals hold at every distance from the run (bands with at least ``min_n`` rows)."""
    return accuracy.interval_calibration_by_horizon(inputs.forecast_log(spark, data_dir), inputs.forecast_log_bounds(spark, data_dir), min_n=min_n)


def series_forecast_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each weekly run moved the forecast for a day that the run before it had logged."""
    return ledger.forecast_changes(inputs.forecast_log(spark, data_dir))


def compare_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the model was less biased than repeating last year, over the last 28 days, per series and overall."""
    return accuracy.compare_bias(inputs.published(spark, data_dir), inputs.holidays(spark, data_dir))


def monthly_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean error, mean actual and mean vintage per month."""
    return accuracy.monthly_bias(inputs.published(spark, data_dir))


def weekly_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly mean-forecast minus mean-actual error per series, in points."""
    return accuracy.weekly_errors(inputs.published(spark, data_dir))


def under_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored weeks, under-forecast weeks and the longest under-forecast run per series."""
    return accuracy.under_streak(accuracy.weekly_errors(inputs.published(spark, data_dir)))


def error_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Worst weekly error and late-minus-early drift per series."""
    return accuracy.error_drift(accuracy.weekly_errors(inputs.published(spark, data_dir)))


def series_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Graded signals and a verdict per series."""
    return accuracy.series_verdicts(inputs.published(spark, data_dir))


def quality_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """RED / YELLOW / GREEN run flag from the total series' verdicts."""
    pub = inputs.published(spark, data_dir)
    return accuracy.quality_flag(accuracy.series_verdicts(pub), pub)


def interval_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of actuals inside the frozen vintage bounds, per series and overall."""
    return accuracy.interval_coverage(inputs.published(spark, data_dir))


def compare_to_baseline(spark: SparkSession, data_dir: str, base_rate: float = 0.05) -> DataFrame:
    """Model vintage against a flat baseline rate, per series and overall."""
    return accuracy.compare_to_baseline(inputs.published(spark, data_dir), base_rate)


def weekly_scorecard(spark: SparkSession, data_dir: str, base_rate: float = 0.05) -> DataFrame:
    """Winner per ISO week and series against the flat baseline, with the dominant side."""
    return accuracy.weekly_scorecard(inputs.published(spark, data_dir), base_rate)


def weekly_outlook(spark: SparkSession, data_dir: str, weeks: int = 6) -> DataFrame:
    """Mean weekday forecast per series and ISO week for the weeks after the last actual."""
    return accuracy.weekly_outlook(inputs.published(spark, data_dir), weeks)


# DuckDB SQL of what the overall accuracy computes, used by the tests.
ACCURACY_OVERALL_SQL = """
WITH p AS (
  SELECT actual AS a, forecast_vintage AS f, forecast_vintage - actual AS e
  FROM published_forecast
  WHERE actual IS NOT NULL AND forecast_vintage IS NOT NULL AND actual < 1
)
SELECT count(e) AS N,
       round_even(round(avg(abs(e)) * 10000, 6), 0) / 10000 AS MAE,
       round_even(round(avg(e) * 10000, 6), 0) / 10000 AS Bias,
       round_even(round(sqrt(avg(e * e)) * 10000, 6), 0) / 10000 AS RMSE,
       round_even(round(100 * avg(CASE WHEN abs(a) + abs(f) <> 0 THEN 2 * abs(e) / (abs(a) + abs(f)) END) * 100, 6), 0) / 100 AS SMAPE,
       round_even(round(sum(CASE WHEN f < a THEN 2 ELSE 1 END * abs(e)) / sum(CASE WHEN f < a THEN 2 ELSE 1 END) * 10000, 6), 0) / 10000 AS WMAE
FROM p
"""

# Pairs of the published table (actual below 1, both values present) with ISO week labels.
_PAIRS = """
  SELECT ds, series_id, actual AS a, forecast_vintage AS f, forecast_vintage - actual AS e,
         strftime(ds, '%G-W%V') AS year_week
  FROM published_forecast
  WHERE actual IS NOT NULL AND forecast_vintage IS NOT NULL AND actual < 1
"""


# Metrics at every grain (all, series, ISO week, series and week), rounded as published or not.
def _breakdown_sql(rounded: bool = True) -> str:
    def r(expr: str, digits: int = 4) -> str:
        scale = 10**digits
        return f"round_even(round({expr} * {scale}, 6), 0) / {scale}" if rounded else expr

    return f"""
WITH p AS ({_PAIRS}),
m AS (
  SELECT grouping(series_id) AS gs, grouping(year_week) AS gw, series_id, year_week, count(e) AS N,
         {r("avg(abs(e))")} AS MAE,
         {r("avg(e)")} AS Bias,
         {r("sqrt(avg(e * e))")} AS RMSE,
         {r("100 * avg(CASE WHEN abs(a) + abs(f) <> 0 THEN 2 * abs(e) / (abs(a) + abs(f)) END)", 2)} AS SMAPE,
         {r("sum(CASE WHEN f < a THEN 2 ELSE 1 END * abs(e)) / sum(CASE WHEN f < a THEN 2 ELSE 1 END)")} AS WMAE
  FROM p GROUP BY GROUPING SETS ((), (series_id), (year_week), (series_id, year_week))
),
ma AS (SELECT series_id, {r("avg(actual)")} AS mean_actual FROM published_forecast WHERE actual < 1 GROUP BY series_id)
SELECT CASE WHEN gs = 1 AND gw = 1 THEN 'all' WHEN gw = 1 THEN 'series' WHEN gs = 1 THEN 'week' ELSE 'series_week' END AS level,
       m.series_id, m.year_week, N, MAE, Bias, RMSE, SMAPE, WMAE,
       CASE WHEN gs = 0 AND gw = 1 THEN ma.mean_actual END AS mean_actual
FROM m LEFT JOIN ma ON m.series_id = ma.series_id
"""


ACCURACY_BREAKDOWN_SQL = _breakdown_sql()
ACCURACY_BREAKDOWN_UNROUNDED_SQL = _breakdown_sql(rounded=False)

ACCURACY_BY_HORIZON_SQL = """
WITH l AS (SELECT DISTINCT * FROM forecast_log),
p AS (
  SELECT horizon_days AS h, forecast_value - actual_value AS e, actual_value AS a, forecast_value AS f
  FROM l WHERE forecast_value IS NOT NULL AND actual_value IS NOT NULL AND actual_value < 1
),
b(band, lo, hi) AS (VALUES ('1-7', 1, 7), ('8-14', 8, 14), ('15-28', 15, 28), ('29-56', 29, 56), ('57-9999', 57, 9999), ('all', 1, 9999))
SELECT band, count(e) AS N,
       round_even(round(avg(abs(e)) * 10000, 6), 0) / 10000 AS MAE,
       round_even(round(avg(e) * 10000, 6), 0) / 10000 AS Bias,
       round_even(round(sqrt(avg(e * e)) * 10000, 6), 0) / 10000 AS RMSE,
       round_even(round(sum(CASE WHEN f < a THEN 2 ELSE 1 END * abs(e)) / sum(CASE WHEN f < a THEN 2 ELSE 1 END) * 10000, 6), 0) / 10000 AS WMAE
FROM p JOIN b ON p.h BETWEEN b.lo AND b.hi
GROUP BY band HAVING count(e) >= 5
"""

MONTHLY_BIAS_SQL = """
SELECT strftime(ds, '%Y-%m') AS month,
       avg(CASE WHEN actual IS NOT NULL AND forecast_vintage IS NOT NULL THEN forecast_vintage - actual END) AS mean_error,
       avg(actual) AS mean_actual, avg(forecast_vintage) AS mean_vintage
FROM published_forecast
WHERE actual IS NULL OR actual < 1
GROUP BY 1
HAVING mean_error IS NOT NULL OR mean_actual IS NOT NULL OR mean_vintage IS NOT NULL
"""

WEEKLY_ERRORS_SQL = f"""
WITH p AS ({_PAIRS})
SELECT series_id, year_week, 100 * (avg(f) - avg(a)) AS error_pp, abs(100 * (avg(f) - avg(a))) AS abs_error_pp,
       100 * (avg(f) - avg(a)) < 0 AS under
FROM p GROUP BY series_id, year_week
"""

UNDER_STREAK_SQL = f"""
WITH w AS ({WEEKLY_ERRORS_SQL}),
i AS (
  SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY year_week)
          - row_number() OVER (PARTITION BY series_id, under ORDER BY year_week) AS island
  FROM w
),
runs AS (SELECT series_id, island, count(*) AS len FROM i WHERE under GROUP BY series_id, island)
SELECT w.series_id, count(*) AS weeks, count(*) FILTER (WHERE under) AS under_weeks,
       coalesce((SELECT max(len) FROM runs r WHERE r.series_id = w.series_id), 0) AS longest_run
FROM w GROUP BY w.series_id
"""

ERROR_DRIFT_SQL = f"""
WITH w AS ({WEEKLY_ERRORS_SQL}),
r AS (
  SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY year_week) AS ra,
            row_number() OVER (PARTITION BY series_id ORDER BY year_week DESC) AS rd
  FROM w
)
SELECT series_id, max(abs_error_pp) AS max_error_pp,
       CASE WHEN count(*) >= 4 THEN avg(abs_error_pp) FILTER (WHERE rd <= 2) - avg(abs_error_pp) FILTER (WHERE ra <= 2) END AS drift
FROM r GROUP BY series_id
"""

INTERVAL_COVERAGE_SQL = """
WITH r AS (
  SELECT series_id, CASE WHEN actual BETWEEN forecast_vintage_lower AND forecast_vintage_upper THEN 1.0 ELSE 0.0 END AS inside
  FROM published_forecast
  WHERE actual < 1 AND actual IS NOT NULL AND forecast_vintage_lower IS NOT NULL AND forecast_vintage_upper IS NOT NULL
)
SELECT series_id, count(*) AS n, avg(inside) AS coverage FROM r GROUP BY ROLLUP (series_id)
"""

COMPARE_TO_BASELINE_SQL = f"""
WITH p AS ({_PAIRS}),
g AS (
  SELECT series_id, avg(abs(e)) AS model_mae, avg(e) AS model_bias, avg(abs(0.05 - a)) AS base_mae, avg(0.05 - a) AS base_bias
  FROM p GROUP BY ROLLUP (series_id)
)
SELECT series_id, model_mae, model_bias, base_mae, base_bias, model_mae < base_mae AS model_wins,
       CASE WHEN base_mae <> 0 THEN 100 * (base_mae - model_mae) / base_mae END AS gain_pct,
       CASE WHEN model_bias > 0.005 THEN 'over' WHEN model_bias < -0.005 THEN 'under' ELSE 'neutral' END AS bias_side
FROM g
"""

WEEKLY_SCORECARD_SQL = f"""
WITH p AS ({_PAIRS}),
w AS (
  SELECT series_id, year_week, avg(abs(e)) AS model_mae, avg(abs(0.05 - a)) AS base_mae FROM p GROUP BY series_id, year_week
),
s AS (
  SELECT *, CASE WHEN model_mae < base_mae THEN 'model' ELSE 'baseline' END AS winner,
         CASE WHEN base_mae <> 0 THEN 100 * (base_mae - model_mae) / base_mae END AS gain_pct
  FROM w
)
SELECT s.*, count(*) FILTER (WHERE winner = 'model') OVER (PARTITION BY series_id) AS model_weeks,
       count(*) FILTER (WHERE winner = 'baseline') OVER (PARTITION BY series_id) AS baseline_weeks,
       CASE WHEN count(*) FILTER (WHERE winner = 'model') OVER (PARTITION BY series_id)
               > count(*) FILTER (WHERE winner = 'baseline') OVER (PARTITION BY series_id) THEN 'model' ELSE 'baseline' END AS dominant
FROM s
"""

# Bias of the vintages and of last year's actuals over the last 28 days.
COMPARE_BIAS_SQL = """
WITH p AS (SELECT series_id, ds, CASE WHEN actual <> 1 THEN actual END AS a, forecast_vintage AS v FROM published_forecast),
r AS (
  SELECT p.series_id, p.v - p.a AS m,
         CASE WHEN isodow(p.ds) <= 5 AND strftime(p.ds, '%m-%d') <> '12-24'
                   AND p.ds NOT IN (SELECT ds FROM event_dates WHERE region = 'R1') THEN y.a END - p.a AS b
  FROM p LEFT JOIN p AS y ON y.series_id = p.series_id AND y.ds = p.ds - 364
  WHERE p.ds > (SELECT max(ds) FROM p WHERE a IS NOT NULL) - 28 AND p.ds <= (SELECT max(ds) FROM p WHERE a IS NOT NULL)
),
g AS (
  SELECT series_id, count(m) AS n_model, count(b) AS n_base,
         round_even(round(avg(m) * 10000, 6), 0) / 10000 AS model_bias, round_even(round(avg(b) * 10000, 6), 0) / 10000 AS base_bias
  FROM r GROUP BY ROLLUP (series_id)
),
d AS (SELECT *, round_even(round((model_bias - base_bias) * 10000, 6), 0) / 10000 AS bias_diff FROM g)
SELECT *, CASE WHEN abs(bias_diff) < 0.002 OR abs(model_bias) = abs(base_bias) THEN 'similar'
               WHEN abs(model_bias) < abs(base_bias) THEN 'model' WHEN abs(base_bias) < abs(model_bias) THEN 'last_year' END AS less_biased
FROM d
"""

WEEKLY_OUTLOOK_SQL = """
WITH m AS (SELECT max(ds) FILTER (WHERE actual IS NOT NULL) AS mx FROM published_forecast),
s AS (SELECT mx + (7 - (isodow(mx) - 1)) * INTERVAL 1 DAY AS start FROM m)
SELECT series_id, strftime(ds, '%G-W%V') AS year_week, avg(forecast) AS mean_forecast
FROM published_forecast, s
WHERE forecast IS NOT NULL AND isodow(ds) <= 5 AND ds >= start AND ds < start + INTERVAL 42 DAY
GROUP BY 1, 2
"""

# Graded accuracy signals and one verdict per series (errors in points).
SERIES_VERDICTS_SQL = f"""
WITH p AS ({_PAIRS}),
s AS (
  SELECT series_id, 100 * sum(CASE WHEN f < a THEN 2 ELSE 1 END * abs(e)) / sum(CASE WHEN f < a THEN 2 ELSE 1 END) AS wmae,
         100 * avg(e) AS bias
  FROM p GROUP BY series_id
),
u AS ({UNDER_STREAK_SQL}),
d AS ({ERROR_DRIFT_SQL}),
g AS (
  SELECT s.series_id,
         CASE WHEN wmae < 4 THEN 'OK' WHEN wmae < 5 THEN 'WARN' ELSE 'RED' END AS wmae_grade,
         CASE WHEN bias >= 0 AND bias <= 2 THEN 'OK' WHEN bias >= -2 AND bias < 0 THEN 'WARN' ELSE 'RED' END AS bias_grade,
         CASE WHEN u.under_weeks <= 1 THEN 'OK' WHEN u.longest_run >= 2 THEN 'RED' ELSE 'WARN' END AS under_grade,
         CASE WHEN d.max_error_pp IS NULL OR d.max_error_pp < 5 THEN 'OK' WHEN d.max_error_pp < 7 THEN 'WARN' ELSE 'RED' END AS maxerr_grade,
         CASE WHEN d.drift IS NULL OR d.drift <= 1.5 THEN 'OK' ELSE 'RED' END AS drift_grade
  FROM s JOIN u ON u.series_id = s.series_id JOIN d ON d.series_id = s.series_id
)
SELECT *,
       CASE WHEN bias_grade = 'RED' THEN 'REVISE_MODEL_Bias'
            WHEN 'RED' IN (wmae_grade, under_grade, maxerr_grade, drift_grade)
              THEN 'REVISE_MODEL_' || concat_ws('_', CASE WHEN wmae_grade = 'RED' THEN 'WMAE' END, CASE WHEN under_grade = 'RED' THEN 'Under' END,
                                                CASE WHEN maxerr_grade = 'RED' THEN 'MaxErr' END, CASE WHEN drift_grade = 'RED' THEN 'Drift' END)
            WHEN 'WARN' IN (wmae_grade, bias_grade, under_grade, maxerr_grade, drift_grade) THEN 'MONITOR'
            ELSE 'PRODUCTION_READY' END AS verdict
FROM g
"""

# The run flag from the total series' verdicts, with the totals' bias and verdict counts.
QUALITY_FLAG_SQL = f"""
WITH v AS ({SERIES_VERDICTS_SQL}),
p AS ({_PAIRS}),
b AS (
  SELECT round_even(round(avg(e) FILTER (WHERE starts_with(series_id, 'TOTAL')) * 10000, 6), 0) / 10000 AS tb,
         round_even(round(avg(e) * 10000, 6), 0) / 10000 AS ab
  FROM p
)
SELECT CASE WHEN count(*) FILTER (WHERE starts_with(series_id, 'TOTAL') AND starts_with(verdict, 'REVISE')) > 0 THEN 'RED'
            WHEN count(*) FILTER (WHERE starts_with(series_id, 'TOTAL') AND verdict = 'MONITOR') > 0 THEN 'YELLOW'
            ELSE 'GREEN' END AS flag,
       coalesce(any_value(b.tb), any_value(b.ab)) AS totals_bias,
       count(*) FILTER (WHERE verdict = 'PRODUCTION_READY') AS ready,
       count(*) FILTER (WHERE verdict = 'MONITOR') AS monitor,
       count(*) FILTER (WHERE starts_with(verdict, 'REVISE')) AS revise,
       count(verdict) AS evaluated
FROM b LEFT JOIN v ON TRUE
"""

ACCURACY_BY_MODEL_VERSION_SQL = """
WITH l AS (SELECT DISTINCT * FROM forecast_log),
p AS (
  SELECT model_version, horizon_days AS h, forecast_value - actual_value AS e, actual_value AS a, forecast_value AS f
  FROM l WHERE forecast_value IS NOT NULL AND actual_value IS NOT NULL AND actual_value < 1
),
b(band, lo, hi) AS (VALUES ('1-7', 1, 7), ('8-14', 8, 14), ('15-28', 15, 28), ('29-56', 29, 56), ('57-9999', 57, 9999), ('all', 1, 9999))
SELECT model_version, band, count(e) AS N,
       round_even(round(avg(abs(e)) * 10000, 6), 0) / 10000 AS MAE,
       round_even(round(avg(e) * 10000, 6), 0) / 10000 AS Bias,
       round_even(round(sqrt(avg(e * e)) * 10000, 6), 0) / 10000 AS RMSE,
       round_even(round(sum(CASE WHEN f < a THEN 2 ELSE 1 END * abs(e)) / sum(CASE WHEN f < a THEN 2 ELSE 1 END) * 10000, 6), 0) / 10000 AS WMAE
FROM p JOIN b ON p.h BETWEEN b.lo AND b.hi
GROUP BY model_version, band HAVING count(e) >= 5
"""

INTERVAL_CALIBRATION_SQL = """
WITH r AS (
  SELECT series_id, actual AS a, forecast_vintage_lower AS lo, forecast_vintage_upper AS hi
  FROM published_forecast
  WHERE actual < 1 AND actual IS NOT NULL AND forecast_vintage_lower IS NOT NULL AND forecast_vintage_upper IS NOT NULL
)
SELECT series_id, count(*) AS n,
       avg(CASE WHEN a < lo THEN 1.0 ELSE 0.0 END) AS below,
       avg(CASE WHEN a >= lo AND a <= hi THEN 1.0 ELSE 0.0 END) AS inside,
       avg(CASE WHEN a > hi THEN 1.0 ELSE 0.0 END) AS above
FROM r GROUP BY ROLLUP (series_id)
"""

INTERVAL_CALIBRATION_BY_HORIZON_SQL = """
WITH r AS (
  SELECT l.horizon_days AS h, l.actual_value AS a, b.forecast_lower AS lo, b.forecast_upper AS hi
  FROM (SELECT DISTINCT * FROM forecast_log) l
  JOIN (SELECT DISTINCT * FROM forecast_log_bounds) b USING (run_id, ds, series_id)
  WHERE l.actual_value < 1 AND b.forecast_lower <= b.forecast_upper
),
bands(band, first_day, last_day) AS (VALUES ('1-7', 1, 7), ('8-14', 8, 14), ('15-28', 15, 28), ('29-56', 29, 56), ('57-9999', 57, 9999), ('all', 1, 9999))
SELECT band, count(*) AS n,
       avg(CASE WHEN a < lo THEN 1.0 ELSE 0.0 END) AS below,
       avg(CASE WHEN a BETWEEN lo AND hi THEN 1.0 ELSE 0.0 END) AS inside,
       avg(CASE WHEN a > hi THEN 1.0 ELSE 0.0 END) AS above,
       avg(hi - lo) AS mean_width
FROM r JOIN bands ON h BETWEEN first_day AND last_day
GROUP BY band HAVING count(*) >= 5
"""

SERIES_FORECAST_DRIFT_SQL = """
WITH l AS (
  SELECT series_id, ds, run_id, run_date, horizon_days, forecast_value,
         lag(forecast_value) OVER (PARTITION BY series_id, ds ORDER BY run_date, run_id) AS previous_value
  FROM (SELECT DISTINCT * FROM forecast_log)
)
SELECT *, forecast_value - previous_value AS change FROM l
"""
