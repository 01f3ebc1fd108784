"""Series diagnostics jobs over the hours rate panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratecast.operators import diagnostics as dg
from ratecast.operators import panel
from ratecast.plans import inputs


def _obs(spark: SparkSession, data_dir: str) -> DataFrame:
    return dg.observations(inputs.hours_rates(spark, data_dir), weekdays_only=True)


def describe_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moments, quartiles and missing shares per series of the dense hours panel."""
    return dg.describe_series(inputs.hours_panel(spark, data_dir))


def rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 30-observation mean per series (NULL with fewer than 10)."""
    return dg.rolling_mean(_obs(spark, data_dir))


def rate_histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Equal-width histogram of each series' observed rates."""
    return dg.histogram(dg.observations(inputs.hours_rates(spark, data_dir), weekdays_only=False), bins)


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, fences, whiskers and outliers per series and weekday."""
    return dg.weekday_profile(dg.observations(inputs.hours_rates(spark, data_dir), weekdays_only=False))


def acf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Autocorrelation with Bartlett bands per series."""
    return dg.acf(_obs(spark, data_dir))


def pacf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partial autocorrelation, significance and the suggested number of lags per series."""
    return dg.pacf(_obs(spark, data_dir))


def adf_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Augmented Dickey-Fuller test per series."""
    return dg.adf_test(_obs(spark, data_dir))


def kpss_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPSS test around a linear trend per series."""
    return dg.kpss_test(_obs(spark, data_dir))


def stationarity_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stationary, non-stationary or mixed per series."""
    obs = _obs(spark, data_dir)
    return dg.stationarity_verdict(dg.adf_test(obs), dg.kpss_test(obs))


def stl_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return dg.stl_decompose(panel.resample_daily(inputs.hours_rates(spark, data_dir)))


def stl_decompose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend, seasonal and residual per series and day, with the series' variance shares."""
    comp = stl_components(spark, data_dir)
    return comp.join(dg.variance_shares(comp), "ID", "left")


def forecastability(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 0-5 score and a good / moderate / poor grade per series."""
    obs = _obs(spark, data_dir)
    comp = stl_components(spark, data_dir)
    return dg.forecastability(
        dg.adf_test(obs), dg.kpss_test(obs), dg.acf(obs, 1), dg.variance_shares(comp), dg.describe_series(obs)
    ).select("ID", "adf_p", "kpss_p", "acf1", "seasonal_share_pct", "variability", "score", "forecastability")




# DuckDB SQL of what these jobs compute, used by the tests.
def _with_rates(body: str) -> str:
    from ratecast.plans.rates import HOURS_DAILY_RATE_SQL

    return f"WITH r AS ({HOURS_DAILY_RATE_SQL}),\n" + body


DESCRIBE_SERIES_SQL = _with_rates("""
b AS (SELECT min(ds) AS lo, max(ds) AS hi FROM r),
g AS (SELECT i.ID, unnest(generate_series(b.lo, b.hi, INTERVAL 1 DAY))::DATE AS ds FROM (SELECT DISTINCT ID FROM r) i, b),
d AS (SELECT g.ID, g.ds, r.y FROM g LEFT JOIN r ON g.ID = r.ID AND g.ds = r.ds)
SELECT ID, count(y) AS n, count(*) - count(y) AS missing, 100.0 * (count(*) - count(y)) / count(*) AS missing_pct,
       avg(y) AS mean, quantile_cont(y, 0.5) AS median, stddev_samp(y) AS std, min(y) AS min, max(y) AS max,
       CASE WHEN count(y) >= 3 THEN skewness(y) END AS skew, CASE WHEN count(y) >= 4 THEN kurtosis(y) END AS kurtosis,
       quantile_cont(y, 0.75) - quantile_cont(y, 0.25) AS iqr,
       CASE WHEN avg(y) <> 0 THEN 100 * stddev_samp(y) / avg(y) END AS cv_pct
FROM d GROUP BY ID
""")

ROLLING_MEAN_SQL = _with_rates("""
o AS (SELECT ID, ds, y FROM r WHERE y IS NOT NULL AND isodow(ds) <= 5)
SELECT ID, ds, CASE WHEN count(y) OVER w >= 10 THEN avg(y) OVER w END AS rolling_mean
FROM o WINDOW w AS (PARTITION BY ID ORDER BY ds ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
""")

RATE_HISTOGRAM_SQL = _with_rates("""
o AS (SELECT ID, y FROM r WHERE y IS NOT NULL),
m AS (SELECT ID, min(y) AS lo, max(y) AS hi FROM o GROUP BY ID),
b AS (
  SELECT o.ID, lo, hi, CASE WHEN hi = lo THEN 1 ELSE least(greatest(floor((y - lo) / ((hi - lo) / 50))::INT + 1, 1), 50) END AS bin
  FROM o JOIN m USING (ID)
)
SELECT ID, bin, lo + (bin - 1) * (hi - lo) / 50 AS lower, lo + bin * (hi - lo) / 50 AS upper, count(*) AS count
FROM b GROUP BY ID, bin, lo, hi
""")

WEEKDAY_PROFILE_SQL = _with_rates("""
o AS (SELECT ID, isodow(ds) - 1 AS weekday, y FROM r WHERE y IS NOT NULL),
q AS (SELECT ID, weekday, quantile_cont(y, 0.25) AS q1, quantile_cont(y, 0.5) AS median, quantile_cont(y, 0.75) AS q3 FROM o GROUP BY 1, 2)
SELECT q.ID, q.weekday, q1, median, q3,
       min(y) FILTER (WHERE y BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)) AS whisker_low,
       max(y) FILTER (WHERE y BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)) AS whisker_high,
       count(*) FILTER (WHERE NOT (y BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1))) AS outliers
FROM q JOIN o ON q.ID = o.ID AND q.weekday = o.weekday
GROUP BY q.ID, q.weekday, q1, median, q3
""")

PROFILE_PANEL_SQL = _with_rates("""
b AS (SELECT min(ds) AS lo, max(ds) AS hi FROM r),
g AS (SELECT i.ID, unnest(generate_series(b.lo, b.hi, INTERVAL 1 DAY))::DATE AS ds FROM (SELECT DISTINCT ID FROM r) i, b),
d AS (SELECT g.ID, g.ds, r.y FROM g LEFT JOIN r ON g.ID = r.ID AND g.ds = r.ds)
SELECT ID, count(*) AS calendar_days, count(*) FILTER (WHERE isodow(ds) <= 5) AS working_days, count(y) AS observed,
       count(*) FILTER (WHERE isodow(ds) <= 5 AND y IS NULL) AS missing, count(*) FILTER (WHERE y = 0) AS zeros,
       CASE WHEN count(y) > 0 THEN (count(*) FILTER (WHERE y = 0))::DOUBLE / count(y) END AS zero_share
FROM d GROUP BY ID
""")

CV_FOLDS_SQL = _with_rates("""
o AS (SELECT ID, ds FROM r WHERE y IS NOT NULL),
l AS (SELECT ID, max(ds) AS last FROM o GROUP BY ID),
f AS (SELECT ID, i, (last - (60 * i + 2) * INTERVAL 1 DAY)::DATE AS e FROM l, generate_series(0, 4) t(i)),
c AS (
  SELECT f.ID, f.i, (f.e - INTERVAL 30 DAY)::DATE AS train_end, f.e AS holdout_end,
         count(*) FILTER (WHERE o.ds <= f.e - INTERVAL 30 DAY) AS train_rows,
         count(*) FILTER (WHERE o.ds > f.e - INTERVAL 30 DAY AND o.ds <= f.e) AS holdout_rows
  FROM f JOIN o ON f.ID = o.ID GROUP BY f.ID, f.i, f.e
)
SELECT ID, (5 - i)::INT AS fold, train_end, train_end AS holdout_start, holdout_end, train_rows, holdout_rows
FROM c WHERE train_rows >= 100 AND holdout_rows >= 5
""")
