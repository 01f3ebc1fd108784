"""Jobs on the published table: post-processing, vintages, ledgers, snapshots and audits."""

from __future__ import annotations

import logging
import time
from datetime import timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratecast.functions.schema import ddl_schema
from ratecast import __version__
from ratecast.functions import MEASURES, PUBLISHED_COLUMNS, STORED_MEASURES
from ratecast.operators import accuracy, audit, ledger, publish, vintage
from ratecast.plans import inputs
from ratecast.sources.tables import TableStore, export_csv, read_table_or_empty, seed_table

log = logging.getLogger("ratecast")

PUBLISHED_SCHEMA = ddl_schema(", ".join(["ds date", "ID string"] + [f"{m} double" for m in MEASURES]))


def _last_actual(df: DataFrame, actual: str = "actual"):
    return df.agg(F.max(F.when(F.col(actual).isNotNull(), F.col("ds")))).first()[0]


def enforce_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published forecasts clipped to [0, 1] with bounds ordered around the point."""
    pub = inputs.published(spark, data_dir).select("ds", "series_id", "forecast", "forecast_lower", "forecast_upper")
    return publish.enforce_bounds(pub, "forecast", "forecast_lower", "forecast_upper")


def mask_forecasts(spark: SparkSession, data_dir: str, cutoff: float = 0.65) -> DataFrame:
    """Implausible points nulled, then bounds nulled wherever the point is missing."""
    pub = inputs.published(spark, data_dir).select("ds", "series_id", "forecast", "forecast_lower", "forecast_upper")
    return publish.mask_forecasts(pub, cutoff)


def finalize_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published schema: nine ordered columns, four decimals, all-empty rows dropped, sorted."""
    return publish.finalize_output(inputs.published(spark, data_dir))


def fill_closed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing actuals up to the last observed date shown as 1 (closed)."""
    pub = inputs.published(spark, data_dir).select("ds", "series_id", "actual")
    return publish.fill_closed_days(pub, "actual")


def vintage_by_cutoff(spark: SparkSession, data_dir: str, freeze_until=None) -> DataFrame:
    """Old vintages kept and forecasts since the last vintage frozen up to ``freeze_until``.

    ``freeze_until`` defaults to the last date with an actual.
    """
    pub = inputs.published(spark, data_dir)
    if freeze_until is None:
        freeze_until = _last_actual(pub)
    out, report = vintage.vintage_by_cutoff(pub, freeze_until)
    r = report.first()
    log.info("vintage cut-off: last vintage date %s, %s rows newly frozen", r["last_vintage_date"], r["frozen"])
    return out


def vintage_rolling(spark: SparkSession, data_dir: str, max_date=None, weeks: int = 4) -> DataFrame:
    """Rolling four-week vintage window of the previous table."""
    return vintage.vintage_rolling(inputs.published(spark, data_dir), max_date, weeks)


def vintage_bootstrap(spark: SparkSession, data_dir: str, store: TableStore | None = None, max_date=None) -> DataFrame:
    """Rolling vintage of this engine's previous output, or of the seed table when that gives nothing."""
    store = store or TableStore(spark)
    prev, existed = store.read_or_empty("published", PUBLISHED_SCHEMA)
    seed = inputs.published(spark, data_dir)
    if max_date is None:
        max_date = _last_actual(seed)
    prev_stored = publish.stored_layout(prev) if existed else None
    out, source = vintage.vintage_bootstrap(prev_stored, seed, max_date)
    log.info("vintage bootstrap used the %s table", source)
    return out


def restore_vintages(spark: SparkSession, data_dir: str, freeze_until=None, store: TableStore | None = None) -> DataFrame:
    """Repair a published table that lost frozen vintages, from the forecast log, and write it as a new version.

    ``freeze_until`` defaults to the day of the newest logged run.  Logs how many
    vintages were kept and how many came back.
    """
    store = store or TableStore(spark)
    logged = inputs.forecast_log(spark, data_dir)
    if freeze_until is None:
        freeze_until = logged.agg(F.max("run_date")).first()[0]
    repaired = vintage.restore_vintages(inputs.published(spark, data_dir), logged, inputs.forecast_log_bounds(spark, data_dir), freeze_until)
    # Counted while the table is written, not in a second pass.
    counts = Observation()
    counted = repaired.observe(counts, *[F.count_if(F.col("source") == s).alias(s) for s in ("kept", "restored")])
    path = store.replace("restored_forecast", counted.drop("source"))
    log.info("vintages kept %s, restored %s", counts.get["kept"], counts.get["restored"])
    return spark.read.parquet(path)


def vintage_on_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previous forecasts frozen where the series now has an actual (leaf series only)."""
    return vintage.vintage_on_actual(inputs.published(spark, data_dir), inputs.employee_rates(spark, data_dir))


def assemble_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headcount actuals, the published forecast after the last actual, and frozen vintages."""
    actual_rates = inputs.headcount_rates(spark, data_dir)
    last = _last_actual(actual_rates, "y")
    pub = inputs.published(spark, data_dir)
    fc = pub.filter(F.col("ds") > F.lit(last)).select(
        F.col("series_id").alias("ID"),
        "ds",
        F.col("forecast").alias("Forecast"),
        F.col("forecast_lower").alias("Forecast_Lower"),
        F.col("forecast_upper").alias("Forecast_Upper"),
    )
    vin, _ = vintage.vintage_by_cutoff(pub, last)
    vin = vin.select(
        F.col("series_id").alias("ID"),
        "ds",
        F.col("forecast_vintage").alias("Forecast_Vintage"),
        F.col("forecast_vintage_lower").alias("Forecast_Vintage_Lower"),
        F.col("forecast_vintage_upper").alias("Forecast_Vintage_Upper"),
    )
    acts = actual_rates.select("ID", "ds", F.col("y").alias("Actual"))
    return publish.assemble_output(acts, fc, vin)


def _run_identity(pub: DataFrame, run_date=None) -> dict:
    origin = _last_actual(pub)
    run_date = run_date or (origin + timedelta(days=1))
    return {
        "origin": origin,
        "run_date": run_date,
        "run_id": run_date.strftime("%Y%m%d") + "_000000",
        "model_version": f"ratecast-{__version__}",
    }


def forecast_log_update(spark: SparkSession, data_dir: str, store: TableStore | None = None, run: dict | None = None) -> DataFrame:
    """Backfill actuals into the log, then append this run's forecasts; written partitioned by run date."""
    store = store or TableStore(spark)
    pub = inputs.published(spark, data_dir)
    run = run or _run_identity(pub)
    this_run = pub.select("ds", "series_id", "forecast")
    updated = ledger.forecast_log_update(
        inputs.forecast_log(spark, data_dir),
        inputs.headcount_rates(spark, data_dir),
        this_run,
        run["run_id"],
        run["run_date"],
        run["model_version"],
        run["origin"],
    )
    path = store.replace("forecast_log", updated, partition_by=["run_date"])
    return spark.read.parquet(path).select(*ledger.LOG_COLUMNS)


def run_history(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """One audit row for the run that produced the published table; returns the history of all runs.

    Recording a run again replaces its row.
    """
    t0 = time.time()
    store = store or TableStore(spark)
    pub = inputs.published(spark, data_dir).cache()
    run = _run_identity(pub)
    logged = inputs.forecast_log(spark, data_dir)
    windows = pub.agg(
        F.min("ds").alias("data_start"),
        F.max(F.when(F.col("actual").isNotNull(), F.col("ds"))).alias("data_end"),
        F.date_sub(F.max(F.when(F.col("actual").isNotNull(), F.col("ds"))), 2).alias("train_end"),
        F.min(F.when(F.col("forecast").isNotNull() & F.col("actual").isNull(), F.col("ds"))).alias("horizon_start"),
        F.max(F.when(F.col("forecast").isNotNull(), F.col("ds"))).alias("horizon_end"),
        F.count_distinct("series_id").cast("int").alias("series"),
    )
    current = accuracy.accuracy(ledger.forecasts_in_force(logged), "actual_value", "forecast_value")
    frozen = accuracy.accuracy(pub)
    verdicts = accuracy.series_verdicts(pub)
    flag = accuracy.quality_flag(verdicts, pub)
    run = {**run, "job": "published_forecast", "excluded": [], "seconds": 0.0}
    row = ledger.run_history(spark, run, windows, current, frozen, flag).cache()
    row.count()
    row = row.withColumn("seconds", F.lit(float(time.time() - t0)))
    store.replace_part("run_history", f"{run['job']}-{run['run_id']}", row)
    return store.read_parts("run_history", ledger.HISTORY_SCHEMA)


def export_snapshot(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """CSV snapshot of the finalized table in a folder named after the last observed date."""
    store = store or TableStore(spark)
    final = publish.finalize_output(inputs.published(spark, data_dir))
    max_date = _last_actual(final, "Actual")
    folder = export_csv(final, store.path("snapshots") + "/" + store_version_folder(), max_date.strftime("%m-%d-%Y"))
    return spark.read.option("header", True).schema(PUBLISHED_SCHEMA).csv(folder)


def store_version_folder() -> str:
    from ratecast.session import new_version

    return new_version()


def first_run_seed(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Start the published table from the previous one if it exists, else empty; never lose history."""
    store = store or TableStore(spark)
    source = f"{data_dir.rstrip('/')}/published_forecast.parquet"
    stored_schema = vintage.STORED_SCHEMA
    prev, existed = read_table_or_empty(spark, source, stored_schema)
    nine = publish.published_layout(prev)
    report = seed_table(store, nine if existed else None, "published", "Forecast_Vintage")
    log.info("seed: %s", report)
    return nine


def audit_output(spark: SparkSession, data_dir: str, fail: bool = False) -> DataFrame:
    """Rule violation counts of the published table; with ``fail`` the job fails once if any rule is violated."""
    result = audit.audit_output(inputs.published_nine(spark, data_dir))
    if fail:
        audit.enforce_audit(result)
    return result


def audit_vintage_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table after this run's freeze keeps at least the old table's vintages."""
    old = inputs.published(spark, data_dir)
    frozen, _ = vintage.vintage_by_cutoff(old, _last_actual(old))
    return audit.audit_vintage_retention(old, frozen)


def interval_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean current interval width and count per series; degenerate widths flagged."""
    return audit.interval_width(inputs.published(spark, data_dir))


def audit_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date range, last actual, last forecast and the horizon gap."""
    return audit.audit_horizon(inputs.published(spark, data_dir))


def audit_continuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """First forecast after the last actual, gap and vintage range per series."""
    return audit.audit_continuity(inputs.published(spark, data_dir))


__all__ = ["PUBLISHED_COLUMNS", "STORED_MEASURES"]


# DuckDB SQL of what these jobs compute, used by the tests.
ENFORCE_BOUNDS_SQL = """
WITH c AS (
  SELECT ds, series_id,
         CASE WHEN forecast < 0 THEN 0 WHEN forecast > 1 THEN 1 ELSE forecast END AS p,
         CASE WHEN forecast_lower < 0 THEN 0 WHEN forecast_lower > 1 THEN 1 ELSE forecast_lower END AS lo,
         CASE WHEN forecast_upper < 0 THEN 0 WHEN forecast_upper > 1 THEN 1 ELSE forecast_upper END AS hi
  FROM published_forecast
)
SELECT ds, series_id, p AS forecast,
       CASE WHEN p IS NOT NULL AND lo IS NOT NULL AND lo > p THEN p ELSE lo END AS forecast_lower,
       CASE WHEN p IS NOT NULL AND hi IS NOT NULL AND hi < p THEN p ELSE hi END AS forecast_upper
FROM c
"""

MASK_FORECASTS_SQL = """
WITH m AS (SELECT ds, series_id, CASE WHEN forecast > 0.65 THEN NULL ELSE forecast END AS forecast, forecast_lower, forecast_upper
           FROM published_forecast)
SELECT ds, series_id, forecast,
       CASE WHEN forecast IS NOT NULL THEN forecast_lower END AS forecast_lower,
       CASE WHEN forecast IS NOT NULL THEN forecast_upper END AS forecast_upper
FROM m
"""

FINALIZE_OUTPUT_SQL = """
SELECT ds, series_id AS ID,
       round_even(round(actual * 10000, 6), 0) / 10000 AS Actual,
       round_even(round(forecast_vintage * 10000, 6), 0) / 10000 AS Forecast_Vintage,
       round_even(round(forecast * 10000, 6), 0) / 10000 AS Forecast,
       round_even(round(forecast_lower * 10000, 6), 0) / 10000 AS Forecast_Lower,
       round_even(round(forecast_upper * 10000, 6), 0) / 10000 AS Forecast_Upper,
       round_even(round(forecast_vintage_lower * 10000, 6), 0) / 10000 AS Forecast_Vintage_Lower,
       round_even(round(forecast_vintage_upper * 10000, 6), 0) / 10000 AS Forecast_Vintage_Upper
FROM published_forecast
WHERE NOT (actual IS NULL AND forecast_vintage IS NULL AND forecast IS NULL AND forecast_lower IS NULL
           AND forecast_upper IS NULL AND forecast_vintage_lower IS NULL AND forecast_vintage_upper IS NULL)
ORDER BY ds, ID
"""

FILL_CLOSED_DAYS_SQL = """
WITH m AS (SELECT max(ds) FILTER (WHERE actual IS NOT NULL) AS mx FROM published_forecast)
SELECT ds, series_id, CASE WHEN actual IS NULL AND ds <= mx THEN 1.0 ELSE actual END AS actual
FROM published_forecast, m
"""

VINTAGE_BY_CUTOFF_SQL = """
WITH m AS (
  SELECT coalesce(max(ds) FILTER (WHERE forecast_vintage IS NOT NULL), min(ds) - INTERVAL 1 DAY) AS l,
         max(ds) FILTER (WHERE actual IS NOT NULL) AS until
  FROM published_forecast
),
r AS (
  SELECT p.*, m.l, m.until,
         p.forecast_vintage IS NULL AND p.ds > m.l AND p.ds <= m.until AND p.forecast IS NOT NULL AS do_freeze
  FROM published_forecast p, m
)
SELECT ds, series_id,
       CASE WHEN forecast_vintage IS NOT NULL THEN forecast_vintage WHEN do_freeze THEN forecast END AS forecast_vintage,
       CASE WHEN forecast_vintage IS NOT NULL THEN forecast_vintage_lower WHEN do_freeze THEN forecast_lower END AS forecast_vintage_lower,
       CASE WHEN forecast_vintage IS NOT NULL THEN forecast_vintage_upper WHEN do_freeze THEN forecast_upper END AS forecast_vintage_upper
FROM r
WHERE forecast_vintage IS NOT NULL OR ds <= until
"""

VINTAGE_ROLLING_SQL = """
WITH m AS (SELECT max(ds) FILTER (WHERE actual IS NOT NULL) AS mx FROM published_forecast),
r AS (
  SELECT p.ds, p.series_id,
         CASE WHEN forecast_vintage IS NOT NULL THEN forecast_vintage ELSE forecast END AS v,
         CASE WHEN forecast_vintage IS NOT NULL THEN forecast_vintage_lower ELSE forecast_lower END AS lo,
         CASE WHEN forecast_vintage IS NOT NULL THEN forecast_vintage_upper ELSE forecast_upper END AS hi
  FROM published_forecast p, m
  WHERE p.ds > m.mx - INTERVAL 28 DAY AND p.ds <= m.mx
)
SELECT ds, series_id, v AS forecast_vintage, lo AS forecast_vintage_lower, hi AS forecast_vintage_upper FROM r WHERE v IS NOT NULL
"""

FIRST_RUN_SEED_SQL = """
SELECT ds, series_id AS ID, actual AS Actual, forecast_vintage AS Forecast_Vintage, forecast AS Forecast,
       forecast_lower AS Forecast_Lower, forecast_upper AS Forecast_Upper,
       forecast_vintage_lower AS Forecast_Vintage_Lower, forecast_vintage_upper AS Forecast_Vintage_Upper
FROM published_forecast
"""

AUDIT_OUTPUT_SQL = """
WITH c AS (
  SELECT
    count(*) FILTER (WHERE forecast IS NOT NULL AND forecast_lower IS NOT NULL AND forecast_upper IS NOT NULL
                     AND (forecast_lower > forecast OR forecast > forecast_upper)) AS current_order,
    count(*) FILTER (WHERE forecast_vintage IS NOT NULL AND forecast_vintage_lower IS NOT NULL AND forecast_vintage_upper IS NOT NULL
                     AND (forecast_vintage_lower > forecast_vintage OR forecast_vintage > forecast_vintage_upper)) AS vintage_order,
    count(*) FILTER (WHERE (forecast_lower IS NOT NULL AND (forecast_lower < 0 OR forecast_lower > 1))
                        OR (forecast_upper IS NOT NULL AND (forecast_upper < 0 OR forecast_upper > 1))) AS current_range,
    count(*) FILTER (WHERE (forecast_lower IS NOT NULL OR forecast_upper IS NOT NULL) AND forecast IS NULL) AS orphan_bound,
    count(*) FILTER (WHERE forecast IS NOT NULL AND isodow(ds) >= 6) AS weekend_forecast
  FROM published_forecast
)
SELECT rule, violations, violations = 0 AS passed FROM (
  SELECT 'column_list' AS rule, 0::BIGINT AS violations UNION ALL
  SELECT 'current_order', current_order FROM c UNION ALL
  SELECT 'vintage_order', vintage_order FROM c UNION ALL
  SELECT 'current_range', current_range FROM c UNION ALL
  SELECT 'orphan_bound', orphan_bound FROM c UNION ALL
  SELECT 'weekend_forecast', weekend_forecast FROM c
)
"""

INTERVAL_WIDTH_SQL = """
SELECT series_id, count(*) AS n, avg(forecast_upper - forecast_lower) AS mean_width,
       avg(forecast_upper - forecast_lower) < 0.001 OR avg(forecast_upper - forecast_lower) > 0.8 AS degenerate
FROM published_forecast WHERE forecast_lower IS NOT NULL AND forecast_upper IS NOT NULL
GROUP BY series_id
"""

AUDIT_HORIZON_SQL = """
WITH a AS (
  SELECT min(ds) AS first_ds, max(ds) AS last_ds,
         max(ds) FILTER (WHERE actual IS NOT NULL) AS last_actual,
         max(ds) FILTER (WHERE forecast IS NOT NULL) AS last_forecast
  FROM published_forecast
)
SELECT *, coalesce(date_diff('day', last_actual, last_forecast), 0) AS gap_days,
       coalesce(date_diff('day', last_actual, last_forecast), 0) > 0 AS passed
FROM a
"""

AUDIT_CONTINUITY_SQL = """
WITH m AS (SELECT max(ds) FILTER (WHERE actual IS NOT NULL) AS mx FROM published_forecast),
g AS (
  SELECT series_id, min(ds) FILTER (WHERE ds > mx AND forecast IS NOT NULL) AS first_forecast, any_value(mx) AS mx,
         count(forecast_vintage) AS vintages,
         min(ds) FILTER (WHERE forecast_vintage IS NOT NULL) AS first_vintage,
         max(ds) FILTER (WHERE forecast_vintage IS NOT NULL) AS last_vintage
  FROM published_forecast, m GROUP BY series_id
)
SELECT series_id, first_forecast, date_diff('day', mx, first_forecast) AS gap_days,
       date_diff('day', mx, first_forecast) <= 1 AS continuous, vintages, first_vintage, last_vintage
FROM g
"""


def _vintage_on_actual_sql() -> str:
    from ratecast.plans.rates import EMPLOYEE_SHIFT_RATES_SQL

    return f"""
WITH a AS ({EMPLOYEE_SHIFT_RATES_SQL}),
l AS (SELECT DISTINCT * FROM published_forecast WHERE NOT starts_with(series_id, 'TOTAL'))
SELECT l.ds, l.series_id,
       CASE WHEN l.forecast_vintage IS NOT NULL THEN l.forecast_vintage ELSE l.forecast END AS forecast_vintage,
       CASE WHEN l.forecast_vintage IS NOT NULL THEN l.forecast_vintage_lower ELSE l.forecast_lower END AS forecast_vintage_lower,
       CASE WHEN l.forecast_vintage IS NOT NULL THEN l.forecast_vintage_upper ELSE l.forecast_upper END AS forecast_vintage_upper
FROM l LEFT JOIN a ON a.ID = l.series_id AND a.ds = l.ds
WHERE l.forecast_vintage IS NOT NULL OR (a.y IS NOT NULL AND l.forecast IS NOT NULL)
"""


# Leaf vintages kept, and previous forecasts frozen where the series now has an actual.
VINTAGE_ON_ACTUAL_SQL = _vintage_on_actual_sql()


def _assemble_output_sql() -> str:
    from ratecast.plans.rates import HEADCOUNT_DAILY_RATE_SQL

    key = "upper(regexp_replace(series_id, '^\\s+|\\s+$', '', 'g'))"
    return f"""
WITH a AS ({HEADCOUNT_DAILY_RATE_SQL}),
m AS (SELECT max(ds) FILTER (WHERE y IS NOT NULL) AS last FROM a),
pub AS (SELECT DISTINCT * FROM published_forecast),
f AS (SELECT {key} AS ID, ds, forecast, forecast_lower, forecast_upper FROM pub, m WHERE ds > m.last),
l AS (SELECT coalesce(max(ds) FILTER (WHERE forecast_vintage IS NOT NULL), min(ds) - INTERVAL 1 DAY) AS l FROM pub),
v AS (
  SELECT {key} AS ID, ds,
         CASE WHEN forecast_vintage IS NOT NULL THEN forecast_vintage
              WHEN ds > l.l AND ds <= m.last AND forecast IS NOT NULL THEN forecast END AS fv,
         CASE WHEN forecast_vintage IS NOT NULL THEN forecast_vintage_lower
              WHEN ds > l.l AND ds <= m.last AND forecast IS NOT NULL THEN forecast_lower END AS fvl,
         CASE WHEN forecast_vintage IS NOT NULL THEN forecast_vintage_upper
              WHEN ds > l.l AND ds <= m.last AND forecast IS NOT NULL THEN forecast_upper END AS fvu
  FROM pub, l, m WHERE forecast_vintage IS NOT NULL OR ds <= m.last
),
j AS (
  SELECT coalesce(a.ds, f.ds) AS ds, coalesce(a.ID, f.ID) AS ID, a.y AS Actual, f.forecast, f.forecast_lower, f.forecast_upper
  FROM a FULL JOIN f ON a.ID = f.ID AND a.ds = f.ds
)
SELECT j.ds, j.ID, j.Actual, v.fv AS Forecast_Vintage, j.forecast AS Forecast, j.forecast_lower AS Forecast_Lower,
       j.forecast_upper AS Forecast_Upper, v.fvl AS Forecast_Vintage_Lower, v.fvu AS Forecast_Vintage_Upper
FROM j LEFT JOIN v ON v.ID = j.ID AND v.ds = j.ds
"""


# Headcount actuals, the published forecast after the last actual, and vintages frozen up to it.
ASSEMBLE_OUTPUT_SQL = _assemble_output_sql()

# Vintage counts of the old table and of the table after this run's freeze.
AUDIT_VINTAGE_RETENTION_SQL = f"""
WITH n AS ({VINTAGE_BY_CUTOFF_SQL}),
c AS (
  SELECT (SELECT count(forecast_vintage) FROM published_forecast) AS old_vintages,
         (SELECT count(forecast_vintage) FROM n) AS new_vintages
)
SELECT old_vintages, new_vintages, new_vintages >= old_vintages AS passed FROM c
"""

RESTORE_VINTAGES_SQL = """
WITH l AS (
  SELECT *, row_number() OVER (PARTITION BY series_id, ds ORDER BY run_date DESC, run_id DESC) AS nth
  FROM (SELECT DISTINCT * FROM forecast_log) WHERE run_date < ds AND ds <= (SELECT max(run_date) FROM forecast_log)
),
t AS (
  SELECT l.series_id, l.ds, l.forecast_value AS v, b.forecast_lower AS lo, b.forecast_upper AS hi
  FROM l LEFT JOIN (SELECT DISTINCT * FROM forecast_log_bounds) b ON b.run_id = l.run_id AND b.ds = l.ds AND b.series_id = l.series_id
  WHERE l.nth = 1 AND l.forecast_value IS NOT NULL
)
SELECT coalesce(p.ds, t.ds) AS ds, coalesce(p.series_id, t.series_id) AS series_id, p.actual,
       coalesce(p.forecast_vintage, t.v) AS forecast_vintage, p.forecast, p.forecast_lower, p.forecast_upper,
       CASE WHEN p.forecast_vintage IS NULL THEN t.lo ELSE p.forecast_vintage_lower END AS forecast_vintage_lower,
       CASE WHEN p.forecast_vintage IS NULL THEN t.hi ELSE p.forecast_vintage_upper END AS forecast_vintage_upper
FROM published_forecast p FULL JOIN t ON p.series_id IS NOT DISTINCT FROM t.series_id AND p.ds = t.ds
"""
