"""Jobs producing daily rate panels and total series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecast.functions import norm_key
from ratecast.operators import clean, rates
from ratecast.plans import inputs
from ratecast.session import partitions_for


def headcount_daily_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """1 - present / rostered per department-shift-day, roster kept as weight."""
    return inputs.headcount_rates(spark, data_dir)


def employee_shift_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee-days to shift-days: hours ratio and exact distinct headcount."""
    return inputs.employee_rates(spark, data_dir)


def late_actuals(spark: SparkSession, data_dir: str, lag_days: int = 2) -> DataFrame:
    """How much attendance records that load after ``lag_days`` change a shift-day's rate.

    A weekly run logs the actuals it sees and never rewrites them, so this is the error that stays in the log.
    """
    raw = inputs.table(spark, data_dir, "attendance_days")
    return rates.late_changes(clean.valid_attendance_rows(raw, keep=("loaded_at",)), lag_days, partitions_for(raw))


def hours_daily_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate per cost centre and shift, or per org unit, from deduplicated hours."""
    return inputs.hours_rates(spark, data_dir)


def site_department_rates(
    spark: SparkSession,
    data_dir: str,
    locations: list[str] | None = None,
    shifts: tuple[str, ...] = ("1", "2", "3", "W"),
    excluded: tuple[tuple[str, str], ...] = (("DEPT-00000", "3"),),
    start: str = "2023-05-01",
) -> DataFrame:
    """Daily rate per site, department and shift inside a configured scope.

    ``locations`` (default: all) are compared without regard to case and surrounding
    white space; ``excluded`` are (department, shift) pairs that a site leaves out.
    """
    code_map = inputs.table(spark, data_dir, "code_map").filter(F.col("code_kind") == "unit")
    rows = clean.recode(inputs.hours_clean(spark, data_dir), "unit_code", code_map, "department", keep_unmapped=False)
    rows = rows.withColumn("location", norm_key("work_location"))
    wanted = None if locations is None else [x.strip().upper() for x in locations]
    pairs = spark.createDataFrame(list(excluded), "department string, shift string")
    return rates.rate_from_scoped_hours(clean.filter_scope(rows, {"location": wanted, "shift": shifts}, pairs, start))


def weighted_group_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headcount rates plus one roster-weighted total series per schedule group."""
    return rates.total_weighted(inputs.headcount_rates(spark, data_dir))


def pooled_workbook_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workbook department rates plus a pooled total (summed hours over summed hours)."""
    facts = inputs.workbook_facts(spark, data_dir).withColumnRenamed("department", "ID").withColumnRenamed("day", "ds")
    return rates.total_pooled(facts, "absence_hours", "theoretical_hours")


def mean_total_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published leaf rows plus a per-day total as the plain mean of each measure."""
    cols = ["actual", "forecast", "forecast_lower", "forecast_upper"]
    pub = inputs.published(spark, data_dir)
    return rates.total_mean(pub.select("ds", "series_id", *cols), cols).select(
        "ds", "series_id", *[F.col(c).cast("double") for c in cols]
    )


# DuckDB SQL of what these jobs compute, used by the tests.
HOURS_CLEAN_SQL = """
WITH t AS (
  SELECT regexp_replace(unit_code, '^\\s+|\\s+$', '', 'g') AS unit_code,
         regexp_replace(shift, '^\\s+|\\s+$', '', 'g') AS shift,
         CASE WHEN regexp_matches(regexp_replace(work_date, '^\\s+|\\s+$', '', 'g'), '^\\d{4}-\\d{2}-\\d{2}$')
              THEN try_strptime(regexp_replace(work_date, '^\\s+|\\s+$', '', 'g'), '%Y-%m-%d')::DATE END AS ds,
         upper(regexp_replace(work_location, '^\\s+|\\s+$', '', 'g')) AS work_location,
         CASE WHEN isnan(abs_hours) THEN NULL ELSE abs_hours END AS abs_hours,
         CASE WHEN isnan(prod_hours) THEN NULL ELSE prod_hours END AS prod_hours,
         CASE WHEN isnan(total_hours) THEN NULL ELSE total_hours END AS total_hours,
         row_no,
         CASE extract_name WHEN 'hours_current_2026' THEN 2 WHEN 'hours_hist_2021_2026' THEN 1 END AS source_rank
  FROM hours_extracts
)
SELECT unit_code, shift, ds, work_location, abs_hours, prod_hours, total_hours, row_no FROM (
  SELECT *, row_number() OVER (PARTITION BY unit_code, shift, ds ORDER BY source_rank DESC NULLS LAST, row_no DESC) AS rn
  FROM t WHERE ds IS NOT NULL
) WHERE rn = 1
"""

# Rates of all sites with the default scope.
SITE_DEPARTMENT_RATES_SQL = f"""
WITH c AS ({HOURS_CLEAN_SQL}),
m AS (SELECT DISTINCT ON (raw_code) raw_code, mapped_code FROM code_map WHERE code_kind = 'unit'),
g AS (
  SELECT c.work_location AS location, m.mapped_code AS department, c.shift, c.ds, sum(c.abs_hours) AS abs_hours, sum(c.total_hours) AS total_hours
  FROM c JOIN m ON c.unit_code = m.raw_code
  WHERE c.shift IN ('1', '2', '3', 'W') AND c.ds >= DATE '2023-05-01' AND NOT (m.mapped_code = 'DEPT-00000' AND c.shift = '3')
  GROUP BY ALL
)
SELECT *, CASE WHEN total_hours <> 0 AND abs_hours IS NOT NULL THEN greatest(0, least(1, abs_hours / total_hours)) END AS y FROM g
"""

HOURS_DAILY_RATE_SQL = f"""
WITH c AS ({HOURS_CLEAN_SQL}),
g AS (
  SELECT CASE WHEN shift IS NULL THEN unit_code ELSE unit_code || ' - ' || shift END AS ID, ds,
         sum(abs_hours) AS a, sum(total_hours) AS t
  FROM c GROUP BY 1, 2
)
SELECT ID, ds, CASE WHEN t IS NULL OR t = 0 OR a IS NULL THEN NULL WHEN a / t < 0 THEN 0.0 WHEN a / t > 1 THEN 1.0 ELSE a / t END AS y
FROM g
"""

HEADCOUNT_DAILY_RATE_SQL = """
WITH d AS (
  SELECT DISTINCT dt, department_area, shift,
         CASE WHEN isnan(roster_hc) THEN NULL ELSE roster_hc END AS roster_hc,
         CASE WHEN isnan(present_hc_with_ot) THEN NULL ELSE present_hc_with_ot END AS present_hc_with_ot
  FROM headcount_daily
),
g AS (
  SELECT upper(regexp_replace(department_area, '^\\s+|\\s+$', '', 'g')) || ' - ' || upper(regexp_replace(shift, '^\\s+|\\s+$', '', 'g')) AS ID,
         dt AS ds, sum(roster_hc) AS roster, sum(present_hc_with_ot) AS present
  FROM d GROUP BY 1, 2
),
r AS (SELECT ID, ds, roster, CASE WHEN roster IS NULL OR roster = 0 OR present IS NULL THEN NULL ELSE 1 - present / roster END AS rate FROM g)
SELECT ID, ds, CASE WHEN rate > 0.65 THEN NULL WHEN rate < 0 THEN 0.0 ELSE rate END AS y, roster FROM r
"""

ATTENDANCE_CLEAN_SQL = """
WITH w AS (
  SELECT record_id, employee_code, upper(regexp_replace(shift, '\\s+', '', 'g')) AS shift, work_day,
         CASE WHEN isnan(absence_hours) THEN NULL WHEN absence_hours > 12 THEN 12.0 ELSE absence_hours END AS absent_hours
  FROM attendance_days
  WHERE lower(regexp_replace(day_kind, '\\s+', '', 'g')) = 'workday'
    AND upper(regexp_replace(shift, '\\s+', '', 'g')) IN ('T1', 'T2', 'T3')
)
SELECT DISTINCT record_id, employee_code, shift, work_day, absent_hours, 12.0 AS total_hours
FROM w WHERE absent_hours IS NOT NULL AND absent_hours >= 0 AND absent_hours <= 12
"""

EMPLOYEE_SHIFT_RATES_SQL = f"""
WITH c AS ({ATTENDANCE_CLEAN_SQL})
SELECT shift AS ID, work_day AS ds, sum(absent_hours) / sum(total_hours) AS y, sum(absent_hours) AS absent,
       sum(total_hours) AS total, count(DISTINCT employee_code) AS headcount
FROM c GROUP BY 1, 2
"""

WEIGHTED_GROUP_TOTALS_SQL = f"""
WITH r AS ({HEADCOUNT_DAILY_RATE_SQL}),
g AS (
  SELECT split_part(ID, '-', 1) AS grp, ds,
         sum(CASE WHEN y IS NOT NULL THEN y * roster END) AS num, sum(roster) AS den, count(y) AS ny
  FROM r GROUP BY 1, 2
)
SELECT ID, ds, y, roster FROM r
UNION ALL
SELECT 'TOTAL ' || grp, ds,
       CASE WHEN den IS NULL OR den = 0 THEN NULL WHEN ny = 0 THEN 0.0 ELSE num / den END, den
FROM g
"""

WORKBOOK_FACTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM workbook_rows),
t AS (
  SELECT *, regexp_replace(file_name, '_v2(\\.xlsx)$', '\\1') AS base, regexp_matches(file_name, '_v2\\.xlsx$') AS v2 FROM d
),
k AS (
  SELECT t.* FROM t WHERE v2 OR base NOT IN (SELECT base FROM t WHERE v2)
),
f AS (
  SELECT *, last_value(department IGNORE NULLS) OVER (PARTITION BY file_name ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS dept
  FROM k WHERE day IS NOT NULL
)
SELECT dept AS department, day,
       sum(CASE WHEN isnan(absence_hours) THEN NULL ELSE absence_hours END) AS absence_hours,
       sum(CASE WHEN isnan(theoretical_hours) THEN NULL ELSE theoretical_hours END) AS theoretical_hours
FROM f WHERE dept IS NOT NULL GROUP BY 1, 2
"""

POOLED_WORKBOOK_TOTAL_SQL = f"""
WITH f AS ({WORKBOOK_FACTS_SQL})
SELECT department AS ID, day AS ds, CASE WHEN theoretical_hours <> 0 THEN absence_hours / theoretical_hours END AS y FROM f
UNION ALL
SELECT 'TOTAL', day, CASE WHEN sum(theoretical_hours) <> 0 THEN sum(absence_hours) / sum(theoretical_hours) END FROM f GROUP BY day
"""

MEAN_TOTAL_SERIES_SQL = """
WITH l AS (SELECT ds, series_id, actual, forecast, forecast_lower, forecast_upper FROM published_forecast WHERE NOT starts_with(series_id, 'TOTAL'))
SELECT * FROM l
UNION ALL
SELECT ds, 'TOTAL', avg(actual), avg(forecast), avg(forecast_lower), avg(forecast_upper) FROM l GROUP BY ds
"""

LATE_ACTUALS_SQL = f"""
WITH c AS (
  SELECT c.*, l.loaded_at::DATE AS loaded, coalesce(l.loaded_at::DATE - c.work_day <= 2, false) AS on_time
  FROM ({ATTENDANCE_CLEAN_SQL}) c JOIN (SELECT record_id, max(loaded_at) AS loaded_at FROM attendance_days GROUP BY record_id) l USING (record_id)
),
g AS (
  SELECT shift, work_day, count(*) FILTER (on_time) AS rows_on_time, count(*) FILTER (NOT on_time) AS rows_late,
         sum(absent_hours) FILTER (on_time) / sum(total_hours) FILTER (on_time) AS rate_first,
         sum(absent_hours) / sum(total_hours) AS rate_now, max(loaded) AS last_loaded
  FROM c GROUP BY shift, work_day
)
SELECT shift, work_day, rows_on_time, rows_late, rate_first, rate_now, rate_now - rate_first AS change, last_loaded FROM g
"""
