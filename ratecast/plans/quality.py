"""Jobs that check and profile inputs before any fit."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecast.operators import checks
from ratecast.plans import inputs

log = logging.getLogger("ratecast")


def validate_input(spark: SparkSession, data_dir: str, fail: bool = True) -> DataFrame:
    """Rules on the headcount source: columns, rows, roster sum and counts, target shifts.

    Every rule is evaluated; the job fails after reporting when one fails.
    """
    result = checks.validate_input(spark, inputs.table(spark, data_dir, "headcount_daily")).cache()
    rows = result.collect()
    for r in rows:
        log.info("input rule %s passed=%s value=%s", r["rule"], r["passed"], r["value"])
    if fail and not all(r["passed"] for r in rows):
        raise checks.CheckFailed("input rules failed: " + ", ".join(r["rule"] for r in rows if not r["passed"]))
    return result


def check_freshness(spark: SparkSession, data_dir: str, as_of=inputs.RUN_DATE, max_days: int = 14, notify=None, fail: bool = True) -> DataFrame:
    """Whole days from the newest attendance day to the run date ``as_of``."""
    att = inputs.table(spark, data_dir, "attendance_days")
    result = checks.check_freshness(att, "work_day", as_of, max_days)
    if fail:
        checks.enforce_freshness(result, notify)
    return result


def missing_unit_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Configured unit codes that never occur in the hours extracts (a warning list)."""
    cm = inputs.table(spark, data_dir, "code_map").filter(F.col("code_kind") == "unit")
    return checks.missing_keys(cm, inputs.table(spark, data_dir, "hours_extracts"), "raw_code", "unit_code")


def profile_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, date range, distinct shifts as stored, distinct employees of the raw attendance."""
    return checks.profile_source(inputs.table(spark, data_dir, "attendance_days"), "work_day", "shift", "employee_code")


def profile_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar, working, observed and missing days and zeros per hours series."""
    return checks.profile_panel(inputs.hours_panel(spark, data_dir))


# DuckDB SQL of what these jobs compute, used by the tests.
MISSING_UNIT_CODES_SQL = """
SELECT DISTINCT regexp_replace(raw_code, '^\\s+|\\s+$', '', 'g') AS raw_code FROM code_map
WHERE code_kind = 'unit'
  AND regexp_replace(raw_code, '^\\s+|\\s+$', '', 'g') NOT IN (
    SELECT regexp_replace(unit_code, '^\\s+|\\s+$', '', 'g') FROM hours_extracts WHERE unit_code IS NOT NULL)
"""

PROFILE_ATTENDANCE_SQL = """
SELECT count(*) AS rows, min(work_day) AS first_day, max(work_day) AS last_day,
       list_sort(list(DISTINCT shift)) AS shifts, count(DISTINCT employee_code) AS employees
FROM attendance_days
"""

CHECK_FRESHNESS_SQL = """
WITH a AS (SELECT max(work_day) AS newest, DATE '2026-11-02' AS as_of FROM attendance_days)
SELECT newest, date_diff('day', newest, as_of) AS days_old, coalesce(date_diff('day', newest, as_of) > 14, true) AS stale FROM a
"""

VALIDATE_INPUT_SQL = """
WITH a AS (
  SELECT count(*)::DOUBLE AS has_rows, sum(roster_hc)::DOUBLE AS roster_sum_positive,
         max(roster_hc)::DOUBLE AS roster_is_count, max(present_hc_with_ot)::DOUBLE AS present_is_count,
         count(DISTINCT CASE WHEN upper(regexp_replace(shift, '^\\s+|\\s+$', '', 'g')) IN ('1ST', '2ND', '3RD')
                             THEN upper(regexp_replace(shift, '^\\s+|\\s+$', '', 'g')) END)::DOUBLE AS target_shift_present
  FROM headcount_daily
)
SELECT 'has_columns' AS rule, true AS passed, 0.0 AS value UNION ALL
SELECT 'has_rows', coalesce(has_rows > 0, false), has_rows FROM a UNION ALL
SELECT 'roster_sum_positive', coalesce(roster_sum_positive > 0, false), roster_sum_positive FROM a UNION ALL
SELECT 'roster_is_count', coalesce(roster_is_count > 1, false), roster_is_count FROM a UNION ALL
SELECT 'present_is_count', coalesce(present_is_count > 1, false), present_is_count FROM a UNION ALL
SELECT 'target_shift_present', coalesce(target_shift_present >= 1, false), target_shift_present FROM a
"""
