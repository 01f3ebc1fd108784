"""Ingest jobs: raw sources to clean tables, written as new versions of the output store."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecast.functions import valid_iso_date
from ratecast.operators import checks, clean
from ratecast.plans import inputs
from ratecast.session import cut_lineage, partitions_for
from ratecast.sources.files import scan_csv
from ratecast.sources.tables import TableStore
from ratecast.sources.workbooks import scan_workbooks

log = logging.getLogger("ratecast")


def attendance_ingest(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Clean employee-day table plus a quarantine of invalid working rows.

    Both are written in one pass over the source, as one table partitioned
    by ``status`` (``clean`` or ``quarantine``, the latter with a reason):
    the large table is scanned and shuffled once, and readers of either
    part prune to their partition.  Fails when no clean row survives.
    Returns the clean rows as written.
    """
    store = store or TableStore(spark)
    raw = inputs.table(spark, data_dir, "attendance_days")
    tagged = clean.tag_invalid_attendance(clean.normalize_attendance(raw, partitions=partitions_for(raw)))
    status = F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    path = store.replace("attendance", tagged.withColumn("status", status), partition_by=["status"])
    written = spark.read.parquet(path)
    cleaned = written.filter(F.col("status") == "clean").select(
        "record_id", "employee_code", "shift", "work_day", "absent_hours", "total_hours"
    )
    if cleaned.limit(1).count() == 0:
        raise checks.CheckFailed("no attendance row survived cleaning")
    quarantined = written.filter(F.col("status") == "quarantine").count()
    log.info("attendance: table %s, %d rows quarantined", path, quarantined)
    return cleaned


def hours_extract_ingest(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Typed hours, newest row per (unit_code, shift, ds); reports rows dropped for an unusable date."""
    store = store or TableStore(spark)
    cleaned, bad = clean.hours_extract_ingest(inputs.table(spark, data_dir, "hours_extracts"))
    path = store.replace("hours_clean", cleaned)
    dropped = bad.count()
    log.info("hours: %d rows dropped for an unusable date; clean table %s", dropped, path)
    return spark.read.parquet(path).select(
        "unit_code", "shift", "ds", "work_location", "abs_hours", "prod_hours", "total_hours", "row_no"
    )


def workbook_ingest(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Department-day facts from workbook rows, written as a table."""
    store = store or TableStore(spark)
    facts = clean.workbook_ingest(inputs.table(spark, data_dir, "workbook_rows"))
    path = store.replace("workbook_facts", facts)
    return spark.read.parquet(path)


def workbook_files_ingest(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Department-day hours from raw .xlsx files, written as a table.

    Files that can't be read don't stop the job: they are listed with a reason in
    the table ``unreadable_workbooks``.
    """
    store = store or TableStore(spark)
    columns = {"Department": "department", "Day": "day", "Absence hours": "absence_hours", "Theoretical hours": "theoretical_hours"}
    files = inputs.table(spark, data_dir, "workbook_files")
    scanned = scan_workbooks(files, "Department string, Day date, `Absence hours` double, `Theoretical hours` double")
    scanned = cut_lineage(scanned.withColumnsRenamed(columns))
    unreadable = spark.read.parquet(store.replace("unreadable_workbooks", scanned.filter(F.col("error").isNotNull()).select("file_name", "error")))
    for r in unreadable.limit(20).collect():
        log.warning("workbook %s could not be read: %s", r["file_name"], r["error"])
    return spark.read.parquet(store.replace("workbook_file_facts", clean.scanned_workbook_facts(scanned)))


def load_hours_csv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """CSV extracts of hours, in whatever layout each file has, as one typed table.

    One row per row of the files.  An unusable date is NULL, as are hours that are no
    finite number; other text stays as it is.
    """
    numbers = ["abs_hours", "prod_hours", "total_hours"]
    rows = scan_csv(spark, paths, ["row_no", "extract_name", "work_location", "unit_code", "shift", "work_date", *numbers], {"home_unit": "unit_code"})
    finite = lambda c: F.when(F.abs(c) < float("inf"), c)
    return rows.select(
        F.col("row_no").cast("long").alias("row_no"), "extract_name", *[F.nullif(c, F.lit("")).alias(c) for c in ("work_location", "unit_code", "shift")],
        valid_iso_date("work_date").alias("ds"), *[finite(F.col(c).try_cast("double")).alias(c) for c in numbers],
    )


def recode_units(spark: SparkSession, data_dir: str, keep_unmapped: bool = False) -> DataFrame:
    """Hours rows with the configured department of their unit code."""
    cm = inputs.table(spark, data_dir, "code_map").filter(F.col("code_kind") == "unit")
    rows = inputs.hours_clean(spark, data_dir)
    out = clean.recode(rows, "unit_code", cm, "department", keep_unmapped)
    return out.select("unit_code", "shift", "ds", "department", "abs_hours", "total_hours")


# DuckDB SQL of what these jobs compute, used by the tests.
RECODE_UNITS_SQL = """
WITH c AS (
  SELECT * FROM (
    SELECT regexp_replace(unit_code, '^\\s+|\\s+$', '', 'g') AS unit_code,
           regexp_replace(shift, '^\\s+|\\s+$', '', 'g') AS shift,
           CASE WHEN regexp_matches(regexp_replace(work_date, '^\\s+|\\s+$', '', 'g'), '^\\d{4}-\\d{2}-\\d{2}$')
                THEN try_strptime(regexp_replace(work_date, '^\\s+|\\s+$', '', 'g'), '%Y-%m-%d')::DATE END AS ds,
           CASE WHEN isnan(abs_hours) THEN NULL ELSE abs_hours END AS abs_hours,
           CASE WHEN isnan(total_hours) THEN NULL ELSE total_hours END AS total_hours,
           row_number() OVER (
             PARTITION BY regexp_replace(unit_code, '^\\s+|\\s+$', '', 'g'), regexp_replace(shift, '^\\s+|\\s+$', '', 'g'),
                          CASE WHEN regexp_matches(regexp_replace(work_date, '^\\s+|\\s+$', '', 'g'), '^\\d{4}-\\d{2}-\\d{2}$')
                               THEN try_strptime(regexp_replace(work_date, '^\\s+|\\s+$', '', 'g'), '%Y-%m-%d')::DATE END
             ORDER BY CASE extract_name WHEN 'hours_current_2026' THEN 2 ELSE 1 END DESC, row_no DESC) AS rn
    FROM hours_extracts
  ) WHERE ds IS NOT NULL AND rn = 1
)
SELECT c.unit_code, c.shift, c.ds, m.mapped_code AS department, c.abs_hours, c.total_hours
FROM c JOIN (SELECT DISTINCT ON (raw_code) raw_code, mapped_code FROM code_map WHERE code_kind = 'unit') m ON c.unit_code = m.raw_code
"""


def _ingest_sql():
    from ratecast.plans.rates import ATTENDANCE_CLEAN_SQL, HOURS_CLEAN_SQL, WORKBOOK_FACTS_SQL

    attendance = f"SELECT record_id, employee_code, shift, work_day, absent_hours, total_hours FROM ({ATTENDANCE_CLEAN_SQL})"
    return attendance, HOURS_CLEAN_SQL, WORKBOOK_FACTS_SQL


# The clean employee-day, hours and workbook tables the ingest jobs write.
ATTENDANCE_INGEST_SQL, HOURS_EXTRACT_INGEST_SQL, WORKBOOK_INGEST_SQL = _ingest_sql()
