"""Shared inputs of the jobs: the source tables and the panels derived from them.

Every job takes a SparkSession and the folder holding the source tables
(one ``<name>.parquet`` each) and builds its input lazily from them, so
Catalyst sees one plan from scan to result and prunes columns and filters
at the scan.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecast.operators import clean, panel, rates
from ratecast.operators.publish import published_layout
from ratecast.session import partitions_for
from ratecast.sources.tables import read_table

HOLIDAY_REGION = "R1"


# The day on which the tables were loaded, taken as the date of a run unless the caller gives another.
RUN_DATE = date(2026, 11, 2)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "event_dates")


def holidays(spark: SparkSession, data_dir: str, region: str = HOLIDAY_REGION) -> DataFrame:
    return panel.holiday_dates(events(spark, data_dir), region)


def schedules(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "group_schedules")


def published(spark: SparkSession, data_dir: str) -> DataFrame:
    """The previous published table in the stored layout (ds, series_id, actual, ...)."""
    return table(spark, data_dir, "published_forecast")


def published_nine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The previous published table as the nine published columns."""
    return published_layout(published(spark, data_dir))


def forecast_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "forecast_log")


def forecast_log_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both 90% bounds of the logged forecasts, under the key of the log."""
    return table(spark, data_dir, "forecast_log_bounds")


def hours_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated, typed hours (one row per unit, shift and day)."""
    cleaned, _ = clean.hours_extract_ingest(table(spark, data_dir, "hours_extracts"))
    return cleaned


def hours_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rate per cost centre and shift, or per org unit."""
    return rates.hours_daily_rate(hours_clean(spark, data_dir))


def hours_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense daily panel of all hours series."""
    return panel.densify(hours_rates(spark, data_dir))


def shift_hours_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost-centre and shift series only (``unit - shift``)."""
    cleaned = hours_clean(spark, data_dir).filter(F.col("shift").isNotNull())
    return rates.hours_daily_rate(cleaned)


def unit_hours_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Org-unit series only (rows without a shift), ID = unit code."""
    cleaned = hours_clean(spark, data_dir).filter(F.col("shift").isNull())
    return rates.hours_daily_rate(cleaned)


def headcount_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates.rate_from_headcount(table(spark, data_dir, "headcount_daily"))


def attendance_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = table(spark, data_dir, "attendance_days")
    cleaned, _ = clean.attendance_ingest(raw, partitions=partitions_for(raw))
    return cleaned


def employee_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = table(spark, data_dir, "attendance_days")
    return rates.rate_from_employees(clean.valid_attendance_rows(raw), partitions=partitions_for(raw))


def workbook_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.workbook_ingest(table(spark, data_dir, "workbook_rows"))
