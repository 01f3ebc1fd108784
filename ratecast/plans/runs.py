"""Weekly forecast runs, one per kind of source, each publishing a new table version.

Every run: check the input, build the daily rate panel, fit per series on
the executors, post-process the forecast (bounds, masks), freeze vintages
from the previous table, assemble and finalize the nine published columns,
write a complete new version, then audit what was written.  Ledger runs also
backfill and append the forecast log and append a run-history row.
"""

from __future__ import annotations

import logging
import time
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecast import __version__
from ratecast.functions import MEASURES, PUBLISHED_COLUMNS, series_group
from ratecast.operators import accuracy, audit, checks, clean, ledger, model, panel, publish, rates, vintage
from ratecast.plans import inputs
from ratecast.plans.models import PRESETS
from ratecast.sources import models
from ratecast.sources.tables import TableStore, export_csv, write_forecast_table
from ratecast.session import cut_lineage, new_version, output_root

log = logging.getLogger("ratecast")

FORECAST_COLS = ["Forecast", "Forecast_Lower", "Forecast_Upper"]
VINTAGE_COLS = ["Forecast_Vintage", "Forecast_Vintage_Lower", "Forecast_Vintage_Upper"]


# ----------------------------------------------------------------------------- shared steps


def _last_observed(df: DataFrame, value: str = "y") -> date:
    return df.agg(F.max(F.when(F.col(value).isNotNull(), F.col("ds")))).first()[0]


def _check_hours(spark: SparkSession, hours: DataFrame) -> None:
    """Hours input rules: rows present, a positive total, some non-negative absent hours."""
    agg = hours.agg(
        F.count(F.lit(1)).alias("rows"), F.sum("total_hours").alias("total"), F.max("abs_hours").alias("max_abs")
    ).first()
    failed = []
    if not agg["rows"]:
        failed.append("has_rows")
    if not agg["total"] or agg["total"] <= 0:
        failed.append("total_sum_positive")
    if agg["max_abs"] is None or agg["max_abs"] < 0:
        failed.append("absent_not_all_negative")
    if failed:
        raise checks.CheckFailed("hours input rules failed: " + ", ".join(failed))


def _freshness(df: DataFrame, date_col: str, as_of, max_days: int = 14, notify=None) -> dict:
    """Freshness against the run date ``as_of``, which never comes from the data it checks."""
    return checks.enforce_freshness(checks.check_freshness(df, date_col, as_of, max_days), notify)


def _forecast_frame(pred: DataFrame) -> DataFrame:
    """(ID, ds, point, lower, upper) -> (ID, ds, Forecast trio) with bounds clipped and ordered."""
    out = pred.select("ID", "ds", F.col("point").alias("Forecast"), F.col("lower").alias("Forecast_Lower"), F.col("upper").alias("Forecast_Upper"))
    return publish.enforce_bounds(out, *FORECAST_COLS)


def _previous(spark: SparkSession, data_dir: str, store: TableStore, name: str, seeded: bool = True) -> DataFrame:
    """The table this run published last time; on a first run ``published_forecast``, its totals named as here, or nothing unless ``seeded``."""
    first = inputs.published(spark, data_dir)
    own, existed = store.read_or_empty(name, publish.published_layout(first).schema)
    if existed:
        return publish.stored_layout(own)
    if not seeded:
        return first.limit(0)
    return first.withColumn("series_id", F.regexp_replace("series_id", r"^(TOTAL [^-]+)-.*$", "$1"))


def _vintage_frame(stored_vintage: DataFrame) -> DataFrame:
    """Frozen vintages as published; a forecast may have been stored with a bound on the wrong side of its point."""
    vin = stored_vintage.select(
        F.col("series_id").alias("ID"),
        "ds",
        F.col("forecast_vintage").alias("Forecast_Vintage"),
        F.col("forecast_vintage_lower").alias("Forecast_Vintage_Lower"),
        F.col("forecast_vintage_upper").alias("Forecast_Vintage_Upper"),
    )
    return publish.order_bounds(vin, *VINTAGE_COLS)


def _publish(
    spark: SparkSession,
    store: TableStore,
    name: str,
    table: DataFrame,
    weekends_closed: bool,
    snapshot: bool,
    max_date: date,
) -> DataFrame:
    """Finalize, write a complete new version, optionally export a CSV snapshot, then audit it."""
    final = publish.finalize_output(table)
    path, n = write_forecast_table(store, name, final, MEASURES)
    written = spark.read.parquet(path)
    if snapshot:
        folder = export_csv(written.orderBy("ds", "ID"), f"{store.path('snapshots')}/{name}/{new_version()}", max_date.strftime("%m-%d-%Y"))
        log.info("snapshot written to %s", folder)
    rules = audit.enforce_audit(audit.audit_output(written, weekends_closed))
    log.info("published %d rows to %s; audit: %s", n, path, ", ".join(f"{r['rule']}={r['violations']}" for r in rules))
    return written


# ----------------------------------------------------------------------------- hours runs


def _hours_run(spark: SparkSession, data_dir: str, kind: str, store: TableStore | None, as_of, notify, replay: bool = False) -> DataFrame:
    """One hours run.  A ``replay`` of an earlier day sees only hours before it, and starts without an earlier table."""
    store = store or TableStore(spark)
    spec = PRESETS["shift_hours" if kind == "shift" else "area_hours"]
    cleaned, _ = clean.hours_extract_ingest(inputs.table(spark, data_dir, "hours_extracts"))
    if replay:
        cleaned = cleaned.filter(F.col("ds") < F.lit(str(as_of)).cast("date"))
    cleaned = cleaned.filter(F.col("shift").isNotNull() if kind == "shift" else F.col("shift").isNull())
    cleaned = cleaned.cache()
    _check_hours(spark, cleaned)
    _freshness(cleaned, "ds", as_of, notify=notify)
    if kind == "unit":
        cm = inputs.table(spark, data_dir, "code_map").filter(F.col("code_kind") == "unit")
        missing = [r["raw_code"] for r in checks.missing_keys(cm, inputs.table(spark, data_dir, "hours_extracts"), "raw_code", "unit_code").collect()]
        if missing:
            log.warning("configured unit codes missing from the data: %s", ", ".join(sorted(missing)))
    hol = inputs.holidays(spark, data_dir)
    rate = cut_lineage(panel.mask_non_working(rates.hours_daily_rate(cleaned), ["y"], hol))
    max_date = _last_observed(rate)
    ev = inputs.events(spark, data_dir)
    train = panel.densify(rate.filter(F.col("ds") <= F.lit(max_date)))
    _, pred = model.forecast(train, spec, ev, max_date)
    fc = cut_lineage(publish.mask_bounds(panel.mask_non_working(_forecast_frame(pred), FORECAST_COLS, hol), *FORECAST_COLS))
    prev = _previous(spark, data_dir, store, f"published_{kind}_hours", seeded=not replay)
    vin, report = vintage.vintage_by_cutoff(prev, max_date)
    r = report.first()
    log.info("vintage cut-off %s, %s newly frozen", r["last_vintage_date"], r["frozen"])
    table = publish.assemble_output(rate.select("ID", "ds", F.col("y").alias("Actual")), fc, _vintage_frame(vin))
    return _publish(spark, store, f"published_{kind}_hours", table, weekends_closed=True, snapshot=(kind == "shift"), max_date=max_date)


def shift_hours_forecast_run(spark: SparkSession, data_dir: str, store: TableStore | None = None, as_of=inputs.RUN_DATE, notify=None) -> DataFrame:
    """Cost-centre and shift hours to a 28-day forecast with 90% bounds, published with frozen vintages."""
    return _hours_run(spark, data_dir, "shift", store, as_of, notify)


def area_hours_forecast_run(spark: SparkSession, data_dir: str, store: TableStore | None = None, as_of=inputs.RUN_DATE, notify=None) -> DataFrame:
    """Org-unit hours to a 28-day robust forecast with 90% bounds, published with frozen vintages."""
    return _hours_run(spark, data_dir, "unit", store, as_of, notify)


def consecutive_weekly_runs(
    spark: SparkSession,
    data_dir: str,
    run_dates: tuple[str, ...] = ("2026-10-12", "2026-10-19", "2026-10-26"),
    store: TableStore | None = None,
    notify=None,
) -> DataFrame:
    """Replay the weekly shift-hours run on several days in a row: all rows that each published, with ``run_date``.

    Each run reads the table that the one before it published, so that its forecasts
    become frozen vintages.  Shows what planners would have seen, week by week.
    """
    store = store or TableStore(spark, f"{output_root(spark)}/weekly_replay/{new_version()}")
    published = []
    for day in run_dates:
        table = _hours_run(spark, data_dir, "shift", store, date.fromisoformat(str(day)), notify, replay=True)
        published.append(table.select(F.lit(str(day)).cast("date").alias("run_date"), *PUBLISHED_COLUMNS))
    return reduce(DataFrame.union, published)


def save_models(
    spark: SparkSession,
    data_dir: str,
    runs: tuple[tuple[str, str, bool], ...] = (("20261026_060000", "2026-10-26", True), ("20261102_060000", "2026-11-02", False)),
    store: TableStore | None = None,
) -> DataFrame:
    """Fit and store a model per series for every weekly run, and list the stored models.

    A run is (run id, day, whether org units are fitted too); it sees the days before its
    own.  ``sources.models.forecast_from_stored`` forecasts each series from its latest.
    """
    store = store or TableStore(spark)
    events = inputs.events(spark, data_dir)
    for run_id, day, with_units in runs:
        hours = inputs.hours_rates(spark, data_dir) if with_units else inputs.shift_hours_rates(spark, data_dir)
        train = cut_lineage(hours.filter(F.col("ds") < F.lit(day).cast("date")))
        origin = date.fromisoformat(day) - timedelta(days=1)
        models.save_models(store, "series_models", run_id, model.fit(train, PRESETS["shift_hours"], events, origin=origin), train, origin)
    own = models.stored_models(store, "series_models").filter(F.col("run_id").isin([r[0] for r in runs]))
    return own.select("run_id", "ID", "train_end", F.col("n_days").alias("n_obs"), "is_latest")


# ----------------------------------------------------------------------------- headcount run


def headcount_forecast_run(spark: SparkSession, data_dir: str, store: TableStore | None = None, as_of=inputs.RUN_DATE, notify=None) -> DataFrame:
    """Two schedule groups, weighted totals, a model per group, verdicts, forecast log and run history."""
    t0 = time.time()
    store = store or TableStore(spark)
    raw = inputs.table(spark, data_dir, "headcount_daily")
    checks.enforce(checks.validate_input(spark, raw))
    _freshness(raw, "dt", as_of, notify=notify)
    sched = inputs.schedules(spark, data_dir)
    leaf = rates.rate_from_headcount(raw)
    # Stored once: the exclusion, its ID list and the dense panel all read it.
    totals = cut_lineage(rates.total_weighted(leaf))
    kept, excluded = panel.exclude_series(totals, days=100, threshold=0.65)
    excluded_ids = [r["ID"] for r in excluded.collect()]
    dense = panel.densify(kept, value_cols=["y"])
    masked = cut_lineage(panel.mask_off_schedule(dense, ["y"], sched).withColumn("group", series_group("ID")))
    max_date = _last_observed(masked)
    split = max_date - timedelta(days=2)
    ev = inputs.events(spark, data_dir)
    train = masked.filter(F.col("ds") <= F.lit(split))
    specs = {"A": PRESETS["headcount_a"], "B": PRESETS["headcount_b"]}
    fitted, pred = model.fit_by_group(train, specs, PRESETS["headcount_a"], ev, split)
    fc = publish.mask_implausible(_forecast_frame(pred), "Forecast", 0.65)
    fc = panel.mask_off_schedule(fc, ["Forecast"], sched)
    fc = cut_lineage(publish.mask_bounds(fc, *FORECAST_COLS))
    prev = _previous(spark, data_dir, store, "published_headcount")
    vin, _ = vintage.vintage_by_cutoff(prev, max_date)
    actual = masked.filter(F.col("ds") <= F.lit(max_date)).select("ID", "ds", F.col("y").alias("Actual"))
    table = cut_lineage(publish.assemble_output(actual, fc.filter(F.col("ds") > F.lit(max_date)), _vintage_frame(vin)))
    # Monitoring on (split - 30, split]: scheduled days with an actual below 1 and a vintage.
    stored = publish.stored_layout(table)
    evald = accuracy.evaluation_rows(stored, split, 30, sched)
    verdicts = accuracy.series_verdicts(evald)
    flag = accuracy.quality_flag(verdicts, evald).cache()
    f = flag.first()
    log.info("quality flag %s (ready %s, monitor %s, revise %s)", f["flag"], f["ready"], f["monitor"], f["revise"])
    shown = publish.fill_closed_days(table)
    written = _publish(spark, store, "published_headcount", shown, weekends_closed=False, snapshot=True, max_date=max_date)
    _ledgers(spark, data_dir, store, stored, split, max_date, excluded_ids, evald, flag, t0, leaf, "headcount", [m for _, m in fitted])
    return written


def _ledgers(spark, data_dir, store, stored, origin, max_date, excluded, evald, flag, t0, actuals, job, fitted):
    """Forecast log (backfill, then append this run) and the run's row in the history, which replaces one of the same job and day."""
    run_date = max_date + timedelta(days=2)
    run = {
        "job": job,
        "run_id": run_date.strftime("%Y%m%d") + "_000000",
        "run_date": run_date,
        "model_version": f"ratecast-{__version__}",
        "excluded": excluded,
    }
    prev_log, existed = store.read_or_empty("forecast_log", ledger.LOG_SCHEMA)
    base_log = prev_log if existed else inputs.forecast_log(spark, data_dir)
    updated = ledger.forecast_log_update(base_log.select(*ledger.LOG_COLUMNS), actuals, stored, run["run_id"], run_date, run["model_version"], origin)
    logged = spark.read.parquet(store.replace("forecast_log", updated, partition_by=["run_date"]))
    windows = stored.agg(
        F.min("ds").alias("data_start"),
        F.lit(max_date).alias("data_end"),
        F.lit(origin).alias("train_end"),
        F.min(F.when(F.col("ds") > F.lit(origin), F.col("ds"))).alias("horizon_start"),
        F.max(F.when(F.col("forecast").isNotNull(), F.col("ds"))).alias("horizon_end"),
        F.count_distinct("series_id").cast("int").alias("series"),
    )
    # This run's forecasts have no actuals yet: score those that were in force on the days just observed.
    scored = logged.join(stored.select("series_id").distinct(), "series_id", "left_semi").filter(F.col("ds").between(max_date - timedelta(days=30), max_date))
    current = accuracy.accuracy(ledger.forecasts_in_force(scored), "actual_value", "forecast_value")
    loss = reduce(DataFrame.union, [m.coefs.select("loss") for m in fitted]).agg(F.avg("loss").alias("loss"))
    frozen = accuracy.accuracy(evald)
    run["seconds"] = time.time() - t0
    store.replace_part("run_history", f"{job}-{run['run_id']}", ledger.run_history(spark, run, windows, current, frozen, flag, loss))


# ----------------------------------------------------------------------------- workbook run


def workbook_forecast_run(spark: SparkSession, data_dir: str, store: TableStore | None = None, as_of=inputs.RUN_DATE, notify=None) -> DataFrame:
    """Monthly workbooks to a 365-day forecast per department plus a pooled total, rolling 4-week vintage."""
    store = store or TableStore(spark)
    facts = inputs.workbook_facts(spark, data_dir)
    _freshness(facts.withColumnRenamed("day", "ds"), "ds", as_of, notify=notify)
    leaf_total = rates.total_pooled(facts.withColumnRenamed("department", "ID").withColumnRenamed("day", "ds"), "absence_hours", "theoretical_hours")
    kept, _ = panel.exclude_series(leaf_total, days=100, threshold=0.6, protected_prefix="TOTAL")
    masked = cut_lineage(panel.mask_non_working(panel.densify(kept), ["y"], None, christmas=False))
    max_date = _last_observed(masked)
    origin = max_date - timedelta(days=2)
    spec = PRESETS["workbook"]
    _, pred = model.forecast(masked.filter(F.col("ds") <= F.lit(origin)), spec, inputs.events(spark, data_dir), origin)
    fc = publish.mask_implausible(_forecast_frame(pred), "Forecast", 0.75)
    fc = cut_lineage(publish.mask_bounds(panel.mask_non_working(fc, ["Forecast"], None, christmas=False), *FORECAST_COLS))
    seed = inputs.published(spark, data_dir)
    prev, existed = store.read_or_empty("published_workbook", publish.published_layout(seed).schema)
    vin, source = vintage.vintage_bootstrap(publish.stored_layout(prev) if existed else None, seed, max_date)
    log.info("rolling vintage from the %s table", source)
    actual = masked.filter(F.col("ds") <= F.lit(max_date)).select("ID", "ds", F.col("y").alias("Actual"))
    table = publish.assemble_output(actual, fc.filter(F.col("ds") > F.lit(max_date)), _vintage_frame(vin))
    return _publish(spark, store, "published_workbook", table, weekends_closed=True, snapshot=False, max_date=max_date)


# ----------------------------------------------------------------------------- employee run


def employee_forecast_run(spark: SparkSession, data_dir: str, store: TableStore | None = None, as_of=inputs.RUN_DATE, notify=None) -> DataFrame:
    """Employee-days to shift rates, 30-day forecast, vintage frozen on actuals, mean total, ledgers."""
    t0 = time.time()
    store = store or TableStore(spark)
    # The large table is read and shuffled once, into stored shift-day rates;
    # the checks below read those rates (every valid row is in one of them).
    shift_rates = cut_lineage(inputs.employee_rates(spark, data_dir))
    if shift_rates.limit(1).count() == 0:
        raise checks.CheckFailed("no attendance row survived cleaning")
    _freshness(shift_rates, "ds", as_of, notify=notify)
    max_date = _last_observed(shift_rates)
    dense = panel.densify(shift_rates.select("ID", "ds", "y"))
    fitted, pred = model.forecast(dense, PRESETS["employee"], inputs.events(spark, data_dir), max_date)
    fc = cut_lineage(_forecast_frame(pred))
    prev = _previous(spark, data_dir, store, "published_employee")
    vin = vintage.vintage_on_actual(prev, shift_rates)
    actual = shift_rates.select("ID", "ds", F.col("y").alias("Actual"))
    leaves = publish.assemble_output(actual, fc, _vintage_frame(vin))
    cols = MEASURES
    stored = rates.total_mean(leaves.withColumnRenamed("ID", "series_id"), cols)
    table = stored.withColumnRenamed("series_id", "ID")
    table = cut_lineage(table)
    stored_l = publish.stored_layout(table)
    evald = accuracy.evaluation_rows(stored_l)
    acc = accuracy.accuracy(evald).first()
    log.info("employee run accuracy: N=%s MAE=%s Bias=%s", acc["N"], acc["MAE"], acc["Bias"])
    written = _publish(spark, store, "published_employee", table, weekends_closed=False, snapshot=False, max_date=max_date)
    flag = accuracy.quality_flag(accuracy.series_verdicts(evald), evald)
    _ledgers(spark, data_dir, store, stored_l, max_date, max_date, [], evald, flag, t0, shift_rates, "employee", [fitted])
    return written


