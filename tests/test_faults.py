"""Cases that once gave wrong results, on small rows made up for the test."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import ROUND_HALF_EVEN, Decimal

import pytest
from pyspark.sql import functions as F

from ratecast.functions.exprs import round_even
from ratecast.operators import clean, diagnostics, features, model, selection
from ratecast.operators.features import ModelSpec
from ratecast.plans import inputs, models, runs
from ratecast.plans import selection as selection_jobs
from ratecast.session import by_group, partitions_for
from ratecast.sources.tables import TableStore


def test_sums_beside_an_exact_half_round_to_even(spark):
    values = [0.01975, 0.02505, 0.1 + 0.2 - 0.3 + 0.00015, 0.12345, -0.00025]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in values], "v double").select(round_even("v")).collect()]
    exact = [float(Decimal(str(round(v, 10))).quantize(Decimal("0.0001"), ROUND_HALF_EVEN)) for v in values]
    assert got == exact


def test_constant_series_has_no_autocorrelation(spark):
    rows = spark.createDataFrame([("a", date(2024, 1, 1) + timedelta(days=i), 0.1) for i in range(100)], "ID string, ds date, y double")
    assert [r["acf"] for r in diagnostics.acf(rows).orderBy("lag").collect()][1:] == [None] * 30 or all(
        r["acf"] is None for r in diagnostics.acf(rows).where("lag > 0").collect()
    )
    assert not any(r["significant"] for r in diagnostics.pacf(rows).collect())


def test_experiments_rank_without_a_baseline(spark):
    rows = spark.createDataFrame([("x", "w1", None, 0.2, 0.0, 0.3), ("y", "w1", None, 0.1, 0.0, 0.2)], "experiment string, window string, ID string, MAE double, Bias double, RMSE double")
    got = {r["experiment"]: (r["rank"], r["mae_diff"]) for r in selection.rank_experiments(rows).collect()}
    assert got == {"y": (1, None), "x": (2, None)}


def test_every_hours_series_gets_a_quantile_forecast(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = models.quantile_forecast(spark, folder).groupBy("ID").agg(F.count("forecast").alias("n"))
    series = models.inputs.hours_rates(spark, folder).select("ID").distinct()
    assert series.join(got.where("n = 28"), "ID", "left_anti").isEmpty()


def test_a_run_freezes_what_it_published_before(spark, data_root, tmp_path):
    store, folder = TableStore(spark, str(tmp_path)), f"{data_root}/sf0.001"
    first = runs.shift_hours_forecast_run(spark, folder, store=store)
    # Two weeks of the first run's forecast are in the past by the second run.
    last = first.agg(F.max(F.when(F.col("Actual").isNotNull(), F.col("ds")))).first()[0]
    earlier = first.withColumn("Actual", F.when(F.col("ds") <= F.lit(last), F.col("Actual")))
    moved = earlier.withColumn("ds", F.date_sub("ds", 14))
    store.replace("published_shift_hours", moved)
    expected = moved.where(F.col("Forecast").isNotNull() & (F.col("ds") <= F.lit(last)))
    second = runs.shift_hours_forecast_run(spark, folder, store=store)
    frozen = second.where(F.col("Forecast_Vintage").isNotNull())
    assert expected.count() > 0
    assert expected.join(frozen, ["ID", "ds"], "left_anti").isEmpty()


def _series(name, days, value):
    start = date(2025, 1, 6)
    return [(name, start + timedelta(days=i), value(i)) for i in range(days)]


def test_short_series_are_fitted_and_unfitted_ones_stay(spark):
    monday = lambda i: 0.16 if i % 7 == 0 else 0.06
    rows = spark.createDataFrame(_series("short", 20, monday) + _series("long", 400, monday) + _series("empty", 20, lambda i: None), "ID string, ds date, y double")
    origin = date(2026, 2, 9)
    fitted, got = model.forecast(rows, ModelSpec(horizon=14), None, origin)
    points = got.withColumn("monday", F.weekday("ds") == 0).groupBy("ID").pivot("monday", [True, False]).agg(F.avg("point")).collect()
    points = {r["ID"]: (r["true"], r["false"]) for r in points}
    assert points["empty"] == (None, None)
    assert got.where("ID = 'empty'").count() == 14
    # The short series has the weekly shape too, only weaker.
    assert 0.01 < points["short"][0] - points["short"][1] < points["long"][0] - points["long"][1] < 0.11
    assert {r["ID"]: r["status"] for r in model.fit_summary(fitted).collect()} == {"short": "ok", "long": "ok", "empty": "no_observations"}


def test_features_are_built_after_the_shuffle(spark):
    rows = spark.createDataFrame(_series("a", 60, lambda i: 0.1 + i % 5 / 100), "ID string, ds date, y double").coalesce(1)
    plans = []
    original = model.cut_lineage
    try:
        model.cut_lineage = lambda df: plans.append(df) or original(df)
        model.fit(rows, ModelSpec(), None)
    finally:
        model.cut_lineage = original
    plan = plans[0]._jdf.queryExecution().optimizedPlan().toString()
    below = plan[plan.index("RepartitionByExpression") :]
    assert "features" in plan and "features" not in below


def test_a_fold_with_lags_equals_a_plain_forecast(spark):
    wave = lambda i: 0.1 + 0.04 * ((i // 9) % 2) + i % 7 / 500
    obs = spark.createDataFrame(_series("a", 300, wave), "ID string, ds date, y double")
    spec = ModelSpec(yearly_order=2, n_changepoints=2, n_lags=7, horizon=30)
    folds = selection.cv_folds(obs, n=1)
    got = selection.cross_validate(obs, folds, spec, None).first()
    fold = folds.first()
    _, expected = model.forecast(obs.where(F.col("ds") <= F.lit(fold["train_end"])), spec, None, fold["train_end"])
    errors = [abs(min(max(r["point"], 0), 1) - r["y"]) for r in expected.join(obs, ["ID", "ds"]).collect()]
    assert got["N"] == len(errors) == 30
    assert got["MAE"] == pytest.approx(sum(errors) / 30, abs=1e-9)


def test_search_scores_each_number_of_lags(spark):
    wave = lambda i: 0.1 + 0.04 * ((i // 9) % 2) + i % 7 / 500
    obs = spark.createDataFrame(_series("a", 300, wave), "ID string, ds date, y double")
    settings = {"n_changepoints": 2, "trend_penalty": 0.5, "season_penalty": 1.0, "yearly_order": 2}
    configs = [{"n_lags": n} | settings for n in (0, 7, 21)]
    table = spark.createDataFrame([(selection.config_id(c), *c.values(), False) for c in configs], selection.CONFIG_SCHEMA + ", incumbent boolean")
    got = {r["config_id"]: r["MAE"] for r in selection.search_configs(obs, table, ModelSpec(), None).collect()}
    assert len(got) == 3 and len(set(got.values())) == 3 and None not in got.values()


def _stored_attendance(spark, folder, employees):
    """Attendance made up for the test: one working day of so many employees, each record stored twice."""
    hours = F.when(F.col("id") % 4 == 0, 6.0).otherwise(0.0)
    rows = spark.range(employees).select(
        F.col("id").alias("record_id"), F.concat(F.lit("E"), F.col("id")).alias("employee_code"), F.lit("T1").alias("shift"),
        F.lit(date(2026, 10, 26)).alias("work_day"), F.lit("Workday").alias("day_kind"), hours.alias("absence_hours"),
    )
    rows.union(rows).write.parquet(f"{folder}/attendance_days.parquet")


def test_attendance_tasks_stay_small_as_the_table_grows(spark, tmp_path):
    _stored_attendance(spark, tmp_path, 2_000_000)
    raw = inputs.table(spark, str(tmp_path), "attendance_days")
    rates_ = inputs.employee_rates(spark, str(tmp_path))
    assert [tuple(r)[2:] for r in rates_.collect()] == [(0.125, 3_000_000.0, 24_000_000.0, 2_000_000)]
    largest = lambda rows: rows.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    assert partitions_for(raw, 100_000) == 40
    assert largest(clean.normalize_attendance(raw, partitions=partitions_for(raw, 100_000))) < 60_000


def test_series_are_sorted_before_their_features_exist(spark):
    rows = spark.createDataFrame([("a", date(2024, 1, 1), 0.1)], "ID string, ds date, y double")
    scaling = features.series_scaling(rows)
    wide = features.with_features(by_group(rows, "ID"), scaling, ModelSpec(), None, [], by_series=True)
    out = wide.groupBy("ID").applyInPandas(lambda pdf: pdf[["ID"]], "ID string")
    plan = out._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    above_features = plan[: plan.index("AS features")]
    assert "Sort " not in above_features
    assert by_group(rows, "ID", groups=1_000_000).rdd.getNumPartitions() == 5_000


def test_ablation_reads_attendance_once(spark, tmp_path):
    days = [date(2025, 1, 1) + timedelta(days=i) for i in range(300)]
    rows = [(i, f"E{i % 3}", "T1", d, float(i % 5), 0.0, "WORKDAY", str(d.year)) for i, d in enumerate(days)]
    schema = "record_id long, employee_code string, shift string, work_day date, absence_hours double, lateness_hours double, day_kind string, year_label string"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/attendance_days.parquet")
    spark.createDataFrame([("fair", date(2025, 5, 1), "R1")], "event string, ds date, region string").write.parquet(f"{tmp_path}/event_dates.parquet")
    results = selection_jobs.run_ablation(spark, str(tmp_path))
    assert not any("attendance_days" in f for f in results.inputFiles())
    assert results.filter("ID = 'T1' AND N > 0").count() == 27
