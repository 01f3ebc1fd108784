"""Run ledgers: the forecast log and the run history.

The log keeps every run's forecast keyed by (run_id, ds, series_id) and is
partitioned by ``run_date`` when written.  Backfilling actuals never
overwrites a filled value, and appending a run that is already logged adds
nothing, so replaying a run is harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratecast.functions.schema import ddl_schema
from ratecast.functions import norm_key
from ratecast.session import attach

LOG_SCHEMA = ddl_schema(
    "run_id string, run_date date, model_version string, ds date, series_id string, horizon_days int, "
    "forecast_value double, actual_value double"
)
LOG_COLUMNS = [f.name for f in LOG_SCHEMA.fields]


def log_backfill(log: DataFrame, actuals: DataFrame, closed_value: float = 1.0) -> DataFrame:
    """Fill NULL ``actual_value`` from actuals (ID, ds, y) below ``closed_value``; keys compare trimmed, upper case."""
    a = actuals.filter(F.col("y").isNotNull() & (F.col("y") < F.lit(closed_value))).select(
        norm_key("ID").alias("_ak"), F.col("ds").alias("_ds"), F.col("y").alias("_y")
    )
    a = a.groupBy("_ak", "_ds").agg(F.first("_y").alias("_y"))
    j = log.withColumn("_k", norm_key("series_id")).join(a, (F.col("_k") == F.col("_ak")) & (F.col("ds") == F.col("_ds")), "left")
    return j.select(*[F.coalesce(F.col("actual_value"), F.col("_y")).alias(c) if c == "actual_value" else F.col(c) for c in LOG_COLUMNS])


def log_append(log: DataFrame, forecast: DataFrame, run_id: str, run_date, model_version: str, origin) -> DataFrame:
    """Append forecast rows after ``origin`` (masked ones included) unless already logged."""
    o = F.lit(str(origin)).cast("date")
    new = forecast.filter(F.col("ds") > o).select(
        F.lit(run_id).alias("run_id"),
        F.lit(str(run_date)).cast("date").alias("run_date"),
        F.lit(model_version).alias("model_version"),
        F.col("ds").cast("date").alias("ds"),
        F.col("series_id"),
        F.datediff(F.col("ds"), o).alias("horizon_days"),
        F.col("forecast").cast("double").alias("forecast_value"),
        F.lit(None).cast("double").alias("actual_value"),
    ).dropDuplicates(["run_id", "ds", "series_id"])
    fresh = new.join(log.select("run_id", "ds", "series_id"), ["run_id", "ds", "series_id"], "left_anti")
    return log.select(*LOG_COLUMNS).unionByName(fresh.select(*LOG_COLUMNS))


def forecast_log_update(
    log: DataFrame, actuals: DataFrame, forecast: DataFrame, run_id: str, run_date, model_version: str, origin
) -> DataFrame:
    """Backfill first, then append; repeated log rows count once."""
    base = log.select(*LOG_COLUMNS).distinct()
    return log_append(log_backfill(base, actuals), forecast, run_id, run_date, model_version, origin)


def forecasts_in_force(log: DataFrame) -> DataFrame:
    """Per series and day the forecast of the newest run that logged one, with the actual: what planners last saw."""
    logged = log.filter(F.col("forecast_value").isNotNull())
    newest = F.max_by("forecast_value", F.struct("run_date", "run_id"))
    return logged.groupBy("series_id", "ds").agg(newest.alias("forecast_value"), F.max("actual_value").alias("actual_value"))


def forecast_changes(log: DataFrame) -> DataFrame:
    """How far each run moved the forecast that the run before it had logged for the same series and day.

    Runs follow each other by date, then by id.  A masked forecast (NULL) is not
    skipped: both the run that masked and the one after it have no change.
    """
    earlier = Window.partitionBy("series_id", "ds").orderBy("run_date", "run_id")
    # Repeated rows lie in the partition of their series and day, so one shuffle serves both steps.
    rows = log.select("series_id", "ds", "run_id", "run_date", "horizon_days", "forecast_value").repartition("series_id", "ds").distinct()
    rows = rows.withColumn("previous_value", F.lag("forecast_value").over(earlier))
    return rows.withColumn("change", F.col("forecast_value") - F.col("previous_value"))


HISTORY_SCHEMA = ddl_schema(
    "job string, run_id string, run_date date, model_version string, data_start date, data_end date, train_end date, "
    "horizon_start date, horizon_end date, series int, excluded array<string>, "
    "n_current bigint, mae_current double, bias_current double, wmae_current double, "
    "n_frozen bigint, mae_frozen double, bias_frozen double, wmae_frozen double, "
    "ready bigint, monitor bigint, revise bigint, flag string, loss double, seconds double"
)


def run_history(
    spark: SparkSession,
    run: dict,
    windows: DataFrame,
    current: DataFrame,
    frozen: DataFrame,
    flag: DataFrame,
    model_loss: DataFrame | None = None,
) -> DataFrame:
    """One audit row per run from one-row aggregates (each joined as a single broadcast row).

    ``windows``: data_start, data_end, train_end, horizon_start, horizon_end,
    series; ``current`` / ``frozen``: N, MAE, Bias, WMAE; ``flag``: flag,
    ready, monitor, revise; ``model_loss``: loss.
    """
    ident = spark.createDataFrame(
        [(run["job"], run["run_id"], str(run["run_date"]), run.get("model_version", ""), list(run.get("excluded", [])), float(run.get("seconds", 0.0)))],
        "job string, run_id string, run_date string, model_version string, excluded array<string>, seconds double",
    ).withColumn("run_date", F.col("run_date").cast("date"))
    cur = current.select(
        F.col("N").alias("n_current"), F.col("MAE").alias("mae_current"), F.col("Bias").alias("bias_current"), F.col("WMAE").alias("wmae_current")
    )
    fro = frozen.select(
        F.col("N").alias("n_frozen"), F.col("MAE").alias("mae_frozen"), F.col("Bias").alias("bias_frozen"), F.col("WMAE").alias("wmae_frozen")
    )
    loss = model_loss if model_loss is not None else spark.range(1).select(F.lit(None).cast("double").alias("loss"))
    # Every part is a one-row aggregate, so each attach adds columns to the single row.
    row = ident
    for part in (windows, cur, fro, flag.select("flag", "ready", "monitor", "revise"), loss.select("loss")):
        row = attach(row, part)
    return row.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in HISTORY_SCHEMA.fields])
