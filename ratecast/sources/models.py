"""Fitted models as a table, so that a later job can forecast without fitting again.

Every run owns one part of the table: storing a run again replaces its models and
leaves those of other runs alone.  A row holds all that a forecast of its series needs
except the event calendar, which is stored once per run beside it.
"""

from __future__ import annotations

import json
from dataclasses import asdict
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratecast.operators.features import ModelSpec
from ratecast.operators.model import FittedModel, future_frame, predict
from ratecast.sources.tables import TableStore


def save_models(store: TableStore, name: str, run_id: str, model: FittedModel, train: DataFrame, origin) -> None:
    """Store the models of one run, fitted on ``train`` (key, ds, y) to forecast the days after ``origin``.

    Series without an observed value have no model.
    """
    seen = train.filter(F.col("y").isNotNull()).groupBy(*model.key).agg(F.max("ds").alias("train_end"), F.count("*").alias("n_days"))
    about = [F.lit(run_id).alias("run_id"), F.lit(str(origin)).cast("date").alias("origin"), F.lit(json.dumps(asdict(model.spec))).alias("spec"), F.array(*map(F.lit, model.names)).cast("array<string>").alias("event_names")]
    rows = model.coefs.join(model.scaling, model.key).join(seen, model.key)
    if model.active is not None:
        store.replace_part(f"{name}_events", run_id, model.active.withColumn("run_id", F.lit(run_id)))
    store.replace_part(name, run_id, rows.select(*about, "*"))


def stored_models(store: TableStore, name: str, key: tuple[str, ...] = ("ID",)) -> DataFrame:
    """All stored models; ``is_latest`` marks the one of each series from the greatest run id."""
    newest = F.max("run_id").over(Window.partitionBy(*key))
    return store.read_parts(name).withColumn("is_latest", F.col("run_id") == newest)


def forecast_from_stored(store: TableStore, name: str, key: tuple[str, ...] = ("ID",)) -> DataFrame:
    """Forecast each series from its latest stored model: the key, ``run_id``, ``ds``, ``step``, ``point``, ``lower``, ``upper``."""
    latest = stored_models(store, name, key).filter("is_latest").drop("is_latest")
    runs = latest.select("run_id", "origin", "spec", "event_names").distinct().collect()
    out = []
    for run in runs:
        settings = {k: tuple(v) if isinstance(v, list) else v for k, v in json.loads(run["spec"]).items()}
        rows = latest.filter(F.col("run_id") == run["run_id"])
        active = store.read(f"{name}_events/{run['run_id']}").drop("run_id") if run["event_names"] else None
        scaling, coefs = rows.select(*key, "_t0", "_span"), rows.drop("_t0", "_span", "run_id", "origin", "spec", "event_names", "train_end", "n_days")
        model = FittedModel(coefs, scaling, ModelSpec(**settings), list(run["event_names"]), active, list(key))
        future = future_frame(rows.select(*key), run["origin"], model.spec.horizon, key)
        out.append(predict(model, future).withColumn("run_id", F.lit(run["run_id"])))
    return reduce(DataFrame.unionByName, out)
