"""Post-processing of forecasts and the published table contract.

The published table has nine columns in a fixed order (``PUBLISHED_COLUMNS``);
``stored_layout`` and ``published_layout`` convert between it and the
lower-case layout with ``series_id`` used by stored tables.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecast.functions import MEASURES, PUBLISHED_COLUMNS, STORED_COLUMNS, STORED_MEASURES, clip, nan_to_null, norm_key, round_even
from ratecast.session import attach


def published_layout(stored: DataFrame) -> DataFrame:
    """Lower-case stored layout (series_id, actual, ...) -> the nine published columns."""
    present = {c.lower(): c for c in stored.columns}
    cols = [F.col("ds").cast("date").alias("ds"), F.col(present.get("series_id", "ID")).alias("ID")]
    for m, s in zip(MEASURES, STORED_MEASURES):
        cols.append((F.col(present[s]).cast("double") if s in present else F.lit(None).cast("double")).alias(m))
    return stored.select(*cols)


def stored_layout(published: DataFrame) -> DataFrame:
    """The nine published columns -> the lower-case layout with ``series_id``."""
    present = {c.lower(): c for c in published.columns}
    cols = [F.col("ds").alias("ds"), F.col(present.get("id", "series_id")).alias("series_id")]
    for s in STORED_MEASURES:
        cols.append((F.col(present[s]).cast("double") if s in present else F.lit(None).cast("double")).alias(s))
    return published.select(*cols)


def order_bounds(df: DataFrame, point: str, lower: str, upper: str) -> DataFrame:
    """lower = min(lower, point), upper = max(upper, point), each where both values exist."""
    P, L, U = F.col(point), F.col(lower), F.col(upper)
    return df.withColumn(lower, F.when(P.isNotNull() & L.isNotNull() & (L > P), P).otherwise(L)).withColumn(
        upper, F.when(P.isNotNull() & U.isNotNull() & (U < P), P).otherwise(U)
    )


def enforce_bounds(df: DataFrame, point: str, lower: str, upper: str) -> DataFrame:
    """Clip all three to [0, 1], then order the bounds around the point; NULL stays NULL."""
    p, lo, hi = clip(point), clip(lower), clip(upper)
    return order_bounds(df.withColumn(point, p).withColumn(lower, lo).withColumn(upper, hi), point, lower, upper)


def forecast_columns(columns: list[str], step: str = r"yhat\d+") -> dict[str, tuple[str, str]]:
    """Point columns of raw model output, each with its lowest and highest quantile column.

    A quantile column is named after its point and a percentage, however written
    (``yhat1 5%``, ``yhat1 5.0 %``).  Output without a point column, or with fewer than two
    quantiles for one, is an error.
    """
    points = [c for c in columns if re.fullmatch(step, c)]
    if not points:
        raise ValueError("no point column in the raw forecast")
    found = {}
    for point in points:
        levels = sorted((float(m[1].replace(",", ".")), c) for c in columns if (m := re.fullmatch(rf"{point}[ _]*(\d+(?:[.,]\d+)?) *%", c)))
        if len(levels) < 2:
            raise ValueError(f"{point} has fewer than two quantile columns")
        found[point] = levels[0][1], levels[-1][1]
    return found


def extract_direct(raw: DataFrame, name: str = "Forecast", step: str = "yhat1") -> DataFrame:
    """Point and bounds of one step ahead, as ``name``, ``<name>_Lower`` and ``<name>_Upper`` beside the other columns."""
    steps = forecast_columns(raw.columns, step)
    return _from_steps(raw, steps, name)


def extract_latest(raw: DataFrame, order: list[str], key: str = "series_id", name: str = "forecast") -> DataFrame:
    """The forecast in force for each series, from raw output of many runs.

    Raw output has a row per run, series and day, and a column per step ahead
    (``yhat1``, ``yhat2``, ...); a run fills that of the step at which it reached the day.
    So a run's forecasts lie on a diagonal.  Only the newest run of a series counts, by
    ``order``; later runs may have left the series out.
    """
    newest = raw.groupBy(key).agg(F.max(F.struct(*order)).alias("_newest"))
    rows = raw.join(newest, key).filter(F.struct(*order) == F.col("_newest")).select(*[F.col(f"`{c}`") for c in raw.columns])
    return _from_steps(rows, forecast_columns(raw.columns), name)


def _from_steps(raw: DataFrame, steps: dict[str, tuple[str, str]], name: str) -> DataFrame:
    value = lambda columns: F.coalesce(*[nan_to_null(F.col(f"`{c}`").cast("double")) for c in columns])
    suffix = ("_Lower", "_Upper") if name[0].isupper() else ("_lower", "_upper")
    lower, upper = name + suffix[0], name + suffix[1]
    others = [c for c in raw.columns if not re.match(r"yhat\d", c)]
    trio = raw.select(*others, value(steps).alias(name), value(x for x, _ in steps.values()).alias(lower), value(x for _, x in steps.values()).alias(upper))
    return mask_bounds(enforce_bounds(trio, name, lower, upper), name, lower, upper)


def mask_implausible(df: DataFrame, point: str, cutoff: float) -> DataFrame:
    """A point strictly above ``cutoff`` becomes NULL."""
    return df.withColumn(point, F.when(F.col(point) > F.lit(cutoff), F.lit(None).cast("double")).otherwise(F.col(point)))


def mask_bounds(df: DataFrame, point: str, lower: str, upper: str) -> DataFrame:
    """Both bounds NULL wherever the point is NULL (run after every other mask)."""
    ok = F.col(point).isNotNull()
    return df.withColumn(lower, F.when(ok, F.col(lower))).withColumn(upper, F.when(ok, F.col(upper)))


def mask_forecasts(df: DataFrame, cutoff: float = 0.65, point: str = "forecast", lower: str = "forecast_lower", upper: str = "forecast_upper") -> DataFrame:
    return mask_bounds(mask_implausible(df, point, cutoff), point, lower, upper)


VINTAGE_TRIO = ["Forecast_Vintage", "Forecast_Vintage_Lower", "Forecast_Vintage_Upper"]
FORECAST_TRIO = ["Forecast", "Forecast_Lower", "Forecast_Upper"]


def assemble_output(actuals: DataFrame, forecast: DataFrame, vintage: DataFrame | None) -> DataFrame:
    """Actuals full-outer forecast on (ID, ds), then a left join of the vintage.

    Inputs: actuals (ID, ds, Actual); forecast (ID, ds, Forecast trio);
    vintage (ID, ds, vintage trio).  Keys compare upper-cased and trimmed;
    vintage keys in neither input are lost.
    """
    a = actuals.select(norm_key("ID").alias("ID"), "ds", "Actual")
    f = forecast.select(norm_key("ID").alias("ID"), "ds", *FORECAST_TRIO)
    out = a.join(f, ["ID", "ds"], "full")
    if vintage is not None:
        v = vintage.select(norm_key("ID").alias("ID"), "ds", *VINTAGE_TRIO)
        out = out.join(v, ["ID", "ds"], "left")
    else:
        for c in VINTAGE_TRIO:
            out = out.withColumn(c, F.lit(None).cast("double"))
    return out.select(*PUBLISHED_COLUMNS)


def fill_closed_days(df: DataFrame, actual: str = "Actual", value: float = 1.0) -> DataFrame:
    """A NULL actual up to the last observed date becomes ``value``; the future stays NULL."""
    m = df.agg(F.max(F.when(F.col(actual).isNotNull(), F.col("ds"))).alias("_max"))
    out = attach(df, m)
    filled = F.when(F.col(actual).isNull() & (F.col("ds") <= F.col("_max")), F.lit(value)).otherwise(F.col(actual))
    return out.withColumn(actual, filled).drop("_max")


def finalize_output(df: DataFrame, sort: bool = True) -> DataFrame:
    """Nine columns in order, doubles at 4 decimals (half to even), all-empty rows dropped."""
    present = {c.lower(): c for c in df.columns}
    cols = [F.col("ds").cast("date").alias("ds"), F.col(present.get("id", present.get("series_id", "ID"))).alias("ID")]
    for m in MEASURES:
        src = present.get(m.lower())
        v = F.col(src).try_cast("double") if src else F.lit(None).cast("double")
        cols.append(round_even(v, 4).alias(m))
    out = df.select(*cols).na.drop(how="all", subset=MEASURES)
    return out.orderBy("ds", "ID") if sort else out


__all__ = [
    "STORED_COLUMNS",
    "assemble_output",
    "enforce_bounds",
    "extract_direct",
    "extract_latest",
    "fill_closed_days",
    "finalize_output",
    "mask_bounds",
    "mask_forecasts",
    "mask_implausible",
    "order_bounds",
    "published_layout",
    "stored_layout",
]
