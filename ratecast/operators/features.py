"""Model features as Spark column expressions.

One definition serves fitting and prediction: a feature array per row,

    [1, t, hinge_1 .. hinge_C, yearly sin/cos 1..K_y, weekly sin/cos 1..K_w, event flags]

where t is time scaled to the series' training range, hinges are
``greatest(t - c_j, 0)`` at evenly spaced changepoints in the first part of
that range (so the last slope extends forward), Fourier terms use absolute
days with periods 365.25 and 7, and event flags are 0/1 per regressor name.
Specification values may be literals or columns (one configuration per
row), so a parameter search uses the same expressions as production.

A matching per-position penalty array is built the same way.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecast.operators.calendars import active_events, event_windows

YEAR_DAYS = 365.25
WEEK_DAYS = 7.0
MAX_WEEKLY_ORDER = 3


@dataclass(frozen=True)
class ModelSpec:
    """A forecasting model: trend + seasonality + events (+ autoregression) with penalties."""

    yearly_order: int = 6
    weekly_order: int = 3
    n_changepoints: int = 10
    changepoint_range: float = 0.8
    trend_penalty: float = 0.5
    season_penalty: float = 1.0
    event_penalty: float = 1.0
    event_lower: int = 0
    event_upper: int = 0
    use_events: bool = True
    loss: str = "squared"  # squared | huber | absolute
    n_lags: int = 0
    lag_penalty: float = 0.1
    horizon: int = 28
    levels: tuple[float, float] = (0.05, 0.95)
    interval: str = "residual"  # residual | pinball
    shared_seasonality: bool = False
    name: str = "model"
    extra: dict = field(default_factory=dict, compare=False, hash=False)

    def capped(self) -> "ModelSpec":
        """Daily data carries at most three weekly harmonics; higher orders are rank deficient."""
        return replace(self, weekly_order=min(self.weekly_order, MAX_WEEKLY_ORDER))


def _lit_or_col(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def _fourier(day: Column, order: Column, period: float) -> Column:
    ks = F.when(order >= 1, F.sequence(F.lit(1), order)).otherwise(F.array().cast("array<int>"))
    return F.flatten(
        F.transform(
            ks,
            lambda k: F.array(
                F.sin(F.lit(2 * math.pi / period) * k * day), F.cos(F.lit(2 * math.pi / period) * k * day)
            ),
        )
    )


def _hinges(t: Column, n_cp: Column, rng: Column) -> Column:
    js = F.when(n_cp >= 1, F.sequence(F.lit(1), n_cp)).otherwise(F.array().cast("array<int>"))
    return F.transform(js, lambda j: F.greatest(t - rng * j / n_cp, F.lit(0.0)))


def feature_array(
    ds: Column,
    t0: Column,
    span: Column,
    yearly: Column | int,
    weekly: Column | int,
    n_cp: Column | int,
    cp_range: Column | float,
    event_names: list[str],
    active: Column | None,
) -> Column:
    """The feature array of one row (see the module docstring)."""
    day = F.unix_date(ds).cast("double")
    t = (day - t0) / F.greatest(span, F.lit(1.0))
    yearly, weekly, n_cp, cp_range = map(_lit_or_col, (yearly, weekly, n_cp, cp_range))
    parts = [
        F.array(F.lit(1.0), t),
        _hinges(t, n_cp, cp_range),
        _fourier(day, yearly, YEAR_DAYS),
        _fourier(day, F.least(weekly, F.lit(MAX_WEEKLY_ORDER)), WEEK_DAYS),
    ]
    if event_names:
        act = F.coalesce(active, F.array().cast("array<string>"))
        parts.append(F.array(*[F.array_contains(act, F.lit(n)).cast("double") for n in event_names]))
    return F.concat(*parts).cast("array<double>")


def penalty_array(
    yearly, weekly, n_cp, trend_penalty, season_penalty, event_penalty, n_events: int
) -> Column:
    """Per-position penalty weights aligned with ``feature_array`` (0 for intercept and slope)."""
    yearly, weekly, n_cp, tp, sp, ep = map(_lit_or_col, (yearly, weekly, n_cp, trend_penalty, season_penalty, event_penalty))
    n_season = 2 * yearly + 2 * F.least(weekly, F.lit(MAX_WEEKLY_ORDER))
    parts = [
        F.array(F.lit(0.0), F.lit(0.0)),
        F.array_repeat(tp.cast("double"), n_cp.cast("int")),
        F.array_repeat(sp.cast("double"), n_season.cast("int")),
    ]
    if n_events:
        parts.append(F.array_repeat(ep.cast("double"), F.lit(n_events)))
    return F.concat(*parts)


def season_mask(yearly, weekly, n_cp, n_events: int) -> Column:
    """1.0 at seasonal positions, 0.0 elsewhere (to split local and shared blocks)."""
    yearly, weekly, n_cp = map(_lit_or_col, (yearly, weekly, n_cp))
    n_season = 2 * yearly + 2 * F.least(weekly, F.lit(MAX_WEEKLY_ORDER))
    parts = [
        F.array(F.lit(0.0), F.lit(0.0)),
        F.array_repeat(F.lit(0.0), n_cp.cast("int")),
        F.array_repeat(F.lit(1.0), n_season.cast("int")),
    ]
    if n_events:
        parts.append(F.array_repeat(F.lit(0.0), F.lit(n_events)))
    return F.concat(*parts)


def trend_features(panel: DataFrame, n_changepoints: int, changepoint_range: float = 0.8, key: list[str] = ("ID",)) -> DataFrame:
    """Add the trend part of the design: scaled time ``t`` and its changepoint hinges.

    ``t`` runs from 0 at each series' first observed day to 1 at its last;
    the hinges ``greatest(t - c_j, 0)`` sit at evenly spaced changepoints in
    the first ``changepoint_range`` of that span, so the last slope extends
    into the future unchanged.
    """
    key = list(key)
    scaled = panel.join(series_scaling(panel, key), key, "left")
    t = (F.unix_date("ds").cast("double") - F.col("_t0")) / F.greatest(F.col("_span"), F.lit(1.0))
    out = scaled.withColumn("t", t)
    out = out.withColumn("trend_hinges", _hinges(F.col("t"), F.lit(n_changepoints), F.lit(changepoint_range)).cast("array<double>"))
    return out.drop("_t0", "_span")


def seasonal_features(panel: DataFrame, yearly: int, weekly: int) -> DataFrame:
    """Add Fourier terms: sin and cos of 2 pi k day / P for k up to the order, P = 365.25 and 7."""
    day = F.unix_date("ds").cast("double")
    return panel.withColumn("yearly_terms", _fourier(day, F.lit(yearly), YEAR_DAYS).cast("array<double>")).withColumn(
        "weekly_terms", _fourier(day, F.least(F.lit(weekly), F.lit(MAX_WEEKLY_ORDER)), WEEK_DAYS).cast("array<double>")
    )


def regressor_calendar(events: DataFrame | None, lower: int, upper: int) -> tuple[DataFrame | None, list[str]]:
    """Active regressor names per date and the sorted list of all names.

    The names are configuration (a few hundred at most) and are read on the
    driver so that every feature array has the same layout.
    """
    if events is None:
        return None, []
    windows = event_windows(events, lower, upper)
    names = sorted(r["event"] for r in windows.select("event").distinct().collect())
    if len(names) > 2000:
        raise ValueError("too many event regressors")
    return active_events(windows), names


def with_features(
    rows: DataFrame,
    scaling: DataFrame,
    spec: ModelSpec,
    active: DataFrame | None,
    names: list[str],
    spec_cols: dict | None = None,
    key: list[str] = ("ID",),
    by_series: bool = False,
) -> DataFrame:
    """Attach ``features`` and ``_pen`` to (ID, ds, ...) rows.

    ``scaling`` holds per-series ``_t0`` and ``_span``; ``spec_cols`` may
    override spec values with columns of ``rows`` (parameter search).
    ``by_series`` sorts each partition by series for a grouped map: before the
    features exist, since they are many times as wide as the rest of a row.
    """
    sc = spec_cols or {}
    yearly = sc.get("yearly_order", spec.yearly_order)
    weekly = sc.get("weekly_order", spec.weekly_order)
    n_cp = sc.get("n_changepoints", spec.n_changepoints)
    cp_range = sc.get("changepoint_range", spec.changepoint_range)
    tp = sc.get("trend_penalty", spec.trend_penalty)
    sp = sc.get("season_penalty", spec.season_penalty)
    ep = sc.get("event_penalty", spec.event_penalty)
    # A series without observations has no scaling; its rows stay, with NULL features.
    out = rows.join(scaling, list(key), "left")
    if active is not None and names:
        out = out.join(active, "ds", "left")
        act = F.col("events")
    else:
        act = None
    if by_series:
        out = out.sortWithinPartitions(*key)
    feats = feature_array(F.col("ds"), F.col("_t0"), F.col("_span"), yearly, weekly, n_cp, cp_range, names, act)
    out = out.withColumn("features", feats).withColumn("_pen", penalty_array(yearly, weekly, n_cp, tp, sp, ep, len(names)))
    if spec.shared_seasonality:
        out = out.withColumn("_season", season_mask(yearly, weekly, n_cp, len(names)))
    return out.drop("events") if act is not None else out


def series_scaling(train: DataFrame, key: list[str] = ("ID",)) -> DataFrame:
    """Per-series time origin and span of the observed training rows."""
    obs = train.filter(F.col("y").isNotNull())
    return obs.groupBy(*key).agg(
        F.min(F.unix_date("ds")).cast("double").alias("_t0"),
        (F.max(F.unix_date("ds")) - F.min(F.unix_date("ds"))).cast("double").alias("_span"),
    )
