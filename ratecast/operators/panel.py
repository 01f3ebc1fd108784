"""Panel shaping: dense calendars, gap filling, masks, exclusions, splits, lag arrays.

The panel is long, ``(ID, ds, y)``.  Windows always partition by ``ID`` and
order by ``ds``; one series is at most one row per calendar day, so a
window partition stays bounded by the calendar, not by the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratecast.functions import christmas_eve, is_weekend, series_group, weekday
from ratecast.session import attach, by_group


def series_window() -> Window:
    """Rows of one series in date order."""
    return Window.partitionBy("ID").orderBy("ds")


def densify(panel: DataFrame, freq: str = "daily", ids: DataFrame | None = None, value_cols: list[str] = ("y",)) -> DataFrame:
    """Every series on every date from the panel's first to last date; gaps NULL.

    The date range is global (one-row aggregate, broadcast); each series row
    generates its own dates, so there is no product of two large sides.
    The series are spread first: their names are few bytes, and adaptive
    execution would have one task write out the calendars of all.
    """
    bounds = panel.agg(F.min("ds").alias("_lo"), F.max("ds").alias("_hi"))
    series = ids if ids is not None else panel.select("ID").distinct()
    grid = attach(by_group(series, "ID"), bounds).filter(F.col("_lo").isNotNull())
    grid = grid.select("ID", F.explode(F.sequence("_lo", "_hi")).alias("ds"))
    if freq == "weekdays":
        grid = grid.filter(weekday("ds") < 5)
    elif freq != "daily":
        raise ValueError(f"unknown frequency {freq!r}")
    # Merged, since a panel that packs well would be broadcast whole at many times its packed size.
    values = panel.select("ID", "ds", *value_cols).hint("merge")
    return grid.join(values, ["ID", "ds"], "left")


def interpolate(panel: DataFrame, value: str = "y") -> DataFrame:
    """Linear fill of every gap in time; both ends take the nearest known value."""
    known = F.when(F.col(value).isNotNull(), F.struct(F.unix_date("ds").alias("t"), F.col(value).alias("v")))
    before = F.last(known, ignorenulls=True).over(series_window().rowsBetween(Window.unboundedPreceding, 0))
    # Only gaps look ahead. ``lead`` walks a series once; a frame up to its end would be read again for every row.
    after = F.expr("lead(_known) IGNORE NULLS OVER (PARTITION BY ID ORDER BY ds)")
    p = panel.withColumn("_known", known).withColumn("_p", before).withColumn("_n", after).drop("_known")
    t = F.unix_date("ds")
    line = F.col("_p.v") + (F.col("_n.v") - F.col("_p.v")) * (t - F.col("_p.t")) / (F.col("_n.t") - F.col("_p.t"))
    filled = (
        F.when(F.col(value).isNotNull(), F.col(value))
        .when(F.col("_p").isNotNull() & F.col("_n").isNotNull(), line)
        .otherwise(F.coalesce(F.col("_p.v"), F.col("_n.v")))
    )
    return p.withColumn(value, filled).drop("_p", "_n")


def resample_daily(panel: DataFrame, limit: int = 3) -> DataFrame:
    """Daily means over each series' own range, filling at most ``limit`` days of a gap.

    Each known day emits itself plus the first ``limit`` days of the gap after
    it, on the straight line to the next known day; later gap days give no
    row.  Only a ``lead`` over the series is needed, no dense calendar.
    """
    daily = panel.filter(F.col("y").isNotNull()).groupBy("ID", "ds").agg(F.avg("y").alias("y"))
    nxt = daily.withColumn("_nds", F.lead("ds").over(series_window())).withColumn("_ny", F.lead("y").over(series_window()))
    gap = F.datediff("_nds", "ds")
    steps = F.when(F.col("_nds").isNull(), F.lit(0)).otherwise(F.least(gap - 1, F.lit(limit)))
    out = nxt.withColumn("_k", F.explode(F.sequence(F.lit(0), steps)))
    value = F.when(F.col("_k") == 0, F.col("y")).otherwise(F.col("y") + (F.col("_ny") - F.col("y")) * F.col("_k") / gap)
    return out.select("ID", F.date_add("ds", F.col("_k")).alias("ds"), value.alias("y"))


def holiday_dates(events: DataFrame, region: str | None = "R1") -> DataFrame:
    """Distinct holiday dates of one region (all regions when ``region`` is None)."""
    ev = events if region is None else events.filter(F.col("region") == region)
    return ev.select("ds").distinct()


def mask_non_working(
    df: DataFrame,
    cols: list[str],
    holidays: DataFrame | None,
    weekends: bool = True,
    christmas: bool = True,
    flag: str | None = None,
) -> DataFrame:
    """NULL the given columns on weekends, holidays and 24 December; rows stay."""
    cond = F.lit(False)
    if weekends:
        cond = cond | is_weekend("ds")
    if christmas:
        cond = cond | christmas_eve("ds")
    out = df
    if holidays is not None:
        out = out.join(holidays.select("ds").distinct().withColumn("_hol", F.lit(True)), "ds", "left")
        cond = cond | F.coalesce(F.col("_hol"), F.lit(False))
    out = out.withColumn("_masked", cond)
    for c in cols:
        out = out.withColumn(c, F.when(F.col("_masked"), F.lit(None).cast("double")).otherwise(F.col(c)))
    if flag:
        out = out.withColumn(flag, F.col("_masked"))
    return out.select(*df.columns, *([flag] if flag else []))


def with_schedule(df: DataFrame, schedules: DataFrame) -> DataFrame:
    """Attach ``work_days`` of each series' group (NULL when unknown)."""
    sched = schedules.select(F.col("group_prefix").alias("_group"), "work_days")
    return df.withColumn("_group", series_group("ID")).join(sched, "_group", "left").drop("_group")


def on_schedule(ds="ds") -> F.Column:
    """True on a scheduled weekday; a group without a schedule works every day."""
    return F.coalesce(F.array_contains(F.col("work_days"), weekday(ds)), F.lit(True))


def mask_off_schedule(df: DataFrame, cols: list[str], schedules: DataFrame) -> DataFrame:
    """NULL the given columns on weekdays outside the series group's schedule."""
    out = with_schedule(df, schedules)
    for c in cols:
        out = out.withColumn(c, F.when(on_schedule(), F.col(c)).otherwise(F.lit(None).cast("double")))
    return out.drop("work_days")


def exclusion_report(panel: DataFrame, days: int = 100, threshold: float = 0.65, protected_prefix: str | None = "TOTAL ") -> DataFrame:
    """Series to leave out of a run, and why: ``ID``, ``rule``, ``recent_mean``, ``last_observed``.

    ``implausible``: the mean of the values below 1 in [max_date - days, max_date]
    of the whole panel is above ``threshold``.  ``dormant``: nothing was observed
    in that window.  IDs with the protected prefix always stay.
    """
    bounds = panel.agg(F.max("ds").alias("_max"))
    y, recent = F.col("y"), F.col("ds") >= F.date_sub("_max", days)
    stats = attach(panel, bounds).groupBy("ID").agg(
        F.avg(F.when(recent & (y < 1), y)).alias("recent_mean"),
        F.count(F.when(recent, y)).alias("_n"),
        F.max(F.when(y.isNotNull(), F.col("ds"))).alias("last_observed"),
    )
    rule = F.when(F.col("_n") == 0, F.lit("dormant")).when(F.col("recent_mean") > F.lit(threshold), F.lit("implausible"))
    report = stats.withColumn("rule", rule).filter(F.col("rule").isNotNull())
    if protected_prefix:
        report = report.filter(~F.col("ID").startswith(protected_prefix))
    return report.select("ID", "rule", "recent_mean", "last_observed")


def exclude_series(
    panel: DataFrame,
    days: int = 100,
    threshold: float = 0.65,
    protected_prefix: str | None = "TOTAL ",
    drop_dormant: bool = True,
) -> tuple[DataFrame, DataFrame]:
    """Drop the series that ``exclusion_report`` lists; returns (kept rows, excluded IDs)."""
    report = exclusion_report(panel, days, threshold, protected_prefix)
    if not drop_dormant:
        report = report.filter(F.col("rule") != "dormant")
    excluded = report.select("ID")
    return panel.join(excluded, "ID", "left_anti"), excluded


def train_split(
    panel: DataFrame,
    schedules: DataFrame | None = None,
    start: str = "2021-01-01",
    lag_days: int = 2,
    horizon: int = 30,
) -> DataFrame:
    """Training rows [start, max - lag] and holdout rows (split - H, split] on scheduled days."""
    bounds = panel.agg(F.date_sub(F.max("ds"), lag_days).alias("_split"))
    p = attach(panel.filter(F.col("y").isNotNull()), bounds)
    if schedules is not None:
        p = with_schedule(p, schedules).filter(on_schedule()).drop("work_days")
    train = p.filter((F.col("ds") >= F.lit(start).cast("date")) & (F.col("ds") <= F.col("_split")))
    hold = p.filter((F.col("ds") > F.date_sub("_split", horizon)) & (F.col("ds") <= F.col("_split")))
    cols = ["ID", "ds", "y"]
    return train.select(*cols, F.lit("train").alias("role")).unionByName(
        hold.select(*cols, F.lit("holdout").alias("role"))
    )


def lag_features(dense: DataFrame, n_lags: int = 21, horizon: int = 30) -> DataFrame:
    """Per origin day: y at ds, ds-1, ... (n_lags values) and y at ds+1 ... ds+H.

    Evaluated as one window operator over each series of the dense panel.
    """
    lags = F.array(*[F.col("y") if k == 0 else F.lag("y", k).over(series_window()) for k in range(n_lags)])
    targets = F.array(*[F.lead("y", h).over(series_window()) for h in range(1, horizon + 1)])
    return dense.select("ID", "ds", lags.cast("array<double>").alias("lags"), targets.cast("array<double>").alias("targets"))
