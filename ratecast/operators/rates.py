"""Daily rates from facts, and total series.

Facts are reduced to one row per (ID, ds) with partial aggregation before
anything else happens, so later steps work on the panel, never the facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecast.functions import clip, nan_to_null, safe_ratio, series_group, strip


def rate_from_hours(df: DataFrame, keys: list[str], absent: str, total: str, clip_rate: bool = True) -> DataFrame:
    """sum(absent) / sum(total) per key; a zero or NULL total gives NULL."""
    agg = df.groupBy(*keys).agg(F.sum(absent).alias("_a"), F.sum(total).alias("_t"))
    y = safe_ratio("_a", "_t")
    return agg.select(*keys, (clip(y) if clip_rate else y).alias("y"))


def hours_daily_rate(clean_hours: DataFrame) -> DataFrame:
    """Rate per cost centre and shift (``CC - 1``) or per org unit (shift NULL)."""
    with_id = clean_hours.withColumn(
        "ID",
        F.when(F.col("shift").isNull(), F.col("unit_code")).otherwise(
            F.concat(F.col("unit_code"), F.lit(" - "), F.col("shift"))
        ),
    )
    return rate_from_hours(with_id, ["ID", "ds"], "abs_hours", "total_hours")


def rate_from_headcount(raw: DataFrame, cutoff: float = 0.65) -> DataFrame:
    """1 - present / rostered per department-shift-day, roster kept as weight.

    Exact repeated rows count once; names are upper-cased and trimmed.  A
    zero or NULL roster, a NULL present count, or a rate above ``cutoff`` is
    NULL; then overtime (a negative rate) becomes 0.
    """
    dedup = raw.select(
        "dt",
        "department_area",
        "shift",
        nan_to_null("roster_hc").alias("roster_hc"),
        nan_to_null("present_hc_with_ot").alias("present_hc_with_ot"),
    ).distinct()
    keyed = dedup.select(
        F.col("dt").alias("ds"),
        F.concat(F.upper(strip("department_area")), F.lit(" - "), F.upper(strip("shift"))).alias("ID"),
        "roster_hc",
        "present_hc_with_ot",
    )
    agg = keyed.groupBy("ID", "ds").agg(
        F.sum("roster_hc").alias("roster"), F.sum("present_hc_with_ot").alias("_present")
    )
    rate = F.lit(1.0) - safe_ratio("_present", "roster")
    rate = F.when(rate > F.lit(cutoff), F.lit(None).cast("double")).otherwise(rate)
    rate = F.when(rate < 0, F.lit(0.0)).otherwise(rate)
    return agg.select("ID", "ds", rate.alias("y"), "roster")


def _spread(rows: DataFrame, partitions: int | None, grain: list[str]) -> DataFrame:
    return rows.repartition(partitions, *grain) if partitions else rows.repartition(*grain)


def rate_from_employees(rows: DataFrame, key: str = "shift", partitions: int | None = None) -> DataFrame:
    """Employee-days to shift-days: hours ratio and exact distinct headcount.

    ``rows`` are valid employee-day records; copies of a record (whole-row
    copies sharing a ``record_id``) may still be present.  The rows are
    shuffled once, hash-partitioned by (key, day, employee): copies of a
    record share those values, so removing them and summing each employee's
    day both run inside that one partitioning.  The second aggregation to
    (key, day) then moves one small row per employee-day, and the headcount
    is the exact number of those rows.  A shared code with many rows a day
    is one employee-day here, not a hot key.  ``partitions`` is the number
    of partitions of that shuffle (see ``session.partitions_for``).
    """
    grain = [key, "work_day", "employee_code"]
    once = _spread(rows, partitions, grain).dropDuplicates([*grain, "record_id"])
    per_employee = once.groupBy(*grain).agg(F.sum("absent_hours").alias("_a"), F.sum("total_hours").alias("_t"))
    agg = per_employee.groupBy(F.col(key).alias("ID"), F.col("work_day").alias("ds")).agg(
        F.sum("_a").alias("absent"),
        F.sum("_t").alias("total"),
        F.count(F.lit(1)).alias("headcount"),
    )
    return agg.select("ID", "ds", safe_ratio("absent", "total").alias("y"), "absent", "total", "headcount")


def total_weighted(panel: DataFrame, observed_only: bool = False, prefix: str = "TOTAL ") -> DataFrame:
    """Add a roster-weighted total series per schedule group.

    y_total = sum(y * roster over rows with y) / sum(roster over all rows of
    the group and day).  A day with no rate gives 0 and a zero roster sum
    gives NULL.  ``observed_only`` divides by the roster of rated rows only.
    """
    g = panel.withColumn("_group", series_group("ID"))
    has_y = F.col("y").isNotNull()
    den_all = F.sum("roster")
    den_obs = F.sum(F.when(has_y, F.col("roster")))
    num = F.sum(F.when(has_y, F.col("y") * F.col("roster")))
    agg = g.groupBy("_group", "ds").agg(
        num.alias("_num"), den_all.alias("_den_all"), den_obs.alias("_den_obs"), F.count("y").alias("_ny")
    )
    den = F.col("_den_obs") if observed_only else F.col("_den_all")
    y_total = (
        F.when(F.col("_den_all").isNull() | (F.col("_den_all") == 0), F.lit(None).cast("double"))
        .when(F.col("_ny") == 0, F.lit(0.0))
        .otherwise(safe_ratio(F.col("_num"), den))
    )
    totals = agg.select(
        F.concat(F.lit(prefix), F.col("_group")).alias("ID"), "ds", y_total.alias("y"), F.col("_den_all").alias("roster")
    )
    return panel.select("ID", "ds", "y", "roster").unionByName(totals)


def total_pooled(facts: DataFrame, absent: str, total: str, key: str = "ID", total_id: str = "TOTAL") -> DataFrame:
    """Leaf rates and a pooled total (ratio of summed hours) in one grouping-sets pass."""
    agg = facts.rollup("ds", key).agg(F.sum(absent).alias("_a"), F.sum(total).alias("_t"), F.grouping_id().alias("_g"))
    agg = agg.filter(F.col("ds").isNotNull() & ((F.col("_g") == 0) | (F.col("_g") == 1)))
    return agg.select(
        F.when(F.col("_g") == 1, F.lit(total_id)).otherwise(F.col(key)).alias("ID"),
        "ds",
        safe_ratio("_a", "_t").alias("y"),
    )


def total_mean(df: DataFrame, cols: list[str], key: str = "series_id", total_id: str = "TOTAL") -> DataFrame:
    """Add a per-day total as the plain mean of each column over leaf rows (NULLs skipped)."""
    leaves = df.filter(~F.col(key).startswith("TOTAL"))
    totals = leaves.groupBy("ds").agg(*[F.avg(c).alias(c) for c in cols]).withColumn(key, F.lit(total_id))
    return leaves.select("ds", key, *cols).unionByName(totals.select("ds", key, *cols))


def rate_from_scoped_hours(hours: DataFrame) -> DataFrame:
    """Daily rate per location, department and shift from hours of their units; groups without a usable rate keep their row."""
    sums = hours.groupBy("location", "department", "shift", "ds").agg(F.sum("abs_hours").alias("abs_hours"), F.sum("total_hours").alias("total_hours"))
    return sums.withColumn("y", clip(safe_ratio("abs_hours", "total_hours")))


def late_changes(rows: DataFrame, lag_days: int = 2, partitions: int | None = None) -> DataFrame:
    """How much records that came late changed each shift-day's absence rate.

    ``rows`` are valid attendance rows with ``loaded_at``.  One is on time if it was
    loaded at most ``lag_days`` after its work day, which is as long as a weekly run
    waits.  ``rate_first`` is what that run saw, ``rate_now`` the rate over all rows.
    Copies of a record may still be present; as in ``rate_from_employees``, they go
    within the one partitioning of the rows.
    """
    grain = ["shift", "work_day", "employee_code"]
    loaded = F.to_date("loaded_at")
    timed = _spread(rows, partitions, grain).dropDuplicates([*grain, "record_id"]).withColumn("_on_time", F.coalesce(F.datediff(loaded, "work_day") <= lag_days, F.lit(False)))
    first = lambda c: F.sum(F.when(F.col("_on_time"), F.col(c)))
    out = timed.groupBy("shift", "work_day").agg(
        F.count_if("_on_time").alias("rows_on_time"),
        F.count_if(~F.col("_on_time")).alias("rows_late"),
        F.try_divide(first("absent_hours"), first("total_hours")).alias("rate_first"),
        F.try_divide(F.sum("absent_hours"), F.sum("total_hours")).alias("rate_now"),
        F.max(loaded).alias("last_loaded"),
    )
    change = F.when(F.col("rows_late") == 0, F.lit(0.0)).otherwise(F.col("rate_now") - F.col("rate_first"))
    return out.select("shift", "work_day", "rows_on_time", "rows_late", "rate_first", "rate_now", change.alias("change"), "last_loaded")
