"""Cleaning of raw facts: types, codes, scope filters, deduplication, fill-down.

Every operator is ``DataFrame -> DataFrame`` and lazy.  Deduplication keeps
"the newest row per key" with ``max_by`` over an explicit ordering struct,
which Spark aggregates partially before the shuffle (no sort of whole keys).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratecast.functions import cap, nan_to_null, squash, strip, valid_iso_date

TARGET_SHIFTS = ["T1", "T2", "T3"]
# Extract names, oldest first: a later name wins an overlap.
EXTRACT_ORDER = ["hours_hist_2021_2026", "hours_current_2026"]


# --------------------------------------------------------------------------- generic


def coerce_types(df: DataFrame, dates: list[str] = (), numbers: list[str] = (), codes: list[str] = ()) -> DataFrame:
    """Unparseable dates and numbers become NULL, NaN becomes NULL, codes are trimmed text."""
    out = df
    for c in dates:
        out = out.withColumn(c, F.coalesce(F.col(c).try_cast("date"), valid_iso_date(F.col(c).cast("string"))))
    for c in numbers:
        out = out.withColumn(c, nan_to_null(F.col(c).try_cast("double")))
    for c in codes:
        out = out.withColumn(c, strip(F.col(c).cast("string")))
    return out


def recode(df: DataFrame, column: str, mapping: DataFrame, out: str, keep_unmapped: bool) -> DataFrame:
    """Many-to-one code mapping from a (raw_code, mapped_code) table.

    Unmapped rows keep their own code when ``keep_unmapped``, else are dropped.
    The mapping is configuration; the planner broadcasts it by size.
    """
    m = mapping.select(F.col("raw_code").alias("_raw"), F.col("mapped_code").alias("_mapped")).dropDuplicates(["_raw"])
    joined = df.join(m, strip(F.col(column)) == F.col("_raw"), "left" if keep_unmapped else "inner")
    return joined.withColumn(out, F.coalesce(F.col("_mapped"), F.col(column))).drop("_raw", "_mapped")


def filter_scope(
    df: DataFrame,
    include: dict[str, list] | None = None,
    exclude: DataFrame | None = None,
    start: str | None = None,
    date_col: str = "ds",
) -> DataFrame:
    """Rows inside a configured scope.

    ``include`` lists the allowed values of a column (no list: all), ``exclude`` holds
    combinations of values to leave out, where a NULL matches a NULL, and ``start`` is
    the first day.  Apply it after deduplication: a key counts where its kept row says.
    """
    out = df
    for c, values in (include or {}).items():
        if values is not None:
            out = out.filter(F.col(c).isin(list(values)))
    if exclude is not None:
        gone = exclude.toDF(*[f"_no_{c}" for c in exclude.columns])
        out = out.join(gone, reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_no_{c}")) for c in exclude.columns]), "left_anti")
    if start is not None:
        out = out.filter(F.col(date_col) >= F.lit(str(start)).cast("date"))
    return out


def series_key(df: DataFrame, parts: list[str], sep: str = " - ", prefix: str = "", out: str = "ID") -> DataFrame:
    """``ID`` from dimension columns (NULL when any part is NULL)."""
    cols = []
    for i, p in enumerate(parts):
        if i:
            cols.append(F.lit(sep))
        cols.append(F.col(p))
    key = F.concat(*cols)
    if prefix:
        key = F.concat(F.lit(prefix), key)
    return df.withColumn(out, key)


def union_sources(*dfs: DataFrame, rank_col: str = "source_rank") -> DataFrame:
    """Bag union aligned by name; ``source_rank`` is the position (later = newer)."""
    out = None
    for i, df in enumerate(dfs):
        ranked = df.withColumn(rank_col, F.lit(i + 1))
        out = ranked if out is None else out.unionByName(ranked, allowMissingColumns=True)
    return out


def dedupe_latest(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the one with the greatest ``order`` tuple wins.

    Implemented as ``max_by`` of the whole row, which Spark combines map-side;
    NULL key parts are values of their own.
    """
    rest = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in rest])
    ordering = F.struct(*[F.col(c) for c in order])
    return df.groupBy(*keys).agg(F.max_by(packed, ordering).alias("_row")).select(*keys, *[F.col(f"_row.{c}") for c in rest])


def fill_down(df: DataFrame, column: str, partition: str | list[str], order: str, date_col: str) -> DataFrame:
    """Drop rows without a date, then carry the last label down within each file."""
    w = Window.partitionBy(partition).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    kept = df.filter(F.col(date_col).isNotNull())
    return kept.withColumn(column, F.last(F.col(column), ignorenulls=True).over(w))


# --------------------------------------------------------------------------- attendance


def _working(day_kind) -> F.Column:
    return F.lower(squash(day_kind)) == F.lit("workday")


def normalize_attendance(
    raw: DataFrame,
    shifts: list[str] = TARGET_SHIFTS,
    cap_hours: float = 12.0,
    add_lateness: bool = False,
    years: list[str] | None = None,
    dedupe: bool = True,
    keep: tuple[str, ...] = (),
    partitions: int | None = None,
) -> DataFrame:
    """Working rows of target shifts with capped absent hours, one per record.

    shift is upper case without white space; a working row's day kind reads
    'workday' once lower-cased and stripped of white space.  Total hours are
    ``cap_hours``; absent = min(absence (+ lateness), cap), NULL/NaN kept NULL.
    Copies of a record are identical rows, so filtering first and then
    dropping repeated ``record_id`` keeps one copy while shuffling less.
    ``dedupe=False`` leaves the copies for a later aggregation that removes
    them inside its own shuffle (see ``rates.rate_from_employees``).
    ``keep`` names further raw columns to carry along.  With ``partitions`` (see
    ``session.partitions_for``) copies are removed in so many partitions.
    """
    shift = F.upper(squash("shift"))
    absence = nan_to_null("absence_hours")
    if add_lateness:
        absence = absence + F.coalesce(nan_to_null("lateness_hours"), F.lit(0.0))
    out = raw.filter(_working(F.col("day_kind")) & shift.isin(shifts))
    if years is not None:
        out = out.filter(strip("year_label").isin(list(years)))
    out = out.select(
        "record_id",
        "employee_code",
        shift.alias("shift"),
        "work_day",
        cap(absence, cap_hours).alias("absent_hours"),
        F.lit(float(cap_hours)).alias("total_hours"),
        *keep,
    )
    if not dedupe:
        return out
    return (out.repartition(partitions, "record_id") if partitions else out).dropDuplicates(["record_id"])


def tag_invalid_attendance(norm: DataFrame, cap_hours: float = 12.0) -> DataFrame:
    """Normalised rows with a ``reason`` column: NULL for a valid row, else why it is quarantined."""
    a = F.col("absent_hours")
    reason = (
        F.when(a.isNull(), F.lit("absence_missing"))
        .when(a < 0, F.lit("absence_negative"))
        .when(a > F.lit(cap_hours), F.lit("absence_above_total"))
    )
    return norm.withColumn("reason", reason)


def split_valid_attendance(norm: DataFrame, cap_hours: float = 12.0) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantine rows with a reason)."""
    tagged = tag_invalid_attendance(norm, cap_hours)
    clean = tagged.filter(F.col("reason").isNull()).drop("reason")
    quarantine = tagged.filter(F.col("reason").isNotNull()).select("record_id", "employee_code", "shift", "work_day", "reason")
    return clean, quarantine


def valid_attendance_rows(raw: DataFrame, **kwargs) -> DataFrame:
    """The valid working rows of ``attendance_ingest``, with copies of a record not yet removed."""
    return split_valid_attendance(normalize_attendance(raw, dedupe=False, **kwargs))[0]


def attendance_ingest(raw: DataFrame, **kwargs) -> tuple[DataFrame, DataFrame]:
    """Clean employee-day rows and the quarantine of invalid working rows."""
    return split_valid_attendance(normalize_attendance(raw, **kwargs))


def drop_invalid_rows(df: DataFrame, shifts: list[str], absent: str = "AbsHours", total: str = "TotalHours") -> DataFrame:
    """Target shifts with absent >= 0 and absent / total <= 1; zero totals and NULLs drop the row."""
    ratio = F.try_divide(F.col(absent), F.col(total))
    return df.filter(F.col("shift").isin(shifts) & (F.col(absent) >= 0) & (ratio <= 1))


# --------------------------------------------------------------------------- hours extracts


def hours_extract_ingest(raw: DataFrame, extract_order: list[str] = EXTRACT_ORDER) -> tuple[DataFrame, DataFrame]:
    """Typed, trimmed hours with one row per (unit_code, shift, ds).

    The newest extract wins an overlap, then the highest row number; the
    location is not part of the key.  Returns (clean, rows with unusable date).
    """
    rank = F.array_position(F.array(*[F.lit(n) for n in extract_order]), F.col("extract_name"))
    typed = raw.select(
        strip("unit_code").alias("unit_code"),
        strip("shift").alias("shift"),
        valid_iso_date("work_date").alias("ds"),
        F.upper(strip("work_location")).alias("work_location"),
        nan_to_null("abs_hours").alias("abs_hours"),
        nan_to_null("prod_hours").alias("prod_hours"),
        nan_to_null("total_hours").alias("total_hours"),
        "row_no",
        rank.alias("source_rank"),
    )
    bad = typed.filter(F.col("ds").isNull())
    clean = dedupe_latest(typed.filter(F.col("ds").isNotNull()), ["unit_code", "shift", "ds"], ["source_rank", "row_no"])
    return clean.drop("source_rank"), bad.drop("source_rank")


# --------------------------------------------------------------------------- workbooks


def workbook_ingest(rows: DataFrame) -> DataFrame:
    """Department-day facts from raw workbook rows.

    Per file in row order: rows without a day (titles, totals) go first, then
    labels are carried down; rows before any label are dropped.  A month
    reissued as ``..._v2.xlsx`` replaces the original file of that month.
    """
    base = F.regexp_replace("file_name", r"_v2(\.xlsx)$", "$1")
    is_v2 = F.col("file_name").rlike(r"_v2\.xlsx$")
    tagged = rows.dropDuplicates(["file_name", "row_no"]).withColumn("_base", base).withColumn("_v2", is_v2)
    reissued = tagged.filter("_v2").select("_base").distinct()
    kept = tagged.join(reissued.withColumn("_has_v2", F.lit(True)), "_base", "left").filter(
        F.col("_v2") | F.col("_has_v2").isNull()
    )
    filled = fill_down(kept, "department", "file_name", "row_no", "day").filter(F.col("department").isNotNull())
    return filled.groupBy("department", "day").agg(
        F.sum(nan_to_null("absence_hours")).alias("absence_hours"),
        F.sum(nan_to_null("theoretical_hours")).alias("theoretical_hours"),
    )


def scanned_workbook_facts(scanned: DataFrame) -> DataFrame:
    """Department-day sums from scanned workbook files (``sources.workbooks.scan_workbooks``).

    Per sheet in row order: rows without a day go first, then a department holds until
    the next one; rows before any are dropped.  A file is ignored if ``<its name>_v2``
    exists and could be read.  Missing hours are left out of the sums.
    """
    reissue = r"_v2(\.xlsx)$"
    replaced = scanned.filter(F.col("row_no").isNull() & F.col("error").isNull() & F.col("file_name").rlike(reissue))
    replaced = replaced.select(F.regexp_replace("file_name", reissue, "$1").alias("file_name")).distinct()
    rows = scanned.filter(F.col("row_no").isNotNull()).join(replaced, "file_name", "left_anti")
    filled = fill_down(rows, "department", ["file_name", "sheet"], "row_no", "day").filter(F.col("department").isNotNull())
    return filled.groupBy("department", "day").agg(*[F.sum(nan_to_null(c)).alias(c) for c in ("absence_hours", "theoretical_hours")])
