"""Column expressions shared by every operator.

All helpers return ``pyspark.sql.Column`` objects built from built-in
functions, so they stay inside whole-stage code generation.  They encode the
NULL conventions of the engine: a missing value means "closed or not
observed" and must never turn into 0 or 1 by accident.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Names of the seven published measures, in published order.
MEASURES = [
    "Actual",
    "Forecast_Vintage",
    "Forecast",
    "Forecast_Lower",
    "Forecast_Upper",
    "Forecast_Vintage_Lower",
    "Forecast_Vintage_Upper",
]
# The published table: key columns then measures.
PUBLISHED_COLUMNS = ["ds", "ID", *MEASURES]
# The same measures as stored in the lower-case table layout.
STORED_MEASURES = [m.lower() for m in MEASURES]
STORED_COLUMNS = ["ds", "series_id", *STORED_MEASURES]


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: ColumnOrName) -> Column:
    """NaN becomes NULL; NULL stays NULL."""
    c = col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def clip(c: ColumnOrName, lo: float = 0.0, hi: float = 1.0) -> Column:
    """Clip to [lo, hi] with NULL kept NULL.

    ``least(greatest(NULL, 0), 1)`` is 0 in Spark, which would turn a closed
    day into perfect attendance, so the bounds are applied with ``when``.
    """
    c = col(c)
    return (
        F.when(c.isNull(), F.lit(None).cast("double"))
        .when(c < F.lit(lo), F.lit(float(lo)))
        .when(c > F.lit(hi), F.lit(float(hi)))
        .otherwise(c.cast("double"))
    )


def cap(c: ColumnOrName, hi: float) -> Column:
    """Upper cap that keeps NULL (``least`` would turn NULL into the cap)."""
    c = col(c)
    return F.when(c.isNull(), F.lit(None).cast("double")).when(c > F.lit(hi), F.lit(float(hi))).otherwise(c)


def round_even(c: ColumnOrName, digits: int = 4) -> Column:
    """Round half to even at ``digits`` decimals.

    Sums of doubles land beside an exact half, so the scaled value is first
    rounded to 6 further decimals.
    """
    scale = float(10**digits)
    return F.rint(F.round(col(c) * F.lit(scale), 6)) / F.lit(scale)


def safe_ratio(num: ColumnOrName, den: ColumnOrName) -> Column:
    """num / den, NULL when den is 0 or NULL (no ANSI division error)."""
    return F.try_divide(col(num), col(den))


def strip(c: ColumnOrName) -> Column:
    """Trim all surrounding white space, tabs included (``trim`` keeps tabs)."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def squash(c: ColumnOrName) -> Column:
    """Remove every white-space character."""
    return F.regexp_replace(col(c), r"\s+", "")


def norm_key(c: ColumnOrName) -> Column:
    """Case- and padding-insensitive series key: upper case, trimmed."""
    return F.upper(strip(c))


def weekday(ds: ColumnOrName) -> Column:
    """Monday = 0 ... Sunday = 6."""
    return F.weekday(col(ds))


def is_weekend(ds: ColumnOrName) -> Column:
    return weekday(ds) >= F.lit(5)


def iso_year_week(ds: ColumnOrName) -> Column:
    """ISO week label 'YYYY-Www' (2027-01-01 is 2026-W53)."""
    d = col(ds)
    return F.concat(
        F.extract(F.lit("YEAROFWEEK"), d).cast("string"),
        F.lit("-W"),
        F.lpad(F.weekofyear(d).cast("string"), 2, "0"),
    )


def christmas_eve(ds: ColumnOrName) -> Column:
    d = col(ds)
    return (F.month(d) == 12) & (F.dayofmonth(d) == 24)


def valid_iso_date(text: ColumnOrName) -> Column:
    """Parse ISO ``yyyy-MM-dd`` text after trimming; anything else is NULL."""
    t = strip(text)
    return F.when(t.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(t, "yyyy-MM-dd"))


def series_group(id_col: ColumnOrName) -> Column:
    """Schedule group of a series: text before the first '-', or X of 'TOTAL X'."""
    c = col(id_col)
    return F.when(c.startswith("TOTAL "), F.substring(c, 7, 10_000)).otherwise(F.substring_index(c, "-", 1))


def dot(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Dot product of two equal-length double arrays, JVM side."""
    return F.aggregate(F.zip_with(col(a), col(b), lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


TWO_PI = 2.0 * math.pi
