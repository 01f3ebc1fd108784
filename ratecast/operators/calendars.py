"""Event calendars: holiday rules, Easter, weekday rules, windows, flags and coverage.

Calendars are long ``(event, ds)`` tables.  They are tiny compared with the
panel (a few hundred dates per year), so joins against them are broadcast
after a size check.  Holiday rules are data: a table of fixed dates,
n-th weekdays and Easter offsets, expanded over years with column
arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


# A rule gives an event one date a year: a fixed day, the n-th (or last, n = -1) weekday
# of a month, or an offset in days from Western Easter Sunday.
RULE_SCHEMA = "event string, month int, day int, weekday int, n int, offset int, since int, every int"
MONDAY, THURSDAY = 0, 3


def fixed(event: str, month: int, day: int, since: int | None = None, every: int = 1) -> tuple:
    return event, month, day, None, None, None, since, every


def nth(event: str, month: int, weekday: int, n: int) -> tuple:
    return event, month, None, weekday, n, None, None, 1


def easter(event: str, offset: int) -> tuple:
    return event, None, None, None, None, offset, None, 1


# National public holidays by country.  In the US a fixed holiday on a weekend is also kept on the nearest weekday.
NATIONAL_HOLIDAYS = {
    "US": [
        fixed("New Year's Day", 1, 1), nth("Martin Luther King Jr. Day", 1, MONDAY, 3), nth("Washington's Birthday", 2, MONDAY, 3),
        nth("Memorial Day", 5, MONDAY, -1), fixed("Juneteenth", 6, 19, since=2021), fixed("Independence Day", 7, 4),
        nth("Labor Day", 9, MONDAY, 1), nth("Columbus Day", 10, MONDAY, 2), fixed("Veterans Day", 11, 11),
        nth("Thanksgiving", 11, THURSDAY, 4), fixed("Christmas Day", 12, 25),
    ],
    "IT": [
        fixed("Capodanno", 1, 1), fixed("Epifania", 1, 6), easter("Pasqua", 0), easter("Lunedì dell'Angelo", 1),
        fixed("Festa della Liberazione", 4, 25), fixed("Festa del Lavoro", 5, 1), fixed("Festa della Repubblica", 6, 2),
        fixed("Assunzione", 8, 15), fixed("San Francesco d'Assisi", 10, 4, since=2026), fixed("Ognissanti", 11, 1),
        fixed("Immacolata Concezione", 12, 8), fixed("Natale", 12, 25), fixed("Santo Stefano", 12, 26),
    ],
    "MX": [
        fixed("Año Nuevo", 1, 1), nth("Día de la Constitución", 2, MONDAY, 1), nth("Natalicio de Benito Juárez", 3, MONDAY, 3),
        fixed("Día del Trabajo", 5, 1), fixed("Día de la Independencia", 9, 16), fixed("Transmisión del Poder Ejecutivo", 10, 1, since=2024, every=6),
        nth("Día de la Revolución", 11, MONDAY, 3), fixed("Navidad", 12, 25),
    ],
}
OBSERVED_ON_WEEKDAYS = ("US",)


def easter_sunday(year) -> F.Column:
    """Western (Gregorian) Easter Sunday of an integer year column (anonymous computus)."""
    y = F.col(year) if isinstance(year, str) else year
    a = y % 19
    b = F.floor(y / 100)
    c = y % 100
    d = F.floor(b / 4)
    e = b % 4
    f = F.floor((b + 8) / 25)
    g = F.floor((b - f + 1) / 3)
    h = (19 * a + b - d - g + 15) % 30
    i = F.floor(c / 4)
    k = c % 4
    l_ = (32 + 2 * e + 2 * i - h - k) % 7
    m = F.floor((a + 11 * h + 22 * l_) / 451)
    month = F.floor((h + l_ - 7 * m + 114) / 31)
    day = ((h + l_ - 7 * m + 114) % 31) + 1
    return F.make_date(y.cast("int"), month.cast("int"), day.cast("int"))


def nth_weekday(year, month, weekday, n) -> F.Column:
    """Date of the n-th (n >= 1) or last (n = -1) given weekday (Monday = 0) of a month."""
    first = F.make_date(year, month, F.lit(1))
    last = F.last_day(first)
    # weekday of the first of the month, Monday = 0
    shift_first = (weekday - F.weekday(first) + 7) % 7
    nth = F.date_add(first, (shift_first + (n - 1) * 7).cast("int"))
    shift_last = (F.weekday(last) - weekday + 7) % 7
    lastw = F.date_sub(last, shift_last.cast("int"))
    return F.when(n == -1, lastw).otherwise(F.when(F.month(nth) == month, nth))


def rule_date(year: Column) -> Column:
    """The date that the rule in a row (see ``RULE_SCHEMA``) gives its event in ``year``; NULL if it has none."""
    day = F.date_add(F.make_date(year, F.col("month"), F.lit(1)), F.col("day") - 1)
    ds = (
        F.when(F.col("offset").isNotNull(), F.date_add(easter_sunday(year), F.col("offset")))
        .when(F.col("n").isNotNull(), nth_weekday(year, F.col("month"), F.col("weekday"), F.col("n")))
        .when(F.month(day) == F.col("month"), day)  # 29 February only in leap years
    )
    return F.when(F.col("since").isNull() | ((year >= F.col("since")) & ((year - F.col("since")) % F.col("every") == 0)), ds)


def national_holidays(spark: SparkSession, first_year: int, last_year: int, countries: tuple[str, ...] = ("US", "IT", "MX")) -> DataFrame:
    """One row per country and public holiday: ``country``, ``ds``, ``holiday``, ``observed``.

    ``observed`` marks the weekday on which a holiday at a weekend is kept as well; that
    day can lie in another year.  Holidays on one date share a row.
    """
    rules = [(country, country in OBSERVED_ON_WEEKDAYS, *rule) for country in countries for rule in NATIONAL_HOLIDAYS[country]]
    # One year more at both ends, for days that are kept across New Year.
    years = F.explode(F.sequence(F.lit(first_year - 1), F.lit(last_year + 1)))
    dates = spark.createDataFrame(rules, f"country string, moves boolean, {RULE_SCHEMA}").withColumn("year", years).withColumn("ds", rule_date(F.col("year")))
    step = F.when(F.weekday("ds") == 5, -1).when(F.weekday("ds") == 6, 1)
    kept_on = F.when(F.col("moves") & F.col("day").isNotNull(), F.date_add("ds", step))
    both = F.explode(F.array(F.struct("ds", F.lit(False).alias("observed")), F.struct(kept_on.alias("ds"), F.lit(True).alias("observed"))))
    each = dates.select("country", F.col("event").alias("holiday"), both.alias("on")).select("country", "holiday", "on.*").filter(F.year("ds").between(first_year, last_year))
    return each.groupBy("country", "ds").agg(F.array_join(F.array_sort(F.collect_set("holiday")), " / ").alias("holiday"), F.min("observed").alias("observed"))


def extend_calendar(events: DataFrame, rules: DataFrame, last_year: int) -> DataFrame:
    """Give events with a rule a date in every year that lacks one, up to ``last_year``.

    ``events`` is (event, ds, region).  An event counts per region, from its first listed
    year on; listed dates stay as they are.  Returns the distinct rows with
    ``added``.  Extending the result again adds nothing.
    """
    listed = events.select("event", F.col("ds").cast("date").alias("ds"), "region").distinct()
    years = listed.groupBy("event", "region").agg(F.min(F.year("ds")).alias("first"), F.collect_set(F.year("ds")).alias("years")).filter(F.col("first") <= last_year)
    missing = F.explode(F.array_except(F.sequence("first", F.lit(last_year)), "years"))
    new = years.join(rules, "event").withColumn("year", missing).select("event", rule_date(F.col("year")).alias("ds"), "region").filter(F.col("ds").isNotNull())
    return listed.withColumn("added", F.lit(False)).union(new.withColumn("added", F.lit(True)))


def calendar(events: DataFrame) -> DataFrame:
    """Distinct (event, ds), names as stored (case matters), region ignored."""
    return events.select("event", F.col("ds").cast("date").alias("ds")).filter(F.col("ds").isNotNull()).distinct()


def event_windows(events: DataFrame, lower: int = -1, upper: int = 1) -> DataFrame:
    """Each event at offsets lower..upper, each offset its own named event."""
    if lower > 0 or upper < 0:
        raise ValueError("need lower <= 0 <= upper")
    base = calendar(events)
    ex = base.select("event", "ds", F.explode(F.sequence(F.lit(lower), F.lit(upper))).alias("k"))
    name = (
        F.when(F.col("k") == 0, F.col("event"))
        .when(F.col("k") < 0, F.concat(F.col("event"), F.lit("_minus_"), F.abs("k").cast("string")))
        .otherwise(F.concat(F.col("event"), F.lit("_plus_"), F.col("k").cast("string")))
    )
    return ex.select(name.alias("event"), F.date_add("ds", F.col("k")).alias("ds")).distinct()


def future_events(events: DataFrame, start, end) -> DataFrame:
    """Occurrences with start < ds <= end (no rows when none)."""
    base = calendar(events)
    return base.filter((F.col("ds") > F.lit(str(start)).cast("date")) & (F.col("ds") <= F.lit(str(end)).cast("date")))


def event_coverage(events: DataFrame, horizon_end) -> DataFrame:
    """Events whose last listed date is before ``horizon_end``."""
    last = calendar(events).groupBy("event").agg(F.max("ds").alias("last_ds"))
    return last.filter(F.col("last_ds") < F.lit(str(horizon_end)).cast("date"))


def event_flags(panel: DataFrame, events: DataFrame, max_events: int = 10_000) -> DataFrame:
    """Long 0/1 flags: one row per panel row and distinct event name.

    The event names are configuration (checked to be few), so each panel row
    is expanded by a literal array of names; the (event, ds) set is joined
    back as a broadcast after a size check.  Two events on one date never
    duplicate a panel row.
    """
    cal = calendar(events)
    names = [r["event"] for r in cal.select("event").distinct().limit(max_events + 1).collect()]
    if len(names) > max_events:
        raise ValueError(f"more than {max_events} distinct events")
    names.sort()
    if not names:
        return panel.select("ID", "ds").withColumn("event", F.lit(None).cast("string")).withColumn("flag", F.lit(0)).limit(0)
    ex = panel.select("ID", "ds", F.explode(F.array(*[F.lit(n) for n in names])).alias("event"))
    hits = cal.withColumn("_hit", F.lit(1))
    out = ex.join(hits, ["event", "ds"], "left")
    return out.select("ID", "ds", "event", F.coalesce(F.col("_hit"), F.lit(0)).cast("int").alias("flag"))


def active_events(windows: DataFrame) -> DataFrame:
    """Per date, the sorted list of event regressors that are on: ``(ds, events)``."""
    return windows.groupBy("ds").agg(F.array_sort(F.collect_set("event")).alias("events"))
