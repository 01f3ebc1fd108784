"""Column expressions and small helpers used across the engine."""

from ratecast.functions.exprs import (
    MEASURES,
    PUBLISHED_COLUMNS,
    STORED_COLUMNS,
    STORED_MEASURES,
    cap,
    christmas_eve,
    clip,
    dot,
    is_weekend,
    iso_year_week,
    nan_to_null,
    norm_key,
    round_even,
    safe_ratio,
    series_group,
    squash,
    strip,
    valid_iso_date,
    weekday,
)

__all__ = [
    "MEASURES",
    "PUBLISHED_COLUMNS",
    "STORED_COLUMNS",
    "STORED_MEASURES",
    "cap",
    "christmas_eve",
    "clip",
    "dot",
    "is_weekend",
    "iso_year_week",
    "nan_to_null",
    "norm_key",
    "round_even",
    "safe_ratio",
    "series_group",
    "squash",
    "strip",
    "valid_iso_date",
    "weekday",
]
