"""Column expressions and join helpers shared by the operators."""

from tripmart.functions.columns import (
    cents,
    file_fleet,
    file_month,
    file_name,
    int_half_even,
    mean_of,
    money,
    nan_to_null,
    pct_half_up,
    quotient_half_up,
    ratio,
    round_half_up,
    surrogate_key,
    timestamp_text,
    wall_clock_micros,
    weekday_monday0,
    weekday_sunday0,
)
from tripmart.functions.joins import bounded_broadcast

__all__ = [
    "cents",
    "bounded_broadcast",
    "file_fleet",
    "file_month",
    "file_name",
    "int_half_even",
    "mean_of",
    "money",
    "nan_to_null",
    "pct_half_up",
    "quotient_half_up",
    "ratio",
    "round_half_up",
    "surrogate_key",
    "timestamp_text",
    "wall_clock_micros",
    "weekday_monday0",
    "weekday_sunday0",
]
