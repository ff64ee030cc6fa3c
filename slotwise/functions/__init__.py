"""Column expressions shared by all jobs.  Every function returns a native
Spark ``Column``, so the work stays inside whole-stage code generation."""

from slotwise.functions.numeric import (
    exact_mean, exact_mean_rounded, exact_sum, presence_count, presence_flag,
    round_half_even, round_half_up,
)
from slotwise.functions.text import casefold, normalize_spelling, strip_space
from slotwise.functions.time import (
    day_of, format_timestamp, hour_of_day, instant, micros_of, parse_timestamp, slot_end_of,
    slot_start_of, truncate_to_hour,
)

__all__ = [
    "exact_mean", "exact_mean_rounded", "exact_sum", "presence_count", "presence_flag",
    "round_half_even", "round_half_up", "casefold", "normalize_spelling", "strip_space",
    "day_of", "format_timestamp", "hour_of_day", "instant", "micros_of", "parse_timestamp",
    "slot_end_of", "slot_start_of", "truncate_to_hour",
]
