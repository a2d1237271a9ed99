"""Column expressions shared by the jobs (all built-in, JVM-side functions)."""

from pawhouse.functions.calendar import calendar_parts, date_key
from pawhouse.functions.keys import content_hash, null_safe_equal
from pawhouse.functions.money import mean_half_up, rounded_total

__all__ = [
    "calendar_parts", "date_key", "content_hash", "null_safe_equal", "mean_half_up", "rounded_total",
]
