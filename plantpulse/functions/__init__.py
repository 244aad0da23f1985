"""Column expressions shared by the operators: event-time parsing, rounding,
exact means, alert flags and health bands. All are Spark built-ins, so they
stay inside whole-stage code generation."""

from plantpulse.functions.measures import (
    alert_status,
    exact_mean,
    finite,
    health_band,
    is_hot,
    round_half_up,
)
from plantpulse.functions.time import (
    EVENT_TIME_FORMAT,
    EVENT_TIME_PATTERN,
    minus_duration,
    parse_event_time,
    valid_event_time,
)

__all__ = [
    "EVENT_TIME_FORMAT",
    "EVENT_TIME_PATTERN",
    "alert_status",
    "exact_mean",
    "finite",
    "health_band",
    "is_hot",
    "minus_duration",
    "parse_event_time",
    "round_half_up",
    "valid_event_time",
]
