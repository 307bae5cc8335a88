"""Column expressions used across the jobs."""

from tidemark.functions.jsontext import (
    finite_number,
    is_blank,
    is_json_object,
    trim_json_line,
)
from tidemark.functions.labels import DOWN, SAME, UP, direction, whole_price
from tidemark.functions.timefmt import (
    clock_label,
    epoch_millis_to_time,
    floor_to,
    hour_start,
    parse_event_time,
    stamp_seconds,
    utc_day,
)

__all__ = [
    "DOWN",
    "SAME",
    "UP",
    "clock_label",
    "direction",
    "epoch_millis_to_time",
    "finite_number",
    "floor_to",
    "hour_start",
    "is_blank",
    "is_json_object",
    "parse_event_time",
    "stamp_seconds",
    "trim_json_line",
    "utc_day",
    "whole_price",
]
