"""Column expressions shared by the operators: parsing, grid snapping and time keys."""
from fleetlens.functions.parsing import blank_to_null, parse_decimal, parse_event_time
from fleetlens.functions.timekeys import congestion_flag, seconds_of_day, time_key

__all__ = [
    "blank_to_null",
    "congestion_flag",
    "parse_decimal",
    "parse_event_time",
    "seconds_of_day",
    "time_key",
]
