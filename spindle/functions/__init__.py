"""Column expressions: decoding, parsing, grading, formatting and clamping."""

from spindle.functions.codec import event_time, json_value, parse_json, utf8_text, wire_time
from spindle.functions.grading import alert_text, anomaly_level, status_text
from spindle.functions.numeric import clamp_to_int, outside

__all__ = [
    "alert_text",
    "anomaly_level",
    "clamp_to_int",
    "event_time",
    "json_value",
    "outside",
    "parse_json",
    "status_text",
    "utf8_text",
    "wire_time",
]
