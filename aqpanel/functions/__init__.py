"""Column expressions: pure functions of one row, all built from Spark SQL functions."""

from aqpanel.functions.text import (
    coerce_numeric,
    date_status,
    is_number_text,
    parse_dayfirst,
    series_id_from_name,
)
from aqpanel.functions.calendar import calendar_parts, cyclical_encode

__all__ = [
    "coerce_numeric",
    "date_status",
    "is_number_text",
    "parse_dayfirst",
    "series_id_from_name",
    "calendar_parts",
    "cyclical_encode",
]
