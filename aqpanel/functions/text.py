"""Text to typed values: station ids, day-first dates and measure numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

# Day, month and a four-digit year separated by slashes, day first.
DAYFIRST_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"

# Measure texts that mean "no value" rather than a malformed value.
MISSING_MARKERS = ("", "-", "NaN", "N/A")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def series_id_from_name(file_name) -> Column:
    """Station id: the file name up to its last `_`; a name without `_` gives ''."""
    name = _col(file_name)
    return F.when(name.isNull(), F.lit(None)).otherwise(
        F.regexp_extract(name, r"^(.*)_[^_]*$", 1)
    )


def parse_dayfirst(text, fmt: str = "d/M/yyyy") -> Column:
    """Day-first date text to a date; blank or invalid text gives NULL, never an error."""
    t = F.trim(_col(text))
    return F.when(t.rlike(DAYFIRST_PATTERN), F.try_to_date(t, fmt))


def date_status(text, fmt: str = "d/M/yyyy") -> Column:
    """'ok', 'blank' (NULL, empty or spaces) or 'invalid' for a date text."""
    t = F.trim(_col(text))
    return (
        F.when(t.isNull() | (t == ""), F.lit("blank"))
        .when(parse_dayfirst(text, fmt).isNotNull(), F.lit("ok"))
        .otherwise(F.lit("invalid"))
    )


def is_number_text(text) -> Column:
    """True when the text, without surrounding spaces, is a decimal number."""
    return F.coalesce(F.trim(_col(text)).rlike(NUMBER_PATTERN), F.lit(False))


def coerce_numeric(text) -> Column:
    """Measure text to a double; anything that is not a decimal number becomes NULL (never NaN)."""
    t = F.trim(_col(text))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def is_missing_marker(text) -> Column:
    """True for the texts that deliveries use to say a value is missing."""
    t = _col(text)
    return t.isNull() | t.isin(*MISSING_MARKERS)
