"""Calendar features of a date and their cyclical encodings."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_parts(date) -> dict[str, Column]:
    """day_of_week (Monday 0 to Sunday 6), month (1-12) and quarter (1-4)."""
    d = F.col(date) if isinstance(date, str) else date
    return {
        "day_of_week": F.weekday(d).cast("int"),
        "month": F.month(d).cast("int"),
        "quarter": F.quarter(d).cast("int"),
    }


def _encode(value: Column, period: int) -> tuple[Column, Column]:
    angle = F.lit(2 * math.pi) * value.cast("double") / F.lit(float(period))
    return F.sin(angle), F.cos(angle)


def cyclical_encode(day_of_week, month) -> dict[str, Column]:
    """Sine and cosine of the day of the week (period 7) and the month (period 12), unshifted."""
    dow = F.col(day_of_week) if isinstance(day_of_week, str) else day_of_week
    mon = F.col(month) if isinstance(month, str) else month
    day_sin, day_cos = _encode(dow, 7)
    month_sin, month_cos = _encode(mon, 12)
    return {"day_sin": day_sin, "day_cos": day_cos, "month_sin": month_sin, "month_cos": month_cos}
