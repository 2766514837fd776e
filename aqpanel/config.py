"""Column names and parameters shared by every step.

The defaults describe daily air-quality deliveries: a `Date`, six measures named as in the
delivered CSV headers, lags 1 and 7 on three measures, a 7-row rolling mean on two, and the
cutoffs 2025-04-01 (validation) and 2025-07-01 (test).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


# Measures in the order the delivered CSV files list them.
MEASURES = ("VN_AQI", "CO", "NO2", "PM-10", "PM-2-5", "SO2")

# Measures imputed and scaled first, in this order; derived features follow.
IMPUTE_ORDER = ("CO", "NO2", "PM-10", "PM-2-5", "SO2", "VN_AQI")

# Measures that get lag columns and rolling means, in the order the columns are added.
LAG_MEASURES = ("VN_AQI", "PM-2-5", "PM-10")
ROLLING_MEASURES = ("VN_AQI", "PM-2-5")

# Raw column of the `readings_raw` table for each CSV header name.
RAW_COLUMN = {
    "Date": "obs_date",
    "VN_AQI": "vn_aqi",
    "CO": "co",
    "NO2": "no2",
    "PM-10": "pm_10",
    "PM-2-5": "pm_2_5",
    "SO2": "so2",
}

CALENDAR_COLUMNS = ("day_of_week", "month", "quarter")
CYCLICAL_COLUMNS = ("day_sin", "day_cos", "month_sin", "month_cos")
SPLITS = ("train", "validation", "test")


def lag_name(measure: str, n: int) -> str:
    return f"{measure}_lag_{n}"


def lead_name(measure: str, n: int) -> str:
    return f"{measure}_lead_{n}"


def roll_name(measure: str, n: int) -> str:
    return f"{measure}_roll_mean_{n}"


@dataclass(frozen=True)
class PanelConfig:
    """Names and parameters of one panel job.

    `key` identifies a series, `time` orders it; `tiebreak` columns order rows that share a time,
    so every window sees one fixed order.
    """

    key: str = "station_id"
    time: str = "Date"
    tiebreak: tuple[str, ...] = ("file_name", "line_no")
    measures: tuple[str, ...] = MEASURES
    impute_order: tuple[str, ...] = IMPUTE_ORDER
    lag_measures: tuple[str, ...] = LAG_MEASURES
    lags: tuple[int, ...] = (1, 7)
    rolling_measures: tuple[str, ...] = ROLLING_MEASURES
    windows: tuple[int, ...] = (7,)
    val_cutoff: dt.date = dt.date(2025, 4, 1)
    test_cutoff: dt.date = dt.date(2025, 7, 1)
    split_col: str = "split"
    date_format: str = "d/M/yyyy"
    # Series with more rows than this are windowed in date segments (see operators.segments).
    hot_series_rows: int = 5_000_000
    extra: dict = field(default_factory=dict, compare=False)

    def with_cutoffs(self, val_cutoff: dt.date, test_cutoff: dt.date) -> "PanelConfig":
        return PanelConfig(
            key=self.key, time=self.time, tiebreak=self.tiebreak, measures=self.measures,
            impute_order=self.impute_order, lag_measures=self.lag_measures, lags=self.lags,
            rolling_measures=self.rolling_measures, windows=self.windows,
            val_cutoff=val_cutoff, test_cutoff=test_cutoff, split_col=self.split_col,
            date_format=self.date_format, hot_series_rows=self.hot_series_rows,
        )

    def lag_columns(self, populated: tuple[str, ...] | None = None) -> list[str]:
        keep = self.lag_measures if populated is None else [m for m in self.lag_measures if m in populated]
        return [lag_name(m, n) for m in keep for n in self.lags]

    def rolling_columns(self, populated: tuple[str, ...] | None = None) -> list[str]:
        keep = self.rolling_measures if populated is None else [m for m in self.rolling_measures if m in populated]
        return [roll_name(m, n) for m in keep for n in self.windows]

    def feature_columns(self, populated: tuple[str, ...] | None = None) -> list[str]:
        """Columns to impute and scale: every measure, then lags, then rolling means."""
        return list(self.impute_order) + self.lag_columns(populated) + self.rolling_columns(populated)


DEFAULT_CONFIG = PanelConfig()
