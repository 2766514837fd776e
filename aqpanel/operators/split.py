"""Date splits: train before the validation cutoff, validation up to the test cutoff, test after."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqpanel.config import DEFAULT_CONFIG, PanelConfig


def split_label(time_col: str, val_cutoff: dt.date, test_cutoff: dt.date) -> F.Column:
    """'train' / 'validation' / 'test', half-open; a cutoff day goes to the later split.

    A NULL time matches no branch and gives NULL: undated rows are in no split.
    """
    if val_cutoff > test_cutoff:
        raise ValueError(f"validation cutoff {val_cutoff} is after test cutoff {test_cutoff}")
    t = F.col(time_col)
    return (
        F.when(t < F.lit(val_cutoff), F.lit("train"))
        .when(t < F.lit(test_cutoff), F.lit("validation"))
        .when(t >= F.lit(test_cutoff), F.lit("test"))
    )


def temporal_split(df: DataFrame, cfg: PanelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Label each dated row with its split and leave undated rows out."""
    label = split_label(cfg.time, cfg.val_cutoff, cfg.test_cutoff)
    return df.withColumn(cfg.split_col, label).where(F.col(cfg.split_col).isNotNull())


def series_filter(df: DataFrame, series_id: str, split: str | None = None,
                  cfg: PanelConfig = DEFAULT_CONFIG) -> DataFrame:
    """One series' rows, optionally of one split, matched exactly; may be empty."""
    cond = F.col(cfg.key) == F.lit(series_id)
    if split is not None:
        cond = cond & (F.col(cfg.split_col) == F.lit(split))
    return df.where(cond)
