"""Filling missing feature values: forward fill per series and split, backward fill on train,
then the training median.

The forward fill is a running `last(ignorenulls)` window, and what it leaves empty takes the first value
of the same window's rows, so both are linear in the series length and all features share one sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aqpanel.config import DEFAULT_CONFIG, PanelConfig
from aqpanel.operators.order import series_window
from aqpanel.operators.segments import SEGMENT, segment_carries, segment_window
from aqpanel.runtime import join_lookup
from aqpanel.operators.quantiles import column_medians


def _running_last(col: str, w) -> F.Column:
    return F.last(F.col(f"`{col}`"), ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _first(col: str, w) -> F.Column:
    return F.first(F.col(f"`{col}`"), ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )


def forward_fill(df: DataFrame, features, cfg: PanelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Carry the last value forward, without limit, inside one series and one split.

    Series cut into segments carry on from their earlier segments of the same split.
    """
    if SEGMENT not in df.columns:
        w = series_window(cfg, cfg.split_col)
        return df.withColumns({c: _running_last(c, w) for c in features})
    w = segment_window(cfg, cfg.split_col)
    carries = segment_carries(df, features, cfg, extra_keys=(cfg.split_col,))
    joined = join_lookup(df, carries, [cfg.key, cfg.split_col, SEGMENT], "left")
    return joined.withColumns({c: F.coalesce(_running_last(c, w), F.col(f"_pre{i}")) for i, c in enumerate(features)}).select(*[f"`{c}`" for c in df.columns])


def backward_fill(df: DataFrame, features, cfg: PanelConfig = DEFAULT_CONFIG,
                  only_split: str | None = "train") -> DataFrame:
    """Carry the next value backward inside one series and split (only in `only_split` if given)."""
    w = series_window(cfg, cfg.split_col, descending=True)
    out = {}
    for c in features:
        filled = _running_last(c, w)
        if only_split is not None:
            filled = F.when(F.col(cfg.split_col) == F.lit(only_split), filled).otherwise(F.col(f"`{c}`"))
        out[c] = filled
    return df.withColumns(out)


def fill_both_ways(df: DataFrame, features, cfg: PanelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Forward fill in every split, then backward fill in train, in one pass over the rows in order.

    After a forward fill only a series' leading gap is still missing, and the next value after
    it is the first one that the series has in that split, so the rows need no second order.
    Rows of a series cut into segments (see operators.segments) fill inside their segment and
    take the value carried from neighbouring segments of the same split where that is empty.
    """
    is_train = F.col(cfg.split_col) == F.lit("train")
    if SEGMENT not in df.columns:
        w = series_window(cfg, cfg.split_col)
        return df.withColumns({c: F.coalesce(_running_last(c, w), F.when(is_train, _first(c, w))) for c in features})
    w = segment_window(cfg, cfg.split_col)
    carries = segment_carries(df, features, cfg, extra_keys=(cfg.split_col,))
    joined = join_lookup(df, carries, [cfg.key, cfg.split_col, SEGMENT], "left")
    filled = joined.withColumns({
        c: F.coalesce(
            _running_last(c, w), F.col(f"_pre{i}"),
            F.when(is_train, F.coalesce(_first(c, w), F.col(f"_post{i}"))),
        )
        for i, c in enumerate(features)
    })
    return filled.drop(*[f"_pre{i}" for i in range(len(features))], *[f"_post{i}" for i in range(len(features))])


def train_median(filled: DataFrame, features, cfg: PanelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Exact median of each feature over all filled train rows; (feature, n, median), one row each.

    Filled values and repeated rows count each time. A feature without values has n 0 and NULL.
    """
    train = filled.where(F.col(cfg.split_col) == F.lit("train"))
    found = column_medians(train, features)
    return filled.sparkSession.createDataFrame([(f, *found[f]) for f in features], "feature string, n bigint, median double").coalesce(1)


def constant_fill(df: DataFrame, values: dict) -> DataFrame:
    """Replace what is still missing with a constant per column (NULL constants leave it missing)."""
    return df.withColumns({
        c: F.coalesce(F.col(f"`{c}`"), F.lit(v).cast("double")) for c, v in values.items()
    })


def medians_dict(medians: DataFrame) -> dict:
    return {r["feature"]: r["median"] for r in medians.collect()}


def impute_splits(split_df: DataFrame, features, cfg: PanelConfig = DEFAULT_CONFIG,
                  medians: dict | None = None):
    """Fill every split: forward fill, backward fill on train only, then the train median.

    Returns (imputed rows, medians frame). With `medians` given, those values are applied
    instead of being fitted, so saved parameters reproduce an earlier run.
    """
    filled = fill_both_ways(split_df, features, cfg)
    if medians is None:
        from aqpanel.runtime import reuse
        filled = reuse(filled)
        med_df = train_median(filled, features, cfg)
        medians = medians_dict(med_df)
    else:
        med_df = filled.sparkSession.createDataFrame(
            [(f, medians.get(f)) for f in features], "feature string, median double"
        )
    return constant_fill(filled, {f: medians.get(f) for f in features}), med_df
