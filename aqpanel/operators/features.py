"""Calendar, lag, lead and rolling-mean features, and the choice of columns to impute and scale."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aqpanel.config import DEFAULT_CONFIG, MEASURES, PanelConfig, lag_name, lead_name, roll_name
from aqpanel.functions.calendar import calendar_parts, cyclical_encode
from aqpanel.operators.order import series_window


def populated_columns(df: DataFrame, candidates=MEASURES) -> DataFrame:
    """Per candidate column: how many rows hold a value, and whether any does. One aggregate."""
    present = [c for c in candidates if c in df.columns]
    counts = df.agg(*[F.count(F.col(f"`{c}`")).alias(c) for c in present]) if present else None
    rows = []
    for c in candidates:
        n = F.col(f"`{c}`") if c in present else F.lit(0).cast("bigint")
        rows.append(F.struct(F.lit(c).alias("measure"), n.cast("bigint").alias("n_values")))
    base = counts if counts is not None else df.sparkSession.range(1)
    return (
        base.select(F.explode(F.array(*rows)).alias("r"))
        .select("r.measure", "r.n_values")
        .withColumn("populated", F.col("n_values") > 0)
    )


def populated_measures(df: DataFrame, candidates=MEASURES) -> tuple[str, ...]:
    """Names of the candidates with at least one value; the feature schema depends on it."""
    found = {r["measure"] for r in populated_columns(df, candidates).where("populated").collect()}
    return tuple(c for c in candidates if c in found)


def add_calendar(df: DataFrame, cfg: PanelConfig = DEFAULT_CONFIG) -> DataFrame:
    """day_of_week (Monday 0), month, quarter and their sine/cosine encodings."""
    parts = calendar_parts(cfg.time)
    df = df.withColumns(parts)
    return df.withColumns(cyclical_encode("day_of_week", "month"))


def lag_features(df: DataFrame, cfg: PanelConfig = DEFAULT_CONFIG, populated=None, window=None) -> DataFrame:
    """`{m}_lag_{n}`: the value n rows earlier in the same series (rows, not days).

    A negative n looks ahead. Measures without any value get no lag columns.
    """
    w = window if window is not None else series_window(cfg)
    keep = [m for m in cfg.lag_measures if populated is None or m in populated]
    return df.withColumns({lag_name(m, n): F.lag(F.col(f"`{m}`"), n).over(w) for m in keep for n in cfg.lags})


def lead_features(df: DataFrame, measure: str, leads=(1, 7), cfg: PanelConfig = DEFAULT_CONFIG) -> DataFrame:
    """`{m}_lead_{n}`: the value n rows later in the same series; forecast targets."""
    from aqpanel.operators.segments import windowed

    def build(rows, w):
        return rows.withColumns({lead_name(measure, n): F.lead(F.col(f"`{measure}`"), n).over(w) for n in leads})

    return windowed(df, build, cfg, ahead=max(leads))


def rolling_mean(df: DataFrame, cfg: PanelConfig = DEFAULT_CONFIG, populated=None, window=None) -> DataFrame:
    """`{m}_roll_mean_{n}`: mean of the non-missing values among the last n rows, this one included.

    One value in the frame is enough; a frame without values gives NULL. The current row is part
    of its own window, so the feature contains the same-day reading.
    """
    w = window if window is not None else series_window(cfg)
    keep = [m for m in cfg.rolling_measures if populated is None or m in populated]
    return df.withColumns({
        roll_name(m, n): F.avg(F.col(f"`{m}`")).over(w.rowsBetween(-(n - 1), Window.currentRow))
        for m in keep for n in cfg.windows
    })


def series_features(rows: DataFrame, window, cfg: PanelConfig = DEFAULT_CONFIG, populated=None, leads: dict | None = None) -> DataFrame:
    """Lags, rolling means and leads of `rows` over one window; see `add_features`."""
    ahead = {name: F.lead(F.col(f"`{m}`"), n).over(window) for name, (m, n) in (leads or {}).items()}
    return rolling_mean(lag_features(rows, cfg, populated, window), cfg, populated, window).withColumns(ahead)


def add_features(df: DataFrame, cfg: PanelConfig = DEFAULT_CONFIG, populated=None, leads: dict | None = None) -> DataFrame:
    """Calendar parts, cyclical encodings, lags and rolling means, in the output column order.

    `leads` maps names of further columns to (measure, n): the measure's value n rows later.

    Series longer than `cfg.hot_series_rows` are windowed in date segments with halo rows, so
    no single task has to hold a whole oversized series; the result is the same.
    """
    from aqpanel.operators import segments

    df = add_calendar(df, cfg)
    seg_df, n_hot = segments.assign_segments(df, cfg, cfg.hot_series_rows)
    leads = leads or {}

    def build(rows, w):
        return series_features(rows, w, cfg, populated, leads)

    if n_hot == 0:
        return build(seg_df.drop(segments.SEGMENT), series_window(cfg))
    back = max([n for n in cfg.lags if n > 0] + [w - 1 for w in cfg.windows] + [0])
    ahead = max([-n for n in cfg.lags if n < 0] + [n for _, n in leads.values()] + [0])
    return segments.drop_halo(build(segments.with_halo(seg_df, back, ahead, cfg), segments.segment_window(cfg)))


def feature_select(columns, cfg: PanelConfig = DEFAULT_CONFIG) -> list[str]:
    """Columns to impute and scale: every measure, then each column named `*_lag_*` or `*_roll_*`.

    Derived columns keep the order of `columns`; calendar and cyclical columns are never selected.
    """
    measures = list(cfg.impute_order)
    derived = [c for c in columns if ("_lag_" in c or "_roll_" in c) and c not in measures]
    return measures + derived
