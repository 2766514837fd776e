"""Per-series windows for series too large for one task, computed in ordered segments.

A series with more than `max_rows` rows is cut into consecutive date ranges (segments) of about
`max_rows` rows, taken from approximate quantiles of its dates; every other series is a single
segment. Windows are then partitioned by (series, segment), so no task holds more than one
segment, and the cut is repaired exactly:

* windows that reach a bounded number of rows back or ahead (lags, leads, rolling means) see
  the last rows of the preceding segments and the first rows of the following ones, copied in
  as halo rows that are dropped again afterwards;
* running fills carry the last (or next) value of neighbouring segments, taken from one
  summary row per segment;
* positions add the row counts of the preceding segments.

All repairs use small per-segment tables; the rows themselves are shuffled once, by
(series, segment).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aqpanel.config import DEFAULT_CONFIG, PanelConfig
from aqpanel.operators.order import order_columns
from aqpanel.runtime import spread

# Rows above which a series is processed in segments.
HOT_SERIES_ROWS = 5_000_000
SEGMENT = "_seg"
HALO = "_halo"
UNDATED_SEGMENT = 1 << 30


def assign_segments(df: DataFrame, cfg: PanelConfig = DEFAULT_CONFIG, max_rows: int = HOT_SERIES_ROWS):
    """Add the segment column. Returns (rows, number of series that were cut).

    Segment boundaries are approximate date quantiles of each large series; a date never spans
    two segments, and undated rows form the last segment of their series. If no series is cut, the
    rows are partitioned by series.
    """
    sizes = df.groupBy(cfg.key).agg(F.count(F.lit(1)).alias("_n"))
    hot = sizes.where(F.col("_n") > max_rows)
    found = sizes.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("rows"), F.count_if(F.col("_n") > max_rows).alias("hot"), F.max("_n").alias("largest")).first()
    n_hot = found["hot"]
    if n_hot == 0:
        return spread(df, found["rows"], cfg.key).withColumn(SEGMENT, F.lit(0)), 0
    day = F.datediff(F.col(cfg.time), F.lit("1970-01-01").cast("date"))
    k = max(2, int(math.ceil(found["largest"] / max_rows)))
    probs = [i / k for i in range(1, k)]
    bounds = (
        df.join(hot.select(cfg.key), cfg.key, "left_semi")
        .where(F.col(cfg.time).isNotNull())
        .groupBy(cfg.key)
        .agg(F.array_distinct(F.percentile_approx(day, probs, 10_000)).alias("_bounds"))
    )
    # One row per large series; there are at most (total rows / max_rows) of them.
    tagged = df.join(F.broadcast(bounds) if n_hot <= 100_000 else bounds, cfg.key, "left")
    seg = (
        F.when(F.col("_bounds").isNull(), F.lit(0))
        .when(F.col(cfg.time).isNull(), F.lit(UNDATED_SEGMENT))
        .otherwise(F.size(F.filter("_bounds", lambda b: b <= day)))
    )
    return tagged.withColumn(SEGMENT, seg.cast("int")).drop("_bounds"), n_hot


def segment_window(cfg: PanelConfig = DEFAULT_CONFIG, *extra_keys: str, descending: bool = False):
    return Window.partitionBy(cfg.key, SEGMENT, *extra_keys).orderBy(*order_columns(cfg, descending))


def with_halo(df: DataFrame, reach_back: int, reach_ahead: int, cfg: PanelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rows plus halo copies: for each segment, the `reach_back` rows before it and the
    `reach_ahead` rows after it in series order, marked with `_halo` = true.

    Only segments of cut series exchange halo rows; their edge rows are picked with small
    per-segment ranks and joined to the segments that need them.
    """
    base = df.withColumn(HALO, F.lit(False))
    if reach_back <= 0 and reach_ahead <= 0:
        return base
    cut = df.groupBy(cfg.key).agg(F.max(SEGMENT).alias("_maxseg")).where(F.col("_maxseg") > 0).select(cfg.key)
    rows = df.join(cut, cfg.key, "left_semi")
    w_asc = segment_window(cfg)
    w_desc = segment_window(cfg, descending=True)
    ranked = rows.withColumn("_rn", F.row_number().over(w_asc)).withColumn("_rd", F.row_number().over(w_desc))
    segs = ranked.groupBy(cfg.key, SEGMENT).agg(F.count(F.lit(1)).alias("_cnt"))
    order = Window.partitionBy(cfg.key).orderBy(SEGMENT)
    segs = segs.withColumn("_idx", F.row_number().over(order))
    parts = [base]
    for reach, edge, step in ((reach_back, "_rd", 1), (reach_ahead, "_rn", -1)):
        if reach <= 0:
            continue
        edges = ranked.where(F.col(edge) <= reach).join(segs.select(cfg.key, SEGMENT, "_idx"), [cfg.key, SEGMENT])
        # An edge row may be needed by up to `reach` neighbouring segments when segments are short.
        targets = edges.withColumn("_to", F.explode(F.sequence(F.lit(1), F.lit(reach)))).withColumn(
            "_tidx", F.col("_idx") + F.lit(step) * F.col("_to")
        )
        t = targets.join(
            segs.select(cfg.key, F.col(SEGMENT).alias("_tseg"), F.col("_idx").alias("_tidx")), [cfg.key, "_tidx"]
        )
        # Keep the edge rows that are within `reach` rows of the target segment.
        gap = Window.partitionBy(cfg.key, "_tseg").orderBy(*order_columns(cfg, descending=(step == 1)))
        t = t.withColumn("_k", F.row_number().over(gap)).where(F.col("_k") <= reach)
        parts.append(
            t.drop(SEGMENT).withColumnRenamed("_tseg", SEGMENT).withColumn(HALO, F.lit(True)).select(*base.columns)
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def drop_halo(df: DataFrame) -> DataFrame:
    return df.where(~F.col(HALO)).drop(HALO)


def segment_offsets(df: DataFrame, cfg: PanelConfig = DEFAULT_CONFIG) -> DataFrame:
    """(key, segment, rows in the series' earlier segments)."""
    counts = df.groupBy(cfg.key, SEGMENT).agg(F.count(F.lit(1)).alias("_cnt"))
    w = Window.partitionBy(cfg.key).orderBy(SEGMENT).rowsBetween(Window.unboundedPreceding, -1)
    return counts.select(cfg.key, SEGMENT, F.coalesce(F.sum("_cnt").over(w), F.lit(0)).alias("_offset"))


def segment_carries(df: DataFrame, columns, cfg: PanelConfig = DEFAULT_CONFIG, extra_keys=(),
                    with_dates: bool = False) -> DataFrame:
    """Per (key, extra keys, segment): the last value of each column in earlier segments (`_pre{i}`)
    and the first value in later segments (`_post{i}`), NULLs skipped. With `with_dates`, also
    the date of that first later value (`_postd{i}`)."""
    keys = [cfg.key, *extra_keys]
    ordkey = F.struct(*[F.col(cfg.time)] + [F.col(c) for c in cfg.tiebreak])
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(f"`{c}`")
        has = F.when(x.isNotNull(), ordkey)
        aggs += [F.max_by(x, has).alias(f"_last{i}"), F.min_by(x, has).alias(f"_first{i}")]
        if with_dates:
            aggs.append(F.min_by(F.col(cfg.time), has).alias(f"_firstd{i}"))
    per_seg = df.groupBy(*keys, SEGMENT).agg(*aggs)
    before = Window.partitionBy(*keys).orderBy(SEGMENT).rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy(*keys).orderBy(F.col(SEGMENT).desc()).rowsBetween(Window.unboundedPreceding, -1)
    cols = [F.last(f"_last{i}", ignorenulls=True).over(before).alias(f"_pre{i}") for i in range(len(columns))]
    cols += [F.last(f"_first{i}", ignorenulls=True).over(after).alias(f"_post{i}") for i in range(len(columns))]
    if with_dates:
        cols += [F.last(f"_firstd{i}", ignorenulls=True).over(after).alias(f"_postd{i}") for i in range(len(columns))]
    return per_seg.select(*keys, SEGMENT, *cols)


def windowed(df: DataFrame, build, cfg: PanelConfig = DEFAULT_CONFIG, back: int = 0, ahead: int = 0,
             keep_segment: bool = False) -> DataFrame:
    """Apply `build(rows, window)` with per-series windows that reach `back` rows behind and
    `ahead` rows ahead, cutting oversized series into segments when there are any."""
    from aqpanel.operators.order import series_window

    seg_df, n_hot = assign_segments(df, cfg, cfg.hot_series_rows)
    if n_hot == 0:
        out = build(seg_df, series_window(cfg))
        return out if keep_segment else out.drop(SEGMENT)
    out = drop_halo(build(with_halo(seg_df, back, ahead, cfg), segment_window(cfg)))
    return out if keep_segment else out.drop(SEGMENT)


def positions(df: DataFrame, cfg: PanelConfig = DEFAULT_CONFIG, name: str = "pos") -> DataFrame:
    """1-based position of each row in its series order, segment by segment plus offsets."""
    from aqpanel.operators.order import series_window

    seg_df, n_hot = assign_segments(df, cfg, cfg.hot_series_rows)
    if n_hot == 0:
        return df.withColumn(name, F.row_number().over(series_window(cfg)))
    local = seg_df.withColumn("_local", F.row_number().over(segment_window(cfg)))
    offsets = segment_offsets(seg_df, cfg)
    from aqpanel.runtime import join_lookup

    out = join_lookup(local, offsets, [cfg.key, SEGMENT], "left")
    return out.withColumn(name, (F.col("_local") + F.col("_offset")).cast("int")).drop("_local", "_offset", SEGMENT)
