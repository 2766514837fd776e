"""The one row order every window uses: time ascending with undated rows last, then tiebreaks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from aqpanel.config import DEFAULT_CONFIG, PanelConfig
from aqpanel.runtime import join_lookup, reuse


def order_columns(cfg: PanelConfig = DEFAULT_CONFIG, descending: bool = False) -> list[Column]:
    if descending:
        return [F.col(cfg.time).desc_nulls_first()] + [F.col(c).desc() for c in cfg.tiebreak]
    return [F.col(cfg.time).asc_nulls_last()] + [F.col(c).asc() for c in cfg.tiebreak]


def series_window(cfg: PanelConfig = DEFAULT_CONFIG, *extra_keys: str, descending: bool = False) -> WindowSpec:
    """Rows of one series (optionally also one split), in panel order or its reverse."""
    return Window.partitionBy(cfg.key, *extra_keys).orderBy(*order_columns(cfg, descending))


def sort_panel(panel: DataFrame, cfg: PanelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add `pos`, each row's 1-based position in its series order.

    Order: time ascending, NULL times after all dated rows, then the tiebreak columns; strings
    compare by code point. Sorting the whole panel by (key, pos) gives the panel in series order.

    The panel is cut into ranges of that order, so a series of any length is spread over tasks. Rows are
    numbered within their range and series, on top of the series' rows in earlier ranges.
    """
    ranged = panel.repartitionByRange(F.col(cfg.key).asc(), *order_columns(cfg))
    placed = reuse(ranged.withColumn("_range", F.spark_partition_id()))
    before = Window.partitionBy(cfg.key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy(cfg.key, "_range").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(F.col(cfg.key).alias("_key"), F.col("_range").alias("_r"), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    local = F.row_number().over(Window.partitionBy(cfg.key, "_range").orderBy(*order_columns(cfg)))
    same = F.col(cfg.key).eqNullSafe(F.col("_key")) & (F.col("_range") == F.col("_r"))
    return join_lookup(placed.withColumn("_local", local), offsets, same).select(
        *[f"`{c}`" for c in panel.columns], (F.col("_local") + F.col("_before")).cast("int").alias("pos"))
