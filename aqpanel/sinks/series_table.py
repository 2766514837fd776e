"""Panels saved as tables that are bucketed by series, for jobs that look at single series or windows over them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from aqpanel.config import DEFAULT_CONFIG, PanelConfig

BUCKETS = 64


def write_series_table(rows: DataFrame, table: str, path: str, cfg: PanelConfig = DEFAULT_CONFIG, buckets: int = BUCKETS) -> None:
    """Save `rows` below `path` as the catalog table `table`, each series whole in one bucket, in series order.

    A filter on the series key reads one bucket of `buckets`, and windows and groups by that key need no
    shuffle. Choose `buckets` so that one holds a few hundred megabytes at most.
    """
    (rows.repartition(buckets, cfg.key).write.option("path", path)
     .bucketBy(buckets, cfg.key).sortBy(cfg.key, cfg.time, *cfg.tiebreak).saveAsTable(table))
