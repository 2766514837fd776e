"""aqpanel: turn delivered per-station air-quality files into forecasting-ready panels on Spark.

The library reads delivered manifests, plain CSV rows and ZIP archives, builds one panel keyed by
station and date, adds calendar, lag and rolling-mean features, splits by date, imputes and
standardizes with parameters fitted on the training split only, and writes partitioned outputs.
Every step is a DataFrame-to-DataFrame function, so the whole job stays one Spark plan.
"""

from aqpanel.config import PanelConfig, DEFAULT_CONFIG

__all__ = ["PanelConfig", "DEFAULT_CONFIG"]
