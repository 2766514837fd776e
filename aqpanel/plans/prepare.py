"""The preparation job: clean, add features, split, impute and scale, fitted on train only."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqpanel.config import CALENDAR_COLUMNS, CYCLICAL_COLUMNS, DEFAULT_CONFIG, MEASURES, PanelConfig
from aqpanel.operators.features import add_calendar, add_features, feature_select, populated_measures, series_features
from aqpanel.operators.impute import impute_splits
from aqpanel.operators.order import series_window
from aqpanel.operators.scale import normalize_splits, scaler_transform
from aqpanel.operators.split import temporal_split
from aqpanel.runtime import reuse
from aqpanel.sources.readings import StationPanel, coerce_measures


@dataclass
class Prepared:
    """Output of one preparation run: scaled rows, the fitted parameters and the feature names."""

    rows: DataFrame
    medians: DataFrame
    scaler: DataFrame
    features: list[str]

    def params(self) -> DataFrame:
        """One row per feature: n, mean, var and scale of the scaler, and the imputation median."""
        return self.scaler.join(self.medians.select("feature", "median"), "feature", "left").select(
            "feature", "n", "mean", "var", "scale", "median"
        )


def output_columns(df: DataFrame, features, cfg: PanelConfig = DEFAULT_CONFIG) -> list[str]:
    """Date, measures, region, key, calendar, cyclical, derived features, split, lineage columns."""
    derived = [c for c in features if c not in cfg.measures]
    head = [cfg.time, *cfg.measures, "region", cfg.key, *CALENDAR_COLUMNS, *CYCLICAL_COLUMNS, *derived,
            cfg.split_col]
    return head + [c for c in cfg.tiebreak if c in df.columns and c not in head]


def feature_table(panel: DataFrame | StationPanel, cfg: PanelConfig = DEFAULT_CONFIG, leads: dict | None = None):
    """Coerced panel with calendar, lag and rolling features, over all rows, dated or not.

    Returns (table, populated measures). Features come before the split: the first rows of a
    split look back into the previous one, exactly as a model will see them.
    """
    if isinstance(panel, StationPanel):
        return series_features(add_calendar(panel.rows, cfg), series_window(cfg), cfg, panel.populated, leads), panel.populated
    # Kept for the features: the count of populated measures is the job that loads the panel once.
    coerced = reuse(coerce_measures(panel, cfg.measures))
    populated = populated_measures(coerced, cfg.measures)
    return add_features(coerced, cfg, populated, leads), populated


def preprocess(panel: DataFrame | StationPanel, cfg: PanelConfig = DEFAULT_CONFIG, targets=()) -> Prepared:
    """Full preparation of a loaded panel, fitting medians and the scaler on the train split.

    `targets` names lead columns (`<measure>_lead_<n>`) to add in the same window pass as the
    features; they are kept unimputed and unscaled after the other output columns.
    """
    leads = {t: (t.rsplit("_lead_", 1)[0], int(t.rsplit("_lead_", 1)[1])) for t in targets}
    table, _ = feature_table(panel, cfg, leads)
    split = temporal_split(table, cfg)
    features = feature_select([c for c in split.columns if c not in targets], cfg)
    imputed, medians = impute_splits(split, features, cfg)
    scaled, scaler = normalize_splits(imputed, features, cfg)
    return Prepared(scaled.select(*output_columns(scaled, features, cfg), *targets), medians, scaler, features)


def apply_saved_params(panel: DataFrame | StationPanel, params: DataFrame, cfg: PanelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Prepare a panel with saved medians and scaler instead of fitting them.

    `params` has the layout of a saved parameter table: feature, mean, scale and median (NULL
    where none was saved). Features missing from it come out NULL.
    """
    table, _ = feature_table(panel, cfg)
    split = temporal_split(table, cfg)
    features = feature_select(split.columns, cfg)
    saved = {r["feature"]: r for r in params.select("feature", "mean", "scale", "median").collect()}
    medians = {f: (saved[f]["median"] if f in saved else None) for f in features}
    imputed, _ = impute_splits(split, features, cfg, medians=medians)
    scale = {f: ((saved[f]["mean"], saved[f]["scale"]) if f in saved else (None, None)) for f in features}
    scaled = scaler_transform(imputed, scale)
    return scaled.select(*output_columns(scaled, features, cfg))


def lag_panel(panel: DataFrame, cfg: PanelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Coerced panel with only the lag and rolling-mean columns added (no calendar parts)."""
    from aqpanel.operators.features import lag_features, rolling_mean

    coerced = coerce_measures(panel, cfg.measures)
    populated = populated_measures(coerced, cfg.measures)
    return rolling_mean(lag_features(coerced, cfg, populated), cfg, populated)


def split_feature_stats(rows: DataFrame, features, cfg: PanelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per (split, feature): rows, NULLs, mean and population variance of the non-NULL values."""
    from aqpanel.operators.quantiles import unpivot

    totals = rows.groupBy(cfg.split_col).agg(F.count(F.lit(1)).alias("n_rows"))
    pairs = [F.struct(F.lit(c).alias("feature"), F.col(f"`{c}`").cast("double").alias("value")) for c in features]
    long = rows.select(cfg.split_col, F.explode(F.array(*pairs)).alias("kv")).select(
        cfg.split_col, "kv.feature", "kv.value"
    )
    stats = long.groupBy(cfg.split_col, "feature").agg(
        F.count(F.when(F.col("value").isNull(), 1)).alias("n_null"),
        F.avg("value").alias("mean"),
        F.var_pop("value").alias("var_pop"),
    )
    return stats.join(F.broadcast(totals), cfg.split_col).select(
        cfg.split_col, "feature", "n_rows", "n_null", "mean", "var_pop"
    )
