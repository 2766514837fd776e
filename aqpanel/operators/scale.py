"""Standardization fitted on the training split: z = (x - mean) / scale, population variance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqpanel.config import DEFAULT_CONFIG, PanelConfig

# A variance this small relative to the squared mean counts as a constant column (scale 1).
CONSTANT_TOLERANCE = 1e-12


def scaler_fit(train: DataFrame, features) -> DataFrame:
    """(feature, n, mean, var, scale) over the given rows, in one aggregate for all features.

    var divides by n. scale is sqrt(var), or 1 for a constant column; a feature without values
    has NULL mean, var and scale. No rows at all is an error.
    """
    aggs = []
    for i, c in enumerate(features):
        x = F.col(f"`{c}`")
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"m{i}"), F.var_pop(x).alias(f"v{i}")]
    aggs.append(F.count(F.lit(1)).alias("_rows"))
    wide = train.agg(*aggs)
    nonempty = F.col("_rows") > 0
    err = F.raise_error(F.lit("cannot fit a scaler on an empty training set")).cast("bigint")
    rows = F.array(*[
        F.struct(F.lit(c).alias("feature"), F.when(nonempty, F.col(f"n{i}")).otherwise(err).alias("n"),
                 F.col(f"m{i}").alias("mean"), F.col(f"v{i}").alias("var"))
        for i, c in enumerate(features)
    ])
    long = wide.select(F.explode(rows).alias("r")).select("r.*")
    constant = F.col("var") <= F.lit(CONSTANT_TOLERANCE) * F.col("mean") * F.col("mean")
    return long.withColumn(
        "scale", F.when(F.col("n") == 0, F.lit(None).cast("double")).when(constant, F.lit(1.0)).otherwise(F.sqrt("var"))
    ).withColumn("var", F.when(F.col("n") > 0, F.col("var")))


def scaler_params(params: DataFrame) -> dict:
    """feature -> (mean, scale), collected from a fitted or saved parameter table."""
    return {r["feature"]: (r["mean"], r["scale"]) for r in params.select("feature", "mean", "scale").collect()}


def scaler_transform(df: DataFrame, params: dict) -> DataFrame:
    """Replace each feature by (x - mean) / scale, keeping its name; missing parameters give NULL."""
    out = {}
    for c, (mean, scale) in params.items():
        if c not in df.columns:
            continue
        if mean is None or scale is None:
            out[c] = F.lit(None).cast("double")
        else:
            out[c] = (F.col(f"`{c}`") - F.lit(float(mean))) / F.lit(float(scale))
    return df.withColumns(out)


def normalize_splits(imputed: DataFrame, features, cfg: PanelConfig = DEFAULT_CONFIG):
    """Fit one scaler on the train rows of all series and apply it to every split.

    Returns (scaled rows, parameter frame). The fit is one aggregate; its few rows are read once
    and the transform is a projection with the parameters as literals.
    """
    fitted = scaler_fit(imputed.where(F.col(cfg.split_col) == F.lit("train")), features).collect()
    params = imputed.sparkSession.createDataFrame(
        fitted, "feature string, n bigint, mean double, var double, scale double"
    )
    return scaler_transform(imputed, {r["feature"]: (r["mean"], r["scale"]) for r in fitted}), params
