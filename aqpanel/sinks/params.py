"""The fitted parameter table: medians and scaler per feature, saved for later runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PARAM_SCHEMA = "feature string, n bigint, mean double, var double, scale double, median double"


def write_params(params: DataFrame, path: str) -> None:
    """Save one row per feature; a later run reads it and applies it without refitting."""
    params.select("feature", "n", "mean", "var", "scale", "median").coalesce(1).write.mode("overwrite").parquet(path)


def read_params(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PARAM_SCHEMA).parquet(path)
