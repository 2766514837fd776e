"""Access to the delivered tables.

Each table is one Parquet dataset named after it inside a folder. Readers select only the columns
they use, so the scans prune the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MANIFESTS = "manifests"
READINGS_RAW = "readings_raw"
ARCHIVES = "archives"
SAVED_PARAMS = "saved_params"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))
