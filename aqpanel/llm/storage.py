"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aqpanel.runtime import fresh_dir
from aqpanel.tables import read_table

DOCUMENTS = "documents"
# Size of the batches of texts handed to a Python worker.
BATCH_BYTES = "4m"
# Texts that are read from a Parquet file at a time.
READ_ROWS = "512"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once below `spark.checkpoint.dir` and go on from the written copy.

    Later jobs read the copy instead of computing it again, and a lost executor costs only the
    tasks it was running.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, DOCUMENTS)


def use_small_batches(spark: SparkSession) -> None:
    """Read READ_ROWS rows at a time from now on, and hand them to Python in batches of BATCH_BYTES.

    Limits that the session has of its own stay. Spark's defaults of 4096 and 10,000 rows suit numbers; so many
    whole texts are held several times over, by the executor and by each of its Python workers.
    """
    limits = {"spark.sql.execution.arrow.maxBytesPerBatch": BATCH_BYTES, "spark.sql.parquet.columnarReaderBatchSize": READ_ROWS}
    for key, limit in limits.items():
        if not spark.conf.get(key, None):
            spark.conf.set(key, limit)
