"""Manifest entries that name a file, emitted as manifests arrive.

The file sink and the checkpoint together make the output exactly-once: a restarted query resumes
from the last committed batch and a batch that is replayed after a failure is not written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aqpanel.sources.manifests import ENTRY_COLUMNS, manifest_filter, manifest_scan

MANIFEST_TABLE_SCHEMA = "manifest_id bigint, delivered_at timestamp, body string"


def start_manifest_entries(spark: SparkSession, source: str, output: str, checkpoint: str,
                           pattern: str = "*.parquet", files_per_batch: int = 1000, available_now: bool = True):
    """Start the stream from Parquet manifest files in folder `source` whose names match `pattern`.

    Entries are appended to a Parquet table at `output`; progress is kept at `checkpoint`.
    """
    stream = (
        spark.readStream.schema(MANIFEST_TABLE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("pathGlobFilter", pattern)
        .parquet(source)
    )
    entries = manifest_filter(manifest_scan(stream)).select(*ENTRY_COLUMNS)
    writer = (
        entries.writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def stream_manifest_entries(spark: SparkSession, source: str, output: str, checkpoint: str,
                            pattern: str = "*.parquet") -> DataFrame:
    """Process every manifest that has arrived, then return the committed entries."""
    query = start_manifest_entries(spark, source, output, checkpoint, pattern)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return spark.read.parquet(output)
