"""Delivered rows checked as they stream in; bad rows go to a quarantine table with the reason.

Each micro-batch is validated against the manifests as they stand when it runs and appended to
the quarantine table without the (file_name, line_no, reason) triples it already holds, so a
batch replayed after a failure or restart adds nothing twice. A file listed only after its rows
arrived is judged again when the table is read: `quarantine_report` drops 'unlisted_file' rows
for files that some manifest now names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from aqpanel.config import MEASURES
from aqpanel.plans.quality import validate_readings
from aqpanel.sources.archives import archive_scan, member_rows
from aqpanel.sources.manifests import listed_entries
from aqpanel.sources.readings import csv_rows

READINGS_TABLE_SCHEMA = (
    "file_name string, line_no int, obs_date string, vn_aqi string, co string, no2 string, "
    "pm_10 string, pm_2_5 string, so2 string"
)
ARCHIVES_TABLE_SCHEMA = "archive_id bigint, archive_name string, delivered_at timestamp, content binary"
QUARANTINE_SCHEMA = (
    "file_name string, line_no int, reason string, detail string, `Date` string, "
    + ", ".join(f"`{m}` string" for m in MEASURES)
)


def _read_if_present(spark: SparkSession, path: str):
    """The Parquet table at `path`, or None when nothing has been written there yet."""
    try:
        return spark.read.schema(QUARANTINE_SCHEMA).parquet(path)
    except AnalysisException:
        return None


def _quarantine_batch(spark: SparkSession, manifests_path: str, quarantine_path: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        rows = batch.dropDuplicates(["file_name", "line_no"])
        entries = listed_entries(spark.read.parquet(manifests_path))
        reasons = validate_readings(rows, entries)
        bad = reasons.join(rows, ["file_name", "line_no"]).select(
            "file_name", "line_no", "reason", "detail", "Date", *MEASURES
        )
        seen = _read_if_present(spark, quarantine_path)
        if seen is not None:
            bad = bad.join(seen.select("file_name", "line_no", "reason"), ["file_name", "line_no", "reason"], "left_anti")
        bad.write.mode("append").parquet(quarantine_path)

    return run


def _file_stream(spark: SparkSession, schema: str, source: tuple[str, str], files_per_batch: int) -> DataFrame:
    folder, pattern = source
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("pathGlobFilter", pattern)
        .parquet(folder)
    )


def start_validation_stream(spark: SparkSession, readings_source: tuple[str, str],
                            archives_source: tuple[str, str] | None, manifests_path: str,
                            quarantine_path: str, checkpoint: str, files_per_batch: int = 1000,
                            available_now: bool = True):
    """Stream delivered rows (plain CSV rows and, if given, archive members) into the quarantine.

    Sources are (folder, file-name pattern) pairs of Parquet files; new files are new deliveries.
    """
    readings = csv_rows(_file_stream(spark, READINGS_TABLE_SCHEMA, readings_source, files_per_batch))
    rows = readings
    if archives_source is not None:
        archives = _file_stream(spark, ARCHIVES_TABLE_SCHEMA, archives_source, files_per_batch)
        rows = readings.unionByName(member_rows(archive_scan(archives)).drop("archive_id"))
    writer = rows.writeStream.foreachBatch(_quarantine_batch(spark, manifests_path, quarantine_path)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def quarantine_report(spark: SparkSession, quarantine_path: str, manifests_path: str) -> DataFrame:
    """The quarantine as (file_name, line_no, reason, detail), judged against current manifests."""
    q = _read_if_present(spark, quarantine_path)
    if q is None:
        return spark.createDataFrame([], "file_name string, line_no int, reason string, detail string")
    listed = listed_entries(spark.read.parquet(manifests_path)).select("file_name").distinct()
    unlisted = q.where(F.col("reason") == "unlisted_file").join(listed, "file_name", "left_anti")
    others = q.where(F.col("reason") != "unlisted_file")
    return others.unionByName(unlisted).select("file_name", "line_no", "reason", "detail")


def stream_validation_quarantine(spark: SparkSession, readings_source: tuple[str, str],
                                 archives_source: tuple[str, str] | None,
                                 manifests_path: str, quarantine_path: str, checkpoint: str) -> DataFrame:
    """Validate every row that has arrived, then return the quarantine report."""
    query = start_validation_stream(spark, readings_source, archives_source, manifests_path, quarantine_path, checkpoint)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return quarantine_report(spark, quarantine_path, manifests_path)
