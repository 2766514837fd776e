"""Delivered manifests: JSON objects that list station files with their region and layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aqpanel.functions.text import series_id_from_name

# One manifest body: entry key -> entry. Fields not named here are ignored.
MANIFEST_SCHEMA = (
    "map<string, struct<file_name: string, region: string, n_records: bigint, header: array<string>>>"
)

ENTRY_COLUMNS = ["manifest_id", "delivered_at", "entry_key", "file_name", "region", "n_records", "header"]


def manifest_scan(manifests: DataFrame) -> DataFrame:
    """One row per (manifest, entry key), including entries without a usable file name.

    A leading byte-order mark is dropped before parsing. Parsing fails the job on a body that is
    not a JSON object of entries, instead of silently yielding no rows.
    """
    body = F.regexp_replace(F.col("body"), "^\ufeff", "")
    # The parser stops at the end of the first value. In a list with one more element after it, the body
    # is read to its end, and there are two elements only if it is one value.
    objects = F.from_json(F.concat(F.lit("["), body, F.lit(", {}]")), f"array<{MANIFEST_SCHEMA}>", {"mode": "FAILFAST"})
    whole = (F.size(objects) == 2) & objects[0].isNotNull() & body.rlike(r"(?s)\A\s*\{.*\}\s*\z")
    parsed = F.when(whole, objects[0]).otherwise(F.raise_error(F.lit("a manifest's body is not one JSON object")))
    return (
        manifests.select("manifest_id", "delivered_at", F.explode(parsed).alias("entry_key", "e"))
        .select(
            "manifest_id",
            "delivered_at",
            "entry_key",
            F.col("e.file_name").alias("file_name"),
            F.col("e.region").alias("region"),
            F.col("e.n_records").alias("n_records"),
            F.col("e.header").alias("header"),
        )
    )


def manifest_filter(entries: DataFrame) -> DataFrame:
    """Keep entries whose file name is present and not empty; NULL fails the comparison too."""
    return entries.where(F.col("file_name") != "")


def listed_entries(manifests: DataFrame) -> DataFrame:
    """Entries that name a file, straight from the manifests table."""
    return manifest_filter(manifest_scan(manifests))


def latest_listing(entries: DataFrame) -> DataFrame:
    """Per listed file, the region, record count and header of its most recent listing.

    Most recent means the latest `delivered_at`, then the larger manifest id, then the larger
    entry key. Also returns when the file was first listed (`arrived_at`, `arrival_manifest`).
    `max_by`/`min_by` aggregate partially before the shuffle, so a file listed in many
    manifests costs one row per task, not one per listing.
    """
    order_latest = F.struct("delivered_at", "manifest_id", "entry_key")
    order_first = F.struct("delivered_at", "manifest_id")
    return entries.groupBy("file_name").agg(
        F.max_by(F.struct("region", "n_records", "header"), order_latest).alias("latest"),
        F.min_by(order_first, order_first).alias("first"),
    ).select(
        "file_name",
        F.col("latest.region").alias("region"),
        F.col("latest.n_records").alias("n_records"),
        F.col("latest.header").alias("header"),
        F.col("first.delivered_at").alias("arrived_at"),
        F.col("first.manifest_id").alias("arrival_manifest"),
    )


def header_layouts(entries: DataFrame) -> DataFrame:
    """Entries grouped by the header list they declare; a missing header is its own group."""
    return entries.groupBy("header").agg(
        F.count(F.lit(1)).alias("n_entries"),
        F.count_distinct("file_name").alias("n_files"),
    )


def station_region_conflicts(entries: DataFrame) -> DataFrame:
    """Stations whose entries carry two or more distinct region texts.

    Regions are first reduced to distinct (station, region) pairs, so the per-station list is
    bounded by the number of spellings, never by the number of entries.
    """
    pairs = (
        entries.where(F.col("region").isNotNull())
        .select(series_id_from_name("file_name").alias("station_id"), "region")
        .distinct()
    )
    return (
        pairs.groupBy("station_id")
        .agg(
            F.array_sort(F.collect_list("region")).alias("regions"),
            F.count_distinct(F.lower(F.trim("region"))).alias("n_normalized"),
        )
        .where(F.size("regions") >= 2)
    )


def series_names(entries: DataFrame, delivered_names: DataFrame) -> DataFrame:
    """Station id of every distinct file name that is listed or delivered."""
    names = entries.select("file_name").unionByName(delivered_names.select("file_name")).distinct()
    return names.select("file_name", series_id_from_name("file_name").alias("station_id"))
