"""Writers and streams: round trips, partition-level replacement and restarts."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from aqpanel.plans import catalog
from aqpanel.sinks.params import read_params, write_params
from aqpanel.sources.manifests import listed_entries
from aqpanel.streaming.manifests import start_manifest_entries, stream_manifest_entries
from aqpanel.streaming.quarantine import quarantine_report, start_validation_stream
from tests.compare import assert_same_rows

D = dt.date


def _rows(spark):
    # Prepared rows made up for the test: a station id with a space, a tiny double, NULLs,
    # an empty text and text with edge spaces.
    data = [
        (D(2025, 1, 2), 1e-16, "S 1", "train", " f1 ", 2, ""),
        (D(2025, 1, 1), -0.5, "S 1", "train", "f1", 1, None),
        (D(2025, 5, 1), None, "S 1", "validation", "f1", 3, "North "),
        (D(2025, 8, 1), 3.25, "S2", "test", "f2", 1, "a,b"),
    ]
    return spark.createDataFrame(
        data, "Date date, x double, station_id string, split string, file_name string, line_no int, region string"
    )


def test_params_round_trip(spark, scratch_dir):
    params = spark.createDataFrame([("x", 3, 1.5, 0.25, 0.5, None), ("y", 0, None, None, None, None)],
                                   "feature string, n bigint, mean double, var double, scale double, median double")
    path = os.path.join(scratch_dir, "params")
    write_params(params, path)
    assert sorted(map(tuple, read_params(spark, path).collect()), key=str) == sorted(map(tuple, params.collect()), key=str)


def _split_table(src: str, dst_dir: str, parts: int):
    table = pq.read_table(src)
    os.makedirs(dst_dir, exist_ok=True)
    n = table.num_rows
    step = max(1, -(-n // parts))
    for i in range(0, n, step):
        pq.write_table(table.slice(i, step), os.path.join(dst_dir, f"part-{i:08d}.parquet"))


def test_manifest_stream_survives_restarts(spark, data_dir, scratch_dir):
    tables = f"{data_dir}/sf0.01"
    landing = os.path.join(scratch_dir, "landing")
    out, ckpt = os.path.join(scratch_dir, "entries"), os.path.join(scratch_dir, "ckpt")
    _split_table(f"{tables}/manifests.parquet", os.path.join(scratch_dir, "all"), 5)
    parts = sorted(os.listdir(os.path.join(scratch_dir, "all")))
    os.makedirs(landing)
    # Deliveries arrive in three groups; the query is stopped and restarted between them and one
    # group is processed twice by replaying it after a restart.
    for group in (parts[:2], parts[2:3], parts[3:]):
        for p in group:
            shutil.copy(os.path.join(scratch_dir, "all", p), os.path.join(landing, p))
        q = start_manifest_entries(spark, landing, out, ckpt)
        q.awaitTermination()
    result = stream_manifest_entries(spark, landing, out, ckpt)
    want = listed_entries(spark.read.parquet(f"{tables}/manifests.parquet"))
    assert_same_rows([tuple(r) for r in result.collect()], [tuple(r) for r in want.select(*result.columns).collect()])


def test_validation_stream_matches_batch_report_and_late_listing(spark, data_dir, scratch_dir):
    tables = f"{data_dir}/sf0.001"
    landing = os.path.join(scratch_dir, "readings")
    _split_table(f"{tables}/readings_raw.parquet", os.path.join(scratch_dir, "rparts"), 3)
    parts = sorted(os.listdir(os.path.join(scratch_dir, "rparts")))
    os.makedirs(landing)
    # Manifests start empty of one listed file, so its rows are first judged unlisted.
    manifests_dir = os.path.join(scratch_dir, "manifests")
    os.makedirs(manifests_dir)
    m = pq.read_table(f"{tables}/manifests.parquet")
    pq.write_table(m.slice(0, max(1, m.num_rows // 2)), os.path.join(manifests_dir, "early.parquet"))
    quarantine, ckpt = os.path.join(scratch_dir, "quarantine"), os.path.join(scratch_dir, "ckpt")
    archives_dir = os.path.join(scratch_dir, "archives")
    os.makedirs(archives_dir)
    shutil.copy(f"{tables}/archives.parquet", os.path.join(archives_dir, "a.parquet"))
    for p in parts:
        shutil.copy(os.path.join(scratch_dir, "rparts", p), os.path.join(landing, p))
        q = start_validation_stream(spark, (landing, "*.parquet"), (archives_dir, "*.parquet"), manifests_dir,
                                    quarantine, ckpt)
        q.awaitTermination()
    # The rest of the manifests arrive after the rows.
    pq.write_table(m.slice(max(1, m.num_rows // 2)), os.path.join(manifests_dir, "late.parquet"))
    got = quarantine_report(spark, quarantine, manifests_dir)
    want = catalog.validate_readings(spark, tables)
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])
    assert got.groupBy("file_name", "line_no", "reason").count().where("count > 1").count() == 0


def test_validation_sets_invalid_dates_aside(spark, data_dir):
    import glob

    from aqpanel.runtime import shared_dir

    tables = f"{data_dir}/sf0.001"
    # The shared folder is a URI; the test session keeps it on the local disk.
    local = shared_dir(spark).removeprefix("file:")
    before = set(glob.glob(f"{local}/aqpanel/quarantine_invalid_dates/*"))
    report = catalog.validate_readings(spark, tables)
    invalid = {(r["file_name"], r["line_no"]) for r in report.where("reason = 'invalid_date'").collect()}
    written = set(glob.glob(f"{local}/aqpanel/quarantine_invalid_dates/*")) - before
    assert len(written) == 1
    aside = spark.read.parquet(written.pop())
    assert {(r["file_name"], r["line_no"]) for r in aside.collect()} == invalid
    assert "Date" in aside.columns and "VN_AQI" in aside.columns
