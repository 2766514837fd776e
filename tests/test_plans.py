"""Shapes of the physical plans: shuffles, Python and scans."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from aqpanel.operators.features import add_features, feature_select
from aqpanel.operators.impute import fill_both_ways
from aqpanel.operators.order import series_window
from aqpanel.operators.split import temporal_split
from aqpanel.plans import catalog
from aqpanel.runtime import ROWS_PER_TASK, spread
from aqpanel.sinks.series_table import write_series_table
from aqpanel.sources.readings import coerce_measures, load_panel
from aqpanel.tables import read_table


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def _tree(plan: str) -> str:
    return plan.split("\n\n")[0]


def _filled(spark, tables):
    m, r, a = (read_table(spark, tables, n) for n in ("manifests", "readings_raw", "archives"))
    table = add_features(coerce_measures(load_panel(m, r, a)))
    split = temporal_split(table)
    return fill_both_ways(split, feature_select(split.columns))


def test_all_windows_share_one_station_exchange(spark, data_dir):
    tree = _tree(_plan(_filled(spark, f"{data_dir}/sf0.001")))
    # Exchanges: lines brought together to drop copies, the small listing aggregate, and one
    # station exchange that every window reuses.
    assert tree.count("Exchange") - tree.count("BroadcastExchange") == 3
    assert tree.count("HashAggregate") >= 2
    # One window for the features and one for both fills: each needs its own order of the rows.
    assert tree.count("Window") == 2
    plan = _plan(_filled(spark, f"{data_dir}/sf0.001"))
    assert re.search(r"hashpartitioning\(station_id#\d+", plan)


def test_prepared_rows_are_shuffled_once_by_station(spark, data_dir):
    tree = _tree(_plan(catalog.backward_fill(spark, f"{data_dir}/sf0.001")))
    # Copies are dropped, features added and gaps filled where a station's lines meet.
    assert tree.count("Exchange") - tree.count("BroadcastExchange") == 1


@pytest.mark.parametrize("query, later", [("correction_audit", 0), ("late_row_report", 2), ("daily_series", 0), ("reading_history", 0)])
def test_reports_on_station_days_shuffle_the_rows_once(spark, data_dir, query, later):
    tree = _tree(_plan(getattr(catalog, query)(spark, f"{data_dir}/sf0.001")))
    # Besides the rows, only the small tables of listed files are shuffled, and only those are broadcast. Readings
    # need just one such table: it has the times of arrival too. Late rows, once found, are counted per file.
    files = 1 if query in ("daily_series", "reading_history") else 2
    assert tree.count("Exchange") - tree.count("BroadcastExchange") == 1 + files + later
    assert tree.count("BroadcastExchange") == files


def test_tasks_follow_the_number_of_rows(spark):
    assert spread(spark.range(10), 100 * ROWS_PER_TASK, "id").rdd.getNumPartitions() == 100


def test_no_python_besides_archive_expansion(spark, data_dir):
    plan = _plan(catalog.load_panel(spark, f"{data_dir}/sf0.001"))
    assert plan.count("MapInArrow") >= 1
    assert not any(x in plan for x in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas"))
    plan = _plan(catalog.preprocess(spark, f"{data_dir}/sf0.001"))
    assert not any(x in plan for x in ("EvalPython", "MapInPandas", "MapInArrow"))


def test_nothing_stays_cached(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    before = _tree(_plan(catalog.load_panel(spark, tables)))
    for query in (catalog.preprocess, catalog.validate_readings, catalog.walk_forward_refit, catalog.forecast_model_fit):
        assert query(spark, tables).count()
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()
    assert re.sub(r"#\d+", "", _tree(_plan(catalog.load_panel(spark, tables)))) == re.sub(r"#\d+", "", before)


def test_queries_read_only_the_columns_they_use(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    dated = "ReadSchema: struct<file_name:string,line_no:int,obs_date:string>"
    for query in (catalog.date_gaps, catalog.temporal_split, catalog.calendar_parts, catalog.cyclical_encode):
        assert dated in _plan(query(spark, tables))
    for query in (catalog.distinct_series, catalog.attach_metadata):
        assert "ReadSchema: struct<file_name:string,line_no:int>" in _plan(query(spark, tables))


def test_one_station_is_read_from_one_bucket(spark, data_dir, scratch_dir):
    panel = catalog.load_panel(spark, f"{data_dir}/sf0.001")
    write_series_table(panel, "bucketed_panel", f"{scratch_dir}/panel", buckets=16)
    try:
        saved = spark.table("bucketed_panel")
        assert saved.count() == panel.count()
        station = saved.first()["station_id"]
        spark.conf.set("spark.sql.sources.bucketing.autoBucketedScan.enabled", "false")  # the plan names buckets only then
        assert "SelectedBucketsCount: 1 out of 16" in _plan(saved.where(F.col("station_id") == station))
        spark.conf.unset("spark.sql.sources.bucketing.autoBucketedScan.enabled")
        assert saved.where(F.col("station_id") == station).count() == panel.where(F.col("station_id") == station).count()
        assert "Exchange" not in _tree(_plan(saved.withColumn("n", F.row_number().over(series_window()))))
    finally:
        spark.sql("DROP TABLE bucketed_panel")


def test_scans_prune_columns_and_push_filters(spark, data_dir):
    plan = _plan(catalog.distinct_series(spark, f"{data_dir}/sf0.001"))
    # Station counts need no region, so the manifests scan reads only the body; the readings
    # scan gets the listing's non-empty file-name filter.
    assert "ReadSchema: struct<body:string>" in plan
    assert "PushedFilters: [Not(EqualTo(file_name,)), IsNotNull(file_name)]" in plan
    plan = _plan(catalog.parse_dayfirst(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<obs_date:string>" in plan
    assert "PushedFilters: [IsNotNull(obs_date)]" in plan
