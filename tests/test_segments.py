"""Series cut into date segments give exactly the results of whole-series windows."""

from __future__ import annotations

import dataclasses

import pytest

from aqpanel.config import DEFAULT_CONFIG
from aqpanel.plans.prepare import preprocess
from aqpanel.sources.readings import load_panel
from aqpanel.tables import read_table
from tests.compare import assert_keyed_close


@pytest.mark.parametrize("scale,max_rows", [("sf0.001", 40), ("odd", 25), ("odd", 3)])
def test_segmented_preparation_matches_whole_series(spark, data_dir, scale, max_rows):
    tables = f"{data_dir}/{scale}"
    m, r, a = (read_table(spark, tables, n) for n in ("manifests", "readings_raw", "archives"))
    panel = load_panel(m, r, a)
    whole = preprocess(panel, DEFAULT_CONFIG)
    cut_cfg = dataclasses.replace(DEFAULT_CONFIG, hot_series_rows=max_rows)
    cut = preprocess(panel, cut_cfg)
    want = [row.asDict() for row in whole.rows.collect()]
    got = [row.asDict() for row in cut.rows.collect()]
    assert_keyed_close(got, want, ["file_name", "line_no"], tol=1e-12)
    assert_keyed_close([r.asDict() for r in cut.params().collect()], [r.asDict() for r in whole.params().collect()],
                       "feature", tol=1e-12)


def test_segments_really_cut_series(spark, data_dir):
    from aqpanel.operators.segments import SEGMENT, assign_segments
    from aqpanel.sources.readings import coerce_measures

    tables = f"{data_dir}/sf0.001"
    m, r, a = (read_table(spark, tables, n) for n in ("manifests", "readings_raw", "archives"))
    df, n_hot = assign_segments(coerce_measures(load_panel(m, r, a)), DEFAULT_CONFIG, 40)
    assert n_hot > 0
    assert df.select("station_id", SEGMENT).distinct().count() > df.select("station_id").distinct().count()


@pytest.mark.parametrize("max_rows", [DEFAULT_CONFIG.hot_series_rows, 40])
def test_panel_by_station_is_prepared_like_any_panel(spark, data_dir, max_rows):
    from aqpanel.sources.readings import StationPanel, station_panel

    m, r, a = (read_table(spark, f"{data_dir}/odd", n) for n in ("manifests", "readings_raw", "archives"))
    panel = station_panel(m, r.union(r), a, dataclasses.replace(DEFAULT_CONFIG, hot_series_rows=max_rows))
    # A station with too many lines for one task is not gathered in one.
    assert isinstance(panel, StationPanel) == (max_rows > 40)
    want = [row.asDict() for row in preprocess(load_panel(m, r, a)).rows.collect()]
    assert_keyed_close([row.asDict() for row in preprocess(panel).rows.collect()], want, ["file_name", "line_no"], tol=1e-12)
