"""Current readings, the daily series and regional reports, against plain loops and by hand."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from aqpanel.plans import catalog
from aqpanel.sources.readings import arrived_lines
from tests import brute
from tests.compare import assert_keyed_close

NAMES = {m: m.replace("-", "_") for m in brute.MEASURES}
PLAIN = "station_id string, Date date, VN_AQI double, CO double, NO2 double, PM_10 double, PM_2_5 double, SO2 double"


def rows_of(df):
    return [r.asDict() for r in df.collect()]


def number(v):
    return None if v is None or math.isnan(v) else v


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_current_readings(spark, tables):
    arrived = {}
    for e in brute.listed(tables):
        arrived[e["file_name"]] = min(e["delivered_at"], arrived.get(e["file_name"], e["delivered_at"]))
    days = {}
    for r in brute.panel(tables).to_dict("records"):
        if r["Date"] is not None and r["Date"] == r["Date"]:
            files = days.setdefault((r["station_id"], r["Date"]), {})
            files[r["file_name"]] = min(files.get(r["file_name"], r), r, key=lambda x: x["line_no"])
    want = []
    for (station, date), files in days.items():
        last = max(files, key=lambda f: (arrived[f], f))
        want.append({"station_id": station, "Date": date, "file_name": last, "line_no": files[last]["line_no"], "n_files": len(files),
                     **{c: number(files[last][m]) for m, c in NAMES.items()}})
    assert_keyed_close(rows_of(catalog.current_readings(spark, tables)), want, ["station_id", "Date"])


def test_saved_medians_fill_and_scale(spark, tables):
    saved = {r["feature"]: r for r in brute.read(tables, "saved_params").to_dict("records")}
    filled, scaled = [], []
    for r in brute.panel(tables).to_dict("records"):
        key = {"file_name": r["file_name"], "line_no": r["line_no"]}
        values = {m: number(r[m]) if number(r[m]) is not None else number(saved[m]["median"]) for m in NAMES}
        filled.append(key | {NAMES[m]: v for m, v in values.items()})
        scaled.append(key | {NAMES[m]: None if v is None else (v - saved[m]["mean"]) / (saved[m]["scale"] or 1) for m, v in values.items()})
    assert_keyed_close(rows_of(catalog.constant_fill(spark, tables)), filled, ["file_name", "line_no"])
    assert_keyed_close(rows_of(catalog.scaler_transform(spark, tables)), scaled, ["file_name", "line_no"])


def test_normalized_splits(spark, tables):
    split = brute.split(brute.panel(tables))
    fitted = brute.scaler(split, brute.MEASURES)
    want = [{"file_name": r["file_name"], "line_no": r["line_no"], "split": r["split"],
             **{c: None if number(r[m]) is None or fitted[m][1] is None else (r[m] - fitted[m][1]) / fitted[m][3] for m, c in NAMES.items()}}
            for r in split.to_dict("records")]
    assert_keyed_close(rows_of(catalog.normalize_splits(spark, tables)), want, ["file_name", "line_no"])


def test_next_reading_forecast(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    prepared, names, _, _ = brute.preprocess(tables)
    coef = {r["term"]: r["coef"] for r in catalog.linear_baseline_fit(spark, tables).collect()}
    last = prepared.groupby("station_id").tail(1)
    want = [{"station_id": r["station_id"], "last_date": r["Date"],
             "forecast": coef["intercept"] + sum(coef[n] * r[n] for n in names if not math.isnan(r[n]))} for r in last.to_dict("records")]
    assert_keyed_close(rows_of(catalog.next_reading_forecast(spark, tables)), want, "station_id", tol=1e-6)
