"""Pollution episodes, reading history, regional background and the comparison with stored output."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict
from statistics import median

import pytest
from aqpanel.plans import catalog
from aqpanel.plans.prepare import apply_saved_params
from aqpanel.functions.text import parse_dayfirst, series_id_from_name
from tests import brute
from tests.compare import assert_keyed_close
from tests.test_current_readings import NAMES, number, rows_of, tables

DAY = dt.timedelta(days=1)
POLLUTANTS = ("CO", "NO2", "PM-10", "PM-2-5", "SO2")


def file_values(tables):
    """(station, date) -> {file: (arrival, the measures of its first line)}."""
    arrived, first = {}, {}
    for e in brute.listed(tables):
        arrived[e["file_name"]] = min(e["delivered_at"], arrived.get(e["file_name"], e["delivered_at"]))
    for r in brute.panel(tables).to_dict("records"):
        if r["Date"] is not None and r["Date"] == r["Date"]:
            files = first.setdefault((r["station_id"], r["Date"]), {})
            files[r["file_name"]] = min(files.get(r["file_name"], r), r, key=lambda x: x["line_no"])
    return {k: {f: (arrived[f], {c: number(r[m]) for m, c in NAMES.items()}) for f, r in files.items()} for k, files in first.items()}


def current(tables):
    """(station, date) -> (file, measures) of the file that arrived last."""
    return {k: max(((a, f, v) for f, (a, v) in files.items()), key=lambda x: x[:2])[1:] for k, files in file_values(tables).items()}


def test_episodes(spark, tables):
    now = current(tables)
    high = {k: v for k, (_, v) in now.items() if v["VN_AQI"] is not None and v["VN_AQI"] > 100}
    want = []
    for station, first in high:
        if (station, first - DAY) in high:
            continue
        days = [first]
        while (station, days[-1] + DAY) in high:
            days.append(days[-1] + DAY)
        values = [high[station, d] for d in days]
        index = [v["VN_AQI"] for v in values]
        own = {p: [v[NAMES[p]] for v in values if v[NAMES[p]] is not None] for p in POLLUTANTS}
        means = {p: sum(x) / len(x) for p, x in own.items() if x}
        want.append({"station_id": station, "first_day": first, "last_day": days[-1], "n_days": len(days), "peak_vn_aqi": max(index),
                     "peak_day": days[index.index(max(index))], "mean_vn_aqi": sum(index) / len(index),
                     "main_pollutant": max(means, key=means.get) if means else None,
                     "ongoing": days[-1] == max(d for s, d in now if s == station)})
    got = rows_of(catalog.pollution_episodes(spark, tables))
    assert_keyed_close(got, want, ["station_id", "first_day"])
    assert sum(r["n_days"] for r in got) == len(high)


def test_history(spark, tables):
    want = []
    for (station, date), files in file_values(tables).items():
        versions = []
        for at in sorted({a for a, _ in files.values()}):
            name = max(f for f, (a, _) in files.items() if a == at)
            if not versions or versions[-1][2] != files[name][1]:
                versions.append((at, name, files[name][1]))
        for i, (at, name, values) in enumerate(versions):
            end = versions[i + 1][0] if i + 1 < len(versions) else None
            want.append({"station_id": station, "Date": date, "version": i + 1, "valid_from": at, "valid_to": end, "file_name": name, **values})
    got = rows_of(catalog.reading_history(spark, tables))
    assert_keyed_close(got, want, ["station_id", "Date", "version"])


def test_background(spark, tables):
    now, listing = current(tables), brute.latest(tables)
    region = {k: (listing[f]["region"] or "").strip().lower() or None for k, (f, _) in now.items()}
    groups = defaultdict(list)
    for k in now:
        groups[region[k], k[1]].append(now[k][1])
    want = []
    for k, (_, values) in now.items():
        peers = groups[region[k], k[1]] if region[k] else []
        row = {"station_id": k[0], "Date": k[1], "region": region[k], "n_stations": len(peers) or None}
        for c in NAMES.values():
            known = [p[c] for p in peers if p[c] is not None]
            row[f"{c}_background"] = median(known) if known else None
            row[f"{c}_excess"] = values[c] - median(known) if known and values[c] is not None else None
        want.append(row)
    assert_keyed_close(rows_of(catalog.regional_background(spark, tables)), want, ["station_id", "Date"])


# Mean, scale and median of the run that wrote the stored output. A median that no stored cell needs isn't known.
STORED_PARAMS = [
    ("VN_AQI", 64.191223900866, 52.208682967476, None),
    ("CO", 15.363775250382, 35.975978022513, 9.0),
    ("NO2", 17.067560685792, 19.558004780244, 11.0),
    ("PM-10", 32.427601425904, 24.986629838485, None),
    ("PM-2-5", 46.922933288067, 41.494956799287, None),
    ("SO2", 10.666949584111, 14.959848684645, None),
    ("VN_AQI_lag_1", 64.250127312850, 52.370289744323, 50.0),
    ("VN_AQI_lag_7", 64.395433712443, 53.275809602875, 50.0),
    ("PM-2-5_lag_1", 46.949753861823, 41.512775084140, 36.0),
    ("PM-2-5_lag_7", 46.854438974707, 41.502836436274, 36.0),
    ("PM-10_lag_1", 32.443982345951, 24.996921433854, 28.0),
    ("PM-10_lag_7", 32.394415209642, 25.006633227154, 27.0),
    ("VN_AQI_roll_mean_7", 64.296928122802, 44.375896653748, None),
    ("PM-2-5_roll_mean_7", 46.973610875347, 37.611693886967, None),
]
