"""Panel queries against single-machine versions of their definitions (tests/brute.py)."""

from __future__ import annotations

import datetime as dt
import functools
import math

import numpy as np
import pandas as pd
import pytest

from aqpanel.plans import catalog
from tests import brute
from tests.compare import assert_keyed_close

SCALES = ["sf0.001", "odd"]


@functools.lru_cache(maxsize=None)
def _panel(tables):
    return brute.panel(tables)


@functools.lru_cache(maxsize=None)
def _features(tables):
    return brute.features(_panel(tables))


@functools.lru_cache(maxsize=None)
def _prepared(tables):
    return brute.preprocess(tables)


def _rows(df: pd.DataFrame, cols):
    out = []
    for r in df[cols].to_dict("records"):
        out.append({k: (None if (isinstance(v, float) and math.isnan(v)) or v is pd.NaT else v) for k, v in r.items()})
    return out


def _spark(df):
    return [r.asDict() for r in df.collect()]


@pytest.fixture(params=SCALES)
def tables(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_load_panel(spark, tables):
    p = _panel(tables)
    got = catalog.load_panel(spark, tables)
    want = _rows(p, ["file_name", "line_no", "Date", "region", "station_id"])
    assert_keyed_close(_spark(got.select("file_name", "line_no", "Date", "region", "station_id")), want,
                       ["file_name", "line_no"])


def test_distinct_series(spark, tables):
    p = _panel(tables)
    want = [{"station_id": k, "n_rows": int(v)} for k, v in p.groupby("station_id").size().items()]
    assert_keyed_close(_spark(catalog.distinct_series(spark, tables)), want, "station_id")


def test_sort_panel(spark, tables):
    p = _panel(tables).copy()
    p["pos"] = p.groupby("station_id").cumcount() + 1
    assert_keyed_close(_spark(catalog.sort_panel(spark, tables)), _rows(p, ["file_name", "line_no", "pos"]),
                       ["file_name", "line_no"])


def test_populated_columns(spark, tables):
    p = _panel(tables)
    want = [{"measure": m, "n_values": int(p[m].notna().sum()), "populated": bool(p[m].notna().any())}
            for m in brute.MEASURES]
    assert_keyed_close(_spark(catalog.populated_columns(spark, tables)), want, "measure")


def test_calendar_and_cyclical(spark, tables):
    f = _features(tables)
    f = f[f["Date"].notna()]
    cal = _rows(f, ["file_name", "line_no", "Date", "day_of_week", "month", "quarter"])
    assert_keyed_close(_spark(catalog.calendar_parts(spark, tables)), cal, ["file_name", "line_no"])
    cyc = _rows(f, ["file_name", "line_no", "day_sin", "day_cos", "month_sin", "month_cos"])
    assert_keyed_close(_spark(catalog.cyclical_encode(spark, tables)), cyc, ["file_name", "line_no"], tol=1e-12)


def test_lags_and_rolling_means(spark, tables):
    f = _features(tables)
    lags = [c for c in f.columns if "_lag_" in c]
    rolls = [c for c in f.columns if "_roll_" in c]
    assert_keyed_close(_spark(catalog.lag_features(spark, tables)), _rows(f, ["file_name", "line_no", *lags]),
                       ["file_name", "line_no"])
    assert_keyed_close(_spark(catalog.rolling_mean(spark, tables)), _rows(f, ["file_name", "line_no", *rolls]),
                       ["file_name", "line_no"])


def test_forecast_targets(spark, tables):
    p = _panel(tables).copy()
    g = p.groupby("station_id", sort=False)["VN_AQI"]
    p["VN_AQI_lead_1"] = g.shift(-1)
    p["VN_AQI_lead_7"] = g.shift(-7)
    assert_keyed_close(_spark(catalog.forecast_targets(spark, tables)),
                       _rows(p, ["file_name", "line_no", "VN_AQI_lead_1", "VN_AQI_lead_7"]), ["file_name", "line_no"])


def test_temporal_split_and_coverage(spark, tables):
    s = brute.split(_panel(tables))
    assert_keyed_close(_spark(catalog.temporal_split(spark, tables)), _rows(s, ["file_name", "line_no", "split"]),
                       ["file_name", "line_no"])
    want = []
    for st, g in s.groupby("station_id"):
        first = g["Date"].min()
        want.append({"station_id": st, "first_date": first, "last_date": g["Date"].max(),
                     "train_rows": int((g["split"] == "train").sum()),
                     "validation_rows": int((g["split"] == "validation").sum()),
                     "test_rows": int((g["split"] == "test").sum()),
                     "starts_in": g.loc[g["Date"] == first, "split"].iloc[0]})
    assert_keyed_close(_spark(catalog.split_station_coverage(spark, tables)), want, "station_id")


def test_series_filter(spark, tables):
    s = brute.split(_panel(tables))
    counts = s.groupby("station_id").size()
    top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[0][0]
    want = s[(s["station_id"] == top) & (s["split"] == "validation")]
    assert_keyed_close(_spark(catalog.series_filter(spark, tables)), _rows(want, ["file_name", "line_no", "station_id"]),
                       ["file_name", "line_no"])


def test_train_median_and_scaler(spark, tables):
    s = brute.split(_features(tables))
    feats = brute.feature_names(s)
    filled = brute.fill(s, feats)
    med = brute.medians(filled, feats)
    want = [{"feature": c, "n": n, "median": m} for c, (n, m) in med.items()]
    assert_keyed_close(_spark(catalog.train_median(spark, tables)), want, "feature")
    imp, _ = brute.impute(s, feats)
    sc = brute.scaler(imp, feats)
    want = [{"feature": c, "n": v[0], "mean": v[1], "var": v[2], "scale": v[3]} for c, v in sc.items()]
    assert_keyed_close(_spark(catalog.scaler_fit(spark, tables)), want, "feature", tol=1e-9)


def test_preprocess(spark, tables):
    imp, feats, _, _ = _prepared(tables)
    cols = ["file_name", "line_no", "split", *feats, "day_of_week", "month_sin"]
    assert_keyed_close(_spark(catalog.preprocess(spark, tables)), _rows(imp, cols), ["file_name", "line_no"], tol=1e-9)


def test_split_feature_stats_laws(spark, tables):
    rows = _spark(catalog.split_feature_stats(spark, tables))
    imp, feats, _, _ = _prepared(tables)
    want = []
    for sp, g in imp.groupby("split"):
        for c in feats:
            x = g[c].dropna()
            want.append({"split": sp, "feature": c, "n_rows": len(g), "n_null": int(g[c].isna().sum()),
                         "mean": float(x.mean()) if len(x) else None,
                         "var_pop": float(((x - x.mean()) ** 2).mean()) if len(x) else None})
    assert_keyed_close(rows, want, ["split", "feature"], tol=1e-7)
    for r in rows:
        if r["split"] == "train" and r["mean"] is not None:
            assert r["n_null"] == 0
            assert abs(r["mean"]) < 1e-9
            assert abs(r["var_pop"] - 1) < 1e-9 or abs(r["var_pop"]) < 1e-9


def test_date_gaps(spark, tables):
    p = _panel(tables)
    want = []
    for st, g in p[p["Date"].notna()].groupby("station_id"):
        days = sorted(set(g["Date"]))
        for a, b in zip(days, days[1:]):
            if (b - a).days > 1:
                want.append({"station_id": st, "gap_start": a, "gap_end": b, "missing_days": (b - a).days - 1})
    assert_keyed_close(_spark(catalog.date_gaps(spark, tables)), want, ["station_id", "gap_start"])


def test_duplicate_observations(spark, tables):
    p = _panel(tables)
    want = []
    for (st, d), g in p[p["Date"].notna()].groupby(["station_id", "Date"]):
        if len(g) > 1:
            versions = {tuple(None if pd.isna(v) else v for v in row) for row in g[brute.MEASURES].itertuples(index=False)}
            want.append({"station_id": st, "Date": d, "n_rows": len(g), "n_files": g["file_name"].nunique(),
                         "n_versions": len(versions)})
    assert_keyed_close(_spark(catalog.duplicate_observations(spark, tables)), want, ["station_id", "Date"])


def test_missing_profile(spark, tables):
    p = _panel(tables)
    want = []
    for st, g in p.groupby("station_id"):
        for m in brute.MEASURES:
            miss = int(g[m].isna().sum())
            want.append({"station_id": st, "measure": m, "n_rows": len(g), "n_missing": miss,
                         "missing_share": miss / len(g)})
    assert_keyed_close(_spark(catalog.missing_profile(spark, tables)), want, ["station_id", "measure"])


def _arrivals(tables):
    arr = {}
    for e in brute.listed(tables):
        k = (e["delivered_at"], e["manifest_id"])
        if e["file_name"] not in arr or k < arr[e["file_name"]]:
            arr[e["file_name"]] = k
    return arr


def test_correction_audit(spark, tables):
    p = _panel(tables)
    arr = _arrivals(tables)
    want = []
    for (st, d), g in p[p["Date"].notna()].groupby(["station_id", "Date"]):
        if g["file_name"].nunique() < 2:
            continue
        recs = g.to_dict("records")
        first = min(recs, key=lambda r: (arr[r["file_name"]][0], r["file_name"], r["line_no"]))
        last = max(recs, key=lambda r: (arr[r["file_name"]][0], r["file_name"], -r["line_no"]))
        for m in brute.MEASURES:
            a = None if pd.isna(first[m]) else first[m]
            b = None if pd.isna(last[m]) else last[m]
            if a != b:
                want.append({"station_id": st, "Date": d, "measure": m, "old_value": a, "new_value": b,
                             "first_file": first["file_name"], "last_file": last["file_name"]})
    assert_keyed_close(_spark(catalog.correction_audit(spark, tables)), want, ["station_id", "Date", "measure"])


def test_late_row_report(spark, tables):
    p = _panel(tables)
    p = p[p["Date"].notna()]
    arr = _arrivals(tables)
    files = {f: (set(g["Date"]), g["station_id"].iloc[0]) for f, g in p.groupby("file_name")}
    want = []
    for f, (days, st) in files.items():
        earlier = [files[o][0] for o in files if files[o][1] == st and arr[o] < arr[f]]
        if not earlier:
            continue
        later_max = max(max(d) for d in earlier)
        seen = set().union(*earlier)
        late = sorted(d for d in days if d < later_max and d not in seen)
        if late:
            want.append({"file_name": f, "station_id": st, "arrived_at": arr[f][0], "late_rows": len(late),
                         "earliest_late_date": late[0]})
    assert_keyed_close(_spark(catalog.late_row_report(spark, tables)), want, "file_name")


def test_manifest_reconciliation(spark, tables):
    lat = brute.latest(tables)
    counts = {}
    for (f, _ln) in brute.delivered(tables):
        counts[f] = counts.get(f, 0) + 1
    for m in brute.members(tables):
        if m["base_name"].endswith(".csv"):
            counts.setdefault(m["base_name"], 0)
    want = []
    for f in set(lat) | set(counts):
        listed, deliv = f in lat, f in counts
        declared = lat[f]["n_records"] if listed else None
        actual = counts.get(f, 0)
        status = ("absent" if listed and not deliv else "unlisted" if deliv and not listed
                  else "count_mismatch" if declared is not None and declared != actual else "ok")
        want.append({"file_name": f, "listed": listed, "delivered": deliv, "declared": declared, "actual": actual,
                     "status": status})
    assert_keyed_close(_spark(catalog.manifest_reconciliation(spark, tables)), want, "file_name")


def test_validate_readings(spark, tables):
    names = {e["file_name"] for e in brute.listed(tables)}
    want = []
    for (f, ln), v in brute.delivered(tables).items():
        if f not in names:
            want.append({"file_name": f, "line_no": ln, "reason": "unlisted_file", "detail": None})
        d = v["Date"]
        if d is None or d.strip(" ") == "":
            want.append({"file_name": f, "line_no": ln, "reason": "missing_date", "detail": None})
        elif brute.parse_date(d) is None:
            want.append({"file_name": f, "line_no": ln, "reason": "invalid_date", "detail": None})
        bad = [m for m in brute.MEASURES if v[m] is not None and v[m].strip(" ") not in ("", "-", "NaN", "N/A")
               and brute.coerce(v[m]) is None]
        if bad:
            want.append({"file_name": f, "line_no": ln, "reason": "bad_number", "detail": ",".join(bad)})
    assert_keyed_close(_spark(catalog.validate_readings(spark, tables)), want, ["file_name", "line_no", "reason"])


def test_archive_scan_and_inventory(spark, tables):
    ms = brute.members(tables)
    want = [{k: m[k] for k in ("archive_id", "archive_name", "member_name", "base_name", "size_bytes", "content")} for m in ms]
    assert_keyed_close(_spark(catalog.archive_scan(spark, tables)), want, ["archive_id", "member_name"])
    names = {e["file_name"] for e in brute.listed(tables)}
    inv = []
    for m in ms:
        csv = m["base_name"].endswith(".csv")
        header, data = brute.member_lines(m) if csv else (None, None)
        inv.append({"archive_id": m["archive_id"], "member_name": m["member_name"], "is_csv": csv,
                    "listed": m["base_name"] in names, "size_bytes": m["size_bytes"],
                    "header": tuple(header) if csv else None, "data_lines": len(data) if csv else None})
    assert_keyed_close(_spark(catalog.archive_member_inventory(spark, tables)), inv, ["archive_id", "member_name"])


def test_persistence_baseline_error(spark, tables):
    p = _panel(tables).copy()
    p["prev"] = p.groupby("station_id", sort=False)["VN_AQI"].shift(1)
    s = brute.split(p)
    s = s[s["VN_AQI"].notna() & s["prev"].notna()]
    want = []
    for sp, g in s.groupby("split"):
        e = g["VN_AQI"] - g["prev"]
        want.append({"split": sp, "n": len(g), "mae": float(e.abs().mean()), "rmse": float(np.sqrt((e * e).mean()))})
    assert_keyed_close(_spark(catalog.persistence_baseline_error(spark, tables)), want, "split")


def test_walk_forward_refit(spark, tables):
    t = _features(tables)
    feats = brute.feature_names(t)
    want = []
    for c in catalog.WALK_FORWARD_CUTOFFS:
        s = brute.split(t, c, brute.VAL if c < brute.VAL else c)
        s = s[s["split"] == "train"]
        if len(s) == 0:
            continue
        imp, med = brute.impute(s, feats)
        sc = brute.scaler(imp, feats)
        for f in feats:
            want.append({"cutoff": c, "feature": f, "n": sc[f][0], "median": med[f], "mean": sc[f][1], "scale": sc[f][3]})
    got = [r for r in _spark(catalog.walk_forward_refit(spark, tables)) if r["n"] > 0 or r["median"] is not None]
    want = [w for w in want if w["n"] > 0 or w["median"] is not None]
    assert_keyed_close(got, want, ["cutoff", "feature"], tol=1e-9)


def test_approximate_statistics_are_within_bounds(spark, tables):
    s = brute.split(_features(tables))
    feats = brute.feature_names(s)
    filled = brute.fill(s, feats)
    tr = filled[filled["split"] == "train"]
    for r in _spark(catalog.approx_train_median(spark, tables)):
        x = np.sort(tr[r["feature"]].dropna().to_numpy())
        n = len(x)
        assert r["n"] == n
        if n == 0:
            assert r["median_approx"] is None
            continue
        smaller, larger = (x < r["median_approx"]).sum(), (x > r["median_approx"]).sum()
        assert smaller <= n / 2 + 0.001 * n and larger <= n / 2 + 0.001 * n
    imp, _ = brute.impute(s, feats)
    itr = imp[imp["split"] == "train"]
    for r in _spark(catalog.approx_feature_quantiles(spark, tables)):
        x = np.sort(itr[r["feature"]].dropna().to_numpy())
        n = len(x)
        if n == 0:
            assert r["value"] is None
            continue
        lo = np.searchsorted(x, r["value"], "left") + 1
        hi = np.searchsorted(x, r["value"], "right")
        target = r["p"] * n
        assert hi >= lo
        assert min(abs(rank - target) for rank in (lo, hi, min(max(target, lo), hi))) <= 0.01 * n + 1


def test_approx_station_count(spark, tables):
    p = _panel(tables)
    region = p["region"].map(lambda r: r.strip().lower() if isinstance(r, str) else None)
    want = {"*": (p["station_id"].nunique(), len(p))}
    for key, g in p.groupby(region, dropna=False):
        want[None if (isinstance(key, float) and math.isnan(key)) else key] = (g["station_id"].nunique(), len(g))
    got = {r["region"]: r for r in _spark(catalog.approx_station_count(spark, tables))}
    assert set(got) == set(want)
    for k, (n_st, n_rows) in want.items():
        assert got[k]["n_rows"] == n_rows
        assert abs(got[k]["n_stations_approx"] - n_st) <= 0.05 * n_st


def test_linear_baseline_reaches_least_squares(spark, tables):
    imp, feats, _, _ = _prepared(tables)
    lead = _panel(tables).copy()
    lead["y"] = lead.groupby("station_id", sort=False)["VN_AQI"].shift(-1)
    tr = imp[imp["split"] == "train"].merge(lead[["file_name", "line_no", "y"]], on=["file_name", "line_no"])
    tr = tr[tr["y"].notna()]
    X = np.column_stack([np.ones(len(tr))] + [tr[c].to_numpy(dtype=float) for c in feats])
    X = np.nan_to_num(X)
    y = tr["y"].to_numpy(dtype=float)
    best = np.linalg.lstsq(X, y, rcond=None)[0]
    best_rmse = math.sqrt(np.mean((X @ best - y) ** 2))
    coef = {r["term"]: r["coef"] for r in _spark(catalog.linear_baseline_fit(spark, tables))}
    b = np.array([coef["intercept"]] + [coef[c] for c in feats])
    rmse = math.sqrt(np.mean((X @ b - y) ** 2))
    assert rmse <= best_rmse * (1 + 1e-6)


def test_apply_saved_params(spark, tables):
    saved = pd.read_parquet(f"{tables}/saved_params.parquet")
    params = {r["feature"]: r for r in saved.to_dict("records")}
    s = brute.split(_features(tables))
    feats = brute.feature_names(s)
    med = {f: (params[f]["median"] if f in params and not pd.isna(params[f]["median"]) else None) for f in feats}
    imp, _ = brute.impute(s, feats, med)
    for f in feats:
        if f in params:
            imp[f] = (imp[f] - params[f]["mean"]) / params[f]["scale"]
        else:
            imp[f] = np.nan
    got = _spark(catalog.apply_saved_params(spark, tables))
    assert_keyed_close(got, _rows(imp, ["file_name", "line_no", "split", *feats]), ["file_name", "line_no"], tol=1e-9)
