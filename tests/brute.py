"""Straightforward single-machine versions of the queries, used only as test oracles.

They follow each query's definition literally with the standard library and pandas, on the
small test tables, so the Spark plans can be checked row by row.
"""

from __future__ import annotations

import datetime as dt
import io
import json
import math
import re
import zipfile

import numpy as np
import pandas as pd

MEASURES = ["VN_AQI", "CO", "NO2", "PM-10", "PM-2-5", "SO2"]
RAW = {"Date": "obs_date", "VN_AQI": "vn_aqi", "CO": "co", "NO2": "no2", "PM-10": "pm_10", "PM-2-5": "pm_2_5", "SO2": "so2"}
IMPUTE = ["CO", "NO2", "PM-10", "PM-2-5", "SO2", "VN_AQI"]
NUMBER = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")
DAYFIRST = re.compile(r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}")
VAL, TEST = dt.date(2025, 4, 1), dt.date(2025, 7, 1)


def read(tables_dir, name):
    return pd.read_parquet(f"{tables_dir}/{name}.parquet")


def entries(tables_dir):
    out = []
    for r in read(tables_dir, "manifests").itertuples(index=False):
        body = r.body[1:] if r.body.startswith("\ufeff") else r.body
        for k, e in json.loads(body).items():
            e = e or {}
            h = e.get("header")
            out.append(dict(manifest_id=r.manifest_id, delivered_at=r.delivered_at, entry_key=k,
                            file_name=e.get("file_name"), region=e.get("region"), n_records=e.get("n_records"),
                            header=tuple(h) if h is not None else None))
    return out


def listed(tables_dir):
    return [e for e in entries(tables_dir) if e["file_name"]]


def members(tables_dir):
    out = []
    for r in read(tables_dir, "archives").itertuples(index=False):
        with zipfile.ZipFile(io.BytesIO(r.content)) as z:
            for i in z.infolist():
                if i.is_dir():
                    continue
                out.append(dict(archive_id=r.archive_id, archive_name=r.archive_name, member_name=i.filename,
                                base_name=i.filename.rsplit("/", 1)[-1], size_bytes=i.file_size,
                                content=z.read(i).decode("utf-8")))
    return out


def member_lines(m):
    lines = [x[:-1] if x.endswith("\r") else x for x in m["content"].split("\n")]
    header = lines[0].split(",")
    data = [x for x in lines[1:] if x != ""]
    return header, data


def delivered(tables_dir):
    """{(file_name, line_no): {col: text}}"""
    rows = {}
    for r in read(tables_dir, "readings_raw").to_dict("records"):
        key = (r["file_name"], int(r["line_no"]))
        rows.setdefault(key, {c: r[RAW[c]] for c in RAW})
    for m in members(tables_dir):
        if not m["base_name"].endswith(".csv"):
            continue
        header, data = member_lines(m)
        for i, line in enumerate(data):
            f = line.split(",")
            vals = {}
            for c in RAW:
                j = header.index(c) if c in header else -1
                vals[c] = f[j] if 0 <= j < len(f) else None
            rows.setdefault((m["base_name"], i + 1), vals)
    return rows


def latest(tables_dir):
    best = {}
    for e in listed(tables_dir):
        k = (e["delivered_at"], e["manifest_id"], e["entry_key"])
        if e["file_name"] not in best or k > best[e["file_name"]][0]:
            best[e["file_name"]] = (k, e)
    return {f: v[1] for f, v in best.items()}


def station(name):
    return name.rsplit("_", 1)[0] if "_" in name else ""


def parse_date(t):
    if t is None:
        return None
    t = t.strip(" ")
    if not DAYFIRST.fullmatch(t):
        return None
    d, m, y = (int(x) for x in t.split("/"))
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def coerce(t):
    if t is None:
        return None
    t = t.strip(" ")
    return float(t) if NUMBER.fullmatch(t) else None


def panel(tables_dir, manifest_filter=None) -> pd.DataFrame:
    lat = latest(tables_dir) if manifest_filter is None else manifest_filter
    out = []
    for (f, ln), v in delivered(tables_dir).items():
        if f not in lat:
            continue
        row = dict(file_name=f, line_no=ln, Date=parse_date(v["Date"]), region=lat[f]["region"], station_id=station(f))
        for m in MEASURES:
            row[m] = coerce(v[m])
        out.append(row)
    df = pd.DataFrame(out)
    df["_undated"] = df["Date"].isna()
    df = df.sort_values(["station_id", "_undated", "Date", "file_name", "line_no"], kind="mergesort")
    return df.drop(columns="_undated").reset_index(drop=True)


def calendar(date):
    """Day of week (Monday 0), month, quarter and their places on a circle; nothing for a missing date."""
    if pd.isna(date):
        return dict.fromkeys(["day_of_week", "month", "quarter", "day_sin", "day_cos", "month_sin", "month_cos"], math.nan)
    week, year = math.tau * date.weekday() / 7, math.tau * date.month / 12
    return {"day_of_week": date.weekday(), "month": date.month, "quarter": (date.month + 2) // 3,
            "day_sin": math.sin(week), "day_cos": math.cos(week), "month_sin": math.sin(year), "month_cos": math.cos(year)}


def features(p: pd.DataFrame) -> pd.DataFrame:
    """The panel with calendar columns, then earlier values and means over 7 rows of each station."""
    added = [calendar(d) for d in p["Date"]]
    stations = {}
    for i, s in enumerate(p["station_id"]):
        stations.setdefault(s, []).append(i)
    for m, lagged, averaged in (("VN_AQI", True, True), ("PM-2-5", True, True), ("PM-10", True, False)):
        column = p[m].tolist()
        if all(math.isnan(v) for v in column):
            continue
        for places in stations.values():
            values = [column[i] for i in places]
            for k, i in enumerate(places):
                for n in (1, 7) if lagged else ():
                    added[i][f"{m}_lag_{n}"] = values[k - n] if k >= n else math.nan
                if averaged:
                    known = [v for v in values[max(0, k - 6):k + 1] if not math.isnan(v)]
                    added[i][f"{m}_roll_mean_7"] = sum(known) / len(known) if known else math.nan
    return pd.concat([p, pd.DataFrame(added, index=p.index)], axis=1)


def feature_names(df):
    return IMPUTE + [c for c in df.columns if "_lag_" in c or "_roll_" in c]


def split(df, val=VAL, test=TEST):
    df = df[df["Date"].notna()].copy()
    df["split"] = np.where(df["Date"] < val, "train", np.where(df["Date"] < test, "validation", "test"))
    return df


def fill(df, feats):
    df = df.copy()
    for c in feats:
        df[c] = df.groupby(["station_id", "split"], sort=False)[c].ffill()
        tr = df["split"] == "train"
        df.loc[tr, c] = df[tr].groupby("station_id", sort=False)[c].bfill()
    return df


def medians(filled, feats):
    tr = filled[filled["split"] == "train"]
    return {c: (int(tr[c].notna().sum()), (float(tr[c].median()) if tr[c].notna().any() else None)) for c in feats}


def impute(df, feats, med=None):
    f = fill(df, feats)
    med = med if med is not None else {c: v[1] for c, v in medians(f, feats).items()}
    for c in feats:
        if med.get(c) is not None:
            f[c] = f[c].fillna(med[c])
    return f, med


def scaler(imputed, feats):
    tr = imputed[imputed["split"] == "train"]
    out = {}
    for c in feats:
        x = tr[c].dropna().to_numpy(dtype=float)
        if len(x) == 0:
            out[c] = (0, None, None, None)
            continue
        mean = float(x.mean())
        var = float(((x - mean) ** 2).mean())
        scale = 1.0 if var <= 1e-12 * mean * mean else math.sqrt(var)
        out[c] = (len(x), mean, var, scale)
    return out


def preprocess(tables_dir):
    t = features(panel(tables_dir))
    s = split(t)
    feats = feature_names(s)
    imp, med = impute(s, feats)
    sc = scaler(imp, feats)
    for c in feats:
        _, mean, _, scale = sc[c]
        imp[c] = (imp[c] - mean) / scale if mean is not None else np.nan
    return imp, feats, med, sc
