"""Hand-sized cases for each operator, with expected values worked out by hand."""

from __future__ import annotations

import datetime as dt
import math
import statistics

import pytest
from pyspark.sql import functions as F

from aqpanel.config import PanelConfig
from aqpanel.functions.calendar import calendar_parts, cyclical_encode
from aqpanel.functions.text import coerce_numeric, date_status, parse_dayfirst, series_id_from_name
from aqpanel.operators.features import feature_select, lag_features, populated_measures, rolling_mean
from aqpanel.operators.impute import impute_splits, train_median
from aqpanel.operators.order import sort_panel
from aqpanel.operators.quantiles import exact_medians, unpivot
from aqpanel.operators.scale import normalize_splits, scaler_fit
from aqpanel.operators.split import split_label, temporal_split

D = dt.date
CFG = PanelConfig(lag_measures=("x",), rolling_measures=("x",), measures=("x",), impute_order=("x",))


def _panel(spark, rows):
    """rows: (station, date, file_name, line_no, x)"""
    return spark.createDataFrame(rows, "station_id string, Date date, file_name string, line_no int, x double")


def test_lag_counts_rows_not_days(spark):
    df = _panel(spark, [("s", D(2024, 1, 1), "f", 1, 1.0), ("s", D(2024, 1, 2), "f", 2, None),
                        ("s", D(2024, 3, 1), "f", 3, 3.0), ("s", D(2024, 3, 2), "f", 4, 4.0)])
    out = lag_features(df, PanelConfig(lag_measures=("x",), lags=(1,)), None).orderBy("line_no")
    assert [r["x_lag_1"] for r in out.collect()] == [None, 1.0, None, 3.0]


def test_negative_lag_looks_ahead(spark):
    df = _panel(spark, [("s", D(2024, 1, d), "f", d, float(d)) for d in range(1, 5)])
    out = lag_features(df, PanelConfig(lag_measures=("x",), lags=(-1,)), None).orderBy("line_no")
    assert [r["x_lag_-1"] for r in out.collect()] == [2.0, 3.0, 4.0, None]


def test_rolling_mean_includes_current_row_and_skips_missing(spark):
    vals = [2.0, 4.0, None, None, 6.0]
    df = _panel(spark, [("s", D(2024, 1, i + 1), "f", i + 1, v) for i, v in enumerate(vals)])
    out = rolling_mean(df, PanelConfig(rolling_measures=("x",), windows=(2,)), None).orderBy("line_no")
    assert [r["x_roll_mean_2"] for r in out.collect()] == [2.0, 3.0, 4.0, None, 6.0]


def test_duplicates_keep_both_rows_in_file_order(spark):
    df = _panel(spark, [("s", D(2024, 1, 1), "f", 3, 1.0), ("s", D(2024, 1, 2), "f", 1, 5.0),
                        ("s", D(2024, 1, 2), "f", 2, 5.0)])
    out = lag_features(df, PanelConfig(lag_measures=("x",), lags=(1,)), None)
    got = {r["line_no"]: r["x_lag_1"] for r in out.collect()}
    assert got == {3: None, 1: 1.0, 2: 5.0}


def test_sort_panel_puts_undated_rows_last(spark):
    df = _panel(spark, [("s", None, "a", 1, 1.0), ("s", D(2024, 1, 2), "b", 1, 1.0),
                        ("s", D(2024, 1, 1), "c", 9, 1.0), ("s", D(2024, 1, 1), "c", 2, 1.0)])
    got = {(r["file_name"], r["line_no"]): r["pos"] for r in sort_panel(df).collect()}
    assert got == {("c", 2): 1, ("c", 9): 2, ("b", 1): 3, ("a", 1): 4}


def test_split_edges(spark):
    dates = [D(2025, 3, 31), D(2025, 4, 1), D(2025, 6, 30), D(2025, 7, 1), None]
    df = spark.createDataFrame([(i, d) for i, d in enumerate(dates)], "i int, Date date")
    out = temporal_split(df, PanelConfig()).orderBy("i")
    assert [r["split"] for r in out.collect()] == ["train", "validation", "validation", "test"]


def test_reversed_cutoffs_are_an_error():
    with pytest.raises(ValueError):
        split_label("Date", D(2025, 7, 1), D(2025, 4, 1))


def test_coercion(spark):
    texts = ["12", "-", "", "NaN", "1e3", "1d", "-4", " 38", "45.0", "N/A", None, "+7", "2E-1", ".5", "5.", "inf", "1,5"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r["v"] for r in df.select(coerce_numeric("t").alias("v")).collect()]
    assert got == [12.0, None, None, None, 1000.0, None, -4.0, 38.0, 45.0, None, None, 7.0, 0.2,
                   None, None, None, None]
    assert not any(isinstance(v, float) and math.isnan(v) for v in got)


def test_day_first_dates(spark):
    texts = ["06/10/2025", "6/10/2025", "31/02/2024", "2024-05-06", "", "  ", "??/??/????", " 1/2/2024 "]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(parse_dayfirst("t").alias("d"), date_status("t").alias("s")).collect()
    assert [r["d"] for r in rows] == [D(2025, 10, 6), D(2025, 10, 6), None, None, None, None, None, D(2024, 2, 1)]
    assert [r["s"] for r in rows] == ["ok", "ok", "invalid", "invalid", "blank", "blank", "invalid", "ok"]


def test_calendar_and_cyclical(spark):
    df = spark.createDataFrame([(D(2025, 10, 6),), (D(2025, 4, 1),)], "d date")
    parts = calendar_parts("d")
    df = df.select(*[c.alias(n) for n, c in parts.items()])
    enc = cyclical_encode("day_of_week", "month")
    rows = df.select("*", *[c.alias(n) for n, c in enc.items()]).collect()
    assert (rows[0]["day_of_week"], rows[0]["month"], rows[0]["quarter"]) == (0, 10, 4)
    assert rows[1]["day_of_week"] == 1
    assert rows[0]["day_sin"] == 0.0 and rows[0]["day_cos"] == 1.0
    assert abs(rows[0]["month_sin"] + 0.8660254) < 1e-7 and abs(rows[0]["month_cos"] - 0.5) < 1e-9


def test_station_id_from_file_name(spark):
    df = spark.createDataFrame([("a_b_9.csv",), ("plain.csv",), ("LC_Silo Tarn_Korv38_001.csv",)], "f string")
    assert [r[0] for r in df.select(series_id_from_name("f")).collect()] == ["a_b", "", "LC_Silo Tarn_Korv38"]


def test_feature_select_order():
    cols = ["Date", "VN_AQI", "CO", "day_sin", "VN_AQI_lag_1", "PM-2-5_roll_mean_7", "month"]
    assert feature_select(cols) == ["CO", "NO2", "PM-10", "PM-2-5", "SO2", "VN_AQI", "VN_AQI_lag_1", "PM-2-5_roll_mean_7"]


def test_empty_measure_gets_no_lags(spark):
    df = spark.createDataFrame([(1.0, None), (2.0, None)], "a double, b double")
    assert populated_measures(df, ("a", "b")) == ("a",)


def _impute_case(spark):
    # station, split, date, value
    rows = [
        ("A", "train", D(2024, 1, 1), None), ("A", "train", D(2024, 1, 2), 2.0),
        ("A", "train", D(2024, 1, 3), None), ("A", "train", D(2024, 1, 4), 8.0),
        ("B", "train", D(2024, 1, 1), 10.0), ("B", "train", D(2024, 1, 2), 12.0),
        ("C", "train", D(2024, 1, 1), None), ("C", "train", D(2024, 1, 2), None),
        ("A", "validation", D(2024, 2, 1), None), ("A", "validation", D(2024, 2, 2), 20.0),
        ("A", "validation", D(2024, 2, 3), None),
        ("A", "test", D(2024, 3, 1), None),
        ("D", "test", D(2024, 3, 1), None), ("D", "test", D(2024, 3, 2), 7.0),
    ]
    return spark.createDataFrame(
        [(s, sp, d, "f" + s, i, v) for i, (s, sp, d, v) in enumerate(rows)],
        "station_id string, split string, Date date, file_name string, line_no int, x double",
    )


def test_impute_fills_then_takes_median(spark):
    df = _impute_case(spark)
    imputed, medians = impute_splits(df, ["x"], CFG)
    got = [r["x"] for r in imputed.orderBy("line_no").collect()]
    assert got == [2.0, 2.0, 2.0, 8.0, 10.0, 12.0, 5.0, 5.0, 5.0, 20.0, 20.0, 5.0, 5.0, 7.0]
    assert medians.collect()[0]["median"] == 5.0


def test_scaler_uses_population_variance(spark):
    df = _impute_case(spark)
    imputed, _ = impute_splits(df, ["x"], CFG)
    scaled, params = normalize_splits(imputed, ["x"], CFG)
    p = params.collect()[0]
    assert p["n"] == 8 and abs(p["mean"] - 5.75) < 1e-12 and abs(p["var"] - 13.1875) < 1e-12
    vals = {r["line_no"]: r["x"] for r in scaled.collect()}
    assert abs(vals[9] - 3.924042) < 1e-6
    assert abs(vals[11] - (-0.206529)) < 1e-6


def test_constant_column_has_scale_one(spark):
    df = spark.createDataFrame([("train", 3.0), ("train", 3.0), ("test", 5.0)], "split string, x double")
    scaled, params = normalize_splits(df, ["x"], CFG)
    assert params.collect()[0]["scale"] == 1.0
    assert sorted(r["x"] for r in scaled.collect()) == [0.0, 0.0, 2.0]


def test_feature_without_values_stays_missing(spark):
    df = spark.createDataFrame([("train", 1.0, None), ("test", 2.0, None)], "split string, x double, y double")
    scaled, params = normalize_splits(df, ["x", "y"], CFG)
    p = {r["feature"]: r for r in params.collect()}
    assert p["y"]["n"] == 0 and p["y"]["scale"] is None
    assert all(r["y"] is None for r in scaled.collect())


def test_empty_train_is_an_error(spark):
    df = spark.createDataFrame([("test", 1.0)], "split string, x double")
    with pytest.raises(Exception):
        scaler_fit(df.where("split = 'train'"), ["x"]).collect()


def test_exact_median_averages_middle_values(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("a", 3.0), ("a", 10.0), ("b", 7.0)], "g string, value double")
    got = {r["g"]: (r["n"], r["median"]) for r in exact_medians(df, ["g"]).collect()}
    assert got == {"a": (4, 2.5), "b": (1, 7.0)}


def test_exact_median_matches_sorting_on_many_values(spark):
    import random

    rnd = random.Random(7)
    groups = {"u": [rnd.random() for _ in range(5001)], "t": [float(rnd.randint(0, 30)) for _ in range(4000)]}
    rows = [(g, v) for g, vs in groups.items() for v in vs]
    df = spark.createDataFrame(rows, "g string, value double")
    got = {r["g"]: r["median"] for r in exact_medians(df, ["g"]).collect()}
    for g, vs in groups.items():
        s = sorted(vs)
        n = len(s)
        want = (s[(n - 1) // 2] + s[n // 2]) / 2
        assert got[g] == want


@pytest.mark.parametrize("limit", [50, 100_000_000])
def test_exact_median_by_narrowing_ranges(spark, monkeypatch, limit):
    import random

    from aqpanel.operators import quantiles

    monkeypatch.setattr(quantiles, "BRACKET_ROW_LIMIT", limit)
    rnd = random.Random(11)
    groups = {
        "cont": [rnd.gauss(0, 1) for _ in range(3001)],
        "skew": [rnd.expovariate(1.0) ** 4 for _ in range(2000)] + [1e12],
        "ties": [float(rnd.randint(0, 3)) for _ in range(2500)],
        "one": [4.5],
        "two": [1.0, 2.0],
    }
    rows = [(g, v) for g, vs in groups.items() for v in vs]
    df = spark.createDataFrame(rows, "g string, value double")
    got = {r["g"]: (r["n"], r["median"]) for r in exact_medians(df, ["g"]).collect()}
    for g, vs in groups.items():
        s = sorted(vs)
        n = len(s)
        assert got[g] == (n, (s[(n - 1) // 2] + s[n // 2]) / 2), g


def test_train_median_counts_filled_values(spark):
    df = _impute_case(spark)
    from aqpanel.operators.impute import fill_both_ways

    filled = fill_both_ways(df, ["x"], CFG)
    row = train_median(filled, ["x"], CFG).collect()[0]
    assert (row["n"], row["median"]) == (6, 5.0)


def test_unpivot_drops_nulls(spark):
    df = spark.createDataFrame([(1.0, None), (None, 2.0)], "a double, b double")
    got = sorted((r["feature"], r["value"]) for r in unpivot(df, ["a", "b"]).collect())
    assert got == [("a", 1.0), ("b", 2.0)]


def test_weighted_exact_median(spark):
    # Histogram rows: value 1 twice, 2 once, 10 three times -> 1,1,2,10,10,10 -> (2+10)/2
    df = spark.createDataFrame([("a", 1.0, 2), ("a", 2.0, 1), ("a", 10.0, 3), ("b", 5.0, 4)],
                               "g string, value double, cnt bigint")
    got = {r["g"]: (r["n"], r["median"]) for r in exact_medians(df, ["g"], weight="cnt").collect()}
    assert got == {"a": (6, 6.0), "b": (4, 5.0)}


def test_column_medians_of_any_doubles(spark):
    from aqpanel.operators.quantiles import column_medians

    inf = float("inf")
    columns = {"even": [3.0, -1.5, 1e300, 2.0], "odd": [5e-324, 0.0, -0.0, 1.0, 1e-323], "same": [7.0, 7.0], "none": [None],
               "below": [-inf, -2.0, -3.0], "near": [0.1, 0.1 + 2e-17, 0.30000000000000004, 0.3], "ends": [inf, 1.0, inf, 2.0, inf]}
    rows = [tuple(v[i] if i < len(v) else None for v in columns.values()) for i in range(5)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in columns)).repartition(3)
    got = column_medians(df, list(columns))
    for c, values in columns.items():
        known = [v for v in values if v is not None]
        assert got[c] == (len(known), statistics.median(known) if known else None), c
