"""Ready-to-run jobs over a folder of delivered tables.

Every function takes a SparkSession and the folder that holds the `manifests`, `readings_raw`,
`archives` and `saved_params` Parquet tables, and returns a DataFrame. Jobs that write output
(CSV partitions, parameter tables, quarantine tables, stream state) write below the session's
`spark.checkpoint.dir`, which must name a folder every executor can reach.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aqpanel.config import DEFAULT_CONFIG, MEASURES, RAW_COLUMN, lead_name
from aqpanel.functions.calendar import calendar_parts as calendar_columns
from aqpanel.functions.calendar import cyclical_encode as cyclical_columns
from aqpanel.functions.text import coerce_numeric as coerce_column
from aqpanel.functions.text import date_status
from aqpanel.functions.text import parse_dayfirst as parse_date_column
from aqpanel.functions.text import series_id_from_name as station_of
from aqpanel.operators import features as feat
from aqpanel.operators.impute import constant_fill as fill_constants
from aqpanel.operators.impute import fill_both_ways, train_median as fit_medians
from aqpanel.operators.impute import forward_fill as carry_forward
from aqpanel.operators.order import sort_panel as add_position
from aqpanel.operators.segments import windowed
from aqpanel.operators.scale import normalize_splits as normalize
from aqpanel.operators.scale import scaler_fit as fit_scaler
from aqpanel.operators.scale import scaler_transform as scale_columns
from aqpanel.operators.split import series_filter as select_series
from aqpanel.operators.split import temporal_split as split_rows
from aqpanel.plans import air_quality, current, evaluate, quality
from aqpanel.plans.prepare import apply_saved_params as apply_params
from aqpanel.plans.prepare import feature_table, preprocess as prepare
from aqpanel.plans.prepare import split_feature_stats as feature_stats
from aqpanel.runtime import fresh_dir, reuse, stable_dir
from aqpanel.sinks.csv_output import partition_counts, read_partitioned_csv, write_partitioned_csv
from aqpanel.sinks.csv_output import refresh_changed_partitions as refresh_output
from aqpanel.sinks.params import read_params, write_params
from aqpanel.sinks.series_table import write_series_table
from aqpanel.sources import archives as arch
from aqpanel.sources import manifests as man
from aqpanel.sources import readings as rd
from aqpanel.streaming.manifests import stream_manifest_entries as run_manifest_stream
from aqpanel.streaming.quarantine import stream_validation_quarantine as run_quarantine_stream
from aqpanel.tables import ARCHIVES, MANIFESTS, READINGS_RAW, SAVED_PARAMS, read_table, table_path

CFG = DEFAULT_CONFIG
WALK_FORWARD_CUTOFFS = (
    dt.date(2024, 7, 1), dt.date(2024, 10, 1), dt.date(2025, 1, 1), dt.date(2025, 4, 1), dt.date(2025, 7, 1),
)
REFRESH_AS_OF = dt.datetime(2025, 7, 1)


def _manifests(spark, d):
    return read_table(spark, d, MANIFESTS)


def _readings(spark, d):
    return read_table(spark, d, READINGS_RAW)


def _archives(spark, d):
    return read_table(spark, d, ARCHIVES)


def _entries(spark, d):
    return man.listed_entries(_manifests(spark, d))


def _delivered(spark, d, columns=rd.TEXT_COLUMNS):
    return rd.delivered_rows(_readings(spark, d), _archives(spark, d), columns)


def _panel(spark, d, manifests: DataFrame | None = None, columns=rd.TEXT_COLUMNS):
    m = manifests if manifests is not None else _manifests(spark, d)
    return rd.load_panel(m, _readings(spark, d), _archives(spark, d), columns)


def _station_lines(spark, d, manifests: DataFrame | None = None, columns=rd.TEXT_COLUMNS):
    m = manifests if manifests is not None else _manifests(spark, d)
    return rd.station_lines(m, _readings(spark, d), _archives(spark, d), columns)


def _by_station(spark, d, manifests: DataFrame | None = None):
    m = manifests if manifests is not None else _manifests(spark, d)
    return rd.station_panel(m, _readings(spark, d), _archives(spark, d), CFG)


def _coerced(spark, d, measures=MEASURES):
    return rd.coerce_measures(_panel(spark, d, columns=("Date", *measures)), measures)


def _split(spark, d):
    table, _ = feature_table(_by_station(spark, d), CFG)
    return split_rows(table, CFG)


def _filled(spark, d):
    """Train rows after forward and backward fill, with the feature names."""
    split = _split(spark, d)
    names = feat.feature_select(split.columns, CFG)
    filled = fill_both_ways(split, names, CFG)
    return filled, names


# Sources and manifests


def manifest_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every manifest entry, one row per (manifest, entry key)."""
    return man.manifest_scan(_manifests(spark, tables_dir))


def manifest_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest entries that name a file."""
    return _entries(spark, tables_dir)


def header_layouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest entries grouped by declared header."""
    return man.header_layouts(_entries(spark, tables_dir))


def station_region_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations whose manifest entries disagree on the region."""
    return man.station_region_conflicts(_entries(spark, tables_dir))


def archive_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every archive member with its text."""
    return arch.archive_scan(_archives(spark, tables_dir))


def archive_member_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive members with size, header, line count and listing status."""
    return quality.archive_member_inventory(arch.archive_scan(_archives(spark, tables_dir)), _entries(spark, tables_dir))


def csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain CSV rows with the column names their files use, once per (file_name, line_no)."""
    return rd.csv_rows(_readings(spark, tables_dir)).dropDuplicates(["file_name", "line_no"])


def union_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain CSV rows and archive member rows aligned by column name."""
    return _delivered(spark, tables_dir)


def attach_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered rows of listed files tagged with the region of their latest listing."""
    listing = man.latest_listing(_entries(spark, tables_dir))
    return rd.attach_metadata(_delivered(spark, tables_dir, ()), listing).select("file_name", "line_no", "region")


def load_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The panel: delivered rows of listed files with dates parsed and station and region attached."""
    return _panel(spark, tables_dir)


# Scalar functions


def series_id_from_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station id of every distinct file name delivered as CSV rows or listed in a manifest."""
    names = _readings(spark, tables_dir).select("file_name").unionByName(
        _entries(spark, tables_dir).select("file_name")
    ).distinct()
    return names.select("file_name", station_of("file_name").alias("station_id"))


def parse_dayfirst(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct date text with its parsed date and status ('ok', 'blank', 'invalid')."""
    texts = _readings(spark, tables_dir).select(F.col("obs_date").alias("date_text")).where(
        F.col("date_text").isNotNull()
    ).distinct()
    return texts.select("date_text", parse_date_column("date_text").alias("obs_date"), date_status("date_text").alias("status"))


def coerce_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct measure text with its numeric value (NULL when not a number)."""
    r = _readings(spark, tables_dir)
    texts = r.select(F.explode(F.array(*[F.col(RAW_COLUMN[m]) for m in MEASURES])).alias("value_text")).where(
        F.col("value_text").isNotNull()
    ).distinct()
    return texts.select("value_text", coerce_column("value_text").alias("value"))


def calendar_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day of week (Monday 0), month and quarter of every dated panel row."""
    p = _panel(spark, tables_dir, columns=("Date",)).where(F.col("Date").isNotNull())
    return p.select("file_name", "line_no", "Date", *[c.alias(n) for n, c in calendar_columns("Date").items()])


def cyclical_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sine and cosine of day of week and month for every dated panel row."""
    p = _panel(spark, tables_dir, columns=("Date",)).where(F.col("Date").isNotNull())
    parts = calendar_columns("Date")
    enc = cyclical_columns(parts["day_of_week"], parts["month"])
    return p.select("file_name", "line_no", *[c.alias(n) for n, c in enc.items()])


# Panel operators


def sort_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each panel row's position in its station's date order."""
    return add_position(_panel(spark, tables_dir, columns=("Date",)), CFG).select("file_name", "line_no", "station_id", "Date", "pos")


def populated_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which measures have at least one value in the panel."""
    return feat.populated_columns(_coerced(spark, tables_dir), MEASURES)


def distinct_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station ids of the panel with their row counts."""
    return _panel(spark, tables_dir, columns=()).groupBy("station_id").agg(F.count(F.lit(1)).alias("n_rows"))


def feature_select(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature columns to impute and scale, with their position."""
    names = CFG.feature_columns(feat.populated_measures(_coerced(spark, tables_dir)))
    return spark.createDataFrame([(n, i + 1) for i, n in enumerate(names)], "feature string, position int")


def lag_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lag columns of every panel row (rows, not days)."""
    c = reuse(_coerced(spark, tables_dir, CFG.lag_measures))
    found = feat.populated_measures(c)
    out = windowed(c, lambda rows, w: feat.lag_features(rows, CFG, found, w), CFG, back=max(CFG.lags))
    return out.select("file_name", "line_no", "station_id", "Date", *[x for x in out.columns if "_lag_" in x])


def rolling_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rolling means over the last rows of every panel row, the row itself included."""
    c = reuse(_coerced(spark, tables_dir, CFG.rolling_measures))
    found = feat.populated_measures(c)
    out = windowed(c, lambda rows, w: feat.rolling_mean(rows, CFG, found, w), CFG, back=max(CFG.windows) - 1)
    return out.select("file_name", "line_no", "station_id", "Date", *[x for x in out.columns if "_roll_" in x])


def forecast_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """VN_AQI 1 and 7 rows later in the same station, for every panel row."""
    return evaluate.forecast_targets(reuse(_coerced(spark, tables_dir, ("VN_AQI",))), CFG)


def temporal_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train / validation / test label of every dated panel row."""
    return split_rows(_panel(spark, tables_dir, columns=("Date",)), CFG).select("file_name", "line_no", "station_id", "Date", "split")


def series_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation rows of the station with the most dated rows (ties: smallest id), from a table bucketed by station."""
    table = f"panel_{uuid.uuid4().hex}"
    write_series_table(_panel(spark, tables_dir, columns=("Date",)), table, fresh_dir(spark, "series_table"), CFG)
    split = split_rows(spark.table(table), CFG)
    top = (
        split.groupBy("station_id").agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("station_id").asc()).limit(1).collect()
    )
    station = top[0]["station_id"] if top else ""
    return select_series(split, station, "validation", CFG).select("file_name", "line_no", "station_id", "Date", "split")


def forward_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split rows with every feature carried forward inside its station and split."""
    split = _split(spark, tables_dir)
    names = feat.feature_select(split.columns, CFG)
    return carry_forward(split, names, CFG).select("file_name", "line_no", "station_id", "Date", "split", *names)


def backward_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split rows after the forward fill and, on train, the backward fill."""
    filled, names = _filled(spark, tables_dir)
    return filled.select("file_name", "line_no", "station_id", "Date", "split", *names)


def train_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median of each feature over the filled train rows."""
    filled, names = _filled(spark, tables_dir)
    return fit_medians(reuse(filled), names, CFG)


def _prepared(spark, d, targets=()):
    return prepare(_by_station(spark, d), CFG, targets=targets)


def impute_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every split row with features filled and missing values set to the train median."""
    from aqpanel.operators.impute import impute_splits as impute

    split = _split(spark, tables_dir)
    names = feat.feature_select(split.columns, CFG)
    imputed, _ = impute(split, names, CFG)
    return imputed.select("file_name", "line_no", "station_id", "Date", "split", *names)


def scaler_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and population standard deviation of each feature on the imputed train rows."""
    from aqpanel.operators.impute import impute_splits as impute

    split = _split(spark, tables_dir)
    names = feat.feature_select(split.columns, CFG)
    imputed, _ = impute(split, names, CFG)
    return fit_scaler(imputed.where(F.col("split") == "train"), names)


def preprocess(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prepared table: features imputed and standardized with train-fitted parameters."""
    return _prepared(spark, tables_dir).rows


def apply_saved_params(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prepared table using the saved parameter table instead of fitting."""
    return apply_params(_by_station(spark, tables_dir), read_table(spark, tables_dir, SAVED_PARAMS), CFG)


def _constant_filled(spark, d):
    saved = read_table(spark, d, SAVED_PARAMS).collect()
    medians = {r["feature"]: r["median"] for r in saved}
    return fill_constants(_coerced(spark, d), {m: medians.get(m) for m in MEASURES}), saved


def constant_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every panel row, with missing measures set to their saved train medians."""
    return current.plain_names(_constant_filled(spark, tables_dir)[0], "file_name", "line_no")


def scaler_transform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows of `constant_fill`, standardized with the saved means and scales."""
    filled, saved = _constant_filled(spark, tables_dir)
    params = {r["feature"]: (r["mean"], r["scale"] or 1.0) for r in saved}
    missing = [m for m in MEASURES if m not in params]
    if missing:
        raise ValueError(f"no saved parameters for {', '.join(missing)}")
    return current.plain_names(scale_columns(filled, {m: params[m] for m in MEASURES}), "file_name", "line_no")


def normalize_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split rows with the measures standardized by one scaler fitted on train, nothing filled."""
    scaled, _ = normalize(reuse(split_rows(_coerced(spark, tables_dir), CFG)), MEASURES, CFG)
    return current.plain_names(scaled, "file_name", "line_no", "split")


def split_feature_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per split and feature: rows, NULLs, mean and population variance of prepared values."""
    p = _prepared(spark, tables_dir)
    return feature_stats(p.rows, p.features, CFG)


# Sinks


def partitioned_csv_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the prepared table as CSV per split and station, read it back, count per partition."""
    p = _prepared(spark, tables_dir)
    path = fresh_dir(spark, "prepared_csv")
    write_partitioned_csv(p.rows, path, CFG)
    back = read_partitioned_csv(spark, path, p.rows.schema, CFG)
    return partition_counts(back, CFG)


def scaler_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the fitted medians and scaler as a parameter table and read it back."""
    p = _prepared(spark, tables_dir)
    path = fresh_dir(spark, "params")
    write_params(p.params(), path)
    return read_params(spark, path)


def refresh_changed_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write output as of an earlier delivery date, then rewrite only partitions later data changed."""
    saved = read_table(spark, tables_dir, SAVED_PARAMS)
    m = _manifests(spark, tables_dir)
    old = apply_params(_by_station(spark, tables_dir, m.where(F.col("delivered_at") < F.lit(REFRESH_AS_OF))), saved, CFG)
    new = apply_params(_by_station(spark, tables_dir, m), saved, CFG)
    path = fresh_dir(spark, "refreshed_csv")
    write_partitioned_csv(old, path, CFG, compression="gzip")
    return refresh_output(new, path, CFG, compression="gzip")


# Reports


def validate_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered rows that cannot be loaded or carry non-numbers, with the reason.

    Rows whose date is invalid are also written aside to a quarantine table.
    """
    delivered = reuse(_delivered(spark, tables_dir))
    report = reuse(quality.validate_readings(delivered, _entries(spark, tables_dir)))
    aside = delivered.where(date_status("Date") == "invalid").select(
        "file_name", "line_no", F.lit("invalid_date").alias("reason"), F.lit(None).cast("string").alias("detail"), *rd.TEXT_COLUMNS)
    aside.write.mode("overwrite").parquet(fresh_dir(spark, "quarantine_invalid_dates"))
    return report


def manifest_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed against delivered files: absent, unlisted and count mismatches."""
    members = arch.archive_scan(_archives(spark, tables_dir))
    return quality.manifest_reconciliation(_entries(spark, tables_dir), _delivered(spark, tables_dir, ()), members)


def duplicate_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station-days with more than one row and whether the rows agree."""
    return quality.duplicate_observations(_coerced(spark, tables_dir), CFG)


def correction_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of station-days whose value changed between the first and last delivered file."""
    return quality.correction_audit(_station_lines(spark, tables_dir), _entries(spark, tables_dir), CFG)


def date_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps between consecutive observed days of each station."""
    return quality.date_gaps(_panel(spark, tables_dir, columns=("Date",)), CFG)


def missing_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per station and measure after coercion."""
    return quality.missing_profile(_coerced(spark, tables_dir), CFG)


def split_station_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station: first and last day and rows per split."""
    return quality.split_station_coverage(split_rows(_panel(spark, tables_dir, columns=("Date",)), CFG), CFG)


def late_row_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file, rows that fill days older than days its station had already delivered."""
    return quality.late_row_report(_station_lines(spark, tables_dir, columns=("Date",)), _entries(spark, tables_dir), CFG)


def station_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings far from their station's rolling median, for review before training."""
    return quality.station_outliers(reuse(_coerced(spark, tables_dir)), window=7, factor=8.0, cfg=CFG)


# Current readings


def _file_days(spark, d, manifests):
    return current.file_days(rd.arrived_lines(manifests, _readings(spark, d), _archives(spark, d)))


def _current(spark, d):
    return current.current_readings(_file_days(spark, d, _manifests(spark, d)))


def current_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One reading per station and day: a table written at an earlier date, then brought up to date."""
    path = fresh_dir(spark, "current_readings")
    m, late = _manifests(spark, tables_dir), F.col("delivered_at") >= F.lit(REFRESH_AS_OF)
    _file_days(spark, tables_dir, m.where(~late)).write.parquet(f"{path}/days/delivery=0")
    current.current_readings(spark.read.parquet(f"{path}/days")).write.parquet(f"{path}/earlier")
    _file_days(spark, tables_dir, m.where(late)).write.parquet(f"{path}/days/delivery=1")
    days = spark.read.parquet(f"{path}/days")
    now = current.with_delivery(spark.read.parquet(f"{path}/earlier"), days, days.where("delivery = 1"))
    now.write.parquet(f"{path}/now")
    return spark.read.parquet(f"{path}/now")


def daily_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current readings of every station without missing days, gaps filled on straight lines."""
    return current.daily_series(_current(spark, tables_dir))


def monthly_region_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coverage, mean and worst index and main pollutant per region and month."""
    return current.monthly_region_report(_current(spark, tables_dir), man.latest_listing(_entries(spark, tables_dir)))


def pollution_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every spell of days with a VN_AQI above 100, per station."""
    return air_quality.pollution_episodes(_current(spark, tables_dir), limit=100)


def reading_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each station-day with the time it was valid, for backtests that see only what was known."""
    return air_quality.reading_history(_file_days(spark, tables_dir, _manifests(spark, tables_dir)))


def regional_background(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The region's median of the day and the station's distance from it, for every current reading."""
    return air_quality.regional_background(_current(spark, tables_dir), man.latest_listing(_entries(spark, tables_dir)))


# Evaluation


def param_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parameters fitted on current data against the saved ones."""
    p = _prepared(spark, tables_dir)
    return evaluate.param_drift(p.params(), read_table(spark, tables_dir, SAVED_PARAMS))


def persistence_baseline_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error of forecasting VN_AQI by the station's previous row, per split."""
    return evaluate.persistence_baseline_error(reuse(_coerced(spark, tables_dir, ("VN_AQI",))), CFG)


def approx_train_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate train medians per feature with bounded rank error."""
    filled, names = _filled(spark, tables_dir)
    return evaluate.approx_train_median(filled.where(F.col("split") == "train"), names)


def approx_feature_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate train quantiles of each imputed feature."""
    from aqpanel.operators.impute import impute_splits as impute

    split = _split(spark, tables_dir)
    names = feat.feature_select(split.columns, CFG)
    imputed, _ = impute(split, names, CFG)
    return evaluate.approx_feature_quantiles(imputed.where(F.col("split") == "train"), names)


def approx_station_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct stations per region, and overall."""
    return evaluate.approx_station_count(_panel(spark, tables_dir, columns=()), CFG)


def walk_forward_refit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Medians and scaler refitted at successive cutoffs, one fold per cutoff."""
    table, _ = feature_table(_panel(spark, tables_dir), CFG)
    names = feat.feature_select(table.columns, CFG)
    return evaluate.walk_forward_refit(table, names, WALK_FORWARD_CUTOFFS, CFG)


def linear_baseline_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares coefficients forecasting the next row's VN_AQI from the scaled features."""
    target = lead_name("VN_AQI", 1)
    p = _prepared(spark, tables_dir, targets=(target,))
    return evaluate.linear_baseline_fit(p.rows.where(F.col("split") == "train"), p.features, target)


def next_reading_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The next VN_AQI of every station, forecast from its latest reading and saved as a table."""
    target, own = lead_name("VN_AQI", 1), lead_name("VN_AQI", 0)
    p = _prepared(spark, tables_dir, targets=(target, own))
    rows = reuse(p.rows)
    coef = evaluate.least_squares(rows.where((F.col("split") == "train") & F.col(f"`{target}`").isNotNull()), p.features, target)
    path = fresh_dir(spark, "forecasts")
    evaluate.latest_forecasts(rows, coef, p.features, own).write.parquet(path)
    return spark.read.parquet(path)


def forecast_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The linear forecast of the next VN_AQI against repeating the current one, per split and station."""
    target, own = lead_name("VN_AQI", 1), lead_name("VN_AQI", 0)
    p = _prepared(spark, tables_dir, targets=(target, own))
    rows = reuse(p.rows)
    coef = evaluate.least_squares(rows.where((F.col("split") == "train") & F.col(f"`{target}`").isNotNull()), p.features, target)
    return evaluate.forecast_evaluation(rows, coef, p.features, target, own, CFG)


def forecast_model_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linear forecasts of VN_AQI 1 and 7 rows ahead, fitted on train and scored on every split.

    One row per (target, split): rows scored, rmse and mae of the model, and the rmse of
    repeating the current reading, the baseline any model has to beat.
    """
    targets = (lead_name("VN_AQI", 1), lead_name("VN_AQI", 7))
    p = _prepared(spark, tables_dir, targets=targets)
    rows = reuse(p.rows)
    params = {r["feature"]: (r["mean"], r["scale"]) for r in p.scaler.collect()}
    mean, scale = params["VN_AQI"]
    current = F.col("VN_AQI") * F.lit(scale) + F.lit(mean)
    out = []
    for t in targets:
        coef = evaluate.least_squares(rows.where((F.col("split") == "train") & F.col(f"`{t}`").isNotNull()), p.features, t)
        err = evaluate.model_errors(rows, coef, p.features, t, CFG)
        base = rows.where(F.col(f"`{t}`").isNotNull()).groupBy("split").agg(
            F.sqrt(F.avg((current - F.col(f"`{t}`")) ** 2)).alias("baseline_rmse")
        )
        out.append(err.join(base, "split").select(F.lit(t).alias("target"), "split", "n", "rmse", "mae", "baseline_rmse"))
    return out[0].unionByName(out[1])


# Streams


def _stream_source(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str]:
    """The folder to watch and a pattern for the table's files in it.

    A table is a folder of part files or a single file beside those of other tables.
    """
    path = table_path(tables_dir, name)
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    if location.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(location).isDirectory():
        return path, "*"
    folder, _, file_name = path.rpartition("/")
    return folder, file_name


def stream_manifest_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest entries that name a file, produced by a restartable stream over the manifests."""
    folder, pattern = _stream_source(spark, tables_dir, MANIFESTS)
    state = stable_dir(spark, "manifest_entries_stream", table_path(tables_dir, MANIFESTS))
    return run_manifest_stream(spark, folder, f"{state}/output", f"{state}/checkpoint", pattern)


def stream_validation_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine report produced by a restartable stream over delivered rows and archives."""
    readings_folder, readings_pattern = _stream_source(spark, tables_dir, READINGS_RAW)
    archives_folder, archives_pattern = _stream_source(spark, tables_dir, ARCHIVES)
    state = stable_dir(spark, "validation_stream", table_path(tables_dir, READINGS_RAW))
    return run_quarantine_stream(
        spark, (readings_folder, readings_pattern), (archives_folder, archives_pattern),
        table_path(tables_dir, MANIFESTS), f"{state}/quarantine", f"{state}/checkpoint",
    )
