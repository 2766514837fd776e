"""Delivered rows and the panel: every data line of every delivered file, tagged by its manifest."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aqpanel.config import DEFAULT_CONFIG, MEASURES, RAW_COLUMN, PanelConfig
from aqpanel.functions.text import coerce_numeric, parse_dayfirst, series_id_from_name
from aqpanel.operators.features import populated_measures
from aqpanel.runtime import BROADCAST_ROW_LIMIT, join_lookup, reuse, spread
from aqpanel.sources.archives import archive_blocks, member_rows
from aqpanel.sources.manifests import latest_listing, listed_entries

TEXT_COLUMNS = ("Date",) + MEASURES
# Lines of a file that are de-duplicated by one task.
LINES_PER_BLOCK = 10_000
PANEL_COLUMNS = ["file_name", "line_no", "Date", *MEASURES, "region", "station_id"]


def csv_rows(readings_raw: DataFrame) -> DataFrame:
    """Rows of the plain CSV deliveries with the column names their files use."""
    return readings_raw.select(
        "file_name", "line_no", *[F.col(RAW_COLUMN[c]).alias(c) for c in TEXT_COLUMNS]
    )


def union_by_name(*tables: DataFrame) -> DataFrame:
    """UNION ALL aligned by column name; a column a table lacks is NULL. Needs one table at least."""
    if not tables:
        raise ValueError("union_by_name needs at least one table")
    out = tables[0]
    for t in tables[1:]:
        out = out.unionByName(t, allowMissingColumns=True)
    return out


def data_lines(readings_raw: DataFrame, archives: DataFrame | None = None, columns=TEXT_COLUMNS) -> DataFrame:
    """Every data line as often as it was delivered, with the text of `columns`."""
    parts = [csv_rows(readings_raw)]
    if archives is not None:
        parts.append(member_rows(archive_blocks(archives)))
    return union_by_name(*[p.select("file_name", "line_no", *[f"`{c}`" for c in columns]) for p in parts])


def once_per_line(lines: DataFrame, n_rows: int) -> DataFrame:
    """Drop copies of data lines; `n_rows` says about how many lines there are.

    Rows with the same (file_name, line_no) are copies of one line (a re-delivered file repeats
    its lines exactly), so dropping exact duplicates leaves one row per key. A file's lines are
    shuffled together, in blocks: side by side they compress to a fraction of what they take when
    every line goes to a task of its own, and a task keeps one row of a line, however many copies come.
    """
    blocks = lines.withColumn("_block", F.floor(F.col("line_no") / LINES_PER_BLOCK))
    return spread(blocks, n_rows, "file_name", "_block").distinct().drop("_block")


def delivered_rows(readings_raw: DataFrame, archives: DataFrame | None = None, columns=TEXT_COLUMNS) -> DataFrame:
    """Every data line delivered, once per (file_name, line_no), with the text of `columns`."""
    return once_per_line(data_lines(readings_raw, archives, columns), readings_raw.count())


def attach_metadata(rows: DataFrame, listing: DataFrame) -> DataFrame:
    """Keep rows of listed files and tag each with the region of its file's latest listing.

    The listing has one row per listed file; it is broadcast when its row count is small and
    joined with a shuffle otherwise. A NULL region keeps the row.
    """
    return join_lookup(rows, listing.select("file_name", "region"), "file_name", "inner")


def by_station(lines: DataFrame, files: DataFrame, n_rows: int, columns=TEXT_COLUMNS, row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Panel rows of the listed `files`, with the columns of these and measures as numbers, partitioned by station.

    lines are those of `data_lines`, about `n_rows` in all; files has one row per file_name. More than `row_limit`
    files are not broadcast: they meet their lines at the station, so that lines are shuffled only once.
    """
    tags, measures = [c for c in files.columns if c != "file_name"], [c for c in MEASURES if c in columns]
    if files.count() <= row_limit:
        return spread(coerce_measures(_panel_columns(lines.join(F.broadcast(files), "file_name"), columns, tags), measures), n_rows, "station_id")
    listed = files.select("file_name", series_id_from_name("file_name").alias("station_id"), F.struct(F.lit(True), *tags).alias("_file"))
    rows = coerce_measures(_panel_columns(lines, columns, ()), measures)
    both = spread(rows.unionByName(listed, allowMissingColumns=True), n_rows, "station_id")
    # A file's listing is put before its lines, and each line looks at the first row.
    order = Window.partitionBy("station_id", "file_name").orderBy(F.col("_file").isNull())
    found = both.withColumn("_listed", F.first("_file").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return found.where("_file IS NULL AND _listed IS NOT NULL").select(
        *[f"`{c}`" for c in rows.columns if c != "station_id"], *[f"_listed.{c}" for c in tags], "station_id")


def load_panel(manifests: DataFrame, readings_raw: DataFrame, archives: DataFrame | None = None,
               columns=TEXT_COLUMNS, row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """The panel: one row per delivered data line of a listed file, with parsed dates.

    Columns: file_name, line_no, Date (date; NULL when blank or invalid), the six measures as
    text, region and station_id. Measures are not coerced yet; see `coerce_measures`. With `columns`, only
    those of the date and the measures are read, and copies are told by them alone.

    Per-station windows shuffle the de-duplicated rows once more, by station. More than `row_limit` listed files
    are not broadcast: whole files are then shuffled, once, to drop copies and to find their listing.
    """
    listing = latest_listing(listed_entries(manifests)).select("file_name", "region")
    if listing.count() <= row_limit:
        return _panel_columns(delivered_rows(readings_raw, archives, columns).join(F.broadcast(listing), "file_name"), columns)
    n_rows = readings_raw.count()
    lines = spread(data_lines(readings_raw, archives, columns), n_rows, "file_name").distinct()
    return _panel_columns(lines.join(spread(listing, n_rows, "file_name"), "file_name"), columns)


def station_lines(manifests: DataFrame, readings_raw: DataFrame, archives: DataFrame | None = None,
                  columns=TEXT_COLUMNS) -> DataFrame:
    """The panel with every copy of a line, measures as numbers, partitioned by station.

    For jobs to which copies make no difference, such as those that look for a day's first or last reading:
    they group by station and day without another shuffle.
    """
    listing = latest_listing(listed_entries(manifests)).select("file_name")
    return by_station(data_lines(readings_raw, archives, columns), listing, readings_raw.count(), columns)


def arrived_lines(manifests: DataFrame, readings_raw: DataFrame, archives: DataFrame | None = None) -> DataFrame:
    """The lines of `station_lines` with `arrived`, the time at which their file was first listed."""
    files = listed_entries(manifests).groupBy("file_name").agg(F.min("delivered_at").alias("arrived"))
    return by_station(data_lines(readings_raw, archives), files, readings_raw.count())


@dataclass
class StationPanel:
    """The panel with numbers as measures, partitioned by station, and the measures that have any value."""

    rows: DataFrame
    populated: tuple[str, ...]


def station_panel(manifests: DataFrame, readings_raw: DataFrame, archives: DataFrame | None = None,
                  cfg: PanelConfig = DEFAULT_CONFIG) -> StationPanel | DataFrame:
    """The panel for jobs with windows over stations, which then need no other shuffle of the rows.

    Copies of lines are dropped where a station's lines meet. If a station has more than `cfg.hot_series_rows`
    lines, that would be too many for one task, and the panel comes as `load_panel` gives it.
    """
    listing = reuse(latest_listing(listed_entries(manifests)).select("file_name", "region"))
    names = data_lines(readings_raw, archives, ()).groupBy("file_name").count()
    sizes = attach_metadata(names, listing).groupBy(series_id_from_name("file_name")).agg(F.sum("count").alias("n"))
    found = sizes.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("lines"), F.coalesce(F.max("n"), F.lit(0)).alias("largest")).first()
    if found["largest"] > cfg.hot_series_rows:
        return load_panel(manifests, readings_raw, archives)
    rows = coerce_measures(_panel_columns(attach_metadata(data_lines(readings_raw, archives), listing), TEXT_COLUMNS), cfg.measures)
    # One row with every measure settles it, and is mostly found at once.
    full = rows.dropna(subset=[f"`{m}`" for m in cfg.measures]).select("line_no")
    populated = populated_measures(rows, cfg.measures) if full.isEmpty() else tuple(cfg.measures)
    return StationPanel(by_station(data_lines(readings_raw, archives), listing, found["lines"]).distinct(), populated)


def _panel_columns(rows: DataFrame, columns, tags=("region",)) -> DataFrame:
    return rows.select(
        "file_name",
        "line_no",
        *[parse_dayfirst(c).alias(c) if c == "Date" else F.col(f"`{c}`") for c in TEXT_COLUMNS if c in columns],
        *tags,
        series_id_from_name("file_name").alias("station_id"),
    )


def coerce_measures(panel: DataFrame, measures=MEASURES) -> DataFrame:
    """Replace each measure's text by its number, NULL where the text is not a number."""
    return panel.withColumns({m: coerce_numeric(F.col(f"`{m}`")) for m in measures})
