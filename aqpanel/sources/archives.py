"""Delivered ZIP archives, expanded on the executors.

Opening a ZIP is the one step Spark has no built-in for. Each task opens the archives of its own
input rows with `zipfile` inside `mapInArrow` and emits one row per member; everything after that
(splitting lines, reading headers, numbering rows) is Spark SQL on the member text.
"""

from __future__ import annotations

import io
import re
import zipfile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqpanel.config import MEASURES

MEMBER_SCHEMA = (
    "archive_id bigint, archive_name string, member_name string, base_name string, "
    "size_bytes bigint, content string"
)

_MEMBER_ARROW = pa.schema([
    ("archive_id", pa.int64()),
    ("archive_name", pa.string()),
    ("member_name", pa.string()),
    ("base_name", pa.string()),
    ("size_bytes", pa.int64()),
    ("content", pa.string()),
])

# Members are flushed to Spark once this much text has been collected, so one task never holds
# more than one batch of expanded members at a time.
_FLUSH_BYTES = 64 * 1024 * 1024

# Text of one member that is turned into rows at a time.
_BLOCK_BYTES = 8 * 1024 * 1024


def archive_scan(archives: DataFrame) -> DataFrame:
    """One row per file member of every archive, with its uncompressed text.

    Member names are kept as data; nothing is ever extracted to disk. The expansion function is
    a closure, so Spark ships it to the executors by value and they need no copy of this
    package to run it.
    """
    schema = _MEMBER_ARROW
    flush_bytes = _FLUSH_BYTES

    def expand(batches):
        cols = {name: [] for name in schema.names}
        pending = 0
        for batch in batches:
            ids = batch.column("archive_id").to_pylist()
            names = batch.column("archive_name").to_pylist()
            contents = batch.column("content").to_pylist()
            for archive_id, archive_name, blob in zip(ids, names, contents):
                # An archive that cannot be opened raises here and fails the job.
                with zipfile.ZipFile(io.BytesIO(blob)) as zf:
                    for info in zf.infolist():
                        if info.is_dir():
                            continue
                        text = zf.read(info).decode("utf-8")
                        cols["archive_id"].append(archive_id)
                        cols["archive_name"].append(archive_name)
                        cols["member_name"].append(info.filename)
                        cols["base_name"].append(info.filename.rsplit("/", 1)[-1])
                        cols["size_bytes"].append(info.file_size)
                        cols["content"].append(text)
                        pending += len(text)
                        if pending >= flush_bytes:
                            yield pa.RecordBatch.from_pydict(cols, schema=schema)
                            cols = {name: [] for name in schema.names}
                            pending = 0
        if cols["archive_id"]:
            yield pa.RecordBatch.from_pydict(cols, schema=schema)

    return archives.select("archive_id", "archive_name", "content").mapInArrow(expand, MEMBER_SCHEMA)


def archive_blocks(archives: DataFrame, block_bytes: int = _BLOCK_BYTES) -> DataFrame:
    """The text of every CSV member in blocks of about `block_bytes`, each with the member's header line.

    Members are unpacked as a stream and cut at line ends, so a task never holds a whole one. lines_before
    counts the data lines in a member's earlier blocks; other columns are those of `archive_scan`.
    """
    schema = pa.schema([("archive_id", pa.int64()), ("base_name", pa.string()), ("lines_before", pa.int64()), ("content", pa.string())])

    def blocks(member):
        """(lines before, text) of one open member; the text begins with the header line."""
        header, rest, before = None, b"", 0
        while True:
            data = member.read(block_bytes)
            cut = (rest + data).rfind(b"\n") + 1 if data else len(rest)
            whole, rest = (rest + data)[:cut], (rest + data)[cut:]
            if whole:
                text = whole.decode("utf-8")
                if header is None:
                    header, _, text = text.partition("\n")
                yield before, f"{header}\n{text}"
                before += sum(line != "" for line in re.split("\r?\n", text))
            if not data:
                return

    def expand(batches):
        for batch in batches:
            for archive_id, blob in zip(batch.column("archive_id").to_pylist(), batch.column("content")):
                with zipfile.ZipFile(io.BytesIO(blob.as_py())) as zf:
                    for info in zf.infolist():
                        if info.is_dir() or not info.filename.endswith(".csv"):
                            continue
                        name = info.filename.rsplit("/", 1)[-1]
                        with zf.open(info) as member:
                            for before, text in blocks(member):
                                yield pa.RecordBatch.from_pydict(
                                    {"archive_id": [archive_id], "base_name": [name], "lines_before": [before], "content": [text]}, schema=schema)

    return archives.select("archive_id", "content").mapInArrow(expand, "archive_id bigint, base_name string, lines_before bigint, content string")


def is_csv_member() -> F.Column:
    return F.col("base_name").endswith(".csv")


def _lines(content: F.Column) -> F.Column:
    """Lines of a text with LF or CR LF ends, the line end removed."""
    return F.split(content, "\r?\n")


def _data_lines(lines: F.Column) -> F.Column:
    """Lines after the header that are not empty."""
    return F.filter(F.slice(lines, 2, F.greatest(F.size(lines) - 1, F.lit(1))), lambda x: x != "")


def member_layout(members: DataFrame) -> DataFrame:
    """Header and data-line count of each CSV member; both NULL for other members.

    The header is the first line split on commas; data lines are the later non-empty lines.
    """
    csv = is_csv_member()
    per_member = members.select(
        "archive_id", "archive_name", "member_name", "base_name", "size_bytes",
        csv.alias("is_csv"), _lines(F.col("content")).alias("_lines"),
    )
    return per_member.select(
        "archive_id", "archive_name", "member_name", "base_name", "size_bytes", "is_csv",
        F.when(F.col("is_csv"), F.split(F.element_at("_lines", 1), ",")).alias("header"),
        F.when(F.col("is_csv"), F.size(_data_lines(F.col("_lines"))).cast("bigint")).alias("data_lines"),
    )


def member_rows(members: DataFrame) -> DataFrame:
    """Data lines of CSV members, whole or in blocks, as text columns named by each member's own header.

    Columns are matched by name, so members that order their columns differently or lack a
    column line up; a column a member lacks is NULL. `line_no` is the 1-based position of the
    line among the member's non-empty data lines, and `file_name` is the member's base name.
    """
    names = ("Date",) + MEASURES
    # Lines, and the position of each wanted column in the header, are found once per member;
    # each data line is split once.
    lines = members.where(is_csv_member()).select(
        F.col("base_name").alias("file_name"), "archive_id", _lines(F.col("content")).alias("_lines"),
        (F.col("lines_before") if "lines_before" in members.columns else F.lit(0)).alias("_before")
    )
    header = F.split(F.element_at("_lines", 1), ",")
    per_member = lines.select(
        "file_name", "archive_id", "_before",
        *[F.array_position(header, n).cast("int").alias(f"_i{k}") for k, n in enumerate(names)],
        _data_lines(F.col("_lines")).alias("_data"),
    )
    idx = [f"_i{k}" for k in range(len(names))]
    exploded = per_member.select("file_name", "archive_id", "_before", *idx, F.posexplode("_data").alias("_pos", "_line"))
    split_lines = exploded.select(
        "file_name", "archive_id", "_before", *idx, "_pos", F.split(F.col("_line"), ",").alias("_f")
    )
    out = [F.col("file_name"), (F.col("_before") + F.col("_pos") + 1).cast("int").alias("line_no"), F.col("archive_id")]
    for k, n in enumerate(names):
        i = F.col(f"_i{k}")
        out.append(F.when(i > 0, F.try_element_at(F.col("_f"), i)).alias(n))
    return split_lines.select(*out)
