"""Raw report files: CSV text lines with one of two header variants.

Input is a lines table (file_name, line_no, line) in which line 1 of each file is
its header. Lines read from a folder also have a file_path, which tells apart files
of the same name in different folders. Every file's columns are found by name in its own header, so files
of both variants (and with extra or reordered columns) can be read together.
Splitting is quote-aware and runs as JVM regular expressions, not Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closequarters.config import DEFAULT, Settings
from closequarters.sources.reports import forced_types, typed_fields, with_forced_types
from closequarters.sources.tables import broadcast_if_small

# One CSV field after a comma: a double-quoted field (doubled quotes inside; an
# unclosed quote runs to the end of the line) or a run of non-comma characters.
# Possessive repeats keep the matcher from recursing, however long the field is.
FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"?|[^,]*)'
QUOTED_PATTERN = r'^"([^"]*+(?:""[^"]*+)*+)"?$'

# Header names of the time and type columns in the two file variants.
TIME_HEADERS = ("# Timestamp", "Timestamp")
TYPE_HEADERS = ("Ship type", "Vessel type")
# Other header names the typed report needs, found by name in every variant.
VALUE_HEADERS = {
    "mmsi": "MMSI", "lat": "Latitude", "lon": "Longitude", "sog": "SOG", "cog": "COG", "heading": "Heading",
    "length": "Length", "name": "Name", "nav_status": "Navigational status",
}
# Columns of a typed report read from files, in order.
FILE_REPORT_COLUMNS = [
    "file_name", "line_no", "ts", "mmsi", "lat", "lon", "name", "sog", "heading_raw", "cog", "length_m",
    "nav_status", "vessel_type",
]


def split_fields(line: Column) -> Column:
    """Fields of a CSV line, unquoted; empty fields are NULL."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)

    def unquote(f: Column) -> Column:
        inner = F.regexp_replace(F.regexp_extract(f, QUOTED_PATTERN, 1), '""', '"')
        v = F.when(f.startswith('"'), inner).otherwise(f)
        return F.when(v == "", F.lit(None).cast("string")).otherwise(v)

    return F.transform(raw, unquote)


def _first_position(fields: Column, names) -> Column:
    pos = [F.nullif(F.array_position(fields, n), F.lit(0)) for n in names]
    return F.coalesce(*pos, F.lit(0)).cast("int")


def file_keys(lines: DataFrame) -> list[str]:
    """The columns that identify a file."""
    return [c for c in ("file_path", "file_name") if c in lines.columns]


def _position_columns() -> list[Column]:
    """Of a row with a `header`: the 1-based position of each needed column (0 if absent)."""
    cols = {
        "time": _first_position(F.col("header"), TIME_HEADERS),
        "type": _first_position(F.col("header"), TYPE_HEADERS),
        **{k: _first_position(F.col("header"), [v]) for k, v in VALUE_HEADERS.items()},
    }
    return [c.alias(f"_i_{k}") for k, c in cols.items()]


def _headers(lines: DataFrame, fields: Column, positions: list[Column]) -> DataFrame:
    keys = file_keys(lines)
    hdr = lines.filter(F.col("line_no") == 1).select(*keys, fields.alias("header"))
    return hdr.select(*keys, "header", *positions)


def file_headers(lines: DataFrame) -> DataFrame:
    """Per file: header fields and the 1-based position of each needed column (0 if absent)."""
    return _headers(lines, split_fields(F.col("line")), _position_columns())


def _pick(fields: Column, key: str) -> Column:
    idx = F.col(f"_i_{key}")
    return F.when(idx > 0, F.try_element_at(fields, idx))


def data_lines(lines: DataFrame) -> DataFrame:
    """Non-empty lines after each file's header."""
    return lines.filter((F.col("line_no") > 1) & (F.col("line") != ""))


class ReportFileScan:
    """Types the lines of report files, as `scan_report_files` does.

    What does not depend on the lines is prepared once: the column expressions and
    the override table with its size. So a stream can scan many small batches.
    """

    def __init__(self, overrides: DataFrame | None = None, settings: Settings = DEFAULT):
        self.settings = settings
        self.forced = None if overrides is None else forced_types(overrides, settings)
        self.fields = split_fields(F.col("line"))
        self.positions = _position_columns()
        f = F.col("_f")
        self.typed = typed_fields(
            _pick(f, "time"), _pick(f, "mmsi"), _pick(f, "lat"), _pick(f, "lon"), _pick(f, "name"), _pick(f, "sog"),
            _pick(f, "heading"), _pick(f, "cog"), _pick(f, "length"), _pick(f, "nav_status"), _pick(f, "type"),
        )

    def __call__(self, lines: DataFrame) -> DataFrame:
        keys = file_keys(lines)
        headers = broadcast_if_small(_headers(lines, self.fields, self.positions).drop("header"), self.settings.broadcast_max_rows)
        rows = data_lines(lines).select(*keys, "line_no", self.fields.alias("_f"))
        # Lines of a file whose header is missing stay, without values, so that they show up in validation.
        return with_forced_types(rows.join(headers, keys, "left").select(*keys, "line_no", *self.typed), self.forced)


def scan_report_files(lines: DataFrame, overrides: DataFrame | None = None, settings: Settings = DEFAULT) -> DataFrame:
    """Typed reports from raw file lines, keyed by (file_name, line_no), and file_path where the lines have one.

    Every value is parsed, defaulted and overridden as for the report table. The
    per-file header table has one row per file and is broadcast within the row
    bound; data lines are never shuffled by file, so a huge file is no hot key.
    """
    return ReportFileScan(overrides, settings)(lines)


def require_files(lines: DataFrame) -> DataFrame:
    """Fail when no report file is present in the lines table."""
    if lines.limit(1).count() == 0:
        raise FileNotFoundError("no report file found")
    return lines


def header_variants(lines: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per file: header variant, header width, data lines and short data lines."""
    hdr = file_headers(lines)
    hdr = hdr.select(
        "file_name",
        F.when(F.col("_i_time") > 0, F.try_element_at(F.col("header"), F.col("_i_time"))).alias("time_column"),
        F.when(F.col("_i_type") > 0, F.try_element_at(F.col("header"), F.col("_i_type"))).alias("type_column"),
        F.size("header").cast("bigint").alias("header_fields"),
    )
    counts = data_lines(lines).select("file_name", F.size(split_fields(F.col("line"))).alias("_n"))
    widths = broadcast_if_small(hdr.select("file_name", "header_fields"), settings.broadcast_max_rows)
    counts = counts.join(widths, "file_name", "left")
    per_file = counts.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count(F.when(F.col("_n") < F.col("header_fields"), F.lit(1))).alias("short_lines"),
    )
    out = hdr.join(per_file, "file_name", "left")
    return out.select(
        "file_name", "time_column", "type_column", "header_fields",
        F.coalesce(F.col("data_lines"), F.lit(0)).cast("bigint").alias("data_lines"),
        F.coalesce(F.col("short_lines"), F.lit(0)).cast("bigint").alias("short_lines"),
    )


def missing_columns(lines: DataFrame) -> DataFrame:
    """Files whose header lacks a column the typed report needs, with the missing names."""
    hdr = file_headers(lines)
    needed = {"time": " or ".join(TIME_HEADERS), "type": " or ".join(TYPE_HEADERS), **VALUE_HEADERS}
    return hdr.select(*file_keys(lines), absent(needed).alias("missing")).filter(F.size("missing") > 0)


def absent(names: dict[str, str]) -> Column:
    """Of `names` (column key to name to list), those that a row of `file_headers` has no position for, in order."""
    return F.array_compact(F.array(*[F.when(F.col(f"_i_{key}") == 0, F.lit(name)) for key, name in names.items()]))


def read_report_lines(spark: SparkSession, files: str | list[str]) -> DataFrame:
    """Lines table (file_path, file_name, line_no, line) from CSV files on a shared file system.

    Line numbers are exact without ordering a whole file in one task: each input
    split's lines are counted, running totals per file give every split its first
    line number, and rows are numbered inside their split.
    """
    text = spark.read.text(files).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
        F.col("value").alias("line"),
    )
    blocks = text.groupBy("file_path", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_row0"))
    w = Window.partitionBy("file_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    j = text.join(blocks.select("file_path", "_block", "_before", "_row0"), ["file_path", "_block"])
    return j.select(
        "file_path", "file_name", (F.col("_before") + F.col("_row") - F.col("_row0") + 1).cast("bigint").alias("line_no"), "line"
    )
