"""Landed files: point export files with a text preamble, the file catalogue
and checksum verification.

Landed files arrive as a table with one row per file (path, modification
time, whole text). Parsing splits each file into lines with native array
functions, so the work is spread over files and stays in the JVM.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climhaz.functions.columns import SENTINEL, date_from_year_doy
from climhaz.sources.tables import STATION_MEASURES

END_MARKER = "-END HEADER-"
PREAMBLE_KEEP = 15


def _lines(content: F.Column) -> F.Column:
    """Lines of a text with LF or CRLF ends; an empty last line is ignored."""
    parts = F.split(content, "\r?\n")
    last_empty = F.element_at(parts, -1) == F.lit("")
    return F.when(last_empty, F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)


def split_point_files(files: DataFrame, header_token: str | None = None) -> DataFrame:
    """Per file: its lines, the 1-based position of the preamble's last line
    (0 when absent), the header fields and the data lines. The preamble ends at
    the marker or, in files without one, before the first line that holds ``header_token``."""
    staged = files.select("file_path", _lines(F.col("content")).alias("lines"))
    marker = F.array_position("lines", F.lit(END_MARKER))
    if header_token is not None:
        header = F.array_position(F.transform("lines", lambda line: line.contains(header_token)), F.lit(True))
        marker = F.when(marker > 0, marker).otherwise(F.greatest(header - 1, F.lit(0)))
    staged = staged.withColumn("marker", marker.cast("int"))
    return staged.select(
        "file_path", "lines", "marker",
        F.split(F.element_at("lines", F.col("marker") + 1), ",").alias("header"),
        F.slice("lines", F.col("marker") + 2, F.greatest(F.size("lines") - F.col("marker") - 1, F.lit(0)))
        .alias("data"),
    )


def preamble_lines(split: DataFrame, keep: int = PREAMBLE_KEEP) -> DataFrame:
    """Up to ``keep`` preamble lines per file (through the marker) as metadata."""
    pre = F.slice("lines", 1, F.least(F.col("marker"), F.lit(keep)))
    return split.filter(F.col("marker") > 0).select(
        "file_path", F.posexplode(pre).alias("line_no", "text")
    ).withColumn("line_no", F.col("line_no") + 1)


def parse_point_rows(split: DataFrame, measures: list[str] = STATION_MEASURES) -> DataFrame:
    """One row per data line: file_path, date from YEAR and DOY (leap-aware),
    and the measures as DOUBLE with -999 as NULL. Columns are located by the
    file's own header line."""
    rows = split.select("file_path", "header", F.explode("data").alias("line"))
    fields = rows.select("file_path", "header", F.split("line", ",").alias("f"))

    def field(name: str) -> F.Column:
        pos = F.array_position("header", F.lit(name)).cast("int")
        return F.when(pos > 0, F.element_at("f", F.greatest(pos, F.lit(1))))

    def measure(name: str) -> F.Column:
        v = F.trim(field(name)).cast("double")
        return F.when(v == F.lit(SENTINEL), F.lit(None).cast("double")).otherwise(v).alias(name)

    year = F.trim(field("YEAR")).cast("int")
    doy = F.trim(field("DOY")).cast("int")
    return fields.select("file_path", date_from_year_doy(year, doy).alias("date"), *[measure(m) for m in measures])


def glob_to_regex(pattern: str) -> str:
    """A shell-style name pattern as an anchored regular expression."""
    out = []
    for ch in pattern:
        if ch == "*":
            out.append(".*")
        elif ch == "?":
            out.append(".")
        else:
            out.append(re.escape(ch))
    return "^" + "".join(out) + "$"


def catalog_landed(files: DataFrame, pattern: str = "*.csv") -> DataFrame:
    """File path, name, size in bytes (UTF-8) and MiB, and modification time
    of landed files whose name matches ``pattern`` (case-sensitive)."""
    name = F.regexp_extract("file_path", r"([^/]*)$", 1)
    size = F.octet_length("content").cast("long")
    return files.select(
        "file_path", name.alias("file_name"), size.alias("size_bytes"),
        (size / F.lit(1048576.0)).alias("size_mib"), "modified_at",
    ).filter(F.col("file_name").rlike(glob_to_regex(pattern)))


def catalog_folder(spark: SparkSession, root: str, pattern: str = "*.csv") -> DataFrame:
    """The same catalogue for files in a folder tree, read with the
    ``binaryFile`` source (only path, length and time are read)."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true")
        .option("pathGlobFilter", pattern).load(root).select("path", "length", "modificationTime")
    )
    return files.select(
        F.col("path").alias("file_path"), F.regexp_extract("path", r"([^/]*)$", 1).alias("file_name"),
        F.col("length").alias("size_bytes"), (F.col("length") / F.lit(1048576.0)).alias("size_mib"),
        F.col("modificationTime").alias("modified_at"),
    )


def folder_checksums(spark: SparkSession, root: str, pattern: str = "*.csv") -> DataFrame:
    """``(file_path, size_bytes, sha256, error)`` for the files in a folder tree. A file that can't be read has a row
    too, with an error in place of its checksum. Empty files have none: Spark's file sources leave them out."""
    def files():
        return spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", pattern)

    listed = files().load(root).select(F.col("path").alias("file_path"), F.col("length").alias("size_bytes"))
    contents = files().option("ignoreCorruptFiles", "true").load(root)
    read = contents.select(F.col("path").alias("file_path"), F.sha2("content", 256).alias("sha256"))
    error = F.when(F.col("sha256").isNull(), F.lit("unreadable"))
    return listed.join(read, "file_path", "left").select("file_path", "size_bytes", "sha256", error.alias("error"))


def verify_manifest(landed: DataFrame, manifest: DataFrame) -> DataFrame:
    """Pass, mismatch, missing or unlisted for every path in either table;
    hashes are SHA-256 of the file's UTF-8 bytes, compared ignoring case."""
    actual = landed.select("file_path", F.sha2(F.encode("content", "UTF-8"), 256).alias("actual_sha256"),
                           F.lit(True).alias("_landed"))
    expected = manifest.select("file_path", F.col("sha256").alias("expected_sha256"), F.lit(True).alias("_listed"))
    both = expected.join(actual, "file_path", "full")
    status = (
        F.when(F.col("_listed").isNull(), "unlisted")
        .when(F.col("_landed").isNull(), "missing")
        .when(F.lower("expected_sha256") == F.lower("actual_sha256"), "pass")
        .otherwise("mismatch")
    )
    return both.select("file_path", status.alias("status"), "expected_sha256", "actual_sha256")
