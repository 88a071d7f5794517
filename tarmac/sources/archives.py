"""Reading yearly on-time archives.

Two physical layouts are supported:

* archive rows already split into their 29 text fields plus ``src_file``
  (a Parquet table, one row per archive line), and
* the raw yearly ``<year>.csv.bz2`` text files themselves.

Both return the same "raw rows" shape: ``src_file`` and the 29 fields as
nullable strings, nothing trimmed, ``NA`` kept as text.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.csvline import RAW_FIELDS, clean_line, fields_from_array, split_csv_line

RAW_COLUMNS = ["src_file", *RAW_FIELDS]
RAW_SCHEMA = ", ".join(f"{c} STRING" for c in RAW_COLUMNS)


def archive_file_name(archive: int | str) -> str:
    """File name of an archive, given by its year or by that name itself."""
    return f"{archive}.csv.bz2" if str(archive).isdigit() else str(archive)


def read_archive_rows(spark: SparkSession, path: str, years: Iterable[int] | None = None) -> DataFrame:
    """Archive rows stored as a table of text fields.

    With ``years``, only rows filed in those yearly archives are read; the
    ``src_file`` predicate reaches the Parquet scan, so row groups and (for a
    table partitioned by archive) whole directories of other years are skipped.
    """
    rows = spark.read.schema(RAW_SCHEMA).parquet(path).select(*RAW_COLUMNS)
    if years is not None:
        names = sorted({archive_file_name(y) for y in years})
        rows = rows.where(F.col("src_file").isin(names))
    return rows


def rows_from_text(lines: DataFrame, line_col: str = "line", file_col: str = "src_file") -> DataFrame:
    """Split raw CSV text lines into the raw-rows shape (header lines kept)."""
    split = lines.select(F.col(file_col).alias("src_file"), split_csv_line(clean_line(line_col)).alias("_fields"))
    return split.select("src_file", *fields_from_array(F.col("_fields")))


def scan_flights_csv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Raw rows from comma-separated text files (any Hadoop codec, e.g. bzip2).

    The text is split by the same rules as landed lines: commas outside
    double quotes separate fields, short lines leave trailing fields NULL and
    an empty field stays ``''``.  ``src_file`` is the file's base name.
    """
    text = spark.read.text(paths).select(F.col("value").alias("line"), F.col("_metadata.file_name").alias("src_file"))
    return rows_from_text(text)


def scan_yearly_archives(spark: SparkSession, root: str, years: Iterable[int]) -> DataFrame:
    """Raw rows of the chosen ``<year>.csv.bz2`` files under ``root`` only."""
    paths = [f"{root.rstrip('/')}/{archive_file_name(y)}" for y in sorted(set(years))]
    return scan_flights_csv(spark, paths)


def import_archives(raw: DataFrame, rows_path: str) -> None:
    """Store raw rows (e.g. from :func:`scan_yearly_archives`) as the archive
    rows table, partitioned by ``src_file`` and replacing only the archives
    present in ``raw``.

    Reading a few years back from that table then lists only their folders.
    """
    (raw.select(*RAW_COLUMNS).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("src_file").parquet(rows_path))
