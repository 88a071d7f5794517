"""Landed raw lines: monthly drop files, one row per text line.

Each line keeps its identity (``line_id``, ``file_name``, ``line_no``) and
arrival time.  Parsing turns it into the 29 named text fields; header lines
(first field exactly ``Year``) are skipped, resent lines are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.csvline import RAW_FIELDS, clean_line, fields_from_array, split_csv_line

LINES_SCHEMA = "line_id BIGINT, file_name STRING, line_no BIGINT, line STRING, received_at TIMESTAMP_NTZ"


def read_landed_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LINES_SCHEMA).parquet(path)


def _source_pattern(path: str) -> str:
    """A glob naming exactly ``path``.

    The file stream source lists the files under each match of a glob, so
    the same job can watch a landing folder or a single landed file.
    """
    if any(ch in path for ch in "*?[{"):
        return path
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def read_landed_lines_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing folder as an unbounded stream of lines.

    New files are picked up wherever they land under the folder (drops may
    arrive as files or as folders of files).
    """
    reader = spark.readStream.schema(LINES_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_source_pattern(path))


def parse_flight_lines(lines: DataFrame) -> DataFrame:
    """``line_id, file_name, line_no`` plus the 29 text fields; headers dropped.

    Stateless and built from built-in expressions, so it serves batch and
    streaming inputs alike.
    """
    return parsed_lines_with_arrival(lines).select("line_id", "file_name", "line_no", *RAW_FIELDS)


def parsed_lines_with_arrival(lines: DataFrame) -> DataFrame:
    """Like :func:`parse_flight_lines`, keeping ``received_at``.

    The split array is its own projection, so each line is split once and
    the 29 fields are read from that array.
    """
    split = lines.select("line_id", "file_name", "line_no", "received_at",
                         split_csv_line(clean_line("line")).alias("_fields"))
    parsed = split.select("line_id", "file_name", "line_no", "received_at", *fields_from_array(F.col("_fields")))
    return parsed.where(~F.col("year").eqNullSafe(F.lit("Year")))


def lines_as_archive_rows(lines: DataFrame) -> DataFrame:
    """Parsed lines in the raw-rows shape, ``src_file`` being the drop file."""
    return parse_flight_lines(lines).select(F.col("file_name").alias("src_file"), *RAW_FIELDS)
