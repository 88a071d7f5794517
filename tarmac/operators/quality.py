"""Data-quality checks on raw archive rows.

Raw rows carry headers, short lines, malformed measures, byte-for-byte
copies and rows filed in the wrong year's archive.  These operators count,
list or set aside such rows without changing what the reports see.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.columns import int32_or_null, is_bad_measure, is_header_year
from tarmac.functions.csvline import RAW_FIELDS

MEASURE_FIELDS = ["arr_delay", "dep_delay", "taxi_in", "taxi_out"]
ALL_COLUMNS = ["src_file", *RAW_FIELDS]

SHORT = "short"
NO_CARRIER = "no_carrier"
BAD_MEASURE = "bad_measure"
BAD_FLAG = "bad_flag"

PART, MARK = "\x01", "\x02"


def _any(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds)


def is_short() -> Column:
    """Some of the 29 fields is NULL (the line ended early)."""
    return _any([F.col(c).isNull() for c in RAW_FIELDS])


def has_bad_measure() -> Column:
    return _any([is_bad_measure(c) for c in MEASURE_FIELDS])


def archive_year(src_file: str = "src_file") -> Column:
    """The four-digit year that starts an archive's name, or NULL."""
    return int32_or_null(F.when(F.col(src_file).rlike(r"^[0-9]{4}"), F.substring(src_file, 1, 4)))


def is_late() -> Column:
    y = int32_or_null("year")
    return y.isNotNull() & (y != archive_year())


def failure_reason() -> Column:
    """First failed check, in order: short, no_carrier, bad_measure, bad_flag."""
    return (F.when(is_short(), F.lit(SHORT))
            .when(F.col("unique_carrier") == F.lit(""), F.lit(NO_CARRIER))
            .when(has_bad_measure(), F.lit(BAD_MEASURE))
            .when(~F.col("cancelled").isin("0", "1"), F.lit(BAD_FLAG)))


def row_quality(raw: DataFrame) -> DataFrame:
    """Per archive file: ``n_rows, n_header, n_short, n_bad_measure, n_repeated, n_late``.

    Repeats are a file's rows less its distinct ones, which are counted by a
    digest, so rows themselves stay where they are read; the other counts are
    one partial aggregate per file.
    """
    header = is_header_year("year")
    counts = raw.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(header).alias("n_header"),
        F.count_if(~header & is_short()).alias("n_short"),
        F.count_if(~header & has_bad_measure()).alias("n_bad_measure"),
        F.count_if(~header & is_late()).alias("n_late"),
    )
    distinct = (raw.where(~header).select(F.col("src_file").alias("distinct_in"), _digest(ALL_COLUMNS).alias("digest")).distinct()
                .groupBy("distinct_in").agg(F.count(F.lit(1)).alias("n_distinct")))
    return (counts.join(distinct, F.col("src_file").eqNullSafe(F.col("distinct_in")), "left")
            .select("src_file", "n_rows", "n_header", "n_short", "n_bad_measure",
                    (F.col("n_rows") - F.col("n_header") - F.coalesce("n_distinct", F.lit(0))).alias("n_repeated"), "n_late"))


def with_failure_reason(raw: DataFrame) -> DataFrame:
    """Non-header rows with ``reason`` (NULL for rows that pass)."""
    return raw.where(~is_header_year("year")).withColumn("reason", failure_reason())


def quarantined_rows(raw: DataFrame) -> DataFrame:
    """Rows that fail validation, with the first reason and their key fields."""
    return (with_failure_reason(raw).where(F.col("reason").isNotNull())
            .select("src_file", "year", "month", "day_of_month", "unique_carrier", "flight_num",
                    "origin", "dest", "reason"))


def passing_rows(raw: DataFrame) -> DataFrame:
    """Non-header rows that pass every check, all 30 columns unchanged."""
    return with_failure_reason(raw).where(F.col("reason").isNull()).select(*ALL_COLUMNS)


def _packed(columns: list[str]) -> Column:
    """Text columns as one text, from which :func:`_unpacked` gets each back.

    Fields are parted by ``PART``; ``MARK`` stands before a letter that tells
    what was there: a ``PART``, a ``MARK`` or a NULL.
    """
    def field(c: str) -> Column:
        text = F.replace(F.replace(c, F.lit(MARK), F.lit(MARK + "m")), F.lit(PART), F.lit(MARK + "p"))
        return F.coalesce(text, F.lit(MARK + "n"))

    return F.concat_ws(PART, *map(field, columns))


def _unpacked(packed: str, columns: list[str]) -> list[Column]:
    def field(i: int) -> Column:
        text = F.substring_index(F.substring_index(packed, PART, i), PART, -1)
        plain = F.replace(F.replace(text, F.lit(MARK + "p"), F.lit(PART)), F.lit(MARK + "m"), F.lit(MARK))
        return F.when(text != MARK + "n", plain)

    return [field(i).alias(c) for i, c in enumerate(columns, 1)]


def _digest(columns: list[str]) -> Column:
    """16 bytes that tell texts in ``columns`` apart: the first half of their SHA-256."""
    return F.substring(F.unhex(F.sha2(_packed(columns), 256)), 1, 16)


def duplicate_rows(raw: DataFrame) -> DataFrame:
    """Distinct non-header rows occurring two or more times, with ``copies``.

    Rows are counted as packed texts, which are equal when all columns are:
    NULLs as equal, and text exactly.  Each distinct row is shuffled once, in a
    fraction of the room that its columns take, however many rows repeat.
    """
    rows = raw.where(~is_header_year("year")).select(_packed(ALL_COLUMNS).alias("row"))
    return (rows.groupBy("row").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)
            .select(*_unpacked("row", ALL_COLUMNS), "copies"))


def late_rows(flights: DataFrame) -> DataFrame:
    """``src_file, flight_year, n_rows`` where the flight year differs from the archive's."""
    return (flights.where(F.col("flight_year").isNotNull()
                          & (F.col("flight_year") != archive_year()))
            .groupBy("src_file", "flight_year").agg(F.count(F.lit(1)).alias("n_rows")))
