"""A flights table that landed lines are merged into.

The table starts with the archived flights.  Landing a portion of lines then
replaces each flight they report by its newest line, whatever the order in
which portions arrive; landing a portion again changes nothing.

A flight is known by its date, carrier, flight number and origin, exactly as
written.  A record that lacks one of them can't be matched: it stays, and
replaces nothing.

The table is partitioned by flight month.  A merge reads and rewrites only the
months that the new lines report on, so its cost follows the portion and not
the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.columns import (
    blank_to_null,
    cancellation_code_text,
    cancelled_flag,
    int32_or_null,
)
from tarmac.operators.cleaning import drop_header_rows
from tarmac.sources.lines import parsed_lines_with_arrival
from tarmac.sources.sinks import replace_partitions, save_table

MERGED_COLUMNS = [
    "line_id", "received_at", "flight_year", "month", "day_of_month", "carrier", "flight_num", "origin", "dest",
    "arr_delay", "dep_delay", "taxi_in", "taxi_out", "cancelled", "cancellation_code",
]

IDENTITY = ["year", "month", "day_of_month", "unique_carrier", "flight_num", "origin"]

TABLE_SCHEMA = (
    "line_id BIGINT, received_at TIMESTAMP_NTZ, flight_year INT, month INT, day_of_month INT, carrier STRING, "
    "flight_num STRING, origin STRING, dest STRING, arr_delay INT, dep_delay INT, taxi_in INT, taxi_out INT, "
    "cancelled BOOLEAN, cancellation_code STRING, "
    f"flight STRUCT<{', '.join(f'{name}: STRING' for name in IDENTITY)}>, flight_month STRING"
)

UNDATED = "undated"


def _month_folder(year: Column, month: Column) -> Column:
    """The partition of a flight: a function of its identity alone."""
    dated = year.between(1, 9999) & month.between(1, 12)
    return F.when(dated, F.format_string("%04d-%02d", year, month)).otherwise(F.lit(UNDATED))


def _records(raw: DataFrame, line_id: Column, received_at: Column) -> DataFrame:
    """Raw text fields as rows of the table.  ``flight`` is NULL where a part
    of the identity is missing."""
    known = F.lit(True)
    for name in IDENTITY:
        known &= F.coalesce(F.col(name) != "", F.lit(False))
    year, month = int32_or_null("year"), int32_or_null("month")
    return raw.select(
        line_id.alias("line_id"), received_at.alias("received_at"),
        year.alias("flight_year"), month.alias("month"), int32_or_null("day_of_month").alias("day_of_month"),
        blank_to_null("unique_carrier").alias("carrier"), "flight_num",
        blank_to_null("origin").alias("origin"), blank_to_null("dest").alias("dest"),
        *[int32_or_null(name).alias(name) for name in ("arr_delay", "dep_delay", "taxi_in", "taxi_out")],
        cancelled_flag("cancelled").alias("cancelled"),
        cancellation_code_text("cancellation_code").alias("cancellation_code"),
        F.when(known, F.struct(*IDENTITY)).alias("flight"), _month_folder(year, month).alias("flight_month"))


def archive_records(rows: DataFrame) -> DataFrame:
    """Archive rows as table rows; header lines are dropped."""
    return _records(drop_header_rows(rows), F.lit(None).cast("bigint"), F.lit(None).cast("timestamp_ntz"))


def landed_records(lines: DataFrame) -> DataFrame:
    """Landed raw lines as table rows; header lines are dropped."""
    return _records(parsed_lines_with_arrival(lines), F.col("line_id"), F.col("received_at"))


def _by_month(records: DataFrame) -> DataFrame:
    """Rows of a month together, a large month in several parts, with all
    records of a flight in one of them.

    ``_line`` is NULL for them.  It tells apart records without an identity,
    so that many of these are spread too.
    """
    line = F.when(F.col("flight").isNull(), F.coalesce("line_id", F.xxhash64(*records.columns)))
    return records.withColumn("_line", line).repartitionByRange("flight_month", "flight", "_line")


def merge_records(current: DataFrame, landed: DataFrame) -> DataFrame:
    """``current`` table rows with ``landed`` ones merged in, laid out by month.

    Of a flight's landed records the one received last stays, the larger
    ``line_id`` where times are equal; it replaces the flight's archived
    records.  All others stay.  A line without an identity counts once.
    """
    # Archived records have no line_id, so they come after all landed ones.
    one = Window.partitionBy("flight_month", "flight", "_line").orderBy(F.desc("received_at"), F.desc("line_id"))
    merged = (_by_month(current.unionByName(landed))
              .withColumn("_newest", F.first("line_id").over(one)).withColumn("_rank", F.row_number().over(one)))
    stays = (F.when(F.col("line_id").isNotNull(), F.col("_rank") == 1)
             .otherwise(F.col("flight").isNull() | F.col("_newest").isNull()))
    return merged.where(stays).drop("_line", "_newest", "_rank")


def write_merged_table(rows: DataFrame, lines: DataFrame, path: str) -> None:
    """Write a new table of archived flights with landed lines merged in,
    replacing any earlier one.  ``lines`` may be empty."""
    save_table(merge_records(archive_records(rows), landed_records(lines)), path, ["flight_month"])


def land_lines(spark: SparkSession, lines: DataFrame, path: str) -> None:
    """Merge a portion of landed lines into the table at ``path``.

    The months it reports on are rewritten and swapped in when the job has
    succeeded; until then the table stays as it was.
    """
    landed = landed_records(lines)
    months = [row[0] for row in landed.select("flight_month").distinct().collect()]
    if months:
        current = _table(spark, path).where(F.col("flight_month").isin(months))
        replace_partitions(merge_records(current, landed), path, ["flight_month"])


def _table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMA).parquet(path)


def read_merged_table(spark: SparkSession, path: str) -> DataFrame:
    """The merged flights, one row per record that has stayed."""
    return _table(spark, path).select(*MERGED_COLUMNS)
