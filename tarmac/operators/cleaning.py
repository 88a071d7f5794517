"""Typing raw archive rows into flights.

A flight is a non-header row; repeated rows each count.  Measures follow
the integer rule (anything else is NULL, never an error), keys keep their
exact text with ``''`` becoming NULL, and no row is ever dropped for a bad
field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.columns import (
    blank_to_null,
    cancellation_code_text,
    cancelled_flag,
    int32_or_null,
    is_header_year,
)

FLIGHT_COLUMNS = [
    "src_file", "flight_year", "month", "carrier", "origin", "dest",
    "arr_delay", "dep_delay", "taxi_in", "taxi_out", "cancelled", "cancellation_code",
]

FLIGHTS_SCHEMA = (
    "src_file STRING, flight_year INT, month INT, carrier STRING, origin STRING, dest STRING, "
    "arr_delay INT, dep_delay INT, taxi_in INT, taxi_out INT, cancelled BOOLEAN, cancellation_code STRING"
)


# Raw fields the reports read, with their names in the flights table.
FIELD_NAMES = {
    "year": "flight_year",
    "month": "month",
    "unique_carrier": "carrier",
    "origin": "origin",
    "dest": "dest",
    "arr_delay": "arr_delay",
    "dep_delay": "dep_delay",
    "taxi_in": "taxi_in",
    "taxi_out": "taxi_out",
    "cancelled": "cancelled",
    "cancellation_code": "cancellation_code",
}


def project_flight_fields(raw: DataFrame) -> DataFrame:
    """Pick and name the fields the reports read, still as raw text."""
    return raw.select("src_file", *[F.col(src).alias(dst) for src, dst in FIELD_NAMES.items()])


def drop_header_rows(raw: DataFrame) -> DataFrame:
    """Remove header lines wherever they occur (file start or mid-file)."""
    return raw.where(~is_header_year("year"))


def flight_view(raw: DataFrame) -> DataFrame:
    """Typed flights with extra typed fields some reports use.

    Columns beyond :data:`FLIGHT_COLUMNS` (``day_of_week``, ``crs_dep_time``,
    ``crs_arr_time``, ``flight_num``, ``tail_num``, ``day_of_month`` and elapsed
    times) cost nothing when unused: Catalyst prunes
    them, and the scan reads only referenced fields.
    """
    return drop_header_rows(raw).select(
        "src_file",
        int32_or_null("year").alias("flight_year"),
        int32_or_null("month").alias("month"),
        int32_or_null("day_of_month").alias("day_of_month"),
        int32_or_null("day_of_week").alias("day_of_week"),
        int32_or_null("crs_dep_time").alias("crs_dep_time"),
        int32_or_null("crs_arr_time").alias("crs_arr_time"),
        int32_or_null("crs_elapsed_time").alias("crs_elapsed_time"),
        int32_or_null("actual_elapsed_time").alias("actual_elapsed_time"),
        blank_to_null("unique_carrier").alias("carrier"),
        "flight_num",
        F.col("tail_num"),
        blank_to_null("origin").alias("origin"),
        blank_to_null("dest").alias("dest"),
        int32_or_null("arr_delay").alias("arr_delay"),
        int32_or_null("dep_delay").alias("dep_delay"),
        int32_or_null("taxi_in").alias("taxi_in"),
        int32_or_null("taxi_out").alias("taxi_out"),
        cancelled_flag("cancelled").alias("cancelled"),
        cancellation_code_text("cancellation_code").alias("cancellation_code"),
    )


def clean_flights(raw: DataFrame) -> DataFrame:
    """The flights table every report reads (see :data:`FLIGHTS_SCHEMA`)."""
    return flight_view(raw).select(*FLIGHT_COLUMNS)


def drop_unmeasured(df: DataFrame, cols: list[str]) -> DataFrame:
    """Keep rows where at least one of ``cols`` is present."""
    return df.dropna(how="all", subset=cols)
