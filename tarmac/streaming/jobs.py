"""Streaming jobs run to completion over everything landed so far.

Each job starts its stream with an ``availableNow`` trigger (process all
landed lines, then stop), waits for it, and returns what the stream wrote.
Its output and checkpoint live under the session's work folder; running the
same stream again with the same checkpoint resumes without losing or
doubling a line.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tarmac.session import fresh_dir
from tarmac.streaming import pipelines

LINES_TABLE = "ontime_lines"


def _landing(tables_dir: str) -> str:
    return f"{tables_dir.rstrip('/')}/{LINES_TABLE}.parquet"


def _appended(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def _run(spark: SparkSession, tables_dir: str, name: str, start,
         read: Callable[[SparkSession, str], DataFrame] = pipelines.current_result) -> DataFrame:
    base = fresh_dir(spark, f"streams/{name}")
    out, checkpoint = f"{base}/out", f"{base}/checkpoint"
    query = start(spark, _landing(tables_dir), out, checkpoint, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read(spark, out)


def stream_ingest_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream landed lines into a typed flights table, exactly once per line."""
    return _run(spark, tables_dir, "flights", pipelines.start_flights_ingest, _appended).select(
        *pipelines.STREAM_FLIGHT_COLUMNS)


def stream_on_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep each carrier's on-schedule probability current as lines land."""
    return _run(spark, tables_dir, "on_schedule", pipelines.start_running_on_schedule)


def stream_taxi_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep each airport's pooled mean taxi time current as lines land."""
    return _run(spark, tables_dir, "taxi", pipelines.start_running_taxi)


def stream_cancellation_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep counted cancellations per reason current as lines land."""
    return _run(spark, tables_dir, "cancellations", pipelines.start_running_cancellations)


def stream_extremes_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the three most and least punctual carriers current as lines land."""
    return _run(spark, tables_dir, "extremes", pipelines.start_extremes_report)


def stream_late_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write landed lines arriving more than 31 days after their flight date."""
    return _run(spark, tables_dir, "late_lines", pipelines.start_late_lines, _appended)


def stream_file_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per drop file: lines, header lines, data lines and first and last arrival."""
    return _run(spark, tables_dir, "file_arrivals", pipelines.start_file_arrivals)


def stream_daily_on_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each carrier's on-schedule probability per landing day, once the day is closed."""
    return _run(spark, tables_dir, "daily_on_schedule", pipelines.start_daily_on_schedule, _appended)
