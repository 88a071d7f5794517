"""Streaming jobs over the landing folder of raw flight lines.

Every job reads the landing folder with the file stream source, parses lines
with the same stateless expressions as the batch path, and keeps its
progress in a checkpoint folder, so a stopped job resumes where it left off:

* ``start_flights_ingest`` appends typed flights to a Parquet table through
  the file sink, whose commit log makes each line land exactly once even
  when a batch is retried after a failure or restart;
* ``start_running_*`` keep an aggregate in the state store (complete mode:
  the keys are carriers, airports or reasons, a bounded set) and write the
  current result as a whole each micro-batch, beside the last one, so readers
  (``current_result``) always find a whole result;
* ``start_late_lines`` appends lines that land over 31 days after the flight;
* ``start_daily_on_schedule`` appends each landing day's figures once, when
  the day is closed to late lines;
* ``start_file_arrivals`` keeps per-file line counts and arrival times.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarmac.functions.columns import (
    blank_to_null,
    cancellation_code_text,
    cancelled_flag,
    int32_or_null,
)
from tarmac.functions.csvline import clean_line, fields_from_array, split_csv_line
from tarmac.operators.cancellations import reason_counts
from tarmac.operators.punctuality import on_schedule_expr, on_schedule_probability
from tarmac.operators.ranking import extremes
from tarmac.operators.taxi import avg_taxi
from tarmac.sources.lines import parsed_lines_with_arrival, read_landed_lines_stream
from tarmac.sources.sinks import remove_written, save_table

LATE_AFTER_DAYS = 31

# Drop files span a month, and resent lines follow within hours.
DAILY_LATENESS = "32 days"

STREAM_FLIGHT_COLUMNS = [
    "line_id", "file_name", "flight_year", "month", "carrier", "origin", "dest",
    "arr_delay", "dep_delay", "taxi_in", "taxi_out", "cancelled", "cancellation_code",
]


def typed_line_flights(lines: DataFrame) -> DataFrame:
    """Landed lines (batch or stream) as typed flights keyed by ``line_id``."""
    p = parsed_lines_with_arrival(lines)
    return p.select(
        "line_id", "file_name",
        int32_or_null("year").alias("flight_year"),
        int32_or_null("month").alias("month"),
        blank_to_null("unique_carrier").alias("carrier"),
        blank_to_null("origin").alias("origin"),
        blank_to_null("dest").alias("dest"),
        int32_or_null("arr_delay").alias("arr_delay"),
        int32_or_null("dep_delay").alias("dep_delay"),
        int32_or_null("taxi_in").alias("taxi_in"),
        int32_or_null("taxi_out").alias("taxi_out"),
        cancelled_flag("cancelled").alias("cancelled"),
        cancellation_code_text("cancellation_code").alias("cancellation_code"),
    )


def late_lines(lines: DataFrame, after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """``line_id, file_name, flight_date, received_at, days_late`` for lines
    landing more than ``after_days`` whole days after the flight date.

    Lines whose date is missing or not a real calendar date are skipped.
    """
    p = parsed_lines_with_arrival(lines)
    y, m, d = int32_or_null("year"), int32_or_null("month"), int32_or_null("day_of_month")
    text = F.when(y.between(1, 9999) & m.isNotNull() & d.isNotNull(),
                  F.format_string("%04d-%02d-%02d", y, m, d))
    dated = p.select("line_id", "file_name", F.try_to_date(text, "yyyy-MM-dd").alias("flight_date"),
                     "received_at")
    days = F.datediff(F.col("received_at").cast("date"), "flight_date")
    return (dated.where(F.col("flight_date").isNotNull()).withColumn("days_late", days)
            .where(F.col("days_late") > after_days))


def file_arrivals(lines: DataFrame) -> DataFrame:
    """Per drop file: lines, header lines, data lines, first and last arrival."""
    text = F.regexp_replace(F.col("line"), "^\ufeff", "")
    header = text.startswith("Year,") | (text == F.lit("Year"))
    return (lines.groupBy("file_name")
            .agg(F.count(F.lit(1)).alias("n_lines"), F.count_if(header).alias("n_header"),
                 F.min("received_at").alias("first_received"), F.max("received_at").alias("last_received"))
            .select("file_name", "n_lines", "n_header", (F.col("n_lines") - F.col("n_header")).alias("n_data"),
                    "first_received", "last_received"))


SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


@contextmanager
def _starting_with(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Apply session settings only while a query starts.

    A streaming query copies the session's settings when it starts, and
    records its state layout (state partitions, state store provider) in its
    checkpoint, so these settings stay with the query across restarts while
    the session keeps its own.
    """
    previous = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


# Each micro-batch commits every state partition, and a query's checkpoint
# keeps their number for good.  A few hold all carriers, airports or reasons;
# state that grows with the number of files gets more.
STATE_PARTITIONS = 8
GROWING_STATE_PARTITIONS = 64


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def start_flights_ingest(spark: SparkSession, landing: str, table_path: str, checkpoint: str,
                         available_now: bool = False, interval: str = "1 minute",
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append typed flights from newly landed lines to a Parquet table, exactly once."""
    flights = typed_line_flights(read_landed_lines_stream(spark, landing, max_files_per_trigger))
    writer = (flights.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", table_path))
    return _trigger(writer, available_now, interval).start()


BATCH_FOLDER = "batch="


def current_result(spark: SparkSession, out_path: str) -> DataFrame:
    """The last whole result that a running report has written to ``out_path``."""
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{out_path}/{BATCH_FOLDER}*/_SUCCESS")
    done = [(mark.getModificationTime(), int(mark.getPath().getParent().getName().removeprefix(BATCH_FOLDER)))
            for mark in marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks) or []]
    if not done:
        raise FileNotFoundError(f"no result yet in {out_path}")
    return spark.read.parquet(f"{out_path}/{BATCH_FOLDER}{max(done)[1]}")


def _start_rewriting(result: DataFrame, out_path: str, checkpoint: str, available_now: bool, interval: str,
                     finish: Callable[[DataFrame], DataFrame] | None = None,
                     single_file: bool = False, state_partitions: int = STATE_PARTITIONS,
                     settings: dict[str, str] | None = None) -> StreamingQuery:
    """Keep ``result`` (a streaming aggregate) current under ``out_path``.

    Each micro-batch receives the complete current result and writes it to a
    folder of its own, ``batch=<number>``; :func:`current_result` reads the
    last whole one.  The result before it stays for readers that have opened
    it, and older ones of this run are removed.  Only a bounded result (a
    ranked report) is written as a single file.
    """
    written: list[str] = []

    def save(out: DataFrame, epoch_id: int) -> None:
        path = f"{out_path}/{BATCH_FOLDER}{epoch_id}"
        save_table(out.coalesce(1) if single_file else out, path)
        written.append(path)
        if len(written) > 2:
            remove_written(out.sparkSession, written.pop(0))

    def write(batch: DataFrame, epoch_id: int) -> None:
        if finish is None:
            save(batch, epoch_id)
            return
        # ``finish`` reads the batch more than once (both ends of a ranking);
        # keep the bounded batch so the stateful aggregation runs once.
        batch.persist()
        try:
            save(finish(batch), epoch_id)
        finally:
            batch.unpersist()

    writer = (result.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(write))
    spark = result.sparkSession
    conf = {SHUFFLE_PARTITIONS_KEY: str(state_partitions), **(settings or {})}
    with _starting_with(spark, conf):
        return _trigger(writer, available_now, interval).start()


def start_running_on_schedule(spark: SparkSession, landing: str, out_path: str, checkpoint: str,
                              available_now: bool = False, interval: str = "1 minute",
                              state_partitions: int = STATE_PARTITIONS) -> StreamingQuery:
    flights = typed_line_flights(read_landed_lines_stream(spark, landing))
    return _start_rewriting(on_schedule_probability(flights), out_path, checkpoint, available_now, interval,
                            state_partitions=state_partitions)


def start_running_taxi(spark: SparkSession, landing: str, out_path: str, checkpoint: str,
                       available_now: bool = False, interval: str = "1 minute",
                       state_partitions: int = STATE_PARTITIONS) -> StreamingQuery:
    flights = typed_line_flights(read_landed_lines_stream(spark, landing))
    return _start_rewriting(avg_taxi(flights), out_path, checkpoint, available_now, interval,
                            state_partitions=state_partitions)


def start_running_cancellations(spark: SparkSession, landing: str, out_path: str, checkpoint: str,
                                available_now: bool = False, interval: str = "1 minute",
                                state_partitions: int = STATE_PARTITIONS) -> StreamingQuery:
    flights = typed_line_flights(read_landed_lines_stream(spark, landing))
    return _start_rewriting(reason_counts(flights), out_path, checkpoint, available_now, interval,
                            state_partitions=state_partitions)


def start_extremes_report(spark: SparkSession, landing: str, out_path: str, checkpoint: str, k: int = 3,
                          available_now: bool = False, interval: str = "1 minute",
                          state_partitions: int = STATE_PARTITIONS) -> StreamingQuery:
    """Rewrite the on-schedule extremes each micro-batch from the running
    per-carrier counts (ranking runs on the bounded carrier aggregate)."""
    flights = typed_line_flights(read_landed_lines_stream(spark, landing))
    return _start_rewriting(on_schedule_probability(flights), out_path, checkpoint, available_now, interval,
                            finish=lambda b: extremes(b, "carrier", "probability", k), single_file=True,
                            state_partitions=state_partitions)


def start_late_lines(spark: SparkSession, landing: str, out_path: str, checkpoint: str,
                     available_now: bool = False, interval: str = "1 minute") -> StreamingQuery:
    late = late_lines(read_landed_lines_stream(spark, landing))
    writer = (late.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", out_path))
    return _trigger(writer, available_now, interval).start()


def daily_on_schedule(lines: DataFrame, lateness: str) -> DataFrame:
    """On-schedule probability per carrier and day of landing, for lines that
    land at most ``lateness`` behind the newest one.

    Every line moves the clock, headers and unmeasured ones included.  Filters
    on lines or groups would be applied before the clock sees them, so lines
    that don't count are told apart within the aggregate.  Local times are
    taken as UTC, so days end at their own midnight in any session time zone.
    """
    at = F.make_timestamp(*[F.extract(F.lit(part), "received_at") for part in ("YEAR", "MONTH", "DAY", "HOUR", "MINUTE", "SECOND")], F.lit("UTC"))
    counts = F.col("carrier").isNotNull() & F.col("arr_delay").isNotNull()
    split = lines.withColumn("at", at).withWatermark("at", lateness).select(
        "at", split_csv_line(clean_line("line")).alias("_fields"))
    named = split.select("at", *fields_from_array(F.col("_fields")))
    typed = named.select("at", blank_to_null("unique_carrier").alias("carrier"), int32_or_null("arr_delay").alias("arr_delay"))
    return (typed.groupBy(F.window("at", "1 day").alias("day"), "carrier")
            .agg(F.count_if(counts & on_schedule_expr()).alias("n_on_schedule"), F.count_if(counts).alias("n_measured"))
            .where("n_measured > 0")
            .select("carrier", F.date_from_unix_date((F.unix_seconds("day.start") / 86400).cast("int")).alias("landing_day"), "n_on_schedule", "n_measured",
                    (F.col("n_on_schedule") / F.col("n_measured")).alias("probability")))


def start_daily_on_schedule(spark: SparkSession, landing: str, out_path: str, checkpoint: str,
                            available_now: bool = False, interval: str = "1 minute",
                            state_partitions: int = STATE_PARTITIONS, lateness: str = DAILY_LATENESS,
                            max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append each landing day's figures once, after the day has closed.

    State holds the carriers of the days still open.  Files must land in the
    order of their lines' arrival, give or take ``lateness``.
    """
    daily = daily_on_schedule(read_landed_lines_stream(spark, landing, max_files_per_trigger), lateness)
    writer = (daily.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", out_path))
    with _starting_with(spark, {SHUFFLE_PARTITIONS_KEY: str(state_partitions)}):
        return _trigger(writer, available_now, interval).start()


STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_file_arrivals(spark: SparkSession, landing: str, out_path: str, checkpoint: str,
                        available_now: bool = False, interval: str = "1 minute",
                        state_partitions: int = GROWING_STATE_PARTITIONS) -> StreamingQuery:
    """Per-file counts grow with the number of drop files, so this query keeps
    its state in RocksDB (off the heap) unless the session names a provider.

    The provider is recorded in the query's checkpoint when it starts, so it
    is set only around ``start`` and the session's own setting is restored.
    """
    arrivals = file_arrivals(read_landed_lines_stream(spark, landing))
    settings = {} if spark.conf.get(STATE_PROVIDER_KEY, None) else {STATE_PROVIDER_KEY: ROCKSDB_PROVIDER}
    return _start_rewriting(arrivals, out_path, checkpoint, available_now, interval, settings=settings,
                            state_partitions=state_partitions)
