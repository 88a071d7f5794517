"""Ready-to-run jobs over a folder of tables.

Each job takes a session and a folder holding the tables as
``<folder>/<table>.parquet`` (``ontime_rows``, ``ontime_lines``,
``carrier_codes``, ``airport_codes``) and returns a DataFrame.  Jobs whose
purpose is to save something (the flights table, reports, quarantined rows)
write it under the session's work folder, replacing the previous run, and
return what they wrote.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.columns import int32_or_null
from tarmac.operators import approx, cancellations, delays, lookup, network, prediction, punctuality, quality, rotations, taxi
from tarmac.operators.cleaning import clean_flights as clean_rows
from tarmac.operators.cleaning import flight_view
from tarmac.plans import issues, merging, reports, trends
from tarmac.plans.tables import read_flights_table, write_flights_table
from tarmac.session import stable_dir
from tarmac.sources.archives import read_archive_rows
from tarmac.sources.lines import lines_as_archive_rows, read_landed_lines
from tarmac.sources.lines import parse_flight_lines as parse_lines
from tarmac.sources.lookups import read_airport_codes, read_carrier_codes
from tarmac.sources.sinks import save_report, save_reports, save_table, write_text_lines, write_text_reports

DEFAULT_YEARS = (1996, 1997, 1998)


def table_path(tables_dir: str, name: str) -> str:
    """Where a table lives in a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _rows(spark: SparkSession, tables_dir: str, years: Iterable[int] | None = None) -> DataFrame:
    return read_archive_rows(spark, table_path(tables_dir, "ontime_rows"), years)


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_landed_lines(spark, table_path(tables_dir, "ontime_lines"))


def _flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flight_view(_rows(spark, tables_dir))


def _out(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Output folder of a job over ``tables_dir``: fixed per input, so a rerun
    replaces it, and distinct per input, so runs over other inputs do not."""
    tag = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:10]
    return stable_dir(spark, f"{name}/{tag}")


def _saved(spark: SparkSession, tables_dir: str, df: DataFrame, name: str) -> DataFrame:
    path = _out(spark, tables_dir, f"reports/{name}")
    save_report(df, path)
    return spark.read.parquet(path)


# ---- cleaning and parsing -------------------------------------------------

def clean_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type the archive rows and write the flights table (replacing any earlier one)."""
    path = _out(spark, tables_dir, "tables/flights")
    write_flights_table(clean_rows(_rows(spark, tables_dir)), path)
    return read_flights_table(spark, path)


def parse_flight_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed raw lines split into the 29 text fields, header lines dropped, resent lines kept."""
    return parse_lines(read_landed_lines(spark, table_path(tables_dir, "ontime_lines")))


def merge_landed_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write a table of archived flights, each replaced by the newest line landed for it."""
    path = _out(spark, tables_dir, "tables/merged_flights")
    merging.write_merged_table(_rows(spark, tables_dir), _lines(spark, tables_dir), path)
    return merging.read_merged_table(spark, path)


# ---- punctuality ----------------------------------------------------------

def carrier_on_schedule_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each carrier's probability of arriving at most 10 minutes late, over measured arrivals."""
    return punctuality.on_schedule_probability(_flights(spark, tables_dir))


def carrier_delay_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each carrier's share of flights at least 10 minutes late on arrival or departure."""
    return punctuality.delay_probability(_flights(spark, tables_dir))


def flight_punctuality_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each flight flagged on schedule (documented rule) and delayed (as-coded rule)."""
    f = _flights(spark, tables_dir)
    return f.select("flight_year", "carrier", "arr_delay", "dep_delay",
                    punctuality.on_schedule_expr().alias("on_schedule"),
                    punctuality.delayed_expr().alias("delayed"))


def punctuality_definition_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per carrier, how far the documented and as-coded punctuality rules disagree."""
    return punctuality.punctuality_gap(_flights(spark, tables_dir))


def on_schedule_threshold_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per carrier, the share of measured arrivals within 0, 5, ..., 60 minutes of schedule."""
    return punctuality.threshold_curve(_flights(spark, tables_dir))


def on_schedule_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each carrier's on-schedule probability per flight year."""
    return trends.on_schedule_by_year(_flights(spark, tables_dir))


def on_schedule_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each carrier's on-schedule probability per year and month."""
    return trends.on_schedule_by_month(_flights(spark, tables_dir))


def day_of_week_on_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each carrier's on-schedule probability per day of the week (1 Monday to 7 Sunday)."""
    return trends.day_of_week_on_schedule(_flights(spark, tables_dir))


def departure_hour_on_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """On-schedule probability of all flights per scheduled departure hour."""
    return trends.departure_hour_on_schedule(_flights(spark, tables_dir))


def delay_probability_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each carrier's as-coded delay probability per flight year."""
    return trends.delay_probability_by_year(_flights(spark, tables_dir))


def route_on_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """On-schedule probability per carrier, origin and destination."""
    return trends.route_on_schedule(_flights(spark, tables_dir))


def carrier_extremes_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three most and least punctual carriers within each flight year."""
    return trends.carrier_extremes_by_year(_flights(spark, tables_dir))


def carrier_rank_change_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each carrier's yearly punctuality rank and its change from the year before."""
    return trends.carrier_rank_change_by_year(_flights(spark, tables_dir))


def archive_on_schedule_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each carrier's on-schedule probability per archive file next to its all-archive probability."""
    return trends.archive_on_schedule_drift(_flights(spark, tables_dir))


def cumulative_on_schedule_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each carrier's on-schedule probability over all flights up to each year."""
    return trends.cumulative_on_schedule_by_year(_flights(spark, tables_dir))


# ---- taxi times -----------------------------------------------------------

def airport_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two rows per flight: its origin with taxi-out and its destination with taxi-in."""
    moves = taxi.airport_movements(_flights(spark, tables_dir), taxi.DOCUMENTED)
    return moves.select("flight_year", "carrier", "role", "airport", "taxi_minutes")


def airport_avg_taxi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each airport's mean taxi time over measured movements, in and out pooled."""
    return taxi.avg_taxi(_flights(spark, tables_dir))


def airport_avg_taxi_as_coded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each airport's taxi total and mean under the as-coded rule (reversed pairing, all movements)."""
    return taxi.avg_taxi_as_coded(_flights(spark, tables_dir))


def airport_taxi_in_out(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each airport's mean taxi-out as origin and mean taxi-in as destination, kept apart."""
    return taxi.taxi_in_out(_flights(spark, tables_dir))


def taxi_pairing_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per airport, the documented mean taxi time, the as-coded one and their difference."""
    return taxi.taxi_pairing_gap(_flights(spark, tables_dir))


def carrier_airport_taxi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pooled mean taxi time per carrier at each airport."""
    return taxi.carrier_airport_taxi(_flights(spark, tables_dir))


def airport_avg_taxi_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each airport's pooled mean taxi time per flight year."""
    return trends.airport_avg_taxi_by_year(_flights(spark, tables_dir))


def airport_extremes_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three airports with the longest and shortest mean taxi time within each year."""
    return trends.airport_extremes_by_year(_flights(spark, tables_dir))


def airport_traffic_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five busiest and five quietest airports by movements."""
    return trends.airport_traffic_extremes(_flights(spark, tables_dir))


# ---- cancellations --------------------------------------------------------

def cancellation_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counted cancellations per reason."""
    return cancellations.reason_counts(_flights(spark, tables_dir))


def label_cancellations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each counted cancelled flight with its code and reason."""
    rows = cancellations.counted_cancellations(_flights(spark, tables_dir))
    return rows.select("flight_year", "carrier", "origin", "cancellation_code", "reason")


def cancellation_reasons_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counted cancellations per flight year and reason."""
    return trends.cancellation_reasons_by_year(_flights(spark, tables_dir))


def top_cancellation_reason_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most common cancellation reason within each flight year."""
    return trends.top_cancellation_reason_by_year(_flights(spark, tables_dir))


def cancellation_reasons_by_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counted cancellations per carrier and reason."""
    return trends.cancellation_reasons_by_carrier(_flights(spark, tables_dir))


def cancellation_rate_by_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each carrier's flights that were cancelled, whatever the code."""
    return cancellations.cancellation_rate(_flights(spark, tables_dir))


def airport_cancellations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counted cancelled departures per origin airport and reason."""
    return trends.airport_cancellations(_flights(spark, tables_dir))


def cancellation_reason_monthly_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counted cancellations per year and month, one column per reason."""
    return cancellations.reason_monthly_pivot(_flights(spark, tables_dir))


def flights_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights, cancellations, measured arrivals and distinct carriers per flight year."""
    return trends.flights_per_year(_flights(spark, tables_dir))


# ---- reports --------------------------------------------------------------

def on_schedule_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the on-schedule report in its own folder and as a text file."""
    saved = _saved(spark, tables_dir, reports.on_schedule_report(_flights(spark, tables_dir)), "on_schedule")
    tagged = saved.select(F.lit(reports.ON_SCHEDULE).alias("report"), "side", "rank",
                          F.col("carrier").alias("key"), F.col("probability").alias("value"))
    lines = reports.text_report_lines(spark, tagged).where(F.col("report") == reports.ON_SCHEDULE)
    write_text_lines(lines, _out(spark, tables_dir, "reports/on_schedule_text"))
    return saved


def on_schedule_report_min_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """On-schedule extremes among carriers with at least 1000 measured arrivals."""
    return reports.on_schedule_report_min_flights(_flights(spark, tables_dir))


def taxi_report_min_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Taxi-time extremes among airports with at least 1000 measured movements."""
    return reports.taxi_report_min_movements(_flights(spark, tables_dir))


def cancellation_reason_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cancellation reason's count and share of all counted cancellations."""
    return cancellations.reason_shares(_flights(spark, tables_dir))


def delay_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the three carriers with the highest and lowest as-coded delay probability."""
    return _saved(spark, tables_dir, reports.delay_report(_flights(spark, tables_dir)), "delay")


def taxi_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the three airports with the longest and shortest mean taxi time."""
    return _saved(spark, tables_dir, reports.taxi_report(_flights(spark, tables_dir)), "taxi")


def taxi_report_as_coded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the taxi-time extremes under the as-coded rule."""
    return _saved(spark, tables_dir, reports.taxi_report_as_coded(_flights(spark, tables_dir)), "taxi_as_coded")


def top_cancellation_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the most common cancellation reason with its count."""
    return _saved(spark, tables_dir, reports.top_cancellation_reason(_flights(spark, tables_dir)), "cancellation")


def run_all_reports(spark: SparkSession, flights: DataFrame, out_root: str, report=None) -> DataFrame:
    """Answer the three questions in one job and save each answer in its own
    ``out_root/report=<name>`` folder; a rerun replaces all of them.

    ``report`` builds the reports from the flights (default
    :func:`tarmac.plans.reports.all_reports`)."""
    build = report or reports.all_reports
    answers = build(flights)
    save_reports(answers, out_root)
    saved = spark.read.schema(answers.schema).parquet(out_root)
    return saved.select(*reports.REPORT_COLUMNS)


def all_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer all three questions in one pass and save each answer in its own folder."""
    return run_all_reports(spark, _flights(spark, tables_dir), _out(spark, tables_dir, "reports/all"))


def yearly_reports(spark: SparkSession, tables_dir: str, years: Iterable[int] = DEFAULT_YEARS) -> DataFrame:
    """All three reports over the chosen yearly archives only."""
    flights = flight_view(_rows(spark, tables_dir, years))
    return reports.all_reports(flights)


def lines_all_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All three reports straight from landed raw lines."""
    rows = lines_as_archive_rows(read_landed_lines(spark, table_path(tables_dir, "ontime_lines")))
    return run_all_reports(spark, flight_view(rows), _out(spark, tables_dir, "reports/lines_all"))


def save_text_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each report as one text file (replacing the previous run) and
    return the written lines."""
    lines = reports.text_report_lines(spark, reports.all_reports(_flights(spark, tables_dir)))
    path = _out(spark, tables_dir, "reports/text_lines")
    save_table(lines, path)
    lines = spark.read.parquet(path)
    write_text_reports(lines, _out(spark, tables_dir, "reports/text"))
    return lines


def empty_report_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A notice for each of the three reports that has nothing to show."""
    return reports.empty_report_notices(spark, reports.all_reports(_flights(spark, tables_dir)))


def on_schedule_report_named(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The on-schedule report with each carrier's name from the carrier lookup."""
    report = reports.on_schedule_report(_flights(spark, tables_dir))
    carriers = read_carrier_codes(spark, table_path(tables_dir, "carrier_codes"))
    return lookup.attach_names(report, "carrier", carriers, "code", {"description": "description"})


def taxi_report_named(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The taxi report with each airport's name and city from the airport lookup."""
    report = reports.taxi_report(_flights(spark, tables_dir))
    airports = read_airport_codes(spark, table_path(tables_dir, "airport_codes"))
    return lookup.attach_names(report, "airport", airports, "iata", {"airport": "airport_name", "city": "city"})


# ---- data quality ---------------------------------------------------------

def flight_row_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per archive file: header, short, malformed, repeated and late row counts."""
    return quality.row_quality(_rows(spark, tables_dir))


def quarantine_bad_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write failing rows to the quarantine folder and return them."""
    path = _out(spark, tables_dir, "quarantine/ontime_rows")
    save_table(quality.quarantined_rows(_rows(spark, tables_dir)), path)
    return spark.read.parquet(path)


def duplicate_flight_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive rows occurring more than once, byte for byte, with their number of copies."""
    return quality.duplicate_rows(_rows(spark, tables_dir))


def late_archive_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows filed in an archive whose flight year differs from the archive's year."""
    return quality.late_rows(_flights(spark, tables_dir))


def unknown_carrier_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carrier codes flying in the archives that the carrier lookup does not list."""
    f = _flights(spark, tables_dir).where(F.col("carrier").isNotNull())
    counts = f.groupBy("carrier").agg(F.count(F.lit(1)).alias("n_flights"))
    carriers = read_carrier_codes(spark, table_path(tables_dir, "carrier_codes"))
    return lookup.unknown_codes(counts, "carrier", carriers, "code")


def unknown_airport_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airport codes used in the archives that the airport lookup does not list."""
    counts = taxi.movement_counts(_flights(spark, tables_dir))
    airports = read_airport_codes(spark, table_path(tables_dir, "airport_codes"))
    return lookup.unknown_codes(counts, "airport", airports, "iata")


# ---- approximate statistics -----------------------------------------------

def approx_taxi_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile taxi time per airport (quantile sketch)."""
    return approx.taxi_quantiles(_flights(spark, tables_dir))


def approx_median_arr_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median arrival delay per carrier and flight year (quantile sketch)."""
    return approx.median_arr_delay(_flights(spark, tables_dir))


def approx_distinct_tails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct aircraft per carrier, with flight counts."""
    return approx.distinct_tails(_flights(spark, tables_dir))


def approx_distinct_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct directed routes per carrier and flight year."""
    return approx.distinct_routes(_flights(spark, tables_dir))


# ---- delays, rotations and the network ------------------------------------

def delay_minutes_by_cause(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What makes each carrier's flights late: minutes by cause, and their share."""
    return delays.minutes_by_cause(_rows(spark, tables_dir))


def route_adjusted_punctuality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each carrier's on-schedule probability beside what all carriers achieve on its routes."""
    return delays.route_adjusted(_flights(spark, tables_dir))


def schedule_padding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes that carriers schedule beyond a route's usual duration, beside their punctuality."""
    return delays.schedule_padding(_flights(spark, tables_dir))


def airport_disruption_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each airport's departures cancelled or late, per day, beside the four weeks before."""
    return delays.disruption_days(_flights(spark, tables_dir))


def aircraft_rotations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each aircraft's flights with the one before, and whether they connect."""
    return rotations.aircraft_rotations(_flights(spark, tables_dir))


def missed_connections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often connections fail, per carrier and airport."""
    return rotations.missed_connections(_flights(spark, tables_dir))


def fewest_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fewest flights from each airport to every other, per flight year."""
    return network.fewest_legs(_flights(spark, tables_dir))


def alternative_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearby airports with flights to the destination of cancelled ones."""
    airports = read_airport_codes(spark, table_path(tables_dir, "airport_codes"))
    return network.alternative_airports(_flights(spark, tables_dir), airports)


def taxi_queue_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean taxi-out time by the number of aircraft already taxiing out."""
    return network.taxi_queue_effect(_flights(spark, tables_dir))


def monthly_punctuality_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every monthly issue of the carriers' on-schedule figures, as published."""
    path = _out(spark, tables_dir, "tables/punctuality_issues")
    issues.write_issues(_lines(spark, tables_dir), path)
    return issues.read_issues(spark, path)


def predict_on_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn from the archives how likely flights are on schedule, save the
    model, and score every landed flight."""
    model = _out(spark, tables_dir, "models/on_schedule")
    prediction.train(_rows(spark, tables_dir), model)
    scored = prediction.predict(parse_lines(_lines(spark, tables_dir)), model)
    return scored.select("line_id", (int32_or_null("arr_delay") <= punctuality.DEFAULT_MAX_DELAY).alias("on_schedule"), "p_on_schedule")
