"""Each job against its reference SQL run in DuckDB over the same tables."""

import datetime as dt
import math
import os

import duckdb
import pytest

from tarmac.plans import jobs
from tarmac.plans import reference_sql as sql
from tarmac.streaming import jobs as streams

CASES = {
    "clean_flights": (jobs.clean_flights, sql.CLEAN_FLIGHTS),
    "parse_flight_lines": (jobs.parse_flight_lines, sql.PARSE_FLIGHT_LINES),
    "carrier_on_schedule_probability": (jobs.carrier_on_schedule_probability, sql.CARRIER_ON_SCHEDULE_PROBABILITY),
    "carrier_delay_probability": (jobs.carrier_delay_probability, sql.CARRIER_DELAY_PROBABILITY),
    "airport_avg_taxi": (jobs.airport_avg_taxi, sql.AIRPORT_AVG_TAXI_SQL),
    "airport_avg_taxi_as_coded": (jobs.airport_avg_taxi_as_coded, sql.AIRPORT_AVG_TAXI_AS_CODED),
    "cancellation_reason_counts": (jobs.cancellation_reason_counts, sql.CANCELLATION_REASON_COUNTS),
    "airport_movements": (jobs.airport_movements, sql.AIRPORT_MOVEMENTS),
    "flight_punctuality_flags": (jobs.flight_punctuality_flags, sql.FLIGHT_PUNCTUALITY_FLAGS),
    "label_cancellations": (jobs.label_cancellations, sql.LABEL_CANCELLATIONS),
    "on_schedule_report": (jobs.on_schedule_report, sql.ON_SCHEDULE_REPORT),
    "delay_report": (jobs.delay_report, sql.DELAY_REPORT),
    "taxi_report": (jobs.taxi_report, sql.TAXI_REPORT),
    "taxi_report_as_coded": (jobs.taxi_report_as_coded, sql.TAXI_REPORT_AS_CODED),
    "top_cancellation_reason": (jobs.top_cancellation_reason, sql.TOP_CANCELLATION_REASON),
    "all_reports": (jobs.all_reports, sql.ALL_REPORTS),
    "yearly_reports": (jobs.yearly_reports, sql.YEARLY_REPORTS),
    "empty_report_notices": (jobs.empty_report_notices, sql.EMPTY_REPORT_NOTICES),
    "on_schedule_report_named": (jobs.on_schedule_report_named, sql.ON_SCHEDULE_REPORT_NAMED),
    "taxi_report_named": (jobs.taxi_report_named, sql.TAXI_REPORT_NAMED),
    "on_schedule_report_min_flights": (jobs.on_schedule_report_min_flights, sql.ON_SCHEDULE_REPORT_MIN_FLIGHTS),
    "taxi_pairing_gap": (jobs.taxi_pairing_gap, sql.TAXI_PAIRING_GAP),
    "punctuality_definition_gap": (jobs.punctuality_definition_gap, sql.PUNCTUALITY_DEFINITION_GAP),
    "flight_row_quality": (jobs.flight_row_quality, sql.FLIGHT_ROW_QUALITY),
    "quarantine_bad_rows": (jobs.quarantine_bad_rows, sql.QUARANTINE_BAD_ROWS),
    "duplicate_flight_rows": (jobs.duplicate_flight_rows, sql.DUPLICATE_FLIGHT_ROWS),
    "late_archive_rows": (jobs.late_archive_rows, sql.LATE_ARCHIVE_ROWS),
    "unknown_carrier_codes": (jobs.unknown_carrier_codes, sql.UNKNOWN_CARRIER_CODES),
    "unknown_airport_codes": (jobs.unknown_airport_codes, sql.UNKNOWN_AIRPORT_CODES),
    "lines_all_reports": (jobs.lines_all_reports, sql.LINES_ALL_REPORTS),
    "day_of_week_on_schedule": (jobs.day_of_week_on_schedule, sql.DAY_OF_WEEK_ON_SCHEDULE),
    "departure_hour_on_schedule": (jobs.departure_hour_on_schedule, sql.DEPARTURE_HOUR_ON_SCHEDULE),
    "cancellation_reason_monthly_pivot": (jobs.cancellation_reason_monthly_pivot,
                                          sql.CANCELLATION_REASON_MONTHLY_PIVOT),
    "flights_per_year": (jobs.flights_per_year, sql.FLIGHTS_PER_YEAR),
    "carrier_airport_taxi": (jobs.carrier_airport_taxi, sql.CARRIER_AIRPORT_TAXI),
    "on_schedule_by_year": (jobs.on_schedule_by_year, sql.ON_SCHEDULE_BY_YEAR),
    "on_schedule_by_month": (jobs.on_schedule_by_month, sql.ON_SCHEDULE_BY_MONTH),
    "delay_probability_by_year": (jobs.delay_probability_by_year, sql.DELAY_PROBABILITY_BY_YEAR),
    "airport_avg_taxi_by_year": (jobs.airport_avg_taxi_by_year, sql.AIRPORT_AVG_TAXI_BY_YEAR),
    "cancellation_reasons_by_year": (jobs.cancellation_reasons_by_year, sql.CANCELLATION_REASONS_BY_YEAR),
    "top_cancellation_reason_by_year": (jobs.top_cancellation_reason_by_year, sql.TOP_CANCELLATION_REASON_BY_YEAR),
    "cancellation_reasons_by_carrier": (jobs.cancellation_reasons_by_carrier, sql.CANCELLATION_REASONS_BY_CARRIER),
    "cancellation_rate_by_carrier": (jobs.cancellation_rate_by_carrier, sql.CANCELLATION_RATE_BY_CARRIER),
    "airport_cancellations": (jobs.airport_cancellations, sql.AIRPORT_CANCELLATIONS),
    "route_on_schedule": (jobs.route_on_schedule, sql.ROUTE_ON_SCHEDULE),
    "airport_taxi_in_out": (jobs.airport_taxi_in_out, sql.AIRPORT_TAXI_IN_OUT),
    "airport_traffic_extremes": (jobs.airport_traffic_extremes, sql.AIRPORT_TRAFFIC_EXTREMES),
    "carrier_extremes_by_year": (jobs.carrier_extremes_by_year, sql.CARRIER_EXTREMES_BY_YEAR),
    "airport_extremes_by_year": (jobs.airport_extremes_by_year, sql.AIRPORT_EXTREMES_BY_YEAR),
    "carrier_rank_change_by_year": (jobs.carrier_rank_change_by_year, sql.CARRIER_RANK_CHANGE_BY_YEAR),
    "cumulative_on_schedule_by_year": (jobs.cumulative_on_schedule_by_year, sql.CUMULATIVE_ON_SCHEDULE_BY_YEAR),
    "on_schedule_threshold_curve": (jobs.on_schedule_threshold_curve, sql.ON_SCHEDULE_THRESHOLD_CURVE),
    "taxi_report_min_movements": (jobs.taxi_report_min_movements, sql.TAXI_REPORT_MIN_MOVEMENTS),
    "cancellation_reason_shares": (jobs.cancellation_reason_shares, sql.CANCELLATION_REASON_SHARES),
    "archive_on_schedule_drift": (jobs.archive_on_schedule_drift, sql.ARCHIVE_ON_SCHEDULE_DRIFT),
    "delay_minutes_by_cause": (jobs.delay_minutes_by_cause, sql.DELAY_MINUTES_BY_CAUSE),
    "route_adjusted_punctuality": (jobs.route_adjusted_punctuality, sql.ROUTE_ADJUSTED_PUNCTUALITY),
    "schedule_padding": (jobs.schedule_padding, sql.SCHEDULE_PADDING),
    "airport_disruption_days": (jobs.airport_disruption_days, sql.AIRPORT_DISRUPTION_DAYS),
    "aircraft_rotations": (jobs.aircraft_rotations, sql.AIRCRAFT_ROTATIONS),
    "missed_connections": (jobs.missed_connections, sql.MISSED_CONNECTIONS),
    "alternative_airports": (jobs.alternative_airports, sql.ALTERNATIVE_AIRPORTS),
    "taxi_queue_effect": (jobs.taxi_queue_effect, sql.TAXI_QUEUE_EFFECT),
    "monthly_punctuality_issues": (jobs.monthly_punctuality_issues, sql.MONTHLY_PUNCTUALITY_ISSUES),
    "merge_landed_flights": (jobs.merge_landed_flights, sql.MERGE_LANDED_FLIGHTS),
    "stream_ingest_lines": (streams.stream_ingest_lines, sql.STREAM_INGEST_LINES),
    "stream_on_schedule": (streams.stream_on_schedule, sql.STREAM_ON_SCHEDULE),
    "stream_taxi_averages": (streams.stream_taxi_averages, sql.STREAM_TAXI_AVERAGES),
    "stream_cancellation_reasons": (streams.stream_cancellation_reasons, sql.STREAM_CANCELLATION_REASONS),
    "stream_extremes_report": (streams.stream_extremes_report, sql.STREAM_EXTREMES_REPORT),
    "stream_late_lines": (streams.stream_late_lines, sql.STREAM_LATE_LINES),
    "stream_file_arrivals": (streams.stream_file_arrivals, sql.STREAM_FILE_ARRIVALS),
    "stream_daily_on_schedule": (streams.stream_daily_on_schedule, sql.STREAM_DAILY_ON_SCHEDULE),
}

TABLES = ["ontime_rows", "ontime_lines", "carrier_codes", "airport_codes"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.12g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def _duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_dir.rstrip("/")), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, folder, name):
    compare(spark, folder, *CASES[name])


def test_fewest_legs_match_reference_sql(spark, data_dir):
    """The smallest tables: larger ones give millions of pairs."""
    compare(spark, os.path.join(data_dir, "sf0.001"), jobs.fewest_legs, sql.FEWEST_LEGS)


def compare(spark, folder, job, query):
    got = job(spark, folder)
    rel = _duck(folder).sql(query)
    assert got.columns == rel.columns
    spark_rows = _sorted([tuple(_norm(v) for v in r) for r in got.collect()])
    duck_rows = _sorted([tuple(_norm(v) for v in r) for r in rel.fetchall()])
    assert spark_rows == duck_rows
