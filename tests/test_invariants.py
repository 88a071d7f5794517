"""Invariants over the sample tables: ratios are probabilities, movements
are two per flight, partitioning changes nothing, reports scan once."""

import os

import pytest
from pyspark.sql import functions as F

from tarmac.operators.cleaning import flight_view
from tarmac.operators.taxi import airport_movements
from tarmac.plans import jobs, reports
from tarmac.sources.archives import read_archive_rows


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.mark.parametrize("name,col", [
    ("carrier_on_schedule_probability", "probability"),
    ("carrier_delay_probability", "probability"),
    ("on_schedule_by_month", "probability"),
    ("route_on_schedule", "probability"),
    ("cancellation_rate_by_carrier", "rate"),
    ("on_schedule_threshold_curve", "share"),
    ("cumulative_on_schedule_by_year", "probability"),
])
def test_ratios_are_probabilities(spark, folder, name, col):
    df = getattr(jobs, name)(spark, folder)
    row = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi"), F.count(F.lit(1)).alias("n")).first()
    assert row.n > 0 and 0.0 <= row.lo <= row.hi <= 1.0


def test_movements_are_two_per_flight(spark, folder):
    flights = flight_view(read_archive_rows(spark, os.path.join(folder, "ontime_rows.parquet")))
    assert airport_movements(flights).count() == 2 * flights.count()


def test_threshold_curve_never_falls(spark, folder):
    curve = jobs.on_schedule_threshold_curve(spark, folder).collect()
    by_carrier = {}
    for r in sorted(curve, key=lambda r: (r.carrier, r.threshold)):
        by_carrier.setdefault(r.carrier, []).append(r.share)
    assert all(a <= b for shares in by_carrier.values() for a, b in zip(shares, shares[1:]))


def test_partitioning_changes_nothing(spark, folder):
    rows = read_archive_rows(spark, os.path.join(folder, "ontime_rows.parquet"))
    one = {tuple(r) for r in reports.all_reports(flight_view(rows.coalesce(1))).collect()}
    many = {tuple(r) for r in reports.all_reports(flight_view(rows.repartition(13))).collect()}
    assert one == many and len(one) == 13


@pytest.mark.parametrize("report", ["on_schedule_report", "delay_report", "taxi_report", "taxi_report_as_coded",
                                    "top_cancellation_reason"])
def test_core_reports_scan_once(spark, folder, report):
    flights = flight_view(read_archive_rows(spark, os.path.join(folder, "ontime_rows.parquet")))
    df = getattr(reports, report)(flights)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("FileScan parquet") == 1
    assert "Python" not in plan and "Join" not in plan


def test_min_sample_reports_with_threshold_one_equal_the_plain_reports(spark, folder):
    flights = flight_view(read_archive_rows(spark, os.path.join(folder, "ontime_rows.parquet")))
    plain = {tuple(r) for r in reports.on_schedule_report(flights).collect()}
    thresholded = reports.on_schedule_report_min_flights(flights, min_measured=1).drop("n_measured")
    assert {tuple(r) for r in thresholded.collect()} == plain
    plain_taxi = {tuple(r) for r in reports.taxi_report(flights).collect()}
    thresholded_taxi = reports.taxi_report_min_movements(flights, min_measured=1).drop("n_measured")
    assert {tuple(r) for r in thresholded_taxi.collect()} == plain_taxi
