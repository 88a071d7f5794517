"""Breakdowns and trends on a small table whose answers were worked out by hand.

The table is made up for the tests: three years with a gap, a tie, blank and
missing keys, one flight filed in an older archive, and cancellations with and
without a code.
"""

import pytest

from tarmac.operators import punctuality, quality, taxi
from tarmac.operators.cleaning import flight_view
from tarmac.plans import jobs, trends
from tests.conftest import raw_rows

COLUMNS = ["year", "month", "day_of_week", "crs_dep_time", "unique_carrier", "arr_delay", "dep_delay",
           "origin", "dest", "taxi_in", "taxi_out", "cancelled", "cancellation_code", "src_file"]
ROWS = [
    ("2005", "1", "1", "741", "A1", "5", "0", "JFK", "LAX", "4", "10", "0", "", "2005.csv.bz2"),
    ("2005", "1", "2", "800", "A1", "20", "0", "LAX", "JFK", "6", "12", "0", "", "2005.csv.bz2"),
    ("2005", "2", "1", "859", "B1", "0", "12", "JFK", "LAX", "5", "NA", "0", "", "2005.csv.bz2"),
    ("2006", "1", "7", "2400", "A1", "10", "10", "JFK", "LAX", "2", "20", "0", "", "2006.csv.bz2"),
    ("2006", "1", "8", "5", "B1", "11", "0", "LAX", "JFK", "3", "9", "0", "", "2006.csv.bz2"),
    ("2006", "3", "3", "NA", "", "1", "0", "", "JFK", "7", "8", "0", "", "2006.csv.bz2"),
    ("2008", "1", "1", "700", "A1", "NA", "NA", "JFK", "LAX", "NA", "NA", "1", "B", "2008.csv.bz2"),
    ("2008", "1", "1", "700", "B1", "-3", "0", "JFK", "ORD", "1", "2", "0", "", "2008.csv.bz2"),
    ("2008", "1", "1", "NA", "A1", "3", "0", "JFK", "LAX", "NA", "NA", "0", "", "2006.csv.bz2"),
    ("2008", "1", "NA", "NA", "B1", "NA", "NA", "LAX", "JFK", "NA", "NA", "1", "", "2008.csv.bz2"),
    ("NA", "1", "NA", "NA", "B1", "NA", "NA", "ORD", "", "NA", "NA", "1", "NA", "2008.csv.bz2"),
]


@pytest.fixture()
def raw(spark):
    return raw_rows(spark, [dict(zip(COLUMNS, row)) for row in ROWS])


@pytest.fixture()
def flights(raw):
    return flight_view(raw)


@pytest.fixture()
def tables(spark, raw, scratch):
    """A folder of tables whose lookups lack carrier B1 and airport ORD."""
    raw.write.parquet(f"{scratch}/ontime_rows.parquet")
    spark.createDataFrame([("A1", "Alpha Air")], "code STRING, description STRING").write.parquet(f"{scratch}/carrier_codes.parquet")
    spark.createDataFrame(
        [("JFK", "Kennedy", "New York", "NY", "USA", 40.6, -73.8), ("LAX", "Los Angeles Intl", None, "CA", "USA", 33.9, -118.4)],
        "iata STRING, airport STRING, city STRING, state STRING, country STRING, lat DOUBLE, lon DOUBLE",
    ).write.parquet(f"{scratch}/airport_codes.parquet")
    return scratch


def check(df, columns, expected):
    """The rows of some columns, in any order."""
    got = sorted((tuple(row) for row in df.select(*columns.split()).collect()), key=str)
    expected = sorted(expected, key=str)
    assert len(got) == len(expected)
    for row, wanted in zip(got, expected):
        assert row == tuple(pytest.approx(x) if isinstance(x, float) else x for x in wanted)


def test_rank_change_starts_anew_after_a_gap_year(flights):
    check(trends.carrier_rank_change_by_year(flights), "carrier flight_year rank prev_rank change", [
        ("A1", 2005, 2, None, None), ("B1", 2005, 1, None, None),
        ("A1", 2006, 1, 2, 1), ("B1", 2006, 2, 1, -1),
        ("A1", 2008, 1, None, None), ("B1", 2008, 2, None, None)])


def test_running_totals_by_year(flights):
    check(trends.cumulative_on_schedule_by_year(flights), "through_year carrier n_on_schedule n_measured", [
        (2005, "A1", 1, 2), (2005, "B1", 1, 1), (2006, "A1", 2, 3), (2006, "B1", 1, 2), (2008, "A1", 3, 4), (2008, "B1", 2, 3)])


def test_yearly_volumes(flights):
    check(trends.flights_per_year(flights), "flight_year n_flights n_cancelled n_measured n_carriers",
          [(2005, 3, 0, 3, 2), (2006, 3, 0, 3, 2), (2008, 4, 2, 2, 2)])


def test_breakdowns_by_day_hour_and_route(flights):
    check(trends.day_of_week_on_schedule(flights), "carrier day_of_week n_on_schedule n_measured",
          [("A1", 1, 2, 2), ("A1", 2, 0, 1), ("A1", 7, 1, 1), ("B1", 1, 2, 2)])
    check(trends.departure_hour_on_schedule(flights), "hour n_on_schedule n_measured", [(0, 0, 1), (7, 2, 2), (8, 1, 2)])
    check(trends.route_on_schedule(flights), "carrier origin dest n_on_schedule n_measured", [
        ("A1", "JFK", "LAX", 3, 3), ("A1", "LAX", "JFK", 0, 1),
        ("B1", "JFK", "LAX", 1, 1), ("B1", "JFK", "ORD", 1, 1), ("B1", "LAX", "JFK", 0, 1)])


def test_taxi_in_and_out_and_pairing(flights):
    check(taxi.taxi_in_out(flights), "airport n_out avg_taxi_out n_in avg_taxi_in",
          [("JFK", 3, 32 / 3, 3, 16 / 3), ("LAX", 2, 10.5, 3, 11 / 3), ("ORD", 0, None, 1, 1.0)])
    check(taxi.taxi_pairing_gap(flights), "airport documented as_coded diff",
          [("JFK", 8.0, 4.1, -3.9), ("LAX", 6.4, 4.875, -1.525), ("ORD", 1.0, 1.0, 0.0)])


def test_gap_between_punctuality_rules(flights):
    check(punctuality.punctuality_gap(flights), "carrier p_on_schedule p_delayed gap", [("A1", 0.75, 0.4, 0.15), ("B1", 2 / 3, 0.4, 1 / 15)])


def test_archives_with_late_rows_and_drift(flights):
    check(quality.late_rows(flights), "src_file flight_year n_rows", [("2006.csv.bz2", 2008, 1)])
    check(trends.archive_on_schedule_drift(flights), "src_file carrier n_on_schedule n_measured drift", [
        ("2005.csv.bz2", "A1", 1, 2, -0.25), ("2005.csv.bz2", "B1", 1, 1, 1 / 3),
        ("2006.csv.bz2", "A1", 2, 2, 0.25), ("2006.csv.bz2", "B1", 0, 1, -2 / 3), ("2008.csv.bz2", "B1", 1, 1, 1 / 3)])


def test_codes_and_names_from_the_lookups(spark, tables):
    check(jobs.unknown_carrier_codes(spark, tables), "carrier n_flights", [("B1", 5)])
    check(jobs.unknown_airport_codes(spark, tables), "airport n_movements", [("ORD", 2)])
    check(jobs.on_schedule_report_named(spark, tables), "side rank carrier description", [
        ("highest", 1, "A1", "Alpha Air"), ("highest", 2, "B1", None), ("lowest", 1, "B1", None), ("lowest", 2, "A1", "Alpha Air")])
    check(jobs.taxi_report_named(spark, tables).filter("side = 'highest'"), "rank airport airport_name city",
          [(1, "JFK", "Kennedy", "New York"), (2, "LAX", "Los Angeles Intl", None), (3, "ORD", None, None)])


def test_text_reports_hold_the_returned_lines(spark, tables):
    lines = jobs.save_text_reports(spark, tables).orderBy("report", "line_no").collect()
    written = spark.read.text(jobs._out(spark, tables, "reports/text")).collect()
    for report in ("on_schedule", "taxi", "cancellation"):
        expected = [row.line for row in lines if row.report == report]
        assert expected and [row.value for row in written if row.report == report] == expected
