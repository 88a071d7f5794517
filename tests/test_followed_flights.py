"""Flights followed from one to the next, causes, the network, issues and
predictions, on small made-up tables with answers worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tarmac.functions.csvline import RAW_FIELDS
from tarmac.operators import delays, network, prediction, rotations
from tarmac.operators.cleaning import flight_view
from tarmac.plans import issues
from tarmac.sources.lines import LINES_SCHEMA
from tests.conftest import raw_rows
from tests.test_worked_answers import check


def flights(spark, columns, rows):
    names = columns.split()
    return flight_view(raw_rows(spark, [dict(zip(names, row)) for row in rows]))


def test_rotations_cross_months_and_count_repeats_once(spark):
    table = flights(spark, "tail_num month day_of_month crs_dep_time unique_carrier flight_num origin dest arr_delay cancelled", [
        ("N1", "1", "31", "900", "A", "1", "X", "Y", "4", "0"),
        ("N1", "1", "31", "900", "A", "1", "X", "Y", "4", "0"),
        ("N1", "1", "31", "1000", "A", "2", "Y", "Z", "NA", "0"),
        ("N1", "1", "31", "1100", "A", "3", "Z", "X", "9", "1"),
        ("N1", "4", "1", "5", "A", "4", "X", "", "0", "0"),
        ("N1", "4", "2", "5", "A", "5", "X", "Y", "0", "0"),
        ("N2", "4", "2", "5", "A", "6", "X", "Y", "0", "0"),
        ("N2", "2", "30", "5", "A", "7", "X", "Y", "0", "0"),
        ("0", "4", "2", "5", "A", "8", "X", "Y", "0", "0"),
        ("N2", "4", "2", "NA", "A", "9", "X", "Y", "0", "0"),
    ])
    check(rotations.aircraft_rotations(table), "flight_num prev_dest prev_arr_delay connects", [
        ("1", None, None, None), ("2", "Y", 4, True), ("4", "Z", None, False), ("5", None, 0, None), ("6", None, None, None)])


def test_connections_over_midnight(spark):
    table = flights(spark, "day_of_month month crs_dep_time crs_arr_time unique_carrier origin dest arr_delay dep_delay", [
        ("1", "5", "2200", "2350", "A", "X", "Y", "0", "0"),
        ("1", "5", "2230", "10", "A", "Z", "Y", "45", "0"),
        ("2", "5", "20", "100", "A", "Y", "X", "0", "0"),      # 30 minutes after the first, 10 after the second
        ("2", "5", "50", "200", "A", "Y", "X", "0", "4"),      # 60 and 40: the second is missed
        ("2", "5", "150", "300", "A", "Y", "X", "0", "-20"),   # 120 and 100
        ("2", "5", "151", "300", "A", "Y", "X", "0", "0"),     # 121 and 101
        ("2", "5", "55", "300", "B", "Y", "X", "0", "0"),
        ("2", "5", "60", "300", "A", "Y", "X", "0", "0"),
    ])
    check(rotations.missed_connections(table), "carrier airport n_connections n_missed probability", [("A", "Y", 6, 1, 1 / 6)])


def test_repeated_flights_connect_each_with_each(spark):
    """Three copies arrive and four leave; flights that lack a field don't connect."""
    arrival = ("A", "X", "Y", "800", "900", "20", "NA")
    departure = ("A", "Y", "Z", "930", "1100", "NA", "-15")
    odd = [(None, *departure[1:]), ("", *departure[1:]), ("A", "Y", None, *departure[3:]), ("A", "Y", "Z", "960", *departure[4:]),
           (*departure[:6], None), (*departure[:4], "", *departure[5:])]
    rows = [arrival] * 3 + [departure] * 4 + [(*departure[:6], "0")] + odd
    table = flights(spark, "unique_carrier origin dest crs_dep_time crs_arr_time arr_delay dep_delay month day_of_month",
                    [(*row, "5", "1") for row in rows])
    check(rotations.missed_connections(table), "carrier airport n_connections n_missed probability", [("A", "Y", 15, 12, 0.8)])


def test_causes_share_a_carriers_minutes(spark):
    rows = raw_rows(spark, [
        {"unique_carrier": "A", "carrier_delay": "10", "weather_delay": "0", "nas_delay": "30"},
        {"unique_carrier": "A", "carrier_delay": "20", "nas_delay": " 7", "security_delay": "-3"},
        {"unique_carrier": "", "carrier_delay": "20"}, {"unique_carrier": "B", "late_aircraft_delay": "+5"}])
    check(delays.minutes_by_cause(rows), "carrier cause n_flights total_minutes share",
          [("A", "carrier", 2, 30, 0.5), ("A", "NAS", 1, 30, 0.5), ("B", "late aircraft", 1, 5, 1.0)])


def test_expected_punctuality_follows_the_routes(spark):
    table = flights(spark, "unique_carrier origin dest arr_delay", [
        ("A", "X", "Y", "0"), ("A", "X", "Y", "11"), ("B", "X", "Y", "0"), ("B", "X", "Y", "10"), ("B", "Y", "X", "50"), ("C", "Y", "Z", "50")])
    check(delays.route_adjusted(table), "carrier n_measured probability expected",
          [("A", 2, 0.5, 0.75), ("B", 3, 2 / 3, 0.5), ("C", 1, 0.0, 0.0)])


def test_fewest_legs(spark):
    table = flights(spark, "year origin dest cancelled", [
        ("2004", "A", "B", "0"), ("2004", "B", "C", "0"), ("2004", "C", "A", "0"), ("2004", "C", "D", "0"), ("2004", "A", "D", "1"),
        ("2004", "A", "A", "0"), ("2005", "A", "D", "0")])
    check(network.fewest_legs(table), "flight_year origin dest legs", [
        (2004, "A", "B", 1), (2004, "B", "C", 1), (2004, "C", "A", 1), (2004, "C", "D", 1), (2004, "A", "C", 2), (2004, "B", "A", 2),
        (2004, "B", "D", 2), (2004, "C", "B", 2), (2004, "A", "D", 3), (2005, "A", "D", 1)])
    assert network.fewest_legs(table.where("false")).count() == 0


def test_nearby_airports_have_no_seam(spark):
    """Pairs across the date line and at a pole; a degree is 111.2 km."""
    places = [("E", 0.0, 179.8), ("W", 0.0, -179.8), ("N", 89.7, 0.0), ("P", 89.7, 180.0), ("F", 1.0, 179.8), ("bad", 91.0, 0.0), ("none", None, 0.0)]
    airports = spark.createDataFrame([(i, i, None, None, "", lat, lon) for i, lat, lon in places],
                                     "iata STRING, airport STRING, city STRING, state STRING, country STRING, lat DOUBLE, lon DOUBLE")
    near = {(r.airport, r.alternative): round(r.distance_km, 1) for r in network.nearby_airports(airports).collect()}
    assert near == {("E", "W"): 44.5, ("W", "E"): 44.5, ("N", "P"): 66.7, ("P", "N"): 66.7}


def test_taxi_queue_over_midnight(spark):
    table = flights(spark, "month day_of_month crs_dep_time dep_delay origin taxi_out cancelled", [
        ("1", "1", "2355", "0", "X", "20", "0"), ("1", "2", "5", "0", "X", "10", "0"), ("1", "2", "5", "0", "X", "0", "0"),
        ("1", "2", "15", "0", "X", "3", "0"), ("1", "2", "0", "6", "Y", "3", "0"), ("1", "2", "0", "6", "X", "3", "1")])
    check(network.taxi_queue_effect(table), "airport n_ahead n_flights avg_taxi_out",
          [("X", 0, 2, 11.5), ("X", 1, 2, 5.0), ("Y", 0, 1, 3.0)])


def landed(spark, rows):
    """Lines of (id, month of landing, carrier, flight month, delay)."""
    out = []
    for line_id, landing, carrier, month, delay in rows:
        record = {name: "NA" for name in RAW_FIELDS} | {"year": "2004", "month": month, "unique_carrier": carrier, "arr_delay": delay}
        out.append((line_id, "f.csv", line_id, ",".join(record[name] for name in RAW_FIELDS), dt.datetime(2004, landing, 28, 23, 59)))
    return spark.createDataFrame(out, LINES_SCHEMA)


def test_issues_stay_as_published(spark, scratch):
    lines = landed(spark, [(1, 2, "A", "1", "0"), (2, 2, "A", "1", "20"), (3, 3, "A", "2", "0"), (4, 4, "A", "1", "0"),
                           (5, 4, "B", "13", "0"), (6, 12, "A", "1", "30")])
    at_once, by_month = f"{scratch}/all", f"{scratch}/monthly"
    issues.write_issues(lines, at_once)
    issues.write_issues(lines.where("false"), by_month)
    for month in (2, 3, 4, 3, 12, 12):
        issues.publish_issue(lines, by_month, dt.date(2004, month, 1))
    jan, feb = dt.date(2004, 1, 1), dt.date(2004, 2, 1)
    for path in (at_once, by_month):
        check(issues.read_issues(spark, path), "flight_month issue_month n_on_schedule n_measured probability previous_probability", [
            (jan, feb, 1, 2, 0.5, None), (feb, dt.date(2004, 3, 1), 1, 1, 1.0, None),
            (jan, dt.date(2004, 4, 1), 2, 3, 2 / 3, 0.5), (jan, dt.date(2004, 12, 1), 2, 4, 0.5, 2 / 3)])
    # A line that lands late in an old month changes no issue already out.
    issues.publish_issue(lines.unionByName(landed(spark, [(7, 2, "A", "1", "0")])), by_month, dt.date(2004, 12, 1))
    assert issues.read_issues(spark, by_month).where("issue_month < '2004-12-01'").count() == 3


def test_predictions_use_only_what_is_known_before(spark, scratch):
    rows = [{"unique_carrier": c, "crs_dep_time": "900", "arr_delay": "0" if i % 10 < on else "60", "origin": "X", "dest": "Y"}
            for c, on in (("A", 9), ("B", 4)) for i in range(400)]
    model = f"{scratch}/model"
    prediction.train(raw_rows(spark, rows), model)
    asked = raw_rows(spark, [{"unique_carrier": "A", "crs_dep_time": "930"}, {"unique_carrier": "B", "crs_dep_time": "930"},
                             {"unique_carrier": "A", "crs_dep_time": "930", "arr_delay": "99", "dep_delay": "99", "cancelled": "1"},
                             {"unique_carrier": None, "crs_dep_time": None, "origin": "new"}])
    p = [r.p_on_schedule for r in prediction.predict(asked, model).orderBy(F.monotonically_increasing_id()).collect()]
    assert p[0] == pytest.approx(0.9, abs=0.03) and p[1] == pytest.approx(0.4, abs=0.03)
    assert p[2] == p[0] and p[1] < p[3] < p[0]


def test_a_model_of_nothing_says_one_half(spark, scratch):
    rows = raw_rows(spark, [{"unique_carrier": "A"}])
    prediction.train(rows, f"{scratch}/model")
    assert prediction.predict(rows, f"{scratch}/model").first().p_on_schedule == 0.5
