"""Approximate statistics against exact brute force, and data-quality checks
on small rows built here."""

import math
import os
from collections import Counter

from pyspark.sql import functions as F

from tarmac.operators import approx, quality
from tarmac.operators.cleaning import flight_view
from tarmac.operators.taxi import airport_movements
from tests.conftest import raw_rows


def _rows_dir(data_dir):
    return os.path.join(data_dir, "sf0.01", "ontime_rows.parquet")


def test_quantiles_within_rank_tolerance(spark, data_dir):
    flights = flight_view(spark.read.parquet(_rows_dir(data_dir)))
    got = {r.airport: r for r in approx.taxi_quantiles(flights).collect()}
    moves = (airport_movements(flights, keep=()).where("airport IS NOT NULL AND taxi_minutes IS NOT NULL")
             .groupBy("airport").agg(F.sort_array(F.collect_list("taxi_minutes")).alias("xs")).collect())
    assert len(moves) == len(got)
    for m in moves:
        xs, n = m.xs, len(m.xs)
        r = got[m.airport]
        assert r.n_measured == n
        for q, v in ((0.5, r.median_minutes), (0.9, r.p90_minutes)):
            target = math.ceil(q * n)
            ok = [i + 1 for i, x in enumerate(xs) if x == v]
            assert any(abs(i - target) <= 0.01 * n for i in ok), (m.airport, q)


def test_distinct_counts_within_five_percent(spark, data_dir):
    flights = flight_view(spark.read.parquet(_rows_dir(data_dir)))
    exact = (flights.where("carrier IS NOT NULL")
             .withColumn("t", F.when(~F.col("tail_num").isin("", "NA", "0"), F.col("tail_num")))
             .groupBy("carrier").agg(F.count_distinct("t").alias("exact"), F.count(F.lit(1)).alias("n")))
    got = {r.carrier: r for r in approx.distinct_tails(flights).collect()}
    for r in exact.collect():
        assert got[r.carrier].n_flights == r.n
        assert abs(got[r.carrier].n_tails - r.exact) <= 0.05 * r.exact
    routes = {(r.carrier, r.flight_year): r.n_routes for r in approx.distinct_routes(flights).collect()}
    exact_routes = (flights.where("carrier IS NOT NULL AND flight_year IS NOT NULL AND origin IS NOT NULL "
                                  "AND dest IS NOT NULL")
                    .groupBy("carrier", "flight_year").agg(F.count_distinct("origin", "dest").alias("e")))
    for r in exact_routes.collect():
        assert abs(routes[(r.carrier, r.flight_year)] - r.e) <= 0.05 * r.e


def _quality_rows(spark):
    """Rows made up for the test: a header, copies, a bad measure, a bad flag,
    a late row and short rows."""
    good = {"unique_carrier": "QK", "arr_delay": "5", "dep_delay": "0", "taxi_in": "3", "taxi_out": "7",
            "cancelled": "0", "origin": "AAA", "dest": "BBB"}
    return raw_rows(spark, [
        {"year": "Year"},
        good, good,
        dict(good, arr_delay="5.0"),
        dict(good, unique_carrier="", cancelled="true"),
        dict(good, cancelled="true"),
        dict(good, year="2007"),
        dict(good, late_aircraft_delay=None),
        dict(good, unique_carrier="", late_aircraft_delay=None),
    ])


def test_row_quality_counts(spark):
    got = quality.row_quality(_quality_rows(spark)).collect()
    assert [tuple(r) for r in got] == [("2008.csv.bz2", 9, 1, 2, 1, 1, 1)]


def test_quarantine_gives_first_reason(spark):
    got = Counter(r.reason for r in quality.quarantined_rows(_quality_rows(spark)).collect())
    assert got == {"short": 2, "bad_measure": 1, "no_carrier": 1, "bad_flag": 1}
    assert quality.passing_rows(_quality_rows(spark)).count() == 3


def test_duplicates_compare_nulls_as_equal(spark):
    rows = raw_rows(spark, [{"late_aircraft_delay": None}] * 3 + [{"unique_carrier": "QK"}])
    got = quality.duplicate_rows(rows).collect()
    assert len(got) == 1 and got[0].copies == 3
