"""Reloads and reruns replace what was there, also with nothing."""

import datetime

import pytest
from pyspark.sql import functions as F

from tarmac.functions.csvline import split_csv_line
from tarmac.operators.approx import distinct_routes, distinct_tails
from tarmac.operators.cleaning import flight_view
from tarmac.operators.quality import duplicate_rows, row_quality
from tarmac.plans.jobs import run_all_reports
from tarmac.plans.tables import archive_names, load_archives, read_flights_table
from tarmac.streaming.pipelines import late_lines
from tests.conftest import raw_rows


def test_unpaired_quotes_split_from_the_left(spark):
    lines = {'a,b"x,c,d': ["a", 'b"x,c,d'], '"a,b",c,': ["a,b", "c", ""], ',"x""y"': ["", 'x"y'], '"': ['"'], "": [""], 'a,"b': ["a", '"b']}
    got = spark.createDataFrame([(line,) for line in lines], "line STRING").select("line", split_csv_line("line").alias("f")).collect()
    assert {r.line: r.f for r in got} == lines


@pytest.mark.parametrize("name", ["2008.csv.bz2", "2008:late = 100%.csv"])
def test_reload_without_flights_empties_the_archive(spark, scratch, name):
    raw_rows(spark, [{"src_file": "2007.csv.bz2", "year": "2007"}, {"src_file": name}, {"src_file": name}]).write.parquet(f"{scratch}/first")
    raw_rows(spark, [{"src_file": name, "year": "Year"}]).write.parquet(f"{scratch}/second")
    load_archives(spark, f"{scratch}/first", f"{scratch}/table", [2007, name])
    load_archives(spark, f"{scratch}/second", f"{scratch}/table", [name])
    left = read_flights_table(spark, f"{scratch}/table").select("src_file").collect()
    assert [r.src_file for r in left] == ["2007.csv.bz2"]


def test_archives_load_by_any_name(spark, scratch):
    raw_rows(spark, [{"src_file": "2007.csv.bz2"}, {"src_file": "late-2007.csv"}]).write.parquet(f"{scratch}/rows")
    names = archive_names(spark, f"{scratch}/rows")
    assert names == ["2007.csv.bz2", "late-2007.csv"]
    load_archives(spark, f"{scratch}/rows", f"{scratch}/table", names)
    assert read_flights_table(spark, f"{scratch}/table").count() == 2


def test_duplicates_tell_missing_from_empty(spark):
    rows = raw_rows(spark, [{"tail_num": None}, {"tail_num": ""}, {"tail_num": ""}, {"tail_num": "N1", "origin": None}])
    assert [(r.tail_num, r.copies) for r in duplicate_rows(rows).collect()] == [("", 2)]
    assert [r.n_repeated for r in row_quality(rows).collect()] == [1]


def test_duplicates_keep_control_characters(spark):
    """Made-up fields that hold the characters with which rows are packed."""
    odd = ["\x01", "\x02", "\x02p", "\x02m", "\x02n", "\x02\x01", "a\x01b", None, ""]
    rows = raw_rows(spark, [{"tail_num": a, "late_aircraft_delay": b} for a in odd for b in odd for _ in range(2)])
    got = duplicate_rows(rows).collect()
    assert {(r.tail_num, r.late_aircraft_delay) for r in got} == {(a, b) for a in odd for b in odd}
    assert len(got) == len(odd) ** 2 and {r.copies for r in got} == {2}


def test_reports_are_replaced_by_none(spark, edge_raw, scratch):
    flights = flight_view(edge_raw)
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        assert run_all_reports(spark, flights, f"{scratch}/out").count() > 0
        assert run_all_reports(spark, flights.filter("false"), f"{scratch}/out").count() == 0
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")


def test_late_days_ignore_the_time_zone(spark):
    line = "2004,11,2" + ",NA" * 26
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        lines = spark.createDataFrame([(1, "2004_12_000001.csv", 2, line, datetime.datetime(2004, 12, 4, 0, 30))],
                                      "line_id BIGINT, file_name STRING, line_no BIGINT, line STRING, received_at TIMESTAMP_NTZ")
        assert [r.days_late for r in late_lines(lines).collect()] == [32]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_distinct_counts_are_exact(spark):
    rows = [{"unique_carrier": "RX", "tail_num": f"N{i % 7}", "origin": f"A{i % 6:02d}", "dest": "BBB"} for i in range(60)]
    flights = flight_view(raw_rows(spark, rows + [{"unique_carrier": "RX", "tail_num": "0"}]))
    assert [tuple(r) for r in distinct_tails(flights).collect()] == [("RX", 61, 7)]
    assert [r.n_routes for r in distinct_routes(flights.filter(F.col("dest") == "BBB")).collect()] == [6]
