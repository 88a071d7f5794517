"""Landed lines merged into the archived flights, in any order and again."""

import datetime as dt
from collections import Counter
from itertools import permutations

import pytest

from tarmac.functions.csvline import RAW_FIELDS
from tarmac.plans.merging import (
    archive_records,
    land_lines,
    landed_records,
    merge_records,
    read_merged_table,
    write_merged_table,
)
from tarmac.sources.lines import LINES_SCHEMA
from tests.conftest import raw_rows


# Flights and lines are made up for the tests.
def flight(num="1", delay="5", day="7", month="3", origin="AAA"):
    return {"year": "2004", "month": month, "day_of_month": day, "unique_carrier": "QK", "flight_num": num,
            "origin": origin, "dest": "BBB", "arr_delay": delay}


def line(line_id, hour, **fields):
    record = {name: "NA" for name in RAW_FIELDS} | flight(**fields)
    return line_id, "2004_03_000001.csv", line_id, ",".join(record[name] for name in RAW_FIELDS), dt.datetime(2004, 4, 1, hour)


ARCHIVED = [flight("1", "5"), flight("1", "5"), flight("2", "6"), flight("", "7"), flight("4", "8", month="4")]
PORTIONS = [
    [line(1, 1, num="1", delay="11"), line(2, 3, num="3", delay="12")],
    [line(3, 2, num="1", delay="13"), line(4, 2, num="1", delay="14"), line(5, 2, num="", delay="15")],
    [line(6, 1, num="3", delay="16"), line(7, 1, num="2", delay="17", day="07"),
     (8, "2004_03_000001.csv", 8, "Year,Month", dt.datetime(2004, 4, 9))],
]
# Flight 1 by its newest line and the larger id; 3 by the line received last.
# A day written differently and a missing number match nothing.
MERGED = [(None, "2", 6), (None, "", 7), (None, "4", 8), (2, "3", 12), (4, "1", 14), (5, "", 15), (7, "2", 17)]


def merged(spark, path):
    rows = read_merged_table(spark, path).select("line_id", "flight_num", "arr_delay").collect()
    return sorted((tuple(r) for r in rows), key=lambda r: r[2])


@pytest.fixture()
def archive(spark):
    return raw_rows(spark, [*ARCHIVED, {"year": "Year"}])


def lines(spark, portion):
    return spark.createDataFrame(portion, LINES_SCHEMA)


def test_all_lines_at_once(spark, archive, scratch):
    write_merged_table(archive, lines(spark, sum(PORTIONS, [])), f"{scratch}/t")
    assert merged(spark, f"{scratch}/t") == MERGED


@pytest.mark.parametrize("order", list(permutations(range(3)))[::2])
def test_portions_in_any_order_and_again(spark, archive, scratch, order):
    write_merged_table(archive, lines(spark, []), f"{scratch}/t")
    assert len(merged(spark, f"{scratch}/t")) == len(ARCHIVED)
    for i in [*order, order[0]]:
        land_lines(spark, lines(spark, PORTIONS[i]), f"{scratch}/t")
    assert merged(spark, f"{scratch}/t") == MERGED


def test_landing_nothing_leaves_the_table(spark, archive, scratch):
    write_merged_table(archive, lines(spark, []), f"{scratch}/t")
    land_lines(spark, lines(spark, []), f"{scratch}/t")
    assert len(merged(spark, f"{scratch}/t")) == len(ARCHIVED)


def test_records_without_identity_all_stay(spark, scratch):
    """Repeated and empty archived rows stay as often as they come, also beside lines that lack the same fields."""
    nobody = {name: None for name in RAW_FIELDS} | {"year": "2004", "arr_delay": "5"}
    archived = [flight("", "7")] * 3 + [nobody] * 2 + [flight("1", "5")] * 2
    landed = [line(1, 1, num="", delay="7"), line(2, 1, num="", delay="7"), line(3, 1, num="9", delay="8")]
    write_merged_table(raw_rows(spark, archived), lines(spark, landed), f"{scratch}/t")
    land_lines(spark, lines(spark, landed[:2]), f"{scratch}/t")
    found = merged(spark, f"{scratch}/t")
    assert Counter(found) == Counter([(None, "", 7)] * 3 + [(None, None, 5)] * 2 + [(None, "1", 5)] * 2 + [(1, "", 7), (2, "", 7), (3, "9", 8)])


def test_merging_shuffles_records_once(spark, archive):
    """The shuffle that lays records out by month also brings a flight's together."""
    df = merge_records(archive_records(archive), landed_records(lines(spark, PORTIONS[0])))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1 and "Exchange rangepartitioning(flight_month" in plan
    assert plan.count("Sort [") == 1 and "Join" not in plan
