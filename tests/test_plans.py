"""Plan shape: one scan per report, pruned columns, pushed filters, no
Python in the plan."""

import os
import re

import pytest

from tarmac.operators.cleaning import flight_view
from tarmac.operators.quality import duplicate_rows, row_quality
from tarmac.operators.rotations import missed_connections
from tarmac.plans import jobs
from tarmac.plans.reports import all_reports, on_schedule_report, taxi_report
from tarmac.sources.archives import read_archive_rows


def _plan(df):
    """The executed plan; after a run, only the final adaptive plan."""
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def _rows(spark, data_dir, years=None):
    return read_archive_rows(spark, os.path.join(data_dir, "sf0.01", "ontime_rows.parquet"), years)


def test_all_reports_scans_once_without_python(spark, data_dir):
    df = all_reports(flight_view(_rows(spark, data_dir)))
    df.collect()
    plan = _plan(df)
    assert plan.count("FileScan parquet") == 1
    assert "Python" not in plan and "BatchEval" not in plan and "ArrowEval" not in plan


def test_report_reads_only_needed_columns(spark, data_dir):
    df = on_schedule_report(flight_view(_rows(spark, data_dir)))
    df.collect()
    plan = _plan(df)
    assert "ReusedExchange" in plan
    read_schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "unique_carrier" in read_schema and "arr_delay" in read_schema
    assert "taxi_in" not in read_schema and "tail_num" not in read_schema


def test_taxi_report_partial_aggregation(spark, data_dir):
    df = taxi_report(flight_view(_rows(spark, data_dir)))
    physical = df._jdf.queryExecution().sparkPlan().toString()
    assert "partial_sum" in physical and "partial_count" in physical


def test_chosen_archives_reach_the_scan(spark, data_dir):
    df = jobs.yearly_reports(spark, os.path.join(data_dir, "sf0.01"), years=[1997])
    plan = _plan(df)
    assert "PushedFilters" in plan and "1997.csv.bz2" in plan


def test_repeated_rows_are_found_without_a_join(spark, data_dir):
    """One read and one shuffle of packed rows, however many of them repeat."""
    df = duplicate_rows(_rows(spark, data_dir))
    df.collect()
    plan = _plan(df)
    assert plan.count("FileScan parquet") == 1 and "Join" not in plan
    assert plan.count("Exchange hashpartitioning(row") == 1


def test_row_quality_joins_only_counts(spark, data_dir):
    df = row_quality(_rows(spark, data_dir))
    df.collect()
    joins = [line for line in _plan(df).splitlines() if "Join " in line]
    assert len(joins) == 1 and "src_file" in joins[0]


def test_row_quality_shuffles_digests(spark, data_dir):
    """Distinct rows are told apart by digests; no row is shuffled whole."""
    df = row_quality(_rows(spark, data_dir))
    df.collect()
    keys = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", _plan(df))
    assert sorted(re.sub(r"#\d+", "", key) for key in keys) == ["distinct_in", "distinct_in, digest", "src_file"]


def test_connections_work_out_dates_once(spark, data_dir):
    """No filter beside the scan repeats the long date expressions."""
    df = missed_connections(flight_view(_rows(spark, data_dir)))
    df.collect()
    plan = _plan(df)
    assert "make_date" in plan
    assert not [line for line in plan.splitlines() if "Filter " in line and "make_date" in line]


def _shuffle_keys(df):
    """The keys of each shuffle, without those read again."""
    df.collect()
    plan = "\n".join(line for line in _plan(df).splitlines() if "ReusedExchange" not in line)
    return sorted(re.sub(r"#\d+L?", "", key) for key in re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan))


@pytest.fixture()
def no_broadcast(spark):
    """Joins as they are made between large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_connections_shuffle_flights_once(spark, data_dir, no_broadcast):
    """Arrivals and departures go to their slots, and are counted and paired there."""
    df = missed_connections(flight_view(_rows(spark, data_dir)))
    assert _shuffle_keys(df) == ["carrier, airport", "carrier, airport, slot", "carrier, airport, slot"]
