"""Streams resume from their checkpoint: no line lost or doubled, running
measures include every landed file."""

import datetime as dt
import os

import pytest
from pyspark.errors import StreamingQueryException

from tarmac.sources.lines import LINES_SCHEMA
from tarmac.streaming import pipelines


# Landed lines below are made up for the tests.
def _data_line(carrier, arr_delay, taxi_in="3", taxi_out="9", cancelled="0", code="", day="5"):
    f = ["2004", "3", day, "5", "NA", "1200", "NA", "NA", carrier, "1", "N1", "NA", "NA", "NA",
         arr_delay, "0", "AAA", "BBB", "100", taxi_in, taxi_out, cancelled, code, "0",
         "NA", "NA", "NA", "NA", "NA"]
    return ",".join(f)


HEADER = "﻿Year,Month,DayofMonth,DayOfWeek"


def _land(spark, folder, name, start_id, lines, received):
    rows = [(start_id + i, name, i + 1, ln, received) for i, ln in enumerate(lines)]
    spark.createDataFrame(rows, LINES_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, name))


def test_ingest_resumes_exactly_once(spark, scratch):
    landing = os.path.join(scratch, "landing")
    out, ckpt = os.path.join(scratch, "flights"), os.path.join(scratch, "ckpt")
    t = dt.datetime(2004, 3, 6, 10, 0)
    _land(spark, landing, "2004_03_000001", 0, [HEADER, _data_line("QK", "5"), _data_line("QK", "20") + "\r"], t)
    q = pipelines.start_flights_ingest(spark, landing, out, ckpt, available_now=True)
    q.awaitTermination()
    assert spark.read.parquet(out).count() == 2
    # a restart with nothing new adds nothing
    q = pipelines.start_flights_ingest(spark, landing, out, ckpt, available_now=True)
    q.awaitTermination()
    assert spark.read.parquet(out).count() == 2
    # a resent line in a new file counts again
    _land(spark, landing, "2004_04_000002", 100, [HEADER, _data_line("QK", "5"), _data_line("ZZ", "NA")], t)
    q = pipelines.start_flights_ingest(spark, landing, out, ckpt, available_now=True)
    q.awaitTermination()
    got = spark.read.parquet(out)
    assert sorted(r.line_id for r in got.collect()) == [1, 2, 101, 102]
    assert got.where("line_id = 2").first().arr_delay == 20


def test_running_on_schedule_updates_after_restart(spark, scratch):
    landing = os.path.join(scratch, "landing")
    out, ckpt = os.path.join(scratch, "on_schedule"), os.path.join(scratch, "ckpt")
    t = dt.datetime(2004, 3, 6, 10, 0)
    _land(spark, landing, "f1", 0, [_data_line("QK", "5"), _data_line("QK", "20")], t)
    pipelines.start_running_on_schedule(spark, landing, out, ckpt, available_now=True).awaitTermination()
    assert [tuple(r) for r in pipelines.current_result(spark, out).collect()] == [("QK", 1, 2, 0.5)]
    _land(spark, landing, "f2", 10, [_data_line("QK", "-3"), _data_line("QK", "7")], t)
    pipelines.start_running_on_schedule(spark, landing, out, ckpt, available_now=True).awaitTermination()
    assert [tuple(r) for r in pipelines.current_result(spark, out).collect()] == [("QK", 3, 4, 0.75)]


def test_failed_batch_leaves_the_last_result(spark, scratch, monkeypatch):
    landing, out, ckpt = (os.path.join(scratch, x) for x in ("landing", "on_schedule", "ckpt"))
    t = dt.datetime(2004, 3, 6, 10, 0)
    _land(spark, landing, "f1", 0, [_data_line("QK", "5")], t)
    pipelines.start_running_on_schedule(spark, landing, out, ckpt, available_now=True).awaitTermination()
    states = [name for name in os.listdir(os.path.join(ckpt, "state", "0")) if name.isdigit()]
    assert len(states) == pipelines.STATE_PARTITIONS

    def broken(df, path):
        df.selectExpr("raise_error('disk full')").write.parquet(path)

    _land(spark, landing, "f2", 10, [_data_line("QK", "70")], t)
    with monkeypatch.context() as patch:
        patch.setattr(pipelines, "save_table", broken)
        with pytest.raises(StreamingQueryException):
            pipelines.start_running_on_schedule(spark, landing, out, ckpt, available_now=True).awaitTermination()
    assert [tuple(r) for r in pipelines.current_result(spark, out).collect()] == [("QK", 1, 1, 1.0)]
    pipelines.start_running_on_schedule(spark, landing, out, ckpt, available_now=True).awaitTermination()
    assert [tuple(r) for r in pipelines.current_result(spark, out).collect()] == [("QK", 1, 2, 0.5)]


def test_late_lines_and_file_arrivals(spark, scratch):
    landing = os.path.join(scratch, "landing")
    _land(spark, landing, "f1", 0,
          [HEADER, _data_line("QK", "5", day="5"), _data_line("QK", "5", day="31")],
          dt.datetime(2004, 4, 5, 0, 0, 1))
    late_out, late_ckpt = os.path.join(scratch, "late"), os.path.join(scratch, "late_ckpt")
    pipelines.start_late_lines(spark, landing, late_out, late_ckpt, available_now=True).awaitTermination()
    # March 5 to April 5 00:00:01 is 31 whole days: not late. March 31 is not a... real date check below.
    assert spark.read.parquet(late_out).count() == 0
    _land(spark, landing, "f2", 10, [_data_line("QK", "5", day="4"), _data_line("QK", "5", day="32")],
          dt.datetime(2004, 4, 5, 0, 0, 1))
    pipelines.start_late_lines(spark, landing, late_out, late_ckpt, available_now=True).awaitTermination()
    late = spark.read.parquet(late_out).collect()
    assert [(r.line_id, r.days_late, r.flight_date) for r in late] == [(10, 32, dt.date(2004, 3, 4))]
    arr_out, arr_ckpt = os.path.join(scratch, "arrivals"), os.path.join(scratch, "arr_ckpt")
    pipelines.start_file_arrivals(spark, landing, arr_out, arr_ckpt, available_now=True).awaitTermination()
    got = {r.file_name: (r.n_lines, r.n_header, r.n_data) for r in pipelines.current_result(spark, arr_out).collect()}
    assert got == {"f1": (3, 1, 2), "f2": (2, 0, 2)}


def test_running_taxi_and_reasons_resume_after_restart(spark, scratch):
    landing = os.path.join(scratch, "landing")
    t = dt.datetime(2004, 3, 6, 10, 0)
    _land(spark, landing, "f1", 0, [_data_line("QK", "5", taxi_in="4", taxi_out="10"),
                                    _data_line("QK", "NA", cancelled="1", code="B")], t)
    taxi_out, taxi_ckpt = os.path.join(scratch, "taxi"), os.path.join(scratch, "taxi_ckpt")
    why_out, why_ckpt = os.path.join(scratch, "why"), os.path.join(scratch, "why_ckpt")
    pipelines.start_running_taxi(spark, landing, taxi_out, taxi_ckpt, available_now=True).awaitTermination()
    pipelines.start_running_cancellations(spark, landing, why_out, why_ckpt, available_now=True).awaitTermination()
    _land(spark, landing, "f2", 10, [_data_line("QK", "5", taxi_in="6", taxi_out="NA"),
                                     _data_line("QK", "NA", cancelled="1", code="NA"),
                                     _data_line("QK", "NA", cancelled="1", code="")], t)
    pipelines.start_running_taxi(spark, landing, taxi_out, taxi_ckpt, available_now=True).awaitTermination()
    pipelines.start_running_cancellations(spark, landing, why_out, why_ckpt, available_now=True).awaitTermination()
    taxi = {r.airport: (r.total_minutes, r.n_measured) for r in pipelines.current_result(spark, taxi_out).collect()}
    # origin AAA: taxi-out 10, 9, 9, 9 (one NA unmeasured); dest BBB: taxi-in 4, 3, 6, 3, 3
    assert taxi["AAA"] == (37, 4) and taxi["BBB"] == (19, 5)
    why = {r.reason: r.n_cancelled for r in pipelines.current_result(spark, why_out).collect()}
    assert why == {"weather": 1, "no reason given": 1}


@pytest.mark.parametrize("files_at_once", [None, 1, 2])
def test_days_are_emitted_once_closed(spark, scratch, files_at_once):
    """However the files are cut into batches, and with a stop in between."""
    landing, out, ckpt = (os.path.join(scratch, x) for x in ("landing", "daily", "ckpt"))

    def run():
        pipelines.start_daily_on_schedule(spark, landing, out, ckpt, available_now=True, lateness="2 days",
                                          max_files_per_trigger=files_at_once).awaitTermination()
        rows = spark.read.parquet(out).orderBy("landing_day", "carrier").collect()
        return [(r.carrier, r.landing_day.day, r.n_on_schedule, r.n_measured) for r in rows]

    _land(spark, landing, "f1", 0, [HEADER, _data_line("QK", "5"), _data_line("", "5")], dt.datetime(2004, 3, 1, 23, 59, 59, 999999))
    _land(spark, landing, "f2", 10, [_data_line("QK", "20"), _data_line("ZZ", "NA")], dt.datetime(2004, 3, 3, 12))
    assert run() == []
    _land(spark, landing, "f3", 20, [_data_line("QK", "7")], dt.datetime(2004, 3, 1, 13))
    _land(spark, landing, "f4", 30, [_data_line("QK", "7")], dt.datetime(2004, 3, 3, 23, 59, 59, 999999))
    assert run() == []
    # A header alone moves the clock to the midnight that closes the first day.
    _land(spark, landing, "f5", 40, [HEADER], dt.datetime(2004, 3, 4))
    first = [("QK", 1, 2, 2)]
    assert run() == first
    assert run() == first
    _land(spark, landing, "f6", 50, [HEADER], dt.datetime(2004, 3, 9))
    assert run() == [*first, ("QK", 3, 1, 2)]
