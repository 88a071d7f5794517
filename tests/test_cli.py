"""The command-line workflow: three saved reports, replaced on rerun, and an
error (not a partial run) when a step fails."""

import glob
import os

import pytest

from tarmac.cli import main


def test_reports_command_saves_and_replaces(spark, data_dir, scratch):
    rows = os.path.join(data_dir, "sf0.001", "ontime_rows.parquet")
    out = os.path.join(scratch, "out")
    main(["reports", "--rows", rows, "--out", out, "--text"])
    first = spark.read.parquet(os.path.join(out, "reports")).count()
    main(["reports", "--rows", rows, "--out", out, "--text", "--years", "2004"])
    folders = sorted(os.path.basename(p) for p in glob.glob(os.path.join(out, "reports", "report=*")))
    assert folders == ["report=cancellation", "report=on_schedule", "report=taxi"]
    again = spark.read.parquet(os.path.join(out, "reports"))
    assert 0 < again.count() <= first
    texts = glob.glob(os.path.join(out, "text", "*", "part-*"))
    assert len(texts) == 3


def test_failing_step_raises(scratch):
    with pytest.raises(Exception):
        main(["reports", "--rows", os.path.join(scratch, "missing.parquet"), "--out", os.path.join(scratch, "o")])
    assert not os.path.exists(os.path.join(scratch, "o", "reports", "_SUCCESS"))


def test_load_command_is_idempotent(spark, data_dir, scratch):
    rows = os.path.join(data_dir, "sf0.001", "ontime_rows.parquet")
    table = os.path.join(scratch, "flights")
    for year in (1999, 2000, 1999):
        main(["load", "--rows", rows, "--table", table, "--year", str(year)])
    got = spark.read.parquet(table)
    want = spark.read.parquet(rows).where("src_file IN ('1999.csv.bz2', '2000.csv.bz2') AND year <> 'Year'")
    assert got.count() == want.count()


def test_reports_from_the_flights_table_equal_reports_from_rows(spark, data_dir, scratch):
    rows = os.path.join(data_dir, "sf0.001", "ontime_rows.parquet")
    table = os.path.join(scratch, "flights")
    main(["clean", "--rows", rows, "--table", table])
    main(["reports", "--table", table, "--years", "2003", "2004", "--out", os.path.join(scratch, "a")])
    main(["reports", "--rows", rows, "--years", "2003", "2004", "--out", os.path.join(scratch, "b")])
    a = spark.read.parquet(os.path.join(scratch, "a", "reports")).collect()
    b = spark.read.parquet(os.path.join(scratch, "b", "reports")).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b)) and len(a) > 0


def test_reports_from_landed_lines_and_ingest_once(spark, data_dir, scratch):
    lines = os.path.join(data_dir, "sf0.001", "ontime_lines.parquet")
    main(["reports", "--lines", lines, "--out", os.path.join(scratch, "out")])
    saved = spark.read.parquet(os.path.join(scratch, "out", "reports"))
    assert {r.report for r in saved.select("report").distinct().collect()} == {"on_schedule", "taxi", "cancellation"}
    table, ckpt = os.path.join(scratch, "flights"), os.path.join(scratch, "ckpt")
    main(["ingest", "--landing", lines, "--table", table, "--checkpoint", ckpt, "--once"])
    main(["ingest", "--landing", lines, "--table", table, "--checkpoint", ckpt, "--once"])
    from tarmac.sources.lines import parse_flight_lines, read_landed_lines
    assert spark.read.parquet(table).count() == parse_flight_lines(read_landed_lines(spark, lines)).count()


def test_reports_with_as_coded_variants(spark, data_dir, scratch):
    rows = os.path.join(data_dir, "sf0.001", "ontime_rows.parquet")
    out = os.path.join(scratch, "out")
    main(["reports", "--rows", rows, "--out", out, "--text", "--as-coded"])
    folders = sorted(os.path.basename(p) for p in glob.glob(os.path.join(out, "reports", "report=*")))
    assert folders == ["report=cancellation", "report=delay", "report=on_schedule", "report=taxi",
                       "report=taxi_as_coded"]
    assert len(glob.glob(os.path.join(out, "text", "*", "part-*"))) == 5
