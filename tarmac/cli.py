"""Command-line entry points.

    python -m tarmac reports  --rows ROWS --out OUT [--years 1996 1997] [--text]
    python -m tarmac reports  --lines LINES --out OUT
    python -m tarmac reports  --csv ARCHIVE_DIR --years 2007 2008 --out OUT
    python -m tarmac reports  --table FLIGHTS --years 2007 --out OUT
    python -m tarmac import   --csv ARCHIVE_DIR --years 2007 2008 --rows ROWS
    python -m tarmac clean    --rows ROWS --table TABLE
    python -m tarmac load     --rows ROWS --table TABLE --year 2004
    python -m tarmac quarantine --rows ROWS --out OUT
    python -m tarmac ingest   --landing DIR --table TABLE --checkpoint DIR [--once]
    python -m tarmac watch REPORT --landing DIR --out OUT --checkpoint DIR [--once]

``reports`` answers the three questions in one job and saves each answer in
its own ``OUT/reports/report=<name>`` folder, replacing the previous run;
with ``--text`` it also writes one text file per report under
``OUT/text/report=<name>``.
Any failing step raises, so the command exits non-zero and later steps do
not run.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def _session() -> SparkSession:
    return SparkSession.builder.appName("tarmac").getOrCreate()


def _reports(args) -> None:
    from tarmac.operators.cleaning import flight_view
    from pyspark.sql import functions as F

    from tarmac.plans.jobs import run_all_reports
    from tarmac.plans.tables import read_flights_table
    from tarmac.sources.archives import archive_file_name
    from tarmac.plans.reports import AS_CODED_HEADINGS, SECTION_HEADINGS, all_reports, text_report_lines
    from tarmac.sources.archives import read_archive_rows, scan_yearly_archives
    from tarmac.sources.lines import lines_as_archive_rows, read_landed_lines
    from tarmac.sources.sinks import write_text_reports

    spark = _session()
    if args.table:
        # The typed table is partitioned by archive: chosen years prune whole folders.
        flights = read_flights_table(spark, args.table)
        if args.years:
            flights = flights.where(F.col("src_file").isin([archive_file_name(y) for y in args.years]))
    else:
        if args.rows:
            rows = read_archive_rows(spark, args.rows, args.years)
        elif args.lines:
            rows = lines_as_archive_rows(read_landed_lines(spark, args.lines))
        else:
            if not args.years:
                raise SystemExit("--csv needs --years")
            rows = scan_yearly_archives(spark, args.csv, args.years)
        flights = flight_view(rows)
    out = args.out.rstrip("/")
    saved = run_all_reports(spark, flights, f"{out}/reports",
                            report=lambda f: all_reports(f, include_as_coded=args.as_coded))
    if args.text:
        headings = {**SECTION_HEADINGS, **AS_CODED_HEADINGS} if args.as_coded else SECTION_HEADINGS
        write_text_reports(text_report_lines(spark, saved, headings), f"{out}/text")
    saved.orderBy("report", "side", "rank").show(truncate=False)


def _import(args) -> None:
    from tarmac.sources.archives import import_archives, scan_yearly_archives

    import_archives(scan_yearly_archives(_session(), args.csv, args.years), args.rows)


def _clean(args) -> None:
    from tarmac.operators.cleaning import clean_flights
    from tarmac.plans.tables import write_flights_table
    from tarmac.sources.archives import read_archive_rows

    spark = _session()
    write_flights_table(clean_flights(read_archive_rows(spark, args.rows)), args.table)


def _load(args) -> None:
    from tarmac.plans.tables import load_archive

    load_archive(_session(), args.rows, args.table, args.year)


def _merge(args) -> None:
    from tarmac.plans.merging import land_lines, write_merged_table
    from tarmac.sources.archives import read_archive_rows
    from tarmac.sources.lines import read_landed_lines

    spark = _session()
    lines = read_landed_lines(spark, args.lines)
    if args.rows:
        write_merged_table(read_archive_rows(spark, args.rows), lines, args.table)
    else:
        land_lines(spark, lines, args.table)


def _train(args) -> None:
    from tarmac.operators.prediction import train
    from tarmac.sources.archives import read_archive_rows

    train(read_archive_rows(_session(), args.rows), args.model)


def _predict(args) -> None:
    from tarmac.operators.prediction import predict
    from tarmac.sources.lines import parse_flight_lines, read_landed_lines
    from tarmac.sources.sinks import save_table

    lines = parse_flight_lines(read_landed_lines(_session(), args.lines))
    save_table(predict(lines, args.model).select("line_id", "p_on_schedule"), args.out)


def _quarantine(args) -> None:
    from tarmac.operators.quality import quarantined_rows
    from tarmac.sources.archives import read_archive_rows
    from tarmac.sources.sinks import save_table

    spark = _session()
    save_table(quarantined_rows(read_archive_rows(spark, args.rows)), args.out)


def _ingest(args) -> None:
    from tarmac.streaming.pipelines import start_flights_ingest

    query = start_flights_ingest(_session(), args.landing, args.table, args.checkpoint,
                                 available_now=args.once, interval=args.interval)
    query.awaitTermination()


WATCHES = {
    "on-schedule": "start_running_on_schedule",
    "taxi": "start_running_taxi",
    "cancellations": "start_running_cancellations",
    "extremes": "start_extremes_report",
    "late-lines": "start_late_lines",
    "daily": "start_daily_on_schedule",
    "file-arrivals": "start_file_arrivals",
}


def _watch(args) -> None:
    from tarmac.streaming import pipelines

    start = getattr(pipelines, WATCHES[args.report])
    query = start(_session(), args.landing, args.out, args.checkpoint, available_now=args.once, interval=args.interval)
    query.awaitTermination()


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="tarmac", description=__doc__.split("\n\n")[0])
    sub = p.add_subparsers(dest="command", required=True)

    r = sub.add_parser("reports", help="answer the three questions and save the reports")
    src = r.add_mutually_exclusive_group(required=True)
    src.add_argument("--rows", help="archive rows table (Parquet)")
    src.add_argument("--lines", help="landed raw lines table (Parquet)")
    src.add_argument("--csv", help="folder of <year>.csv.bz2 archives")
    src.add_argument("--table", help="typed flights table written by clean or load")
    r.add_argument("--years", type=int, nargs="*", help="only these yearly archives")
    r.add_argument("--out", required=True)
    r.add_argument("--text", action="store_true", help="also write one text file per report")
    r.add_argument("--as-coded", action="store_true",
                   help="also rank the as-coded delay and taxi reports in the same pass")
    r.set_defaults(func=_reports)

    im = sub.add_parser("import", help="store yearly CSV archives as the archive rows table")
    im.add_argument("--csv", required=True)
    im.add_argument("--years", type=int, nargs="+", required=True)
    im.add_argument("--rows", required=True)
    im.set_defaults(func=_import)

    c = sub.add_parser("clean", help="write the typed flights table")
    c.add_argument("--rows", required=True)
    c.add_argument("--table", required=True)
    c.set_defaults(func=_clean)

    ld = sub.add_parser("load", help="load (or reload) one yearly archive into the flights table")
    ld.add_argument("--rows", required=True)
    ld.add_argument("--table", required=True)
    ld.add_argument("--year", type=int, required=True)
    ld.set_defaults(func=_load)

    m = sub.add_parser("merge", help="merge landed lines into a flights table, the newest record of a flight winning")
    m.add_argument("--lines", required=True)
    m.add_argument("--table", required=True)
    m.add_argument("--rows", help="start the table anew from these archive rows")
    m.set_defaults(func=_merge)

    t = sub.add_parser("train", help="learn from the archives how likely flights are on schedule")
    t.add_argument("--rows", required=True)
    t.add_argument("--model", required=True)
    t.set_defaults(func=_train)

    pr = sub.add_parser("predict", help="score landed flights with a trained model")
    pr.add_argument("--lines", required=True)
    pr.add_argument("--model", required=True)
    pr.add_argument("--out", required=True)
    pr.set_defaults(func=_predict)

    q = sub.add_parser("quarantine", help="write rows that fail validation")
    q.add_argument("--rows", required=True)
    q.add_argument("--out", required=True)
    q.set_defaults(func=_quarantine)

    i = sub.add_parser("ingest", help="stream landed lines into the flights table")
    i.add_argument("--landing", required=True)
    i.add_argument("--table", required=True)
    i.add_argument("--checkpoint", required=True)
    i.add_argument("--once", action="store_true", help="process what has landed, then stop")
    i.add_argument("--interval", default="1 minute")
    i.set_defaults(func=_ingest)

    w = sub.add_parser("watch", help="keep a report over landed lines current")
    w.add_argument("report", choices=list(WATCHES))
    w.add_argument("--landing", required=True)
    w.add_argument("--out", required=True)
    w.add_argument("--checkpoint", required=True)
    w.add_argument("--once", action="store_true", help="process what has landed, then stop")
    w.add_argument("--interval", default="1 minute")
    w.set_defaults(func=_watch)

    args = p.parse_args(argv)
    args.func(args)


if __name__ == "__main__":
    main(sys.argv[1:])
