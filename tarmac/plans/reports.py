"""The three questions, as ranked reports.

* on-schedule report: carriers most and least likely to arrive on schedule
  (documented rule); the delay report ranks the as-coded delay probability;
* taxi report: airports with the longest and shortest mean taxi time
  (documented pairing); the as-coded variant reverses the pairing and counts
  every movement;
* top cancellation reason: the most frequent reason and its count.

``all_reports`` answers all three from one scan and one shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.columns import reason_label
from tarmac.operators.cancellations import reason_counts
from tarmac.operators.punctuality import (
    DEFAULT_MAX_DELAY,
    DEFAULT_MIN_DELAY,
    delay_probability,
    delayed_expr,
    on_schedule_expr,
    on_schedule_probability,
)
from tarmac.operators.ranking import HIGHEST, LOWEST, extremes, top_one
from tarmac.operators.taxi import avg_taxi, avg_taxi_as_coded

ON_SCHEDULE = "on_schedule"
TAXI = "taxi"
CANCELLATION = "cancellation"
DELAY = "delay"
TAXI_AS_CODED = "taxi_as_coded"

# Messages for a report with nothing to show.
EMPTY_MESSAGES = [
    (ON_SCHEDULE, "There is no value that can be used, so no output."),
    (TAXI, "There is no value can be used, so no output."),
    (CANCELLATION, "The most common reason for flight cancellations does not exist."),
]

REPORT_COLUMNS = ["report", "side", "rank", "key", "value"]


def on_schedule_report(flights: DataFrame, k: int = 3, min_measured: int = 1) -> DataFrame:
    """``side, rank, carrier, probability`` (documented rule)."""
    probs = on_schedule_probability(flights)
    if min_measured > 1:
        probs = probs.where(F.col("n_measured") >= min_measured)
    return extremes(probs, "carrier", "probability", k)


def on_schedule_report_min_flights(flights: DataFrame, min_measured: int = 1000, k: int = 3) -> DataFrame:
    """Like :func:`on_schedule_report` among carriers with enough measured
    arrivals, keeping ``n_measured`` on each row."""
    probs = on_schedule_probability(flights).where(F.col("n_measured") >= min_measured)
    return extremes(probs, "carrier", "probability", k, extra=["n_measured"])


def taxi_report_min_movements(flights: DataFrame, min_measured: int = 1000, k: int = 3) -> DataFrame:
    """Taxi-time extremes among airports with at least ``min_measured``
    measured movements, keeping ``n_measured`` on each row.

    Small airports with a handful of movements otherwise fill both ends of
    the taxi report; this variant ranks only airports with a meaningful
    sample.  With ``min_measured=1`` it equals :func:`taxi_report`.
    """
    means = avg_taxi(flights).where(F.col("n_measured") >= min_measured)
    return extremes(means, "airport", "avg_minutes", k, extra=["n_measured"])


def delay_report(flights: DataFrame, k: int = 3) -> DataFrame:
    """``side, rank, carrier, probability`` of the as-coded delay test."""
    return extremes(delay_probability(flights), "carrier", "probability", k)


def taxi_report(flights: DataFrame, k: int = 3) -> DataFrame:
    """``side, rank, airport, avg_minutes`` (documented pairing)."""
    return extremes(avg_taxi(flights), "airport", "avg_minutes", k)


def taxi_report_as_coded(flights: DataFrame, k: int = 3) -> DataFrame:
    """``side, rank, airport, avg_minutes`` under the as-coded taxi rule."""
    return extremes(avg_taxi_as_coded(flights), "airport", "avg_minutes", k)


def top_cancellation_reason(flights: DataFrame) -> DataFrame:
    """``reason, n_cancelled``: one row, or none without a counted cancellation."""
    return top_one(reason_counts(flights), "reason", "n_cancelled")


def all_reports(flights: DataFrame, k: int = 3, max_delay: int = DEFAULT_MAX_DELAY,
                include_as_coded: bool = False, min_delay: int = DEFAULT_MIN_DELAY) -> DataFrame:
    """``report, side, rank, key, value`` for all three questions.

    Every flight emits keyed partial counts for each report it feeds — its
    carrier's measured arrival, its two airport movements and its counted
    cancellation — into one ``(report, key)`` aggregate.  The input is
    scanned once, partial sums are combined map-side, and one shuffle of
    partial sums carries all three reports.  Ranking then works on the
    aggregated keys only (carriers + airports + reasons).

    With ``include_as_coded`` the same pass also yields the as-coded delay
    report (``delay``) and taxi report (``taxi_as_coded``).
    """
    one = F.lit(1).cast("bigint")
    counted = F.col("cancelled") & F.col("cancellation_code").isNotNull()
    as_coded = []
    if include_as_coded:
        as_coded = [
            F.struct(F.lit(DELAY).alias("report"), F.col("carrier").alias("key"),
                     delayed_expr(min_delay).cast("bigint").alias("num")),
            F.struct(F.lit(TAXI_AS_CODED).alias("report"), F.col("origin").alias("key"),
                     F.col("taxi_in").cast("bigint").alias("num")),
            F.struct(F.lit(TAXI_AS_CODED).alias("report"), F.col("dest").alias("key"),
                     F.col("taxi_out").cast("bigint").alias("num")),
        ]
    contributions = F.array(
        F.struct(F.lit(ON_SCHEDULE).alias("report"),
                 F.when(F.col("arr_delay").isNotNull(), F.col("carrier")).alias("key"),
                 on_schedule_expr(max_delay).cast("bigint").alias("num")),
        F.struct(F.lit(TAXI).alias("report"), F.col("origin").alias("key"),
                 F.col("taxi_out").cast("bigint").alias("num")),
        F.struct(F.lit(TAXI).alias("report"), F.col("dest").alias("key"),
                 F.col("taxi_in").cast("bigint").alias("num")),
        F.struct(F.lit(CANCELLATION).alias("report"),
                 F.when(counted, reason_label("cancellation_code")).alias("key"),
                 one.alias("num")),
        *as_coded,
    )
    # The as-coded taxi rule counts unmeasured movements in the denominator.
    used = F.filter(contributions, lambda c: c["key"].isNotNull()
                    & (c["num"].isNotNull() | (c["report"] == F.lit(TAXI_AS_CODED))))
    totals = (flights.select(F.inline(used))
              .groupBy("report", "key")
              .agg(F.sum("num").alias("num"), F.count(F.lit(1)).alias("den")))
    metric = F.when(F.col("report") == F.lit(CANCELLATION), F.col("num").cast("double")) \
              .otherwise(F.col("num") / F.col("den"))
    scored = totals.select("report", "key", metric.alias("value")).where(F.col("value").isNotNull())
    hi = Window.partitionBy("report").orderBy(F.col("value").desc(), F.col("key").asc())
    lo = Window.partitionBy("report").orderBy(F.col("value").asc(), F.col("key").desc())
    limit = F.when(F.col("report") == F.lit(CANCELLATION), F.lit(1)).otherwise(F.lit(k))
    ranked = scored.select("report", "key", "value",
                           F.row_number().over(hi).alias("hi"), F.row_number().over(lo).alias("lo"))
    sides = F.array(
        F.struct(F.lit(HIGHEST).alias("side"), F.col("hi").alias("rank")),
        F.struct(F.lit(LOWEST).alias("side"), F.col("lo").alias("rank")),
    )
    kept = F.filter(sides, lambda s: (s["rank"] <= limit)
                    & ((s["side"] == F.lit(HIGHEST)) | (F.col("report") != F.lit(CANCELLATION))))
    return ranked.select("report", "key", "value", F.inline(kept)).select(*REPORT_COLUMNS)


def empty_report_notices(spark, reports: DataFrame) -> DataFrame:
    """``report, message`` for each of the three reports with no row."""
    notices = spark.createDataFrame(EMPTY_MESSAGES, "report STRING, message STRING")
    present = reports.select("report").distinct()
    return notices.join(present, "report", "left_anti")


def _fmt_value(report_col: str = "report") -> F.Column:
    """Counts print as integers; ratios as the shortest round-trip decimal
    (Spark's double-to-text cast: ``0.5``, ``2.0``, ``1.0E-4``)."""
    return F.when(F.col(report_col) == F.lit(CANCELLATION), F.col("value").cast("bigint").cast("string")) \
            .otherwise(F.col("value").cast("string"))


SECTION_HEADINGS = {
    (ON_SCHEDULE, HIGHEST): "Carriers most likely to arrive on schedule",
    (ON_SCHEDULE, LOWEST): "Carriers least likely to arrive on schedule",
    (TAXI, HIGHEST): "Airports with the longest average taxi time",
    (TAXI, LOWEST): "Airports with the shortest average taxi time",
    (CANCELLATION, HIGHEST): "Most common cancellation reason",
}

# Headings of the as-coded reports, written when they are requested.
AS_CODED_HEADINGS = {
    (DELAY, HIGHEST): "Carriers most often delayed by 10 minutes or more",
    (DELAY, LOWEST): "Carriers least often delayed by 10 minutes or more",
    (TAXI_AS_CODED, HIGHEST): "Airports with the longest taxi time per movement (as coded)",
    (TAXI_AS_CODED, LOWEST): "Airports with the shortest taxi time per movement (as coded)",
}


def text_report_lines(spark, reports: DataFrame, headings: dict | None = None) -> DataFrame:
    """``report, line_no, line``: each report as the lines of its text file.

    A heading opens each section (``highest`` then ``lowest``; one section for
    the cancellation report), then ``key<TAB>value`` per entry in rank order.
    Headings are written even when a report is empty.  Reports are bounded
    (2k + 1 ranked rows in all), so the line numbering window is tiny.
    """
    headings = SECTION_HEADINGS if headings is None else headings
    heads = spark.createDataFrame(
        [(r, s, 0 if s == HIGHEST else 1, h) for (r, s), h in headings.items()],
        "report STRING, side STRING, section INT, line STRING")
    entries = reports.select(
        "report", "side", F.when(F.col("side") == F.lit(HIGHEST), 0).otherwise(1).alias("section"),
        "rank", F.concat_ws("\t", F.col("key"), _fmt_value()).alias("line"))
    lines = heads.select("report", "side", "section", F.lit(0).alias("rank"), "line").unionByName(entries)
    w = Window.partitionBy("report").orderBy("section", "rank")
    return lines.select("report", F.row_number().over(w).alias("line_no"), "line")
