"""Breakdowns and trends of the core measures over years, months, days,
hours, routes and carriers, plus rankings within each year."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators.cancellations import reason_counts
from tarmac.operators.punctuality import delay_probability, on_schedule_expr, on_schedule_probability
from tarmac.operators.ranking import extremes, top_one
from tarmac.operators.taxi import airport_movements, avg_taxi

def on_schedule_by_year(flights: DataFrame) -> DataFrame:
    return on_schedule_probability(flights, ["carrier", "flight_year"])


def on_schedule_by_month(flights: DataFrame) -> DataFrame:
    return on_schedule_probability(flights, ["carrier", "flight_year", "month"])


def day_of_week_on_schedule(flights: DataFrame) -> DataFrame:
    rows = flights.where(F.col("day_of_week").between(1, 7))
    return on_schedule_probability(rows, ["carrier", "day_of_week"])


def departure_hour_on_schedule(flights: DataFrame) -> DataFrame:
    """Per scheduled departure hour (``crs_dep_time div 100`` in 0..23), all carriers."""
    hour = F.floor(F.col("crs_dep_time") / F.lit(100)).cast("int")
    rows = flights.withColumn("hour", hour).where(F.col("hour").between(0, 23))
    return on_schedule_probability(rows, ["hour"])


def delay_probability_by_year(flights: DataFrame) -> DataFrame:
    return delay_probability(flights, ["carrier", "flight_year"])


def route_on_schedule(flights: DataFrame) -> DataFrame:
    return on_schedule_probability(flights, ["carrier", "origin", "dest"])


def airport_avg_taxi_by_year(flights: DataFrame) -> DataFrame:
    cols = ["airport", "flight_year", "total_minutes", "n_measured", "avg_minutes"]
    return avg_taxi(flights, keys=["flight_year"]).select(*cols)


def cancellation_reasons_by_year(flights: DataFrame) -> DataFrame:
    return reason_counts(flights, ["flight_year"])


def top_cancellation_reason_by_year(flights: DataFrame) -> DataFrame:
    return top_one(reason_counts(flights, ["flight_year"]), "reason", "n_cancelled", by=["flight_year"])


def cancellation_reasons_by_carrier(flights: DataFrame) -> DataFrame:
    return reason_counts(flights, ["carrier"])


def airport_cancellations(flights: DataFrame) -> DataFrame:
    """Counted cancellations per origin airport and reason."""
    return reason_counts(flights.withColumn("airport", F.col("origin")), ["airport"])


def flights_per_year(flights: DataFrame) -> DataFrame:
    """``flight_year, n_flights, n_cancelled, n_measured, n_carriers``.

    Counts are taken per (year, carrier) first and then summed per year, so
    the distinct-carrier count is an exact count of groups rather than a
    separate distinct aggregation that would expand every row.
    """
    per_carrier = (flights.where(F.col("flight_year").isNotNull()).groupBy("flight_year", "carrier")
                   .agg(F.count(F.lit(1)).alias("n"), F.count_if("cancelled").alias("c"),
                        F.count("arr_delay").alias("m")))
    return per_carrier.groupBy("flight_year").agg(
        F.sum("n").cast("bigint").alias("n_flights"),
        F.sum("c").cast("bigint").alias("n_cancelled"),
        F.sum("m").cast("bigint").alias("n_measured"),
        F.count("carrier").alias("n_carriers"))


def carrier_extremes_by_year(flights: DataFrame, k: int = 3) -> DataFrame:
    probs = on_schedule_by_year(flights)
    return extremes(probs, "carrier", "probability", k, by=["flight_year"])


def airport_extremes_by_year(flights: DataFrame, k: int = 3) -> DataFrame:
    means = airport_avg_taxi_by_year(flights)
    return extremes(means, "airport", "avg_minutes", k, by=["flight_year"])


def carrier_rank_change_by_year(flights: DataFrame) -> DataFrame:
    """Yearly on-schedule rank (1 = best, ties by carrier) and change since the
    year before (positive = moved up).

    Ranks come from a window per year; the previous year's rank from ``lag``
    over a window per carrier, kept only when that row is exactly the year
    before.  Both windows run on the (carrier, year) aggregate: one scan, no
    self-join.
    """
    probs = on_schedule_by_year(flights)
    by_year = Window.partitionBy("flight_year").orderBy(F.col("probability").desc(), F.col("carrier").asc())
    ranked = probs.select("carrier", "flight_year", "probability", F.row_number().over(by_year).alias("rank"))
    by_carrier = Window.partitionBy("carrier").orderBy("flight_year")
    prev_year = F.lag("flight_year").over(by_carrier)
    prev_rank = F.when(prev_year == F.col("flight_year") - 1, F.lag("rank").over(by_carrier))
    return (ranked.withColumn("prev_rank", prev_rank)
            .withColumn("change", F.col("prev_rank") - F.col("rank"))
            .select("carrier", "flight_year", "probability", "rank", "prev_rank", "change"))


def cumulative_on_schedule_by_year(flights: DataFrame) -> DataFrame:
    """On-schedule counts per carrier over all flights up to each year present.

    One aggregate per (carrier, year) over every flight with a year feeds both
    the running totals and the list of years present (a NULL carrier group
    still marks its year).  Per carrier, a window gives running totals over its
    own years; each total holds from its year until the carrier's next year
    with flights, so every present year matches exactly one running total per
    carrier and the range join emits the result rows and nothing more.  The
    year side is one row per distinct year; Spark broadcasts it only when its
    measured size is under the broadcast threshold.
    """
    per_year = (flights.where(F.col("flight_year").isNotNull())
                .groupBy("carrier", "flight_year")
                .agg(F.count_if(on_schedule_expr()).alias("n_on_schedule"),
                     F.count("arr_delay").alias("n_measured")))
    w = Window.partitionBy("carrier").orderBy("flight_year")
    running = per_year.where(F.col("carrier").isNotNull()).select(
        "carrier", F.col("flight_year").alias("from_year"),
        F.lead("flight_year").over(w).alias("next_year"),
        F.sum("n_on_schedule").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("n_on_schedule"),
        F.sum("n_measured").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("n_measured"))
    years = per_year.select(F.col("flight_year").alias("through_year")).distinct()
    cond = ((years["through_year"] >= running["from_year"])
            & (running["next_year"].isNull() | (years["through_year"] < running["next_year"])))
    return (running.join(years, cond, "inner")
            .where(F.col("n_measured") > 0)
            .select("through_year", "carrier",
                    F.col("n_on_schedule").cast("bigint").alias("n_on_schedule"),
                    F.col("n_measured").cast("bigint").alias("n_measured"),
                    (F.col("n_on_schedule") / F.col("n_measured")).alias("probability")))


def airport_traffic_extremes(flights: DataFrame, k: int = 5) -> DataFrame:
    """The k busiest and k quietest airports by movements (measured or not)."""
    moves = airport_movements(flights, keep=()).where(F.col("airport").isNotNull())
    counts = moves.groupBy("airport").agg(F.count(F.lit(1)).alias("n_movements"))
    return extremes(counts, "airport", "n_movements", k)


def archive_on_schedule_drift(flights: DataFrame) -> DataFrame:
    """Each carrier's on-schedule probability per archive file next to its
    probability over all archives; a load whose ``drift`` stands out points
    at a bad or partial yearly archive.

    Both come from one (archive, carrier) aggregate: the all-archive counts
    are sums of its rows, so the flights are scanned and shuffled once and
    the join is between two small aggregates on the carrier.
    """
    per_archive = on_schedule_probability(flights, ["src_file", "carrier"])
    overall = (per_archive.groupBy("carrier")
               .agg((F.sum("n_on_schedule") / F.sum("n_measured")).alias("overall_probability")))
    return (per_archive.join(overall, "carrier")
            .select("src_file", "carrier", "n_on_schedule", "n_measured", "probability", "overall_probability",
                    (F.col("probability") - F.col("overall_probability")).alias("drift")))
