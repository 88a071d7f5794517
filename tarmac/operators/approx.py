"""Quantiles and distinct counts.

``percentile_approx`` is a partial aggregate: each task builds a small
quantile summary and only summaries cross the shuffle, so a hot key costs no
more than a cold one.  Where a measure has few distinct values, counting those
gives exact quantiles.  Distinct values are grouped first and then counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators.taxi import DOCUMENTED, airport_movements

# Quantile accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

IGNORED_TAILS = ["", "NA", "0"]


def taxi_quantiles(flights: DataFrame) -> DataFrame:
    """``airport, n_measured, median_minutes, p90_minutes`` (documented pooling).

    Taxi times are whole minutes with few distinct values, so movements are
    counted per airport and minute first; a quantile is the smallest minute
    whose running count reaches its share.
    """
    moves = (airport_movements(flights, DOCUMENTED, keep=())
             .where(F.col("airport").isNotNull() & F.col("taxi_minutes").isNotNull()))
    airport = Window.partitionBy("airport")
    counted = (moves.groupBy("airport", "taxi_minutes").agg(F.count(F.lit(1)).alias("n"))
               .withColumn("up_to", F.sum("n").over(airport.orderBy("taxi_minutes")))
               .withColumn("n_measured", F.sum("n").over(airport)))

    def smallest(percent: int) -> Column:
        return F.min(F.when(100 * F.col("up_to") >= percent * F.col("n_measured"), F.col("taxi_minutes"))).cast("int")

    return counted.groupBy("airport").agg(F.max("n_measured").alias("n_measured"), smallest(50).alias("median_minutes"),
                                          smallest(90).alias("p90_minutes"))


def median_arr_delay(flights: DataFrame) -> DataFrame:
    """``carrier, flight_year, n_measured, median_delay``."""
    rows = flights.where(F.col("carrier").isNotNull() & F.col("flight_year").isNotNull()
                         & F.col("arr_delay").isNotNull())
    return (rows.groupBy("carrier", "flight_year")
            .agg(F.count(F.lit(1)).alias("n_measured"),
                 F.percentile_approx("arr_delay", 0.5, QUANTILE_ACCURACY).cast("int").alias("median_delay")))


def distinct_tails(flights: DataFrame) -> DataFrame:
    """``carrier, n_flights, n_tails``: flights and distinct aircraft.

    Flights are first counted per aircraft, so a large carrier is combined
    before the shuffle and every count is exact.
    """
    tail = F.when(F.col("tail_num").isNotNull() & ~F.col("tail_num").isin(*IGNORED_TAILS), F.col("tail_num"))
    return (flights.where(F.col("carrier").isNotNull()).groupBy("carrier", tail.alias("tail")).agg(F.count(F.lit(1)).alias("n"))
            .groupBy("carrier").agg(F.sum("n").alias("n_flights"), F.count("tail").alias("n_tails")))


def distinct_routes(flights: DataFrame) -> DataFrame:
    """``carrier, flight_year, n_routes``: distinct directed routes."""
    keys = ["carrier", "flight_year", "origin", "dest"]
    return (flights.select(*keys).dropna().distinct()
            .groupBy("carrier", "flight_year").agg(F.count(F.lit(1)).alias("n_routes")))
