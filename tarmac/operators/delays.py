"""What delays are made of, and what they look like beside a fair yardstick."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.columns import blank_to_null, date_or_null, int32_or_null
from tarmac.operators.cleaning import drop_header_rows
from tarmac.operators.punctuality import DEFAULT_MIN_DELAY, on_schedule_expr, on_schedule_probability

# The fields that split a late arrival's minutes, and what they stand for.
CAUSES = {
    "carrier_delay": "carrier",
    "weather_delay": "weather",
    "nas_delay": "NAS",
    "security_delay": "security",
    "late_aircraft_delay": "late aircraft",
}


def minutes_by_cause(rows: DataFrame) -> DataFrame:
    """Per carrier and cause: flights, minutes, and the share of the carrier's
    minutes, from archive rows.  Only minutes above 0 count."""
    minutes = {name: int32_or_null(name) for name in CAUSES}
    wide = (drop_header_rows(rows).select(blank_to_null("unique_carrier").alias("carrier"),
                                          *[F.when(c > 0, c).alias(name) for name, c in minutes.items()])
            .where("carrier IS NOT NULL").groupBy("carrier")
            .agg(*[F.count(name).alias(f"n_{name}") for name in CAUSES], *[F.sum(name).alias(name) for name in CAUSES]))
    causes = F.array(*[F.struct(F.lit(cause).alias("cause"), F.col(f"n_{name}").alias("n_flights"),
                                F.col(name).alias("total_minutes")) for name, cause in CAUSES.items()])
    whole = F.sum("total_minutes").over(Window.partitionBy("carrier"))
    return (wide.select("carrier", F.inline(causes)).where("n_flights > 0")
            .withColumn("share", F.col("total_minutes") / whole))


def route_adjusted(flights: DataFrame) -> DataFrame:
    """Each carrier's on-schedule probability beside the one expected of it.

    ``expected`` is what all carriers together achieve on the carrier's routes,
    weighted by its flights there: a carrier with easy routes has a high one.
    """
    routes = on_schedule_probability(flights, ["carrier", "origin", "dest"])
    route = Window.partitionBy("origin", "dest")
    usual = F.sum("n_on_schedule").over(route) / F.sum("n_measured").over(route)
    n = F.sum("n_measured")
    return (routes.withColumn("usual", usual).groupBy("carrier")
            .agg(n.alias("n_measured"), (F.sum("n_on_schedule") / n).alias("probability"),
                 (F.sum(F.col("n_measured") * F.col("usual")) / n).alias("expected")))


def schedule_padding(flights: DataFrame) -> DataFrame:
    """Per carrier and year: on-schedule probability, and the minutes scheduled
    beyond a route's usual (median) duration.

    Durations are counted per route before the median is taken, and scheduled
    minutes are summed per carrier, year and route before they meet it.
    """
    timed = flights.dropna(subset=["flight_year", "arr_delay", "crs_elapsed_time", "actual_elapsed_time",
                                   "carrier", "origin", "dest"])
    usual = (timed.groupBy("origin", "dest", "actual_elapsed_time").count().groupBy("origin", "dest")
             .agg(F.percentile("actual_elapsed_time", 0.5, F.col("count")).alias("usual")))
    flown = (timed.groupBy("carrier", "flight_year", "origin", "dest")
             .agg(F.count("*").alias("n"), F.count_if(on_schedule_expr()).alias("n_on"), F.sum("crs_elapsed_time").alias("minutes")))
    n = F.sum("n")
    return (flown.join(usual, ["origin", "dest"]).groupBy("carrier", "flight_year")
            .agg(n.alias("n_measured"), (F.sum("n_on") / n).alias("probability"),
                 (F.sum(F.col("minutes") - F.col("n") * F.col("usual")) / n).alias("avg_padding")))


def disruption_days(flights: DataFrame, min_delay: int = DEFAULT_MIN_DELAY, days: int = 28) -> DataFrame:
    """Per airport and day: departures, those cancelled or late, their share, and
    the share over the ``days`` days before (NULL without departures then)."""
    departures = (flights.select(F.col("origin").alias("airport"), "cancelled", "dep_delay",
                                 date_or_null("flight_year", "month", "day_of_month").alias("flight_date"))
                  .where("airport IS NOT NULL AND flight_date IS NOT NULL AND (cancelled OR dep_delay IS NOT NULL)"))
    daily = departures.groupBy("airport", "flight_date").agg(
        F.count("*").alias("n_departures"), F.count_if(F.col("cancelled") | (F.col("dep_delay") >= min_delay)).alias("n_disrupted"))
    before = Window.partitionBy("airport").orderBy(F.unix_date("flight_date")).rangeBetween(-days, -1)
    return (daily.withColumn("share", F.col("n_disrupted") / F.col("n_departures"))
            .withColumn("usual_share", F.sum("n_disrupted").over(before) / F.sum("n_departures").over(before)))
