"""What happens between flights: aircraft that fly on, and passengers who change.

Both questions follow something from one flight to the next.  An aircraft or a
hub can hold a large share of all flights, so neither is handed to one task:
aircraft are followed month by month, and connections are found in short slots
of time.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.columns import blank_to_null, clock_minute, date_or_null

MISSING_TAILS = ["", "NA", "0"]
ROTATION_ORDER = ["flight_date", "crs_dep_time", "carrier", "flight_num", "origin", "dest", "dep_delay", "arr_delay"]
DAY = 24 * 60


def aircraft_rotations(flights: DataFrame) -> DataFrame:
    """Each aircraft's flights with the one before: where it ended and how late.

    Cancelled flights and flights without an aircraft, a date or a scheduled
    departure are left out; repeated rows count once.  ``connects`` tells
    whether the flight leaves from where the aircraft last landed.

    Flights are ordered within aircraft and month.  The last flight of each
    month, one row, is then handed on to the aircraft's next month.
    """
    flown = (flights.where(~F.col("cancelled") & F.col("tail_num").isNotNull() & ~F.col("tail_num").isin(MISSING_TAILS))
             .select("tail_num", date_or_null("flight_year", "month", "day_of_month").alias("flight_date"), "crs_dep_time",
                     "carrier", blank_to_null("flight_num").alias("flight_num"), "origin", "dest", "dep_delay", "arr_delay")
             .where("flight_date IS NOT NULL AND crs_dep_time IS NOT NULL").distinct()
             .withColumn("_month", F.trunc("flight_date", "month")))
    month = Window.partitionBy("tail_num", "_month").orderBy(*ROTATION_ORDER)
    landing = F.struct("dest", "arr_delay")
    followed = (flown.withColumn("_before", F.lag(landing).over(month))
                .withColumn("_last", F.lead(F.lit(True)).over(month).isNull()))
    handed_on = (followed.where("_last").select("tail_num", "_month", landing.alias("_landing"))
                 .withColumn("_earlier", F.lag("_landing").over(Window.partitionBy("tail_num").orderBy("_month")))
                 .drop("_landing"))
    before = F.coalesce("_before", "_earlier")
    return (followed.join(handed_on, ["tail_num", "_month"], "left")
            .select("tail_num", *ROTATION_ORDER, before["dest"].alias("prev_dest"), before["arr_delay"].alias("prev_arr_delay"))
            .withColumn("connects", F.col("origin") == F.col("prev_dest")))


def missed_connections(flights: DataFrame, min_layover: int = 30, max_layover: int = 120) -> DataFrame:
    """Per carrier and airport: connections, those missed, and their share.

    A connection is a flight that arrives and one that leaves ``min_layover`` to
    ``max_layover`` minutes later by schedule, of the same carrier; it is
    missed when the second has left before the first arrives.

    Arrivals and departures meet in slots of time as long as the range of
    layovers, so a hub's flights are never all paired with each other.  They are
    shuffled there once.  Departures alike in time and delay are counted within
    their slot, so copies of a flight are not paired with each other either.
    """
    start, end = clock_minute("crs_dep_time"), clock_minute("crs_arr_time")
    timed = flights.select("carrier", "origin", "dest", "arr_delay", "dep_delay", start.alias("start"), end.alias("end"),
                           (F.unix_date(date_or_null("flight_year", "month", "day_of_month")).cast("bigint") * DAY).alias("midnight"))
    known = reduce(and_, [F.col(c).isNotNull() for c in ("carrier", "origin", "dest", "start", "end", "midnight")])
    arrives = F.col("midnight") + F.col("end") + F.when(F.col("end") < F.col("start"), DAY).otherwise(0)

    width = max_layover - min_layover + 1

    def placed(airport: str, at: Column, delay: str, slot: Column, minute: str) -> DataFrame:
        # Out of an array, times are filtered after they are worked out.  A plain
        # filter would move to the scan and repeat the long date expressions.
        one = F.array(F.struct(F.col(airport).alias("airport"), at.alias("at"), F.col(delay).alias(delay)))
        return (timed.select("carrier", F.inline(F.when(known & F.col(delay).isNotNull(), one))).withColumn("slot", slot)
                .select("carrier", "airport", "slot", (F.col("at") - F.col("slot") * width).alias(minute), delay))

    slots = F.sequence(F.floor((F.col("at") + min_layover) / width), F.floor((F.col("at") + max_layover) / width))
    first = placed("dest", arrives, "arr_delay", F.explode(slots), "arrives")
    second = placed("origin", F.col("midnight") + F.col("start"), "dep_delay", F.floor(F.col("at") / width), "leaves")
    # Counted in the order that the join needs: one sort and no table of all departures in memory.
    alike = Window.partitionBy("carrier", "airport", "slot", "leaves", "dep_delay").orderBy("dep_delay")
    counted = (second.repartition("carrier", "airport", "slot")
               .withColumn("n_alike", F.row_number().over(alike).cast("bigint"))
               .withColumn("_last", F.lead(F.lit(True)).over(alike).isNull()).where("_last"))
    layover = F.col("leaves") - F.col("arrives")
    missed = layover + F.col("dep_delay") - F.col("arr_delay") < 0
    return (first.join(counted, ["carrier", "airport", "slot"]).where(layover.between(min_layover, max_layover))
            .groupBy("carrier", "airport")
            .agg(F.sum("n_alike").alias("n_connections"), F.sum(F.when(missed, F.col("n_alike")).otherwise(0)).alias("n_missed"))
            .withColumn("probability", F.col("n_missed") / F.col("n_connections")))
