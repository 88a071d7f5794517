"""The route network: how far airports are apart in flights and in kilometres,
and how crowded they are."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.columns import clock_minute, date_or_null
from tarmac.sources.scratch import saved

EARTH_KM = 6371.0
DAY = 24 * 60


def fewest_legs(flights: DataFrame) -> DataFrame:
    """Per flight year: the fewest flights from each airport to every other it
    can reach.

    A search in rounds, as many as the longest of the shortest chains has legs.
    Each year and origin is one row that lists the airports found so far (there
    are a few thousand airports in the world); the ones found last are led on
    by one leg, and those not listed yet are added.
    """
    keys = ["flight_year", "origin", "dest"]
    legs = saved(flights.where(~F.col("cancelled")).dropna(subset=keys).where("origin != dest")
                 .select(*keys).distinct(), "legs")
    onward = legs.select("flight_year", F.col("origin").alias("via"), "dest")
    search = legs.groupBy("flight_year", "origin").agg(F.collect_list("dest").alias("latest")).withColumn("found", _at("latest", 1))
    n = 1
    while not (search := saved(search, "reached")).where("size(latest) > 0").isEmpty():
        n += 1
        led_on = (search.select("flight_year", "origin", F.explode("latest").alias("via")).join(onward, ["flight_year", "via"])
                  .groupBy("flight_year", "origin").agg(F.collect_set("dest").alias("next")))
        new = F.array_except(F.coalesce("next", F.array().cast("array<string>")), F.array_append("found.dest", F.col("origin")))
        search = (search.join(led_on, ["flight_year", "origin"], "left").withColumn("latest", new)
                  .select("flight_year", "origin", "latest", F.concat("found", _at("latest", n)).alias("found")))
    return search.select("flight_year", "origin", F.inline("found"))


def _at(airports: str, legs: int) -> Column:
    """A list of airports as ``dest`` and ``legs``."""
    return F.transform(airports, lambda x: F.struct(x.alias("dest"), F.lit(legs).alias("legs")))


def _on_sphere(lat: Column, lon: Column) -> list[Column]:
    """A position as x, y and z on a sphere of radius 1."""
    lat, lon = F.radians(lat), F.radians(lon)
    return [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]


def nearby_airports(airports: DataFrame, max_km: float = 100.0) -> DataFrame:
    """``airport``, ``alternative`` and ``distance_km`` of airports at most
    ``max_km`` apart along the surface; positions outside the globe are left out.

    Positions are cut into cubes as wide as that distance, and an airport only
    meets those in its own and the adjoining cubes.  Cubes have no seam at the
    date line and do not narrow towards the poles.
    """
    placed = (airports.where("lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180").select("iata", "lat", "lon")
              .withColumns(dict(zip("xyz", _on_sphere(F.col("lat"), F.col("lon"))))))
    width = max(2 * math.sin(min(max_km / EARTH_KM, math.pi) / 2), 1e-9) * (1 + 1e-9)
    cube = [F.floor(F.col(c) / width) for c in "xyz"]
    cells = placed.select("*", *[c.alias(f"c{i}") for i, c in enumerate(cube)])
    reach = placed.select(F.col("iata").alias("airport"), *[F.col(c).alias(f"from_{c}") for c in "xyz"],
                          *[c.alias(f"own{i}") for i, c in enumerate(cube)])
    for i in range(3):
        reach = reach.withColumn(f"c{i}", F.explode(F.array(*[F.col(f"own{i}") + step for step in (-1, 0, 1)])))
    chord = F.sqrt(sum((F.col(c) - F.col(f"from_{c}")) ** 2 for c in "xyz"))
    return (reach.join(cells, ["c0", "c1", "c2"]).where("airport != iata")
            .select("airport", F.col("iata").alias("alternative"),
                    (2 * EARTH_KM * F.asin(F.least(chord / 2, F.lit(1.0)))).alias("distance_km"))
            .where(F.col("distance_km") <= max_km))


def alternative_airports(flights: DataFrame, airports: DataFrame, max_km: float = 100.0) -> DataFrame:
    """Where travellers of cancelled flights could have left from instead: per
    year and route with cancellations, nearby airports that flew to the same
    destination."""
    routes = (flights.dropna(subset=["flight_year", "origin", "dest"]).groupBy("flight_year", "origin", "dest")
              .agg(F.count_if("cancelled").alias("n_cancelled"), F.count_if(~F.col("cancelled")).alias("n_flown")))
    near = nearby_airports(airports, max_km)
    flown = routes.where("n_flown > 0").select("flight_year", F.col("origin").alias("alternative"), "dest", "n_flown")
    return (routes.where("n_cancelled > 0").drop("n_flown").join(near, F.col("origin") == F.col("airport"))
            .where("alternative != dest").join(flown, ["flight_year", "alternative", "dest"])
            .select("flight_year", "origin", "dest", "alternative", "distance_km", "n_cancelled", "n_flown"))


def taxi_queue_effect(flights: DataFrame) -> DataFrame:
    """Mean taxi-out time per airport and number of aircraft that were taxiing
    out when the flight left its gate.

    Aircraft on their way are a running sum of departures from the gate less
    take-offs, over minutes that were added up first.  It runs within each day,
    on top of the sum of the days before.
    """
    left = (F.unix_date(date_or_null("flight_year", "month", "day_of_month")).cast("bigint") * DAY
            + clock_minute("crs_dep_time") + F.col("dep_delay"))
    out = (flights.where("NOT cancelled AND origin IS NOT NULL AND taxi_out >= 0")
           .select(F.col("origin").alias("airport"), left.alias("left"), F.col("taxi_out").cast("bigint").alias("taxi")).where("left IS NOT NULL"))
    queued = (F.col("taxi") > 0).cast("int")

    def event(at: Column, off_gate: Column, take_off: Column, n: Column, taxi: Column) -> Column:
        return F.struct(at.alias("at"), off_gate.alias("off_gate"), take_off.alias("take_off"), n.alias("n"), taxi.alias("taxi"))

    none = F.lit(0)
    events = F.array(event(F.col("left"), queued, none, F.lit(1), F.col("taxi")),
                     event(F.col("left") + F.col("taxi"), none, queued, none, F.lit(0).cast("bigint")))
    minutes = (out.select("airport", F.inline(events)).groupBy("airport", "at")
               .agg(*[F.sum(c).alias(c) for c in ("off_gate", "take_off", "n", "taxi")]).withColumn("day", F.floor(F.col("at") / DAY)))
    change = F.col("off_gate") - F.col("take_off")
    day = Window.partitionBy("airport", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    days = Window.partitionBy("airport").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (minutes.groupBy("airport", "day").agg(F.sum(change).alias("change"))
               .select("airport", "day", F.coalesce(F.sum("change").over(days), F.lit(0)).alias("at_midnight")))
    ahead = F.col("at_midnight") + F.col("today") - F.col("take_off")
    return (minutes.withColumn("today", F.coalesce(F.sum(change).over(day), F.lit(0))).join(earlier, ["airport", "day"])
            .where("n > 0").groupBy("airport", ahead.alias("n_ahead"))
            .agg(F.sum("n").alias("n_flights"), (F.sum("taxi") / F.sum("n")).alias("avg_taxi_out")))
