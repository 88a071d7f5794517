"""Punctuality measures.

Two rules exist and both are kept:

* documented: a flight is on schedule when its arrival delay is at most
  ``max_delay`` minutes; flights without an arrival delay are not measured;
* as coded: a flight is delayed when its arrival or departure delay is at
  least ``min_delay`` minutes; every flight is in the denominator.

They are not complements: an arrival exactly 10 minutes late is both.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_DELAY = 10
DEFAULT_MIN_DELAY = 10


def on_schedule_expr(max_delay: int = DEFAULT_MAX_DELAY) -> Column:
    return F.col("arr_delay") <= F.lit(max_delay)


def delayed_expr(min_delay: int = DEFAULT_MIN_DELAY) -> Column:
    """Never NULL: a missing side never qualifies."""
    return (F.coalesce(F.col("arr_delay") >= F.lit(min_delay), F.lit(False))
            | F.coalesce(F.col("dep_delay") >= F.lit(min_delay), F.lit(False)))


def flag_on_schedule(flights: DataFrame, max_delay: int = DEFAULT_MAX_DELAY) -> DataFrame:
    return flights.withColumn("on_schedule", on_schedule_expr(max_delay))


def flag_delayed(flights: DataFrame, min_delay: int = DEFAULT_MIN_DELAY) -> DataFrame:
    return flights.withColumn("delayed", delayed_expr(min_delay))


def carrier_flight_counts(flights: DataFrame) -> DataFrame:
    """``carrier, n_flights``: every flight, cancelled ones included."""
    return (_keys_present(flights, ["carrier"]).groupBy("carrier")
            .agg(F.count(F.lit(1)).alias("n_flights")))


def carrier_delayed_counts(flights: DataFrame, min_delay: int = DEFAULT_MIN_DELAY) -> DataFrame:
    """``carrier, n_delayed``: flights delayed by the as-coded test."""
    return (_keys_present(flights, ["carrier"]).groupBy("carrier")
            .agg(F.count_if(delayed_expr(min_delay)).alias("n_delayed")))


def _keys_present(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    for k in keys:
        df = df.where(F.col(k).isNotNull())
    return df


def on_schedule_probability(flights: DataFrame, keys: Sequence[str] = ("carrier",),
                            max_delay: int = DEFAULT_MAX_DELAY) -> DataFrame:
    """``keys..., n_on_schedule, n_measured, probability`` over measured arrivals.

    Rows with a NULL key are skipped; groups with no measured arrival are
    absent.  Both counts come from one aggregate, so the plan is a single
    partial + final hash aggregation around one shuffle of partial counts.
    """
    measured = _keys_present(flights, keys).where(F.col("arr_delay").isNotNull())
    return (measured.groupBy(*keys)
            .agg(F.count_if(on_schedule_expr(max_delay)).alias("n_on_schedule"),
                 F.count(F.lit(1)).alias("n_measured"))
            .withColumn("probability", F.col("n_on_schedule") / F.col("n_measured")))


def delay_probability(flights: DataFrame, keys: Sequence[str] = ("carrier",),
                      min_delay: int = DEFAULT_MIN_DELAY) -> DataFrame:
    """``keys..., n_delayed, n_flights, probability`` over all flights (cancelled too)."""
    return (_keys_present(flights, keys).groupBy(*keys)
            .agg(F.count_if(delayed_expr(min_delay)).alias("n_delayed"),
                 F.count(F.lit(1)).alias("n_flights"))
            .withColumn("probability", F.col("n_delayed") / F.col("n_flights")))


def punctuality_gap(flights: DataFrame, max_delay: int = DEFAULT_MAX_DELAY,
                    min_delay: int = DEFAULT_MIN_DELAY) -> DataFrame:
    """Per carrier: documented on-schedule share, coded delay share and
    ``gap = p_on_schedule + p_delayed - 1`` (positive when the rules overlap)."""
    agg = (_keys_present(flights, ["carrier"]).groupBy("carrier")
           .agg(F.count_if(on_schedule_expr(max_delay)).alias("n_on"),
                F.count("arr_delay").alias("n_measured"),
                F.count_if(delayed_expr(min_delay)).alias("n_delayed"),
                F.count(F.lit(1)).alias("n_flights")))
    p_on = F.when(F.col("n_measured") > 0, F.col("n_on") / F.col("n_measured"))
    return agg.select(
        "carrier",
        p_on.alias("p_on_schedule"),
        (F.col("n_delayed") / F.col("n_flights")).alias("p_delayed"),
    ).withColumn("gap", F.col("p_on_schedule") + F.col("p_delayed") - F.lit(1.0))


def threshold_curve(flights: DataFrame, thresholds: Sequence[int] = tuple(range(0, 61, 5))) -> DataFrame:
    """Per carrier and threshold t: share of measured arrivals with delay <= t.

    All thresholds are counted in the same aggregate (one scan, one shuffle),
    then unpivoted into rows.
    """
    thresholds = sorted(set(int(t) for t in thresholds))
    measured = _keys_present(flights, ["carrier"]).where(F.col("arr_delay").isNotNull())
    aggs = [F.count_if(F.col("arr_delay") <= F.lit(t)).alias(f"w{i}") for i, t in enumerate(thresholds)]
    wide = measured.groupBy("carrier").agg(F.count(F.lit(1)).alias("n_measured"), *aggs)
    pairs = F.array(*[F.struct(F.lit(t).alias("threshold"), F.col(f"w{i}").alias("n_within"))
                      for i, t in enumerate(thresholds)])
    return (wide.select("carrier", "n_measured", F.inline(pairs))
            .select("carrier", "threshold", "n_within", "n_measured",
                    (F.col("n_within") / F.col("n_measured")).alias("share")))
