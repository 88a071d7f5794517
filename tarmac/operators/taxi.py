"""Airport movements and taxi-time measures.

Each flight is one movement at its origin and one at its destination.  The
documented pairing takes taxi-out at the origin and taxi-in at the
destination, averaged over measured movements only.  The as-coded
pairing is the reverse (taxi-in at the origin, taxi-out at the destination)
and divides by every movement; it is kept as ``as_coded``.

Movements are produced with ``inline(array(struct, struct))`` — a generator
inside the scan's stage — so every measure reads the flights once and
shuffles only partial sums.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCUMENTED = "documented"
AS_CODED = "as_coded"


def airport_movements(flights: DataFrame, pairing: str = DOCUMENTED,
                      keep: Sequence[str] = ("flight_year", "carrier")) -> DataFrame:
    """``keep..., role, airport, taxi_minutes``: two rows per flight.

    Rows with a NULL airport are kept; measures skip them.
    """
    if pairing == DOCUMENTED:
        at_origin, at_dest = "taxi_out", "taxi_in"
    elif pairing == AS_CODED:
        at_origin, at_dest = "taxi_in", "taxi_out"
    else:
        raise ValueError(f"unknown pairing {pairing!r}")
    moves = F.array(
        F.struct(F.lit("origin").alias("role"), F.col("origin").alias("airport"),
                 F.col(at_origin).alias("taxi_minutes")),
        F.struct(F.lit("dest").alias("role"), F.col("dest").alias("airport"),
                 F.col(at_dest).alias("taxi_minutes")),
    )
    return flights.select(*keep, F.inline(moves))


def avg_taxi(flights: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Documented pooled mean per airport (and ``keys``):
    ``keys..., airport, total_minutes, n_measured, avg_minutes``."""
    keys = list(keys)
    moves = airport_movements(flights, DOCUMENTED, keep=keys)
    moves = moves.where(F.col("airport").isNotNull() & F.col("taxi_minutes").isNotNull())
    for k in keys:
        moves = moves.where(F.col(k).isNotNull())
    return (moves.groupBy(*keys, "airport")
            .agg(F.sum("taxi_minutes").cast("bigint").alias("total_minutes"),
                 F.count(F.lit(1)).alias("n_measured"))
            .withColumn("avg_minutes", F.col("total_minutes") / F.col("n_measured")))


def avg_taxi_as_coded(flights: DataFrame) -> DataFrame:
    """``airport, total_minutes, n_movements, avg_minutes`` under the as-coded
    rule: reversed pairing, every movement counted; an airport with no value
    has NULL total and mean."""
    moves = airport_movements(flights, AS_CODED, keep=()).where(F.col("airport").isNotNull())
    return (moves.groupBy("airport")
            .agg(F.sum("taxi_minutes").cast("bigint").alias("total_minutes"),
                 F.count(F.lit(1)).alias("n_movements"))
            .withColumn("avg_minutes", F.col("total_minutes") / F.col("n_movements")))


def airport_taxi_totals(flights: DataFrame, pairing: str = DOCUMENTED) -> DataFrame:
    """``airport, total_minutes``: taxi minutes summed over both roles
    (NULL for an airport with no value)."""
    moves = airport_movements(flights, pairing, keep=()).where(F.col("airport").isNotNull())
    return moves.groupBy("airport").agg(F.sum("taxi_minutes").cast("bigint").alias("total_minutes"))


def movement_counts(flights: DataFrame) -> DataFrame:
    """``airport, n_movements``: departures plus arrivals, measured or not."""
    moves = airport_movements(flights, DOCUMENTED, keep=()).where(F.col("airport").isNotNull())
    return moves.groupBy("airport").agg(F.count(F.lit(1)).alias("n_movements"))


def taxi_in_out(flights: DataFrame) -> DataFrame:
    """Taxi-out as origin and taxi-in as destination, kept apart.

    ``airport, n_out, avg_taxi_out, n_in, avg_taxi_in``; a mean over no value
    is NULL and its count 0.
    """
    moves = airport_movements(flights, DOCUMENTED, keep=()).where(F.col("airport").isNotNull())
    is_out = F.col("role") == F.lit("origin")
    out_m = F.when(is_out, F.col("taxi_minutes"))
    in_m = F.when(~is_out, F.col("taxi_minutes"))
    agg = moves.groupBy("airport").agg(
        F.count(out_m).alias("n_out"), F.sum(out_m).cast("bigint").alias("sum_out"),
        F.count(in_m).alias("n_in"), F.sum(in_m).cast("bigint").alias("sum_in"))
    return agg.select(
        "airport",
        "n_out", (F.col("sum_out") / F.when(F.col("n_out") > 0, F.col("n_out"))).alias("avg_taxi_out"),
        "n_in", (F.col("sum_in") / F.when(F.col("n_in") > 0, F.col("n_in"))).alias("avg_taxi_in"),
    )


def taxi_pairing_gap(flights: DataFrame) -> DataFrame:
    """Per airport: documented mean, as-coded mean and their difference.

    Each movement carries both pairings' minutes, so both means come from
    one scan and one aggregate.
    """
    moves = F.array(
        F.struct(F.col("origin").alias("airport"), F.col("taxi_out").alias("doc_m"),
                 F.col("taxi_in").alias("coded_m")),
        F.struct(F.col("dest").alias("airport"), F.col("taxi_in").alias("doc_m"),
                 F.col("taxi_out").alias("coded_m")),
    )
    agg = (flights.select(F.inline(moves)).where(F.col("airport").isNotNull())
           .groupBy("airport")
           .agg(F.sum("doc_m").cast("bigint").alias("doc_total"), F.count("doc_m").alias("doc_n"),
                F.sum("coded_m").cast("bigint").alias("coded_total"), F.count(F.lit(1)).alias("n")))
    documented = F.col("doc_total") / F.when(F.col("doc_n") > 0, F.col("doc_n"))
    as_coded = F.col("coded_total") / F.col("n")
    return (agg.select("airport", documented.alias("documented"), as_coded.alias("as_coded"))
            .withColumn("diff", F.col("as_coded") - F.col("documented")))


def carrier_airport_taxi(flights: DataFrame) -> DataFrame:
    """Documented pooled mean per carrier and airport."""
    return avg_taxi(flights, keys=["carrier"])
