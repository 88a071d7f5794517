"""How likely a flight is to arrive on schedule, from what is known beforehand.

The model is a scorecard.  Each trait of a flight (its carrier, airports, hour,
...) has a weight per value: how much the log-odds of being on schedule differ
from those of all flights.  Traits overlap, so the sum of a flight's weights
is stretched and shifted to fit the flights it was learned from.

Learning takes two aggregates over the archives, both combined before their
shuffle.  Only values that hold at least one flight in ten thousand get a
weight, so a trait has at most ten thousand of them and scoring joins small
tables.  Rarer, missing and new values say nothing: their weight is 0.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.columns import blank_to_null, int32_or_null
from tarmac.operators.cleaning import drop_header_rows
from tarmac.operators.punctuality import on_schedule_expr
from tarmac.sources.sinks import save_report

MODEL_SCHEMA = "trait STRING, value STRING, weight DOUBLE"
LEAST_SHARE = 1e-4
SMOOTHING = 50.0
STEP = 0.02


def _traits() -> dict[str, Column]:
    """What is known of a flight before it leaves, as text, from raw fields."""
    hour = F.floor(int32_or_null("crs_dep_time") / 100)
    return {
        "year": int32_or_null("year").cast("string"),
        "month": int32_or_null("month").cast("string"),
        "day_of_week": int32_or_null("day_of_week").cast("string"),
        "hour": hour.cast("string"),
        "carrier": blank_to_null("unique_carrier"),
        "carrier and hour": F.concat_ws(" ", "unique_carrier", hour.cast("string")),
        "origin": blank_to_null("origin"),
        "dest": blank_to_null("dest"),
        "distance": F.floor(int32_or_null("distance") / 250).cast("string"),
    }


def _sum_of_weights(raw: DataFrame, weights: DataFrame) -> tuple[DataFrame, Column]:
    """``raw`` joined with the weight of each of its traits, and their sum."""
    total = F.lit(0.0)
    for i, (trait, value) in enumerate(_traits().items()):
        own = weights.where(F.col("trait") == trait).select(F.col("value").alias(f"_value{i}"), F.col("weight").alias(f"_weight{i}"))
        raw = raw.withColumn(f"_trait{i}", value).join(F.broadcast(own), F.col(f"_trait{i}") == F.col(f"_value{i}"), "left")
        total = total + F.coalesce(f"_weight{i}", F.lit(0.0))
    return raw, total


def _fit(scores: list[tuple[float, int, int]]) -> tuple[float, float]:
    """Slope and intercept of a logistic curve through (score, on schedule, all),
    by Newton's method."""
    slope, intercept = 1.0, 0.0
    for _ in range(25):
        g0 = g1 = h00 = h01 = h11 = 1e-9
        for x, n_on, n in scores:
            p = 1 / (1 + math.exp(-max(-30.0, min(30.0, slope * x + intercept))))
            error, spread = n_on - n * p, n * p * (1 - p)
            g0, g1 = g0 + error, g1 + error * x
            h00, h01, h11 = h00 + spread, h01 + spread * x, h11 + spread * x * x
        determinant = h00 * h11 - h01 * h01
        if determinant < 1e-6 * h00 * h00:
            break
        intercept += (g0 * h11 - g1 * h01) / determinant
        slope += (g1 * h00 - g0 * h01) / determinant
    return slope, intercept


def train(rows: DataFrame, path: str) -> None:
    """Learn from archive rows with a known arrival delay, and save the model.

    Archives without such a row give a model that says one half.
    """
    spark = rows.sparkSession
    known = (drop_header_rows(rows).withColumn("arr_delay", int32_or_null("arr_delay")).where("arr_delay IS NOT NULL")
             .withColumn("_on", on_schedule_expr().cast("int")))
    n_on, n = known.agg(F.coalesce(F.sum("_on"), F.lit(0)), F.count("*")).first()
    base = math.log((n_on + 1) / (n - n_on + 1))
    share = (n_on + 1) / (n + 2)
    pairs = F.array(*[F.struct(F.lit(trait).alias("trait"), value.alias("value")) for trait, value in _traits().items()])
    late = F.col("n") - F.col("n_on")
    weights = (known.select("_on", F.inline(pairs)).where("value IS NOT NULL").groupBy("trait", "value")
               .agg(F.sum("_on").alias("n_on"), F.count("*").alias("n")).where(F.col("n") >= n * LEAST_SHARE)
               .select("trait", "value", (F.log((F.col("n_on") + SMOOTHING * share) / (late + SMOOTHING * (1 - share))) - base).alias("weight")))
    save_report(weights, f"{path}/weights")
    scored, total = _sum_of_weights(known, spark.read.schema(MODEL_SCHEMA).parquet(f"{path}/weights"))
    steps = scored.groupBy(F.round(total / STEP).cast("int").alias("step")).agg(F.sum("_on"), F.count("*")).collect()
    slope, intercept = _fit(sorted((step * STEP, on, count) for step, on, count in steps)) if n else (1.0, 0.0)
    save_report(spark.createDataFrame([(slope, intercept if n else 0.0)], "slope DOUBLE, intercept DOUBLE"), f"{path}/curve")


def predict(raw: DataFrame, path: str) -> DataFrame:
    """``raw`` flights (text fields) with ``p_on_schedule`` by the model at
    ``path``: from 0 to 1, and never NULL."""
    spark: SparkSession = raw.sparkSession
    slope, intercept = spark.read.parquet(f"{path}/curve").first()
    scored, total = _sum_of_weights(raw, spark.read.schema(MODEL_SCHEMA).parquet(f"{path}/weights"))
    return scored.select(*raw.columns, (1 / (1 + F.exp(-(total * slope + intercept)))).alias("p_on_schedule"))
