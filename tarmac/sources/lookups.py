"""Carrier and airport lookup tables (small, fixed-size dimensions).

Both are read with a declared schema, so no schema inference runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CARRIER_CODES_SCHEMA = "code STRING, description STRING"
AIRPORT_CODES_SCHEMA = "iata STRING, airport STRING, city STRING, state STRING, country STRING, lat DOUBLE, lon DOUBLE"


def read_carrier_codes(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CARRIER_CODES_SCHEMA).parquet(path)


def read_airport_codes(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(AIRPORT_CODES_SCHEMA).parquet(path)
