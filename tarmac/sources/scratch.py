"""Intermediate tables in the cluster's shared folder.

A written table cuts the lineage: when an executor is lost, later steps read
the files again instead of repeating the work, and Spark knows their size when
it chooses a join.  The folders are removed when the process ends.
"""

from __future__ import annotations

import atexit

from pyspark.sql import DataFrame, SparkSession

from tarmac.session import fresh_dir
from tarmac.sources.sinks import remove_written


def _remove(spark: SparkSession, path: str) -> None:
    if spark.sparkContext._jsc is not None:
        remove_written(spark, path)


def own_dir(spark: SparkSession, name: str) -> str:
    """A new shared folder that is removed when the process ends."""
    path = fresh_dir(spark, name)
    atexit.register(_remove, spark, path)
    return path


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back."""
    path = own_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
