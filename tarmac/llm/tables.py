"""Intermediate tables in the cluster's shared folder.

A written table cuts the lineage: when an executor is lost, later steps read
the files again instead of repeating the work, and Spark knows their size when
it chooses a join.  The folders are removed when the process ends.
"""

from __future__ import annotations

import atexit

from pyspark.sql import DataFrame, SparkSession

from tarmac.session import fresh_dir


def _remove(spark: SparkSession, path: str) -> None:
    if spark.sparkContext._jsc is None:
        return
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


def small_batches(spark: SparkSession) -> None:
    """Hand texts to Python tasks a few megabytes at a time.

    Spark's own limit of 64 MB per batch is held several times over, in the
    executor and in each of its Python workers.
    """
    name, limit = "spark.sql.execution.arrow.maxBytesPerBatch", 4 << 20
    spark.conf.set(name, str(limit))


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
