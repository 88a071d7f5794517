"""Writers: flights tables, saved reports and one-file text reports.

Every writer replaces what an earlier run left at its path.  Spark's file
commit protocol publishes a job's files only when the job succeeds, so a
failed run never leaves a half-written table behind it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Replace everything at the path, whatever the session's own overwrite mode.
WHOLE = ("partitionOverwriteMode", "static")


def save_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet at ``path``, replacing the previous run."""
    writer = df.write.mode("overwrite").option(*WHOLE)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def remove_written(spark: SparkSession, path: str) -> None:
    """Remove a folder that the same run has written and replaced."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Overwrite only the partitions present in ``df``; others stay.

    Dynamic partition overwrite makes a rerun of the same load idempotent:
    the partition is replaced as a whole, never appended to.
    """
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by).parquet(path))


def save_report(report: DataFrame, path: str) -> None:
    """Save a bounded report (a few ranked rows) as one Parquet file."""
    report.coalesce(1).write.mode("overwrite").option(*WHOLE).parquet(path)


def save_reports(reports: DataFrame, root: str, by: str = "report") -> None:
    """Save several reports from one job, each in its own ``root/<by>=<name>`` folder."""
    reports.write.mode("overwrite").option(*WHOLE).partitionBy(by).parquet(root)


def write_text_lines(lines: DataFrame, path: str) -> None:
    """Write ``(line_no, line)`` rows as one text file, in ``line_no`` order.

    Reports are bounded (a heading per section plus k entries), so one
    partition holds them all.
    """
    (lines.repartition(1).sortWithinPartitions("line_no").select(F.col("line").alias("value"))
          .write.mode("overwrite").option(*WHOLE).text(path))


def write_text_reports(lines: DataFrame, root: str, by: str = "report") -> None:
    """Write ``(report, line_no, line)`` rows as one text file per report,
    ``root/<by>=<name>/part-*.txt``, in one job.

    Each report's lines go to one task (reports are bounded), sorted by
    ``line_no``; a rerun replaces every report's file.
    """
    (lines.repartition(by).sortWithinPartitions(by, "line_no")
          .select(by, F.col("line").alias("value"))
          .write.mode("overwrite").option(*WHOLE).partitionBy(by).text(root))
