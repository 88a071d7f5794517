"""Monthly issues of the on-schedule figures, kept as they were published.

Flights are reported late, so a month's figures are revised by later issues.
Each issue covers the flight months that lines landed for, with all lines
landed so far.  The table is partitioned by issue, and publishing writes the
partition of one issue only: earlier ones stay, and an issue published again
replaces itself.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.columns import blank_to_null, int32_or_null
from tarmac.operators.punctuality import on_schedule_probability
from tarmac.sources.lines import parsed_lines_with_arrival
from tarmac.sources.sinks import replace_partitions, save_table

ISSUE_SCHEMA = ("carrier STRING, flight_month DATE, issue_month DATE, n_on_schedule BIGINT, n_measured BIGINT, "
                "probability DOUBLE, previous_probability DOUBLE")
ISSUE_COLUMNS = [part.split()[0] for part in ISSUE_SCHEMA.split(", ")]
KEYS = ["carrier", "flight_month"]


def _month(year: Column, month: Column) -> Column:
    return F.when(year.between(1, 9999) & month.between(1, 12), F.make_date(year, month, F.lit(1)))


def landed_counts(lines: DataFrame) -> DataFrame:
    """On-schedule and measured lines per carrier, flight month and month of landing."""
    flights = parsed_lines_with_arrival(lines).select(
        blank_to_null("unique_carrier").alias("carrier"), int32_or_null("arr_delay").alias("arr_delay"),
        _month(int32_or_null("year"), int32_or_null("month")).alias("flight_month"),
        F.trunc(F.col("received_at").cast("date"), "month").alias("issue_month"))
    return on_schedule_probability(flights, [*KEYS, "issue_month"]).drop("probability")


def all_issues(lines: DataFrame) -> DataFrame:
    """Every issue that the lines would have given, month after month."""
    so_far = Window.partitionBy(*KEYS).orderBy("issue_month")
    return (landed_counts(lines)
            .withColumns({n: F.sum(n).over(so_far) for n in ("n_on_schedule", "n_measured")})
            .withColumn("probability", F.col("n_on_schedule") / F.col("n_measured"))
            .withColumn("previous_probability", F.lag("probability").over(so_far)).select(*ISSUE_COLUMNS))


def write_issues(lines: DataFrame, path: str) -> None:
    """Write the table of all issues, replacing any earlier one."""
    save_table(all_issues(lines).repartition("issue_month"), path, ["issue_month"])


def read_issues(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(ISSUE_SCHEMA).parquet(path).select(*ISSUE_COLUMNS)


def publish_issue(lines: DataFrame, path: str, issue_month: dt.date) -> None:
    """Publish one month's issue into the table at ``path``.

    Reads only the lines landed in that month; what landed before comes from
    the last earlier issue of each carrier and flight month.
    """
    following = (issue_month.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    landed = lines.where((F.col("received_at") >= F.lit(issue_month).cast("timestamp_ntz"))
                         & (F.col("received_at") < F.lit(following).cast("timestamp_ntz")))
    earlier = (read_issues(lines.sparkSession, path).where(F.col("issue_month") < F.lit(issue_month)).groupBy(*KEYS)
               .agg(F.max_by(F.struct("n_on_schedule", "n_measured", "probability"), "issue_month").alias("last")))
    on, measured = (F.col(n) + F.coalesce(F.col(f"last.{n}"), F.lit(0)) for n in ("n_on_schedule", "n_measured"))
    issue = landed_counts(landed).join(earlier, KEYS, "left").select(
        *KEYS, "issue_month", on.alias("n_on_schedule"), measured.alias("n_measured"),
        (on / measured).alias("probability"), F.col("last.probability").alias("previous_probability"))
    replace_partitions(issue.coalesce(1), path, ["issue_month"])
