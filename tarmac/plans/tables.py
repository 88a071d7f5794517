"""Loading archives into the flights table.

The flights table is Parquet partitioned by ``src_file`` (the archive a row
came from).  A full load replaces the whole table; loading one archive
replaces only that archive's partition, so loads can be rerun, restarted or
run in any order and the table always equals the clean rows of the archives
loaded so far — no duplicates, no losses.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators.cleaning import FLIGHT_COLUMNS, FLIGHTS_SCHEMA, clean_flights
from tarmac.sources.archives import archive_file_name, read_archive_rows
from tarmac.sources.sinks import replace_partitions, save_table

PARTITION_COLUMN = "src_file"


def write_flights_table(flights: DataFrame, path: str) -> None:
    """Write the whole flights table, replacing any earlier one."""
    save_table(flights.select(*FLIGHT_COLUMNS), path, partition_by=[PARTITION_COLUMN])


def read_flights_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a flights table back with its declared types and column order."""
    return spark.read.schema(FLIGHTS_SCHEMA).parquet(path).select(*FLIGHT_COLUMNS)


def load_archive(spark: SparkSession, rows_path: str, table_path: str, year: int | str) -> None:
    """Load one archive, given by year or file name, replacing its earlier load.

    Only that archive's rows are read (the ``src_file`` filter reaches the
    scan), and dynamic partition overwrite swaps its partition as a whole at
    job commit; a failed or interrupted load leaves the previous partition in
    place, and a rerun simply replaces it again.
    """
    load_archives(spark, rows_path, table_path, [year])


def load_archives(spark: SparkSession, rows_path: str, table_path: str, years: Iterable[int | str]) -> None:
    """Load several archives, given by year or file name, in one job; each
    one's partition is replaced as a whole, exactly as if they were loaded one
    by one."""
    years = list(years)
    flights = clean_flights(read_archive_rows(spark, rows_path, years=years)).select(*FLIGHT_COLUMNS)
    replace_partitions(flights, table_path, [PARTITION_COLUMN])
    # An archive without flights has no partition to replace the old one with.
    loaded = {row[0] for row in flights.select(PARTITION_COLUMN).distinct().collect()}
    for name in {archive_file_name(year) for year in years} - loaded:
        folder = spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.getPartitionPathString(PARTITION_COLUMN, name)
        save_table(flights.filter("false").drop(PARTITION_COLUMN), f"{table_path}/{folder}")


def archive_names(spark: SparkSession, rows_path: str) -> list[str]:
    """File names of all archives in the rows table, about one a year."""
    names = spark.read.parquet(rows_path).select(PARTITION_COLUMN).dropna().distinct()
    return sorted(row[0] for row in names.collect())
