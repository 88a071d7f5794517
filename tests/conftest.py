import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from tarmac.functions.csvline import RAW_FIELDS


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tarmac-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getConf().get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tarmac-tests-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="tarmac-test-", dir="/tmp")


RAW_SCHEMA = ", ".join(f"{c} STRING" for c in ["src_file", *RAW_FIELDS])


def raw_rows(spark, rows):
    """Raw archive rows (made up for the tests) from dicts of the fields a test
    cares about; every other field is ``NA``, the year 2008 and the archive
    ``2008.csv.bz2``."""
    full = []
    for r in rows:
        base = {f: "NA" for f in RAW_FIELDS}
        base["year"] = "2008"
        base["src_file"] = "2008.csv.bz2"
        base.update(r)
        full.append(tuple(base[c] for c in ["src_file", *RAW_FIELDS]))
    return spark.createDataFrame(full, RAW_SCHEMA)


# The edge-case table, made up for the tests: each row exercises one rule
# (tie orders, missing measures, blank and unknown codes, keys holding a space).
EDGE_COLUMNS = ["unique_carrier", "arr_delay", "dep_delay", "origin", "dest", "taxi_in", "taxi_out",
                "cancelled", "cancellation_code"]
EDGE_ROWS = [
    ("AA", "9", "9", "JFK", "LAX", "5", "20", "0", ""),
    ("AA", "10", "0", "LAX", "JFK", "7", "10", "0", ""),
    ("AA", "11", "0", "JFK", "ORD", "6", "30", "0", ""),
    ("AA", "NA", "NA", "JFK", "ORD", "NA", "NA", "1", "A"),
    ("HA", "-5", "-2", "BFF", "CYS", "2", "2", "0", ""),
    ("HA", "0", "0", "CYS", "BFF", "1", "1", "0", ""),
    ("ML (1)", "0", "10", "ORD", "LAX", "4", "15", "0", "NA"),
    ("ML (1)", "30", "NA", "LAX", "ORD", "8", "12", "0", "NA"),
    ("UA", "NA", "25", "ORD", "JFK", "NA", "18", "0", ""),
    ("UA", "3", "NA", "ORD", "LAX", "3", "NA", "0", ""),
    ("UA", "NA", "NA", "ORD", "JFK", "NA", "NA", "1", "A"),
    ("UA", "NA", "NA", "LAX", "JFK", "NA", "NA", "1", "C"),
    ("9E", "NA", "NA", "PVU", "ORD", "NA", "NA", "1", "C"),
    ("9E", "NA", "NA", "PVU", "ORD", "NA", "NA", "1", "B"),
    ("9E", "NA", "NA", "PVU", "ORD", "NA", "NA", "1", "D"),
    ("9E", "NA", "NA", "PVU", "ORD", "NA", "NA", "1", "NA"),
    ("9E", "NA", "NA", "PVU", "ORD", "NA", "NA", "1", ""),
    ("9E", "NA", "NA", "PVU", "ORD", "NA", "NA", "1", "E"),
    ("ML", "50", "50", "JFK", "LAX", "6", "25", "0", "B"),
]


@pytest.fixture()
def edge_raw(spark):
    return raw_rows(spark, [dict(zip(EDGE_COLUMNS, r)) for r in EDGE_ROWS])
