"""Splitting raw comma-separated flight lines into their 29 text fields.

The split runs as built-in expressions: a plain comma split for lines
without a double quote (nearly all of them), and a quote-aware split only
for lines that hold one.  Quotes are paired from the left; a comma between
two of a pair belongs to the field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 fields of an on-time record, in file order.
RAW_FIELDS = [
    "year", "month", "day_of_month", "day_of_week",
    "dep_time", "crs_dep_time", "arr_time", "crs_arr_time",
    "unique_carrier", "flight_num", "tail_num",
    "actual_elapsed_time", "crs_elapsed_time", "air_time",
    "arr_delay", "dep_delay", "origin", "dest", "distance",
    "taxi_in", "taxi_out", "cancelled", "cancellation_code", "diverted",
    "carrier_delay", "weather_delay", "nas_delay", "security_delay", "late_aircraft_delay",
]

# One field after its comma: text and quoted parts; an unpaired quote runs to
# the end of the line.
_FIELD = r',((?:[^",]++|"[^"]*+(?:"|\z))*+)'


def clean_line(line: str | Column) -> Column:
    """Drop one trailing carriage return and a leading byte-order mark."""
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(F.regexp_replace(c, "\r\\z", ""), "^\ufeff", "")


def split_csv_line(line: str | Column) -> Column:
    """``array<string>`` of the line's fields, quoted fields unquoted.

    A field wrapped in double quotes loses them and ``""`` inside it becomes
    ``"``.  Nothing is trimmed and ``NA`` is kept as text.
    """
    c = F.col(line) if isinstance(line, str) else line
    plain = F.split(c, ",", -1)
    quoted = F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), c), F.lit(_FIELD), F.lit(1)),
        lambda f: F.when(
            (F.length(f) >= 2) & f.startswith('"') & f.endswith('"'),
            F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"')),
        ).otherwise(f),
    )
    return F.when(c.contains('"'), quoted).otherwise(plain)


def fields_from_array(arr: Column) -> list[Column]:
    """The 29 named fields of a split line; absent trailing ones are NULL."""
    return [F.try_element_at(arr, F.lit(i + 1)).alias(name) for i, name in enumerate(RAW_FIELDS)]
