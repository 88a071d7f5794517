"""Attaching carrier and airport names, and finding codes the lookups lack.

A ranked report has at most 2k rows, so it is the side that is broadcast:
the lookup is scanned once and filtered by a semi join against the report's
keys (lookup codes are unique, so at most 2k rows survive), and that bounded
result is broadcast into the left join that keeps every report row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_names(report: DataFrame, report_key: str, lookup: DataFrame, lookup_key: str,
                 names: dict[str, str]) -> DataFrame:
    """``report`` plus the ``names`` columns (lookup column -> output name).

    A key missing from the lookup gets NULL names; no report row is dropped.
    """
    keys = report.select(F.col(report_key).alias(lookup_key)).distinct()
    matched = lookup.join(F.broadcast(keys), on=lookup_key, how="left_semi").select(
        F.col(lookup_key).alias("_lk"), *[F.col(src).alias(dst) for src, dst in names.items()])
    joined = report.join(F.broadcast(matched), report[report_key] == matched["_lk"], "left")
    return joined.drop("_lk")


def unknown_codes(counts: DataFrame, key: str, lookup: DataFrame, lookup_key: str) -> DataFrame:
    """Rows of ``counts`` whose ``key`` has no exactly equal lookup code.

    ``counts`` is already aggregated per code; the anti join's strategy is
    left to Spark, which broadcasts the lookup only when its measured size is
    under the broadcast threshold.
    """
    codes = lookup.select(F.col(lookup_key).alias("_code"))
    return counts.join(codes, counts[key] == codes["_code"], "left_anti")
