"""Top-k and bottom-k lists with a fixed tie order.

``highest``: the k largest metrics, rank 1 largest, ties by key ascending.
``lowest``: the k smallest, rank 1 smallest, ties by key descending.
NULL metrics never rank.  With fewer than 2k keys a key may sit on both
sides.  Strings compare in byte order (Spark's binary collation).

Without groups, each side is a ``TakeOrderedAndProject`` (each partition
keeps its own k best, then the k are merged), so no full sort or
single-partition shuffle of the input happens.  With groups, both row
numbers come from windows partitioned by the group over the (already
aggregated) input, and one generator emits the kept sides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HIGHEST = "highest"
LOWEST = "lowest"


def _high_order(key: str, metric: str):
    return [F.col(metric).desc(), F.col(key).asc()]


def _low_order(key: str, metric: str):
    return [F.col(metric).asc(), F.col(key).desc()]


def top_k(df: DataFrame, key: str, metric: str, k: int = 3) -> DataFrame:
    """``rank, key, metric``: the k largest metrics."""
    order = _high_order(key, metric)
    best = df.where(F.col(metric).isNotNull()).select(key, metric).orderBy(*order).limit(k)
    return best.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), key, metric)


def bottom_k(df: DataFrame, key: str, metric: str, k: int = 3) -> DataFrame:
    """``rank, key, metric``: the k smallest metrics."""
    order = _low_order(key, metric)
    best = df.where(F.col(metric).isNotNull()).select(key, metric).orderBy(*order).limit(k)
    return best.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), key, metric)


def extremes(df: DataFrame, key: str, metric: str, k: int = 3,
             by: Sequence[str] | None = None, extra: Sequence[str] = ()) -> DataFrame:
    """``by..., side, rank, key, metric, extra...``: both lists.

    ``extra`` columns ride along with each ranked row.
    """
    cols = [*(by or []), key, metric, *extra]
    ranked = df.where(F.col(metric).isNotNull()).select(*cols)
    if not by:
        sides = []
        for side, order in ((HIGHEST, _high_order(key, metric)), (LOWEST, _low_order(key, metric))):
            best = ranked.orderBy(*order).limit(k)
            sides.append(best.select(F.lit(side).alias("side"),
                                     F.row_number().over(Window.orderBy(*order)).alias("rank"),
                                     key, metric, *extra))
        return sides[0].unionByName(sides[1])
    hi = Window.partitionBy(*by).orderBy(*_high_order(key, metric))
    lo = Window.partitionBy(*by).orderBy(*_low_order(key, metric))
    numbered = ranked.select(*cols, F.row_number().over(hi).alias("_hi"), F.row_number().over(lo).alias("_lo"))
    sides = F.array(
        F.struct(F.lit(HIGHEST).alias("side"), F.col("_hi").alias("rank")),
        F.struct(F.lit(LOWEST).alias("side"), F.col("_lo").alias("rank")),
    )
    kept = F.filter(sides, lambda s: s["rank"] <= k)
    return numbered.select(*cols, F.inline(kept)).select(*by, "side", "rank", key, metric, *extra)


def top_one(df: DataFrame, key: str, metric: str, by: Sequence[str] | None = None) -> DataFrame:
    """The single largest metric (ties to the first key in byte order)."""
    order = _high_order(key, metric)
    if not by:
        return df.where(F.col(metric).isNotNull()).select(key, metric).orderBy(*order).limit(1)
    w = Window.partitionBy(*by).orderBy(*order)
    return (df.where(F.col(metric).isNotNull()).withColumn("_r", F.row_number().over(w))
            .where(F.col("_r") == 1).select(*by, key, metric))


def empty_result_notice(report: DataFrame, message: str) -> DataFrame:
    """One ``message`` row when ``report`` has no row, otherwise none.

    A single global count (one small partial aggregate per task).
    """
    return (report.agg(F.count(F.lit(1)).alias("n")).where(F.col("n") == 0)
            .select(F.lit(message).alias("message")))
