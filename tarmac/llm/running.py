"""Running totals of array columns, without leaving column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK = 128


def running_totals(column: str) -> Column:
    """An array's sums from its start to each of its places.

    ``column`` names an array of INT.  A list that grows by one is copied each
    time, so totals are built in blocks, and then put on top of each other:
    the work stays in proportion to the array.
    """
    values, none = F.col(column), F.array().cast("array<int>")

    def add(state: Column, value: Column) -> Column:
        total = state["total"] + value
        return F.struct(total.alias("total"), F.array_append(state["seen"], total).alias("seen"))

    def stack(state: Column, block: Column) -> Column:
        return F.struct((state["total"] + block["total"]).alias("total"),
                        F.array_append(state["seen"], F.transform(block["seen"], lambda x: x + state["total"])).alias("seen"))

    starts = F.when(F.size(values) > 0, F.sequence(F.lit(1), F.size(values), F.lit(BLOCK))).otherwise(none)
    blocks = F.transform(starts, lambda at: F.aggregate(F.slice(values, at, F.lit(BLOCK)), F.struct(F.lit(0).alias("total"), none.alias("seen")), add))
    start = F.struct(F.lit(0).alias("total"), F.array().cast("array<array<int>>").alias("seen"))
    return F.aggregate(blocks, start, stack, lambda state: F.flatten(state["seen"]))
