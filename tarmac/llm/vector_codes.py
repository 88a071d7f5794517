"""Compress vectors to a few bytes each, by product quantisation.

Vectors become integers and are cut into parts; each part has a codebook of
its own, and a vector is coded by its parts' nearest entries.

The nearest entry is found by an equal-average search.  Entries are sorted by
the sum of their components.  Two parts whose sums differ by g are at least
g * g / dimension apart, so a search that starts at the part's own sum and
moves outward can stop as soon as that bound is above the best distance.

A round of learning is one pass over the vectors.  Tasks add up the parts of
each entry, and only these sums, as many as the codebooks have components,
reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.tables import saved

LARGEST = 1 << 26


class Codes(NamedTuple):
    """``rows`` (vec_id, label, codes, error) and the codebooks, an integer
    array by part, entry and position within the part."""

    rows: DataFrame
    codebooks: np.ndarray


def nearest(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each part's nearest entry, the lower one of equals, and its squared distance."""
    sums = book.sum(axis=1)
    order = np.argsort(sums, kind="stable")
    edge = np.concatenate(([-np.inf], sums[order], [np.inf]))
    own = parts.sum(axis=1)
    right = np.searchsorted(edge, own)
    left = right - 1
    which, best = np.full(len(parts), len(book)), np.full(len(parts), np.iinfo(np.int64).max)
    open_ = np.arange(len(parts))
    while len(open_):
        below, above = own[open_] - edge[left[open_]], edge[right[open_]] - own[open_]
        gap = np.minimum(below, above)
        # Sums are exact; the margin keeps rounding from ending a search early.
        go = np.isfinite(gap) & (gap * gap <= best[open_] * float(book.shape[1]) * (1 + 1e-9))
        open_, down = open_[go], (below <= above)[go]
        entry = order[np.where(down, left[open_], right[open_]) - 1]
        distance = ((parts[open_] - book[entry]) ** 2).sum(axis=1)
        better = (distance < best[open_]) | ((distance == best[open_]) & (entry < which[open_]))
        which[open_[better]], best[open_[better]] = entry[better], distance[better]
        left[open_] -= down
        right[open_] += ~down
    return which, best


def _whole_numbers(vectors: DataFrame, parts: int, scale: int) -> DataFrame:
    """``vec_id``, ``label`` and ``whole``, the vector in integers, of all usable rows."""
    x = F.transform("embedding", lambda v: F.floor(v.cast("double") * scale))
    damaged = F.exists("embedding", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    held = F.transform(x, lambda v: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), v)).cast("int"))
    usable = vectors.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & (F.size("embedding") % parts == 0))
    usable = saved(usable.where(~damaged).select("vec_id", "label", held.alias("whole")), "whole-vectors")
    length = usable.groupBy(F.size("whole").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return usable.where(F.size("whole") == (length.n if length else 0))


def compress_vectors(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096) -> Codes:
    """Learn codebooks from ``vectors`` (``vec_id``, ``embedding``, ``label``) and
    code every row with them.

    A component x becomes floor(``scale`` * x).  Codebooks start as the parts of
    the vectors with the smallest ids.  Each round moves every entry to the
    mean of its parts, rounded down; entries that no part chose stay.

    Rows are dropped whose vector is NULL, empty or holds a NULL or non-finite
    component, or whose length can't be cut evenly or is not the most common
    one.  Integers beyond 2**26 are held there.  Fewer rows than ``entries``
    make smaller codebooks, and an empty table none.  Repeated rows each count
    and are each returned.  Other columns are ignored.
    """
    whole = _whole_numbers(vectors, parts, scale)
    first = np.array([r.whole for r in whole.orderBy("vec_id", "whole").limit(entries).collect()], np.int64)
    if not len(first):
        rows = whole.select("vec_id", "label", F.array().cast("array<int>").alias("codes"), F.lit(0).cast("bigint").alias("error"))
        return Codes(rows, np.zeros((parts, 0, 0), np.int64))
    books = first.reshape(len(first), parts, -1).transpose(1, 0, 2)

    def cut(column: pa.Array) -> np.ndarray:
        return column.flatten().to_numpy().astype(np.int64).reshape(len(column), *books.shape[::2])

    def sums(books: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        """A task's sum of the parts at each entry, and their number."""
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
            for batch in batches:
                for part, own in enumerate(cut(batch.column(0)).transpose(1, 0, 2)):
                    np.add.at(total[part], nearest(own, books[part])[0], np.pad(own, ((0, 0), (0, 1)), constant_values=1))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size, dtype=np.int32)), pa.array(total.reshape(-1))], ["slot", "total"])

        return add

    for _ in range(rounds):
        found = whole.select("whole").mapInArrow(sums(books), "slot INT, total BIGINT").groupBy("slot").agg(F.sum("total")).collect()
        total = np.zeros(books.shape[0] * books.shape[1] * (books.shape[2] + 1), np.int64)
        for slot, value in found:
            total[slot] = value
        total = total.reshape(*books.shape[:2], -1)
        count = total[..., -1:]
        books = np.where(count > 0, total[..., :-1] // np.maximum(count, 1), books)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [nearest(own, books[part]) for part, own in enumerate(cut(batch.column(2)).transpose(1, 0, 2))]
            codes = pa.array(np.stack([which for which, _ in found], axis=1).astype(np.int32).reshape(-1))
            starts = pa.array(np.arange(0, len(codes) + 1, parts, dtype=np.int32))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.ListArray.from_arrays(starts, codes),
                                              pa.array(sum(best for _, best in found))], ["vec_id", "label", "codes", "error"])

    return Codes(whole.mapInArrow(code, "vec_id BIGINT, label INT, codes ARRAY<INT>, error BIGINT"), books)
