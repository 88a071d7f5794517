"""Remove passages that an earlier document already has.

A window is a run of consecutive words.  Every word covered by a window whose
words also start somewhere in a document with a smaller id is removed, so the
first document keeps a shared passage and the others lose it.

Grouping every window of a large corpus would shuffle several times its size,
so a count-min sketch goes first.  Each task counts the *anchors* of its
windows (the smallest code among the short word runs inside a window; equal
windows have equal anchors) in two rows of cells, partial counts are merged
cell range by cell range, and only windows whose anchor is estimated in two
or more documents are grouped exactly.  The sketch can overestimate, never
underestimate: a window that repeats is always grouped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.tables import saved, small_batches
from tarmac.llm.words import Words, chunks, signed

SLICE_CELLS = 1 << 16
FLUSH_CELLS = 1 << 21
ROWS = 2


def _anchors(words: Words, window: int) -> np.ndarray:
    """For the window starting at each word, its smallest short run of words."""
    short = max(1, min(5, window))
    low, reach, wanted = words.runs(short), 1, window - short + 1
    while reach < wanted:
        step = min(reach, wanted - reach)
        low[: len(low) - step] = np.minimum(low[: len(low) - step], low[step:])
        reach += step
    return low


def _cells(anchors: np.ndarray, cells: int) -> list[np.ndarray]:
    """The anchors' cell in each row of the sketch."""
    return [(anchors >> np.uint64(shift)) % np.uint64(cells) for shift in (0, 31)][:ROWS]


def repeated_cells(docs: DataFrame, window: int, cells: int, common: int = 16) -> tuple[np.ndarray, np.ndarray]:
    """The sketch's cells that anchors of two or more documents fall into, and
    those among them that are common everywhere.

    One bit per cell and row each: ``ROWS * cells / 4`` bytes, whatever the
    corpus.  A common cell is counted more than ``common`` times, and more than
    once for each partial count, which holds about two million cells; so
    common cells never number more than that.
    """
    slices = max(1, cells // SLICE_CELLS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Partial counts of this task, two at most per cell."""
        held: list[np.ndarray] = []
        size = 0

        def flush() -> pa.RecordBatch:
            found, times = np.unique(np.concatenate(held), return_counts=True)
            found = np.repeat(found, np.minimum(times, 2))
            part, cuts = np.unique(found // SLICE_CELLS, return_index=True)
            parts = [(x % SLICE_CELLS).astype(np.uint16).tobytes() for x in np.split(found, cuts[1:])]
            return pa.RecordBatch.from_arrays([pa.array(part.astype(np.int32)), pa.array(parts, pa.binary())], ["slice", "cells"])

        for batch in batches:
            for _, words in chunks(batch.column(0)):
                anchors, text = _anchors(words, window), words.text
                keep = words.fits(window)
                keep[1:] &= (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1]) | ~keep[:-1]
                anchors, text = anchors[keep], text[keep].astype(np.uint64)
                for row, cell in enumerate(_cells(anchors, cells)):
                    own = np.unique((text << np.uint64(40)) | cell) & np.uint64((1 << 40) - 1)
                    held.append(own + np.uint64(row * slices * SLICE_CELLS))
                    size += len(own)
                if size >= FLUSH_CELLS:
                    yield flush()
                    held, size = [], 0
        if size:
            yield flush()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add up the partial counts, one cell range after the other."""
        current, parts, counts = -1, 0, np.zeros(SLICE_CELLS, np.uint32)

        def flush() -> pa.RecordBatch:
            high = [counts > least for least in (1, max(common, parts))]
            bits = [pa.array([np.packbits(x).tobytes() if x.any() else None], pa.binary()) for x in high]
            return pa.RecordBatch.from_arrays([pa.array([current], pa.int32()), *bits], ["slice", "repeated", "common"])

        for batch in batches:
            for part, own in zip(batch.column(0).to_pylist(), batch.column(1)):
                if part != current:
                    if current >= 0:
                        yield flush()
                    current, parts = part, 0
                    counts[:] = 0
                own = np.frombuffer(own.as_buffer(), np.uint16)
                counts[own] += 1
                counts[own[1:][own[1:] == own[:-1]]] += 1
                parts += 1
        if current >= 0:
            yield flush()

    parts = (docs.select("text").mapInArrow(count, "slice INT, cells BINARY").repartition("slice")
             .sortWithinPartitions("slice").mapInArrow(merge, "slice INT, repeated BINARY, common BINARY"))
    bits = np.zeros((2, ROWS * slices, SLICE_CELLS // 8), np.uint8)
    for part in parts.collect():
        for kind in (0, 1):
            if part[1 + kind]:
                bits[kind, part["slice"]] = np.frombuffer(part[1 + kind], np.uint8)
    return bits[0].reshape(-1), bits[1].reshape(-1)


def repeated_windows(docs: DataFrame, window: int = 13, cells: int = 1 << 27, common: int = 16) -> DataFrame:
    """``doc_id``, ``mark`` and ``starts``: where windows begin that an earlier
    document has.

    ``docs`` has ``doc_id``, ``mark`` (an INT that tells rows of one id apart)
    and ``text``.  Documents without such a window have no row.

    Most windows are shuffled once and ordered by document.  Windows that are
    common everywhere could fill a task, so their first documents are found
    by partial aggregates, and a join that Spark can broadcast or split brings
    them back.
    """
    slices = max(1, cells // SLICE_CELLS)
    repeated, everywhere = repeated_cells(docs, window, cells, common)
    spark = docs.sparkSession
    bits = [spark.sparkContext.broadcast(x) for x in ((repeated, everywhere) if everywhere.any() else (repeated,))]

    def candidates(wanted: bool):
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                marks = batch.column(1).to_numpy().astype(np.int64) << 32
                for rows, words in chunks(batch.column(2)):
                    at = np.flatnonzero(words.fits(window))
                    held = [np.ones(len(at), bool) for _ in bits]
                    for row, cell in enumerate(_cells(_anchors(words, window)[at], cells)):
                        cell = cell + np.uint64(row * slices * SLICE_CELLS)
                        for own, kind in zip(held, bits):
                            own &= (kind.value[cell >> np.uint64(3)] >> (7 - (cell & np.uint64(7))).astype(np.uint8)) & 1 == 1
                    if wanted:
                        at = at[held[0] & held[1]]
                    else:
                        at = at[held[0] & ~held[1]] if len(held) > 1 else at[held[0]]
                    text = words.text[at]
                    yield pa.RecordBatch.from_arrays([
                        batch.column(0).slice(rows.start, rows.stop - rows.start).take(pa.array(text)),
                        pa.array(marks[rows][text] + at - words.first[text]),
                        signed(words.run_at(at, window)),
                        pa.array((words.run_at(at, window, seed=1) >> np.uint64(40)).astype(np.int32)),
                    ], ["doc_id", "place", "code", "more"])

        return docs.mapInArrow(find, "doc_id BIGINT, place BIGINT, code BIGINT, more INT")

    same = Window.partitionBy("code", "more")
    found = candidates(wanted=False).withColumn("first", F.min("doc_id").over(same)).filter("doc_id > first")
    if len(bits) > 1:
        first = saved(candidates(wanted=True).groupBy("code", "more").agg(F.min("doc_id").alias("first")), "common-windows")
        found = found.unionByName(candidates(wanted=True).join(first, ["code", "more"]).filter("doc_id > first"))
    return (found.groupBy("doc_id", F.shiftright("place", 32).cast("int").alias("mark"))
            .agg(F.collect_set(F.col("place").bitwiseAND(0xFFFFFFFF).cast("int")).alias("starts")))


def remove_repeated_passages(docs: DataFrame, window: int = 13, cells: int = 1 << 27, common: int = 16) -> DataFrame:
    """Every document with the words left after repeated passages are removed.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``text`` (the words
    left, joined by one blank).  Words are runs of anything but blanks and
    control white space, compared as written.  NULL and empty texts have no
    words; texts shorter than a window keep theirs; rows that repeat a
    document id are one document, never earlier than itself, and are each
    returned.  ``doc_id`` must not be NULL for a text to lose words.  Very long
    texts take several times their own size in a worker.  Other columns are
    ignored.

    ``cells`` sizes the sketch (``cells / 2`` bytes, broadcast once); with
    fewer than about four cells per hundred words more windows are grouped
    than needed, and the result stays the same.  ``common`` is how often a
    window occurs at least before it counts as common; it leaves the result
    as it is, too.
    """
    small_batches(docs.sparkSession)
    unique = docs.groupBy("doc_id").count().filter("count > 1").isEmpty()
    docs = docs.select("doc_id", (F.lit(0) if unique else F.hash("text")).alias("mark"), "text")
    starts = saved(repeated_windows(docs, window, cells, common), "repeated-windows")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            listed = batch.column(2)
            for rows, words in chunks(batch.column(1)):
                own = listed.slice(rows.start, rows.stop - rows.start)
                which = _parents(own)
                change = np.zeros(len(words.code) + 1, np.int64)
                at = words.first[which] + own.flatten().to_numpy()
                np.add.at(change, at, 1)
                np.add.at(change, at + window, -1)
                gone = np.cumsum(change[:-1]) > 0
                lost = np.bincount(words.text[gone], minlength=len(own))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(rows.start, len(own)), pa.array(words.count), pa.array(lost.astype(np.int64)),
                    _joined(words, ~gone),
                ], ["doc_id", "n_words", "n_removed", "text"])

    return (docs.join(starts, ["doc_id", "mark"], "left").select("doc_id", "text", "starts")
            .mapInArrow(cut, "doc_id BIGINT, n_words BIGINT, n_removed BIGINT, text STRING"))


def _parents(column: pa.Array) -> np.ndarray:
    """The row of each value of a list column."""
    sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return np.repeat(np.arange(len(column)), sizes)


def _joined(words: Words, keep: np.ndarray) -> pa.Array:
    """Each text's kept words, joined by one blank."""
    begin, end, text = words.begin[keep], words.end[keep], words.text[keep]
    size = end - begin + 1
    stop = np.cumsum(size)
    last = np.flatnonzero(np.diff(text, append=-1))
    out = np.full(int(stop[-1]) if len(stop) else 0, 0x20, np.uint8)
    copied = np.ones(len(out), bool)
    copied[stop - 1] = False
    shift = np.repeat(begin - (stop - size), size - 1)
    out[copied] = words.data[np.flatnonzero(copied) + shift]
    used = np.ones(len(out), bool)
    used[stop[last] - 1] = False
    lengths = np.bincount(text, weights=size, minlength=len(words.count)).astype(np.int64)
    lengths[text[last]] -= 1
    offsets = np.concatenate(([0], np.cumsum(lengths)))
    return pa.LargeStringArray.from_buffers(len(lengths), pa.py_buffer(offsets), pa.py_buffer(out[used])).cast(pa.string())
