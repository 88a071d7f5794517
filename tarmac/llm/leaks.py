"""Find benchmark passages in training documents.

Every run of ``window`` words of a benchmark item must be found wherever a
document has it, word for word.  That is a set join on short shingles: a run
that occurs in a document has all its shingles there, so looking for its
rarest shingle alone is enough (the prefix filter).  Shingles are ranked by
their count over all documents.  A shingle found gives the only place where
the run can start (positional bound) and the run must fit its text (length
bound); then all its words are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.tables import saved, small_batches
from tarmac.llm.words import PLAIN, Words, chunks, lists, signed

SHINGLE = 5
FILTER_BITS = 22


def benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """One row per item and run of words to look for: ``item_id`` (as text),
    the run's ``size``, two codes of its words and its shingles' codes."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, words in chunks(batch.column(1), PLAIN, lower=True):
                own = batch.column(0).slice(rows.start, rows.stop - rows.start)
                for size in np.unique(np.minimum(words.count, window)):
                    if size == 0:
                        continue
                    at = np.flatnonzero(words.fits(size) & (np.minimum(words.count, window)[words.text] == size))
                    short = min(SHINGLE, size)
                    shingles = words.runs(short)[at[:, None] + np.arange(size - short + 1)]
                    yield pa.RecordBatch.from_arrays([
                        own.take(pa.array(words.text[at])), pa.array(np.full(len(at), size, np.int32)),
                        signed(words.runs(size)[at]), signed(words.runs(size, seed=1)[at]),
                        lists(signed(shingles.reshape(-1)), np.full(len(at), shingles.shape[1])),
                    ], ["item_id", "size", "code", "more", "shingles"])

    return (benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text")
            .mapInArrow(split, "item_id STRING, size INT, code BIGINT, more BIGINT, shingles ARRAY<BIGINT>"))


class Lookup:
    """Sorted codes with a small bit table in front, to test many values."""

    def __init__(self, codes: np.ndarray):
        self.codes = np.unique(codes)
        self.bits = np.zeros(1 << FILTER_BITS, bool)
        self.bits[self.codes >> np.uint64(64 - FILTER_BITS)] = True

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where ``values`` holds one of the codes, and which."""
        at = np.flatnonzero(self.bits[values >> np.uint64(64 - FILTER_BITS)])
        which = np.minimum(np.searchsorted(self.codes, values[at]), max(0, len(self.codes) - 1))
        hit = self.codes[which] == values[at] if len(self.codes) else np.zeros(len(at), bool)
        return at[hit], which[hit]


def _shingle_counts(docs: DataFrame, lookups: dict[int, Lookup]) -> dict[int, np.ndarray]:
    """How often each looked-up shingle occurs in all documents, by its length."""
    shared = docs.sparkSession.sparkContext.broadcast(lookups)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = {short: np.zeros(len(x.codes), np.int64) for short, x in shared.value.items()}
        for batch in batches:
            for _, words in chunks(batch.column(0), PLAIN, lower=True):
                for short, lookup in shared.value.items():
                    at, which = lookup.find(words.runs(short))
                    np.add.at(total[short], which[words.fits(short)[at]], 1)
        for short, counts in total.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(used), short, np.int32)), pa.array(used), pa.array(counts[used])], ["short", "which", "n"])

    out = {short: np.zeros(len(x.codes), np.int64) for short, x in lookups.items()}
    rows = docs.select("text").mapInArrow(count, "short INT, which BIGINT, n BIGINT").groupBy("short", "which").agg(F.sum("n").alias("n"))
    for row in rows.collect():
        out[row["short"]][row["which"]] = row["n"]
    return out


def _prefixes(docs: DataFrame, block: pa.Table) -> list[tuple]:
    """For each run length: a lookup of the runs' rarest shingles, and for each
    shingle the runs that start ``offset`` words before it."""
    sizes = block["size"].to_numpy()
    groups = {}
    for size in np.unique(sizes):
        rows = block.filter(pa.array(sizes == size)).combine_chunks()
        shingles = np.concatenate([x.values.slice(x.offset * x.type.list_size, len(x) * x.type.list_size).to_numpy()
                                   for x in rows["shingles"].cast(pa.list_(pa.int64(), size - min(SHINGLE, size) + 1)).chunks])
        groups[int(size)] = (rows, shingles.view(np.uint64).reshape(rows.num_rows, -1))
    by_length: dict[int, list[np.ndarray]] = {}
    for size, (_, shingles) in groups.items():
        by_length.setdefault(min(SHINGLE, size), []).append(shingles.reshape(-1))
    lookups = {short: Lookup(np.concatenate(x)) for short, x in by_length.items()}
    counts = _shingle_counts(docs, lookups) if lookups else {}
    out = []
    for size, (rows, shingles) in groups.items():
        short = min(SHINGLE, size)
        offset = counts[short][np.searchsorted(lookups[short].codes, shingles)].argmin(axis=1)
        rarest = shingles[np.arange(len(shingles)), offset]
        order = np.argsort(rarest, kind="stable")
        lookup = Lookup(rarest)
        edges = np.searchsorted(rarest[order], lookup.codes, side="left"), np.searchsorted(rarest[order], lookup.codes, side="right")
        out.append((size, short, lookup, *edges, offset[order],
                    rows["code"].to_numpy().view(np.uint64)[order], rows["more"].to_numpy().view(np.uint64)[order]))
    return out


def _occurrences(words: Words, prefixes: list[tuple]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, size and code of every benchmark run found in a chunk of texts."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))]
    for size, short, lookup, low, high, offset, code, more in prefixes:
        at, which = lookup.find(words.runs(short))
        n = high[which] - low[which]
        run = np.repeat(low[which] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        start = np.repeat(at, n) - offset[run]
        text = words.text[np.repeat(at, n)]
        fits = (start >= words.first[text]) & (start + size <= words.first[text + 1])
        start, run = start[fits], run[fits]
        same = (words.run_at(start, size) == code[run]) & (words.run_at(start, size, seed=1) == more[run])
        found.append((start[same], np.full(same.sum(), size), code[run[same]]))
    return tuple(np.concatenate(x) for x in zip(*found))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = 13, block_windows: int = 1 << 19) -> DataFrame:
    """Per document, how much of it stands in a benchmark, and in which items.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside an occurrence of
    ``window`` consecutive words of an item; an item with fewer words is looked
    for whole) and ``items`` (the items' ids as text, sorted).

    Words are runs of digits, letters and non-ASCII characters, A-Z and a-z
    alike.  NULL and empty texts have no words, on either side; an item
    without words is never found; a NULL item id reads as ``''``.  ``doc_id``
    names one text: rows that repeat it are counted as one document.  Other
    columns are ignored.

    The benchmark is searched in blocks of about ``block_windows`` distinct
    runs, each small enough to broadcast; a larger benchmark takes more
    blocks, not more memory.
    """
    small_batches(docs.sparkSession)
    windows = saved(benchmark_windows(benchmark, window), "benchmark-windows")
    runs = windows.select("size", "code", "more", "shingles").dropDuplicates(["size", "code", "more"])
    blocks = max(1, -(-runs.count() // block_windows))

    def search(prefixes: list[tuple]) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(prefixes)

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows, words in chunks(batch.column(1), PLAIN, lower=True):
                    start, size, code = _occurrences(words, shared.value)
                    change = np.zeros(len(words.code) + 1, np.int64)
                    np.add.at(change, start, 1)
                    np.add.at(change, start + size, -1)
                    hit = np.flatnonzero(np.cumsum(change[:-1]) > 0)
                    text = words.text[hit]
                    own = np.unique(np.stack([words.text[start].astype(np.uint64), code]), axis=1)
                    n = len(words.count)
                    yield pa.RecordBatch.from_arrays([
                        batch.column(0).slice(rows.start, n), pa.array(words.count),
                        lists(pa.array((hit - words.first[text]).astype(np.int32)), np.bincount(text, minlength=n)),
                        lists(signed(np.ascontiguousarray(own[1])), np.bincount(own[0].astype(np.int64), minlength=n)),
                    ], ["doc_id", "n_words", "hit", "codes"])

        return docs.select("doc_id", "text").mapInArrow(scan, "doc_id BIGINT, n_words BIGINT, hit ARRAY<INT>, codes ARRAY<BIGINT>")

    found = None
    for k in range(blocks):
        block = search(_prefixes(docs, runs.filter(F.pmod("code", F.lit(blocks)) == k).toArrow()))
        found = block if found is None else found.unionAll(block)
    found = saved(found, "benchmark-hits")

    words = found.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"),
        F.size(F.array_distinct(F.flatten(F.collect_list("hit")))).cast("long").alias("n_hit"))
    items = (found.select("doc_id", F.explode("codes").alias("code")).join(windows.select("code", "item_id").distinct(), "code")
             .groupBy("doc_id").agg(F.sort_array(F.collect_set("item_id")).alias("items")))
    return (words.join(items, "doc_id", "left")
            .withColumn("items", F.coalesce("items", F.array().cast("array<string>"))))


def remove_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 13, one_in: int = 20) -> DataFrame:
    """The documents without those where at least one word, and one in
    ``one_in``, stands in a benchmark.  Columns and other rows are unchanged."""
    leaked = benchmark_hits(docs, benchmark, window).filter((F.col("n_hit") > 0) & (F.col("n_hit") * one_in >= F.col("n_words")))
    return docs.join(leaked.select("doc_id"), "doc_id", "left_anti").select(docs.columns)
