"""Quality rules for documents: counts inside a text, and lines that stand in
many documents of one source.

Menus, notices and other boilerplate repeat across the documents of a source.
Each line is hashed after folding case, digits and blanks; the documents that
have it are counted per source, and lines above the limit are taken out of
every text.  A document with too little left is rejected.

Copies of one document must not make its own lines look like boilerplate, so
documents of a source with the same folded lines count as one, both for their
lines and for the size of the source.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.tables import saved, small_batches
from tarmac.llm.words import LOWER, Words, chunks, codes_between, lists, mix, signed, totals

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
CONTINUES = (np.arange(256) & 0xC0) == 0x80
FOLDED = np.where((np.arange(256) >= 0x30) & (np.arange(256) <= 0x39), 0x30, LOWER).astype(np.uint8)
REPEAT_WINDOW = 5

MEASURES = ("n_words BIGINT, word_chars BIGINT, n_symbols BIGINT, n_dup_lines BIGINT, n_repeat_words BIGINT, "
            "lines ARRAY<BIGINT>, line_words ARRAY<INT>")


class Lines:
    """The lines with a word in a chunk of texts: the words ``low`` to ``high``
    of text ``text``, the bytes ``begin`` to ``end``, and the folded ``code``."""

    def __init__(self, words: Words):
        breaks = np.flatnonzero(words.data == 0x0A)
        number = np.searchsorted(breaks, words.begin) + words.text
        self.low = np.flatnonzero(np.diff(number, prepend=-1))
        self.high = np.append(self.low[1:], len(number)).astype(np.int64)
        self.text = words.text[self.low]
        at = np.searchsorted(breaks, words.begin[self.low])
        edges = np.concatenate(([-1], breaks, [len(words.data)]))
        self.begin = np.maximum(edges[at] + 1, words.offsets[self.text])
        self.end = np.minimum(edges[at + 1], words.offsets[self.text + 1])
        folded = mix(codes_between(FOLDED[words.data], words.begin, words.end))
        place = np.arange(len(folded), dtype=np.uint64) - np.repeat(self.low, self.high - self.low).astype(np.uint64)
        self.code = mix(totals(mix(folded + place).view(np.int64), np.append(self.low, len(folded))).view(np.uint64))


def _repeated_words(words: Words) -> np.ndarray:
    """Words per text inside a window that the text has twice or more."""
    at = np.flatnonzero(words.fits(REPEAT_WINDOW))
    code = mix(words.runs(REPEAT_WINDOW)[at] + words.text[at].astype(np.uint64))
    ordered = np.sort(code)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    start = at[np.isin(code, twice)] if len(twice) else at[:0]
    change = np.zeros(len(words.code) + 1, np.int64)
    np.add.at(change, start, 1)
    np.add.at(change, start + REPEAT_WINDOW, -1)
    return totals(np.cumsum(change[:-1]) > 0, words.first)


def _measure(column: pa.Array) -> pa.Array:
    parts = []
    for _, words in chunks(column):
        lines, n = Lines(words), len(words.count)
        inside = np.zeros(len(words.data) + 1, np.int64)
        inside[words.begin] += 1
        inside[words.end] -= 1
        order = np.lexsort((codes_between(words.data, lines.begin, lines.end), lines.text))
        raw = codes_between(words.data, lines.begin, lines.end)[order]
        again = np.zeros(len(order), bool)
        again[1:] = (raw[1:] == raw[:-1]) & (np.diff(lines.text[order]) == 0)
        per_text = np.bincount(lines.text, minlength=n)
        parts.append(pa.StructArray.from_arrays([
            pa.array(words.count.astype(np.int64)),
            pa.array(totals((np.cumsum(inside[:-1]) > 0) & ~CONTINUES[words.data], words.offsets)),
            pa.array(totals(SYMBOLS[words.data], words.offsets)),
            pa.array(np.bincount(lines.text[order][again], minlength=n).astype(np.int64)),
            pa.array(_repeated_words(words)),
            lists(signed(lines.code), per_text), lists(pa.array((lines.high - lines.low).astype(np.int32)), per_text),
        ], [field.split()[0] for field in MEASURES.split(", ")]))
    return pa.chunked_array(parts).combine_chunks()


def measured(text: str | Column) -> Column:
    """Counts of a text and the folded hashes of its lines, as one struct."""

    @F.arrow_udf(MEASURES)
    def measure(column: pa.Array) -> pa.Array:
        return _measure(column)

    return measure(text)


def common_lines(lines: DataFrame, share: float, least: int) -> DataFrame:
    """Per source, the lines in more than ``share`` of its distinct documents
    and more than ``least``: ``host`` and ``common``.

    ``lines`` has ``host`` and each document's line hashes.  A source has at
    most ``1 / share`` times as many such lines as a document has lines.
    """
    distinct = lines.select("host", F.array_sort(F.array_distinct("lines")).alias("lines")).distinct()
    seen = distinct.select("host", F.explode("lines").alias("line")).groupBy("host", "line").agg(F.count("*").alias("n"))
    size = distinct.groupBy("host").agg(F.count("*").alias("documents"))
    same = seen["host"].eqNullSafe(size["host"])
    return (seen.filter(F.col("n") > least).join(size, same).filter(F.col("n") > share * F.col("documents"))
            .groupBy(seen["host"]).agg(F.collect_list("line").alias("common")))


def quality_rules(docs: DataFrame, share: float = 0.05, least: int = 20, least_left: float = 0.3) -> DataFrame:
    """Counts and verdict of the quality rules for every document.

    Returns ``doc_id``, ``n_words``, ``word_chars`` (characters in words),
    ``n_symbols`` (of ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that
    equal an earlier line), ``n_repeat_words`` (words in five-word windows
    that the text has twice or more), ``n_common_words`` (in lines that stand
    in more than ``share`` of the source's distinct documents and more than
    ``least``),
    ``base_failed`` (fewer than ten words, or over a fifth repeated) and
    ``kept`` (not failed, and at least ``least_left`` of the words are in
    other lines).

    Words are runs of anything but blanks and control white space.  NULL and
    empty texts have no words and fail.  Documents without a source form a
    source of their own.  Every row is judged by itself, repeated ids too, and
    other columns are ignored.
    """
    small_batches(docs.sparkSession)
    known = saved(docs.select("doc_id", F.col("source").alias("host"), measured("text").alias("m")).select("doc_id", "host", "m.*"), "measures")
    common = saved(common_lines(known.select("host", "lines"), share, least), "common-lines")
    in_common = F.aggregate(
        F.arrays_zip("lines", "line_words"), F.lit(0).cast("long"),
        lambda n, x: n + F.when(F.array_contains("common", x["lines"]), x["line_words"]).otherwise(0))
    return (known.join(common.withColumnRenamed("host", "listed"), F.col("host").eqNullSafe(F.col("listed")), "left")
            .withColumn("n_common_words", F.when(F.col("common").isNull(), 0).otherwise(in_common))
            .withColumn("base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))
            .withColumn("kept", ~F.col("base_failed") & (F.col("n_words") - F.col("n_common_words") >= least_left * F.col("n_words")))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_common_words", "base_failed", "kept"))


def clean_documents(docs: DataFrame, share: float = 0.05, least: int = 20, least_left: float = 0.3) -> DataFrame:
    """The documents that pass :func:`quality_rules`, without the lines common
    to their source.  Columns are unchanged (``n_chars``, where there is one,
    follows the text)."""

    @F.arrow_udf("text STRING, kept BOOLEAN")
    def clean(column: pa.Array, common: pa.Array) -> pa.Array:
        texts, kept = [], []
        for rows, words in chunks(column):
            lines, repeated = Lines(words), _repeated_words(words)
            edges = np.searchsorted(lines.text, np.arange(len(words.count) + 1))
            for k, n in enumerate(words.count):
                own = slice(edges[k], edges[k + 1])
                listed = common[rows.start + k].values
                gone = np.isin(lines.code[own].view(np.int64), listed.to_numpy()) if listed is not None else np.zeros(edges[k + 1] - edges[k], bool)
                lost = int((lines.high[own] - lines.low[own])[gone].sum())
                kept.append(bool(n >= 10 and 100 * repeated[k] <= 20 * n and n - lost >= least_left * n))
                at, parts = int(words.offsets[k]), []
                for begin, end in zip(lines.begin[own][gone].tolist(), lines.end[own][gone].tolist()):
                    parts.append(words.data[at:begin].tobytes())
                    at = min(end + 1, int(words.offsets[k + 1]))
                texts.append(b"".join([*parts, words.data[at : words.offsets[k + 1]].tobytes()]).decode())
        return pa.StructArray.from_arrays([pa.array(texts, pa.string()), pa.array(kept, pa.bool_())], ["text", "kept"])

    # Else the filter below gets a cleaning pass, and Python workers, of its own.
    clean = clean.asNondeterministic()
    small_batches(docs.sparkSession)
    lines = saved(docs.select(F.col("source").alias("host"), measured("text")["lines"].alias("lines")), "lines")
    common = saved(common_lines(lines, share, least), "common-lines")
    rows = (docs.select(F.struct("*").alias("row"), F.col("source").alias("from"))
            .join(common, F.col("from").eqNullSafe(F.col("host")), "left")
            .select("row", clean("row.text", "common").alias("cleaned")).filter("cleaned.kept"))
    new = {"text": F.col("cleaned.text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length("cleaned.text").cast(docs.schema["n_chars"].dataType)
    return rows.select([new.get(name, F.col("row").getField(name)).alias(name) for name in docs.columns])
