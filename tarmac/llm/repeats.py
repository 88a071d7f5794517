"""Remove long strings of bytes that occur more than once.

A string counts wherever it starts, in other documents or in its own, and
whether or not its occurrences overlap.

1. *Families*.  Every string of the wanted length has an anchor: of the short
   strings inside it, the one with the smallest hash, the first of equals.
   Equal strings have equal anchors at equal places.  Neighbouring strings
   mostly share theirs and make up one piece of text.  Pieces with the same
   anchor are a family; only families of two or more can hold repeats.
2. *Repeats*.  A family's different pieces are sorted by their text from the
   anchor on, as in a suffix array, with the common prefix of neighbours.  A
   scan with a stack lists the tree of common-prefix intervals: groups that
   agree for some length to the right.  Within a group, the text to the left
   tells who agrees with whom for how long.  What agrees on both sides for the
   wanted length in all is a repeat, at every one of its occurrences.
3. Families too large for one task are resolved string by string: each string
   is counted by its hash.

Copies of a piece stand as one, with their number, so a passage held by very
many documents is compared once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.tables import saved, small_batches
from tarmac.llm.words import ByteCodes, mix, signed, text_bytes

ANCHOR = 32
SEGMENT = 1 << 17
PLACE_BITS = 18
AT_ONCE = 1 << 12


def _pieces(data: np.ndarray, offsets: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of strings that share an anchor: the first string's start, their
    number, the anchor's distance from it, and codes of anchor and piece."""
    low = np.uint64((1 << PLACE_BITS) - 1)
    anchor = min(ANCHOR, length)
    for start in range(0, len(data), SEGMENT):
        part = data[start : start + SEGMENT + length - 1]
        if len(part) < length:
            return
        codes = ByteCodes(part)
        grams = np.arange(len(part) - anchor + 1)
        least = (codes.of(grams, grams + anchor) & ~low) | grams.astype(np.uint64)
        reach, wanted = 1, length - anchor + 1
        while reach < wanted:
            step = min(reach, wanted - reach)
            least = np.minimum(least[: len(least) - step], least[step:])
            reach += step
        edges = np.clip(offsets - start, 0, len(least))
        inside = np.arange(len(least)) + length <= np.repeat(offsets[1:] - start, np.diff(edges))
        strings = np.flatnonzero(inside)
        if not len(strings):
            continue
        at = (least[strings] & low).astype(np.int64)
        new = np.flatnonzero(np.concatenate(([True], (at[1:] != at[:-1]) | (strings[1:] != strings[:-1] + 1))))
        first, last, at = strings[new], strings[np.append(new[1:], len(strings)) - 1], at[new]
        whole = mix(codes.of(first, last + length) + (at - first).astype(np.uint64))
        yield first + start, last - first + 1, at - first, codes.of(at, at + anchor), whole


def _first_difference(a: np.ndarray, b: np.ndarray, limit: np.ndarray) -> np.ndarray:
    """How many bytes rows of ``a`` and ``b`` have in common at their start."""
    other = a != b
    return np.minimum(np.where(other.any(axis=1), other.argmax(axis=1), a.shape[1]), limit)


def _sorted_rows(*columns: np.ndarray) -> np.ndarray:
    """The order of rows by their bytes; numbers count as four bytes each."""
    keys = np.concatenate([x if x.ndim == 2 else x.astype(">u4").view(np.uint8).reshape(-1, 4) for x in columns], axis=1)
    return np.argsort(keys.view(f"S{keys.shape[1]}").reshape(-1), kind="stable")


def intervals(common: list[int]) -> Iterator[tuple[int, int, int]]:
    """The common-prefix intervals of a sorted table, as length, first and last
    row, from the length that each row shares with the one before (less than 0
    between families)."""
    stack: list[tuple[int, int]] = []
    for row, shared in enumerate([*common[1:], -1], 1):
        first = row - 1
        while stack and stack[-1][0] > shared:
            depth, first = stack.pop()
            yield depth, first, row - 1
        if shared >= 0 and (not stack or stack[-1][0] < shared):
            stack.append((shared, first))


def repeated_spans(family: np.ndarray, texts: list[bytes], at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each text, how far to the left and right of its anchor at ``at``
    repeats of other texts of its family reach; 0 and 0 without any."""
    size = np.array([len(x) for x in texts])
    data = np.frombuffer(b"".join(texts), np.uint8)
    anchor = np.cumsum(size) - size + at

    def side(lengths: np.ndarray, direction: int) -> np.ndarray:
        steps = np.arange(length, dtype=np.int32)
        place = np.clip(anchor.astype(np.int32)[:, None] + direction * steps - (direction < 0), 0, len(data) - 1)
        return np.where(steps < lengths[:, None], data[place], 0).astype(np.uint8)

    right, left = side(size - at, 1), side(at, -1)
    # The lengths put a text that ends before one that goes on with NUL bytes.
    order = _sorted_rows(family, right, size - at)
    rank = np.empty(len(order), np.int64)
    rank[_sorted_rows(left, at)] = np.arange(len(order))
    a, b = order[:-1], order[1:]
    common = np.where(family[a] == family[b], _first_difference(right[a], right[b], np.minimum((size - at)[a], (size - at)[b])), -1)
    to_left, to_right = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
    for depth, first, last in intervals([-1, *common.tolist()]):
        group = order[first : last + 1]
        group = group[at[group] + depth >= length]
        if len(group) < 2:
            continue
        group = group[np.argsort(rank[group])]
        a, b = group[:-1], group[1:]
        agreed = _first_difference(left[a], left[b], np.minimum(at[a], at[b]))
        most = np.maximum(np.append(agreed, 0), np.insert(agreed, 0, 0))
        group, most = group[most + depth >= length], most[most + depth >= length]
        to_left[group] = np.maximum(to_left[group], most)
        to_right[group] = np.maximum(to_right[group], depth)
    return to_left, to_right


PIECE = "code BIGINT, whole BIGINT, begin INT, stop INT"


def _compare(length: int):
    """Rows of families, sorted by family, to the repeated part of each piece."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []

        def resolve(rows: pa.Table) -> pa.RecordBatch:
            code, whole, at = (rows[name].to_numpy() for name in ("code", "whole", "anchor"))
            family = np.cumsum(np.concatenate(([0], code[1:] != code[:-1])))
            to_left, to_right = repeated_spans(family, rows["piece"].to_pylist(), at.astype(np.int64), length)
            found = np.flatnonzero(to_right)
            return pa.RecordBatch.from_arrays([
                pa.array(code[found]), pa.array(whole[found]), pa.array((at - to_left)[found].astype(np.int32)),
                pa.array((at + to_right)[found].astype(np.int32))], ["code", "whole", "begin", "stop"])

        for batch in batches:
            held.append(pa.Table.from_batches([batch]))
            if sum(len(x) for x in held) >= AT_ONCE:
                rows = pa.concat_tables(held)
                code = rows["code"].to_numpy()
                cut = int(np.searchsorted(code, code[-1]))
                if cut:
                    yield resolve(rows.slice(0, cut))
                held = [rows.slice(cut)]
        if sum(len(x) for x in held):
            yield resolve(pa.concat_tables(held))

    return compare


def repeated_pieces(docs: DataFrame, length: int = 400, largest_family: int = 1 << 14) -> DataFrame:
    """``doc_id``, ``mark``, ``begins`` and ``stops``: bytes of each document that
    repeats cover.  ``docs`` has ``doc_id``, ``mark`` (an INT that tells rows of
    one id apart) and ``text``; documents without repeats have no row."""

    def cut_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(2))
            data, offsets = data[offsets[0] : offsets[-1]], offsets - offsets[0]
            for first, n, at, code, whole in _pieces(data, offsets, length):
                text = np.searchsorted(offsets, first, side="right") - 1
                yield pa.RecordBatch.from_arrays([
                    *(batch.column(i).take(pa.array(text)) for i in (0, 1)), pa.array((first - offsets[text]).astype(np.int32)),
                    pa.array(n.astype(np.int32)), pa.array(at.astype(np.int32)), signed(code), signed(whole)],
                    ["doc_id", "mark", "start", "n", "anchor", "code", "whole"])

    pieces = saved(docs.mapInArrow(cut_up, "doc_id BIGINT, mark INT, start INT, n INT, anchor INT, code BIGINT, whole BIGINT"), "pieces")
    families = saved(pieces.groupBy("code").agg(F.count("*").alias("members"), (F.min("whole") != F.max("whole")).alias("mixed"))
                     .where("members > 1").drop("members"), "families")
    pieces = saved(pieces.join(families, "code"), "family-pieces")
    kinds = saved(pieces.groupBy("code", "whole", "n", "anchor", "mixed")
                  .agg(F.count("*").alias("copies"), F.min(F.struct("doc_id", "mark", "start")).alias("one")), "piece-kinds")
    large = saved(kinds.where("mixed").groupBy("code").count().where(F.col("count") > largest_family).select("code"), "large-families")

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(0))
            lists = batch.column(1)
            text = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
            own = lists.flatten()
            start = own.field("start").to_numpy() + offsets[text]
            stop = start + own.field("n").to_numpy() + length - 1
            for i in range(0, len(own), AT_ONCE):
                texts = [data[a:b].tobytes() for a, b in zip(start[i : i + AT_ONCE], stop[i : i + AT_ONCE])]
                rows = own.slice(i, AT_ONCE)
                yield pa.RecordBatch.from_arrays([*(rows.field(name) for name in ("code", "whole", "anchor", "copied")),
                                                  pa.array(texts, pa.binary())], ["code", "whole", "anchor", "copied", "piece"])

    def texts(kinds: DataFrame) -> DataFrame:
        """One text for each kind of piece."""
        asked = kinds.where("mixed").groupBy("one.doc_id", "one.mark").agg(F.collect_list(
            F.struct("one.start", "n", "anchor", "code", "whole", (F.col("copies") > 1).alias("copied"))).alias("asked"))
        return docs.join(asked, ["doc_id", "mark"]).select("text", "asked").mapInArrow(
            pick, "code BIGINT, whole BIGINT, anchor INT, copied BOOLEAN, piece BINARY")

    copied = kinds.where("copies > 1").select("code", "whole", F.lit(0).alias("begin"), (F.col("n") + length - 1).alias("stop"))
    found = (texts(kinds.join(large, "code", "left_anti")).repartition("code").sortWithinPartitions("code")
             .mapInArrow(_compare(length), PIECE).unionByName(copied))
    if not large.isEmpty():
        found = found.unionByName(_string_by_string(texts(kinds.join(large, "code", "left_semi")), length))
    found = saved(found, "piece-repeats")
    return (pieces.join(found, ["code", "whole"]).groupBy("doc_id", "mark")
            .agg(F.collect_list(F.col("start") + F.col("begin")).alias("begins"), F.collect_list(F.col("start") + F.col("stop")).alias("stops")))


def _string_by_string(texts: DataFrame, length: int) -> DataFrame:
    """The repeated part of each piece, from counts of its strings."""

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every string of a piece by its place before the anchor and its hash."""
        for batch in batches:
            for code, whole, anchor, copied, piece in zip(*(column.to_pylist() for column in batch.columns)):
                codes = ByteCodes(np.frombuffer(piece, np.uint8))
                begin = np.arange(len(piece) - length + 1)
                own = pa.repeat
                yield pa.RecordBatch.from_arrays([
                    own(code, len(begin)), own(whole, len(begin)), own(copied, len(begin)), pa.array(begin.astype(np.int32)),
                    pa.array((anchor - begin).astype(np.int32)), signed(codes.of(begin, begin + length))],
                    ["code", "whole", "copied", "begin", "before", "string"])

    several = texts.mapInArrow(strings, "code BIGINT, whole BIGINT, copied BOOLEAN, begin INT, before INT, string BIGINT")
    same = ["code", "before", "string"]
    again = saved(several.groupBy(*same).agg(F.count("*").alias("n"), F.max("copied").alias("copied")).where("n > 1 OR copied").select(*same), "strings")
    return (several.join(again, same).groupBy("code", "whole")
            .agg(F.min("begin").alias("begin"), (F.max("begin") + length).cast("int").alias("stop")))


def remove_repeats(docs: DataFrame, length: int = 400, largest_family: int = 1 << 14) -> DataFrame:
    """Every document without the bytes that lie in a string of ``length`` bytes
    which also starts elsewhere.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed
    bytes) and ``rest`` (the bytes left; a character can lose a part of its).
    All occurrences go, the first one too, and strings are judged by the texts as
    they came.  NULL and empty texts have no bytes, and texts shorter than
    ``length`` keep theirs.  Rows that repeat an id are documents of their own.
    ``doc_id`` must not be NULL for a text to lose bytes.  A very long text is
    read in segments.  Other columns are ignored.

    ``largest_family`` is how many different pieces one task compares at most;
    it leaves the result as it is.
    """
    small_batches(docs.sparkSession)
    unique = docs.groupBy("doc_id").count().filter("count > 1").isEmpty()
    docs = docs.select("doc_id", (F.lit(0) if unique else F.hash("text")).alias("mark"), "text")
    spans = saved(repeated_pieces(docs, length, largest_family), "repeats")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            lists = batch.column(2)
            for i in range(len(batch)):
                own = data[offsets[i] : offsets[i + 1]]
                change = np.zeros(len(own) + 2, np.int32)
                if lists[i].is_valid:
                    np.add.at(change, 1 + lists[i].values.to_numpy(), 1)
                    np.add.at(change, 1 + batch.column(3)[i].values.to_numpy(), -1)
                gone = np.cumsum(change[:-1]) > 0
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(i, 1), pa.array([len(own)]), pa.array([int(gone.sum())]),
                    pa.array([int((gone[1:] & ~gone[:-1]).sum())]), pa.array([own[~gone[1:]].tobytes()], pa.binary())],
                    ["doc_id", "n_bytes", "n_removed", "n_spans", "rest"])

    return (docs.join(spans, ["doc_id", "mark"], "left").select("doc_id", "text", "begins", "stops")
            .mapInArrow(cut, "doc_id BIGINT, n_bytes BIGINT, n_removed BIGINT, n_spans BIGINT, rest BINARY"))
