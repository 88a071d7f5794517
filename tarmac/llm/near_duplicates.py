"""Near-duplicate documents by MinHash over word shingles.

1. *Signature*: one-permutation hashing.  A document's shingle codes fall into
   bins by their top bits; a bin holds its smallest code, and an empty bin
   borrows from a filled one picked by its own random order (optimal
   densification).
2. *Candidates*: bins are banded into buckets.  A bucket of any size gives a
   star of edges, from its smallest document to every other, so candidates
   never number more than documents times bands.
3. *Families*: documents joined by stars, directly or not, form a family.  Two
   documents that share a bucket are always in one family.
4. *Links*: inside a family, links are confirmed on the full shingle sets.
   Only texts that belong to a family are set aside for this.
5. *Large families*, beyond what one task should hold, first compare each
   document with the centre of the star it shares most buckets with, which
   joins near copies into groups.  Only buckets that still hold several groups
   are then looked at again: documents outside a bucket's largest group are
   compared with all others there, in blocks, so memory stays bounded and no
   link is lost.  Near copies of one text are never compared all with all.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.components import components
from tarmac.llm.tables import saved, small_batches
from tarmac.llm.words import chunks, lists, mix, signed

BINS = 128
BIN_SHIFT = np.uint64(64 - 7)
_ORDER = np.argsort(mix(np.arange(BINS * BINS, dtype=np.uint64)).reshape(BINS, BINS), axis=1)


def _shingle_sets(column: pa.Array, shingle: int):
    """Per chunk: its rows, the distinct shingle codes of all its texts, and
    how many each text has.  A text with fewer words is one shingle."""
    for rows, words in chunks(column, lower=True):
        codes, text = words.runs(shingle), words.text
        keep = words.fits(shingle)
        for size in np.unique(words.count[words.count < shingle]):
            if size:
                at = words.first[:-1][words.count == size]
                codes[at] = words.run_at(at, int(size))
                keep[at] = True
        codes, text = codes[keep], text[keep]
        order = np.lexsort((codes, text))
        codes, text = codes[order], text[order]
        new = np.ones(len(codes), bool)
        new[1:] = (codes[1:] != codes[:-1]) | (text[1:] != text[:-1])
        yield rows, codes[new], np.bincount(text[new], minlength=len(words.count))


def banding(percent: int) -> tuple[int, int]:
    """Bins per band, and bands: the most bins, up to five, with which a pair at
    ``percent`` hundredths shares no bucket less than once in a million."""
    missed = {rows: (1 - (percent / 100) ** rows) ** (BINS // rows) for rows in (5, 4, 3, 2)}
    rows = next((rows for rows, chance in missed.items() if chance < 1e-6), 1)
    return rows, BINS // rows


def _bands(codes: np.ndarray, rows: int, bands: int) -> np.ndarray:
    """The bucket of one document's sorted shingle codes in each band."""
    bins, at = np.unique(codes >> BIN_SHIFT, return_index=True)
    full = np.zeros(BINS, bool)
    low = np.zeros(BINS, np.uint64)
    full[bins], low[bins] = True, codes[at]
    if len(bins) < BINS:
        empty = np.flatnonzero(~full)
        low[empty] = low[_ORDER[empty, full[_ORDER[empty]].argmax(axis=1)]]
    code = np.arange(bands, dtype=np.uint64)
    for part in low[: rows * bands].reshape(bands, rows).T:
        code = mix(code * np.uint64(0x9FB21C651E98DF25) + part)
    return code


def _signatures(docs: DataFrame, percent: int, shingle: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, two codes of the whole set, and the buckets."""
    size, n_bands = banding(percent)

    def sign(batches):
        for batch in batches:
            for rows, codes, count in _shingle_sets(batch.column(1), shingle):
                edges = np.concatenate(([0], np.cumsum(count)))
                sums = [np.concatenate((np.zeros(1, np.uint64), np.cumsum(x))) for x in (codes, mix(codes + np.uint64(1)))]
                bands = [_bands(codes[a:b], size, n_bands) for a, b in zip(edges[:-1], edges[1:]) if b > a]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(rows.start, len(count)), pa.array(count.astype(np.int64)),
                    *(signed(x[edges[1:]] - x[edges[:-1]]) for x in sums),
                    lists(signed(np.concatenate(bands) if bands else np.zeros(0, np.uint64)), np.where(count > 0, n_bands, 0)),
                ], ["doc_id", "n_shingles", "set1", "set2", "buckets"])

    return docs.mapInArrow(sign, "doc_id BIGINT, n_shingles BIGINT, set1 BIGINT, set2 BIGINT, buckets ARRAY<BIGINT>")


def _links(codes: list[np.ndarray], group: np.ndarray, percent: int) -> tuple[list[int], list[int]]:
    """Links enough to connect whatever is linked, among some shingle sets whose
    ``group`` tells which of them are known to be connected already.

    Each document is compared with all others at once, by counting over an
    inverted list of their shingles.  Documents already in the largest group
    need no turn of their own: a link to them shows in the other one's turn.
    """
    size = np.array([len(x) for x in codes])
    doc = np.repeat(np.arange(len(codes)), size)
    term = np.unique(np.concatenate(codes), return_inverse=True)[1]
    order = np.argsort(term, kind="stable")
    holders, edges = doc[order], np.concatenate(([0], np.cumsum(np.bincount(term))))
    own = np.concatenate(([0], np.cumsum(size)))
    group = np.unique(group, return_inverse=True)[1]
    left, right = [], []
    done = np.zeros(len(codes), bool)
    while True:
        largest = np.bincount(group).argmax()
        waiting = np.flatnonzero(~done & (group != largest))
        if not len(waiting):
            return left, right
        k = waiting[0]
        done[k] = True
        terms = term[own[k] : own[k + 1]]
        n = edges[terms + 1] - edges[terms]
        at = np.repeat(edges[terms] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        shared = np.bincount(holders[at], minlength=len(codes))
        linked = np.flatnonzero(100 * shared >= percent * (size + size[k] - shared))
        for group_id in np.unique(group[linked]):
            if group_id != group[k]:
                other = linked[group[linked] == group_id][0]
                left.append(int(k))
                right.append(int(other))
                group[group == group_id] = group[k]


def _star_units(large: DataFrame, stars: DataFrame, parts: Callable[[Column, Column], Column]) -> DataFrame:
    """Each document beside the centre of the star it shares most buckets with.
    A centre with many documents is copied to each part of them."""
    near = saved(large.select("id", "n_shingles", F.explode("buckets").alias("bucket")).join(stars, "bucket")
                 .groupBy("id", "n_shingles").agg(F.mode("a", True).alias("unit")), "star-members")
    sizes = saved(near.groupBy("unit").agg(parts(F.sum("n_shingles"), F.count("*")).alias("parts")), "star-sizes")
    centres = sizes.select(F.col("unit").alias("doc_id"), "unit", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("low"))
    return (near.join(sizes, "unit").select(F.col("id").alias("doc_id"), "unit", F.pmod(F.xxhash64("id"), "parts").alias("low"))
            .unionAll(centres).withColumns({"high": F.col("low"), "group": F.col("doc_id")}))


def _open_units(large: DataFrame, groups: DataFrame, parts: Callable[[Column, Column], Column]) -> DataFrame:
    """Blocks to compare in buckets that still hold several groups.

    Blocks of the largest group come after the others and are not paired with
    each other.
    """
    held = saved(large.join(groups, "id", "left").withColumn("group", F.coalesce("component", "id")).drop("component"), "grouped")
    held = held.select("id", "n_shingles", "group", F.explode("buckets").alias("bucket"))
    one = held.groupBy("bucket", "group").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("size"))
    buckets = (one.groupBy("bucket").agg(F.max(F.struct("n", "size", "group")).alias("main"), F.sum("n").alias("n"), F.sum("size").alias("size"))
               .filter("n > main.n")
               .select("bucket", F.col("main.group").alias("main"), parts(F.col("main.size"), F.col("main.n")).alias("inner"),
                       parts(F.col("size") - F.col("main.size"), F.col("n") - F.col("main.n")).alias("outer")))
    inside = F.col("group") == F.col("main")
    code = F.xxhash64("id")
    return (held.join(saved(buckets, "open-buckets"), "bucket")
            .withColumn("block", F.when(inside, F.col("outer") + F.pmod(code, "inner")).otherwise(F.pmod(code, "outer")))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("outer") - 1 + F.when(inside, 0).otherwise(F.col("inner")))))
            .select(F.col("id").alias("doc_id"), F.col("bucket").alias("unit"), F.least("block", "other").alias("low"),
                    F.greatest("block", "other").alias("high"), "group"))


def _confirmed(docs: DataFrame, units: DataFrame, percent: int, shingle: int) -> DataFrame:
    """Links ``a``, ``b`` between the documents of each unit, on full shingle sets."""

    def confirm(table: pa.Table) -> pa.Table:
        ids = table["doc_id"].to_numpy()
        codes = []
        for text in table["text"].chunks:
            for _, own, count in _shingle_sets(text, shingle):
                codes += np.split(own, np.cumsum(count)[:-1])
        left, right = _links(codes, table["group"].to_numpy(), percent)
        return pa.table({"a": pa.array(ids[left], pa.int64()), "b": pa.array(ids[right], pa.int64())})

    texts = docs.join(units, "doc_id").dropDuplicates(["doc_id", "unit", "low", "high"])
    return saved(texts.groupBy("unit", "low", "high").applyInArrow(confirm, "a BIGINT, b BIGINT"), "links")


def near_duplicates(docs: DataFrame, percent: int = 85, shingle: int = 5, block_shingles: int = 1 << 19,
                    block_documents: int = 1 << 12) -> DataFrame:
    """Groups of documents that share most of their word shingles.

    Two documents are linked when the shingles in both are at least ``percent``
    hundredths of those in either.  Returns ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest id reachable over links.

    Words are runs of anything but blanks and control white space, A-Z and a-z
    alike.  A text with fewer than ``shingle`` words is a single shingle; NULL
    and empty texts, and texts without words, have none and are linked with
    nothing.  Rows that repeat a document id each get a row.  Other columns are
    ignored.

    Families are compared in blocks of at most about ``block_shingles`` shingles
    and ``block_documents`` documents; they bound a task's memory and leave the
    result as it is.  A pair at exactly 85 hundredths shares no bucket about
    once in two million pairs; more similar pairs are missed less often still.
    """
    def parts(shingles: Column, documents: Column) -> Column:
        return F.ceil(F.greatest(shingles / block_shingles, documents / block_documents))

    small_batches(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    signed_docs = saved(_signatures(docs, percent, shingle), "signatures")
    same = ["set1", "set2", "n_shingles"]
    sets = saved(signed_docs.filter("n_shingles > 0").groupBy(*same)
                 .agg(F.min_by("buckets", "doc_id").alias("buckets"), F.min("doc_id").alias("first")), "shingle-sets")

    members = sets.select("first", F.explode("buckets").alias("bucket"))
    stars = saved(members.groupBy("bucket").agg(F.min("first").alias("a"), F.max("first").alias("last")).filter("a < last"), "stars")
    families = saved(components(members.join(stars, "bucket").select("a", F.col("first").alias("b"))), "families")

    docs = saved(docs.join(families.select(F.col("id").alias("doc_id")), "doc_id", "left_semi"), "family-texts")
    family = families.join(sets.select(F.col("first").alias("id"), "n_shingles", "buckets"), "id")
    sizes = saved(family.groupBy("component").agg(parts(F.sum("n_shingles"), F.count("*")).alias("parts")), "family-sizes")
    none = F.lit(0).cast("long")
    units = families.join(sizes.filter("parts = 1"), "component").select(
        F.col("id").alias("doc_id"), F.col("component").alias("unit"), none.alias("low"), none.alias("high"), F.col("id").alias("group"))
    crowded = sizes.filter("parts > 1")
    if crowded.isEmpty():
        linked = components(_confirmed(docs, units, percent, shingle))
    else:
        large = saved(family.join(crowded, "component").select("id", "n_shingles", "buckets"), "large-families")
        groups = components(_confirmed(docs, units.unionByName(_star_units(large, stars, parts)), percent, shingle))
        more = _confirmed(docs, _open_units(large, groups, parts), percent, shingle)
        linked = components(groups.select(F.col("id").alias("a"), F.col("component").alias("b")).unionAll(more))
    linked = linked.withColumnRenamed("id", "first")
    found = sets.join(linked, "first", "left").select(*same, F.coalesce("component", "first").alias("component_id"))
    return (signed_docs.select("doc_id", *same).join(found, same, "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def keep_one_of_each(docs: DataFrame, percent: int = 85, shingle: int = 5) -> DataFrame:
    """The documents with only the smallest id left of each group of near
    duplicates.  Columns are unchanged; texts without words all stay."""
    extra = near_duplicates(docs, percent, shingle).filter("doc_id != component_id").select("doc_id").distinct()
    return docs.join(extra, "doc_id", "left_anti").select(docs.columns)
