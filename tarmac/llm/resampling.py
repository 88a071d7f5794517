"""Draw documents that resemble a target, by importance resampling.

Words and word pairs are hashed into buckets, each kind into its own.  Two bag
models, one of target texts and one of all texts, give each document the
logarithm of how much likelier the target makes it.  Most buckets differ
between the two by chance alone, and many small chances would outweigh a few
telling words, so a bucket counts only as far as its difference exceeds what
chance explains.  Adding Gumbel noise and keeping the k highest
draws k documents without replacement in proportion to these weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.tables import saved, small_batches
from tarmac.llm.words import Words, chunks

SEED = 11
BINS = 4096
SMOOTHING = 0.5
CHANCE = 2.0  # standard errors


def _buckets(words: Words, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every word and word pair, and its text.  Those of pairs
    follow the ``buckets`` of words."""
    pairs = words.fits(2)
    single, double = ((codes % np.uint64(buckets)).astype(np.int64) for codes in (words.runs(1), words.runs(2)[pairs]))
    return np.concatenate((single, double + buckets)), np.concatenate((words.text, words.text[pairs]))


def _weights(raw: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Per bucket of one kind, the logarithm of its target count over the count
    expected from all texts, shrunk by what chance explains."""
    expected = raw * (wanted.sum() / max(raw.sum(), 1))
    chance = CHANCE**2 * (expected + SMOOTHING)
    beyond = 1 - chance / np.maximum((wanted - expected) ** 2, chance)
    return beyond * np.log((wanted + SMOOTHING) / (expected + SMOOTHING))


def log_ratios(docs: DataFrame, target: DataFrame, buckets: int, examples: int) -> np.ndarray:
    """Per bucket, the logarithm of its rate in target texts over that in all,
    as far as it is more than chance.

    Every document counts for the second; for the first, ``examples`` of the
    target's ids, picked by hash, which are few enough to broadcast.
    """
    picked = target.select("doc_id").distinct().orderBy(F.xxhash64("doc_id", F.lit(SEED)), "doc_id").limit(examples)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, 2 * buckets), np.int64)
        for batch in batches:
            chosen = batch.column(1).to_numpy(zero_copy_only=False)
            for rows, words in chunks(batch.column(0), lower=True):
                at, text = _buckets(words, buckets)
                total[0] += np.bincount(at, minlength=2 * buckets)
                total[1] += np.bincount(at[chosen[rows][text]], minlength=2 * buckets)
        used = np.flatnonzero(total[0])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[0][used]), pa.array(total[1][used])], ["bucket", "raw", "target"])

    marked = (docs.select("doc_id", "text").join(F.broadcast(picked.withColumn("chosen", F.lit(True))), "doc_id", "left")
              .select("text", F.coalesce("chosen", F.lit(False)).alias("chosen")))
    sums = (marked.mapInArrow(count, "bucket BIGINT, raw BIGINT, target BIGINT")
            .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toArrow())
    counts = np.zeros((2, 2 * buckets))
    for own, name in zip(counts, ("raw", "target")):
        own[sums["bucket"].to_numpy()] = sums[name].to_numpy()
    return np.concatenate([_weights(*kind) for kind in np.split(counts, 2, axis=1)])


def kth_highest(scores: DataFrame, k: int) -> float:
    """The k-th highest ``score``, found by narrowing a histogram of fixed
    size; infinity when k is 0."""
    if k < 1:
        return math.inf
    low, high = scores.agg(F.min("score"), F.max("score")).first()
    while low is not None and low < high:
        width = (high - low) / BINS
        if low + width == low:
            break
        place = F.least(F.floor((F.col("score") - low) / width), F.lit(BINS - 1))
        bins = (scores.filter(F.col("score").between(low, high)).groupBy(place.alias("bin"))
                .agg(F.count("*").alias("n"), F.min("score").alias("low"), F.max("score").alias("high")).orderBy(F.desc("bin")).collect())
        for own in bins:
            if k <= own["n"]:
                low, high = own["low"], own["high"]
                break
            k -= own["n"]
        else:
            return low
    return -math.inf if low is None else low


def resample(docs: DataFrame, target: DataFrame, share: float, buckets: int = 1 << 16, examples: int = 20_000) -> DataFrame:
    """Weigh every document and draw ``share`` of them.

    ``target`` lists the ``doc_id`` of documents to resemble; at most
    ``examples`` of them are used.  Returns ``doc_id``, ``n_words``,
    ``log_weight`` (of the whole text), ``score`` (with Gumbel noise of the
    document's own seed) and ``kept``.  Reruns agree.

    NULL and empty texts, and texts without words, weigh nothing either way
    (0).  Rows that repeat an id share its noise.  Equal scores at the limit
    are all kept.  Without a target all weights are 0.  Other columns are ignored.
    """
    small_batches(docs.sparkSession)
    ratios = docs.sparkSession.sparkContext.broadcast(log_ratios(docs, target, buckets, examples))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, words in chunks(batch.column(1), lower=True):
                at, text = _buckets(words, buckets)
                n = len(words.count)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(rows.start, n), pa.array(words.count.astype(np.int64)),
                    pa.array(np.bincount(text, weights=ratios.value[at], minlength=n).astype(float)),
                ], ["doc_id", "n_words", "log_weight"])

    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(SEED + 1)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    scores = saved(docs.select("doc_id", "text").mapInArrow(weigh, "doc_id BIGINT, n_words BIGINT, log_weight DOUBLE")
                   .withColumn("score", F.col("log_weight") - F.log(-F.log(uniform))), "scores")
    return scores.withColumn("kept", F.col("score") >= kth_highest(scores, round(share * scores.count())))
