"""Mix sources of documents to target weights.

Targets come from the sources' weights, but none may repeat its documents more
than ``most_repeats`` times.  Words are dealt in equal blocks: the
Sainte-Lague rule gives each block to the source with the highest quotient of
target and blocks already won, and then deals each source's blocks to groups of
its shards and on to the shards in the same way, so that no task ranks all
shards of a large source.  Inside a shard documents lie in a seeded order, and
the shard's quota takes its blocks from the front, round again where the quota
is larger than the shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.tables import saved

WORD = r"[^\x20\x09-\x0D]+"
SEED = 7


def apportion(votes: DataFrame, group: list[str], key: str) -> DataFrame:
    """Add ``won``: how many of the group's ``seats`` each row gets for its
    ``votes`` by the Sainte-Lague rule (highest quotients votes / (2 k + 1),
    ties to the smaller ``key``).

    Most seats follow from a divisor that can't give out too many; only the
    last few per row are ranked by quotient, so a group of n rows ranks about
    2 n quotients, however many seats there are.
    """
    whole = Window.partitionBy(*group)
    n, total = F.count("*").over(whole), F.sum("votes").over(whole)

    def at(seats: F.Column) -> F.Column:
        return F.when(total > 0, F.floor(F.col("votes") * F.greatest(seats, F.lit(0)) / total + 0.5)).otherwise(0)

    bounds = votes.withColumns({"sure": at(F.col("seats") - n / 2), "most": at(F.col("seats") + n / 2)})
    ranked = (bounds.filter("most > sure").withColumn("k", F.explode(F.sequence("sure", F.col("most") - 1)))
              .withColumn("place", F.row_number().over(whole.orderBy(F.desc(F.col("votes") / (2 * F.col("k") + 1)), key))))
    left = bounds.groupBy(*group).agg((F.max("seats") - F.sum("sure")).alias("left"))
    extra = ranked.join(left, group).filter("place <= left").groupBy(*group, key).agg(F.count("*").alias("extra"))
    return (bounds.join(extra, [*group, key], "left")
            .withColumn("won", F.col("sure") + F.coalesce("extra", F.lit(0))).drop("sure", "most", "extra"))


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most_repeats: int) -> DataFrame:
    """``key``, ``source_size`` and ``target`` of every source.

    Targets are proportional to the weights up to ``most_repeats`` times the
    source's size: the level at which they add up is the highest that any
    number of full sources, smallest room first, leaves for the rest.
    """
    named = Window.partitionBy(F.lit(0)).orderBy(F.col("key") == "", "key")
    room = Window.partitionBy(F.lit(0)).orderBy(F.col("cap") / F.col("weight"), "key")
    whole = Window.partitionBy(F.lit(0))
    before = room.rowsBetween(Window.unboundedPreceding, -1)
    return (sizes.groupBy("key").agg(F.sum("size").alias("source_size"))
            .withColumn("weight", F.get(F.array(*map(F.lit, weights)), (F.row_number().over(named) - 1) % len(weights)))
            .withColumn("cap", F.col("source_size").cast("double") * most_repeats)
            .withColumn("level", (share * F.sum("source_size").over(whole) - F.coalesce(F.sum("cap").over(before), F.lit(0)))
                        / F.sum("weight").over(room.rowsBetween(0, Window.unboundedFollowing)))
            .withColumn("target", F.least("cap", F.col("weight") * F.max("level").over(whole)))
            .select("key", "source_size", "target"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, most_repeats: int = 2,
                block_words: int = 100, shard_words: int = 200_000, group_shards: int = 4096) -> DataFrame:
    """How many words of each document the mix takes.

    Sources in code point order, NULL last, take the ``weights`` in turn and
    share ``share`` times all words.  Returns ``doc_id``, ``size`` (words),
    ``source_size``, ``target`` (of its source) and ``taken`` (words, repeats
    counted): whole rounds of the document, and for the last document of a
    shard's quota its first words.

    Words are runs of anything but blanks and control white space.  NULL and
    empty texts have size 0 and take nothing; a source of such texts has target
    0.  Reruns agree.  Rows that repeat a document id count as documents of
    their own; other columns are ignored.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    sizes = saved(docs.select("doc_id", key.alias("key"), F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "sizes")
    sources = saved(source_targets(sizes, weights, share, most_repeats), "source-targets")
    won = apportion(sources.withColumns({"votes": F.col("target"), "all": F.lit(0)})
                    .withColumn("seats", F.round(F.sum("votes").over(Window.partitionBy("all")) / block_words)), ["all"], "key")
    won = saved(won.select("key", "source_size", "target", F.col("won").alias("seats"),
                           F.ceil(F.greatest(F.col("source_size"), F.lit(1)) / shard_words).alias("shards")), "source-blocks")

    dealt = sizes.join(won, "key").withColumn("shard", F.pmod(F.xxhash64("doc_id", F.lit(SEED)), "shards"))
    shards = saved(dealt.groupBy("key", "shard").agg(F.sum("size").alias("votes"), F.max("seats").alias("seats"))
                   .withColumn("group", F.floor(F.col("shard") / group_shards)), "shards")
    groups = apportion(shards.groupBy("key", "group").agg(F.sum("votes").alias("votes"), F.max("seats").alias("seats")), ["key"], "group")
    groups = saved(groups.select("key", "group", F.col("won").alias("seats")), "shard-groups")
    quotas = apportion(shards.drop("seats").join(groups, ["key", "group"]), ["key", "group"], "shard")
    quotas = saved(quotas.select("key", "shard", F.col("votes").alias("shard_size"),
                                 F.least(F.col("won") * block_words, F.col("votes") * most_repeats).cast("long").alias("quota")), "quotas")
    order = Window.partitionBy("key", "shard").orderBy(F.xxhash64("doc_id", F.lit(SEED + 1)), "doc_id", "size")
    rest = F.col("quota") % F.greatest("shard_size", F.lit(1))
    return (dealt.withColumn("begin", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
            .join(quotas, ["key", "shard"])
            .withColumn("rounds", F.floor(F.col("quota") / F.greatest("shard_size", F.lit(1))))
            .withColumn("taken", F.col("rounds") * F.col("size") + F.greatest(F.lit(0), F.least("size", rest - F.col("begin"))))
            .select("doc_id", "size", "source_size", "target", "taken"))


def draw_mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed documents themselves: one row for each time a document is
    taken.  The last document of a shard's quota is taken whole or not at all,
    whichever is nearer to the quota.  Columns are unchanged."""
    taken = mix_sources(docs, **options).filter("taken > 0").select("doc_id", "size", "taken").dropDuplicates(["doc_id"])
    times = F.floor(F.col("taken") / F.col("size") + 0.5).cast("int")
    return (docs.select("doc_id", F.struct("*").alias("row")).join(taken, "doc_id")
            .select("row", F.explode(F.array_repeat(F.lit(0), times))).select("row.*"))
