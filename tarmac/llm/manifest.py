"""A Merkle manifest of a dataset: one digest that vouches for every record.

Records are the leaves of a tree for each source, in order of their key; every
three nodes in a row have their common digest as parent, and the trees' roots
are joined in the same way to a single root.  A record is proved by its
siblings on the way up: folding them into its hash must give the root.

Levels are built one after the other and stored as links: a node, its parent,
and the digests to its left and right.  A recursive query then climbs from all
leaves at once.  It stops at landings a few levels up, each shared by hundreds
of leaves; the rest of the way is climbed once for each landing.  No source is ordered in one task: records are sorted across
all tasks, and places follow from the tasks' counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.tables import saved

FANOUT = 3
ROW_LIMIT = "spark.sql.cteRecursionRowLimit"

# From every leaf to its landing: the hash on the way up, and the siblings passed.
CLIMB = """
WITH RECURSIVE climb (row, node, folded, proof) AS (
  SELECT row, node, unhex(received), X'' FROM {leaves}
  UNION ALL
  SELECT row, parent, unhex(sha2(lower(hex(concat(before, folded, after))), 256)), concat(proof, before, after)
  FROM climb JOIN {links} USING (node))
SELECT * FROM climb
"""

# From every landing to the root: the siblings to pass on each step.
CLIMB_ON = """
WITH RECURSIVE climb (landing, node, steps) AS (
  SELECT node, node, CAST(array() AS ARRAY<STRUCT<before: BINARY, after: BINARY>>) FROM {landings}
  UNION ALL
  SELECT landing, parent, array_append(steps, struct(before, after)) FROM climb JOIN {links} USING (node))
SELECT landing AS node, steps FROM climb WHERE node = :root
"""


def record_hash(*columns: str | Column) -> Column:
    """The hash of a record: each value as its length in bytes, a colon and its
    text, so that no two records run together; NULL is a dash."""
    def part(column: str | Column) -> Column:
        text = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*[part(column) for column in columns]), 256)


def _numbered(rows: DataFrame, group: str) -> DataFrame:
    """Sorted rows, each with ``row`` (from a sort over all tasks), and their
    place within ``group`` as ``spot``."""
    part = F.shiftright("row", 33)
    counts = rows.groupBy(F.col(group).alias("_group"), part.alias("_part")).agg(F.count("*").alias("n"), F.min("row").alias("first"))
    before = Window.partitionBy("_group").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("_group", "_part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"))
    return (rows.join(counts, rows[group].eqNullSafe(F.col("_group")) & (part == F.col("_part")))
            .withColumn("spot", F.col("row") + F.col("shift")).drop("_group", "_part", "shift"))


def _node(tree: Column, level: int, spot: Column) -> Column:
    return F.concat_ws("/", tree, F.lit(level), spot)


def _grow(nodes: DataFrame, widest: int) -> tuple[list[DataFrame], list[DataFrame]]:
    """Links of some trees, and the trees' roots, by level.

    ``nodes`` has ``node``, ``tree``, ``spot``, ``width`` (the nodes of the tree
    on this level) and ``digest``.
    """
    links, roots, level = [], [nodes.where("width = 1")], 0
    while widest > 1:
        level, widest = level + 1, -(-widest // FANOUT)
        run = F.floor(F.col("spot") / FANOUT)
        runs = saved(nodes.where("width > 1").groupBy("tree", "width", run.alias("run"))
                     .agg(F.sort_array(F.collect_list(F.struct("spot", "node", "digest"))).alias("members"))
                     .select("tree", F.ceil(F.col("width") / FANOUT).alias("width"), "run", "members",
                             F.sha2(F.array_join("members.digest", ""), 256).alias("digest"),
                             _node(F.col("tree"), level, F.col("run")).alias("parent")), "manifest-level")

        def side(first: Column, length: Column) -> Column:
            return F.unhex(F.array_join(F.slice("digests", first, length), ""))

        at, size = F.col("pos"), F.size("digests")
        links.append(runs.select("parent", F.col("members.digest").alias("digests"), F.posexplode("members.node").alias("pos", "node"))
                     .select("node", "parent", side(F.lit(1), at).alias("before"), side(at + 2, F.greatest(size - at - 1, F.lit(0))).alias("after")))
        nodes = runs.select(F.col("parent").alias("node"), "tree", F.col("run").alias("spot"), "width", "digest")
        roots.append(nodes.where("width = 1"))
    return links, roots


def prove_records(records: DataFrame, source: str, key: str, leaf: str, received: str, landing: int = 5) -> DataFrame:
    """Build the manifest of ``records`` from their hashes in ``leaf``, and check
    the hashes in ``received`` against it.

    Returns ``key``, ``leaf``, ``subroot`` (the source's root), ``root``,
    ``proof_sha256`` (a digest of the record's siblings, from the leaf to the
    root and left to right), ``folded_root`` (what ``received`` and the siblings
    give) and ``verified`` (whether that is the root).

    NULL sources are a source of their own, ahead of the others; NULL keys come
    first.  Rows that repeat a key are leaves of their own, in order of their
    hashes.  Hashes must not be NULL.  An empty table has no root and gives no
    rows; a single record is its own root.  Other columns are ignored.
    ``landing`` is the level of the landings; it leaves the result as it is.
    """
    spark = records.sparkSession
    order = [F.col("source").asc_nulls_first(), F.col("key").asc_nulls_first(), "leaf", "received"]
    leaves = saved(records.select(F.col(source).alias("source"), F.col(key).alias("key"), F.col(leaf).alias("leaf"),
                                  F.col(received).alias("received"))
                   .orderBy(*order).withColumn("row", F.monotonically_increasing_id()), "manifest-leaves")
    sources = saved(leaves.groupBy("source").agg(F.count("*").alias("width")).orderBy(F.col("source").asc_nulls_first())
                    .withColumn("row", F.monotonically_increasing_id()), "manifest-sources")
    n_sources, widest = sources.agg(F.count("*"), F.max("width")).first()
    # Written, so that its true size decides how it meets all leaves of a large source.
    trees = saved(_numbered(sources.withColumn("all", F.lit(0)), "all")
                  .select(F.col("source").alias("_source"), "width", F.col("spot").alias("tree")), "manifest-trees")
    placed = _numbered(leaves, "source")
    placed = saved(placed.join(trees, placed["source"].eqNullSafe(F.col("_source"))).select(
        "row", "key", "leaf", "received", "tree", "width", "spot", _node(F.col("tree"), 0, F.col("spot")).alias("node")), "manifest-places")

    low, roots = _grow(placed.select("node", "tree", "spot", "width", F.col("leaf").alias("digest")), widest or 0)
    subroots = saved(reduce(DataFrame.unionAll, roots), "manifest-roots")
    high, top = _grow(subroots.select("node", F.lit("all").alias("tree"), F.col("tree").alias("spot"),
                                      F.lit(n_sources).alias("width"), "digest"), n_sources)
    root = reduce(DataFrame.unionAll, top).select("node", "digest").first() or ("", "")
    none = spark.createDataFrame([], "node STRING, parent STRING, before BINARY, after BINARY")
    to_landing, onward = (saved(reduce(DataFrame.unionAll, links, none), "manifest-links") for links in (low[:landing], low[landing:] + high))
    landings = reduce(DataFrame.unionAll, roots[:landing]).select("node")
    if len(low) >= landing:
        landings = landings.unionAll(low[landing - 1].select(F.col("parent").alias("node")).distinct())

    limit = spark.conf.get(ROW_LIMIT)
    spark.conf.set(ROW_LIMIT, "-1")
    try:
        steps = saved(spark.sql(CLIMB_ON, landings=landings, links=onward, args={"root": root[0]}), "manifest-steps")
        proofs = saved(spark.sql(CLIMB, leaves=placed.select("row", "node", "received"), links=to_landing).join(steps, "node").select(
            "row", F.lower(F.hex(F.aggregate("steps", F.col("folded"), _fold))).alias("folded_root"),
            F.sha2(F.lower(F.hex(F.aggregate("steps", F.col("proof"), lambda proof, x: F.concat(proof, x["before"], x["after"])))), 256)
            .alias("proof_sha256")), "manifest-proofs")
    finally:
        spark.conf.set(ROW_LIMIT, limit)
    return (placed.join(proofs, "row").join(subroots.select("tree", F.col("digest").alias("subroot")), "tree")
            .select(F.col("key").alias(key), "leaf", "subroot", F.lit(root[1]).alias("root"), "proof_sha256", "folded_root",
                    (F.col("folded_root") == root[1]).alias("verified")))


def _fold(folded: Column, step: Column) -> Column:
    """The parent's hash from a node's hash and its siblings."""
    return F.unhex(F.sha2(F.lower(F.hex(F.concat(step["before"], folded, step["after"]))), 256))
