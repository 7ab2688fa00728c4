"""A Merkle manifest of a dataset, and proofs that its records are unchanged.

Every record is hashed to a leaf. Leaves of one group stand in order, and up to ``FANOUT``
neighbours at a time are hashed to a node, level by level, until one node is left: the group's
subroot. The subroots are joined to one root in the same way. The tree is kept as rows that
name their parent and carry the digests of their siblings, and a recursive query climbs them:
it appends the siblings it meets and folds the digest of the record as it is now into each
node, so that the last one equals the root only if the record is what it was.

Digests are SHA-256. Tables hold them as 32 bytes, but they are hashed as lowercase hex text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.llm.tables import stored

FANOUT = 8
CROWN_NODES = 1 << 16
"""Nodes that are sent to every task of the climb, at most (about 300 bytes each)."""

_CLIMB = """
WITH RECURSIVE climb (run, node, going, folded, above) AS (
  SELECT run, node, going, folded, above FROM {runs}
  UNION ALL
  SELECT c.run, n.parent, n.going,
         transform(c.folded, x -> unhex(sha2(lower(hex(concat(n.before, x, n.after))), 256))),
         concat(c.above, n.before, n.after)
  FROM climb c JOIN {links} n ON c.node = n.node
)
SELECT run, node, folded, above FROM climb WHERE NOT going
"""


def _hash(digests: Column) -> Column:
    """The digest of several digests, joined already."""
    return F.unhex(F.sha2(F.lower(F.hex(digests)), 256))


def _joined(digests: Column) -> Column:
    return F.aggregate(digests, F.lit(b""), lambda done, d: F.concat(done, d))


def record_digest(columns: Sequence[Column | str]) -> Column:
    """A record's digest: each value as its length in bytes, a colon and the value; ``-`` for null."""
    parts = []
    for c in columns:
        text = (F.col(c) if isinstance(c, str) else c).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.unhex(F.sha2(F.concat(*parts), 256))


def _placed(rows: DataFrame, tree: str, order: Sequence[str], name: str) -> DataFrame:
    """The rows with ``place`` (from 0 within their tree, by ``order``) and ``n``, the tree's size.

    Rows are cut into ranges by tree and order, so a tree with most of the rows spreads over
    most of the tasks. Only one count for each range and tree is added up in a window.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = rows.repartitionByRange(parts, tree, *order).sortWithinPartitions(tree, *order)
    ranged = stored(ranged.withColumn("at", F.monotonically_increasing_id()), name).withColumn("part", F.shiftright("at", 33))
    counts = ranged.groupBy("part", tree).agg(F.min("at").alias("first"), F.count("*").alias("held"))
    in_tree = Window.partitionBy(tree)
    earlier = in_tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("part", tree, (F.coalesce(F.sum("held").over(earlier), F.lit(0)) - F.col("first")).alias("shift"), F.sum("held").over(in_tree).alias("n"))
    return ranged.join(counts, ["part", tree]).withColumn("place", F.col("at") + F.col("shift")).drop("part", "at", "shift")


def _grow(nodes: DataFrame, level: int, links: list[DataFrame]) -> DataFrame:
    """The last node of every tree. ``links`` gets the rows that tie all others to their parents.

    ``nodes``: tree, group, place, n, node (its name), digest and runs (how many runs of leaves lie below).
    """
    tops = []
    while True:
        tops.append(nodes.where("n = 1").drop("place", "n"))
        nodes = nodes.where("n > 1")
        if nodes.isEmpty():
            break
        level += 1
        up = F.expr(f"place div {FANOUT}")
        families = nodes.groupBy("tree", up.alias("place")).agg(
            F.first("group").alias("group"), F.first("n").alias("n"), F.sum("runs").alias("runs"),
            F.sort_array(F.collect_list(F.struct(F.col("place").alias("at"), "node", "digest", F.col("runs").alias("below")))).alias("children"),
        )
        families = stored(families.select(
            "tree", "group", "place", F.expr(f"(n + {FANOUT - 1}) div {FANOUT}").alias("n"), F.concat_ws("/", "tree", F.lit(str(level)), F.col("place").cast("string")).alias("node"),
            _hash(_joined(F.col("children.digest"))).alias("digest"), "runs", "children",
        ), "manifest-nodes")
        digests = F.col("children.digest")
        links.append(families.select(F.col("node").alias("parent"), F.col("runs").alias("above"), digests.alias("digests"), F.posexplode("children").alias("i", "child")).select(
            F.col("child.node").alias("node"), "parent", F.col("child.below").alias("runs"), "above",
            _joined(F.slice("digests", F.lit(1), F.col("i"))).alias("before"),
            _joined(F.slice("digests", F.col("i") + 2, F.lit(FANOUT))).alias("after"),
        ))
        nodes = families.drop("children")
    return _union(tops)


def _union(tables: list[DataFrame]) -> DataFrame:
    out = tables[0]
    for t in tables[1:]:
        out = out.unionByName(t)
    return out


def _climb(spark: SparkSession, runs: DataFrame, links: DataFrame, name: str) -> DataFrame:
    """Every run of leaves at the first node that ``links`` don't lead on from."""
    conf = "spark.sql.cteRecursionRowLimit"
    limit = spark.conf.get(conf)
    spark.conf.set(conf, "-1")  # one row for each run and level, however many there are
    try:
        return stored(spark.sql(_CLIMB, runs=runs, links=links), name)
    finally:
        spark.conf.set(conf, limit)


def prove(docs: DataFrame, columns: Sequence[str], found: Column, group: str = "lang", order: str = "doc_id") -> DataFrame:
    """One row per record: the manifest's digests, and whether the record as found still fits.

    ``columns`` are hashed, in this order. ``found`` is the digest (``record_digest``) of the
    record as it is now. Returns ``order``'s column, ``leaf``, ``subroot``, ``root``, ``siblings`` (the digests
    that prove the leaf, from its own run up to the root, joined), ``folded_root`` and ``verified``;
    digests are binary.

    A null group counts as a group, before all others. Records that tie in ``order`` stand by
    digest, so repeated rows may take each other's place but give the same root. An empty table
    gives no rows. A single record is its own root, with no siblings. Other columns are ignored.
    """
    spark = docs.sparkSession
    group_text = F.col(group).cast("string")
    leaves = docs.select(
        F.col(order).alias("id"), F.coalesce(F.concat(F.lit("="), group_text), F.lit("-")).alias("tree"), group_text.alias("group"),
        record_digest(columns).alias("leaf"), found.alias("found"),
    )
    placed = _placed(leaves, "tree", ["id", "leaf"], "manifest-leaves")
    members = F.sort_array(F.collect_list(F.struct("place", "id", "leaf", "found")))
    runs = placed.groupBy("tree", F.expr(f"place div {FANOUT}").alias("place")).agg(F.first("group").alias("group"), F.first("n").alias("leaves"), members.alias("members"))
    one = F.col("leaves") == 1  # a tree of one leaf: that is its subroot, unhashed
    before = lambda digests, i: _joined(F.slice(digests, F.lit(1), i))
    after = lambda digests, i: _joined(F.slice(digests, i + 2, F.lit(FANOUT)))
    runs = stored(runs.select(
        "tree", "group", "place", F.expr(f"(leaves + {FANOUT - 1}) div {FANOUT}").alias("n"), F.concat_ws("/", "tree", F.lit("1"), F.col("place").cast("string")).alias("node"),
        F.when(one, F.col("members")[0]["leaf"]).otherwise(_hash(_joined(F.col("members.leaf")))).alias("digest"), F.lit(1).cast("long").alias("runs"), "members",
        F.transform("members", lambda m, i: F.when(one, m["found"]).otherwise(_hash(F.concat(before("members.leaf", i), m["found"], after("members.leaf", i))))).alias("folded"),
    ), "manifest-runs")
    links: list[DataFrame] = []
    subroots = _grow(runs.drop("members", "folded"), 1, links)
    # "-" sorts before "=", so the null group comes first
    top = _placed(subroots.select(F.lit("").alias("tree"), "group", F.col("tree").alias("name"), "node", "digest", "runs"), "tree", ["name"], "manifest-subroots")
    root = _grow(top.drop("name"), 0, links).select(F.col("digest").alias("root")).first()
    root = F.lit(bytes(root.root if root else b""))
    subroots = top.select(F.col("name").alias("tree"), F.col("digest").alias("subroot"))

    reached = _climb_all(spark, runs.select(F.col("node").alias("run"), "node", "folded", F.lit(b"").alias("above")), links)
    own = F.explode(F.expr("transform(members, (m, i) -> struct(m.id AS id, m.leaf AS leaf, i AS i))"))
    proofs = runs.select("tree", F.col("node").alias("run"), F.col("members.leaf").alias("run_leaves"), own.alias("m")).join(reached, "run").join(subroots, "tree")
    siblings = F.concat(before("run_leaves", F.col("m.i")), after("run_leaves", F.col("m.i")), F.col("above"))
    folded = F.get("folded", F.col("m.i"))
    return proofs.select(
        F.col("m.id").alias(order), F.col("m.leaf").alias("leaf"), "subroot", root.alias("root"), siblings.alias("siblings"),
        folded.alias("folded_root"), (folded == root).alias("verified"),
    )


def _climb_all(spark: SparkSession, runs: DataFrame, links: list[DataFrame]) -> DataFrame:
    """Each run with its folded digests and all siblings above it, once it has reached the root.

    Many runs pass through one node near the root, where a join by node would gather them in
    one task. So nodes with many runs below form a crown, which is broadcast: at most
    ``CROWN_NODES`` of them, as each level has at most (all runs / least) nodes with that many.
    Below the crown a node has too few runs to matter.
    """
    if not links:
        return runs.drop("node")
    least = -(-len(links) * runs.count() // CROWN_NODES)
    ties = stored(_union(links), "manifest-links")
    low = ties.where(F.col("runs") < least).withColumn("going", F.col("above") < least).drop("runs", "above")
    runs = _climb(spark, runs.withColumn("going", F.lit(1 < least)), low, "manifest-climb") if least > 1 else runs
    crown = ties.where(F.col("runs") >= least)
    root = crown.join(crown.select(F.col("node").alias("parent")), "parent", "left_anti").select("parent").distinct().first()
    crown = crown.withColumn("going", F.col("parent") != F.lit(root.parent)).drop("runs", "above")
    return _climb(spark, runs.withColumn("going", F.col("node") != F.lit(root.parent)), F.broadcast(crown), "manifest-climb").drop("node")
