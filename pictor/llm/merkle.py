"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each.

The rows of each group, in order, are the leaves of a binary tree: every two neighbours are hashed
into their parent until one node is left, the group's subroot.  The subroots are in turn the
leaves of one more tree, whose last node is the dataset's root.  Whoever knows the root can
check a single row with the siblings on its way up, without reading any other row.

Each level of a tree is one equijoin of its nodes with themselves: a node's sibling has the same
place with the last bit flipped.  The nodes at even places then emit the parents.  A second
pass goes down again and hands each node its parent's siblings.  Each level has half the nodes of the
one below it, so all levels together cost about twice as much as the leaves.

Digests are SHA-256 as lower-case hexadecimal text where they are hashed or returned, and bytes
inside paths.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pictor.llm.text import let
from pictor.operators.ranking import with_id_position
from pictor.session import materialize

# A step of a path: the side on which the sibling stands, then its digest (zeros without one).
_ALONE, _LEFT, _RIGHT = "00", "01", "02"
_STEP_BYTES = 33


def digest(*parts: Column) -> Column:
    """The hash of the parts' concatenation."""
    return F.sha2(F.concat(*parts), 256)


def leaf(*values: Column) -> Column:
    """The hash of a row's values, each with its length in bytes, so that no two rows read alike."""
    def field(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return digest(*map(field, values))


def _step(path: Column, i: Column) -> Column:
    return F.lower(F.hex(F.substring(path, i * _STEP_BYTES + 1, F.lit(_STEP_BYTES))))


def _steps(path: Column) -> Column:
    """The path's steps from the leaf upwards, as hexadecimal text."""
    count = (F.length(path) / _STEP_BYTES).cast("int")
    return F.when(count > 0, F.transform(F.sequence(F.lit(0), count - 1), lambda i: _step(path, i))
                  ).otherwise(F.array().cast("array<string>"))


def climb(node: Column, path: Column) -> Column:
    """The root that follows from a node and the siblings on its path."""
    def parent(below: Column, step: Column) -> Column:
        side, sibling = F.substring(step, 1, 2), F.substring(step, 3, 64)
        return digest(F.when(side == _LEFT, sibling).otherwise(""), below,
                      F.when(side == _RIGHT, sibling).otherwise(""))
    return F.aggregate(_steps(path), node, parent)


def path_digest(path: Column) -> Column:
    """The hash of all siblings on a path, from the leaf upwards."""
    siblings = F.filter(_steps(path), lambda step: F.substring(step, 1, 2) != _ALONE)
    return digest(F.array_join(F.transform(siblings, lambda step: F.substring(step, 3, 64)), ""))


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """All levels of the trees, from the leaves up, each node with its step.

    Nodes have ``tree``, ``at`` (their place on the level), ``size`` (the level's nodes in this tree)
    and ``node``.  A tree's last node stays on its level with an empty step.
    """
    levels, nodes = [], leaves
    while True:
        siblings = nodes.select("tree", F.col("at").bitwiseXOR(F.lit(1).cast("long")).alias("at"),
                                F.col("node").alias("sibling"))
        side = F.when(F.col("sibling").isNull(), _ALONE).when(F.col("at") % 2 == 0, _RIGHT).otherwise(_LEFT)
        step = F.unhex(F.concat(side, F.coalesce("sibling", F.lit("0" * 64))))
        level = materialize(nodes.join(siblings, ["tree", "at"], "left").withColumn(
            "step", F.when(F.col("size") > 1, step).otherwise(F.unhex(F.lit("")))), "merkle")
        levels.append(level)
        if level.where("size > 1").isEmpty():
            return levels
        nodes = level.where("size > 1 AND at % 2 = 0").select(
            "tree", F.shiftright("at", 1).alias("at"), F.ceil(F.col("size") / 2).alias("size"),
            digest("node", F.coalesce("sibling", F.lit(""))).alias("node"))


def _paths(levels: list[DataFrame]) -> DataFrame:
    """The leaves with ``path``: the steps from each leaf to the root of its tree."""
    def down(above: DataFrame, level: DataFrame) -> DataFrame:
        upper = above.select("tree", F.col("at").alias("parent"), F.col("path").alias("upper"))
        placed = level.withColumn("parent", F.when(F.col("size") > 1, F.shiftright("at", 1)))
        return placed.join(upper, ["tree", "parent"], "left").withColumn(
            "path", F.concat("step", F.coalesce("upper", F.unhex(F.lit(""))))).drop("parent", "upper")
    top = levels[-1].withColumn("path", F.col("step"))
    return reduce(down, levels[-2::-1], top)


def manifest(rows: DataFrame) -> DataFrame:
    """Adds ``subroot``, ``root`` and ``path`` to rows of (group, id, leaf) and any other columns.

    Leaves ascend by ``id`` within their ``group`` (text), nulls first; rows of one id by their
    leaf, so the result never depends on the order of the rows.  Groups are ordered bytewise, a
    null group first.  ``path`` leads from the leaf to the root and serves ``climb`` and
    ``path_digest``.  Other columns are returned as they are, whatever their names but for the three
    added ones, which are replaced.  The groups are few: their subroots are numbered in one task.
    """
    named = rows.select(F.concat(F.lit("="), "group").alias("tree"), F.col("id").alias("id"),
                        F.col("leaf").alias("node"), F.struct("*").alias("row")).withColumn(
        "tree", F.coalesce("tree", F.lit("")))
    stored = materialize(named, "merkle")
    sizes = stored.groupBy("tree").agg(F.count("*").alias("size"))
    placed = with_id_position(stored, "id", "at", within=["tree"], ties=["node"]).drop("id")
    levels = _levels(placed.join(sizes, "tree"))
    subroots = reduce(DataFrame.unionByName, (
        level.where("size = 1").select("tree", "node") for level in levels))
    everything = Window.partitionBy(F.lit(0))
    top = subroots.select(
        F.lit("").alias("tree"), (F.row_number().over(everything.orderBy("tree")) - 1).cast("long").alias("at"),
        F.count("*").over(everything).alias("size"), "node", F.col("tree").alias("group"))
    tops = materialize(_paths(_levels(top)).select(
        F.col("group").alias("tree"), F.col("node").alias("subroot"), F.col("path").alias("upper"),
        climb(F.col("node"), F.col("path")).alias("root")), "merkle")
    kept = [F.col(f"row.`{name}`") for name in rows.columns if name not in ("subroot", "root", "path")]
    return _paths(levels).join(tops, "tree").select(
        *kept, "subroot", "root", F.concat("path", "upper").alias("path"))
