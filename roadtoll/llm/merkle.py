"""A Merkle manifest of a table: one digest for all rows, and for each row the proof that it belongs.

Rows are the leaves of a tree for each group; the roots of the groups are the
leaves of one more tree.  ``fanout`` successive nodes have one parent.
Conditional aggregates spread the children of a parent into one column for
each slot: the columns in order give the parent's digest, and without the own
slot's column they are the siblings that a proof needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadtoll.operators.positions import attach, positioned
from roadtoll.storage import stored

# Leaves of the subtrees that are each built within one task.
SUBTREE = 1024


def digest(*values: Column) -> Column:
    """SHA-256 of several values, in hex; each counts with its length, so moving text from one to the next changes it."""
    parts = []
    for value in values:
        text = value.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def _climb(nodes: DataFrame, group: list[str], fanout: int, levels: int) -> DataFrame:
    """Replace each node by its ancestor ``levels`` higher (or the root, if that comes first) and add the ``proof`` up to there."""
    kept = [name for name in nodes.columns if name != "node"]
    nodes = nodes.withColumn("subtree", F.expr(f"position div {fanout ** levels}")).repartition(*group, "subtree")
    steps = []
    for level in range(levels):
        below = fanout ** level
        slot = F.expr(f"position div {below} % {fanout}")
        family = Window.partitionBy(*group, "subtree", F.expr(f"position div {below * fanout}"))
        slots = [f"slot_{k}" for k in range(fanout)]
        nodes = nodes.select("*", *(F.max(F.when(slot == k, F.col("node"))).over(family).alias(name) for k, name in enumerate(slots)))
        left = F.concat_ws("", *(F.when(slot > k, F.col(name)) for k, name in enumerate(slots)))
        right = F.concat_ws("", *(F.when(slot < k, F.col(name)) for k, name in enumerate(slots)))
        several = F.col("size") > below
        steps.append(f"step_{level}")
        nodes = nodes.select(*kept, "subtree", *steps[:-1], F.when(several, F.struct(left.alias("left"), right.alias("right"))).alias(steps[-1]),
                             F.when(several, F.sha2(F.concat_ws("", *slots), 256)).otherwise(F.col("node")).alias("node"))
    return nodes.select(*kept, "subtree", "node", F.filter(F.array(*steps), lambda step: step.isNotNull()).alias("proof"))


def _trees(nodes: DataFrame, group: list[str], fanout: int) -> DataFrame:
    """The root (``node``) of each group's tree beside every leaf, and the ``proof`` from the leaf to it."""
    most = nodes.agg(F.max("size")).first()[0] or 0
    levels = 1
    while fanout ** levels < most and fanout ** (levels + 1) <= SUBTREE:
        levels += 1
    width = fanout ** levels
    low = stored(_climb(nodes, group, fanout, levels))
    if most <= width:
        return low.drop("subtree")
    tops = low.where(F.col("position") % width == 0).select(
        *group, F.col("subtree").alias("position"), F.ceil(F.col("size") / width).alias("size"), "node")
    high = _trees(tops, group, fanout).select(*group, "position", F.col("node").alias("top"), F.col("proof").alias("rest"))
    return (attach(low, high, {name: name for name in group} | {"subtree": "position"})
            .select(*(name for name in nodes.columns if name != "node"), F.col("top").alias("node"), F.concat("proof", "rest").alias("proof")))


def manifest(rows: DataFrame, leaf: str, group: str, order: str, fanout: int = 2) -> DataFrame:
    """``rows`` with ``subroot``, the digest of their group, ``root``, that of the whole table, and ``proof``.

    ``leaf`` names the column with each row's digest.  Within a group, leaves
    stand by ascending ``order``, then by digest; groups stand in ascending
    order too.  Nulls come first in both.  ``proof`` lists, from the leaf to the
    root, the digests left and right of the own node.  ``folded`` leads from a
    leaf and its proof to the root.

    Repeated rows are leaves of their own.  A row whose ``leaf`` is null takes
    no place in the tree and is left out.  An empty table gives no rows.  Columns
    of ``rows`` called subroot, root or proof are replaced.
    """
    results = ("subroot", "root", "proof")
    leaves = stored(rows.where(F.col(leaf).isNotNull()).select(
        F.struct(*(F.col(f"`{name}`") for name in rows.columns if name not in results)).alias("carried"),
        F.col(group).alias("group"), F.col(order).alias("order"), F.col(leaf).alias("node")))
    trees = stored(_trees(positioned(leaves, ["group"], ["order", "node"]), ["group"], fanout))
    roots = trees.where("position = 0").select("group", "node", F.lit(0).alias("all"))
    top = _trees(positioned(roots, ["all"], ["group"]).withColumn("subroot", F.col("node")), ["all"], fanout)
    top = top.select("group", "subroot", F.col("node").alias("root"), F.col("proof").alias("rest"))
    return attach(trees, top, {"group": "group"}).select("carried.*", "subroot", "root", F.concat("proof", "rest").alias("proof"))


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and its proof; it differs from the manifest's root if the row has changed."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def siblings_digest(proof: Column) -> Column:
    """One digest of all siblings in a proof, from the leaf to the root and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""), 256)
