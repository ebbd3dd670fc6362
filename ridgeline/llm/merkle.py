"""A Merkle manifest of a dataset: one digest that fixes every row, and a proof for each.

Rows are the leaves of one tree per group (for example per source), and the
roots of these trees are the leaves of a last tree.  In a tree, every three
consecutive nodes become their common hash until one node remains.

A level is one window over rows in order.  Rows whose position is the first of
a node stand for it; columns at fixed offsets before and behind them, masked by
the node's slot among its siblings and by the end of the run, hold the siblings,
and the first child hashes its parent.  ``LEVELS`` levels need one shuffle, as
their nodes lie in one block of rows; then only the top of each block goes on.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridgeline.operators.running import running_totals
from ridgeline.session import written

#: Nodes below one parent.
FAN = 3
#: Levels that are built within one block of rows.
LEVELS = 6

_BLOCK = FAN ** LEVELS
_PATH = "array<struct<before: string, after: string>>"


def row_digest(*values: Column) -> Column:
    """SHA-256 in hex of a row's values, each with its length in front; ``-`` stands for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def proof_digest(path: Column) -> Column:
    """SHA-256 in hex of all siblings on the way to the root."""
    return F.sha2(F.array_join(F.transform(path, lambda x: F.concat(x.before, x.after)), ""), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its siblings; another one than the stored root shows a changed row."""
    return F.aggregate(path, leaf, lambda node, x: F.sha2(F.concat(x.before, node, x.after), 256))


def _in_blocks(nodes: DataFrame) -> DataFrame:
    """Add each row's siblings on the levels of its block, and on the first row of a block its top node.

    ``nodes``: ``tree``, ``pos`` from 0, ``total`` nodes in the tree, ``node``.
    """
    order = Window.partitionBy("tree", "block").orderBy("pos")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = nodes.withColumn("block", F.expr(f"pos div {_BLOCK}"))
    for level in range(LEVELS):
        step = FAN ** level
        slot, many = F.expr(f"pos div {step} % {FAN}"), F.col("total") > step
        out = out.select("*", *(F.lag("node", k * step).over(order).alias(f"lag{k}") for k in (1, 2)),
                         *(F.lead("node", k * step).over(order).alias(f"lead{k}") for k in (1, 2)))
        before = F.when(slot == 2, F.concat("lag2", "lag1")).when(slot == 1, F.col("lag1")).otherwise("")
        after = F.concat(F.when((slot < 2) & F.col("lead1").isNotNull(), F.col("lead1")).otherwise(""),
                         F.when((slot == 0) & F.col("lead2").isNotNull(), F.col("lead2")).otherwise(""))
        out = out.withColumn(f"near{level}", F.when((F.col("pos") % step == 0) & many, F.struct(before.alias("before"), after.alias("after"))))
        parent = F.when(many, F.sha2(F.concat("node", f"near{level}.after"), 256)).otherwise(F.col("node"))
        out = out.withColumn("node", F.when(F.col("pos") % (FAN * step) == 0, parent)).drop("lag1", "lag2", "lead1", "lead2")
    path = F.array_compact(F.array(*(F.last(f"near{k}", ignorenulls=True).over(upto) for k in range(LEVELS))))
    return out.withColumn("path", path).drop(*(f"near{k}" for k in range(LEVELS)))


def _proofs(nodes: DataFrame, largest: int, top: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``row, tree, pos, path, subroot, root`` of every node; ``top`` gives them for trees of one node each."""
    if largest <= 1:
        return top(nodes)
    placed = _in_blocks(nodes)
    tops = placed.where(f"pos % {_BLOCK} = 0").select(
        F.lit(None).cast("string").alias("row"), "tree", F.col("block").alias("pos"),
        F.expr(f"(total + {_BLOCK - 1}) div {_BLOCK}").alias("total"), "node")
    above = _proofs(written(tops, "tree-tops"), -(-largest // _BLOCK), top)
    above = above.select("tree", F.col("pos").alias("block"), F.col("path").alias("upper"), "subroot", "root")
    return placed.join(above, ["tree", "block"]).select("row", "tree", "pos", F.concat("path", "upper").alias("path"), "subroot", "root")


def _placed(leaves: DataFrame) -> tuple[DataFrame, int]:
    """Leaves with their position in their tree and the tree's size, and the largest size."""
    numbered = running_totals(leaves, ["sort", "node"], by=["tree"])
    sizes = written(leaves.groupBy("tree").agg(F.count(F.lit(1)).alias("total")), "tree-sizes")
    return numbered.join(sizes, "tree").select("row", "tree", (F.col("row_no") - 1).alias("pos"), "total", "node"), sizes.agg(F.max("total")).first()[0] or 0


def inclusion_proofs(leaves: DataFrame, leaf: str = "leaf", order: str = "doc_id", group: str = "source") -> DataFrame:
    """Add ``subroot``, ``root`` and ``path`` to every leaf.

    ``leaf`` holds the digests, as made by ``row_digest``.  Leaves of one
    ``group`` ascend by ``order``, a missing value first and equal ones by digest.
    Groups ascend bytewise, a missing name first.  ``path`` lists the siblings
    before and after the leaf and each of its ancestors, up to the root.
    An empty table gives an empty result; repeated rows are leaves of their own.
    Further columns stay, but for those named like a new one.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    rows = leaves.select(F.struct(*leaves.columns).alias("row"), tree.alias("tree"), F.col(order).alias("sort"), F.col(leaf).alias("node"))
    rows = written(rows, "leaves")

    def root(nodes: DataFrame) -> DataFrame:
        return nodes.select("row", "tree", "pos", F.array().cast(_PATH).alias("path"), F.col("node").alias("subroot"), F.col("node").alias("root"))

    def over_groups(subroots: DataFrame) -> DataFrame:
        named = subroots.select(F.struct("row", "tree", "pos", F.col("node").alias("subroot")).alias("row"),
                                F.lit("").alias("tree"), F.col("tree").alias("sort"), "node")
        found = _proofs(*_placed(named), root)
        return found.select("row.row", "row.tree", "row.pos", "path", "row.subroot", "root")

    found = _proofs(*_placed(rows), over_groups)
    new = ["subroot", "root", "path"]
    return found.select(*(F.col("row")[c].alias(c) for c in leaves.columns if c not in new), *new)
