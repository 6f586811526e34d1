"""Shared beginnings of conversations as a trie, rolled up in balanced steps.

Conversations that begin with the same turns share the trie's nodes, so a node
tells how often a model would read the same context again. A turn's node is
known by a 128-bit hash of all turns up to it, taken over blocks of positions
so that no long conversation is gathered.

Totals of whole subtrees are found by centroid decomposition. Every node weighs
as much as its subtree has nodes at most. In each round, every component that is
too large for one task is split at its centroid, the deepest node with half of
the component's weight or more. What lies below is added up once, for the
centroid and for all nodes on the path from it to the component's top, and the
parts that remain are components of half the weight at most. Rounds thus grow
with the logarithm of the table, not with the depth of the trie.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arbor.llm.scratch import write_out
from arbor.operators.chunks import number_within_groups
from arbor.runtime import ship_package

#: The node of no turns.
ROOT = "0 0"
#: Nodes that one task may roll up, and turns of a conversation that it may hash.
TASK_NODES, BLOCK_TURNS = 20_000, 100_000

_VALUES = ("n_leaves", "saved_tokens")


def _paths(turns: DataFrame, block_turns: int) -> DataFrame:
    """The node of every turn: ``conv_id``, ``depth``, ``node``, ``parent``, ``chars``."""
    turns = turns.where("conv_id is not null").select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    turns = (number_within_groups(turns, "conv_id", ["turn", "role", "text"])
             .select("conv_id", F.col("__pos").alias("pos"), F.length("text").cast("bigint").alias("chars"),
                     F.xxhash64("__pos", "role", "text").alias("one"), F.xxhash64(F.lit("trie"), "text", "role", "__pos").alias("two"))
             .withColumn("block", F.expr(f"pos div {block_turns}")))
    turns = write_out(turns, "turn-hashes")
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = turns.groupBy("conv_id", "block").agg(F.bit_xor("one").alias("one"), F.bit_xor("two").alias("two"))
    carried = blocks.select("conv_id", "block", F.bit_xor("one").over(before).alias("one_before"), F.bit_xor("two").over(before).alias("two_before"))
    so_far = Window.partitionBy("conv_id", "block").orderBy("pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    paths = turns.join(carried.where("block > 0"), ["conv_id", "block"], "left")
    for half in ("one", "two"):
        total = F.bit_xor(half).over(so_far).bitwiseXOR(F.coalesce(f"{half}_before", F.lit(0)))
        paths = paths.withColumn(f"{half}_here", total)
    return paths.select("conv_id", (F.col("pos") + 1).alias("depth"), "chars", F.concat_ws(" ", "one_here", "two_here").alias("node"),
                        F.concat_ws(" ", F.col("one_here").bitwiseXOR(F.col("one")), F.col("two_here").bitwiseXOR(F.col("two"))).alias("parent"))


def _within_tasks(rows: DataFrame, task_nodes: int) -> DataFrame:
    """Subtree totals of components that are small enough for one task."""
    buckets = 1 + (rows.where("weight = total").agg(F.sum("weight")).first()[0] or 0) // task_nodes

    def add_up(table: pa.Table) -> pa.Table:
        parent = pc.index_in(table.column("parent"), value_set=table.column("node").combine_chunks()).fill_null(-1).to_numpy()
        depth = table.column("depth").to_numpy()
        order = np.argsort(-depth, kind="stable")
        order = order[parent[order] >= 0]
        levels = np.split(order, np.flatnonzero(np.diff(depth[order])) + 1)
        columns = {"node": table.column("node")}
        for name in _VALUES:
            total = table.column(name).to_numpy().copy()
            for level in levels:  # the deepest first
                np.add.at(total, parent[level], total[level])
            columns[name] = pa.array(total + table.column(f"found_{name}").to_numpy())
        return pa.table(columns)

    used = rows.select("component", "node", "parent", "depth", *_VALUES, *(f"found_{v}" for v in _VALUES))
    return (used.groupBy(F.pmod(F.xxhash64("component"), F.lit(buckets))).applyInArrow(add_up, "node string, n_leaves bigint, saved_tokens bigint"))


def subtree_totals(nodes: DataFrame, paths: DataFrame, task_nodes: int = TASK_NODES) -> DataFrame:
    """Add up ``n_leaves`` and ``saved_tokens`` over the subtree of every node.

    ``nodes`` have ``node``, ``parent``, ``depth``, one ``conv_id`` that passes
    through them, and as ``weight`` at least the number of nodes below. ``paths``
    give the ``node`` and ``parent`` of conversations at each ``depth``.
    """
    everything = F.when(F.col("node").isNotNull(), ROOT)  # no constant, so that joins by component stay equi-joins
    rows = nodes.select("node", "parent", "depth", "conv_id", "weight", *_VALUES, everything.alias("component"), *(F.lit(0).cast("bigint").alias(f"found_{v}") for v in _VALUES))
    small, done = [], []
    while True:
        rows = write_out(rows.join(rows.groupBy("component").agg(F.max("weight").alias("total")), "component"), "trie-components")
        small.append(rows.where(f"total <= {task_nodes}"))
        large = rows.where(f"total > {task_nodes}")
        if large.isEmpty():
            break
        centroid = F.max_by(F.struct("node", "depth", "conv_id", "weight"), "depth").alias("c")
        centroids = write_out(large.where("2 * weight >= total").groupBy("component").agg(centroid).select(
            "component", *(F.col(f"c.{x}").alias(f"c_{x}") for x in ("node", "depth", "conv_id", "weight"))), "centroids")
        # The branch below the centroid that a node lies in, if any.
        branches = paths.select("conv_id", (F.col("depth") - 1).alias("c_depth"), F.col("node").alias("branch"), F.col("parent").alias("fork"))
        placed = (large.join(centroids, "component").join(branches, ["conv_id", "c_depth"], "left")
                  .withColumn("below", F.coalesce(F.expr("depth > c_depth and fork = c_node"), F.lit(False))))
        placed = write_out(placed.drop("fork", "total"), "split-components")
        sums = placed.where("below or node = c_node").groupBy("component").agg(*(F.sum(v).alias(f"sum_{v}") for v in _VALUES))
        above = (centroids.join(paths.select(F.col("conv_id").alias("c_conv_id"), F.col("depth").alias("at"), "node"), "c_conv_id").where("at < c_depth")
                 .select("component", "node").union(centroids.where("c_depth > 0").select("component", F.lit(ROOT))))
        placed = (placed.join(above.withColumn("above", F.lit(True)), ["component", "node"], "left").join(sums, "component")
                  .withColumn("above", F.coalesce("above", F.lit(False))))
        for v in _VALUES:
            placed = placed.withColumn(f"found_{v}", F.expr(f"found_{v} + if(above or node = c_node, sum_{v}, 0)"))
        placed = write_out(placed.withColumn("weight", F.expr("weight - if(above, c_weight, 0)"))
                           .withColumn("component", F.expr("if(below, branch, component)")), "summed-components")
        done.append(placed.where("node = c_node").select("node", *(F.col(f"found_{v}").alias(v) for v in _VALUES)))
        rows = placed.where("node <> c_node").select("node", "parent", "depth", "conv_id", "weight", *_VALUES, "component", *(f"found_{v}" for v in _VALUES))
    return reduce(DataFrame.union, done, _within_tasks(reduce(DataFrame.union, small), task_nodes))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, task_nodes: int = TASK_NODES,
                      block_turns: int = BLOCK_TURNS) -> tuple[DataFrame, DataFrame]:
    """Build the trie of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    A conversation's turns are ordered by ``turn``, nulls first, and where that
    ties by role and text. Null roles and texts are empty. ``conversations`` may
    list further ``conv_id``, which have no turns. Rows without ``conv_id``
    belong to no conversation; other columns are ignored; repeated rows are
    further turns; without conversations there are no nodes.

    Returns two tables. Nodes: ``node``, ``depth``, ``conv_id`` (the smallest
    that begins with the node's turns) and ``parent_conv_id``, ``n_convs``,
    ``n_children``, and for the subtree ``n_leaves`` and ``saved_tokens``, the
    characters of last turns that are read again. Ends: ``conv_id`` and the
    ``node`` of its last turn.
    """
    ship_package(turns.sparkSession)
    paths = write_out(_paths(turns, block_turns), "conversation-paths")
    ids = paths.groupBy("conv_id").agg(F.max("depth").alias("length"))
    if conversations is not None:
        more = conversations.where("conv_id is not null").select("conv_id", F.lit(0).cast("bigint").alias("length"))
        ids = ids.unionByName(more).groupBy("conv_id").agg(F.max("length").alias("length"))
    ids = write_out(ids, "conversation-lengths")
    nodes = (paths.join(ids, "conv_id").groupBy("node")
             .agg(F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"), F.max("parent").alias("parent"), F.max("chars").alias("chars"),
                  F.count("*").alias("n_convs"), F.sum(F.expr("length - depth + 1")).alias("weight")))
    root = (ids.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.sum(F.expr("length + 1")).alias("weight")).where("n_convs > 0")
            .select(F.lit(ROOT).alias("node"), F.lit(0).cast("bigint").alias("depth"), "conv_id", F.lit(None).cast("string").alias("parent"),
                    F.lit(0).cast("bigint").alias("chars"), "n_convs", "weight"))
    nodes = write_out(nodes.unionByName(root), "trie-nodes")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("bigint")))
    nodes = write_out(nodes, "trie-nodes")
    own = nodes.withColumn("n_leaves", F.expr("if(n_children = 0, 1L, 0L)")).withColumn("saved_tokens", F.expr("(n_convs - 1) * chars"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    trie = (nodes.join(subtree_totals(own, paths, task_nodes), "node").join(parents, "parent", "left")
            .select("node", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"))
    ends = (paths.join(ids, "conv_id").where("depth = length").select("conv_id", "node")
            .union(ids.where("length = 0").select("conv_id", F.lit(ROOT))))
    return trie, ends
