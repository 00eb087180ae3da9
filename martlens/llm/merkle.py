"""Merkle trees over the rows of a dataset, with a proof for every row.

Each row is a leaf. Neighbouring leaves are hashed together in runs of
``fanout``, and so are the results, until one node remains; whoever holds a row,
its proof and the root can check that the row is what the dataset holds.

The leaves of a tree are cut into aligned blocks. Each block hashes its own part
of the tree, then the blocks exchange nodes in a butterfly: in each round,
groups of ``fanout`` blocks that stand at the same place of neighbouring
subtrees show each other the roots of those subtrees and all hash the common
parent. After the last round every block holds the root and the upper part of
its rows' proofs, without a way back down the tree.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlens.llm import tables
from martlens.operators.ranking import with_positions

BLOCK = 4096       # most leaves that one task hashes together
_STEPS = "array<struct<before: string, after: string>>"


def record_digest(*fields: Column) -> Column:
    """SHA-256 of a row: each field as its size in bytes, a colon and its value, or ``-`` for null."""
    named = []
    for field in fields:
        value = field.cast("string")
        named.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*named), 256)


def fold_proof(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def proof_nodes(path: Column) -> Column:
    """All nodes of a proof as one string, from the leaf's neighbours to the root's children."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), "")


def _hash_runs(nodes: list[str], fanout: int) -> list[str]:
    return [sha256("".join(nodes[at:at + fanout]).encode()).hexdigest() for at in range(0, len(nodes), fanout)]


def _grow(nodes: list[str], fanout: int, height: int) -> list[list[str]]:
    """All levels of a tree from its leaves up, ``height`` of them above the leaves."""
    levels = [nodes]
    for _ in range(height):
        levels.append(_hash_runs(levels[-1], fanout))
    return levels


def _height(leaves: int, fanout: int, most: int) -> int:
    """Levels above the leaves until one node remains, or ``most``."""
    height = 0
    while leaves > 1 and height < most:
        leaves, height = -(-leaves // fanout), height + 1
    return height


def _exchange(blocks: DataFrame, fanout: int) -> DataFrame:
    """Give each block (``tree``, ``block``, ``blocks``, ``node``) the root of its tree and its ``path`` to it.

    Trees are filled up with empty blocks to a power of ``fanout``, so that every
    group of a round is complete and has exactly ``fanout`` members.
    """
    most = blocks.agg(F.max("blocks")).first()[0] or 1
    full, width = F.lit(1).cast("long"), 1
    while width < most:
        full, width = F.when(F.col("blocks") > width, F.lit(width * fanout).cast("long")).otherwise(full), width * fanout
    empty = (blocks.where("block = 0").withColumn("full", full).where("full > blocks")
             .select("tree", F.explode(F.sequence("blocks", F.col("full") - 1)).alias("block"), "blocks", F.lit(None).cast("string").alias("node")))
    known = blocks.select("tree", "block", "blocks", "node").union(empty).withColumn("path", F.array().cast(_STEPS))
    width = 1
    while width < most:
        group = Window.partitionBy("tree", F.floor(F.col("block") / (width * fanout)), F.col("block") % width)
        place = F.floor(F.col("block") / width) % fanout
        shown = known.withColumn("shown", F.array_sort(F.collect_list(F.struct(place.alias("place"), "node")).over(group))).withColumn("place", place)
        nodes = lambda kept: F.array_join(F.transform(F.filter("shown", kept), lambda other: other["node"]), "")  # skips null
        step = F.struct(nodes(lambda other: other["place"] < F.col("place")).alias("before"),
                        nodes(lambda other: other["place"] > F.col("place")).alias("after"))
        all_nodes = nodes(lambda other: other["node"].isNotNull())
        grows = F.col("blocks") > width
        known = shown.select("tree", "block", "blocks",
                             F.when(~grows, F.col("node")).when(all_nodes != "", F.sha2(all_nodes, 256)).alias("node"),
                             F.when(grows, F.concat("path", F.array(step))).otherwise(F.col("path")).alias("path"))
        width *= fanout
    return known.where("block < blocks")


def _prove(leaves: DataFrame, fanout: int, levels: int) -> tuple[DataFrame, DataFrame]:
    """Blocks of the leaves (``tree``, ``pos`` from 0, ``size`` of the tree, ``leaf``) and each block's upper proof."""
    width = fanout ** levels
    dealt = leaves.withColumn("block", F.floor(F.col("pos") / width)).withColumn("blocks", F.ceil(F.col("size") / width))
    keys = ["tree", "block"]

    def root(table: pa.Table) -> pa.Table:
        nodes = table.sort_by("pos")["leaf"].to_pylist()
        height = levels if table["blocks"][0].as_py() > 1 else _height(len(nodes), fanout, levels)
        return table.slice(0, 1).select(["tree", "block", "blocks"]).append_column("node", pa.array(_grow(nodes, fanout, height)[-1]))

    kind = leaves.schema["tree"].dataType.simpleString()
    roots = dealt.select(*keys, "blocks", "pos", "leaf").groupBy(*keys).applyInArrow(root, f"tree {kind}, block long, blocks long, node string")
    return dealt, _exchange(roots.checkpoint(), fanout).checkpoint()


def prove_records(records: DataFrame, id_col: str, tree_col: str, leaf_col: str, fanout: int = 2, block: int = BLOCK) -> DataFrame:
    """Every row with its place in the dataset's tree.

    ``leaf_col`` holds each row's digest in hex. Rows with equal ``tree_col`` form
    a tree, in the order of ``id_col`` (null first; ties by digest), and the
    roots of these trees, in the order of ``tree_col`` (null first), form the
    tree of the dataset. Returns ``rest`` (a struct of all columns),
    ``subroot``, ``root`` and ``path``: for each level up to the root, the nodes
    before and after the row's own, joined, both empty if it stands alone. A row
    that repeats another has a place and a proof of its own. An empty dataset
    has no tree. ``block`` bounds the leaves that one task hashes together.
    """
    if fanout < 2:
        raise ValueError("a tree needs runs of two or more nodes")
    levels = 1
    while fanout ** (levels + 1) <= block:
        levels += 1
    rows = records.select(tables.others(records).alias("rest"), F.col(f"`{tree_col}`").alias("tree"), F.col(f"`{id_col}`").alias("id"),
                          F.col(f"`{leaf_col}`").alias("leaf"))
    placed = with_positions(rows, [F.col("id").asc_nulls_first(), F.col("leaf").asc()], ["tree"], pos="pos", count="size")
    leaves, uppers = _prove(placed.select("rest", "tree", "leaf", (F.col("pos") - 1).alias("pos"), "size"), fanout, levels)

    subroots = uppers.where("block = 0").select(F.col("tree").alias("name"), F.col("node").alias("leaf"), F.lit(0).alias("all"))
    ranked = with_positions(subroots, [F.col("name").asc_nulls_first()], ["all"], pos="pos", count="size")
    tops, crowns = _prove(ranked.select("name", F.col("all").alias("tree"), "leaf", (F.col("pos") - 1).alias("pos"), "size"), fanout, levels)
    above = _finish(tops.select(F.struct("name").alias("rest"), "tree", "leaf", "pos", "block", "blocks"), crowns.withColumn("subroot", F.col("node"))
                    .withColumn("root", F.col("node")), fanout, levels)
    above = above.select(F.col("rest.name").alias("name"), "root", F.col("path").alias("crown"))
    full = uppers.join(above, uppers["tree"].eqNullSafe(above["name"])).select(
        "tree", "block", F.concat("path", "crown").alias("path"), F.col("node").alias("subroot"), "root")
    return _finish(leaves, full, fanout, levels)


def _finish(leaves: DataFrame, uppers: DataFrame, fanout: int, levels: int) -> DataFrame:
    """Each leaf's whole path: that inside its block, followed by the block's own."""
    def join(own: pa.Table, upper: pa.Table) -> pa.Table:
        own = own.sort_by("pos")
        nodes = own["leaf"].to_pylist()
        height = levels if len(nodes) and own["blocks"][0].as_py() > 1 else _height(len(nodes), fanout, levels)
        above = upper["path"][0].as_py() if len(upper) else []
        before, after = [], []
        tree = _grow(nodes, fanout, height)
        for leaf in range(len(nodes)):
            at = leaf
            for level in tree[:height]:
                first = at - at % fanout
                before.append("".join(level[first:at]))
                after.append("".join(level[at + 1:first + fanout]))
                at //= fanout
            before.extend(step["before"] for step in above)
            after.extend(step["after"] for step in above)
        steps = height + len(above)
        path = pa.ListArray.from_arrays(pa.array(range(0, steps * len(nodes) + 1, steps) if steps else [0] * (len(nodes) + 1), pa.int32()),
                                        pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], names=["before", "after"]))
        same = lambda name: pa.array([upper[name][0].as_py()] * len(nodes), pa.string())
        return pa.table({"rest": own["rest"], "subroot": same("subroot"), "root": same("root"), "path": path})

    own = leaves.select("tree", "block", "blocks", "pos", "leaf", "rest")
    return (own.groupBy("tree", "block").cogroup(uppers.select("tree", "block", "path", "subroot", "root").groupBy("tree", "block"))
            .applyInArrow(join, f"rest {leaves.schema['rest'].dataType.simpleString()}, subroot string, root string, path {_STEPS}"))
