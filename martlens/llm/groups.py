"""Linking of rows into groups, for joins whose groups may be of any size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BROADCAST_KEYS = 1 << 20


def unite(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Link places pairwise: afterwards ``root`` names the first place of each connected group."""
    while len(left):
        one, two = root[left], root[right]
        apart = one != two
        left, right, one, two = left[apart], right[apart], one[apart], two[apart]
        if len(left):
            np.minimum.at(root, np.maximum(one, two), np.minimum(one, two))
            while ((further := root[root]) != root).any():
                root[:] = further


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node either has one edge to a smaller node or only edges from larger ones."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("out"), F.lit(0).alias("into")).union(
        edges.select("b", F.lit(0), F.lit(1)))
    ends = ends.groupBy("node").agg(F.sum("out").alias("out"), F.max("into").alias("into"))
    return ends.where("out > 1 or out = 1 and into = 1").isEmpty()


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each ``node`` is connected to, as ``component``.

    ``edges`` has two long columns. Stars are contracted in turns, first around
    larger neighbours and then around smaller ones, until only stars are left;
    every turn is written to the checkpoint folder.
    """
    left, right = edges.columns
    edges = edges.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b")).where("a <> b").distinct().checkpoint()
    while not _are_stars(edges):
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        large = both.join(least, "a").where("b > a and b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        edges = (large.join(least, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(least).distinct().checkpoint())
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())


def deal_to_cells(rows: DataFrame, sizes: DataFrame, key: str, part_by: Column, limit: int, buckets: int) -> DataFrame:
    """Copy rows so that any two with one key meet in a cell of bounded size.

    ``sizes`` has ``key`` and its total ``size``. Keys beyond ``limit`` are cut
    into chunks by the hash of ``part_by``, and every two chunks share a cell. Adds
    ``chunk``, ``low`` and ``high`` (the cell's chunks) and ``bucket``, which
    gathers whole cells.
    """
    large = sizes.where(F.col("size") > limit).select(key, F.ceil(F.col("size") / limit).cast("int").alias("chunks")).checkpoint()
    large = F.broadcast(large) if large.count() <= _BROADCAST_KEYS else large
    cut = rows.join(large, key, "left").withColumn("chunks", F.coalesce("chunks", F.lit(1)))
    cut = cut.withColumn("chunk", F.pmod(F.xxhash64(part_by, F.lit(7)), F.col("chunks")).cast("int"))
    cut = cut.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    return cut.withColumns({"low": F.least("chunk", "other"), "high": F.greatest("chunk", "other")}).drop("chunks", "other").withColumn(
        "bucket", F.pmod(F.xxhash64(key, "low", "high"), F.lit(buckets)).cast("int"))


def settle(rows: DataFrame, nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Rows with the number of their links and the head of their group.

    ``rows`` name their ``node`` or none. ``nodes`` has each node's ``copies`` and
    its first row as ``pick``; ``links`` has partial counts of a node's ``links``
    to others, and an ``other`` node that it hangs together with. Adds ``n_links``
    and ``head``, the least ``pick`` of the group (null without a node).
    """
    final = components(links.select("node", "other"))
    degree = links.groupBy("node").agg(F.sum("links").alias("links"))
    placed = nodes.select("node", "copies", "pick").join(final, "node", "left").join(degree, "node", "left")
    placed = placed.withColumn("component", F.coalesce("component", "node"))
    heads = placed.groupBy("component").agg(F.min("pick").alias("head"))
    placed = placed.join(heads, "component").select("node", "head", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return rows.join(placed, "node", "left").withColumn("n_links", F.coalesce("n_links", F.lit(0)).cast("long"))
