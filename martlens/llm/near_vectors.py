"""Join of embedding vectors whose cosine reaches a threshold, by subspaces.

For unit vectors a cosine of at least t means a squared distance of at most
2 - 2t. Vectors are rotated at random, which spreads a difference evenly, and
split into blocks of few dimensions. The squared distances of the blocks add up
to the whole, so in at least one block a linked pair stays within that block's
proportional part of the budget: a range join in each block, over a grid of
cells, finds every pair. Candidates of all blocks are verified on the whole
vectors, each in the first block that finds it.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlens.llm import groups, scan

_FINE = float(1 << 20)     # rotations are done in whole numbers, so that every task gets equal ones
_SLACK = 1e-4              # covers what rounding adds to a squared distance
_TILE = 1024
_PAIRS = 1 << 15


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(1, keepdims=True))


def rotate(units: np.ndarray) -> np.ndarray:
    """Units turned by a fixed random rotation of their number of dimensions."""
    size = units.shape[1]
    turn = np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))[0]
    return np.rint(units * _FINE) @ np.rint(turn * _FINE) / _FINE ** 2


def split_blocks(size: int, block: int) -> list[slice]:
    edges = np.linspace(0, size, max(1, size // block) + 1).astype(int).tolist()
    return [slice(a, b) for a, b in zip(edges, edges[1:], strict=False)]


def cells_of(points: np.ndarray, reach: float, axes: int):
    """Cells that each point belongs to: (rows, cell coordinates, whether it is the point's own).

    A point visits a neighbouring cell within its reach only if that is the smaller
    one, so two points within reach meet in the own cell of exactly one of them, or
    share theirs.
    """
    width = 4 * reach
    own = np.floor(points[:, :axes] / width)
    inside = points[:, :axes] - own * width
    side = np.where(inside <= reach, -1, np.where(inside >= width - reach, 1, 0))
    gap = np.where(side < 0, inside, width - inside) ** 2
    yield np.arange(len(points)), own, True
    for count in range(1, axes + 1):
        for some in combinations(range(axes), count):
            rows = np.flatnonzero((side[:, some] != 0).all(1) & (side[:, some[0]] < 0) & (gap[:, some].sum(1) <= reach ** 2 * (1 + 1e-9)))
            if len(rows):
                cell = own[rows]
                cell[:, some] += side[rows][:, some]
                yield rows, cell, False


def _compare(table: pa.Table, kind: np.dtype, threshold: float, budget: float, block: int) -> pa.Table:
    """Verify the pairs of each cell; count links and name the first vector that each hangs together with."""
    low, high, chunk, key = (table[c].to_numpy() for c in ("low", "high", "chunk", "key"))
    by = np.lexsort((chunk, high, low, key))
    low, high, chunk, key, node, own, copies, where = (x[by] for x in (
        low, high, chunk, key, *(table[c].to_numpy() for c in ("node", "own", "copies", "block"))))
    bodies = table["vector"].to_pylist()
    new = np.ones(len(by), bool)
    new[1:] = (key[1:] != key[:-1]) | (low[1:] != low[:-1]) | (high[1:] != high[:-1])
    begins = np.flatnonzero(new).tolist()
    links, pairs = np.zeros(len(by), np.int64), []
    for begin, end in zip(begins, [*begins[1:], len(by)], strict=True):
        if end - begin < 2:
            continue
        units = unit_vectors(np.frombuffer(b"".join(bodies[i] for i in by[begin:end]), kind).reshape(end - begin, -1))
        turned, blocks = rotate(units), split_blocks(units.shape[1], block)
        parts = [budget * (b.stop - b.start) / units.shape[1] for b in blocks]
        here = int(where[begin])
        points = turned[:, blocks[here]]
        norms = (points ** 2).sum(1)
        for i in range(0, end - begin, _TILE):
            for j in range(i, end - begin, _TILE):
                near = norms[i:i + _TILE, None] + norms[None, j:j + _TILE] - 2 * points[i:i + _TILE] @ points[j:j + _TILE].T
                left, right = np.nonzero(near <= parts[here] + 1e-9)
                left, right = left + i, right + j
                meet = (left < right) & (own[begin + left] | own[begin + right])
                if low[begin] != high[begin]:
                    meet &= chunk[begin + left] != chunk[begin + right]
                left, right = left[meet], right[meet]
                for at in range(0, len(left), _PAIRS):
                    one, two = left[at:at + _PAIRS], right[at:at + _PAIRS]
                    for number in range(here + 1):      # an earlier block that finds the pair verifies it
                        found = ((turned[one, blocks[number]] - turned[two, blocks[number]]) ** 2).sum(1) <= parts[number]
                        found = found if number == here else ~found
                        one, two = one[found], two[found]
                    alike = (units[one] * units[two]).sum(1) >= threshold
                    one, two = one[alike] + begin, two[alike] + begin
                    np.add.at(links, one, copies[two])
                    np.add.at(links, two, copies[one])
                    if len(one):
                        pairs.append((one, two))
    root = np.arange(len(by))
    if pairs:
        groups.unite(root, *(np.concatenate(x) for x in zip(*pairs, strict=True)))
    linked = np.flatnonzero(links)
    return pa.table({"node": node[linked], "other": node[root[linked]], "links": links[linked]})


def link_near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                      threshold: float = 0.98, block: int = 8, cell_rows: int = 1 << 13) -> DataFrame:
    """One row per input row with its links among the rows of its label.

    Returns ``id``, ``n_links`` (other rows with a cosine of at least
    ``threshold``) and ``group_id`` (smallest id reachable by links, its own
    included). Rows with a null label, with a vector that is null, empty, zero or
    holds null, infinite or NaN components link with nothing; neither do vectors
    of different lengths. Equal vectors are compared once. Null ids come last.
    """
    kind = np.dtype(np.float32 if vectors.schema[vector_col].dataType.elementType.simpleString() == "float" else np.float64)
    values = F.col(vector_col).cast("array<float>" if kind.itemsize == 4 else "array<double>")
    usable = (F.col(label_col).isNotNull() & F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists(values, lambda x: x != 0))
    rows = vectors.select(F.col(id_col).alias("id"), values.alias("vector"), F.xxhash64(label_col).alias("label"),
                          F.coalesce(usable, F.lit(False)).alias("usable"))
    rows = rows.withColumn("node", F.when(F.col("usable"), F.xxhash64("label", F.transform("vector", lambda x: x + 0))))
    pick = F.struct(F.col("id").isNull().alias("last"), "id")
    nodes = (rows.where("usable").groupBy("node").agg(F.count("*").alias("copies"), F.min(pick).alias("pick"), F.first("label").alias("label"),
                                                     F.first("vector").alias("vector")).checkpoint())
    total = nodes.count()
    axes = max(0, int(np.ceil(np.log2(max(1, total / cell_rows)))))
    budget = 2 - 2 * threshold + _SLACK

    def place(batches):
        for batch in batches:
            lists = batch.column(3)
            lengths = lists.value_lengths().to_numpy()
            for length in np.unique(lengths).tolist():
                some = batch.filter(pa.array(lengths == length))
                for at in range(0, len(some), 2048):
                    yield from deal(some.slice(at, 2048), length)

    def deal(batch, length):
        flat = batch.column(3).flatten().to_numpy().astype(kind, copy=False).reshape(-1, length)
        turned = rotate(unit_vectors(flat))
        labels = scan.mix(batch.column(1).to_numpy().view(np.uint64) + np.uint64(length))
        bodies = pa.array([v.tobytes() for v in flat], pa.binary())
        for number, part in enumerate(split_blocks(length, block)):
            points = turned[:, part]
            reach = np.sqrt(budget * points.shape[1] / length)
            for found, cell, own in cells_of(points, reach, min(axes, points.shape[1])):
                key = scan.mix(labels[found] + np.uint64(number))
                for axis in range(cell.shape[1]):
                    key = scan.mix(key + cell[:, axis].astype(np.int64).view(np.uint64))
                take = pa.array(found)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key.view(np.int64)), pa.array(np.full(len(found), number, np.int32)), pa.array(np.full(len(found), own)),
                     batch.column(0).take(take), batch.column(2).take(take), bodies.take(take)],
                    names=["key", "block", "own", "node", "copies", "vector"])

    dealt = nodes.select("node", "label", "copies", "vector").mapInArrow(place, "key long, block int, own boolean, node long, copies long, vector binary")
    sizes = dealt.groupBy("key").agg(F.count("*").alias("size"))
    cells = groups.deal_to_cells(dealt, sizes, "key", F.col("node"), cell_rows, max(16, 16 * total // cell_rows))
    links = (cells.groupBy("bucket").applyInArrow(lambda t: _compare(t, kind, threshold, budget, block), "node long, other long, links long").checkpoint())
    return groups.settle(rows.select("id", "node"), nodes, links).select(
        "id", "n_links", F.when(F.col("head").isNull(), F.col("id")).otherwise(F.col("head.id")).alias("group_id"))
