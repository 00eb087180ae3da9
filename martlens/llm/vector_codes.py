"""Compression of vectors to one small code per part, by trained codebooks.

Vectors are scaled to whole numbers and cut into equal parts. Each part position
has a codebook, and a part's code is the number of its nearest entry. Training
moves each entry to the mean of the parts nearest to it, a few times over.

The nearest entry is found with a geometric near-neighbour access tree (GNAT)
over the codebook: a node holds a few split points, deals the other entries to
the nearest of them, and knows how far each group lies from every split point.
By the triangle inequality, a query's distances to the split points rule out
whole groups. Only groups that lie strictly farther than the best entry so far
are left out, with room for rounding, and distances are compared as whole
numbers, so the result is that of a full search, ties to the lower number
included.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlens.llm import tables

_LEAF = 4                  # entries that a node compares one by one
_ROOM = 1e-9               # share of a distance that rounding may take
_LARGEST = 1 << 27         # components up to here keep squared distances of a part within 64 bits


class Node(NamedTuple):
    """Split points (numbers of entries), and for each group its subtree and its nearest and farthest distance from every split point."""

    points: np.ndarray
    groups: list[Node | None]
    near: np.ndarray
    far: np.ndarray


def _squared(parts: np.ndarray, entry: np.ndarray) -> np.ndarray:
    gap = parts - entry
    return np.einsum("ij,ij->i", gap, gap)


def build_tree(entries: np.ndarray, members: np.ndarray | None = None) -> Node:
    """Tree over the rows of ``entries``; equal entries may occur."""
    members = np.arange(len(entries)) if members is None else members
    if len(members) <= _LEAF:
        return Node(members, [], np.zeros((0, 0)), np.zeros((0, 0)))
    chosen = [0]
    away = _squared(entries[members], entries[members[0]])
    while len(chosen) < min(int(np.ceil(np.sqrt(len(members)))), 16):      # split points far from each other
        away[chosen] = -1
        chosen.append(int(away.argmax()))
        away = np.minimum(away, _squared(entries[members], entries[members[chosen[-1]]]))
    points, rest = members[chosen], np.delete(members, chosen)
    distance = np.stack([np.sqrt(_squared(entries[rest], entries[p]).astype(float)) for p in points])
    owner = distance.argmin(0)
    groups: list[Node | None] = []
    near, far = np.zeros((len(points), len(points))), np.zeros((len(points), len(points)))
    for group in range(len(points)):
        mine = owner == group
        groups.append(build_tree(entries, rest[mine]) if mine.any() else None)
        if mine.any():
            near[group], far[group] = distance[:, mine].min(1), distance[:, mine].max(1)
    return Node(points, groups, near, far)


def nearest(entries: np.ndarray, tree: Node, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each part's nearest entry and their squared distance."""
    best = np.full(len(parts), np.iinfo(np.int64).max)
    code = np.full(len(parts), len(entries))

    def visit(node: Node, rows: np.ndarray) -> None:
        some = parts[rows]
        squares = [_squared(some, entries[p]) for p in node.points]
        for point, square in zip(node.points, squares, strict=True):
            better = (square < best[rows]) | ((square == best[rows]) & (point < code[rows]))
            best[rows[better]], code[rows[better]] = square[better], point
        if not node.groups:
            return
        away = np.sqrt(np.stack(squares).astype(float))
        for group, inner in enumerate(node.groups):
            if inner is None:
                continue
            reach = np.sqrt(best[rows].astype(float))
            room = _ROOM * (1 + reach + away + node.far[group][:, None])
            out = (away - reach > node.far[group][:, None] + room) | (away + reach + room < node.near[group][:, None])
            left = ~out.any(0)
            if left.any():
                visit(inner, rows[left])

    if len(parts):
        visit(tree, np.arange(len(parts)))
    return code, best


def whole_vectors(column: pa.Array, scale: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the usable vectors of ``width`` components, and their components times ``scale``, rounded down."""
    sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    values = pc.fill_null(pc.cast(column.flatten(), pa.float64()), np.nan).to_numpy(zero_copy_only=False)
    wrong = np.concatenate([[0], np.cumsum(~np.isfinite(values))])
    ends = np.cumsum(sizes)
    good = (sizes == width) & (wrong[ends] == wrong[ends - sizes])
    with np.errstate(over="ignore"):
        scaled = np.floor(scale * values[np.repeat(good, sizes)])
    if len(scaled) and np.abs(scaled).max() > _LARGEST:
        raise ValueError(f"a vector has a component beyond {_LARGEST // scale} in size")
    return np.flatnonzero(good), scaled.astype(np.int64).reshape(-1, width)


def train_codebooks(vectors: DataFrame, id_col: str, vector_col: str, parts: int = 8, entries: int = 16, rounds: int = 6,
                    scale: int = 4096) -> np.ndarray:
    """Codebooks of all part positions as an array (part, entry, component).

    They start as the parts of the ``entries`` vectors with the smallest ids
    (null last; ties by components). Each round assigns all parts and moves each
    entry to the mean of its parts, rounded down; an entry without parts stays.
    Vectors that are null or hold null or non-finite components are left out,
    and so are those of another length than the first vector's. With fewer
    vectors than entries the codebooks are shorter; without any they are empty.
    The input is read once per round, and what a task returns is as large as the
    codebooks.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code of one byte names 1 to 256 entries")
    plain = vectors.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{vector_col}`").alias("vector"))
    usable = plain.where(F.col("vector").isNotNull() & (F.size("vector") > 0)).where(
        F.forall("vector", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))))
    order = [F.col("id").asc_nulls_last(), F.col("vector").asc()]
    first = usable.orderBy(*order).limit(1).toArrow()["vector"]
    width = len(first[0]) if len(first) else 0
    if width % parts:
        raise ValueError(f"vectors of {width} components can't be cut into {parts} equal parts")
    if not width:
        return np.zeros((parts, 0, 0), np.int64)
    start = usable.where(F.size("vector") == width).orderBy(*order).limit(entries).toArrow()["vector"].combine_chunks()
    books = whole_vectors(start, scale, width)[1].reshape(-1, parts, width // parts).transpose(1, 0, 2)
    sums = [f"s{i}" for i in range(width // parts)]

    def gather(books: np.ndarray):
        trees = [build_tree(book) for book in books]

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, count = np.zeros_like(books), np.zeros(books.shape[:2], np.int64)
            for batch in batches:
                cut = whole_vectors(batch.column(0), scale, width)[1].reshape(-1, parts, width // parts)
                for part, (book, tree) in enumerate(zip(books, trees, strict=True)):
                    code = nearest(book, tree, cut[:, part])[0]
                    count[part] += np.bincount(code, minlength=len(book))
                    np.add.at(total[part], code, cut[:, part])
            part, entry = np.nonzero(count)
            yield pa.RecordBatch.from_arrays([*map(pa.array, (part, entry, count[part, entry])), *map(pa.array, total[part, entry].T)],
                                             names=["part", "entry", "count", *sums])
        return run

    for _ in range(rounds):
        found = (plain.select("vector").mapInArrow(gather(books), ", ".join(f"{c} long" for c in ["part", "entry", "count", *sums]))
                 .groupBy("part", "entry").agg(*(F.sum(c).alias(c) for c in ["count", *sums])).toArrow())
        at = found["part"].to_numpy(), found["entry"].to_numpy()
        books = books.copy()
        books[at] = np.stack([found[c].to_numpy() for c in sums], axis=1) // found["count"].to_numpy()[:, None]
    return books


def encode_vectors(vectors: DataFrame, vector_col: str, codebooks: np.ndarray, scale: int = 4096) -> DataFrame:
    """Every usable row with its code.

    Returns ``rest`` (a struct of all columns), ``code`` (one byte per part) and
    ``error`` (the squared distance between the scaled vector and what its code
    stands for). Rows that training leaves out are left out here too.
    """
    parts, _, size = codebooks.shape
    trees = [build_tree(book) for book in codebooks]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches if size else ():
            rows, whole = whole_vectors(batch.column(1), scale, parts * size)
            found = [nearest(book, tree, whole[:, part * size:(part + 1) * size]) for part, (book, tree) in enumerate(zip(codebooks, trees, strict=True))]
            codes = np.stack([code for code, _ in found], axis=1).astype(np.uint8)
            offsets = pa.py_buffer(np.arange(0, codes.size + 1, parts, dtype=np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows)), pa.Array.from_buffers(pa.binary(), len(rows), [None, offsets, pa.py_buffer(codes.tobytes())]),
                 pa.array(sum(error for _, error in found))], names=["rest", "code", "error"])

    frame = vectors.select(tables.others(vectors).alias("rest"), F.col(f"`{vector_col}`").alias("vector"))
    return frame.mapInArrow(run, f"rest {frame.schema['rest'].dataType.simpleString()}, code binary, error long")


def decode_vectors(code: Column, codebooks: np.ndarray, scale: int = 4096) -> Column:
    """The vector that a code stands for: the middle of its entries' cells."""
    books = F.array(*(F.array(*(F.array(*((F.lit((int(x) + 0.5) / scale)) for x in entry)) for entry in book)) for book in codebooks))
    number = lambda part: F.conv(F.hex(F.substring(code, part + 1, 1)), 16, 10).cast("int")
    return F.concat(*(F.element_at(books[part], number(part) + 1) for part in range(len(codebooks))))


def codebook_text(codebooks: Sequence) -> str:
    """All components of all entries as decimal numbers, by part, entry and position."""
    return ",".join(map(str, np.asarray(codebooks).ravel().tolist()))
