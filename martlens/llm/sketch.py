"""A count-min sketch of hashes, merged from one sketch per partition.

Each task turns its hashes into cells of a fixed table and sends, for every
range of cells, the cells that it touched (twice, if it touched one more than
once). Merging adds the counts up. Two equal hashes always share their cells,
so a count is never below the true one, and a hash in a cell that was touched
once is certainly unique. The caller gets one bit per cell: whether its count
reached two. That bitmap has a fixed size whatever the input, so it may be
broadcast; when data outgrow it, more hashes look repeated and get checked
exactly, and none is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

_RANGE_BITS = 16
_FLUSH = 4 << 20
_HOT = 1 << 12


def _pack(cells: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """One row per touched range of cells, with the low halves of its cells."""
    cells = np.sort(np.concatenate(cells))
    if len(cells) > 2:
        keep = np.ones(len(cells), bool)
        keep[2:] = cells[2:] != cells[:-2]
        cells = cells[keep]
    part = cells >> np.uint32(_RANGE_BITS)
    at = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
    low = cells.astype(np.uint16)
    edges = np.append(at, len(low)).astype(np.int32) * 2
    body = pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(edges), pa.py_buffer(low)])
    table = pa.record_batch({"part": pa.array(part[at].astype(np.int32)), "cells": body})
    for row in range(0, len(table), 2048):
        yield table.slice(row, 2048)


def repeated_cells(frame: DataFrame, hashes: Callable[[pa.RecordBatch], Iterator[np.ndarray]],
                   bits: int) -> tuple[Broadcast, int]:
    """Sketch the hashes of all rows in ``2 ** bits`` cells.

    Returns the broadcast bitmap of cells whose count reached two, for
    :func:`may_repeat`, and the number of hashes seen.
    """
    spark = frame.sparkSession

    def touch(batches):
        cells, held, seen = [], 0, 0
        for batch in batches:
            for found in hashes(batch):
                cells.append((found >> np.uint64(64 - bits)).astype(np.uint32))
                held += len(found)
                if held >= _FLUSH:
                    yield from _pack(cells)
                    seen, held, cells = seen + held, 0, []
        if held:
            yield from _pack(cells)
        yield pa.record_batch({"part": pa.array([-1], pa.int32()),
                               "cells": pa.array([(seen + held).to_bytes(8, "little")], pa.binary())})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, total = np.zeros(1 << _RANGE_BITS, np.int64), 0
        for batch in batches:
            part = batch["part"][0].as_py()
            for cells in batch["cells"]:
                if part < 0:
                    total += int.from_bytes(cells.as_py(), "little")
                else:
                    counts += np.bincount(np.frombuffer(cells.as_buffer(), np.uint16), minlength=1 << _RANGE_BITS)
        body = total.to_bytes(8, "little") if part < 0 else np.packbits(counts >= 2, bitorder="little").tobytes()
        yield pa.record_batch({"part": pa.array([part], pa.int32()), "cells": pa.array([body], pa.binary())})

    (bitmap,), total = _gather(frame, touch, merge, bits, 1)
    return spark.sparkContext.broadcast(bitmap), total


def _gather(frame: DataFrame, touch, merge, bits: int, planes: int) -> tuple[np.ndarray, int]:
    """Bitmaps of all cells from the ranges' merged parts, and the total of the row of part -1."""
    schema = "part int, cells binary"
    merged = frame.mapInArrow(touch, schema).groupBy("part").applyInArrow(merge, schema).toArrow()
    bitmaps, total, width = np.zeros((planes, (1 << bits) // 8), np.uint8), 0, (1 << _RANGE_BITS) // 8
    for part, body in zip(merged["part"].to_pylist(), merged["cells"], strict=True):
        if part < 0:
            total = int.from_bytes(body.as_py(), "little")
        else:
            bitmaps[:, part * width:(part + 1) * width] = np.frombuffer(body.as_buffer(), np.uint8).reshape(planes, -1)
    return bitmaps, total


def varied_cells(frame: DataFrame, pairs: Callable[[pa.RecordBatch], Iterator[tuple[np.ndarray, np.ndarray]]],
                 bits: int, hot: int = _HOT) -> tuple[Broadcast, int]:
    """Sketch (hash, variant) pairs, where a variant is another hash of what stands around the first.

    Counts are kept for ``2 ** (bits + 8)`` cells, as a list of those touched, and
    folded into ``2 ** bits`` to be sent. Returns two broadcast bitmaps for
    :func:`repeats_of`, and the number of pairs. Cells with different variants and
    a count of ``hot`` or more are marked as frequent.
    """
    def touch(batches):
        seen, held = 0, []
        for batch in batches:
            for found, variant in pairs(batch):
                part = (found >> np.uint64(64 - bits + _RANGE_BITS)).astype(np.uint16)
                by = np.argsort(part, kind="stable")
                inner = (found << np.uint64(bits - _RANGE_BITS)) & np.uint64(0xFFFFFF0000000000)
                held.append((part[by], (inner | (variant >> np.uint64(24)))[by]))
                seen += len(found)
                if sum(len(p) for p, _ in held) >= _FLUSH // 2:
                    yield from send(held)
        yield from send(held)
        yield pa.record_batch({"part": pa.array([-1], pa.int32()), "cells": pa.array([seen.to_bytes(8, "little")], pa.binary())})

    def send(held):
        if not sum(len(p) for p, _ in held):
            return
        part, inner = (np.concatenate(x) for x in zip(*held, strict=True))
        held.clear()
        by = np.argsort(part, kind="stable")
        part, inner = part[by], np.ascontiguousarray(inner[by])
        at = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
        edges = np.append(at, len(part)).astype(np.int32) * 8
        body = pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(edges), pa.py_buffer(inner)])
        yield pa.record_batch({"part": pa.array(part[at].astype(np.int32)), "cells": body})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, known, fresh, total = np.zeros(1 << _RANGE_BITS, np.int64), np.empty(0, np.uint64), [], 0
        again, varied = np.zeros((2, 1 << _RANGE_BITS), bool)

        def settle():
            pairs = np.sort(np.concatenate([known, *fresh]))
            fresh.clear()
            same = pairs[1:] >> np.uint64(40) == pairs[:-1] >> np.uint64(40)
            new = pairs[1:] != pairs[:-1]
            again[pairs[1:][same] >> np.uint64(48)] = True
            varied[pairs[1:][same & new] >> np.uint64(48)] = True
            return pairs[np.append(True, new)] if len(pairs) else pairs

        for batch in batches:
            part = batch["part"][0].as_py()
            if part < 0:
                total += sum(int.from_bytes(x.as_py(), "little") for x in batch["cells"])
                continue
            fresh += [np.frombuffer(x.as_buffer(), np.uint64) for x in batch["cells"]]
            counts += np.bincount(np.concatenate(fresh[-len(batch):]) >> np.uint64(48), minlength=1 << _RANGE_BITS)
            if sum(map(len, fresh)) >= 1 << 20:
                known = settle()
        if part < 0:
            body = total.to_bytes(8, "little")
        else:
            settle()
            body = np.packbits(np.stack([again & (~varied | (counts >= hot)), varied]), axis=1, bitorder="little").tobytes()
        yield pa.record_batch({"part": pa.array([part], pa.int32()), "cells": pa.array([body], pa.binary())})

    bitmaps, total = _gather(frame, touch, merge, bits, 2)
    return frame.sparkSession.sparkContext.broadcast(bitmaps), total


def may_repeat(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """False only for hashes that the whole input holds once."""
    bits = (len(bitmap) * 8).bit_length() - 1
    cells = hashes >> np.uint64(64 - bits)
    return (bitmap[cells >> np.uint64(3)] >> (cells & np.uint64(7)).astype(np.uint8)) & 1 == 1


def repeats_of(bitmaps: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which hashes may occur twice, which of them with different variants, and which of those are frequent."""
    one, varied = (may_repeat(plane, hashes) for plane in bitmaps)
    return one | varied, varied, one & varied
