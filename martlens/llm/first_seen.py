"""Exact search for places whose content was seen earlier, through buckets.

A task describes a place (a stretch of a text) by a 96-bit fingerprint, its
size and its position: the order value of its row and the offset inside. Places with equal
fingerprints meet in one bucket, where all but the earliest are reported. Each
task first settles what it can by itself, so a bucket gets one place per
fingerprint and task however often a passage repeats. What a bucket finds goes
back in one row for each range of texts, not one for each text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from martlens.llm import scan

PLACE_SCHEMA = "bucket int, marks binary, offsets binary, sizes binary, counts binary, orders binary, keys binary"
_RUN = np.dtype([("key", np.int64), ("begin", np.uint32), ("end", np.uint32)])
_FIELDS = ("marks", "offsets", "sizes", "counts", "orders", "keys")


class Places(NamedTuple):
    """Places sorted by row; ``row`` indexes ``order`` and ``key``."""

    mark: np.ndarray    # uint64 fingerprint
    check: np.ndarray   # uint32, the fingerprint's other bits
    row: np.ndarray
    offset: np.ndarray
    size: np.ndarray
    order: np.ndarray   # int64 per row: which row counts as earlier
    key: np.ndarray     # int64 per row: names the row in the result

    def take(self, index: np.ndarray) -> Places:
        return self._replace(mark=self.mark[index], check=self.check[index],
                             row=self.row[index], offset=self.offset[index], size=self.size[index])


def merge(parts: list[Places]) -> Places:
    shift = np.cumsum([0, *(len(p.order) for p in parts)])
    return Places(*(np.concatenate(x) for x in (
        [p.mark for p in parts], [p.check for p in parts], [p.row + s for p, s in zip(parts, shift, strict=False)],
        [p.offset for p in parts], [p.size for p in parts], [p.order for p in parts], [p.key for p in parts])))


def seen_earlier(places: Places, inside: bool = True) -> np.ndarray:
    """Mask of the places after the first of their fingerprint; full ties are all first.

    With ``inside`` a place is also later than one further left in its own row;
    else only rows with a smaller order value count.
    """
    if not len(places.mark):
        return np.zeros(0, bool)
    rank = np.unique(places.order, return_inverse=True)[1].astype(np.uint64)
    when = rank[places.row] << np.uint64(32)
    if inside:
        when |= places.offset.astype(np.uint64)
    by = np.argsort(places.mark)
    mark, check = places.mark[by], places.check[by]
    same = mark[1:] == mark[:-1]
    if (same & (check[1:] != check[:-1])).any():
        by = np.lexsort((places.check, places.mark))
        mark, check = places.mark[by], places.check[by]
        same = (mark[1:] == mark[:-1]) & (check[1:] == check[:-1])
    starts = np.flatnonzero(np.append(True, ~same))
    first = np.minimum.reduceat(when[by], starts)
    late = np.zeros(len(by), bool)
    late[by] = when[by] > np.repeat(first, np.diff(np.append(starts, len(by))))
    return late


def pack(bucket: int, places: Places, marked: bool = True) -> dict:
    """One row for a bucket; without marks, places that are known to be later.

    Offsets and order values are kept as steps, which are small and compress well.
    """
    used, counts = np.unique(places.row, return_counts=True)
    marks = np.concatenate([places.mark.view(np.uint8), places.check.astype(np.uint32).view(np.uint8)]) if marked else b""
    return {"bucket": bucket, "marks": bytes(marks), "offsets": np.diff(places.offset.astype(np.uint32), prepend=np.uint32(0)).tobytes(),
            "sizes": places.size.astype(np.uint16).tobytes(), "counts": counts.astype(np.uint32).tobytes(),
            "orders": np.diff(places.order[used], prepend=np.int64(0)).tobytes(), "keys": places.key[used].tobytes()}


def split(places: Places, bucket: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each bucket that has places, and their indexes in the order of the rows."""
    by = np.argsort(bucket, kind="stable")
    edges = np.searchsorted(bucket[by], np.arange(buckets + 1))
    return ((b, by[edges[b]:edges[b + 1]]) for b in range(buckets) if edges[b] < edges[b + 1])


def to_buckets(places: Places, buckets: int, inside: bool = True, home: np.ndarray | None = None) -> Iterator[dict]:
    """Rows for the buckets: the first places of each fingerprint, and those already known to be later.

    ``home`` decides each place's bucket and must be equal for equal fingerprints;
    the nearer neighbours share it, the fewer rows a text's places come back in.
    """
    if not len(places.mark):
        return
    late = seen_earlier(places, inside)
    if late.any():
        yield pack(int(places.mark[0] % np.uint64(buckets)), places.take(np.flatnonzero(late)), False)
    rest = places.take(np.flatnonzero(~late))
    home = rest.mark if home is None else home[~late]
    for bucket, index in split(rest, (home % np.uint64(buckets)).astype(np.int32), buckets):
        yield pack(bucket, rest.take(index))


def batches_of(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Small batches, since one row may hold a million places."""
    for row in rows:
        yield pa.RecordBatch.from_pylist([row], schema=schema)


ARROW_PLACES = pa.schema([("bucket", pa.int32()), *((name, pa.binary()) for name in _FIELDS)])


def read_places(table: pa.Table | pa.RecordBatch) -> tuple[Places, Places]:
    """The places of a bucket: to be compared, and already known to be later."""
    found: tuple[list[Places], list[Places]] = ([], [])
    read = lambda x, kind: np.frombuffer(x.as_buffer(), kind)
    for marks, offsets, sizes, counts, orders, keys in zip(*(table[n] for n in _FIELDS), strict=True):
        offset, counts = np.cumsum(read(offsets, np.uint32), dtype=np.uint32), read(counts, np.uint32)
        size, known = len(offset), not len(marks.as_buffer())
        body = np.zeros(12 * size, np.uint8) if known else read(marks, np.uint8)
        found[known].append(Places(body[:8 * size].view(np.uint64), body[8 * size:].view(np.uint32),
                                   np.repeat(np.arange(len(counts)), counts), offset, read(sizes, np.uint16),
                                   np.cumsum(read(orders, np.int64)), read(keys, np.int64)))
    none = np.empty(0, np.int64)
    empty = Places(none.astype(np.uint64), none.astype(np.uint32), none, none, none, none, none)
    return tuple(merge(x) if x else empty for x in found)


def to_runs(places: Places, ranges: int) -> pa.Table:
    """What the places cover, as runs of the texts' keys, in one row per range of keys."""
    by = np.lexsort((places.offset, places.row))
    row = places.row[by].astype(np.int64)
    offset = (row << 32) + places.offset[by]
    end = np.maximum.accumulate(offset + places.size[by])
    begin = np.ones(len(row), bool)
    begin[1:] = offset[1:] > end[:-1]
    at = np.flatnonzero(begin)
    last = np.append(at[1:], len(row)) - 1 if len(at) else at
    runs = np.empty(len(at), _RUN)
    runs["key"], runs["begin"], runs["end"] = places.key[row[at]], offset[at] - (row[at] << 32), end[last] - (row[at] << 32)
    part = (runs["key"].view(np.uint64) % np.uint64(ranges)).astype(np.int32)
    by = np.argsort(part, kind="stable")
    used, first = np.unique(part[by], return_index=True)
    return pa.table({"part": used, "runs": _binaries(runs[by], first)})


def _binaries(values: np.ndarray, first: np.ndarray) -> pa.Array:
    """The values as binaries that begin at the places of ``first``."""
    edges = (np.append(first, len(values)) * values.itemsize).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(first), [None, pa.py_buffer(edges), pa.py_buffer(values.tobytes())]).cast(pa.binary())


def _by_text(table: pa.Table) -> pa.Table:
    """The runs of a range of keys, as (begin, end) pairs of 32 bits in one row per text."""
    runs = np.concatenate([np.frombuffer(x.as_buffer(), _RUN) for x in table["runs"]])
    runs = runs[np.argsort(runs["key"], kind="stable")]
    keys, first = np.unique(runs["key"], return_index=True)
    return pa.table({"row_key": keys, "runs": _binaries(np.stack([runs["begin"], runs["end"]], axis=1).view(np.uint64).ravel(), first)})


def find_runs(places: DataFrame, resolve: Callable[[pa.Table], pa.Table]) -> DataFrame:
    """Settle every bucket with ``resolve`` and gather the runs of each text: row_key, runs."""
    return (places.groupBy("bucket").applyInArrow(resolve, "part int, runs binary")
            .groupBy("part").applyInArrow(lambda table: _by_text(table), "row_key long, runs binary"))


def report_later(table: pa.Table, ranges: int, inside: bool = True) -> pa.Table:
    """What the later places of one bucket cover."""
    compared, known = read_places(table)
    late = compared.take(np.flatnonzero(seen_earlier(compared, inside)))
    return to_runs(merge([late, known]), ranges)


def covered(runs: bytes | None, size: int, beyond: int = 0) -> np.ndarray:
    """Mask of the places of one text that lie in its runs, or up to ``beyond`` places after one."""
    pairs = np.frombuffer(runs or b"", np.uint32).reshape(-1, 2)
    return scan.cover(pairs[:, 0], pairs[:, 1] + np.uint32(beyond), size)
