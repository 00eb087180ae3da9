"""Vectorised scanning of text columns inside Arrow batches.

A batch of strings is read as one array of UTF-8 bytes with row offsets, so
words, hashes and windows of thousands of texts are found by a few NumPy
passes instead of a Python loop per word. Texts are never cut: a slice holds
whole rows, and a row longer than the slice size gets a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
_BASE = 0x9E3779B97F4A7C15 | 5
_POWERS = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


class Slice(NamedTuple):
    """Rows ``row .. row + len(offsets) - 1`` of a column and their bytes."""

    row: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Byte spans of words, and for each row the index of its first word."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def byte_class(outside: str) -> np.ndarray:
    """Lookup table of the bytes that belong to words: all but those of ``outside``."""
    table = np.ones(256, bool)
    table[np.frombuffer(outside.encode("ascii"), np.uint8)] = False
    return table


#: Words are runs of anything but blanks (space, tab to carriage return).
NOT_BLANK = byte_class(" \t\n\v\f\r")

#: Words are runs of digits, letters and characters beyond ASCII, in folded case.
NAME_BYTES = byte_class("".join(chr(b) for b in range(128) if not (chr(b).isdigit() or "a" <= chr(b) <= "z")))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def fold_case(data: np.ndarray) -> np.ndarray:
    """Bytes with A-Z in lower case."""
    return _LOWER[data]


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a string or binary column into runs of whole rows of about ``limit`` bytes; null reads as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, b"" if pa.types.is_binary(column.type) else "")
    count = len(column)
    if not count:
        return
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, where, body = column.buffers()
    offsets = np.frombuffer(where, np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + count + 1].astype(np.int64)
    data = np.frombuffer(body, np.uint8) if body is not None and body.size else np.empty(0, np.uint8)
    row = 0
    while row < count:
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield Slice(row, data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row])
        row = stop


def find_words(data: np.ndarray, offsets: np.ndarray, member: np.ndarray) -> Words:
    """Maximal runs of ``member`` bytes that do not cross rows."""
    if not len(data):
        none = np.empty(0, np.int64)
        return Words(none, none, np.zeros(len(offsets), np.int64))
    inside = member[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    row_first = offsets[:-1][offsets[:-1] < len(data)]
    row_last = offsets[1:][offsets[1:] > 0] - 1
    begins[row_first] = inside[row_first]
    ends[row_last] = inside[row_last]
    start = np.flatnonzero(begins)
    return Words(start, np.flatnonzero(ends) + 1, np.searchsorted(start, offsets))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any of their bits can be used alone."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))


def _powers(kind: str, count: int) -> np.ndarray:
    if len(_POWERS[kind]) < count:
        base = _BASE if kind == "up" else pow(_BASE, -1, 1 << 64)
        steps = np.full(max(count, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _POWERS[kind] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS[kind][:count]


class PrefixHash:
    """Polynomial hashes of any stretch of a sequence, from sums over its prefixes."""

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _powers("up", len(values)), out=self.sums[1:])
        self.down = _powers("down", len(values) + 1)

    @classmethod
    def of_bytes(cls, data: np.ndarray, salt: int = 0) -> PrefixHash:
        """Another salt gives hashes that are independent of the first."""
        return cls((mix(_BYTES + np.uint64(salt)) if salt else _BYTES)[data])

    def raw(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Equal for equal stretches; the low bits are weak."""
        return (self.sums[end] - self.sums[start]) * self.down[start]

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix(self.raw(start, end))


def windows(words: Words, size: int) -> np.ndarray:
    """Index of the first word of every run of ``size`` words inside one row."""
    index = np.arange(len(words.start))
    return index[index + size <= np.repeat(words.first[1:], np.diff(words.first))]


def sliding_min(values: np.ndarray, reach: int) -> np.ndarray:
    """The least of every ``reach`` values in a row."""
    span = 1
    while span * 2 <= reach:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:len(values) - reach + span], values[reach - span:]) if span < reach else values


def find_blocks(hashes: PrefixHash, offsets: np.ndarray, length: int, anchor: int):
    """Blocks of neighbouring windows that share an anchor.

    The anchor of a window of ``length`` items is its stretch of ``anchor`` items
    with the least hash. Equal windows have equal anchors at equal distances, and
    no window occurs twice in a block. Returns the start and end of each block,
    its anchor's place and hash, and its own hash.
    """
    none = np.empty(0, np.int64)
    size = len(hashes.sums) - 1
    if size < length:
        return none, none, none, none.astype(np.uint64), none.astype(np.uint64)
    place = np.arange(size - anchor + 1)
    names = hashes.of(place, place + anchor)
    least = sliding_min((names & np.uint64(0xFFFFFFFF00000000)) | place.astype(np.uint64), length - anchor + 1)
    where = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    crossing = (offsets[1:-1, None] - np.arange(1, length)).ravel()
    inside = np.ones(len(where), bool)
    inside[crossing[(crossing >= 0) & (crossing < len(where))]] = False
    change = np.append(True, where[1:] != where[:-1])
    change[1:] |= ~inside[:-1]
    start = np.flatnonzero(inside & change)
    last = np.append(change[1:], True)
    last[:-1] |= ~inside[1:]
    end = np.flatnonzero(inside & last) + length
    at = where[start]
    return start, end, at, names[at], hashes.of(start, end)


def strings(data: np.ndarray, offsets: np.ndarray, kind: pa.DataType | None = None) -> pa.Array:
    """An Arrow column over bytes that are already joined."""
    kind = kind or pa.string()
    offsets = np.ascontiguousarray(offsets, np.int32)
    return pa.Array.from_buffers(kind, len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])


def join_words(data: np.ndarray, words: Words, kept: np.ndarray) -> pa.Array:
    """The kept words of each row, unchanged, joined by one space."""
    rows = words.rows()[kept]
    start, length = words.start[kept], (words.end - words.start)[kept]
    blank = np.zeros(len(rows), np.int64)
    blank[:-1] = rows[1:] == rows[:-1]
    length = length + blank
    stop = np.cumsum(length)
    per_row = np.zeros(len(words.first), np.int64)
    np.add.at(per_row, rows + 1, length)
    total = int(stop[-1]) if len(stop) else 0
    source = np.arange(total) + np.repeat(start - (stop - length), length)
    out = data[np.minimum(source, len(data) - 1)] if total else np.empty(0, np.uint8)
    out[stop[blank == 1] - 1] = 32
    return strings(out, np.cumsum(per_row))


def cover(begin: np.ndarray, end: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places lie in at least one stretch ``begin .. end - 1``."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, begin, 1)
    np.add.at(change, end, -1)
    return np.cumsum(change[:-1]) > 0


def runs(begin: np.ndarray, size: int, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join stretches of ``size`` that overlap or touch: (owner, begin, end), for input sorted by owner and begin."""
    if not len(begin):
        return owner, begin, begin
    new = np.ones(len(begin), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (begin[1:] > begin[:-1] + size)
    at = np.flatnonzero(new)
    last = np.append(at[1:], len(begin)) - 1
    return owner[at], begin[at], begin[last] + size
