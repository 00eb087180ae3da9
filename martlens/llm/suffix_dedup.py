"""Removal of byte strings that occur in an earlier document, by suffix sorting.

Every byte covered by a string of ``length`` bytes that also starts in a
document with a smaller id is removed. Strings are judged on the texts as given.

A suffix array over a whole corpus fits no machine, so the suffixes are dealt
into small groups that can be sorted alone. In each window of ``length`` bytes
the substring of ``anchor`` bytes with the smallest hash is its anchor. Equal
windows have equal anchors at equal distances, so they meet in one group.
Neighbouring windows mostly share an anchor; together they form a block, the
unit that travels:

* a sketch of all (anchor, block) pairs tells which anchors occur again and
  which stand in different blocks;
* blocks with equal content are collapsed to the earliest document's, by their
  fingerprints alone;
* the suffixes of the different blocks that remain are sorted in groups, by a merge
  sort that compares two suffixes through hashes of their prefixes and binary
  search for the common extension. Neighbours in that order that agree in
  ``length`` bytes are equal windows, which is verified byte by byte;
* an anchor that very many different blocks share, as around a line that stands
  in every other document, would make a group as large as the corpus. The windows
  of such blocks travel alone, by their whole content, and each task first sorts
  its own, so that only the earliest of equal ones are sent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlens.llm import first_seen, scan, sketch, tables

_SLICE = 1 << 20
_FLUSH = 1 << 19
_FLUSH_TEXTS = 1 << 18
_LAST = np.iinfo(np.int64).max
_DENSE = ("offsets", "sizes", "counts", "orders", "texts")
_SCHEMA = first_seen.ARROW_PLACES.append(pa.field("texts", pa.binary()))


def _squeeze(rows: Iterator[dict]) -> Iterator[dict]:
    """Compress what travels, but for hashes and keys, which look random.

    The more buckets there are, the fewer neighbours of a text share one. Spark's
    own codec only finds repeats, so without this the bytes of each block grow
    with the number of buckets.
    """
    codec = zstandard.ZstdCompressor()
    for row in rows:
        yield row | {name: codec.compress(row[name]) for name in _DENSE if name in row}


def _expand(table: pa.Table) -> pa.Table:
    """Undo :func:`_squeeze`."""
    codec = zstandard.ZstdDecompressor()
    for place, name in enumerate(table.column_names):
        if name in _DENSE:
            table = table.set_column(place, name, pa.array([codec.decompress(x.as_buffer()) for x in table[name]], pa.binary()))
    return table


def bucket_counts(total: int, bucket_blocks: int) -> tuple[int, int]:
    """How many buckets compare fingerprints of ``total`` blocks, and how many sort blocks with their bytes.

    Sorting takes about 3 KB for each block. The larger a corpus, the more of its
    blocks get there, so a bucket must fit a task even if all of them do.
    """
    buckets = max(16, -(-total // bucket_blocks))
    return buckets, 16 * buckets


def common_extension(hashes: scan.PrefixHash, left: np.ndarray, right: np.ndarray, depth: int) -> np.ndarray:
    """How many of the next ``depth`` bytes after two places agree, by binary search over prefix hashes."""
    found = np.full(len(left), depth, np.int64)
    apart = np.flatnonzero(hashes.raw(left, left + depth) != hashes.raw(right, right + depth))
    left, right = left[apart], right[apart]
    low, high = np.zeros(len(left), np.int64), np.full(len(left), depth - 1, np.int64)
    for _ in range((depth - 1).bit_length()):
        middle = (low + high + 1) >> 1
        same = hashes.raw(left, left + middle) == hashes.raw(right, right + middle)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    found[apart] = low
    return found


def sort_suffixes(data: np.ndarray, at: np.ndarray, group: np.ndarray, depth: int,
                  salt: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes, cut after ``depth`` bytes, inside groups.

    ``at`` holds where the suffixes start and ``group`` their groups. Returns the
    order as indexes of ``at``, and for each place in it whether the suffix equals
    the one before, in the same group. A merge level places each suffix by binary
    search in the sibling run, for all groups at once.
    """
    hashes = scan.PrefixHash.of_bytes(data, salt=salt)
    padded = np.append(data, np.uint8(0))
    by = np.argsort(group, kind="stable")
    sizes = np.unique(group[by], return_counts=True)[1]
    first = np.repeat(np.cumsum(sizes) - sizes, sizes)
    size = np.repeat(sizes, sizes)
    inner = np.arange(len(by)) - first
    width = 1
    while width < (sizes.max() if len(sizes) else 0):
        run = inner // width
        sibling = first + (run ^ 1) * width
        low = np.minimum(sibling, first + size)
        begin, high = low.copy(), np.minimum(sibling + width, first + size)
        is_right = run % 2 == 1
        live = np.flatnonzero(low < high)
        while len(live):
            middle = (low[live] + high[live]) >> 1
            own, other = at[by[live]], at[by[middle]]
            agree = common_extension(hashes, other, own, depth)
            ends = agree >= depth
            before = np.where(ends, is_right[live], padded[other + agree] < padded[own + agree])
            low[live], high[live] = np.where(before, middle + 1, low[live]), np.where(before, high[live], middle)
            live = live[low[live] < high[live]]
        place = first + (run // 2) * 2 * width + inner % width + (low - begin)
        merged = np.empty_like(by)
        merged[place] = by
        by, width = merged, width * 2
    equal = np.zeros(len(by), bool)
    near = np.flatnonzero(group[by[1:]] == group[by[:-1]]) + 1
    equal[near] = common_extension(hashes, at[by[near - 1]], at[by[near]], depth) >= depth
    claimed = np.flatnonzero(equal)
    for some in np.array_split(claimed, len(claimed) // 100_000 + 1):
        reach = np.arange(depth)
        if (data[at[by[some - 1]][:, None] + reach] != data[at[by[some]][:, None] + reach]).any():
            return sort_suffixes(data, at, group, depth, salt + 1)  # two strings share a hash: sort with another
    return by, equal


def _repeats(keys: np.ndarray, there: np.ndarray) -> np.ndarray:
    """Which of the keys that are ``there`` occur more than once."""
    out = np.zeros(len(keys), bool)
    some = np.flatnonzero(there)
    by = some[np.argsort(keys[some])]
    same = keys[by[1:]] == keys[by[:-1]]
    out[by[1:][same]] = True
    out[by[:-1][same]] = True
    return out


def _later_suffixes(data: np.ndarray, at: np.ndarray, group: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Indexes of the suffixes whose first ``length`` bytes one of their group with a smaller order value has too."""
    several = np.flatnonzero(_repeats(group, np.ones(len(group), bool)))
    by, equal = sort_suffixes(data, at[several], group[several], length)
    by, starts = several[by], np.flatnonzero(~equal)
    earliest = np.minimum.reduceat(order[by], starts) if len(by) else order[by]
    return by[order[by] > np.repeat(earliest, np.diff(np.append(starts, len(by))))]


def _window_runs(table: pa.Table, length: int, ranges: int) -> pa.Table:
    """Report single windows that an earlier document has, and those that their task knew to be later."""
    windows, known = first_seen.read_places(table)
    data = np.concatenate([np.frombuffer(x.as_buffer(), np.uint8) for x in table["texts"]])
    late = _later_suffixes(data, np.arange(len(windows.mark)) * length, windows.mark, windows.order[windows.row], length)
    return first_seen.to_runs(first_seen.merge([windows.take(late), known]), ranges)


def _suffix_runs(table: pa.Table, length: int, anchor: int, ranges: int) -> pa.Table:
    """Sort the suffixes of different blocks with equal anchors; report windows that an earlier document has.

    A window reaches half of its rest beyond its anchor on one side at least. So
    only suffixes whose anchor and that half occur in another block are sorted,
    in one group for each such core and distance. Of equal blocks the earliest
    stands for all: the others were reported as a whole.
    """
    blocks = first_seen.read_places(table)[0]
    data = np.concatenate([np.frombuffer(x.as_buffer(), np.uint8) for x in table["texts"]])
    size, ahead, half = blocks.size.astype(np.int64), blocks.check.astype(np.int64), (length - anchor + 1) // 2
    base = np.cumsum(size) - size
    hashes, middle = scan.PrefixHash.of_bytes(data), base + ahead
    has_left, has_right = ahead >= half, ahead + anchor + half <= size
    left = hashes.of(np.where(has_left, middle - half, middle), middle + anchor)
    right = hashes.of(middle, np.where(has_right, middle + anchor + half, middle))
    whole = hashes.of(base, base + size)
    by = np.lexsort((blocks.order[blocks.row], whole))
    same = whole[by[1:]] == whole[by[:-1]]
    earliest = blocks.order[blocks.row[by]][np.maximum.accumulate(np.where(np.append(True, ~same), np.arange(len(by)), 0))]
    stands = np.zeros(len(by), bool)
    stands[by] = blocks.order[blocks.row[by]] == earliest
    again_left, again_right = _repeats(left, has_left & stands), _repeats(right, has_right & stands)
    live = np.flatnonzero(again_left | again_right)
    count = size[live] - length + 1
    owner = np.repeat(live, count)
    step = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    distance = ahead[owner] - step
    on_left = distance >= half
    chosen = np.flatnonzero(np.where(on_left, again_left[owner], again_right[owner]))
    owner, step = owner[chosen], step[chosen]
    core = np.where(on_left[chosen], left[owner], right[owner])
    group = scan.mix(core + distance[chosen].astype(np.uint64))
    late = _later_suffixes(data, base[owner] + step, group, blocks.order[blocks.row[owner]], length)
    found = blocks.take(owner[late])
    return first_seen.to_runs(found._replace(offset=found.offset.astype(np.int64) + step[late],
                                             size=np.full(len(late), length)), ranges)


def _stretches(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The bytes of several stretches, one after the other."""
    return data[np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size)]


def remove_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50,
                          anchor: int = 20, sketch_bits: int = 27, bucket_blocks: int = 1 << 21,
                          group_blocks: int = 1 << 14) -> DataFrame:
    """Every row with its remaining bytes.

    Returns ``rest`` (a struct of all columns but the text), ``kept`` (binary, as
    a cut may fall inside a character), ``n_bytes``, ``n_removed`` and ``n_spans``
    (stretches removed). A null text counts as empty. Rows with a null id count as
    the latest, and rows with equal ids as one document, which takes nothing from
    itself. The sketch takes ``2 ** (sketch_bits - 2)`` bytes of each worker
    whatever the input. Blocks around one anchor are sorted in one group up to about
    ``group_blocks`` of them; beyond, their windows travel alone.
    """
    def blocks_of(part: scan.Slice):
        return scan.find_blocks(scan.PrefixHash.of_bytes(part.data), part.offsets, length, anchor)

    def all_blocks(batch: pa.RecordBatch):
        for part in scan.slices(batch.column(0), _SLICE):
            yield blocks_of(part)[3:5]

    bitmaps, total = sketch.varied_cells(docs.select(text_col), all_blocks, sketch_bits, group_blocks)
    buckets, text_buckets = bucket_counts(total, bucket_blocks)

    def places_of(part: scan.Slice, start, size, mark, check, order, key) -> first_seen.Places:
        row = np.searchsorted(part.offsets, start, "right") - 1
        used, local = np.unique(row, return_inverse=True)
        return first_seen.Places(mark, check.astype(np.uint32), local, start - part.offsets[row], size,
                                 order[part.row + used], key[part.row + used])

    def whole_blocks(batches):
        """Blocks whose anchor occurs again; their size is the number of windows, so that neighbours don't overlap."""
        held, size = [], 0
        for batch in batches:
            order, key = batch.column(0).fill_null(_LAST).to_numpy(), batch.column(1).to_numpy()
            for part in scan.slices(batch.column(2), _SLICE):
                start, end, _, names, marks = blocks_of(part)
                chosen = np.flatnonzero(sketch.repeats_of(bitmaps.value, names)[0])
                start, end = start[chosen], end[chosen]
                check = scan.PrefixHash.of_bytes(part.data, salt=1).of(start, end)
                held.append(places_of(part, start, end - start - length + 1, marks[chosen], check, order, key))
                size += len(start)
            if size >= _FLUSH:
                yield from first_seen.to_buckets(first_seen.merge(held), buckets, inside=False)
                held, size = [], 0
        if held:
            yield from first_seen.to_buckets(first_seen.merge(held), buckets, inside=False)

    def different_blocks(batches):
        """Blocks that no earlier document has as a whole, and whose anchor stands in others too, with their bytes."""
        held, texts, frequent, size = [], [], [], 0
        for batch in batches:
            order, key = batch["order"].fill_null(_LAST).to_numpy(), batch["row_key"].to_numpy()
            runs = batch["runs"].to_pylist()
            for part in scan.slices(batch["text"], _SLICE):
                start, end, at, names, _ = blocks_of(part)
                late = np.concatenate([first_seen.covered(runs[part.row + row], n) for row, n in enumerate(np.diff(part.offsets))])
                _, varied, hot = sketch.repeats_of(bitmaps.value, names)
                chosen = np.flatnonzero(varied & ~late[start])
                start, end, at, hot = start[chosen], end[chosen], at[chosen], hot[chosen]
                held.append(places_of(part, start, end - start, names[chosen], at - start, order, key))
                texts.append(_stretches(part.data, start, end - start))
                frequent.append(hot)
                size += len(start) + int((end - start - length + 1)[hot].sum()) // 4
            if size >= _FLUSH_TEXTS:
                yield from with_texts(held, texts, frequent)
                held, texts, frequent, size = [], [], [], 0
        if held:
            yield from with_texts(held, texts, frequent)

    def with_texts(held, texts, frequent):
        """Blocks by their anchor, and below zero the single windows of those with a frequent one."""
        places, data, hot = first_seen.merge(held), np.concatenate(texts), np.concatenate(frequent)
        start = np.cumsum(places.size) - places.size
        for bucket, row in packed(places.take(np.flatnonzero(~hot)), start[~hot], data, named=False):
            yield row | {"bucket": bucket}
        if not hot.any():
            return
        count = np.where(hot, places.size - length + 1, 0)
        block = np.repeat(np.arange(len(count)), count)
        step = np.arange(len(block)) - np.repeat(np.cumsum(count) - count, count)
        at = start[block] + step
        windows = places.take(block)._replace(mark=scan.PrefixHash.of_bytes(data).of(at, at + length), offset=places.offset[block] + step,
                                              size=np.full(len(at), length))
        late = np.zeros(len(at), bool)
        late[_later_suffixes(data, at, windows.mark, windows.order[windows.row], length)] = True
        if late.any():
            yield first_seen.pack(-1 - int(windows.mark[0] % np.uint64(text_buckets)), windows.take(np.flatnonzero(late)), False) | {"texts": b""}
        for bucket, row in packed(windows.take(np.flatnonzero(~late)), at[~late], data):
            yield row | {"bucket": -1 - bucket}

    def packed(places, start, data, named=True):
        """Places and their bytes for each bucket; anchors need no name there, as the bytes hold them."""
        home = (places.mark % np.uint64(text_buckets)).astype(np.int32)
        places = places if named else places._replace(mark=np.zeros_like(places.mark))
        for bucket, index in first_seen.split(places, home, text_buckets):
            yield bucket, first_seen.pack(bucket, places.take(index)) | {"texts": _stretches(data, start[index], places.size[index]).tobytes()}

    def sort_bucket(table):
        table = _expand(table)
        return _window_runs(table, length, buckets) if table["bucket"][0].as_py() < 0 else _suffix_runs(table, length, anchor, buckets)

    keyed = docs.select(tables.others(docs, text_col).alias("rest"), F.col(text_col).alias("text"),
                        F.col(id_col).cast("long").alias("order"), tables.row_key(id_col, text_col).alias("row_key"))
    copied = first_seen.find_runs(
        keyed.select("order", "row_key", "text").mapInArrow(
            lambda batches: first_seen.batches_of(_squeeze(whole_blocks(batches)), first_seen.ARROW_PLACES), first_seen.PLACE_SCHEMA),
        lambda table: first_seen.report_later(_expand(table), buckets, inside=False))
    # both uses of this join read all its columns, so Spark shuffles the texts once
    known = keyed.join(copied, "row_key", "left")
    sorted_runs = first_seen.find_runs(
        known.mapInArrow(lambda batches: first_seen.batches_of(_squeeze(different_blocks(batches)), _SCHEMA),
                         first_seen.PLACE_SCHEMA + ", texts binary"),
        sort_bucket)
    joined = known.join(sorted_runs.withColumnRenamed("runs", "sorted_runs"), "row_key", "left")

    def cut(batches):
        for batch in batches:
            copied_runs, other_runs = batch["runs"].to_pylist(), batch["sorted_runs"].to_pylist()
            for part in scan.slices(batch["text"]):
                sizes = np.diff(part.offsets)
                gone = np.zeros(len(part.data), bool)
                for row, size in enumerate(sizes):
                    copied, other = copied_runs[part.row + row], other_runs[part.row + row]
                    if copied or other:
                        gone[part.offsets[row]:part.offsets[row + 1]] = (
                            first_seen.covered(copied, size, length - 1) | first_seen.covered(other, size))
                begins = gone.copy()
                begins[1:] &= ~gone[:-1]
                firsts = part.offsets[:-1][sizes > 0]
                begins[firsts] = gone[firsts]
                removed, spans = (np.diff(np.concatenate([[0], np.cumsum(x)])[part.offsets]) for x in (gone, begins))
                kept = np.concatenate([[0], np.cumsum(sizes - removed)])
                yield pa.RecordBatch.from_arrays(
                    [batch["rest"].slice(part.row, len(sizes)), scan.strings(part.data[~gone], kept, pa.binary()),
                     *(pa.array(x, pa.int64()) for x in (sizes, removed, spans))],
                    names=["rest", "kept", "n_bytes", "n_removed", "n_spans"])

    kind = joined.schema["rest"].dataType.simpleString()
    return joined.mapInArrow(cut, f"rest {kind}, kept binary, n_bytes long, n_removed long, n_spans long")
