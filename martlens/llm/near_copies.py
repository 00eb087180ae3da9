"""Join of texts whose sets of word n-grams are similar, with Bayesian pruning.

Every text becomes a set of n-grams (``size`` consecutive words; a shorter text
is one n-gram) and a signature of MinHash values. Equal sets form one node.

Nodes that agree in all values of a band are candidates. A pair's signatures are
compared a few values at a time: under a uniform prior, the matches so far give
the posterior probability that the similarity reaches the threshold, and the
pair is dropped once that falls below a tolerance. What survives is linked into
loose groups, each text's n-grams travel to its group once, and there all pairs
that survive the same pruning are verified on their sets.
"""

from __future__ import annotations

from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlens.llm import groups, scan, sketch, tables

_SLICE = 1 << 20
_VALUES = 128
_BAND = 4
_TOLERANCE = 1e-6
_STAGES = (8, 16, 32, 64, 128)
_CELL_ROWS = 1 << 16
_FACTORS = scan.mix(np.arange(1, 2 * _VALUES + 1, dtype=np.uint64)).astype(np.uint32).reshape(2, _VALUES) | np.uint32(1)


def ngram_sets(part: scan.Slice, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of the n-grams of each row, sorted, and where each row's begin."""
    words = scan.find_words(part.data, part.offsets, scan.NOT_BLANK)
    counts = np.diff(words.first)
    span = np.repeat(np.minimum(counts, size), counts)
    at = np.arange(len(words.start))
    at = at[at + span <= np.repeat(words.first[1:], counts)]
    names = scan.PrefixHash(scan.PrefixHash.of_bytes(part.data).of(words.start, words.end)).of(at, at + span[at])
    row = words.rows()[at]
    by = np.lexsort((names, row))
    names, row = names[by], row[by]
    new = np.ones(len(names), bool)
    new[1:] = (names[1:] != names[:-1]) | (row[1:] != row[:-1])
    return names[new], np.searchsorted(row[new], np.arange(len(counts) + 1))


def signatures(names: np.ndarray, first: np.ndarray) -> np.ndarray:
    """16 bits of each of the MinHash values of all non-empty rows."""
    full = np.flatnonzero(np.diff(first))
    out = np.zeros((len(first) - 1, _VALUES), np.uint16)
    low = (names ^ (names >> np.uint64(32))).astype(np.uint32)
    for k in range(_VALUES if len(full) else 0):
        least = np.minimum.reduceat(low * _FACTORS[0, k] + _FACTORS[1, k], first[full])
        out[full, k] = scan.mix(least.astype(np.uint64)) >> np.uint64(48)
    return out


def needed_matches(threshold: float) -> list[int]:
    """For each stage, the fewest matches that leave the threshold possible.

    After m of n values matched, the posterior of the similarity is a Beta
    distribution, and its tail from t on is the chance of at most m successes in
    n + 1 trials at rate t.
    """
    least = []
    for n in _STAGES:
        tail, m = (1 - threshold) ** (n + 1), 0
        while tail < _TOLERANCE:
            m += 1
            tail += comb(n + 1, m) * threshold ** m * (1 - threshold) ** (n + 1 - m)
        least.append(m)
    return least


def survive(marks: np.ndarray, left: np.ndarray, right: np.ndarray, least: list[int]) -> np.ndarray:
    """Indexes of the pairs that no stage of the comparison drops."""
    live, done, matches = np.arange(len(left)), 0, np.zeros(len(left), np.int64)
    for n, need in zip(_STAGES, least, strict=True):
        if not len(live):
            break
        matches = matches + (marks[left[live], done:n] == marks[right[live], done:n]).sum(1)
        stay = matches >= need
        live, matches, done = live[stay], matches[stay], n
    return live


def _band_keys(marks: np.ndarray) -> np.ndarray:
    bands = np.ascontiguousarray(marks).view(np.uint64)
    return scan.mix(bands + np.arange(1, bands.shape[1] + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _marks_of(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, _VALUES)


def _connect(table: pa.Table, least: list[int]) -> pa.Table:
    """Link the candidates of each band that survive, but compare none that are linked already."""
    cell = scan.mix(table["key"].to_numpy().view(np.uint64)) + (table["low"].to_numpy().astype(np.uint64) << np.uint64(32)) + table["high"].to_numpy().astype(np.uint64)
    by = np.argsort(cell, kind="stable")
    cell, node, marks = cell[by], table["node"].to_numpy()[by], _marks_of(table["marks"])[by]
    root, at = np.arange(len(by)), np.arange(len(by))
    for step in range(1, len(by)):
        at = at[at + step < len(by)]
        at = at[cell[at] == cell[at + step]]
        if not len(at):
            break
        apart = at[root[at] != root[at + step]]
        chosen = apart[survive(marks, apart, apart + step, least)]
        groups.unite(root, chosen, chosen + step)
    linked = np.flatnonzero(node != node[root])
    return pa.table({"node": node[linked], "other": node[root[linked]]})


def _verify(table: pa.Table, least: list[int], threshold: float) -> pa.Table:
    """Count each node's links in a group, weighted by copies, and name the first node it hangs together with."""
    group = table["component"].to_numpy()
    low, high, chunk = (table[c].to_numpy() for c in ("low", "high", "chunk"))
    by = np.lexsort((chunk, high, low, group))
    group, low, high, chunk, node, copies = (x[by] for x in (group, low, high, chunk, table["node"].to_numpy(), table["copies"].to_numpy()))
    marks = _marks_of(table["marks"])[by]
    sets = table["grams"].to_pylist()
    size = np.array([len(sets[i]) // 8 for i in by], np.int64)
    names = np.unique(np.frombuffer(b"".join(sets[i] for i in by), np.uint64), return_inverse=True)[1].astype(np.int32)
    del sets
    first = np.cumsum(size) - size
    new = np.ones(len(by), bool)
    new[1:] = (group[1:] != group[:-1]) | (low[1:] != low[:-1]) | (high[1:] != high[:-1])
    begins = np.flatnonzero(new)
    ends = np.append(begins[1:], len(by))
    seen = np.zeros(int(names.max(initial=0)) + 1, bool)
    links, pairs = np.zeros(len(by), np.int64), []
    for begin, end in zip(begins.tolist(), ends.tolist(), strict=True):
        cross = low[begin] != high[begin]
        middle = begin + int(np.searchsorted(chunk[begin:end], high[begin])) if cross else end
        for i in range(begin, middle):
            other = np.arange(middle if cross else i + 1, end)
            other = other[np.minimum(size[other], size[i]) >= threshold * np.maximum(size[other], size[i])]
            other = other[survive(marks, np.full(len(other), i), other, least)]
            if not len(other):
                continue
            seen[names[first[i]:first[i] + size[i]]] = True
            for some in np.split(other, np.flatnonzero(np.diff(np.cumsum(size[other]) >> 20)) + 1):
                length = size[some]
                where = np.arange(length.sum()) + np.repeat(first[some] - np.cumsum(length) + length, length)
                common = np.add.reduceat(seen[names[where]], np.cumsum(length) - length, dtype=np.int64)
                found = some[common >= threshold * (length + size[i] - common) - 1e-9]
                links[i] += copies[found].sum()
                links[found] += copies[i]
                if len(found):
                    pairs.append((np.full(len(found), i), found))
            seen[names[first[i]:first[i] + size[i]]] = False
    root = np.arange(len(by))
    if pairs:
        groups.unite(root, *(np.concatenate(x) for x in zip(*pairs, strict=True)))
    linked = np.flatnonzero(links)
    return pa.table({"node": node[linked], "other": node[root[linked]], "links": links[linked]})


def link_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, threshold: float = 0.8,
                     sketch_bits: int = 27, cell_rows: int = 1 << 13, cell_grams: int = 1 << 22) -> DataFrame:
    """One row per input row with the group of near copies that it belongs to.

    Returns ``id``, ``text_hash`` (of the text), ``n_grams``, ``n_links`` (other
    rows whose set has a Jaccard similarity of at least ``threshold``),
    ``group_id`` (smallest id reachable by links, its own included) and ``kept``,
    true for one text of each group: the one with the smallest id. Rows repeated in
    full link, but stay or go together. A null text or one without words has no
    links and is kept. Null ids come last; a group of them has a null id.
    """
    least = needed_matches(threshold)

    def profile(batches):
        for batch in batches:
            for part in scan.slices(batch.column(2), _SLICE):
                names, first = ngram_sets(part, size)
                count = len(first) - 1
                marks = signatures(names, first)
                total, full = np.zeros((2, count), np.uint64), np.flatnonzero(np.diff(first))
                if len(full):
                    total[:, full] = np.add.reduceat(np.stack([names, scan.mix(names)]), first[full], axis=1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.row, count), batch.column(1).slice(part.row, count), pa.array(np.diff(first)),
                     pa.array(scan.mix(total[0] ^ scan.mix(total[1])).view(np.int64)), pa.array([m.tobytes() for m in marks], pa.binary())],
                    names=["id", "text_hash", "n_grams", "node", "marks"])

    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).cast("string").alias("text"))
    rows = texts.mapInArrow(profile, f"id {kind}, text_hash long, n_grams long, node long, marks binary").checkpoint()
    pick = F.struct(F.col("id").isNull().alias("last"), "id", "text_hash")
    nodes = (rows.where("n_grams > 0").groupBy("node").agg(F.count("*").alias("copies"), F.min(pick).alias("pick"),
                                                           F.first("n_grams").alias("n_grams"), F.first("marks").alias("marks")).checkpoint())

    def keys_of(batch: pa.RecordBatch):
        yield _band_keys(_marks_of(batch.column(0))).ravel()

    bitmap, total = sketch.repeated_cells(nodes.select("marks"), keys_of, sketch_bits)

    def bands(batches, whole=True):
        for batch in batches:
            for at in range(0, len(batch), 2048):
                some = batch.slice(at, 2048)
                marks = _marks_of(some.column(1))
                keys = _band_keys(marks)
                row, band = np.nonzero(sketch.may_repeat(bitmap.value, keys.ravel()).reshape(keys.shape))
                names, columns = ["key"], [pa.array(keys[row, band].view(np.int64))]
                if whole:
                    names, columns = ["key", "node", "marks"], [*columns, some.column(0).take(pa.array(row)), some.column(1).take(pa.array(row))]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    signed = nodes.select("node", "marks")
    sizes = signed.mapInArrow(lambda b: bands(b, False), "key long").groupBy("key").agg(F.count("*").alias("size"))
    cells = groups.deal_to_cells(signed.mapInArrow(bands, "key long, node long, marks binary"), sizes, "key", F.col("node"),
                                 cell_rows, max(16, total // _CELL_ROWS))
    loose = groups.components(cells.groupBy("bucket").applyInArrow(lambda t: _connect(t, least), "node long, other long"))
    bitmap.destroy()

    wanted = nodes.join(loose, "node").select("node", "component", "copies", "marks", "n_grams", F.xxhash64("pick.id", "pick.text_hash").alias("row_key")).checkpoint()
    present, _ = sketch.repeated_cells(wanted.select("row_key"), lambda b: iter([np.repeat(scan.mix(b.column(0).to_numpy().view(np.uint64)), 2)]), sketch_bits - 2)

    def spell(batches):
        for batch in batches:
            asked = sketch.may_repeat(present.value, scan.mix(batch.column(0).to_numpy().view(np.uint64)))
            some = batch.filter(pa.array(asked))
            for part in scan.slices(some.column(1), _SLICE):
                names, first = ngram_sets(part, size)
                body = pa.Array.from_buffers(pa.binary(), len(first) - 1, [None, pa.py_buffer((first * 8).astype(np.int32)), pa.py_buffer(names)])
                yield pa.RecordBatch.from_arrays([some.column(0).slice(part.row, len(first) - 1), body], names=["row_key", "grams"])

    grams = texts.select(F.xxhash64("id", "text_hash").alias("row_key"), "text").mapInArrow(spell, "row_key long, grams binary")
    asked = wanted.join(grams.dropDuplicates(["row_key"]), "row_key").drop("row_key")
    sizes = wanted.groupBy("component").agg(F.sum("n_grams").alias("size"))
    weight = wanted.agg(F.sum("n_grams")).first()[0] or 0
    cells = groups.deal_to_cells(asked, sizes, "component", F.col("node"), cell_grams, max(16, 2 * weight // cell_grams))
    links = (cells.groupBy("bucket").applyInArrow(lambda t: _verify(t, least, threshold), "node long, other long, links long").checkpoint())
    present.destroy()
    own = F.struct(F.col("id").isNull().alias("last"), "id", "text_hash")
    return groups.settle(rows.select("id", "text_hash", "n_grams", "node"), nodes, links).select(
        "id", "text_hash", "n_grams", "n_links",
        F.when(F.col("head").isNull(), F.col("id")).otherwise(F.col("head.id")).alias("group_id"),
        F.coalesce(F.col("head") == own, F.lit(True)).alias("kept"))
