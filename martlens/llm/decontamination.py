"""Removal of benchmark passages from training texts.

Words are lower-cased (A-Z) runs of letters, digits and characters beyond
ASCII. Every ``window`` consecutive words of a benchmark item, or all words of
a shorter item, form an n-gram. The n-grams go to every worker as a hash set;
tasks scan the word windows of the training texts against it and verify each
hit on the words themselves.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlens.llm import scan, tables

_FILTER_BITS = 24
_NGRAMS = "mark long, size int, words binary, item string"


def _normalised(part: scan.Slice) -> tuple[np.ndarray, scan.Words, scan.PrefixHash]:
    data = scan.fold_case(part.data)
    words = scan.find_words(data, part.offsets, scan.NAME_BYTES)
    return data, words, scan.PrefixHash(scan.PrefixHash.of_bytes(data).of(words.start, words.end))


def _spelled(data: np.ndarray, words: scan.Words, first: int, size: int) -> bytes:
    return b" ".join(data[words.start[w]:words.end[w]].tobytes() for w in range(first, first + size))


def benchmark_ngrams(items: DataFrame, id_col: str, text_col: str, window: int) -> DataFrame:
    """Distinct n-grams (hash, number of words, words) with the ids of the items that hold them."""
    def find(batches):
        for batch in batches:
            for part in scan.slices(batch.column(1)):
                data, words, hashes = _normalised(part)
                counts = np.diff(words.first)
                short = np.flatnonzero((counts > 0) & (counts < window))
                first = np.concatenate([scan.windows(words, window), words.first[short]])
                size = np.concatenate([np.full(len(first) - len(short), window), counts[short]])
                row = np.searchsorted(words.first, first, "right") - 1
                for at in range(0, len(first), 10_000):
                    some = slice(at, at + 10_000)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(hashes.of(first[some], first[some] + size[some]).view(np.int64)), pa.array(size[some], pa.int32()),
                         pa.array([_spelled(data, words, *x) for x in zip(first[some], size[some], strict=True)], pa.binary()),
                         batch.column(0).take(pa.array(part.row + row[some]))], names=["mark", "size", "words", "item"])

    found = items.select(F.col(id_col).cast("string").alias("item"), F.col(text_col).alias("text")).mapInArrow(find, _NGRAMS)
    return found.groupBy("mark", "size", "words").agg(F.collect_set("item").alias("items"))


class NgramSet:
    """N-grams of bounded number, looked up through a small filter, then sorted hashes, then their words."""

    def __init__(self, found: pa.Table):
        found = found.sort_by("mark")
        marks = found["mark"].to_numpy().view(np.uint64)
        by = np.argsort(marks, kind="stable")
        self.marks, self.words = marks[by], found["words"].take(pa.array(by)).to_pylist()
        self.items = found["items"].take(pa.array(by)).to_pylist()
        self.sizes = np.unique(found["size"].to_numpy()).tolist()
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[self.marks >> np.uint64(64 - _FILTER_BITS)] = True

    def hits(self, data: np.ndarray, words: scan.Words, hashes: scan.PrefixHash):
        """(first word, number of words, items) of every window that is in the set."""
        for size in self.sizes:
            at = scan.windows(words, size)
            marks = hashes.of(at, at + size)
            some = np.flatnonzero(self.filter[marks >> np.uint64(64 - _FILTER_BITS)])
            places = np.searchsorted(self.marks, marks[some])
            for index, place in zip(some[places < len(self.marks)].tolist(), places[places < len(self.marks)].tolist(), strict=True):
                while place < len(self.marks) and self.marks[place] == marks[index]:
                    if self.words[place] == _spelled(data, words, at[index], size):
                        yield int(at[index]), size, self.items[place]
                    place += 1


def remove_benchmark_passages(docs: DataFrame, items: DataFrame, text_col: str = "text", item_id_col: str = "item_id",
                              item_text_col: str = "text", window: int = 10, set_size: int = 1 << 20) -> DataFrame:
    """Every row without the words that stand inside a benchmark n-gram.

    Returns ``rest`` (a struct of all columns but the text), ``text`` (each
    stretch of hit words is cut out with what stands between them; a text
    without hits is unchanged, also a null one), ``n_words``, ``n_hit`` and
    ``items``, the sorted ids of the items found. Items without words match
    nothing; one with a null id removes words but isn't listed. A worker holds
    ``set_size`` n-grams at most: larger benchmarks are scanned for in several passes.
    """
    ngrams = benchmark_ngrams(items, item_id_col, item_text_col, window)
    passes = max(1, -(-ngrams.count() // set_size))
    spark = docs.sparkSession
    state = docs.select(tables.others(docs, text_col).alias("rest"), F.col(text_col).cast("string").alias("text"),
                        F.lit(None).cast("binary").alias("hit"), F.array().cast("array<string>").alias("items"))
    kind = state.schema["rest"].dataType.simpleString()

    def search(known):
        def run(batches):
            for batch in batches:
                hit_before, items_before = batch.column(2), batch.column(3)
                for part in scan.slices(batch.column(1)):
                    data, words, hashes = _normalised(part)
                    rows = len(part.offsets) - 1
                    gone, found = np.zeros(len(words.start), bool), {}
                    for first, size, names in known.value.hits(data, words, hashes):
                        gone[first:first + size] = True
                        found.setdefault(int(np.searchsorted(words.first, first, "right")) - 1, set()).update(names)
                    before = items_before.slice(part.row, rows).to_pylist()
                    for row in range(rows):
                        if (old := hit_before[part.row + row].as_py()) is not None:
                            gone[words.first[row]:words.first[row + 1]] |= np.frombuffer(old, bool)
                    bits = [gone[a:b].tobytes() if gone[a:b].any() else None for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(part.row, rows), batch.column(1).slice(part.row, rows), pa.array(bits, pa.binary()),
                         pa.array([sorted({*old, *found.get(row, ())}) for row, old in enumerate(before)], pa.list_(pa.string()))],
                        names=["rest", "text", "hit", "items"])
        return run

    for turn in range(passes):
        some = ngrams.where(F.pmod(F.col("mark"), F.lit(passes)) == turn).toArrow()
        state = state.mapInArrow(search(spark.sparkContext.broadcast(NgramSet(some))),
                                 f"rest {kind}, text string, hit binary, items array<string>")
        if passes > 1:
            state = state.checkpoint()

    def cut(batches):
        for batch in batches:
            texts = batch.column(1)
            for part in scan.slices(texts):
                words = scan.find_words(scan.fold_case(part.data), part.offsets, scan.NAME_BYTES)
                rows = len(part.offsets) - 1
                bits = batch.column(2).slice(part.row, rows)
                gone = np.zeros(len(words.start), bool)
                for row in np.flatnonzero(pc.is_valid(bits).to_numpy(zero_copy_only=False)):
                    gone[words.first[row]:words.first[row + 1]] = np.frombuffer(bits[int(row)].as_py(), bool)
                hit, last = np.flatnonzero(gone), words.first[1:][words.rows()] - 1
                joined = hit[(hit < last[hit]) & gone[np.minimum(hit + 1, len(gone) - 1)]]
                end = words.end.copy()
                end[joined] = words.start[joined + 1]
                out = scan.cover(words.start[hit], end[hit], len(part.data))
                kept = np.concatenate([[0], np.cumsum(~out)])[part.offsets]
                text = scan.strings(part.data[~out], kept)
                nulls = pc.is_null(texts.slice(part.row, rows))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.row, rows), pc.if_else(nulls, pa.scalar(None, pa.string()), text),
                     pa.array(np.diff(words.first), pa.int64()),
                     pa.array(np.diff(np.concatenate([[0], np.cumsum(gone)])[words.first]), pa.int64()),
                     batch.column(3).slice(part.row, rows)], names=["rest", "text", "n_words", "n_hit", "items"])

    return state.mapInArrow(cut, f"rest {kind}, text string, n_words long, n_hit long, items array<string>")
