"""Removal of word passages that occur earlier in the corpus.

A window is ``window`` consecutive words of one text. Every word covered by a
window whose words also start earlier (in a row with a smaller id, or earlier
in the same text) is removed. Windows are judged on the texts as given.

Method: a count-min sketch, merged from one sketch per partition, tells which
windows can repeat. Windows are counted by their anchor, the run of ``anchor``
words in them with the least hash, which neighbours mostly share. Equal windows
have equal anchors, so the estimates are never too low, and a second pass groups
only what is estimated repeated and loses none. It sends neighbours with one
anchor as a block, and single windows only where an anchor stands in different
blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlens.llm import first_seen, scan, sketch, tables

_FLUSH = 1 << 18
_LAST = np.iinfo(np.int64).max


def _word_hashes(part: scan.Slice) -> tuple[scan.Words, np.ndarray]:
    """The words of a slice and a hash of each."""
    words = scan.find_words(part.data, part.offsets, scan.NOT_BLANK)
    return words, scan.PrefixHash.of_bytes(part.data).of(words.start, words.end)


def _without(part: scan.Slice, words: scan.Words, gone: np.ndarray) -> pa.Array:
    """The texts of a slice without each stretch of words that are gone, and what stands between those; the rest is as given."""
    hit, last = np.flatnonzero(gone), words.first[1:][words.rows()] - 1
    joined = hit[hit < last[hit]]
    joined = joined[gone[joined + 1]]
    end = words.end.copy()
    end[joined] = words.start[joined + 1]
    out = scan.cover(words.start[hit], end[hit], len(part.data))
    return scan.strings(part.data[~out], np.concatenate([[0], np.cumsum(~out)])[part.offsets])


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             window: int = 20, anchor: int = 5, sketch_bits: int = 27,
                             bucket_blocks: int = 1 << 18) -> DataFrame:
    """Every row with its remaining words.

    Returns ``rest`` (a struct of all columns but the text), ``text`` (the
    remaining words, joined by one space), ``cut_text`` (the text as given, with
    only the removed stretches cut out), ``n_words`` and ``n_removed``. A null text
    has no words; its ``text`` is empty and its ``cut_text`` null. Rows with a null id count as the latest. Rows that share id and text
    count as one text, so none of them is removed for the others; rows that
    share only the id are ordered by the place in the text. The sketch takes
    ``2 ** (sketch_bits - 2)`` bytes of each worker whatever the input.
    """
    anchor = min(anchor, window)

    def all_blocks(batch: pa.RecordBatch):
        for part in scan.slices(batch.column(0)):
            words, names = _word_hashes(part)
            yield scan.find_blocks(scan.PrefixHash(names), words.first, window, anchor)[3:5]

    bitmaps, total = sketch.varied_cells(docs.select(text_col), all_blocks, sketch_bits)
    buckets = max(16, -(-total // bucket_blocks))

    def candidates(batches):
        return first_seen.batches_of(candidate_rows(batches), first_seen.ARROW_PLACES)

    def candidate_rows(batches):
        held, inner, size = [], [], 0
        for batch in batches:
            order = batch.column(0).fill_null(_LAST).to_numpy()
            key = batch.column(1).to_numpy()
            for part in scan.slices(batch.column(2)):
                words, names = _word_hashes(part)
                hashes, checks = scan.PrefixHash(names), scan.PrefixHash(scan.mix(names))
                start, end, _, anchors, marks = scan.find_blocks(hashes, words.first, window, anchor)
                again, varied, hot = sketch.repeats_of(bitmaps.value, anchors)
                chosen = np.flatnonzero(again)
                if not len(chosen):
                    continue
                start, end = start[chosen], end[chosen]
                row = np.searchsorted(words.first, start, "right") - 1
                used, local = np.unique(row, return_inverse=True)
                held.append(first_seen.Places(marks[chosen], checks.of(start, end).astype(np.uint32), local, start - words.first[row],
                                              end - start, order[part.row + used], key[part.row + used]))
                # the windows of blocks that differ from others with their anchor
                count = np.where(varied[chosen], end - start - window + 1, 0)
                block = np.repeat(np.arange(len(start)), count)
                step = np.arange(len(block)) - np.repeat(np.cumsum(count) - count, count)
                at = start[block] + step
                mark = hashes.of(at, at + window)
                home = np.where(hot[chosen][block], mark, scan.mix(anchors[chosen][block]))
                inner.append((block + size, step, mark, checks.of(at, at + window).astype(np.uint32), home))
                size += len(start)
            if size >= _FLUSH:
                yield from flush(held, inner)
                held, inner, size = [], [], 0
        if held:
            yield from flush(held, inner)

    def flush(held, inner):
        blocks = first_seen.merge(held)
        yield from first_seen.to_buckets(blocks, buckets)
        block, step, mark, check, home = (np.concatenate(x) for x in zip(*inner, strict=True))
        left = np.flatnonzero(~first_seen.seen_earlier(blocks)[block])
        block = block[left]
        windows = blocks._replace(mark=mark[left], check=check[left], row=blocks.row[block],
                                  offset=blocks.offset[block] + step[left], size=np.full(len(left), window))
        yield from first_seen.to_buckets(windows, buckets, home=home[left])

    keyed = docs.select(tables.others(docs, text_col).alias("rest"), F.col(text_col).alias("text"),
                        F.col(id_col).cast("long").alias("order"), tables.row_key(id_col, text_col).alias("row_key"))
    places = keyed.select("order", "row_key", "text").mapInArrow(candidates, first_seen.PLACE_SCHEMA)
    found = first_seen.find_runs(places, lambda table: first_seen.report_later(table, buckets))
    joined = keyed.join(found, "row_key", "left").select("rest", "text", "runs")

    def cut(batches):
        for batch in batches:
            runs = batch.column(2).to_pylist()
            for part in scan.slices(batch.column(1)):
                words = scan.find_words(part.data, part.offsets, scan.NOT_BLANK)
                counts = np.diff(words.first)
                gone = np.zeros(len(words.start), bool)
                for row in range(len(counts)):
                    if runs[part.row + row]:
                        gone[words.first[row]:words.first[row + 1]] = first_seen.covered(runs[part.row + row], counts[row])
                removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[words.first])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.row, len(counts)), scan.join_words(part.data, words, ~gone),
                     pc.if_else(pc.is_null(batch.column(1).slice(part.row, len(counts))), pa.scalar(None, pa.string()), _without(part, words, gone)),
                     pa.array(counts, pa.int64()), pa.array(removed, pa.int64())],
                    names=["rest", "text", "cut_text", "n_words", "n_removed"])

    kind = joined.schema["rest"].dataType.simpleString()
    return joined.mapInArrow(cut, f"rest {kind}, text string, cut_text string, n_words long, n_removed long")
