"""Language identification by prediction by partial matching (PPM).

For each language a tree of byte contexts counts which byte followed the last
two, the last one and none. A byte that a context has not seen escapes to the
next shorter one, with the share of the context's distinct successors as its
escape probability and without the bytes that the longer context offered. With
frozen counts, each byte's exact code length depends on three bytes only, so it
is worked out once for all of them. A text belongs to the language whose tree
codes it in the fewest bits.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlens.llm import scan, tables

UNKNOWN = "und"
#: Symbols: blank, a-z in either case, digit, other ASCII, and each byte beyond ASCII.
_SYMBOL = np.concatenate([np.full(128, 28), np.arange(29, 157)]).astype(np.int32)
_SYMBOL[[9, 10, 11, 12, 13, 32]] = 0
_SYMBOL[65:91] = _SYMBOL[97:123] = np.arange(1, 27)
_SYMBOL[48:58] = 27
_COUNT = 157
_LETTER = (_SYMBOL > 0) & (_SYMBOL < 27)
_UNITS = 256            # code lengths are kept in 1/256 bit
_PARTS = 16
_HELD_LANGUAGES = 8
_STEP = 1 << 20


def _contexts(part: scan.Slice) -> np.ndarray:
    """For each byte a number that stands for it and the two before it in its text."""
    symbol = _SYMBOL[part.data]
    one, two = np.zeros_like(symbol), np.zeros_like(symbol)
    one[1:], two[2:] = symbol[:-1], symbol[:-2]
    starts = part.offsets[:-1][part.offsets[:-1] < part.offsets[1:]]
    one[starts] = two[starts] = 0
    second = starts + 1
    two[second[second < len(two)]] = 0
    return (two * _COUNT + one) * _COUNT + symbol


def code_lengths(counts: np.ndarray) -> np.ndarray:
    """Code length of each (second last, last, next) symbol from its count, with escapes and exclusion."""
    lower = np.full(_COUNT, 1 / _COUNT)
    for axis in ((0, 1), (0,), ()):
        seen = counts.sum(axis=axis) if axis else counts
        total, kinds = seen.sum(-1, keepdims=True), (seen > 0).sum(-1, keepdims=True)
        left = np.maximum(np.where(seen > 0, 0, lower).sum(-1, keepdims=True), 1e-12)
        escape = np.where(total > 0, kinds / np.maximum(total + kinds, 1), 1.0)
        lower = np.where(seen > 0, seen / np.maximum(total + kinds, 1), escape * lower / left)
    return np.minimum(-np.log2(np.maximum(lower, 2.0 ** -60)) * _UNITS, 2 ** 16 - 1).astype(np.uint16)


def learn_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> Broadcast:
    """Context trees of all languages named in ``docs``, from every text; rows without text or language teach nothing.

    What is broadcast holds two bytes for each language and triple of symbols
    (8 MB a language) whatever the input.
    """
    def count(batches):
        held: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column(0).dictionary_encode()
            for number, lang in enumerate(langs.dictionary.to_pylist()):
                rows = pc.equal(langs.indices, number)
                for part in scan.slices(batch.column(1).filter(rows)):
                    if lang not in held:
                        if len(held) == _HELD_LANGUAGES:
                            yield from send(held)
                        held[lang] = np.zeros(_COUNT ** 3, np.int64)
                    held[lang] += np.bincount(_contexts(part), minlength=_COUNT ** 3)
        yield from send(held)

    def send(held):
        for lang, counts in held.items():
            codes = np.flatnonzero(counts).astype(np.int32)
            part = codes % _PARTS
            for number in range(_PARTS):
                some = codes[part == number]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang]), pa.array([number], pa.int32()), pa.array([some.tobytes()], pa.binary()),
                     pa.array([counts[some].tobytes()], pa.binary())], names=["lang", "part", "codes", "counts"])
        held.clear()

    def merge(table: pa.Table) -> pa.Table:
        total = np.zeros(_COUNT ** 3, np.int64)
        for codes, counts in zip(table["codes"], table["counts"], strict=True):
            total[np.frombuffer(codes.as_buffer(), np.int32)] += np.frombuffer(counts.as_buffer(), np.int64)
        codes = np.flatnonzero(total).astype(np.int32)
        return table.slice(0, 1).select(["lang", "part"]).append_column(
            "codes", pa.array([codes.tobytes()], pa.binary())).append_column("counts", pa.array([total[codes].tobytes()], pa.binary()))

    schema = "lang string, part int, codes binary, counts binary"
    known = docs.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text")).where("lang is not null and text is not null")
    merged = known.mapInArrow(count, schema).groupBy("lang", "part").applyInArrow(merge, schema).toArrow()
    langs = sorted(set(merged["lang"].to_pylist()))
    table = np.zeros((_COUNT ** 3, len(langs)), np.uint16)
    for column, lang in enumerate(langs):
        counts = np.zeros(_COUNT ** 3, np.int64)
        own = merged.filter(pc.equal(merged["lang"], lang))
        for codes, found in zip(own["codes"], own["counts"], strict=True):
            counts[np.frombuffer(codes.as_buffer(), np.int32)] = np.frombuffer(found.as_buffer(), np.int64)
        table[:, column] = code_lengths(counts.reshape(_COUNT, _COUNT, _COUNT)).ravel()
    return docs.sparkSession.sparkContext.broadcast((langs, table))


def identify_language(docs: DataFrame, languages: Broadcast, text_col: str = "text") -> DataFrame:
    """Every row with its language.

    Returns ``rest`` (a struct of all columns), ``language``, ``probability``
    (the language's share if each was equally likely before) and
    ``bits_per_byte``. Whole texts are coded. A text that is null or has no
    letter is ``und`` with probability 0, and so is every text if no language
    is known; of languages that tie, the first in the alphabet wins.
    """
    def run(batches):
        langs, table = languages.value
        for batch in batches:
            for part in scan.slices(batch.column(1), _STEP):
                size = np.diff(part.offsets)
                bits = np.zeros((len(size), len(langs)))
                full = np.flatnonzero(size)
                contexts = _contexts(part)
                for at in range(0, len(contexts) if langs else 0, _STEP):  # a very long text is coded in steps
                    lengths = table[contexts[at:at + _STEP]]
                    rows = full[(part.offsets[full] < at + _STEP) & (part.offsets[full + 1] > at)]
                    bits[rows] += np.add.reduceat(lengths, np.maximum(part.offsets[rows] - at, 0), axis=0, dtype=np.int64) / _UNITS
                letters = np.concatenate([[0], np.cumsum(_LETTER[part.data])])[part.offsets]
                named = np.diff(letters) > 0
                beyond = np.diff(np.concatenate([[0], np.cumsum(part.data > 127)])[part.offsets]) > 0
                for row in np.flatnonzero(~named & beyond):
                    named[row] = any(map(str.isalpha, part.data[part.offsets[row]:part.offsets[row + 1]].tobytes().decode()))
                named &= bool(langs)
                best = bits.argmin(1) if langs else np.zeros(len(size), np.int64)
                least = bits.min(1, initial=np.inf) if langs else np.zeros(len(size))
                share = 1 / np.maximum(np.exp2(np.maximum(least[:, None] - bits, -1000)).sum(1), 1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.row, len(size)),
                     pa.array([langs[b] if ok else UNKNOWN for b, ok in zip(best.tolist(), named.tolist(), strict=True)], pa.string()),
                     pa.array(np.where(named, share, 0.0)), pa.array(np.where(named, least / np.maximum(size, 1), 0.0))],
                    names=["rest", "language", "probability", "bits_per_byte"])

    frame = docs.select(tables.others(docs).alias("rest"), F.col(text_col).cast("string").alias("text"))
    return frame.mapInArrow(run, f"rest {frame.schema['rest'].dataType.simpleString()}, language string, probability double, bits_per_byte double")

