"""Document quality from a factorisation machine.

A document's features are its hashed words, statistics of its structure (shares
of letters, capitals, digits and signs, word lengths, repetition, line lengths)
and numbers known about it. Each feature has a weight and a short vector, and
each pair of features in a document adds the product of their vectors, so that
a sign may count differently beside other signs. The sum over all pairs equals
half the square of the summed vectors less their summed squares, which takes
time in proportion to the features and not to their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlens.llm import scan, tables

RANK = 8
_WORDS = 1 << 14           # numbers that words are hashed to
_BINS = 16                 # steps of a statistic
_STATISTICS = 12
_SHARD_DOCUMENTS = 1000
_ROUNDS, _TURNS = 4, 15    # how often the parts' machines are averaged, and passes in between
_STEP, _SHRINK = 0.15, 1e-4
_KIND = np.full(256, 5)    # letters, capitals, digits, signs, blanks, bytes beyond ASCII
_KIND[97:123], _KIND[65:91], _KIND[48:58] = 0, 1, 2
_KIND[33:48] = _KIND[58:65] = _KIND[91:97] = _KIND[123:127] = 3
_KIND[:33] = _KIND[127] = 4


class QualityModel(NamedTuple):
    """Bias and one weight and vector for each feature."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray


class Features(NamedTuple):
    """Numbers and values of the features of all documents in a row; ``first`` tells where each begins."""

    first: np.ndarray
    number: np.ndarray
    value: np.ndarray


def pair_score(model: QualityModel, features: Features) -> tuple[np.ndarray, np.ndarray]:
    """Log odds of each document, and its summed vectors."""
    scaled = model.factors[features.number] * features.value[:, None]
    total = np.add.reduceat(scaled, features.first, axis=0)
    squares = np.add.reduceat((scaled ** 2).sum(1), features.first)
    linear = np.add.reduceat(model.weights[features.number] * features.value, features.first)
    return model.bias + linear + ((total ** 2).sum(1) - squares) / 2, total


def structure(part: scan.Slice, words: scan.Words, names: np.ndarray) -> np.ndarray:
    """Twelve statistics of each text, each from 0 to 1."""
    size, count = np.diff(part.offsets), np.diff(words.first)
    per_row = lambda flags, edges: np.diff(np.concatenate([[0], np.cumsum(flags)])[edges])
    kind = _KIND[part.data]
    shares = [per_row(kind == k, part.offsets) / np.maximum(size, 1) for k in range(6)]
    same = np.zeros(len(names), bool)
    same[1:] = names[1:] == names[:-1]
    rows = words.rows()
    same[words.first[:-1][count > 0]] = False
    distinct = np.bincount(np.unique(np.stack([rows.astype(np.uint64), names]), axis=1)[0].astype(np.int64), minlength=len(count)) if len(names) else count
    lines = per_row(part.data == 10, part.offsets)
    length = per_row(words.end - words.start, words.first) / np.maximum(count, 1)
    return np.stack([*map(np.sqrt, shares), per_row(same, words.first) / np.maximum(count, 1), distinct / np.maximum(count, 1),
                     np.log2(1 + length) / 8, np.log2(1 + count) / 24, np.log2(1 + size) / 32, np.sqrt(lines / np.maximum(count, 1))], axis=1)


def document_features(part: scan.Slice, known: np.ndarray) -> Features:
    """Features of each text of a slice; ``known`` holds further numbers about it, NaN for null."""
    words = scan.find_words(part.data, part.offsets, scan.NOT_BLANK)
    names = scan.PrefixHash.of_bytes(scan.fold_case(part.data)).of(words.start, words.end)
    count = len(part.offsets) - 1
    facts = np.minimum(structure(part, words, names) * _BINS, _BINS - 1).astype(np.int64)
    sizes = np.minimum(np.log2(1 + np.abs(np.nan_to_num(known, posinf=0, neginf=0))) / 2, _BINS - 2).astype(np.int64)
    binned = np.concatenate([facts, np.where(np.isfinite(known), sizes, _BINS - 1)], axis=1)
    binned += np.arange(binned.shape[1]) * _BINS
    keys, often = np.unique(words.rows() * _WORDS + (names % np.uint64(_WORDS)).astype(np.int64), return_counts=True)
    rows, weight = keys // _WORDS, 1 + np.log(often)
    norm = np.sqrt(np.bincount(rows, weight ** 2, count))
    row = np.concatenate([np.repeat(np.arange(count), binned.shape[1]), rows])
    by = np.argsort(row, kind="stable")
    number = np.concatenate([binned.ravel(), keys % _WORDS + binned.shape[1] * _BINS])[by]
    value = np.concatenate([np.full(binned.size, binned.shape[1] ** -0.5), weight / norm[rows]])[by]
    return Features(np.searchsorted(row[by], np.arange(count)), number, value)


def improve(model: QualityModel, features: Features, good: np.ndarray, weight: np.ndarray, turns: int) -> QualityModel:
    """Passes of adaptive gradient steps towards labels that are likely under the model."""
    bias, weights, factors = model.bias, model.weights.copy(), model.factors.copy()
    spread, slopes, steep = 1e-6, np.full(len(weights), 1e-6), np.full(factors.shape, 1e-6)
    size = np.diff(np.append(features.first, len(features.number)))
    for _ in range(turns):
        score, total = pair_score(QualityModel(bias, weights, factors), features)
        gap = weight * (good - 1 / (1 + np.exp(-np.clip(score, -30, 30)))) / len(good)
        each = np.repeat(gap, size) * features.value
        slope = np.bincount(features.number, each, len(weights)) - _SHRINK * weights
        drawn = each[:, None] * (np.repeat(total, size, axis=0) - factors[features.number] * features.value[:, None])
        bend = np.stack([np.bincount(features.number, drawn[:, k], len(weights)) for k in range(factors.shape[1])], axis=1) - _SHRINK * factors
        spread, slopes, steep = spread + gap.sum() ** 2, slopes + slope ** 2, steep + bend ** 2
        bias += _STEP * gap.sum() / np.sqrt(spread)
        weights += _STEP * slope / np.sqrt(slopes)
        factors += _STEP * bend / np.sqrt(steep)
    return QualityModel(bias, weights, factors)


def _read(batches: Iterator[pa.RecordBatch], known: int) -> Iterator[tuple[pa.RecordBatch, scan.Slice, Features]]:
    """Features of every slice of batches whose columns are any, the text and the known numbers."""
    for batch in batches:
        numbers = np.stack([pc.fill_null(batch.column(2 + k), np.nan).to_numpy(zero_copy_only=False) for k in range(known)], axis=1) \
            if known else np.zeros((len(batch), 0))
        for part in scan.slices(batch.column(1)):
            yield batch, part, document_features(part, numbers[part.row:part.row + len(part.offsets) - 1])


def learn_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
                  known_cols: Sequence[str] = (), fit_documents: int = 8000) -> Broadcast:
    """Fit the machine on labelled documents.

    At most ``fit_documents`` are used, half of them good, chosen by a hash of
     ``known_cols`` names numbers about a document that count as features.
    Without any good document, or any other, every text scores the share of good
    labels.
    """
    spark = docs.sparkSession
    marked = (labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
              .groupBy(F.col(id_col).cast("string").alias("id")).agg(F.min(F.col(label_col).cast("int")).alias("good")))
    shares = {row["good"]: row["count"] for row in marked.groupBy("good").count().collect()}
    base = shares.get(1, 0) / max(1, sum(shares.values()))
    chosen = [marked.where(F.col("good") == tag).orderBy(F.xxhash64("id"), "id").limit(fit_documents // 2) for tag in (0, 1)]
    known = len(known_cols)

    def extract(batches):
        for batch, part, features in _read(batches, known):
            ends = np.append(features.first[1:], len(features.number))
            cells = lambda values, kind: pa.array([values[a:b].astype(kind).tobytes() for a, b in zip(features.first, ends, strict=True)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(part.row, len(ends)), cells(features.number, np.int32), cells(features.value, np.float32)],
                                             names=["about", "numbers", "parts"])

    shards = max(1, fit_documents // _SHARD_DOCUMENTS)
    sample = (docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).cast("string").alias("text"), *_numbers(known_cols))
              .join(F.broadcast(chosen[0].union(chosen[1])), "id")
              .select(F.struct(F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"), "good").alias("about"), "text",
                      *(f"known{k}" for k in range(known)))
              .mapInArrow(extract, "about struct<shard: int, good: int>, numbers binary, parts binary").select("about.*", "numbers", "parts").checkpoint())
    size = {row["good"]: row["count"] for row in sample.groupBy("good").count().collect()}
    count = (_STATISTICS + known) * _BINS + _WORDS
    odds = lambda share: np.log((share + 1e-6) / (1 - share + 1e-6))
    if len(size) < 2:
        return spark.sparkContext.broadcast(QualityModel(odds(base), np.zeros(count), np.zeros((count, RANK))))
    model = QualityModel(0.0, np.zeros(count), np.random.default_rng(7).normal(0, 0.05, (count, RANK)))

    def fit(start: Broadcast):
        def run(table: pa.Table) -> pa.Table:
            numbers = [np.frombuffer(cell.as_buffer(), np.int32) for cell in table["numbers"]]
            values = np.concatenate([np.frombuffer(cell.as_buffer(), np.float32) for cell in table["parts"]]).astype(float)
            first = np.cumsum([0, *map(len, numbers[:-1])])
            good = table["good"].to_numpy()
            half = np.where(good == 1, 0.5 * sum(size.values()) / size[1], 0.5 * sum(size.values()) / size[0])
            new = improve(start.value, Features(first, np.concatenate(numbers), values), good, half, _TURNS)
            flat = np.concatenate([[new.bias], new.weights, new.factors.ravel()]).astype(np.float32)
            return pa.table({"rows": [len(good)], "model": pa.array([flat.tobytes()], pa.binary())})
        return run

    for _ in range(_ROUNDS):
        parts = sample.groupBy("shard").applyInArrow(fit(spark.sparkContext.broadcast(model)), "rows long, model binary").toArrow()
        mean = np.average([np.frombuffer(m.as_buffer(), np.float32) for m in parts["model"]], axis=0, weights=parts["rows"].to_numpy())
        model = QualityModel(float(mean[0]), mean[1:1 + count], mean[1 + count:].reshape(count, RANK))
    return spark.sparkContext.broadcast(model._replace(bias=model.bias + odds(base)))


def _numbers(known_cols: Sequence[str]) -> list:
    return [F.col(f"`{name}`").cast("double").alias(f"known{k}") for k, name in enumerate(known_cols)]


def score_quality(docs: DataFrame, model: Broadcast, text_col: str = "text", known_cols: Sequence[str] = ()) -> DataFrame:
    """Every row as ``rest`` (a struct of all columns) with its ``quality`` (0 to 1).

    Whole texts are read. Null and empty texts are scored by what is known about
    them, as texts without words.
    """
    def run(batches):
        for batch, part, features in _read(batches, len(known_cols)):
            score = 1 / (1 + np.exp(-np.clip(pair_score(model.value, features)[0], -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(part.row, len(score)), pa.array(score)], names=["rest", "quality"])

    frame = docs.select(tables.others(docs).alias("rest"), F.col(text_col).cast("string").alias("text"), *_numbers(known_cols))
    return frame.mapInArrow(run, f"rest {frame.schema['rest'].dataType.simpleString()}, quality double")
