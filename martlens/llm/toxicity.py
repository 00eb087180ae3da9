"""Toxic spans and document scores from a linear-chain conditional random field.

Each word of a text has a hidden tag, toxic or not. A word's spelling and its
first four to six bytes weigh for or against the toxic tag, and neighbouring
tags depend on each other. The forward-backward algorithm gives every word's
marginal probability of being toxic; their sum makes the document's score, and
stretches of likely words its offending spans.

Only whole documents are labelled, so word labels are made first: in a document
labelled toxic, the words whose spelling or stem occurs in such documents far
more often than chance allows are toxic, all others are not.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlens.llm import scan, tables

STEMS = (4, 5, 6)
_SLICE = 1 << 20
_FALSE_SHARE = 0.05       # of the features taken for toxic, the share that may look so by chance alone
_LEAST_DOCUMENTS = 3      # documents that a feature must occur in
_TURNS = 40
_SHARD_DOCUMENTS = 1000
_RUN = 5


class ToxicityModel(NamedTuple):
    """Weights of a fitted field; ``names`` are sorted feature hashes."""

    names: np.ndarray
    weights: np.ndarray
    bias: float
    moves: np.ndarray         # 2 x 2: probability of the next tag
    first: np.ndarray         # probability of a text's first tag
    score: np.ndarray         # logistic weights over document evidence


def word_features(part: scan.Slice) -> tuple[scan.Words, np.ndarray]:
    """The words of a slice and, in a row each, hashes of their spelling and their stems (0: shorter)."""
    data = scan.fold_case(part.data)
    accented = np.flatnonzero(data[:-1] == 0xC3) + 1
    accented = accented[(data[accented] >= 0x80) & (data[accented] <= 0x9E) & (data[accented] != 0x97)]
    data[accented] += 32      # À-Þ to à-þ
    words = scan.find_words(data, part.offsets, scan.NAME_BYTES)
    hashes = scan.PrefixHash.of_bytes(data)
    size = words.end - words.start
    stems = [np.where(size > k, hashes.of(words.start, np.minimum(words.start + k, words.end)), np.uint64(0)) for k in STEMS]
    return words, np.stack([hashes.of(words.start, words.end), *stems], axis=1)


def _chance(found: np.ndarray, bad: np.ndarray, share: float) -> np.ndarray:
    """At most how likely a feature of ``found`` documents stands in ``bad`` or more toxic ones by accident."""
    rate = np.clip(bad / found, 1e-9, 1 - 1e-9)
    return np.exp(-found * (rate * np.log(rate / share) + (1 - rate) * np.log((1 - rate) / (1 - share))))


def toxic_features(found: np.ndarray, bad: np.ndarray, share: float) -> np.ndarray:
    """Which features stand in toxic documents more often than accident explains.

    ``found`` and ``bad`` count each feature's documents and the toxic ones among
    them, and ``share`` is that of toxic documents. The bar is the lowest one at
    which few of the features above it are expected to be there by accident. A
    feature of few documents can only clear it with all of them toxic, and is
    expected above it no more often than that happens; so the words of a rarer
    language needn't outdo the vocabulary of all languages.
    """
    least = max(0.8, share)
    size, count = np.unique(found, return_counts=True)
    start = np.floor(least * size).astype(np.int64) + 1
    options = np.maximum(size - start + 1, 0)
    which = np.repeat(np.arange(len(size)), options)
    tried = start[which] + np.arange(len(which)) - np.repeat(np.cumsum(options) - options, options)
    chance = _chance(size[which], tried, share)
    rarer = np.append(chance[1:], 0.0)
    rarer[tried == size[which]] = 0.0
    by = np.argsort(chance)
    expected = np.cumsum((count[which] * (chance - rarer))[by])
    seen = np.where(bad / found > least, _chance(found, bad, share), 1.0)
    fits = np.flatnonzero(expected <= _FALSE_SHARE * np.searchsorted(np.sort(seen), chance[by], "right"))
    return seen <= chance[by][fits[-1]] if len(fits) else np.zeros(len(found), bool)


def lookup(names: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Index of each hash among the sorted ``names``, or their number if absent."""
    flat = hashes.ravel()
    out = np.full(len(flat), len(names), np.int64)
    if len(names):
        known = np.zeros(1 << 20, bool)
        known[names >> np.uint64(44)] = True
        some = np.flatnonzero(known[flat >> np.uint64(44)])
        place = np.minimum(np.searchsorted(names, flat[some]), len(names) - 1)
        same = names[place] == flat[some]
        out[some[same]] = place[same]
    return out.reshape(hashes.shape)


def marginals(evidence: np.ndarray, starts: np.ndarray, moves: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of tag 1 at each place of a chain, and the expected number of each move.

    ``evidence`` is the log weight of tag 1 against 0, and a new text begins at
    each place in ``starts``. The chain is folded into columns, so that each
    step of the recursion treats one place of all columns; how a column passes
    the tags on as a whole links it to the next.
    """
    size = len(evidence)
    if not size:
        return np.zeros(0), np.zeros((2, 2))
    height = int(np.ceil(np.sqrt(size)))
    columns = -(-size // height)
    weight = np.exp(np.clip(evidence, -30, 30))
    step = np.empty((4, size))
    for k, (i, j) in enumerate(((0, 0), (0, 1), (1, 0), (1, 1))):
        step[k] = moves[i, j]
        step[k][starts] = first[j]
        if j:
            step[k] *= weight
    table = np.zeros((4, columns * height))
    table[0] = table[3] = 1
    table[:, :size] = step
    table = np.ascontiguousarray(table.reshape(4, columns, height).transpose(2, 0, 1))     # place in column, entry, column

    whole = np.tile(np.array([[1.0], [0], [0], [1]]), columns)
    for a, b, c, d in table:
        whole = np.stack([whole[0] * a + whole[1] * c, whole[0] * b + whole[1] * d, whole[2] * a + whole[3] * c, whole[2] * b + whole[3] * d])
        whole /= whole.sum(0)
    ahead, back = np.empty((2, columns)), np.empty((2, columns))
    left, right = (0.5, 0.5), (0.5, 0.5)
    links = whole.T.tolist()
    for k, (a, b, c, d) in enumerate(links):
        ahead[:, k] = left
        x, y = left[0] * a + left[1] * c, left[0] * b + left[1] * d
        left = x / (x + y), y / (x + y)
    for k in range(columns - 1, -1, -1):
        a, b, c, d = links[k]
        back[:, k] = right
        x, y = a * right[0] + b * right[1], c * right[0] + d * right[1]
        right = x / (x + y), y / (x + y)

    before = np.empty((height + 1, 2, columns))
    before[0] = ahead
    for k, (a, b, c, d) in enumerate(table):
        x, y = before[k]
        new = np.stack([x * a + y * c, x * b + y * d])
        before[k + 1] = new / new.sum(0)
    after = back
    tag, count = np.empty((height, columns)), np.zeros((2, 2, columns))
    real = (np.arange(columns)[None] * height + np.arange(height)[:, None]) < size
    opens = np.zeros(columns * height, bool)
    opens[starts] = True
    inner = real & ~opens.reshape(columns, height).T
    for k in range(height - 1, -1, -1):
        a, b, c, d = table[k]
        both = before[k + 1] * after
        tag[k] = both[1] / both.sum(0)
        pairs = np.stack([before[k, 0] * a * after[0], before[k, 0] * b * after[1], before[k, 1] * c * after[0], before[k, 1] * d * after[1]])
        count += (pairs / pairs.sum(0) * inner[k]).reshape(2, 2, columns)
        new = np.stack([a * after[0] + b * after[1], c * after[0] + d * after[1]])
        after = new / new.sum(0)
    return tag.T.ravel()[:size], count.sum(2)


def fit_field(where: np.ndarray, tags: np.ndarray, starts: np.ndarray, features: int) -> tuple[np.ndarray, float, np.ndarray, np.ndarray]:
    """Feature weights, bias and move probabilities that make labelled tags likely, by adaptive gradient steps."""
    weights, total, bias, rate = np.zeros(features + 1), np.full(features + 1, 1e-6), -3.0, 1e-6
    opens = np.zeros(len(tags), bool)
    opens[starts] = True
    follows = np.flatnonzero(~opens)
    moves = np.ones((2, 2))
    np.add.at(moves, (tags[follows - 1], tags[follows]), 1)
    moves /= moves.sum(1, keepdims=True)
    first = np.array([1 + (tags[starts] == 0).sum(), 1 + tags[starts].sum()]) / (2 + len(starts))
    for _ in range(_TURNS):
        gap = tags - marginals(weights[where].sum(1) + bias, starts, moves, first)[0]
        slope = np.bincount(where.ravel(), np.repeat(gap, where.shape[1]), features + 1) - 0.05 * weights
        slope[-1] = 0
        total += slope ** 2
        weights += slope / np.sqrt(total)
        rate += gap.sum() ** 2
        bias += gap.sum() / np.sqrt(rate)
    return weights, bias, moves, first


def evidence_of(tag: np.ndarray, words: scan.Words) -> np.ndarray:
    """What the score of each text is made of: its expected toxic words, also as a share of its words."""
    toxic = np.diff(np.concatenate([[0], np.cumsum(tag)])[words.first])
    toxic = np.maximum(toxic, 0)
    return np.stack([np.ones(len(toxic)), np.log(toxic + 0.01), np.log(toxic / np.maximum(np.diff(words.first), 1) + 1e-4)], axis=1)


def tag_words(part: scan.Slice, model: ToxicityModel) -> tuple[scan.Words, np.ndarray]:
    words, hashes = word_features(part)
    weights = np.append(model.weights, 0.0)
    starts = words.first[:-1][np.diff(words.first) > 0]
    return words, marginals(weights[lookup(model.names, hashes)].sum(1) + model.bias, starts, model.moves, model.first)[0]


def mark_copies(batches):
    """Add two hashes of each text that near copies mostly share: the lowest of its runs of words, by two measures."""
    for batch in batches:
        for part in scan.slices(batch.column(1), _SLICE):
            words, hashes = word_features(part)
            counts = np.diff(words.first)
            size = np.repeat(np.minimum(counts, _RUN), counts)
            at = np.arange(len(words.start))
            at = at[at + size <= np.repeat(words.first[1:], counts)]
            runs = scan.PrefixHash(hashes[:, 0]).of(at, at + size[at])
            marks = np.zeros((2, len(counts)), np.uint64)
            full = np.flatnonzero(counts)
            if len(full):
                first = np.searchsorted(at, words.first[full])
                marks[:, full] = np.minimum.reduceat(np.stack([runs, scan.mix(runs)]), first, axis=1)
            yield pa.RecordBatch.from_arrays([*(batch.column(c).slice(part.row, len(counts)) for c in range(3)), *map(pa.array, marks.view(np.int64))],
                                             names=["id", "text", "toxic", "one", "two"])


def learn_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
                   fit_documents: int = 8000) -> Broadcast:
    """Fit the field on labelled documents.

    At most ``fit_documents`` are used, half of them toxic, chosen by a hash of
    their id; their number bounds the model's size too. Of near copies among them
    most are left out, since their shared words prove nothing. A document labelled
    twice is toxic if one label says so. Without any toxic document, or any
    other, every text scores the share of toxic labels.
    """
    spark = docs.sparkSession
    marked = (labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
              .groupBy(F.col(id_col).cast("string").alias("id")).agg(F.max(F.col(label_col).cast("int")).alias("toxic")))
    shares = {row["toxic"]: row["count"] for row in marked.groupBy("toxic").count().collect()}
    chosen = [marked.where(F.col("toxic") == tag).orderBy(F.xxhash64("id"), "id").limit(fit_documents // 2) for tag in (0, 1)]
    sample = (docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).cast("string").alias("text"))
              .join(F.broadcast(chosen[0].union(chosen[1])), "id").where("text is not null")
              .mapInArrow(mark_copies, "id string, text string, toxic int, one long, two long"))
    for mark in ("one", "two"):
        sample = sample.groupBy(mark).agg(F.min_by(F.struct(*sample.columns), "id").alias("kept")).select("kept.*")
    sample = sample.repartition(max(1, fit_documents // _SHARD_DOCUMENTS), F.xxhash64("id")).select("toxic", "text").checkpoint()
    size = {row["toxic"]: row["count"] for row in sample.groupBy("toxic").count().collect()}
    base = shares.get(1, 0) / max(1, sum(shares.values()))
    none = np.zeros(0)
    plain = ToxicityModel(none.astype(np.uint64), none, -30.0, np.full((2, 2), 0.5), np.full(2, 0.5),
                          np.array([np.log((base + 1e-6) / (1 - base + 1e-6)), 0, 0]))
    if len(size) < 2:
        return spark.sparkContext.broadcast(plain)

    def features(batches):
        for batch in batches:
            toxic = batch.column(0).to_numpy()
            for part in scan.slices(batch.column(1), _SLICE):
                words, hashes = word_features(part)
                rows = np.repeat(words.rows(), hashes.shape[1])
                pairs = np.unique(np.stack([hashes.ravel(), rows.astype(np.uint64)]), axis=1)
                pairs = pairs[:, pairs[0] > 0]
                names, place = np.unique(pairs[0], return_inverse=True)
                bad = np.bincount(place, toxic[part.row + pairs[1].astype(np.int64)], len(names))
                yield pa.RecordBatch.from_arrays([pa.array(names.view(np.int64)), pa.array(np.bincount(place)), pa.array(bad.astype(np.int64))],
                                                 names=["name", "found", "bad"])

    counted = (sample.mapInArrow(features, "name long, found long, bad long").groupBy("name").agg(F.sum("found").alias("found"), F.sum("bad").alias("bad"))
               .where(F.col("found") >= _LEAST_DOCUMENTS).toArrow())
    names, found, bad = (counted[c].to_numpy() for c in ("name", "found", "bad"))
    by = np.argsort(names.view(np.uint64))
    names, found, bad = names.view(np.uint64)[by], found[by], bad[by]
    share = size[1] / (size[0] + size[1])
    seeds = toxic_features(found, bad, share)
    known = spark.sparkContext.broadcast((names, np.append(seeds, False)))

    def fit(batches):
        names, seeds = known.value
        where, tags, starts, held = [], [], [], 0
        for batch in batches:
            for part in scan.slices(batch.column(1), _SLICE):
                words, hashes = word_features(part)
                found = lookup(names, hashes)
                toxic = batch.column(0).to_numpy()[part.row + words.rows()]
                where.append(found)
                tags.append((seeds[found].any(1) & (toxic == 1)).astype(np.int64))
                starts.append(words.first[:-1][np.diff(words.first) > 0] + held)
                held += len(found)
        if held:
            weights, bias, moves, first = fit_field(np.concatenate(where), np.concatenate(tags), np.concatenate(starts), len(names))
            yield pa.RecordBatch.from_arrays([pa.array([np.concatenate([[bias], first, moves.ravel(), weights[:-1]]).tobytes()], pa.binary())], names=["fitted"])

    parts = sample.mapInArrow(fit, "fitted binary").toArrow()["fitted"].to_pylist()
    if not parts:
        return spark.sparkContext.broadcast(plain)
    fitted = np.stack([np.frombuffer(p) for p in parts])      # each part's field was fitted on its own documents
    mean = fitted.mean(0)
    mean[7:] = fitted[:, 7:].sum(0) / np.maximum((fitted[:, 7:] != 0).sum(0), 1)      # parts without a feature don't count
    used = np.abs(mean[7:]) > 1e-3
    model = ToxicityModel(names[used], mean[7:][used], float(mean[0]), mean[3:7].reshape(2, 2), mean[1:3], np.zeros(3))
    draft = spark.sparkContext.broadcast(model)

    def judge(batches):
        for batch in batches:
            for part in scan.slices(batch.column(1), _SLICE):
                words, tag = tag_words(part, draft.value)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(part.row, len(words.first) - 1), *map(pa.array, evidence_of(tag, words).T)],
                                                 names=["toxic", "one", "sum", "share"])

    seen = sample.mapInArrow(judge, "toxic int, one double, sum double, share double").toArrow()
    y, x = seen["toxic"].to_numpy(), np.stack([seen[c].to_numpy() for c in ("one", "sum", "share")], axis=1)
    weight = np.where(y == 1, base / share, (1 - base) / (1 - share))
    score = np.zeros(3)
    for _ in range(30):      # Newton steps of a ridge logistic regression
        p = 1 / (1 + np.exp(-np.clip(x @ score, -30, 30)))
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3)
        score = score + np.linalg.solve(curve, x.T @ (weight * (y - p)) - 0.1 * score)
    return spark.sparkContext.broadcast(model._replace(score=score))


def score_toxicity(docs: DataFrame, model: Broadcast, text_col: str = "text", span_from: float = 0.5) -> DataFrame:
    """Every row with its toxicity.

    Returns ``rest`` (a struct of all columns), ``toxicity`` (0 to 1) and
    ``spans``: the stretches of words whose probability is at least
    ``span_from``, as UTF-8 byte offsets with the mean probability. Null and
    empty texts score what a text without words does and have no spans.
    """
    def run(batches):
        for batch in batches:
            for part in scan.slices(batch.column(1), _SLICE):
                words, tag = tag_words(part, model.value)
                score = 1 / (1 + np.exp(-np.clip(evidence_of(tag, words) @ model.value.score, -30, 30)))
                at, rows = np.flatnonzero(tag >= span_from), words.rows()
                begins = np.append(True, (at[1:] != at[:-1] + 1) | (rows[at[1:]] != rows[at[:-1]]))[:len(at)]
                first = np.flatnonzero(begins)
                last = np.append(first[1:], len(at)) - 1 if len(at) else first
                row = rows[at[first]]
                mean = np.add.reduceat(tag[at], first) / (last - first + 1) if len(at) else tag[:0]
                spans = pa.StructArray.from_arrays([pa.array(words.start[at[first]] - part.offsets[row]), pa.array(words.end[at[last]] - part.offsets[row]),
                                                    pa.array(mean)], names=["begin", "end", "probability"])
                edges = pa.array(np.searchsorted(row, np.arange(len(words.first))).astype(np.int32))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(part.row, len(score)), pa.array(score), pa.ListArray.from_arrays(edges, spans)],
                                                 names=["rest", "toxicity", "spans"])

    frame = docs.select(tables.others(docs).alias("rest"), F.col(text_col).cast("string").alias("text"))
    return frame.mapInArrow(run, f"rest {frame.schema['rest'].dataType.simpleString()}, toxicity double, "
                                 "spans array<struct<begin: bigint, end: bigint, probability: double>>")
