"""Quality scores: the pair term against all pairs, accuracy on held-out texts, and odd rows."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from martlens.llm import jobs, scan
from martlens.llm.quality import Features, QualityModel, document_features, improve, learn_quality, pair_score, score_quality


def test_pair_term_equals_sum_over_pairs():
    rng = np.random.default_rng(3)
    model = QualityModel(0.4, rng.normal(size=9), rng.normal(size=(9, 3)))
    features = Features(np.array([0, 4]), np.array([1, 3, 4, 8, 0, 3]), rng.normal(size=6))
    got = pair_score(model, features)[0]
    for row, (a, b) in enumerate([(0, 4), (4, 6)]):
        some = [(int(n), v) for n, v in zip(features.number[a:b], features.value[a:b], strict=True)]
        want = model.bias + sum(model.weights[n] * v for n, v in some)
        want += sum(model.factors[n] @ model.factors[m] * v * w for i, (n, v) in enumerate(some) for m, w in some[i + 1:])
        assert got[row] == pytest.approx(want)


def test_machine_learns_what_only_pairs_tell():
    """Two signs that are good together or both absent, and bad alone: no weighted sum can tell."""
    pairs = [(0, 2), (0, 3), (1, 2), (1, 3)] * 50
    features = Features(np.arange(0, 400, 2), np.array(pairs).ravel(), np.ones(400))
    good = np.array([1, 0, 0, 1] * 50)
    start = QualityModel(0.0, np.zeros(4), np.random.default_rng(1).normal(0, 0.05, (4, 4)))
    score = pair_score(improve(start, features, good, np.ones(200), 200), features)[0]
    assert ((score > 0) == good).all()


def test_every_text_has_features():
    column = scan.slices(pa.array([None, "", "a b a", " "]))
    features = document_features(next(column), np.full((4, 1), np.nan))
    assert (np.diff(np.append(features.first, len(features.number))) >= 13).all()


def made_up(rng: random.Random, good: bool) -> str:
    """A text invented for the test: plain sentences, or the same words shouted with signs."""
    words = [rng.choice("river stone lamp winter garden letter music bread window north".split()) for _ in range(rng.randint(5, 80))]
    return " ".join(words) + "." if good else " ".join(w.upper() + "!!" for w in words)


def test_query_tells_held_out_texts_apart(spark, tmp_path):
    rng = random.Random(5)
    rows = [(i, made_up(rng, i % 4 > 0), "en", "web", None if i % 9 == 0 else i) for i in range(400)]
    labels = [(i, int(i % 4 > 0), 0) for i in range(400)] + [(401, None, 0), (7777, 1, 0)]
    odd = [(400, None, None, None, None), (401, "", "en", "web", 0), (402, "word " * 300_000, "en", "web", 1_500_000)]
    spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    got = {row["doc_id"]: row for row in jobs.quality(spark, str(tmp_path)).collect()}
    assert len(got) == 403 and all(0 <= row["score"] <= 1 and row["predicted"] == int(row["score"] >= 0.7) for row in got.values())
    held = [i for i in range(400) if got[i]["held_out"]]
    assert 60 < len(held) < 140
    assert sum(got[i]["predicted"] == (i % 4 > 0) for i in held) >= 0.97 * len(held)


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, "some text", 0.5), (1, "some text", None), (None, None, None)], "doc_id long, text string, quality double")
    labels = spark.createDataFrame([(1, 1), (1, 1), (None, 0)], "doc_id long, quality int")
    for known in (labels, labels.where("false")):
        scored = score_quality(docs, learn_quality(docs, known)).collect()
        assert len(scored) == 3 and len({row["quality"] for row in scored}) == 1
    assert score_quality(docs.where("false"), learn_quality(docs.where("false"), labels)).collect() == []
