"""Which words count as toxic, and that words of a rarer language are learnt too."""

from __future__ import annotations

import random

import numpy as np

from martlens.llm import jobs
from martlens.llm.toxicity import toxic_features


def test_bar_keeps_accidents_rare():
    rng = np.random.default_rng(2)
    found = rng.integers(3, 40, 60_000)
    accident = rng.binomial(found, 0.11)
    assert toxic_features(found, accident, 0.11).sum() <= 3
    real = np.full(60, 5)
    chosen = toxic_features(np.concatenate([found, real]), np.concatenate([accident, real]), 0.11)
    assert chosen[-60:].all() and chosen[:-60].sum() <= 6
    assert not toxic_features(np.array([3, 4]), np.array([0, 1]), 0.5).any()


def test_query_finds_toxic_texts_of_a_rare_language(spark, tmp_path):
    """All words are invented for the test; the rare language has a tenth of the documents and toxic words of its own."""
    rng = random.Random(4)
    words = {lang: ["".join(rng.choices(letters, k=6)) for _ in range(300)] for lang, letters in (("a", "abcdefg"), ("b", "opqrstu"))}
    bad = {"a": ["vexilo", "vexura", "vexant"], "b": ["zygmal", "zygtor", "zygnen"]}
    rows, labels = [], []
    for i in range(1600):
        lang, toxic = "b" if i % 10 == 0 else "a", rng.random() < 0.15
        text = rng.choices(words[lang], k=40)
        for _ in range(3 * toxic):
            text.insert(rng.randrange(40), rng.choice(bad[lang]))
        rows.append((i, " ".join(text)))
        labels.append((i, int(toxic)))
    spark.createDataFrame([*rows, rows[0], (None, None), (9999, "")], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    scored = jobs.toxicity(spark, str(tmp_path)).collect()
    assert len(scored) == 1603
    got = {r["doc_id"]: r for r in scored if r["held_out"] and r["doc_id"] in range(1600)}
    for rare in (False, True):
        mine = [i for i in got if (i % 10 == 0) == rare]
        toxic = [i for i in mine if labels[i][1]]
        assert toxic and sum(got[i]["predicted"] for i in toxic) >= 0.9 * len(toxic)
        assert sum(got[i]["predicted"] for i in mine if not labels[i][1]) <= 0.02 * len(mine)
