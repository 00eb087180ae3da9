"""The cleaning run from end to end, on documents invented for the test."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from martlens.llm import stages

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(rng: random.Random, count: int) -> str:
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(3, 8))) for _ in range(count))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng, root = random.Random(6), str(tmp_path_factory.mktemp("corpus"))
    texts = [words(rng, 60) for _ in range(600)]
    toxic = set(range(0, 600, 6))
    texts = [f"{t} vexilo vexura vexant vexilo" if i in toxic else t for i, t in enumerate(texts)]
    item, passage = words(rng, 12), words(rng, 55)
    texts += [texts[1], f"{texts[2]} more", f"{words(rng, 30)}\n\n{item}\n{words(rng, 30)}", *(f"{words(rng, 200)}\n{passage}\n{words(rng, 200)}" for _ in range(2)), None, ""]
    spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in enumerate(texts)], SCHEMA).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, int(i in toxic)) for i in range(600)], "doc_id long, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([("q1", item)], "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    return root, texts, toxic, item, passage


def test_each_stage_takes_effect(spark, folder):
    root, texts, toxic, item, passage = folder
    docs, seen = spark.read.parquet(f"{root}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, root).checkpoint()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
        seen.append({r["doc_id"]: r["text"] for r in docs.collect()})
    clean, single, cut, free = seen
    assert set(clean) == set(range(607)) - toxic
    assert set(clean) - set(single) in ({600, 601}, {1, 601}, {600, 2}, {1, 2})
    assert single[603] == texts[603] and passage in cut[603] and passage not in cut[604] and cut[604].count("\n") >= 1
    assert item in cut[602] and item not in free[602]
    assert all(free[i] == texts[i] for i in free if i not in (602, 604))


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")
def test_run_ends_in_tokens_and_replaces_clashing_columns(spark, folder):
    out = corpus_pipeline.run(spark, folder[0])
    assert {"doc_id", "lang", "ids", "n_tokens"} <= set(out.columns) and out.where("n_tokens <> size(ids)").count() == 0
    assert 500 <= out.count() <= 505
    docs = spark.createDataFrame([(1, "a b", "old", 7)], "doc_id long, text string, ids string, n_tokens long")
    row = stages.encode_documents(spark, docs, "").first()
    assert row["n_tokens"] == len(row["ids"]) > 0
