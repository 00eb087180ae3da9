"""The Merkle tree of a dataset against a plain build of the whole tree."""

from __future__ import annotations

import random
import zlib
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from martlens.llm import jobs
from martlens.llm.merkle import fold_proof, prove_records, record_digest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf_of(row: dict, more: int = 0) -> str:
    chars = row["n_chars"] + more if row["n_chars"] is not None else None
    fields = [None if v is None else str(v).encode() for v in (row["doc_id"], row["source"], row["lang"], chars, row["text"])]
    return sha256(b"".join(b"-" if f is None else str(len(f)).encode() + b":" + f for f in fields)).hexdigest()


def plain_tree(nodes: list[str], fanout: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root and each leaf's neighbours by level, from the whole list of nodes."""
    paths, owner = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, at in enumerate(owner):
            first = at - at % fanout
            paths[leaf].append(("".join(nodes[first:at]), "".join(nodes[at + 1:first + fanout])))
        nodes = [digest("".join(nodes[at:at + fanout])) for at in range(0, len(nodes), fanout)]
        owner = [at // fanout for at in owner]
    return nodes[0], paths


def plain_manifest(rows: list[dict], fanout: int = 2) -> dict:
    langs = sorted({row["lang"] for row in rows}, key=lambda name: (name is not None, (name or "").encode()))
    trees = []
    for lang in langs:
        mine = sorted((row for row in rows if row["lang"] == lang), key=lambda row: row["doc_id"])
        trees.append((mine, *plain_tree([leaf_of(row) for row in mine], fanout)))
    root, tops = plain_tree([subroot for _, subroot, _ in trees], fanout)
    out = {}
    for (mine, subroot, paths), top in zip(trees, tops, strict=True):
        for row, path in zip(mine, paths, strict=True):
            changed = zlib.crc32(str(row["doc_id"]).encode()) % 7 == 0
            node = leaf_of(row, int(changed))
            for before, after in path + top:
                node = digest(before + node + after)
            out[row["doc_id"]] = (leaf_of(row), subroot, root, digest("".join(b + a for b, a in path + top)), node, node == root)
    return out


def make_rows(count: int) -> list[dict]:
    rng = random.Random(count)
    rows = [{"doc_id": i * 3, "text": rng.choice([None, "", "naïve text 1:2-", "x" * 5000, "a\nb"]), "lang": rng.choice(["en"] * 6 + ["Zz", "é", "", None]),
             "source": rng.choice([None, "web"]), "n_chars": rng.choice([None, 7])} for i in range(count)]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("count", [1, 2, 90])
def test_manifest_equals_plain_tree(spark, tmp_path, count):
    rows = make_rows(count)
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    got = {row["doc_id"]: tuple(row)[1:] for row in jobs.manifest(spark, str(tmp_path)).collect()}
    assert got == plain_manifest(rows)


@pytest.mark.parametrize(("fanout", "block"), [(2, 4), (3, 3), (5, 30)])
def test_blocks_of_any_size_give_the_same_tree(spark, fanout, block):
    rows = make_rows(140)
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    leaves = spark.createDataFrame(rows, COLUMNS).select("doc_id", "lang", record_digest(*fields).alias("leaf"))
    proved = prove_records(leaves, "doc_id", "lang", "leaf", fanout, block).select(
        "rest.doc_id", "rest.leaf", "subroot", "root", fold_proof(F.col("rest.leaf"), F.col("path")).alias("folded"))
    want = plain_manifest(rows, fanout)
    got = proved.collect()
    assert len(got) == len(rows)
    assert all(tuple(row)[1:4] == want[row["doc_id"]][:3] and row["folded"] == row["root"] for row in got)


def test_repeated_rows_null_ids_and_no_rows(spark):
    leaves = spark.createDataFrame([(None, "a", "1"), (5, "a", "2"), (5, "a", "2"), (5, "a", "3")], "id long, path string, root string")
    proved = prove_records(leaves, "id", "path", "root")
    folded = proved.select(F.col("rest.root").alias("leaf"), "root", fold_proof(F.col("rest.root"), F.col("path")).alias("folded")).collect()
    assert sorted(row["leaf"] for row in folded) == ["1", "2", "2", "3"]
    assert {row["folded"] for row in folded} == {row["root"] for row in folded} == {digest(digest("12") + digest("23"))}
    assert prove_records(leaves.where("false"), "id", "path", "root").collect() == []
