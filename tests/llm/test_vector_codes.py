"""Vector codes against a full search over all codebook entries in plain whole numbers."""

from __future__ import annotations

import math
from hashlib import sha256

import numpy as np
import pytest

from martlens.llm import jobs
from martlens.llm.vector_codes import build_tree, decode_vectors, encode_vectors, nearest, train_codebooks

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain_codes(rows: list[tuple]) -> dict:
    kept = sorted((r[0], [math.floor(4096 * x) for x in r[1]], r[2]) for r in rows
                  if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1]))
    size = len(kept[0][1]) // 8
    cut = lambda vector, part: vector[part * size:(part + 1) * size]
    books = [[cut(vector, part) for _, vector, _ in kept[:16]] for part in range(8)]

    def choose(part: int, vector: list[int]) -> tuple[int, int]:
        return min((sum((a - b) ** 2 for a, b in zip(cut(vector, part), entry, strict=True)), number) for number, entry in enumerate(books[part]))

    for _ in range(6):
        found = [[choose(part, vector)[1] for _, vector, _ in kept] for part in range(8)]
        for part in range(8):
            new = []
            for number, entry in enumerate(books[part]):
                mine = [cut(vector, part) for (_, vector, _), code in zip(kept, found[part], strict=True) if code == number]
                new.append([sum(column) // len(mine) for column in zip(*mine, strict=True)] if mine else entry)
            books[part] = new
    codes = {i: [choose(part, vector) for part in range(8)] for i, vector, _ in kept}
    error = {i: sum(e for e, _ in code) for i, code in codes.items()}
    text = ",".join(str(x) for book in books for entry in book for x in entry)
    label = {i: name for i, _, name in kept}
    return {i: ("".join(f"{c:02x}" for _, c in code), error[i], sum(e for j, e in error.items() if label[j] == label[i]), sha256(text.encode()).hexdigest())
            for i, code in codes.items()}


@pytest.mark.parametrize("count", [5, 300])
def test_codes_equal_full_search(spark, tmp_path, count):
    rng = np.random.default_rng(count)
    vectors = np.round(rng.normal(0, 0.3, (count, 16)), 1).astype(np.float32)      # coarse values make ties
    rows = [(int(i) * 2, v.tolist(), None if i % 5 == 0 else int(i % 3)) for i, v in enumerate(vectors)]
    odd = [(1, None, 1), (3, [None] + [0.0] * 15, 1), (5, [math.nan] + [0.0] * 15, None), (7, [math.inf] + [0.0] * 15, 2), (9, [0.0] * 16, 2)]
    spark.createDataFrame(rows + odd, SCHEMA).repartition(5).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = {row["vec_id"]: tuple(row)[1:] for row in jobs.vector_codes(spark, str(tmp_path)).collect()}
    assert got == plain_codes(rows + odd)


def test_tree_finds_the_first_nearest_entry():
    rng = np.random.default_rng(1)
    for size in (1, 4, 5, 16, 200):
        entries = rng.integers(-6, 6, (size, 3))
        parts = rng.integers(-9, 9, (500, 3))
        squares = ((parts[:, None] - entries) ** 2).sum(2)
        code, square = nearest(entries, build_tree(entries), parts)
        assert (code == squares.argmin(1)).all() and (square == squares.min(1)).all()


def test_tree_leaves_out_groups():
    entries = np.concatenate([np.arange(50)[:, None], 10_000 + np.arange(50)[:, None]])
    seen = []

    class Counted(np.ndarray):
        def __getitem__(self, key):
            seen.append(len(key) if isinstance(key, np.ndarray) else 1)
            return super().__getitem__(key)

    parts = np.full((100, 1), 7).view(Counted)
    nearest(entries, build_tree(entries), parts)
    assert sum(seen) < 100 * len(entries) / 4


def test_odd_tables_and_decoding(spark):
    empty = spark.createDataFrame([(1, None, 1), (2, [], 1)], SCHEMA)
    books = train_codebooks(empty, "vec_id", "embedding")
    assert books.shape == (8, 0, 0) and encode_vectors(empty, "embedding", books).collect() == []
    same = spark.createDataFrame([(1, [0.5] * 8, 1), (1, [0.5] * 8, 1), (2, [0.25] * 4, 1)], "code long, embedding array<double>, error int")
    books = train_codebooks(same, "code", "embedding", parts=4)
    coded = encode_vectors(same, "embedding", books)
    assert [row["error"] for row in coded.collect()] == [0, 0]
    back = coded.select(decode_vectors(coded["code"], books).alias("vector")).first()["vector"]
    assert back == pytest.approx([0.5] * 8, abs=1 / 4096)
    with pytest.raises(ValueError, match="equal parts"):
        train_codebooks(same, "code", "embedding", parts=3)
