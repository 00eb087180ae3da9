"""Text operators against brute force, exact round trips and held-out accuracy, on small built rows."""

from __future__ import annotations

import os
import random
import re

import pytest

from martlens.llm import bpe, decontamination, groups, language_id, near_copies, near_vectors, sharding, stages, substring_dedup, suffix_dedup, toxicity, url_filter

WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Extra columns whose names the operators use themselves.
EXTRA = "rest string, node int, words string"


def made_up_texts() -> list[tuple]:
    """Invented texts with copies, near copies, shared passages, nulls, empty, odd and long ones."""
    random.seed(3)
    word = lambda: "".join(random.choices("abcdeéñ", k=random.randint(2, 7)))
    text = lambda n: " ".join(word() for _ in range(n))
    passage, base = text(30), text(120).split(" ")
    texts = [text(random.randint(1, 90)) for _ in range(40)]
    texts += [" ".join(base)] * 3 + [" ".join([*base[:k], "changed", *base[k + 1:]]) for k in range(5, 115, 10)]
    texts += [f"{text(9)}\n{passage}\t{text(12)}" for _ in range(6)] + [passage, None, "", "  \n", "a", "ab ab " * 60, "x" * 400, text(4000)]
    rows = [(n, t, "r", n % 3, None) for n, t in enumerate(texts)]
    return [*rows, rows[2], (None, text(50), None, 1, "w"), (None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_texts(), f"doc_id long, text string, {EXTRA}").repartition(5)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("doc_id < 0")


def test_repeated_passages_are_cut_where_they_occur_later(docs, nothing):
    rows = [r for r in made_up_texts() if r[0] is not None]
    first: dict[tuple, tuple] = {}
    words = {n: WORD.findall(t or "") for n, t, *_ in rows}
    for n in sorted(words):
        for k in range(len(words[n]) - 19):
            first.setdefault(tuple(words[n][k:k + 20]), (n, k))
    got = {r["rest"]["doc_id"]: r for r in substring_dedup.remove_repeated_passages(docs).collect()}
    for n, own in words.items():
        gone = {j for k in range(len(own) - 19) if first[tuple(own[k:k + 20])] < (n, k) for j in range(k, k + 20)}
        assert (got[n]["n_words"], got[n]["n_removed"]) == (len(own), len(gone))
        assert got[n]["text"] == " ".join(w for k, w in enumerate(own) if k not in gone)
    assert substring_dedup.remove_repeated_passages(nothing).count() == 0


def test_text_around_a_cut_passage_keeps_its_layout(spark):
    passage = " ".join(f"w{n}" for n in range(12)) + "\n\t" + " ".join(f"w{n}" for n in range(12, 25))
    texts = [passage, f"def f():\n\treturn  1\n\n{passage}\n\n    a  list\r\n", "no\n copy ", None, f"\n{passage}", f"{passage} é\n"]
    frame = spark.createDataFrame([(n, t, "en", "s", len(t or "")) for n, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    got = {r["doc_id"]: (r["text"], r["n_chars"]) for r in stages.cut_repeated_passages(spark, frame, "").collect()}
    want = [passage, "def f():\n\treturn  1\n\n\n\n    a  list\r\n", "no\n copy ", None, "\n", " é\n"]
    assert got == {n: (t, len(t or "")) for n, t in enumerate(want)}


def test_repeated_bytes_are_cut_from_later_documents(docs, nothing):
    texts = {n: (t or "").encode() for n, t, *_ in made_up_texts() if n is not None}
    first: dict[bytes, int] = {}
    for n in sorted(texts):
        for k in range(len(texts[n]) - 49):
            first.setdefault(texts[n][k:k + 50], n)
    got = {r["rest"]["doc_id"]: r for r in suffix_dedup.remove_repeated_bytes(docs).collect()}
    for n, own in texts.items():
        gone = {j for k in range(len(own) - 49) if first[own[k:k + 50]] < n for j in range(k, k + 50)}
        assert (got[n]["n_bytes"], got[n]["n_removed"]) == (len(own), len(gone))
        assert got[n]["n_spans"] == sum(k - 1 not in gone for k in gone)
        assert bytes(got[n]["kept"]) == bytes(b for k, b in enumerate(own) if k not in gone)
    assert suffix_dedup.remove_repeated_bytes(nothing).count() == 0


@pytest.mark.parametrize("blocks", [10_000, 33_000_000, 400_000_000])
def test_blocks_of_any_corpus_are_sorted_in_buckets_that_fit_a_task(blocks):
    buckets, sorting = suffix_dedup.bucket_counts(blocks, 1 << 21)
    assert blocks / buckets <= 1 << 21
    assert blocks / sorting <= 1 << 17


def test_a_frequent_line_in_different_texts_fills_no_single_bucket(spark, monkeypatch):
    """The line and the texts around it are made up for the test."""
    random.seed(6)
    line, other = "this invented line stands in every single one of the texts of this test", lambda: "".join(random.choices("abcdefgh ", k=40))
    texts = [other() + line + other() for _ in range(6000)]
    sent, find_runs = [], suffix_dedup.first_seen.find_runs

    def watched(places, resolve):
        sent.append(places)
        return find_runs(places, resolve)

    monkeypatch.setattr(suffix_dedup.first_seen, "find_runs", watched)
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = {r["rest"]["doc_id"]: bytes(r["kept"]).decode() for r in suffix_dedup.remove_repeated_bytes(frame, group_blocks=4096).collect()}
    first: dict[str, int] = {}
    for n, own in enumerate(texts):
        gone = {j for k in range(len(own) - 49) if first.setdefault(own[k:k + 50], n) < n for j in range(k, k + 50)}
        assert got[n] == "".join(c for k, c in enumerate(own) if k not in gone)
    loads = [r[1] for r in sent[-1].selectExpr("bucket", "length(texts) size").groupBy("bucket").sum("size").collect()]
    assert max(loads) < 0.1 * sum(loads)


@pytest.mark.parametrize("cell", [1 << 13, 3])
def test_near_copies_equal_all_pairs(docs, nothing, cell):
    """Also when every group has to be cut into cells of a few rows."""
    rows = made_up_texts()
    grams = []
    for _, text, *_ in rows:
        words = WORD.findall(text or "")
        size = min(5, len(words))
        grams.append({tuple(words[k:k + size]) for k in range(len(words) - size + 1)} if words else set())
    links = [{j for j in range(len(rows)) if j != i and grams[i] and grams[i] & grams[j]
              and len(grams[i] & grams[j]) >= 0.8 * len(grams[i] | grams[j])} for i in range(len(rows))]
    got = near_copies.link_near_copies(docs, cell_rows=cell, cell_grams=1 << 22 if cell > 3 else 200).collect()
    assert len(got) == len(rows)
    by_id = {r["id"]: r for r in got}
    for i, (n, *_) in enumerate(rows):
        if n is None:
            continue
        reached, new = {i}, {i}
        while new:
            new = set().union(*(links[k] for k in new)) - reached
            reached |= new
        assert by_id[n]["n_links"] == len(links[i])
        assert by_id[n]["group_id"] == min(rows[k][0] for k in reached if rows[k][0] is not None)
        assert by_id[n]["kept"] == (by_id[n]["group_id"] == n)
    assert near_copies.link_near_copies(nothing).count() == 0


def test_one_row_stays_of_copies_that_share_their_id_or_have_none(spark):
    random.seed(8)
    one, two, three = (" ".join(str(random.random()) for _ in range(30)) for _ in range(3))
    rows = [(1, one), (1, one), (None, two), (None, two), (None, two), (2, three), (3, three), (3, three), (4, "alone"), (5, None), (5, None), (None, "")]
    got = stages.keep_one_of_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string").repartition(3), "").collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, [(1, one), (None, two), (2, three), (4, "alone"), (5, None), (5, None), (None, "")]))


def test_pruning_keeps_every_possible_match_count():
    least = near_copies.needed_matches(0.8)
    assert least == sorted(least)
    assert all(need < 0.8 * n for need, n in zip(least, near_copies._STAGES, strict=True))


@pytest.mark.parametrize("cell", [1 << 13, 4])
def test_near_vectors_equal_all_pairs(spark, cell):
    numpy = pytest.importorskip("numpy")
    random.seed(5)
    draw = lambda n: [random.gauss(0, 1) for _ in range(n)]
    heart = draw(24)
    vectors = [draw(24) for _ in range(40)] + [[x + random.gauss(0, 0.08) for x in heart] for _ in range(30)] + [heart, heart, [3 * x for x in heart]]
    rows = [(n, v, n % 2) for n, v in enumerate(vectors)]
    odd = [(100, None, 1), (101, [0.0] * 24, 1), (102, [float("nan"), *heart[1:]], 1), (103, [None, *heart[1:]], 1), (104, heart, None), (105, [], 1),
           (106, [float("inf"), *heart[1:]], 0), (107, heart[:5], 1)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int").repartition(4)
    units = numpy.array(vectors) / numpy.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (units @ units.T >= 0.98) & numpy.equal.outer([r[2] for r in rows], [r[2] for r in rows])
    name = numpy.arange(len(rows))
    for _ in rows:
        name = numpy.array([name[near].min() for near in linked])
    got = {r["id"]: (r["n_links"], r["group_id"]) for r in near_vectors.link_near_vectors(frame, cell_rows=cell).collect()}
    assert got == {n: (int(linked[n].sum()) - 1, int(name[n])) for n in range(len(rows))} | {r[0]: (0, r[0]) for r in odd}
    assert near_vectors.link_near_vectors(frame.where("vec_id < 0")).count() == 0


def test_components_of_long_chains(spark):
    edges = [(k, k + 1) for k in range(0, 40)] + [(100, 90), (100, 95), (7, 7), (3, 2)]
    got = {r["node"]: r["component"] for r in groups.components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {k: 0 for k in range(41)} | {90: 90, 95: 90, 100: 90}


@pytest.fixture(scope="module")
def vocabulary() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return bpe.default_vocabulary()


def test_tokens_equal_the_tokenizers_library(docs, nothing, spark, vocabulary):
    tokenizer = pytest.importorskip("tokenizers").Tokenizer.from_file(vocabulary)
    odd = ["it's 'sure \n\n\n  x  ", "aaaaaaaaaaaaaaa" * 9, "a<|endoftext|>b <|endoftext|>", "日本語 🙂🙂 ９９ ½", "\u00a0\u2003tab\t\t!", "ÀÉ'll 'LL"]
    frame = docs.select("doc_id", "text", "rest").union(spark.createDataFrame([(1000 + n, t, None) for n, t in enumerate(odd)], "a long, b string, c string"))
    tokens = bpe.encode_texts(frame.withColumn("given", frame["text"]), vocabulary)
    for row in bpe.decode_ids(tokens.select("rest", "ids"), vocabulary).collect():
        given = row["rest"]["rest"]["given"] or ""
        want = tokenizer.encode(given, add_special_tokens=False).ids
        assert row["rest"]["ids"] == want
        assert row["text"] == given == tokenizer.decode(want, skip_special_tokens=False)
    assert bpe.encode_texts(nothing, vocabulary).count() == 0


def test_shards_are_gapless_and_a_new_one_only_takes(docs, nothing):
    got = sharding.assign_shards(docs, "doc_id", [1.0, 2.0, 1.0]).collect()
    slots: dict[int, list[int]] = {}
    for row in got:
        slots.setdefault(row["shard"], []).append(row["slot"])
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    assert len(got) == docs.count() and sharding.assign_shards(nothing, "doc_id", [1.0, 1.0]).count() == 0


def test_shards_follow_weights_and_move_few_keys(spark):
    keys = spark.range(20000)
    placed = keys.select(sharding.rendezvous_shard(keys["id"], [1, 3]).alias("old"), sharding.rendezvous_shard(keys["id"], [1, 3, 1]).alias("new")).toPandas()
    assert abs((placed.old == 1).mean() - 0.75) < 0.02
    moved = placed[placed.old != placed.new]
    assert set(moved.new) == {2} and abs(len(moved) / 20000 - 0.2) < 0.02


def test_benchmark_passages_are_cut(spark, docs, nothing):
    given = made_up_texts()
    long = WORD.findall(given[50][1])
    items = [(1, " ".join(long[10:25]).upper()), (2, given[0][1]), (3, None), (4, ""), (5, "..."), (6, "changed"), (None, "x" * 400), (1, "changed")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    words = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    grams: dict[tuple, set] = {}
    for n, text in items:
        own = words.findall(lower(text))
        size = min(10, len(own))
        for k in range(len(own) - size + 1 if own else 0):
            grams.setdefault(tuple(own[k:k + size]), set()).update({str(n)} if n is not None else ())
    for set_size in (1 << 20, 4):
        got = {r["rest"]["doc_id"]: r for r in decontamination.remove_benchmark_passages(docs, bench, set_size=set_size).collect()}
        for n, text, *_ in given:
            if n is None:
                continue
            own, hit, found = words.findall(lower(text)), set(), set()
            for size in {len(g) for g in grams}:
                for k in range(len(own) - size + 1):
                    if tuple(own[k:k + size]) in grams:
                        hit |= set(range(k, k + size))
                        found |= grams[tuple(own[k:k + size])]
            assert (got[n]["n_words"], got[n]["n_hit"], got[n]["items"]) == (len(own), len(hit), sorted(found))
            assert words.findall(lower(got[n]["text"])) == [w for k, w in enumerate(own) if k not in hit]
            assert hit or got[n]["text"] == text
    assert decontamination.remove_benchmark_passages(nothing, bench).count() == 0
    assert decontamination.remove_benchmark_passages(docs, bench.where("item_id < 0")).where("n_hit > 0").count() == 0


def test_languages_of_unseen_texts(spark, nothing):
    random.seed(1)
    stems = {"one": ["the", "and", "thing", "over"], "two": ["der", "und", "ding", "über"], "три": ["это", "или", "что", "вот"]}
    text = lambda lang, n: " ".join(random.choice(stems[lang]) + random.choice(["", "en", "s"]) for _ in range(n))
    known = spark.createDataFrame([(text(lang, 60), lang) for lang in stems for _ in range(6)] + [(None, "one"), ("the", None)], "text string, lang string")
    model = language_id.learn_languages(known)
    asked = [(text(lang, 5), lang) for lang in stems for _ in range(30)] + [(None, "und"), ("", "und"), ("12 %%", "und"), ("½ €", "und")]
    got = language_id.identify_language(spark.createDataFrame(asked, "text string, language string"), model).collect()
    assert all(r["language"] == r["rest"]["language"] and 0 <= r["probability"] <= 1 for r in got)
    assert {r["language"] for r in language_id.identify_language(known, language_id.learn_languages(nothing.withColumn("lang", nothing["rest"]))).collect()} == {"und"}


def test_code_lengths_are_those_of_a_distribution():
    numpy = pytest.importorskip("numpy")
    counts = numpy.zeros((157, 157, 157), int)
    counts[1, 2, 3], counts[1, 2, 4], counts[5, 2, 6] = 7, 1, 2
    total = (2.0 ** -(language_id.code_lengths(counts) / 256.0)).sum(-1)
    assert numpy.allclose(total, 1, atol=0.01)


def test_toxic_documents_and_spans(spark, nothing):
    """The insults are made up for the test."""
    random.seed(2)
    plain = ["".join(random.choices("aeioulnrst", k=6)) for _ in range(300)]
    def text(toxic):
        words = random.choices(plain, k=40)
        for k in random.sample(range(40), 3 if toxic else 0):
            words[k] = random.choice(["zgrukhead", "Zgrukface", "blarfo"])
        return " ".join(words)
    rows = [(n, text(n % 5 == 0), int(n % 5 == 0)) for n in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn_toxicity(docs.where("doc_id < 400").drop("toxic"), docs.where("doc_id < 400").select("doc_id", "toxic"))
    asked = docs.where("doc_id >= 400").union(spark.createDataFrame([(-1, None, 0), (-2, "", 0), (-3, "... !", 0)], docs.schema))
    for row in toxicity.score_toxicity(asked, model).collect():
        assert (row["toxicity"] >= 0.3) == bool(row["rest"]["toxic"]) and 0 <= row["toxicity"] <= 1
        found = [(row["rest"]["text"] or "").encode()[s["begin"]:s["end"]].decode().lower() for s in row["spans"]]
        assert sum(w.startswith(("zgruk", "blarfo")) for f in found for w in f.split()) == 3 * row["rest"]["toxic"]
    blank = toxicity.learn_toxicity(docs, docs.where("doc_id < 0").select("doc_id", "toxic"))
    assert toxicity.score_toxicity(docs, blank).where("toxicity >= 0.3").count() == 0
    assert toxicity.score_toxicity(nothing, model).count() == 0


def test_marginals_equal_all_tag_sequences():
    numpy = pytest.importorskip("numpy")
    from itertools import product
    random.seed(4)
    evidence, starts = numpy.array([random.gauss(0, 2) for _ in range(9)]), numpy.array([0, 4])
    moves, first = numpy.array([[0.7, 0.3], [0.4, 0.6]]), numpy.array([0.8, 0.2])
    total, ones = 0.0, numpy.zeros(9)
    for tags in product((0, 1), repeat=9):
        weight = numpy.exp(sum(e for e, t in zip(evidence, tags, strict=True) if t))
        for k, tag in enumerate(tags):
            weight *= first[tag] if k in starts else moves[tags[k - 1], tag]
        total += weight
        ones += weight * numpy.array(tags)
    assert numpy.allclose(toxicity.marginals(evidence, starts, moves, first)[0], ones / total)


def test_url_rules_and_templates(spark):
    urls = {"http://A.Example.NET/en/1?x": ("a.example.net", "/en/1", "example.net/en/", "allow"), "https://net/": ("net", "/", "net/", "block"),
            "x://b.net": ("b.net", "", None, None), "http://planet/": ("planet", "/", None, "allow"), None: ("", "", None, "allow"), "mailto:a": ("", "", None, "allow"),
            "http://c.org/fr/a#b": ("c.org", "/fr/a", "org/fr/", "allow"), "http://d.org?q=http://net/": ("d.org", "", None, "allow")}
    spam = {f"http://shop.com/sale/{n}": ("shop.com", f"/sale/{n}", "shop.com/sale/", "block") for n in range(60)}
    spam |= {f"http://shop.com/Sale/{n}": ("shop.com", f"/Sale/{n}", None, None) for n in range(2)}
    frame = spark.createDataFrame([(u, "x") for u in urls | spam], "url string, host string")
    rules = ["net/", "example.com/de/", "shop.com/sale/"], ["example.net/en/", "org/fr/"]
    got = {r["rest"]["url"]: r for r in url_filter.judge_urls(frame, *rules).collect()}
    for url, (host, path, rule, verdict) in (urls | spam).items():
        assert (got[url]["host"], got[url]["path"], got[url]["rule"]) == (host, path, rule)
        assert verdict in (None, got[url]["verdict"])
    assert got["http://shop.com/Sale/1"]["verdict"] == "block"      # merged with the branch that looks alike
    assert url_filter.judge_urls(frame.where("url = ''"), *rules).count() == 0


@pytest.mark.parametrize("task_paths", [1 << 10, 4])
def test_frequent_branches_of_a_crowded_place_are_judged_alone(spark, task_paths):
    """Also when Spark joins the rare names; the pages are made up for the test."""
    name = lambda n: "".join(chr(97 + int(d)) for d in str(n))
    paths = {f"/de/{name(n)}": "block" for n in range(900)} | {f"/about/team?{n}": "allow" for n in range(60)} | {f"/once{name(n)}": "allow" for n in range(40)}
    paths |= {f"/en/a/b/bad/{name(n)}": "block" for n in range(300)} | {f"/en/a/b/good/{name(n)}/x": "allow" for n in range(30)}
    frame = spark.createDataFrame([(f"http://h.com{p}", v) for p, v in paths.items()], "url string, verdict string")
    got = url_filter.judge_urls(frame, ["h.com/de/", "h.com/en/a/b/bad/"], [], task_paths=task_paths).collect()
    assert len(got) == len(paths)
    assert [r["rest"]["url"] for r in got if r["verdict"] != r["rest"]["verdict"]] == []
    assert {r["template"] for r in got if r["path"] == "/about/team"} == {"/about/team"}
