"""Filtering of pages by their URL: listed rules first, then learnt path templates.

A rule names a host and the beginning of a path; it fits the host and all its
subdomains, and the longest fitting rule decides. The pages that rules decide
are also labelled examples. Each host's paths form a tree of all their segments:
segments with digits, very long ones and the rare ones of a place with many
different ones become a wildcard, frequent ones keep their own branch, and sibling
branches whose continuations look alike statistically are merged. A template is rejected when nearly all of its pages are known to be
blocked; pages without a label count half, so a template is never rejected without
examples.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlens.llm import tables

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_TREES = "host string, named array<string>, template string, purity double"
_ARROW_TREES = pa.schema([("host", pa.string()), ("named", pa.list_(pa.string())), ("template", pa.string()), ("purity", pa.float64())])


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty without ``://`` or for null."""
    start = F.instr(url, "://")
    after = F.when(start > 0, url.substr(start + 3, F.length(url))).otherwise("")
    return (F.translate(F.regexp_extract(after, "^([^/?#]*)", 1), _UPPER, _LOWER),
            F.regexp_extract(after, "^[^/?#]*([^?#]*)", 1))


def fitting_rule(host: Column, path: Column, rules: Iterable[str]) -> Column:
    """The longest rule, written ``host/path``, that fits; null if none does."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def alike(one: Counter, two: Counter) -> bool:
    """Whether two samples of continuations can come from one distribution (chi-square within three deviations)."""
    n, m = one.total(), two.total()
    off = sum((one[k] * (m / n) ** 0.5 - two[k] * (n / m) ** 0.5) ** 2 / (one[k] + two[k]) for k in one | two)
    free = max(1, len(one | two) - 1)
    return off <= free + 3 * (2 * free) ** 0.5


def is_rare(pages, total, most_names: int):
    """Whether a name has too few of its place's pages for a branch of its own; takes numbers or columns.

    That is less than a hundredth of them, or less than one in ``most_names``
    while the name has fewer than ``most_names`` pages.
    """
    return (pages * 100 < total) | ((pages * most_names < total) & (pages < most_names))


def with_wildcards(rows: list[tuple], most_names: int) -> list[tuple]:
    """Rows (segments, then counts) of one host with a wildcard for the rare names of crowded places, after the row's own segments."""
    out, places = [], [((), rows)]
    while places:
        place, covered = places.pop()
        branches: dict[str, list[tuple]] = {}
        for row in covered:
            if len(row[0]) > len(place):
                branches.setdefault(row[0][len(place)], []).append(row)
            else:
                out.append((place, *row))
        pages = {name: sum(r[1] for r in some) for name, some in branches.items()}
        total, joined = sum(pages.values()), {}
        for name, some in branches.items():
            rare = len(branches) > most_names and is_rare(pages[name], total, most_names)
            joined.setdefault("*" if rare else name, []).extend(some)
        places += [((*place, name), some) for name, some in joined.items()]
    return out


def merged_templates(rows: list[tuple]) -> Iterable[tuple[str, list[tuple]]]:
    """Templates of one host's tree with the rows (segments, then their number of pages) that they cover."""
    places = [("", 0, rows)]
    while places:
        template, level, covered = places.pop()
        branches: dict[str, list[tuple]] = {}
        for row in covered:
            branches.setdefault(row[0][level] if level < len(row[0]) else "", []).append(row)
        if set(branches) == {""} and all(len(row[0]) <= level for row in covered):
            yield template or "/", covered
            continue
        joined: list[tuple[Counter, list[str], list[tuple]]] = []
        for name in sorted(branches, key=lambda b: (-sum(r[-3] for r in branches[b]), b)):
            after = Counter()
            for row in branches[name]:
                after[row[0][level + 1] if level + 1 < len(row[0]) else ""] += row[-3]
            match = next((g for g in joined if set(after) != {""} and alike(g[0], after)), None)
            if match:
                match[0].update(after)
                match[1].append(name)
                match[2].extend(branches[name])
            else:
                joined.append((after, [name], branches[name]))
        for _, names, some in joined:
            own = names[0] if len(names) == 1 else "{" + "|".join(sorted(names)) + "}"
            places.append((f"{template}/{own}", level + 1, some))


def judge_urls(pages: DataFrame, block: Iterable[str], allow: Iterable[str], url_col: str = "url", reject_from: float = 0.9,
               prior_pages: float = 2.0, most_names: int = 20, task_paths: int = 1 << 10) -> DataFrame:
    """Every row with the verdict on its URL.

    Returns ``rest`` (a struct of all columns), ``host``, ``path``, ``rule``
    (null if none fits), ``template``, ``purity`` (the smoothed share of blocked
    pages under the template) and ``verdict``, ``block`` or ``allow``. Templates
    follow the whole path. Rare names of places with more than ``task_paths``
    different paths are joined by Spark, so that a host's tree fits a task.
    A null URL has an empty host and path and is judged with others of that kind.
    """
    decided: Mapping[str, str] = {r: "allow" for r in allow} | {r: "block" for r in block}
    host, path = split_url(F.col(url_col))
    read = pages.select(tables.others(pages).alias("rest"), host.alias("host"), path.alias("path"))
    shape = lambda s: F.when(s.rlike("[0-9]") | (F.length(s) > 40), F.lit("*")).otherwise(s)
    segments = F.split(F.regexp_replace("path", "/+$", ""), "/")
    read = read.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), decided)).withColumn(
        "segments", F.transform(F.slice(segments, F.lit(2), F.size(segments)), shape))
    known = F.col("rule").isin([r for r, verdict in decided.items() if verdict == "block"])
    tree = read.groupBy("host", "segments").agg(F.count("*").alias("pages"), F.count("rule").alias("labelled"),
                                                F.count(F.when(known, 1)).alias("blocked")).withColumn("named", F.col("segments")).checkpoint()
    level = 0
    while True:
        place = F.slice("named", 1, level)
        inner = tree.where(F.size("named") > level).withColumns({"place": place, "name": F.get("named", F.lit(level))})
        names = inner.groupBy("host", "place", "name").agg(F.sum("pages").alias("own"), F.count("*").alias("paths"))
        large = names.groupBy("host", "place").agg(F.sum("own").alias("total"), F.sum("paths").alias("paths"), F.count("*").alias("names"))
        large = large.where(F.col("paths") > task_paths).drop("paths").checkpoint()
        if large.isEmpty():
            break
        rare = names.join(large.where(F.col("names") > most_names), ["host", "place"]).where(is_rare(F.col("own"), F.col("total"), most_names))
        rare = rare.select("host", "place", "name", F.lit(True).alias("rare"))
        tree = tree.withColumns({"place": place, "name": F.coalesce(F.get("named", F.lit(level)), F.lit(""))}).join(rare, ["host", "place", "name"], "left")
        tree = tree.withColumn("named", F.when(F.col("rare") & (F.size("named") > level), F.concat(
            "place", F.array(F.lit("*")), F.slice("named", level + 2, F.size("named")))).otherwise(F.col("named"))).drop("place", "name", "rare").checkpoint()
        level += 1

    def grow(table: pa.Table) -> pa.Table:
        hosts: dict[str, list[tuple]] = {}
        for row in table.select(["host", "named", "pages", "labelled", "blocked"]).to_pylist():
            site, path, *counts = row.values()
            hosts.setdefault(site, []).append((tuple(path), *counts))
        out = []
        for site, rows in hosts.items():
            for template, covered in merged_templates(with_wildcards(rows, most_names)):
                pages, labelled, blocked = (sum(r[k] for r in covered) for k in (-3, -2, -1))
                purity = (blocked + (pages - labelled + prior_pages) / 2) / (pages + prior_pages)
                out += [(site, list(row[1]), template, purity) for row in covered]
        return pa.table(dict(zip(_ARROW_TREES.names, zip(*out, strict=True), strict=True)), schema=_ARROW_TREES)

    sites = tree.groupBy("host", "named").agg(*(F.sum(c).alias(c) for c in ("pages", "labelled", "blocked")))
    grown = sites.groupBy(F.pmod(F.xxhash64("host"), F.lit(1 << 12)).alias("bucket")).applyInArrow(grow, _TREES)
    judged = tree.select("host", "segments", "named").join(grown, ["host", "named"]).drop("named")
    verdict = F.when(F.col("rule").isNotNull(), F.when(known, "block").otherwise("allow")).otherwise(
        F.when(F.col("purity") >= reject_from, "block").otherwise("allow"))
    return read.join(judged, ["host", "segments"], "left").select("rest", "host", "path", "rule", "template", "purity", verdict.alias("verdict"))
