"""Distributed descriptive statistics and rank tests.

Everything is an aggregation over the rows; only test statistics (a handful
of rows) meet the NumPy tail functions, inside a vectorised UDF.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlens.functions import special
from martlens.operators.ranking import exact_quantiles, mid_ranks


def _chi2_tail_batch(stat: pd.Series, dof: pd.Series) -> pd.Series:
    return pd.Series([special.chi2_sf(None if pd.isna(s) else float(s),
                                      None if pd.isna(d) else float(d))
                      for s, d in zip(stat, dof)], dtype="float64")


def _t_tail_batch(t: pd.Series, dof: pd.Series) -> pd.Series:
    return pd.Series([special.t_two_sided(None if pd.isna(s) else float(s),
                                          None if pd.isna(d) else float(d))
                      for s, d in zip(t, dof)], dtype="float64")


def chi2_tail(stat, dof):
    """Column: upper chi-square tail of ``stat`` at ``dof`` degrees of freedom."""
    return F.pandas_udf(_chi2_tail_batch, "double")(stat, dof)


def t_tail_two_sided(t, dof):
    """Column: two-sided Student t p-value of ``t`` at ``dof`` degrees of freedom."""
    return F.pandas_udf(_t_tail_batch, "double")(t, dof)


def to_long(frame: DataFrame, columns: Sequence[str], name: str = "column_name",
            value: str = "v", keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot numeric columns to (name, value) rows as doubles."""
    stacked = ", ".join(f"'{c}', CAST(`{c}` AS DOUBLE)" for c in columns)
    return frame.select(*keep, F.expr(f"stack({len(columns)}, {stacked}) as ({name}, {value})"))


def describe(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, mean, sample std, min, exact quartiles, max per column."""
    long = to_long(frame, columns)
    moments = long.groupBy("column_name").agg(
        F.count("v").cast("long").alias("n"), F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("std"), F.min("v").alias("min"), F.max("v").alias("max"))
    quart = exact_quantiles(long, "v", [0.25, 0.5, 0.75], ["column_name"],
                            ["p25", "p50", "p75"])
    return moments.join(quart, "column_name", "left").select(
        "column_name", "n", "mean", "std", "min", "p25", "p50", "p75", "max")


def skewness(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Bias-adjusted sample skewness g1 * sqrt(n(n-1)) / (n-2) per column."""
    long = to_long(frame, columns)
    agg = long.groupBy("column_name").agg(
        F.count("v").alias("n"), F.skewness("v").alias("g1"),
        (F.min("v") < F.max("v")).alias("varies"))
    n = F.col("n").cast("double")
    return agg.select("column_name", F.when((F.col("n") >= 3) & F.col("varies"),
                                            F.col("g1") * F.sqrt(n * (n - 1)) / (n - 2))
                      .cast("double").alias("skewness"))


def correlation_matrix(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair, from one aggregation."""
    pairs = [(a, b) for a in columns for b in columns]
    agg = frame.agg(*[F.corr(a, b).alias(f"c{i}") for i, (a, b) in enumerate(pairs)])
    stacked = ", ".join(f"'{a}', '{b}', c{i}" for i, (a, b) in enumerate(pairs))
    out = agg.select(F.expr(f"stack({len(pairs)}, {stacked}) as (col_a, col_b, corr)"))
    return out.select("col_a", "col_b",
                      F.when(F.isnan("corr"), None).otherwise(F.col("corr")).alias("corr"))


def kruskal_wallis(frame: DataFrame, group: str, columns: Sequence[str],
                   alpha: float = 0.05, name: str = "feature") -> DataFrame:
    """Tie-corrected Kruskal-Wallis H per column across the groups of ``group``.

    Ranks come from the distinct values (mid-ranks), rank sums per group from
    (group, value) counts, so no row-level sort is needed beyond the values.
    """
    long = to_long(frame.where(F.col(group).isNotNull()), columns, name, "v", keep=[group]) \
        .where(F.col("v").isNotNull())
    ranks = mid_ranks(long, "v", [name])
    cells = long.groupBy(name, group, "v").agg(F.count(F.lit(1)).alias("cnt"))
    per_group = (cells.join(ranks, [name, "v"])
                 .groupBy(name, group).agg(F.sum(F.col("cnt") * F.col("rank")).alias("r"),
                                           F.sum("cnt").alias("ng")))
    per_col = per_group.groupBy(name).agg(
        F.sum(F.col("r") * F.col("r") / F.col("ng")).alias("s"),
        F.sum("ng").cast("double").alias("n"), F.count(F.lit(1)).alias("k"))
    ties = ranks.groupBy(name).agg(
        F.sum(F.pow(F.col("ties").cast("double"), 3) - F.col("ties")).alias("t"))
    stat = per_col.join(ties, name)
    n = F.col("n")
    h0 = 12.0 / (n * (n + 1)) * F.col("s") - 3 * (n + 1)
    corr = 1 - F.col("t") / (F.pow(n, 3) - n)
    out = stat.select(name, F.when(corr > 0, h0 / corr).alias("h"),
                      (F.col("k") - 1).cast("int").alias("dof"))
    out = out.withColumn("p_value", F.when(F.col("h").isNotNull(),
                                           chi2_tail(F.col("h"), F.col("dof"))))
    return out.withColumn("significant",
                          F.when(F.col("p_value") < alpha, "YES").otherwise("NO"))


def spearman(frame: DataFrame, a: str, b: str) -> DataFrame:
    """Spearman rho (Pearson of mid-ranks), two-sided t p-value and n."""
    rows = frame.where(F.col(a).isNotNull() & F.col(b).isNotNull()).select(a, b)
    ra = mid_ranks(rows, a, rank="ra").select(a, "ra")
    rb = mid_ranks(rows, b, rank="rb").select(b, "rb")
    ranked = rows.join(ra, a).join(rb, b)
    agg = ranked.agg(F.corr("ra", "rb").alias("rho"), F.count(F.lit(1)).alias("n"))
    n = F.col("n").cast("double")
    t = F.col("rho") * F.sqrt((n - 2) / (1 - F.col("rho") * F.col("rho")))
    return agg.select(
        F.col("rho"), F.col("n").cast("long").alias("n"),
        F.when(F.col("rho").isNotNull() & (F.col("n") > 2),
               t_tail_two_sided(F.when(F.abs(F.col("rho")) < 1, t)
                                .otherwise(F.lit(float("inf"))), n - 2)).alias("p_value"))


def adjusted_rand_index(frame: DataFrame, a: str, b: str) -> DataFrame:
    """Adjusted Rand index of two labelings from their contingency table."""
    cells = frame.groupBy(a, b).agg(F.count(F.lit(1)).cast("double").alias("nij"))

    def pairs(c):
        return c * (c - 1) / 2.0

    s_ij = cells.agg(F.sum(pairs(F.col("nij"))).alias("sij"), F.sum("nij").alias("n"))
    s_a = cells.groupBy(a).agg(F.sum("nij").alias("x")).agg(F.sum(pairs(F.col("x"))).alias("sa"))
    s_b = cells.groupBy(b).agg(F.sum("nij").alias("x")).agg(F.sum(pairs(F.col("x"))).alias("sb"))
    one = s_ij.crossJoin(s_a).crossJoin(s_b)
    expected = F.col("sa") * F.col("sb") / pairs(F.col("n"))
    top = 0.5 * (F.col("sa") + F.col("sb"))
    return one.select(F.when(top != expected, (F.col("sij") - expected) / (top - expected))
                      .otherwise(F.lit(1.0)).alias("ari"), F.col("n").cast("long").alias("n"))


def value_counts(frame: DataFrame, column: str, k: int | None = None) -> DataFrame:
    """Count and percent per non-null value (as text); optionally the top k."""
    rows = frame.where(F.col(column).isNotNull())
    counts = rows.groupBy(F.col(column).cast("string").alias("value")).agg(
        F.count(F.lit(1)).cast("long").alias("count"))
    total = rows.agg(F.count(F.lit(1)).alias("__total"))
    out = counts.crossJoin(F.broadcast(total)).select(
        "value", "count", (F.col("count") * 100.0 / F.col("__total")).alias("pct"))
    if k is not None:
        out = out.orderBy(F.desc("count"), F.asc("value")).limit(k)
    return out


def histogram(frame: DataFrame, column: str, bins: int) -> DataFrame:
    """Equal-width bins over [min, max] of the non-null values, empty bins kept.

    The maximum falls in the last bin; with min = max there is one bin.
    """
    spark = frame.sparkSession
    values = frame.where(F.col(column).isNotNull()).select(F.col(column).cast("double").alias("v"))
    bounds = values.agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    nbins = F.when(F.col("hi") > F.col("lo"), F.lit(bins)).otherwise(F.lit(1))
    width = (F.col("hi") - F.col("lo")) / nbins
    binned = values.crossJoin(F.broadcast(bounds)).select(
        F.when(F.col("hi") > F.col("lo"),
               F.least(F.floor((F.col("v") - F.col("lo")) / width).cast("int") + 1, nbins))
        .otherwise(F.lit(1)).alias("bin"))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).cast("long").alias("count"))
    grid = (spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
            .crossJoin(F.broadcast(bounds.where(F.col("lo").isNotNull())))
            .where(F.col("bin") <= nbins))
    return (grid.join(counts, "bin", "left").select(
        "bin", (F.col("lo") + (F.col("bin") - 1) * width).alias("bin_lo"),
        F.when(F.col("bin") == nbins, F.col("hi"))
        .otherwise(F.col("lo") + F.col("bin") * width).alias("bin_hi"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count")))
