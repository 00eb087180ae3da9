"""Global order statistics without a single-partition window.

``Window.orderBy`` with no partition key moves every row into one task. These
helpers instead range-partition the rows on the full sort key (ties split by
the remaining sort columns, so a hot value spreads over several partitions),
freeze that layout with a reliable checkpoint, and turn per-partition counts
into offsets. Positions, running sums and exact quantiles then come from a
small per-partition table joined back to the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlens.session import checkpoint_root


def _partitions(frame: DataFrame) -> int:
    conf = frame.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")
    return max(1, int(conf))


def _join_offsets(rows: DataFrame, small: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Join per-(group, partition) offsets back to the rows (small side renamed)."""
    renamed = small.withColumnRenamed("_pid", "_pid_s")
    for g in group_cols:
        renamed = renamed.withColumnRenamed(g, f"_g_{g}")
    cond = F.col("_pid") == F.col("_pid_s")
    for g in group_cols:
        cond = cond & F.col(g).eqNullSafe(F.col(f"_g_{g}"))
    return rows.join(renamed, cond)


def sorted_frozen(frame: DataFrame, order: Sequence[Column], group_cols: Sequence[str] = (),
                  partitions: int | None = None) -> DataFrame:
    """Rows range-partitioned and sorted by (group, order), written to the checkpoint.

    Adds ``_pid`` (partition) and ``_mid`` (increasing within the partition in
    sort order). The checkpoint fixes both, so reruns after a lost executor
    read the same layout.
    """
    checkpoint_root(frame.sparkSession)
    keys = [F.col(g).asc_nulls_last() for g in group_cols] + list(order)
    n = partitions or _partitions(frame)
    laid = (frame.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
            .withColumn("_pid", F.spark_partition_id())
            .withColumn("_mid", F.monotonically_increasing_id()))
    return laid.checkpoint(eager=True)


def _partition_offsets(frozen: DataFrame, group_cols: Sequence[str],
                       sums: Sequence[str] = ()) -> DataFrame:
    """Per (group, partition): first ``_mid``, row count and sums, plus what precedes."""
    stats = frozen.groupBy(*group_cols, "_pid").agg(
        F.min("_mid").alias("_m0"), F.count(F.lit(1)).alias("_c"),
        *[F.sum(s).alias(f"_s_{s}") for s in sums])
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group_cols)
    stats = stats.withColumn("_before", F.coalesce(F.sum("_c").over(before), F.lit(0))) \
                 .withColumn("_n", F.sum("_c").over(whole))
    for s in sums:
        stats = stats.withColumn(f"_b_{s}", F.coalesce(F.sum(f"_s_{s}").over(before), F.lit(0)))
        stats = stats.withColumn(f"_t_{s}", F.sum(f"_s_{s}").over(whole))
    return stats


def with_positions(frame: DataFrame, order: Sequence[Column], group_cols: Sequence[str] = (),
                   pos: str = "pos", count: str = "group_n") -> DataFrame:
    """Add 1-based ``pos`` in the total order within each group and the group size.

    ``order`` must be a total order (end it with a unique column) for positions
    to be reproducible; ties otherwise go in layout order.
    """
    frozen = sorted_frozen(frame, order, group_cols)
    stats = _partition_offsets(frozen, group_cols)
    joined = _join_offsets(frozen, stats.select(*group_cols, "_pid", "_m0", "_before", "_n"),
                           group_cols)
    return joined.select(
        *frame.columns,
        (F.col("_before") + (F.col("_mid") - F.col("_m0")) + 1).cast("long").alias(pos),
        F.col("_n").cast("long").alias(count))


def with_running_sums(frame: DataFrame, order: Sequence[Column], sums: Sequence[str],
                      group_cols: Sequence[str] = (), pos: str = "pos",
                      count: str = "group_n") -> DataFrame:
    """Add ``pos``, group size, and for each column s: ``cum_<s>`` and ``total_<s>``.

    The running sum inside a partition is a window over that partition alone;
    the sums of earlier partitions come from the small offsets table.
    """
    frozen = sorted_frozen(frame, order, group_cols)
    stats = _partition_offsets(frozen, group_cols, sums)
    inner = Window.partitionBy(*group_cols, "_pid").orderBy("_mid").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = frozen
    for s in sums:
        local = local.withColumn(f"_l_{s}", F.sum(s).over(inner))
    keep = [*group_cols, "_pid", "_m0", "_before", "_n",
            *[f"_b_{s}" for s in sums], *[f"_t_{s}" for s in sums]]
    joined = _join_offsets(local, stats.select(*keep), group_cols)
    cols = [F.col(c) for c in frame.columns]
    cols.append((F.col("_before") + (F.col("_mid") - F.col("_m0")) + 1).cast("long").alias(pos))
    cols.append(F.col("_n").cast("long").alias(count))
    for s in sums:
        cols.append((F.col(f"_b_{s}") + F.col(f"_l_{s}")).alias(f"cum_{s}"))
        cols.append(F.col(f"_t_{s}").alias(f"total_{s}"))
    return joined.select(*cols)


def exact_quantiles(frame: DataFrame, value: str, probs: Sequence[float],
                    group_cols: Sequence[str] = (), names: Sequence[str] | None = None
                    ) -> DataFrame:
    """Linear-interpolated quantiles at position p*(n-1), per group; nulls ignored.

    Exact at any scale: equal values are counted first, so a value that most rows
    share is one row when the distinct values are ranked; then only the two
    order statistics around each quantile position are kept and interpolated.
    """
    names = list(names or [f"q{i}" for i in range(len(probs))])
    base = frame.where(F.col(value).isNotNull()).select(*group_cols, value)
    counts = base.groupBy(*group_cols, value).agg(F.count(F.lit(1)).alias("_w"))
    ranked = with_running_sums(counts, [F.col(value).asc()], ["_w"], group_cols, pos="_pos", count="_k")
    size, last = F.col("total__w"), F.col("cum__w")
    holds = lambda at: (at > last - F.col("_w")) & (at <= last)
    picks = []
    for p, name in zip(probs, names):
        h = F.lit(float(p)) * (size - 1)
        lo, hi = F.floor(h) + 1, F.ceil(h) + 1
        picks += [F.max(F.when(holds(lo), F.col(value))).alias(f"_lo_{name}"),
                  F.max(F.when(holds(hi), F.col(value))).alias(f"_hi_{name}"),
                  F.first(h - F.floor(h)).alias(f"_fr_{name}")]
    agg = ranked.groupBy(*group_cols).agg(*picks)
    return agg.select(*group_cols, *[
        (F.col(f"_lo_{n}") + F.col(f"_fr_{n}") * (F.col(f"_hi_{n}") - F.col(f"_lo_{n}")))
        .cast("double").alias(n) for n in names])


def mid_ranks(frame: DataFrame, value: str, group_cols: Sequence[str] = (),
              rank: str = "rank") -> DataFrame:
    """Distinct values with their tie count and mid-rank (average rank of the ties).

    Works on the distinct values only: a value repeated a million times is one
    row here.
    """
    counts = (frame.where(F.col(value).isNotNull()).groupBy(*group_cols, value)
              .agg(F.count(F.lit(1)).alias("ties")))
    run = with_running_sums(counts, [F.col(value).asc()], ["ties"], group_cols,
                            pos="_p", count="_k")
    return run.select(*group_cols, value, "ties",
                      (F.col("cum_ties") - F.col("ties") + (F.col("ties") + 1) / 2.0)
                      .cast("double").alias(rank))
