"""Stable assignment of records to weighted shards by rendezvous hashing.

Each record key draws one number per shard from a hash of both, and goes to the
shard with the lowest draw after division by the shard's weight. A shard's
draws depend on nothing but the key and the shard's number, so a new shard only
takes records into itself, in proportion to its weight, and moves none between
the others.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlens.llm import tables


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """Number of the shard that wins the key; a share of ``weight / sum(weights)`` of all keys goes to each."""
    def draw(shard: int, weight: float) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11)
        return F.struct((-F.log((bits + F.lit(0.5)) / F.lit(float(1 << 53))) / F.lit(float(weight))).alias("draw"),
                        F.lit(shard).alias("shard"))

    draws = [draw(shard, weight) for shard, weight in enumerate(weights) if weight > 0]
    if not draws:
        raise ValueError("no shard has a positive weight")
    return (F.least(*draws) if len(draws) > 1 else draws[0])["shard"]


def assign_shards(records: DataFrame, key_col: str, weights: Sequence[float]) -> DataFrame:
    """Every row with its shard and its place in that shard.

    Returns ``rest`` (a struct of all columns), ``shard`` and ``slot``, which
    counts the rows of each shard from 0 without gaps. Rows with equal keys
    share a shard; null keys count as equal. Places are dealt by counting rows
    per partition of a written copy, so no shard has to fit in one task.
    """
    placed = records.select(tables.others(records).alias("rest"),
                            rendezvous_shard(F.col(f"`{key_col}`"), weights).alias("shard"))
    placed = placed.withColumn("part", F.spark_partition_id()).checkpoint()
    counts = placed.groupBy("part", "shard").count().toArrow()
    parts, shards = counts["part"].to_numpy(), counts["shard"].to_numpy()
    table = np.zeros((int(parts.max()) + 2 if len(parts) else 1, len(weights)), np.int64)
    table[parts + 1, shards] = counts["count"].to_numpy()
    starts = placed.sparkSession.sparkContext.broadcast(np.cumsum(table, axis=0))

    def number(batches):
        upcoming = None
        for batch in batches:
            if not len(batch):
                continue
            if upcoming is None:
                upcoming = starts.value[batch.column(2)[0].as_py()].copy()
            shard = batch.column(1).to_numpy()
            by = np.argsort(shard, kind="stable")
            sizes = np.bincount(shard, minlength=len(upcoming))
            slot = np.empty(len(shard), np.int64)
            slot[by] = np.arange(len(by)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(upcoming, sizes)
            upcoming += sizes
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(slot)], names=["rest", "shard", "slot"])

    return placed.mapInArrow(number, f"rest {placed.schema['rest'].dataType.simpleString()}, shard int, slot long")


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write the rows of each shard as Parquet under ``shard=N`` of a new folder."""
    sharded.select("rest.*", F.col("shard"), F.col("slot")).write.partitionBy("shard").parquet(folder)
