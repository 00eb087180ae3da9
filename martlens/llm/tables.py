"""Reading of input tables and row identity shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlens.session import configure


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a folder; makes this package importable on the executors."""
    configure(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def row_key(id_col: str, text_col: str) -> Column:
    """64 bits that name a row by id and text, so rows repeated in full share one key."""
    return F.xxhash64(F.coalesce(F.col(id_col).cast("string"), F.lit("\0null")), F.col(text_col))


def others(frame: DataFrame, *taken: str) -> Column:
    """All columns but the taken ones as one struct, so that no name can clash."""
    names = [f"`{c}`" for c in frame.columns if c not in taken]
    return F.struct(*names) if names else F.struct(F.lit(None).cast("boolean").alias("_"))
