"""Tables whose content is replaced as a whole.

A table is a folder of data files and a log. Each write puts its rows into new
files, and then adds one small line to the log that names the files the table
now consists of. Readers follow the newest line, so they see the table as it was
before a write or as it is after it; a write that stops half way leaves no line
and so changes nothing. Files of earlier versions stay, for readers that still
use them, until the storage expires them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlens.session import checkpoint_root

_LINE = "number bigint, id string, columns string, parts array<struct<part: string, folder: string>>, note string"
_PART = "_part"


class VersionedTable:
    """One table at ``path``. A single writer at a time; any number of readers."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def latest(self) -> Row | None:
        """The newest line of the log, or ``None`` for a table that was never written."""
        try:
            log = self.spark.read.schema(_LINE).json(f"{self.path}/log")
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err):
                return None
            raise
        whole = log.where(F.col("id").isNotNull())
        return whole.agg(F.max_by(F.struct(*whole.columns), F.struct("number", "id")).alias("line")).first()["line"]

    def read(self) -> DataFrame:
        """The rows of the newest version."""
        line = self.latest()
        if line is None:
            raise FileNotFoundError(f"no table was written to {self.path}")
        return self._rows(line, [part["folder"] for part in line["parts"]])

    def replace(self, frame: DataFrame, part: Column | None = None, note: str | None = None) -> DataFrame:
        """Make the table hold the rows of ``frame`` and nothing else; returns them as written.

        With ``part`` (a short text of letters, digits and dashes per row), rows
        are filed by it, and :meth:`merge` rewrites only the parts it touches.
        """
        return self._publish(self.latest(), frame.schema, self._write(frame, part), note)

    def merge(self, changes: DataFrame, keys: Sequence[str], part: Column, note: str | None = None) -> DataFrame:
        """Put each row of ``changes`` in the place of the rows with its key, or add it.

        ``part`` must be the one that the table was filed by. Only parts that
        hold a changed key, before or after, are read in full and written again.
        No changes make no new version.
        """
        line = self.latest()
        if line is None:
            return self.replace(changes, part, note)
        checkpoint_root(self.spark)
        changes = changes.checkpoint()
        folders = {known["part"]: known["folder"] for known in line["parts"]}
        held = self._rows(line, list(folders.values()))
        named = changes.select(*(F.col(k).alias(f"_{k}") for k in keys))
        same = lambda: [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
        moved = held.select(*keys, part.alias(_PART)).join(named, same(), "left_semi").select(_PART)
        touched = {row[_PART] for row in moved.union(changes.select(part)).distinct().collect()}
        if not touched:
            return held
        kept = self._rows(line, [folders[name] for name in touched if name in folders]).join(named, same(), "left_anti")
        written = self._write(kept.unionByName(changes), part)
        return self._publish(line, held.schema, [(name, folder) for name, folder in folders.items() if name not in touched] + written, note)

    def _write(self, frame: DataFrame, part: Column | None) -> list[tuple[str | None, str]]:
        folder = f"{self.path}/data/{uuid.uuid4().hex}"
        if part is None:
            frame.write.parquet(folder)
            return [(None, folder)]
        filed = frame.withColumn(_PART, part)
        filed.repartition(F.col(_PART), F.pmod(F.xxhash64(*frame.columns), F.lit(8))).write.partitionBy(_PART).parquet(folder)
        try:
            names = self.spark.read.schema(T.StructType([*frame.schema, T.StructField(_PART, T.StringType())])).parquet(folder).select(_PART).distinct()
            return [(row[_PART], f"{folder}/{_PART}={row[_PART]}") for row in names.collect()]
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err):
                return []
            raise

    def _publish(self, before: Row | None, schema: T.StructType, parts: list, note: str | None) -> DataFrame:
        line = (before["number"] + 1 if before else 1, uuid.uuid4().hex, schema.json(), parts, note)
        self.spark.createDataFrame([line], _LINE).coalesce(1).write.mode("append").json(f"{self.path}/log")
        return self._rows(Row("columns")(schema.json()), [folder for _, folder in parts])

    def _rows(self, line: Row, folders: list[str]) -> DataFrame:
        schema = T.StructType.fromJson(json.loads(line["columns"]))
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("recursiveFileLookup", True).parquet(*folders)
