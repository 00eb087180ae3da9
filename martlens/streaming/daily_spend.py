"""Incremental per-person daily spend over an order stream.

Orders arrive as files in a landing folder; order lines and customers are
tables at rest. Each micro-batch of orders is joined to the per-order line
totals and to the person of each customer id, aggregated to (person, purchase
day) partial sums, and appended to the spend table under its batch id.

Why a log of partial sums and not a running state:

* Sums are additive, so no state store is needed and nothing has to be kept
  in memory between batches. A late order (however late) is a partial sum for
  its own purchase day, added whenever it arrives; no watermark drops it.
* Each batch writes only its own rows, into the partition ``batch_id=<id>``,
  with dynamic partition overwrite. A batch that is replayed after a failure
  (Structured Streaming replays the last uncommitted batch with the same id
  and the same files) replaces its own partition, so nothing is counted twice.
* Readers fold the log with one ``groupBy`` (a map-side partial sum, then
  one shuffle on the key), so the read cost grows with the rows written, not
  with the number of batches times the table size.
* ``compact_daily_spend`` folds finished batches into one snapshot. The snapshot
  is a versioned table whose newest version says up to which batch it reaches,
  so a reader takes either the old snapshot and the batches after it, or the new
  one and the batches after that. Folded batches are not scanned again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martlens.functions.columns import utc_date
from martlens.session import checkpoint_root
from martlens.sources.raw import RAW_SCHEMAS
from martlens.sources.versioned import VersionedTable

PERSON = "customer_unique_id"
KEY = (PERSON, "order_date")
LOG_SCHEMA = f"{PERSON} string, order_date date, order_value double, batch_id bigint"


def order_line_totals(items: DataFrame) -> DataFrame:
    """Summed line price per order: the static side of every micro-batch join.

    Aggregated once per stream start and checkpointed to the shared checkpoint
    folder, so a batch joins against one row per order instead of rescanning
    and re-aggregating every line.
    """
    totals = items.groupBy("order_id").agg(F.sum("price").alias("order_lines_value"))
    return totals.checkpoint(eager=True)


def daily_spend_delta(orders: DataFrame, line_totals: DataFrame,
                      customers: DataFrame) -> DataFrame:
    """Partial (person, purchase day) spend of one batch of delivered orders."""
    delivered = (orders.where((F.col("order_status") == "delivered")
                              & F.col("order_purchase_timestamp").isNotNull())
                 .select("order_id", "customer_id", "order_purchase_timestamp"))
    rows = (delivered.join(line_totals, "order_id")
            .join(customers.select("customer_id", PERSON), "customer_id"))
    return rows.groupBy(PERSON, utc_date("order_purchase_timestamp").alias("order_date")).agg(
        F.sum("order_lines_value").alias("order_value"))


def _append_batch(table_dir: str, line_totals: DataFrame, customers: DataFrame):
    def write(batch: DataFrame, batch_id: int) -> None:
        delta = daily_spend_delta(batch, line_totals, customers)
        (delta.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(table_dir))
    return write


def start_daily_spend_stream(spark: SparkSession, landing_dir: str, items: DataFrame,
                             customers: DataFrame, table_dir: str, checkpoint_dir: str,
                             files_per_batch: int = 1,
                             available_now: bool = True) -> StreamingQuery:
    """Start the stream from ``landing_dir`` (Parquet files of raw orders, any depth).

    ``checkpoint_dir`` keeps the stream's progress; restarting with the same
    folder resumes after the last committed batch. With ``available_now`` the
    query consumes what has landed, in file order and ``files_per_batch`` files
    per batch, then stops; otherwise it keeps polling the folder.
    """
    checkpoint_root(spark)
    orders = (spark.readStream.schema(RAW_SCHEMAS["shop_orders"])
              .option("maxFilesPerTrigger", files_per_batch)
              .option("recursiveFileLookup", "true")
              .parquet(landing_dir))
    writer = (orders.writeStream
              .foreachBatch(_append_batch(table_dir, order_line_totals(items), customers))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime="1 minute")
    return writer.start()


def _open_log(spark: SparkSession, table_dir: str, snapshot_dir: str | None) -> tuple[DataFrame | None, DataFrame, int]:
    """The snapshot, the batches after it, and the last batch that the snapshot holds (-1: none)."""
    batches = spark.read.schema(LOG_SCHEMA).parquet(table_dir)
    snapshot = VersionedTable(spark, snapshot_dir) if snapshot_dir else None
    line = snapshot.latest() if snapshot else None
    if line is None:
        return None, batches, -1
    through = int(line["note"])
    return snapshot.read(), batches.where(F.col("batch_id") > through), through


def _fold(snapshot: DataFrame | None, batches: DataFrame) -> DataFrame:
    rows = batches.select(*KEY, "order_value")
    return (rows if snapshot is None else rows.unionByName(snapshot)).groupBy(*KEY).agg(
        F.sum("order_value").alias("order_value"))


def read_daily_spend(spark: SparkSession, table_dir: str, snapshot_dir: str | None = None) -> DataFrame:
    """Current spend per (person, purchase day): the snapshot, if any, and the later batches folded by key."""
    snapshot, batches, _ = _open_log(spark, table_dir, snapshot_dir)
    return _fold(snapshot, batches)


def compact_daily_spend(spark: SparkSession, table_dir: str, snapshot_dir: str, through: int | None = None) -> int:
    """Fold the batches up to ``through`` into the snapshot; returns the last batch it then holds.

    A batch must be committed before it is folded. The stream writes a batch only
    after it has committed the one before, so by default all but the newest are
    taken; pass the last batch id of a stream that has stopped to take them all.
    Each batch is folded once, however often this runs. A run that stops half way
    leaves the old snapshot in place.
    """
    snapshot, batches, held = _open_log(spark, table_dir, snapshot_dir)
    newest = batches.agg(F.max("batch_id")).first()[0]
    if newest is None:
        return held
    last = newest - 1 if through is None else min(through, newest)
    if last <= held:
        return held
    VersionedTable(spark, snapshot_dir).replace(_fold(snapshot, batches.where(F.col("batch_id") <= last)), note=str(last))
    return last
