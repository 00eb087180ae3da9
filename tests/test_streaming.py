"""Streaming daily spend: final rows equal the batch job, restarts and replays count once."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from martlens.plans.lifetime import daily_transactions
from martlens.sources.raw import RAW_SCHEMAS
from martlens.sources.versioned import VersionedTable
from martlens.streaming.daily_spend import (compact_daily_spend, read_daily_spend,
                                            start_daily_spend_stream)


def _ts(day: int, hour: int = 12) -> dt.datetime:
    return dt.datetime(2018, 3, day, hour)


def _order(order_id, customer_id, status, ts):
    return (order_id, customer_id, status, ts, None, None, None, None)


# Small built tables. Odd rows: two orders of one person on one day, an order
# whose lines repeat as copies, a late order for an early day that arrives in
# the last file, a canceled order, an order without purchase time, an order
# without lines, and a customer id with no customer row.
ORDER_FILES = [
    [_order("o1", "c1", "delivered", _ts(1)), _order("o2", "c2", "delivered", _ts(1, 23)),
     _order("o3", "c3", "canceled", _ts(2))],
    [_order("o4", "c4", "delivered", _ts(2, 0)), _order("o5", "c5", "delivered", None),
     _order("o6", "c6", "delivered", _ts(3))],
    [_order("o7", "c7", "delivered", _ts(4)), _order("o8", "c404", "delivered", _ts(4))],
    [_order("o9", "c9", "delivered", _ts(1, 8))],
]
ITEMS = [("o1", 1, "p", "s", None, 10.0, 1.0), ("o2", 1, "p", "s", None, 5.5, 1.0),
         ("o2", 2, "p", "s", None, 4.5, 1.0), ("o2", 2, "p", "s", None, 4.5, 1.0),
         ("o3", 1, "p", "s", None, 99.0, 1.0), ("o4", 1, "p", "s", None, 7.0, 0.0),
         ("o5", 1, "p", "s", None, 3.0, 0.0), ("o7", 1, "p", "s", None, 2.0, 0.0),
         ("o8", 1, "p", "s", None, 8.0, 0.0), ("o9", 1, "p", "s", None, 1.25, 0.0)]
CUSTOMERS = [("c1", "alice", "01000", "x", "SP"), ("c2", "bob", "01000", "x", "SP"),
             ("c3", "carol", "01000", "x", "SP"), ("c4", "alice", "01000", "x", "SP"),
             ("c5", "dan", "01000", "x", "SP"), ("c6", "erin", "01000", "x", "SP"),
             ("c7", "bob", "01000", "x", "SP"), ("c9", "alice", "01000", "x", "SP")]


def _rows(frame):
    return sorted((r.customer_unique_id, r.order_date, round(r.order_value, 9))
                  for r in frame.collect())


def _land(spark, landing, index):
    frame = spark.createDataFrame(ORDER_FILES[index], RAW_SCHEMAS["shop_orders"])
    frame.coalesce(1).write.parquet(os.path.join(landing, f"file-{index:03d}"))


def test_stream_equals_batch_across_restart_and_replay(spark, tmp_path):
    items = spark.createDataFrame(ITEMS, RAW_SCHEMAS["order_items"])
    customers = spark.createDataFrame(CUSTOMERS, RAW_SCHEMAS["shop_customers"])
    landing, table, progress = (str(tmp_path / n) for n in ("landing", "table", "progress"))

    for index in (0, 1):
        _land(spark, landing, index)
    start_daily_spend_stream(spark, landing, items, customers, table, progress).awaitTermination()
    assert {r.customer_unique_id for r in read_daily_spend(spark, table).collect()} == \
        {"alice", "bob"}

    for index in (2, 3):
        _land(spark, landing, index)
    start_daily_spend_stream(spark, landing, items, customers, table, progress).awaitTermination()

    orders = spark.createDataFrame([r for f in ORDER_FILES for r in f], RAW_SCHEMAS["shop_orders"])
    expected = _rows(daily_transactions(orders, customers, items))
    assert _rows(read_daily_spend(spark, table)) == expected
    assert ("alice", dt.date(2018, 3, 1), 11.25) in expected
    assert ("bob", dt.date(2018, 3, 1), 14.5) in expected

    # Forget the last commit, as after a crash between the write and the commit:
    # the restart replays that batch under the same id and must not count it twice.
    commits = os.path.join(progress, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    start_daily_spend_stream(spark, landing, items, customers, table, progress).awaitTermination()
    assert _rows(read_daily_spend(spark, table)) == expected


def test_compaction_at_any_point_changes_no_row(spark, tmp_path, monkeypatch):
    items = spark.createDataFrame(ITEMS, RAW_SCHEMAS["order_items"])
    customers = spark.createDataFrame(CUSTOMERS, RAW_SCHEMAS["shop_customers"])
    landing, table, progress, snapshot = (str(tmp_path / n) for n in ("landing", "table", "progress", "snapshot"))

    def run():
        query = start_daily_spend_stream(spark, landing, items, customers, table, progress)
        query.awaitTermination()
        return query.lastProgress["batchId"]

    for index in (0, 1):
        _land(spark, landing, index)
    last = run()
    before = _rows(read_daily_spend(spark, table))
    open_reader = read_daily_spend(spark, table, snapshot)

    with monkeypatch.context() as stopped:       # a stop between writing the rows and swapping them in
        stopped.setattr(VersionedTable, "_publish", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            compact_daily_spend(spark, table, snapshot, last)
    assert _rows(read_daily_spend(spark, table, snapshot)) == before

    assert compact_daily_spend(spark, table, snapshot) == last - 1
    assert compact_daily_spend(spark, table, snapshot, last) == last == compact_daily_spend(spark, table, snapshot, last)
    assert _rows(open_reader) == _rows(read_daily_spend(spark, table, snapshot)) == before
    for file in (tmp_path / "table").glob("batch_id=*/*.parquet"):
        file.write_bytes(b"unreadable")          # deliberately broken: folded batches are not opened again
    assert _rows(read_daily_spend(spark, table, snapshot)) == before

    for index in (2, 3):                         # file 3 adds a late order to a day in the snapshot
        _land(spark, landing, index)
    last = run()
    orders = spark.createDataFrame([r for f in ORDER_FILES for r in f], RAW_SCHEMAS["shop_orders"])
    expected = _rows(daily_transactions(orders, customers, items))
    assert _rows(read_daily_spend(spark, table, snapshot)) == expected
    compact_daily_spend(spark, table, snapshot, last)
    assert _rows(read_daily_spend(spark, table, snapshot)) == expected
