"""Streaming jobs give the batch results, however the input is cut into batches and restarts."""

from __future__ import annotations

import time
import datetime
import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from logweave.plans import order_numbers
from logweave.sources.topics import ENVELOPE_SCHEMA, distinct_records
from logweave.streaming import jobs, runner

T0 = dt.datetime(2025, 3, 1)


def _records(n_keys=4, per_key=30, seed=7):
    """Counter and order records in offset order per partition, with repeats, nulls and bad values."""
    rnd = random.Random(seed)
    rows, offsets = [], {}
    for i in range(n_keys * per_key):
        key = f"k{rnd.randrange(n_keys)}" if rnd.random() > 0.05 else None
        part = (sum(map(ord, key)) % 3) if key else rnd.randrange(3)
        for topic in ("counters", "orders-basic"):
            off = offsets.get((topic, part), 0)
            offsets[(topic, part)] = off + rnd.choice([1, 1, 2])
            if topic == "counters":
                value = rnd.choice([json.dumps({"count": rnd.randrange(-5, 50)}), '{"count":"3"}', "bad", None])
            else:
                value = rnd.choice([f"orderNumber-{rnd.randrange(500, 3000)}", "bogus-1", None])
            row = (topic, part, off, T0 + dt.timedelta(seconds=i), None if key is None else key.encode(),
                   None if value is None else value.encode())
            rows.append(row)
            if rnd.random() < 0.05:
                rows.append(row)
    return rows


def _write_in_files(spark, rows, folder, files):
    """Write the log as several files, each holding the next offsets of every partition."""
    chunk = (len(rows) + files - 1) // files
    for i in range(files):
        part = rows[i * chunk:(i + 1) * chunk]
        if part:
            spark.createDataFrame(part, ENVELOPE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


class Arrivals:
    """A log folder filled in two rounds: the second round arrives after a first run has stopped."""

    def __init__(self, spark, folder, rows):
        self.spark, self.folder, self.rows = spark, folder, rows
        half = len(rows) // 2
        _write_in_files(spark, rows[:half], folder, 2)
        self.rest = rows[half:]

    def arrive(self):
        _write_in_files(self.spark, self.rest, self.folder, 2)


@pytest.fixture()
def log_files(spark, scratch):
    rows = _records()
    arrivals = Arrivals(spark, f"{scratch}/log", rows)
    return arrivals, spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def _same(a, b):
    def rows(df):
        return sorted(repr(tuple(bytes(v) if isinstance(v, bytearray) else v for v in r)) for r in df.collect())
    return rows(a) == rows(b.select(*a.columns))


def test_materialized_table_matches_batch_table(spark, scratch, log_files):
    arrivals, batch = log_files
    folder, cp, out = arrivals.folder, f"{scratch}/cp", f"{scratch}/out"
    jobs.order_number_materialized(spark, folder, cp, out, max_files_per_trigger=1)
    arrivals.arrive()
    jobs.order_number_materialized(spark, folder, cp, out, max_files_per_trigger=1)
    got = jobs.materialized_table(spark, out).select("key", "order_number", "partition", "offset", "timestamp")
    want = order_numbers.order_number_table(batch.filter(F.col("topic") == "orders-basic"))
    assert _same(got, want)


def test_subscribe_delivers_each_record_once(spark, scratch, log_files):
    arrivals, batch = log_files
    folder, cp, out = arrivals.folder, f"{scratch}/cp", f"{scratch}/out"
    jobs.topic_subscribe(spark, folder, cp, out, topics=["counters", "orders-basic"], max_files_per_trigger=1)
    arrivals.arrive()
    jobs.topic_subscribe(spark, folder, cp, out, topics=["counters", "orders-basic"], max_files_per_trigger=1)
    got = runner.read_batches(spark, out)
    assert _same(got.select(*batch.columns), distinct_records(batch))


def test_records_delivered_again_are_dropped_and_written_in_order(spark, scratch):
    folder = _counter_folder(spark, scratch, [[(4, 40), (2, 20), (4, 40)], [(3, 30), (2, 20)]])
    out = f"{scratch}/out"
    jobs.topic_subscribe(spark, runner.table_files(folder, "topic_log"), f"{scratch}/cp", out, max_files_per_trigger=1)
    batches = [[r.offset for r in spark.read.parquet(f"{out}/batch_id={i}").collect()] for i in (0, 1)]
    assert batches == [[2, 4], [3]]


def _counter_folder(spark, scratch, batches):
    """A stored topic table that is a folder, with one part file for each list of (offset, count)."""
    folder = f"{scratch}/tables"
    rows = [[("counters", 0, o, datetime.datetime(2025, 3, 1), b"k", b'{"count":%d}' % n) for o, n in batch] for batch in batches]
    for part in rows:
        spark.createDataFrame(part, ENVELOPE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/topic_log.parquet")
        time.sleep(1.1)  # Files are taken up by their time stamps, which may count whole seconds.
    return folder


def test_lower_offsets_in_a_later_batch_correct_the_sums(spark, scratch):
    folder = _counter_folder(spark, scratch, [[(4, 40), (5, 50)], [(1, 1), (2, 2), (5, 50)], [(6, 60)]])
    out = f"{scratch}/out"
    jobs.running_count_stream(spark, runner.table_files(folder, "topic_log"), f"{scratch}/cp", out, max_files_per_trigger=1)
    sums = {r.offset: r.running_sum for r in jobs.running_count_rows(spark, out).collect()}
    assert sums == {1: 1, 2: 3, 4: 43, 5: 93, 6: 153}


def test_streams_read_tables_stored_as_folders(spark, scratch):
    folder = _counter_folder(spark, scratch, [[(1, 1), (2, 2)], [(3, 3)]])
    assert jobs.run_topic_subscribe(spark, folder).count() == 3
    assert [tuple(r) for r in jobs.run_counter_totals_stream(spark, folder).collect()] == [("k", 6, 3)]
