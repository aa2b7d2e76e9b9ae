"""Writing jobs: reruns add nothing, later batches continue offsets, consumers continue where they stopped."""

from __future__ import annotations

import datetime as dt
import json
import struct

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from logweave.functions import serde
from logweave.functions.avro import decode_body
from logweave.operators import tables
from logweave.plans import log_admin
from logweave.sources import sinks, topics
from logweave.sources.topics import ENVELOPE_SCHEMA

T0 = dt.datetime(2025, 3, 1)
COMMITS = "group_id string, topic string, partition int, next_offset long, committed_at timestamp"


def _log(spark, numbers, topic="orders-basic"):
    rows = [(topic, i % 2, i, T0 + dt.timedelta(seconds=i), None if i % 3 == 0 else b"k%d" % (i % 5),
             b"orderNumber-%d" % (2000 + i)) for i in numbers]
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def _check_dense(topic):
    """Offsets run from 0 without gaps in every partition."""
    ends = topic.groupBy("partition").agg(F.count(F.lit(1)).alias("n"), F.min("offset").alias("a"), F.max("offset").alias("b"))
    assert all((r.a, r.b) == (0, r.n - 1) for r in ends.collect())


def test_compacted_topic_is_rewritten(spark, scratch):
    log = _log(spark, range(30))
    log_admin.rewrite_topic(topics.compact_log(log), f"{scratch}/compact")
    got = spark.read.parquet(f"{scratch}/compact")
    assert got.filter("key is null").count() == 10
    assert got.filter("key is not null").groupBy("partition", "key").count().filter("count > 1").isEmpty()


def test_counts_seen_while_passing(spark):
    seen = Observation()
    assert log_admin.peek_metrics(_log(spark, range(5)), seen).count() == 5
    assert seen.get == {"records": 5, "with_marker": 5, "bogus": 0, "tombstones": 0}


def test_table_filter_and_map_pass_deletes_on(spark):
    log = spark.createDataFrame([("a", 1), ("b", None), ("c", 5)], "key string, value int")
    assert [r.value for r in tables.table_filter(log, F.col("value") > 2).collect()] == [None, None, 5]
    assert [r.value for r in tables.table_map_values(log, lambda v: v + 1).collect()] == [2, None, 6]


def test_floats_as_bytes_are_exact(spark):
    values = [0.1, -0.0, float("nan"), float("inf"), float("-inf"), None, 1e300]
    table = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v double").coalesce(1)
    for order in "<>":
        bytes_ = table.select("i", serde.encode_double(F.col("v"), order).alias("b")).union(spark.createDataFrame([(9, b"abc")], "i int, b binary"))
        back = {r.i: r.v for r in bytes_.select("i", serde.decode_double(F.col("b"), order).alias("v")).collect()}
        assert repr([back[i] for i in range(7)]) == repr(values) and back[9] is None
    small = table.select(serde.decode_float(serde.encode_float(F.col("v"))).alias("v")).filter("v is not null")
    assert repr(sorted(r.v for r in small.collect() if r.v == r.v)) == "[-inf, -0.0, 0.10000000149011612, inf, inf]"
