"""Record operators, primitive serdes and keyed reduction on small hand-built rows."""

from __future__ import annotations

import struct

from pyspark.sql import functions as F

from logweave.functions import serde
from logweave.operators import streams as S
from logweave.operators.aggregates import offset_bucket


def test_integer_serdes_are_big_endian_and_round_trip(spark):
    vals = [0, 1, -1, 255, 2 ** 31 - 1, -(2 ** 31), 2 ** 63 - 1, -(2 ** 63), None]
    df = spark.createDataFrame([(v,) for v in vals], "n long")
    longs = df.select(serde.encode_integer(F.col("n"), "long").alias("b"))
    got = [None if r.b is None else bytes(r.b) for r in longs.collect()]
    assert got == [None if v is None else struct.pack(">q", v) for v in vals]
    back = longs.select(serde.decode_integer(F.col("b"), "long").alias("n")).collect()
    assert [r.n for r in back] == vals
    small = [v for v in vals if v is None or -(2 ** 31) <= v < 2 ** 31]
    ints = spark.createDataFrame([(v,) for v in small], "n long").select(
        serde.encode_integer(F.col("n"), "int").alias("b"))
    assert [None if r.b is None else bytes(r.b) for r in ints.collect()] == \
        [None if v is None else struct.pack(">i", v) for v in small]
    assert [r.n for r in ints.select(serde.decode_integer(F.col("b"), "int").alias("n")).collect()] == small


def test_text_and_floating_serdes(spark):
    df = spark.createDataFrame([("héllo", 1.5), ("", -0.25), (None, None)], "s string, d double")
    enc = df.select(serde.encode_string(F.col("s")).alias("s"), serde.encode_double(F.col("d")).alias("d"),
                    serde.encode_float(F.col("d")).alias("f"))
    rows = enc.collect()
    assert bytes(rows[0].d) == struct.pack(">d", 1.5) and bytes(rows[1].f) == struct.pack(">f", -0.25)
    dec = enc.select(serde.decode_string(F.col("s")).alias("s"), serde.decode_double(F.col("d")).alias("d"),
                     serde.decode_float(F.col("f")).alias("f")).collect()
    assert [(r.s, r.d, r.f) for r in dec] == [("héllo", 1.5, 1.5), ("", -0.25, -0.25), (None, None, None)]


def test_record_operators(spark):
    df = spark.createDataFrame([("a", "orderNumber-5"), ("b", "x"), (None, "orderNumber-7")], "key string, value string")
    kept = S.stream_filter(df, lambda k, v: v.contains("orderNumber-"))
    mapped = S.map_values(kept, lambda v: F.substring_index(v, "-", -1))
    swapped = S.map_records(mapped, lambda k, v: (v, k))
    assert sorted(map(tuple, swapped.collect()), key=str) == [("5", "a"), ("7", None)]


def test_user_function_and_joiner(spark):
    def double(s):
        return s * 2
    twice = S.apply_function(double, "long")
    df = spark.createDataFrame([(1, "x", None), (2, None, "y")], "k long, l string, r string")
    out = S.value_joiner(lambda k, l, r: F.concat_ws("+", l, r, twice(k).cast("string")), "k", "l", "r")(df)
    assert [r.value for r in out.orderBy("k").collect()] == ["x+2", "y+4"]


def test_reduce_by_key_folds_in_order_across_buckets(spark):
    rows = [("a", i, f"{i}") for i in range(7)] + [("b", 3, "z")]
    df = spark.createDataFrame(rows, "key string, offset long, value string")
    out = S.reduce_by_key(df, "key", ["offset"], "value", lambda x, y: x + y, "string", offset_bucket("offset", 2))
    assert {r.key: r.value for r in out.collect()} == {"a": "0123456", "b": "z"}


def test_event_time_declares_watermark(spark):
    df = spark.createDataFrame([("2025-03-01 00:00:00",)], "timestamp string")
    assert "EventTimeWatermark" in S.with_event_time(df)._jdf.queryExecution().logical().toString()


def test_produce_appends_continue_offsets_and_reruns_write_nothing(spark, scratch):
    from logweave.sources import sinks

    def batch(lo, hi):
        rows = [(None if i % 5 == 0 else f"k{i % 3}", f"v{i}", i) for i in range(lo, hi)]
        return spark.createDataFrame(rows, "key string, value string, seq long")

    path = f"{scratch}/topic"
    bucket = offset_bucket("seq", 4)
    assert sinks.produce(batch(0, 20), path, "b1", 3, ["seq"], bucket)
    assert not sinks.produce(batch(0, 20), path, "b1", 3, ["seq"], bucket)
    assert sinks.produce(batch(20, 35), path, "b2", 3, ["seq"], bucket)
    topic = sinks.read_topic(spark, path)
    assert topic.count() == 35
    per = {r.partition: (r.n, r.lo, r.hi, r.u) for r in topic.groupBy("partition").agg(
        F.count(F.lit(1)).alias("n"), F.min("offset").alias("lo"), F.max("offset").alias("hi"),
        F.countDistinct("offset").alias("u")).collect()}
    assert all(n == u == hi + 1 and lo == 0 for n, lo, hi, u in per.values())
    keyless = [r.n for r in topic.filter("key is null").groupBy("partition").count()
               .withColumnRenamed("count", "n").collect()]
    assert max(keyless) - min(keyless) <= 1
    by_key = topic.filter("key is not null").groupBy("key").agg(F.countDistinct("partition").alias("p"))
    assert by_key.filter("p > 1").count() == 0
