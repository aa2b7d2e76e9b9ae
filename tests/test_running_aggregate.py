"""The bucketed running aggregate equals a plain window, whatever the bucket size, hot keys included."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from logweave.operators.aggregates import offset_bucket, running_aggregate, time_bucket


@pytest.fixture(scope="module")
def rows(spark):
    rnd = random.Random(11)
    data, seen = [], set()
    for i in range(600):
        key = "hot" if rnd.random() < 0.35 else f"k{rnd.randrange(12)}"
        part = rnd.randrange(3)
        off = rnd.randrange(400)
        if (key, part, off) in seen:
            continue
        seen.add((key, part, off))
        row = (key, part, off, None if rnd.random() < 0.1 else rnd.randrange(-50, 100))
        data.append(row)
        if rnd.random() < 0.05:
            data.append(row)
    return spark.createDataFrame(data, "key string, partition int, offset long, v long")


def _plain(df, how, inclusive):
    end = Window.currentRow if inclusive else -1
    w = Window.partitionBy("key").orderBy("partition", "offset").rowsBetween(Window.unboundedPreceding, end)
    agg = {"sum": F.sum("v"), "max": F.max("v"), "count": F.count(F.lit(1))}[how]
    out = df.withColumn("r", agg.over(w))
    if how == "count":
        out = out.withColumn("r", F.coalesce("r", F.lit(0)))
    return sorted(tuple(r) for r in out.select("key", "partition", "offset", "r").collect())


@pytest.mark.parametrize("how", ["sum", "max", "count"])
@pytest.mark.parametrize("inclusive", [True, False])
@pytest.mark.parametrize("span", [1, 7, 1000])
def test_matches_plain_window(rows, how, inclusive, span):
    once = rows.distinct()
    bucket = F.struct(F.col("partition"), offset_bucket("offset", span))
    value = None if how == "count" else F.col("v")
    got = running_aggregate(once, ["key"], ["partition", "offset"], bucket, value, how, "r", inclusive=inclusive)
    assert sorted(tuple(r) for r in got.select("key", "partition", "offset", "r").collect()) == \
        _plain(once, how, inclusive)


@pytest.mark.parametrize("span", [3, 50])
def test_repeats_dropped_inside_the_window(rows, span):
    bucket = F.struct(F.col("partition"), offset_bucket("offset", span))
    got = running_aggregate(rows, ["key"], ["partition", "offset"], bucket, F.col("v"), "sum", "r",
                            drop_repeats=True)
    assert sorted(tuple(r) for r in got.select("key", "partition", "offset", "r").collect()) == \
        _plain(rows.distinct(), "sum", True)


@pytest.mark.parametrize("never_null", [True, False])
def test_named_bucket_serves_several_aggregates(rows, never_null):
    table = rows.withColumn("b", F.col("partition") * 100 + F.floor(F.col("offset") / 40))
    if never_null:
        table = table.withColumns({"key": F.coalesce("key", F.lit("")), "b": F.coalesce("b", F.lit(0))})
    else:
        table = table.withColumns({"key": F.nullif("key", F.lit("hot")), "b": F.when(F.col("b") > 0, F.col("b"))})
    order = ["partition", "offset"]
    most = running_aggregate(table, ["key"], order, "b", F.col("v"), "max", "most", inclusive=False, drop_repeats=True)
    both = running_aggregate(most, ["key"], order, "b", F.col("v"), "sum", "r")
    window = Window.partitionBy("key").orderBy(*order)
    want = table.distinct().select("*", F.max("v").over(window.rowsBetween(Window.unboundedPreceding, -1)).alias("most"),
                                   F.sum("v").over(window.rowsBetween(Window.unboundedPreceding, 0)).alias("r"))
    assert both.columns == want.columns
    assert sorted(both.collect(), key=str) == sorted(want.collect(), key=str)


def test_global_order_with_time_buckets(rows):
    once = rows.distinct().withColumn("o", F.col("partition") * 1000 + F.col("offset"))
    bucket = time_bucket(once, "o", rows=10)
    got = running_aggregate(once, [], ["o"], bucket, F.col("v"), "sum", "r")
    w = Window.orderBy("o").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    want = once.withColumn("r", F.sum("v").over(w))
    assert sorted(tuple(r) for r in got.select("o", "r").collect()) == \
        sorted(tuple(r) for r in want.select("o", "r").collect())


def test_far_values_and_bursts_leave_buckets_small(spark):
    """One row from 1970, a burst of a third of all rows, and another third at one moment."""
    rows = [(0, 0, 0)] + [(10**15 + (i if i < 4000 else 5000 if i < 8000 else 10**9 * i), i % 3, i) for i in range(12_000)]
    table = spark.createDataFrame(rows, "t long, partition int, offset long")
    bucket = time_bucket(table, "t", rows=500, ties=("partition", "offset"))
    sizes = [r["count"] for r in table.groupBy(bucket.alias("b")).count().collect()]
    assert max(sizes) <= 1000 and len(sizes) < 60
    order = ["t", "partition", "offset"]
    got = running_aggregate(table, [], order, bucket, F.lit(1), "sum", "n")
    assert [r.n for r in got.orderBy(*order).collect()] == list(range(1, 12_002))
