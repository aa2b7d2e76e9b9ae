"""Tables kept by streaming jobs: what a batch reads stays flat, and reruns change nothing."""

from __future__ import annotations

from pyspark.sql import functions as F

from logweave.sources.store import KeyedStore, unseen
from logweave.streaming import jobs, runner


def test_offsets_are_delivered_once(spark, scratch):
    store = KeyedStore(spark, scratch, "partition", "block")
    batches = [[(0, 1), (0, 2), (1, 40_000)], [(0, 2), (0, 8), (0, 8), (1, 40_000), (1, 1)], [(0, 1), (0, 9), (1, 40_001), (2, 0)], []]
    want = [{(0, 1), (0, 2), (1, 40_000)}, {(0, 8), (1, 1)}, {(0, 9), (1, 40_001), (2, 0)}, set()]
    for i in (0, 1, 1, 2, 3):  # batch 1 is run again
        new = unseen(store, i, spark.createDataFrame(batches[i], "partition int, offset long"))
        assert {tuple(r) for r in new.collect()} == want[i]
    seen = store.rows(3)
    assert seen.count() == 4 and seen.agg(F.sum(F.bitmap_count("seen"))).first()[0] == 8


def test_totals_over_many_batches_equal_one_sum(spark, scratch):
    """Twelve batches with repeats of earlier records, a stop after each; what a batch reads and holds stays flat."""
    schema = "topic string, partition int, offset long, timestamp timestamp, key binary, value binary"
    log, want, seen = f"{scratch}/log", {}, set()
    for i in range(12):
        rows = [(i * 5 + j - 2, f"k{(i * 5 + j - 2) % 4}") for j in range(8) if i or j > 1]
        table = spark.createDataFrame([("counters", 0, o, None, k.encode(), b'{"count":%d}' % o) for o, k in rows], schema)
        table.coalesce(1).write.mode("append").parquet(log)
        for o, k in rows:
            if o not in seen:
                seen.add(o)
                want[k] = [a + b for a, b in zip(want.get(k, (0, 0)), (o, 1))]
        jobs.counter_totals_stream(spark, log, f"{scratch}/checkpoint", f"{scratch}/out")
    found = jobs.latest_per_key(runner.read_batches(spark, f"{scratch}/out"))
    assert {r.key: [r.total, r.records] for r in found.collect()} == want
    for name in ("_seen", "_totals"):
        last = spark.read.parquet(f"{scratch}/out/{name}/versions/11")
        assert last.count() <= 16
    assert spark.read.parquet(f"{scratch}/out/_seen/rows/11").count() == 1
