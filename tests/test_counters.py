"""Counter values in their text form, the byte formats made from them, and what a window join needs."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from logweave.plans import order_joins
from logweave.sources.topics import ENVELOPE_SCHEMA

T0 = dt.datetime(2025, 3, 1)


def _log(spark, values):
    return spark.createDataFrame([("counters", 0, i, T0, None, v) for i, v in enumerate(values)], ENVELOPE_SCHEMA)


def _order(offset, minute, key="u"):
    return (0, offset, T0 + dt.timedelta(minutes=minute), key, (f"o{offset}",))


ORDERS = "partition int, offset long, timestamp timestamp, key string, value struct<order_id:string>"


def _both(spark, a, e):
    a, e = spark.createDataFrame(a, ORDERS), spark.createDataFrame(e, ORDERS)
    return a.withColumn("value", F.struct("value.order_id", F.lit("x").alias("appliance_id"))), e


def test_window_of_no_width_pairs_equal_times(spark):
    a, e = _both(spark, [_order(1, 0), _order(2, 1), _order(3, 2, None)], [_order(1, 1), _order(2, 5), _order(3, 2, None)])
    got = order_joins.pair_orders(a, e, within_ms=0, how="outer").select("a_offset", "e_offset").collect()
    assert sorted(map(tuple, got), key=str) == sorted([(1, None), (2, 1), (3, None), (None, 2), (None, 3)], key=str)


def test_each_join_runs_once(spark, sf0001):
    def pair_joins(df):
        text = df._jdf.queryExecution().optimizedPlan().toString()
        return sum("Join" in line and "_near" in line for line in text.splitlines())
    assert pair_joins(order_joins.run_window_join_left(spark, sf0001)) == 1
    assert pair_joins(order_joins.run_combined_orders(spark, sf0001)) == 1


def test_pair_completed_after_its_window(spark):
    a, e = _both(spark, [_order(1, 0), _order(2, 100)], [_order(1, 10), _order(2, 90)])
    arrivals = "partition int, offset long, arrived_at timestamp"
    at = [T0 + dt.timedelta(minutes=m) for m in (0, 101, 102)]
    a_in = spark.createDataFrame([(0, 1, at[0]), (0, 2, at[1])], arrivals)
    e_in = spark.createDataFrame([(0, 1, at[2]), (0, 2, at[1])], arrivals)
    # When the order of minute 10 comes, both topics have reached minute 90; its partner's window closed at minute 30.
    want = [("u", 0, 1, 0, 1, "electronic", 60 * 60_000)]
    assert [tuple(r) for r in order_joins.late_join_pairs(a, e, a_in, e_in).collect()] == want
    assert order_joins.late_join_pairs(a, e, a_in, e_in, grace_ms=60 * 60_000).count() == 0


@pytest.mark.parametrize("grace", [0, 20])
def test_late_pairs_equal_a_search_of_all_pairs(spark, grace):
    """Hot and null keys, deletes, orders without arrival, many that arrive at one moment."""
    rng, minute = random.Random(3), 60_000
    made = {side: [(0, i, rng.randrange(300), rng.choice(["u", "u", "v", None]), rng.random() < 0.9) for i in range(90)] for side in "ae"}
    arrived = {(side, i): rng.choice([t, t, t + rng.randrange(120), 200]) for side in "ae" for _, i, t, _, _ in made[side] if i % 9}
    seen = lambda side, before: max((t for _, i, t, _, _ in made[side] if arrived.get((side, i), before) < before), default=None)
    want = []
    for _, i, t, key, live in made["a"]:
        for _, j, u, other, too in made["e"]:
            if key and key == other and live and too and abs(t - u) <= 30 and ("a", i) in arrived and ("e", j) in arrived:
                a_last = arrived["a", i] > arrived["e", j]
                now = max(arrived["a", i], arrived["e", j])
                tops = [seen(side, now) for side in "ae"]
                if None not in tops and (wait := min(tops) - (u if a_last else t) - 30) > grace:
                    want.append((key, 0, i, 0, j, "appliance" if a_last else "electronic", wait * minute))
    at = lambda m: T0 + dt.timedelta(minutes=m)
    a, e = _both(spark, *([(p, i, at(t), key, ("o",) if live else None) for p, i, t, key, live in made[side]] for side in "ae"))
    a = a.withColumn("value", F.when(F.col("value.order_id").isNotNull(), F.col("value")))
    ins = [spark.createDataFrame([(0, i, at(m)) for (s, i), m in arrived.items() if s == side] * 2,
                                 "partition int, offset long, arrived_at timestamp") for side in "ae"]
    found = order_joins.late_join_pairs(a, e, *ins, grace_ms=grace * minute)
    assert sorted(map(tuple, found.collect())) == sorted(want) and len(want) > 20


def test_late_pairs_are_final_when_formed(spark, sf0001):
    text = order_joins.run_late_join_pairs(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert "_near" in next(line for line in text.splitlines() if "Join" in line)
