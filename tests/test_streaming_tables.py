"""Continuous joins and binary running sums equal the batch jobs, also when records arrive late or after a restart."""

from __future__ import annotations

import datetime as dt
import random
import re
from logweave.plans import order_joins
from logweave.sources.store import KeyedStore
from logweave.streaming import jobs, runner, tables

T0 = dt.datetime(2025, 3, 1)
APPLIANCE = ("partition int, offset long, timestamp timestamp, key string, "
             "value struct<order_id:string, appliance_id:string, user_id:string, time:long>")
ELECTRONIC = ("partition int, offset long, timestamp timestamp, key string, "
              "value struct<order_id:string, electronic_id:string, user_id:string, price:double, time:long>")
USERS = "partition int, offset long, timestamp timestamp, key string, value struct<name:string, address:string, user_id:string>"


def _orders(seed, extra):
    rnd = random.Random(seed)
    return [(i % 2, i, T0 + dt.timedelta(minutes=rnd.randrange(300)), None if rnd.random() < 0.1 else f"u{rnd.randrange(6)}",
             None if rnd.random() < 0.1 else (f"o{i}", "thing", "u", *extra)) for i in range(60)]


class Feed:
    """A table that arrives in pieces, in random order."""

    def __init__(self, spark, folder, rows, schema):
        self.spark, self.folder, self.schema = spark, folder, schema
        self.rows = random.Random(1).sample(rows, len(rows))
        self.all = spark.createDataFrame(rows, schema)

    def arrive(self, start, stop):
        self.spark.createDataFrame(self.rows[start:stop], self.schema).coalesce(1).write.mode("append").parquet(self.folder)

    def stream(self):
        return runner.file_stream(self.spark, self.folder, self.all.schema, max_files_per_trigger=1)


def _rows(df):
    return sorted(map(repr, map(tuple, df.collect())))


def _run_in_pieces(feeds, start_job):
    """Two pieces, a stop, then a third piece."""
    for feed in feeds:
        feed.arrive(0, 20)
        feed.arrive(20, 40)
    start_job()
    for feed in feeds:
        feed.arrive(40, 60)
    start_job()


def test_orders_without_partner_until_one_arrives(spark, scratch):
    a = Feed(spark, f"{scratch}/a", _orders(1, (0,)), APPLIANCE)
    e = Feed(spark, f"{scratch}/e", _orders(2, (1.0, 0)), ELECTRONIC)
    _run_in_pieces([a, e], lambda: tables.window_join_outer_stream(a.stream(), e.stream(), f"{scratch}/cp", f"{scratch}/out"))
    for how in ("left", "outer"):
        want = order_joins.pair_orders(a.all, e.all, how=how).drop("appliance_id")
        assert _rows(tables.joined_orders(spark, f"{scratch}/out", how)) == _rows(want)


def _moves_pairs(df):
    """Whether reading a result deals out its pairs anew; a busy user has far more pairs than orders."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any("a_offset" in by and "e_offset" in by for by in re.findall(r"Exchange hashpartitioning\((.*)", plan))


def test_orders_delivered_again_add_no_pairs(spark, scratch):
    a = Feed(spark, f"{scratch}/a", _orders(1, (0,)), APPLIANCE)
    e = Feed(spark, f"{scratch}/e", _orders(2, (1.0, 0)), ELECTRONIC)
    # The feeds repeat records within a batch and in later ones; this is made up for the test.
    for start, stop in ((0, 40), (0, 20), (30, 60)):
        for feed in (a, e):
            feed.arrive(start, stop)
            feed.arrive(start, start + 5)
        tables.window_join_outer_stream(*(runner.file_stream(spark, f.folder, f.all.schema) for f in (a, e)),
                                        f"{scratch}/cp", f"{scratch}/out")
    got = tables.joined_orders(spark, f"{scratch}/out")
    assert _rows(got) == _rows(order_joins.pair_orders(a.all, e.all, how="outer").drop("appliance_id"))
    assert not _moves_pairs(got)


def test_users_with_last_order_follow_both_tables(spark, scratch):
    users = [(p, o, t, k, v and (v[0], "street", "u")) for p, o, t, k, v in _orders(3, (0,))]
    u, a = Feed(spark, f"{scratch}/u", users, USERS), Feed(spark, f"{scratch}/a", _orders(4, (0,)), APPLIANCE)
    _run_in_pieces([u, a], lambda: tables.user_last_order_stream(u.stream(), a.stream(), f"{scratch}/cp", f"{scratch}/out"))
    assert _rows(tables.user_last_orders(spark, f"{scratch}/out")) == _rows(order_joins.user_last_order_table(u.all, a.all))


def _users_of(rows):
    return [(p, o, t, k, v and (f"name{o}", "street", "u")) for p, o, t, k, v in rows]


def test_orders_take_their_user_however_late_either_comes(spark, scratch):
    a, u = Feed(spark, f"{scratch}/a", _orders(5, (0,)), APPLIANCE), Feed(spark, f"{scratch}/u", _users_of(_orders(6, (0,))), USERS)
    _run_in_pieces([a, u], lambda: tables.orders_with_user_asof_stream(a.stream(), u.stream(), f"{scratch}/cp", f"{scratch}/out"))
    want = order_joins.orders_with_user(a.all, u.all.withColumnRenamed("key", "user_key"))
    assert _rows(tables.orders_with_user(spark, f"{scratch}/out")) == _rows(want)


def test_versions_that_no_order_can_need_are_dropped(spark, scratch):
    hour = 3600 * 1000

    def run(users, orders):
        """One batch of user versions (offset, hour, key) and orders (offset, hour, key), made up for the test."""
        at = lambda h: T0 + dt.timedelta(hours=h)
        spark.createDataFrame([(0, o, at(h), k, (f"name{o}", "street", k)) for o, h, k in users], USERS).write.mode("append").parquet(f"{scratch}/u")
        spark.createDataFrame([(0, o, at(h), k, (f"o{o}", "thing", k, 0)) for o, h, k in orders], APPLIANCE).write.mode("append").parquet(f"{scratch}/a")
        tables.orders_with_user_asof_stream(runner.file_stream(spark, f"{scratch}/a", spark.read.parquet(f"{scratch}/a").schema),
                                            runner.file_stream(spark, f"{scratch}/u", spark.read.parquet(f"{scratch}/u").schema),
                                            f"{scratch}/cp", f"{scratch}/out", grace_ms=2 * hour)
        return {r.a_offset: r.user_name for r in tables.orders_with_user(spark, f"{scratch}/out").collect()}

    assert run([(i, i, "a") for i in range(10)] + [(10, 0, "b")], [(0, 9, "a")]) == {0: "name9"}
    # The horizon is now at hour 7: order 2 is too late, order 3 still finds the version of hour 7.
    assert run([(11, 10, "a")], [(1, 10, "b"), (2, 3, "a"), (3, 7, "a")]) == {0: "name9", 1: "name10", 3: "name7"}
    assert [r.appliance_order_id for r in runner.read_batches(spark, f"{scratch}/out/_late").collect()] == ["o2"]
    kept = KeyedStore(spark, f"{scratch}/out/_users", "key").rows()
    assert sorted(r.offset for r in kept.collect()) == [7, 8, 9, 10, 11]
    # A late version from within the period changes the order after it.
    assert run([(12, 9, "b")], []) == {0: "name9", 1: "name12", 3: "name7"}


def test_pairs_take_their_user_however_late_any_comes(spark, scratch):
    a, e = Feed(spark, f"{scratch}/a", _orders(7, (0,)), APPLIANCE), Feed(spark, f"{scratch}/e", _orders(8, (1.0, 0)), ELECTRONIC)
    u = Feed(spark, f"{scratch}/u", _users_of(_orders(9, (0,))), USERS)
    _run_in_pieces([a, e, u], lambda: tables.combined_orders_stream(
        a.stream(), e.stream(), u.stream(), f"{scratch}/cp", f"{scratch}/out"))
    want = order_joins.combined_orders(a.all, e.all, u.all.withColumnRenamed("key", "user_key"))
    assert want.count() > 10
    assert _rows(tables.combined_orders(spark, f"{scratch}/out")) == _rows(want)


def test_pairs_are_not_dealt_out_to_find_their_user(spark, scratch):
    feeds = [Feed(spark, f"{scratch}/a", _orders(7, (0,)), APPLIANCE), Feed(spark, f"{scratch}/e", _orders(8, (1.0, 0)), ELECTRONIC),
             Feed(spark, f"{scratch}/u", _users_of(_orders(9, (0,))), USERS)]
    for feed in feeds:
        feed.arrive(0, 60)
    tables.combined_orders_stream(*[f.stream() for f in feeds], f"{scratch}/cp", f"{scratch}/out")
    got = tables.combined_orders(spark, f"{scratch}/out")
    a, e, u = (f.all for f in feeds)
    assert _rows(got) == _rows(order_joins.combined_orders(a, e, u.withColumnRenamed("key", "user_key")))
    assert not _moves_pairs(got)
