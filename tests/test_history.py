"""Reports over the history of keys, on small rows made up for these tests and against plain replays of the tables."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta

from logweave.plans import history
from logweave.sources.topics import ENVELOPE_SCHEMA

T0 = datetime(2025, 3, 1, 23, 50)


def at(minutes: float) -> datetime:
    return T0 + timedelta(minutes=minutes)


def test_sessions_end_after_a_pause_and_late_views_merge_them(spark):
    views = [(0, b'{"userid":"u","pageid":"a"}'), (30, b'{"userid":"u","pageid":"b"}'), (90, b'{"userid":"u"}'),
             (61, b'{"userid":"u","pageid":1}'), (200, b' {"userid":"u","pageid":"a"}'), (5, b'{"userid":7}'), (6, b'x'), (7, None)]
    rows = [("pageviews", 0, i, at(m), None, v) for i, (m, v) in enumerate(views)]
    found = history.pageview_sessions(spark.createDataFrame(rows + rows[:1], ENVELOPE_SCHEMA)).collect()
    assert sorted((r.session_start, r.session_end, r.views, r.pages) for r in found) == [
        (at(0), at(30), 2, 2), (at(61), at(90), 2, 0), (at(200), at(200), 1, 1)]


def test_sessions_take_only_identical_views_for_repeats(spark):
    view, other = b'{"userid":"","pageid":"a","viewtime":1}', b'{"userid":"","pageid":null,"viewtime":1}'
    rows = [("pageviews", 0, 1, at(0), b"k", view)] * 2 + [("pageviews", 0, 1, at(0), None, view), ("pageviews", 0, 1, at(0), b"k", other),
                                                            ("pageviews", 0, 2, at(20), None, other), ("pageviews", 0, 2, at(20), None, other)]
    found = history.pageview_sessions(spark.createDataFrame(rows, ENVELOPE_SCHEMA))
    assert [tuple(r) for r in found.collect()] == [("", at(0), at(20), 4, 1)]
    assert history.pageview_sessions(spark.createDataFrame([], ENVELOPE_SCHEMA)).count() == 0


def test_sessions_shuffle_the_views_once(spark, sf0001):
    found = history.run_pageview_sessions(spark, sf0001)
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    by_day = [x for x in plan.splitlines() if re.search(r"Exchange hashpartitioning\(userid#\d+, day#", x)]
    assert len([x for x in by_day if "ReusedExchange" not in x]) == 1 < len(by_day)


def test_user_history_equals_a_replay(spark, sf001):
    updates, versions = spark.read.parquet(f"{sf001}/user_updates.parquet").collect(), defaultdict(dict)
    for r in sorted((r for r in updates if r.key is not None), key=lambda r: (r.offset, r.partition)):
        versions[r.key][r.timestamp] = r
    want = set()
    for key, by_time in versions.items():
        times = sorted(by_time)
        want |= {(key, t, end, by_time[t].offset) for t, end in zip(times, [*times[1:], None]) if by_time[t].value is not None}
    found = history.run_user_version_history(spark, sf001).collect()
    assert {(r.key, r.valid_from, r.valid_to, r.offset) for r in found} == want and len(found) == len(want)


def test_futile_deletes_equal_a_replay(spark, sf001):
    log = spark.read.parquet(f"{sf001}/topic_log.parquet").where("key is not null").distinct().collect()
    counts, live, ever = defaultdict(Counter), {}, set()
    for r in sorted(log, key=lambda r: (r.offset, r.timestamp, r.partition)):
        key = (r.topic, bytes(r.key))
        if r.value is None:
            counts[key]["deletes"] += 1
            if not live.get(key):
                counts[key]["already" if key in ever else "never"] += 1
        else:
            ever.add(key)
        live[key] = r.value is not None
    want = {(*k, c["deletes"], c["never"], c["already"]) for k, c in counts.items() if c["never"] + c["already"]}
    found = history.run_tombstone_audit(spark, sf001).collect()
    assert {(r.topic, bytes(r.key), r.deletes, r.never_live, r.already_deleted) for r in found} == want


def test_sales_count_an_order_once(spark):
    value = "struct<order_id:string,electronic_id:string,user_id:string,price:double,time:long>"
    rows = [(0, 1, at(0), ("o1", "e", None, 2.0, 0)), (0, 2, at(20), ("o1", "e", None, 2.0, 0)), (0, 3, at(1), (None, "e", None, None, 0)),
            (1, 3, at(2), (None, "e", None, 1.5, 0)), (1, 4, at(15), ("o2", None, None, 4.0, 0)), (1, 5, at(15), None)]
    table = spark.createDataFrame(rows, f"partition int, offset long, timestamp timestamp, value {value}")
    found = {(r.electronic_id, r.window_start, r.window_end): (r.orders, r.revenue) for r in history.electronic_sales_by_hour(table).collect()}
    assert found == {("e", at(-50), at(10)): (3, 3.5), (None, at(10), at(70)): (1, 4.0)}


def test_daily_items(spark):
    web = spark.createDataFrame([("a", ["x", "x", None, "y"], at(0)), ("a", ["x", "x", None, "y"], at(0)), ("b", ["x"], at(30)), ("c", None, None)],
                                "orderid string, items array<string>, ordertime timestamp")
    app = spark.createDataFrame([(1, ["x"], None), (2, ["x"], 86_400_000), (3, [], 5)], "id long, items array<string>, ordertime long")
    found = {(str(r.order_day), r.purchase_method, r.item): (r.orders, r.units) for r in history.daily_item_sales(web, app).collect()}
    assert found == {("2025-03-01", "WEBSITE", "x"): (1, 2), ("2025-03-01", "WEBSITE", "y"): (1, 1), ("2025-03-02", "WEBSITE", "x"): (1, 1),
                     ("None", "APP", "x"): (1, 1), ("1970-01-02", "APP", "x"): (1, 1)}


def test_log_lines_never_cut_keys(spark):
    keys = [b"abc", b"a-long-key-of-a-buyer", "🙂".encode(), None]
    rows = [("purchases", 0, i, T0, k, b" v " if i else None) for i, k in enumerate(keys)]
    found = [r.line for r in history.consumed_event_log(spark.createDataFrame(rows + rows, ENVELOPE_SCHEMA)).orderBy("offset").collect()]
    start = "Consumed event from topic purchases: key = "
    assert found == [start + "abc        value = null", start + "a-long-key-of-a-buyer value =  v ", start + "🙂         value =  v ", start + "null       value =  v "]
