"""The live lookup table and SQL over streams, with stops and restarts."""

from __future__ import annotations

import datetime as dt

from logweave.sources.topics import ENVELOPE_SCHEMA
from logweave.streaming import jobs, lookup, runner, sql

ORDER = "partition int, offset long, timestamp timestamp, key string, value struct<order_id: string, electronic_id: string, user_id: string>"
USER = "partition int, offset long, timestamp timestamp, key string, value struct<name: string, address: string>"


def test_changes_of_the_lookup_table_show_in_later_orders_only(spark, scratch):
    def put(name: str, schema: str, *rows) -> None:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/{name}")

    def run() -> dict:
        orders = runner.file_stream(spark, f"{scratch}/orders", spark.read.parquet(f"{scratch}/orders").schema)
        lookup.live_order_enrichment(orders, lookup.LookupTable(spark, f"{scratch}/users", f"{scratch}/table"), f"{scratch}/checkpoint", f"{scratch}/out")
        return {r.e_offset: r.user_name for r in runner.read_batches(spark, f"{scratch}/out").collect()}

    put("users", USER, (0, 1, None, "u", ("Old", "x")), (0, 5, None, "v", ("V", "y")), (0, 9, None, None, ("None", "z")))
    put("orders", ORDER, (0, 1, None, "v", ("o1", "e", "u")), (0, 2, None, "u", ("o2", "e", None)), (0, 3, None, "u", None))
    assert run() == {1: "Old", 2: None}
    put("users", USER, (0, 7, None, "u", ("New", "x")), (0, 6, None, "v", None), (0, 4, None, "v", ("Late", "y")))
    put("orders", ORDER, (0, 4, None, None, ("o4", "e", "u")), (0, 5, None, None, ("o5", "e", "v")))
    assert run() == {1: "Old", 2: None, 4: "New", 5: None}
    assert run() == {1: "Old", 2: None, 4: "New", 5: None}


def test_sql_over_a_stream_goes_on_after_a_restart(spark, scratch):
    def put(*rows) -> None:
        values = [("pageviews", 0, o, None, None, v) for o, v in rows]
        spark.createDataFrame(values, "topic string, partition int, offset long, timestamp timestamp, key binary, value binary").coalesce(1).write.mode(
            "append").parquet(f"{scratch}/log")

    def run(query: str, name: str) -> set:
        sql.declare_pageviews(runner.file_stream(spark, f"{scratch}/log"))
        sql.continuous_sql(spark, query, f"{scratch}/{name}/checkpoint", f"{scratch}/{name}/out")
        return {tuple(r) for r in sql.current_result(spark, f"{scratch}/{name}/out").collect()}

    late = "SELECT upper(userid) AS who FROM pageviews WHERE viewtime > 5 emit changes;"
    put((1, b'{"viewtime":3,"pageid":"p","userid":"a"}'), (1, b'{"viewtime":3,"pageid":"p","userid":"a"}'), (2, b'{"pageid":"q"}'), (3, b"[]"))
    assert run(sql.VIEWS_BY_PAGE, "views") == {("p", 1, 3), ("q", 1, None)} and run(late, "late") == set()
    put((1, b'{"viewtime":3,"pageid":"p","userid":"a"}'), (4, b'{"viewtime":9,"pageid":"p","userid":"b"}'), (5, None))
    assert run(sql.VIEWS_BY_PAGE, "views") == {("p", 2, 9), ("q", 1, None)} and run(late, "late") == {("B",)}


def test_counts_seen_by_a_stream_add_up_after_a_restart(spark, scratch):
    def arrive(*records):
        """Records (topic, offset, value), made up for the test."""
        rows = [(t, 0, o, dt.datetime(2025, 3, 1), None, v and v.encode()) for t, o, v in records]
        spark.createDataFrame(rows, ENVELOPE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/log")
        jobs.watched_topic_stream(spark, f"{scratch}/log", f"{scratch}/cp", f"{scratch}/out")
        return {r.batch_id: tuple(r)[1:] for r in jobs.watched_counts(spark, f"{scratch}/out").collect()}

    first = ("orders-basic", 1, "orderNumber-5")
    assert arrive(first, first, ("orders-basic", 2, "bogus-1"), ("counters", 1, "x")) == {0: (2, 1, 1, 0), None: (2, 1, 1, 0)}
    assert arrive(first, ("orders-basic", 3, None))[None] == (3, 1, 1, 1)
    # Nothing new: the stream passes nothing on and still ends its batch.
    assert arrive(first, ("counters", 2, "x")) == {0: (2, 1, 1, 0), 1: (1, 0, 0, 1), 2: (0, 0, 0, 0), None: (3, 1, 1, 1)}
    assert runner.read_batches(spark, f"{scratch}/out").count() == 3
