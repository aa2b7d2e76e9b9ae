"""Schema resolution, rewinding, baskets, folds and the file round trip on rows written by hand."""

from __future__ import annotations

import datetime
import json

import pytest
from logweave.plans import reports, round_trip


def record(name: str, *fields, **more) -> dict:
    return {"type": "record", "name": name, "fields": [dict(zip(("name", "type", "default"), f)) for f in fields], **more}


INNER, TREE = record("In", ("x", "int")), record("Tree", ("left", ["null", "Tree"]), ("v", "int"))
WIDE = record("In", ("x", "long"), ("y", "string", ""))


def test_matrix_pairs_every_schema_and_distrusts_broken_text(spark):
    rows = [("a", 1, "AVRO", '"int"'), ("b", 1, "AVRO", '"long"'), ("c", 1, "AVRO", "{"), ("d", 1, "JSON", '"int"')]
    table = spark.createDataFrame(rows, "subject string, version int, format string, schema string")
    found = {(r.writer_subject, r.reader_subject): r.readable for r in reports.schema_read_matrix(table).collect()}
    assert len(found) == 9 and {pair for pair, ok in found.items() if ok} == {("a", "a"), ("a", "b"), ("b", "b")}


def test_rewind_counts_records_between_both_positions(spark):
    day = lambda d: datetime.datetime(2025, 3, d, tzinfo=datetime.timezone.utc)
    log = [("t", 0, 1, day(1)), ("t", 0, 4, day(8)), ("t", 0, 5, day(2)), ("t", 0, 5, day(2)), ("t", 0, 9, day(9)), ("t", 1, 7, day(3))]
    commits = [("g", "t", 0, 9, day(5)), ("g", "t", 0, 2, day(4)), ("h", "t", 0, 1, day(4)), ("g", "t", 1, 7, day(4)), ("g", "t", 2, 3, day(4)),
               ("h", "t", 1, 8, day(4)), ("h", "t", 1, 6, day(4))]
    plan = reports.rewind_plan(spark.createDataFrame(log, "topic string, partition int, offset long, timestamp timestamp"),
                               spark.createDataFrame(commits, "group_id string, topic string, partition int, next_offset long, committed_at timestamp"))
    assert {tuple(r) for r in plan.collect()} == {("g", "t", 0, 9, 4, 2, 0), ("h", "t", 0, 1, 4, 0, 1), ("g", "t", 1, 7, 8, 0, 1),
                                                  ("g", "t", 2, 3, None, 0, 0), ("h", "t", 1, 8, 8, 0, 0)}


def test_items_bought_together_count_orders_once(spark):
    web = spark.createDataFrame([("1", ["b", "a", "b", None]), ("1", ["b", "a", "b", None]), ("2", ["a"]), ("3", None), ("4", [None])],
                                "orderid string, items array<string>")
    app = spark.createDataFrame([(1, ["a", "b"]), (2, ["B", "b"])], "id long, items array<string>")
    assert {tuple(r) for r in reports.items_bought_together(web, app).collect()} == {
        ("a", "b", 2, 2 * 4 / (3 * 3)), ("B", "b", 1, 1 * 4 / (1 * 3))}


def test_lines_come_back_from_the_topic_in_order(spark, scratch):
    texts = ["k-v-w", "k-", "-x", "---", " ", "a--b", "one\r", "k-z\r", "ü-日本", "k-v"]
    table = spark.createDataFrame([("in/dash/f", i, t) for i, t in enumerate(texts, 1)] + [("other", 1, "k-no")], "file string, line_no long, line string")
    back, rejects = round_trip.file_round_trip(table, scratch)
    rows = sorted(back.collect(), key=lambda r: (r.partition, r.offset))
    assert {r.line_no: r.line for r in rows} == {1: "v", 2: "k", 3: "x", 6: "", 7: "one\r", 8: "z\r", 9: "日本", 10: "v"}
    assert len({r.partition for r in rows if r.line_no in (1, 8, 10)}) == 1
    for p in {r.partition for r in rows}:
        own = [r for r in rows if r.partition == p]
        assert [r.offset for r in own] == list(range(len(own))) and [r.line_no for r in own] == sorted(r.line_no for r in own)
    assert [r.line_no for r in rejects.collect()] == [4]
