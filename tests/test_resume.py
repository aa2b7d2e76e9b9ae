"""Resuming a consumer group from its commits loses and repeats nothing across a stop."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from logweave.sources.topics import ENVELOPE_SCHEMA, next_positions, resume_scan

T0 = dt.datetime(2025, 3, 1)
COMMITS = "group_id string, topic string, partition int, next_offset long, committed_at timestamp"


def _log(spark, rows):
    return spark.createDataFrame([("t", p, o, T0, b"k", f"v{p}-{o}".encode()) for p, o in rows], ENVELOPE_SCHEMA)


def test_resume_after_stop(spark):
    first = [(0, 0), (0, 1), (1, 0), (1, 2)]
    later = [(0, 2), (1, 3), (2, 0)]
    start = spark.createDataFrame([("g", "t", 0, 0, T0)], COMMITS)
    read1 = resume_scan(_log(spark, first), start, "g")
    assert sorted((r.partition, r.offset) for r in read1.collect()) == sorted(first)
    commits = start.unionByName(next_positions(read1, "g"))
    again = resume_scan(_log(spark, first), commits, "g")
    assert again.count() == 0
    read2 = resume_scan(_log(spark, first + later + [(0, 2)]), commits, "g")
    assert sorted((r.partition, r.offset) for r in read2.collect()) == sorted(later)
    replay = resume_scan(_log(spark, first + later), commits, "g", reset=True)
    assert replay.count() == len(first) + len(later)


def test_reset_back_to_an_earlier_offset_is_honoured(spark):
    log = _log(spark, [(0, i) for i in range(5)])
    commits = spark.createDataFrame([("g", "t", 0, 4, T0), ("g", "t", 0, 2, T0 + dt.timedelta(hours=1)),
                                     ("g", "t", 0, 4, T0)], COMMITS)
    got = resume_scan(log, commits, "g")
    assert sorted(r.offset for r in got.collect()) == [2, 3, 4]
    assert got.filter(F.col("topic") != "t").count() == 0


def test_late_counts_and_delivery_summary(spark):
    from logweave.plans import lines, log_admin

    h = dt.timedelta(hours=1)
    log = spark.createDataFrame([("t", 0, 0, T0 + 30 * h, None, None), ("t", 0, 1, T0, None, None),
                                 ("t", 0, 2, T0 + 6 * h, None, None), ("u", 0, 0, T0, None, None),
                                 ("u", 0, 1, T0 + 1 * h, None, None)], ENVELOPE_SCHEMA)
    late = log_admin.late_records(log, 24 * 3600 * 1000)
    assert sorted((r.topic, r.offset, r.lateness_ms) for r in late.collect()) == [("t", 1, 30 * 3600 * 1000)]
    assert {r.topic: r.late_records for r in log_admin.late_counts(late).collect()} == {"t": 1}
    src = spark.createDataFrame([("in/dash/a", i, line) for i, line in
                                 enumerate(["1-a", "2-b", "---", "", "3-c", "x"], start=1)],
                                "file string, line_no long, line string")
    written, rejects = lines.lines_to_topic(src, partitions=2)
    summary = {r.partition: (r.delivered, r.first_offset, r.last_offset)
               for r in lines.sinks.delivery_summary(written).collect()}
    assert sum(v[0] for v in summary.values()) == 4
    assert all(first == 0 and last == n - 1 for n, first, last in summary.values())
    report = {r.line_no: r.status for r in lines.delivery_report(written, rejects).collect()}
    assert report == {1: "delivered", 2: "delivered", 3: "rejected", 5: "delivered", 6: "delivered"}


def test_route_write_and_value_file_sink(spark, scratch):
    import glob
    import os

    from logweave.plans import log_admin

    rows = [("orders-basic", p, o, T0, None if o % 4 == 0 else b"k", v)
            for p, o, v in [(0, 0, b"orderNumber-5"), (0, 1, b"bogus-1"), (1, 0, None), (1, 1, b"orderNumber-9"),
                            (0, 2, b"plain"), (1, 2, b"bogus-orderNumber-3")]]
    recs = spark.createDataFrame(rows, ENVELOPE_SCHEMA)
    routed = log_admin.fan_out(recs)
    log_admin.write_routes(routed.select("route", "partition", "offset", "key", "value"), f"{scratch}/routes")
    back = spark.read.parquet(f"{scratch}/routes")
    got = sorted((r.route, r.partition, r.offset) for r in back.collect())
    assert ("orders-numbered", 1, 2) in got and ("orders-bogus", 1, 2) in got
    assert ("orders-keyed", 1, 0) not in got and len(got) == routed.count()
    lines = log_admin.value_lines(recs)
    assert log_admin.value_file_sink(lines, f"{scratch}/values")
    assert not log_admin.value_file_sink(lines.limit(0), f"{scratch}/empty")
    assert not os.path.exists(f"{scratch}/empty")
    text = []
    for part in sorted(glob.glob(f"{scratch}/values/part-*")):
        text.extend(open(part).read().splitlines())
    by_partition = {}
    for r in lines.collect():
        by_partition.setdefault(r.partition, []).append((r.offset, r.line))
    for p, items in by_partition.items():
        want = [line for _, line in sorted(items)]
        assert [t for t in text if t in want] == want
