"""Totals that are emitted once per commit interval."""

from __future__ import annotations

import datetime as dt

from logweave.sources.topics import ENVELOPE_SCHEMA
from logweave.streaming import commits

T0 = dt.datetime(2025, 3, 1)


def _file(spark, folder, *records):
    """Store counter records (partition, offset, second, key, value), all made up for the test, as one file."""
    rows = [("counters", p, o, T0 + dt.timedelta(seconds=s), None if k is None else k.encode(), None if v is None else v.encode())
            for p, o, s, k, v in records]
    spark.createDataFrame(rows, ENVELOPE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _n(count):
    return f'{{"count":{count}}}'


def _totals(table):
    return sorted((r.partition, r.key, int((r.interval_start - T0).total_seconds()), r.updates, r.total) for r in table.collect())


def test_totals_are_emitted_when_their_interval_has_ended(spark, scratch):
    log, run = f"{scratch}/log", lambda: commits.counter_totals_on_commit(spark, log, f"{scratch}/cp", f"{scratch}/out")
    _file(spark, log, (0, 0, 1, "a", _n(5)), (0, 1, 2, "a", _n(6)), (0, 1, 2, "a", _n(6)), (0, 2, 3, "b", _n(1)), (1, 0, 1, "a", _n(9)))
    run()
    assert _totals(commits.committed_totals(spark, f"{scratch}/out", with_open=False)) == []
    assert _totals(commits.committed_totals(spark, f"{scratch}/out")) == [(0, "a", 0, 2, 11), (0, "b", 0, 1, 1), (1, "a", 0, 1, 9)]

    # After a restart: one more update of the open interval, then a record without a key moves the clock on.
    # The value that follows has an early timestamp, but is read in the later interval.
    _file(spark, log, (0, 3, 29, "a", _n(-1)), (0, 4, 65, None, "x"), (0, 6, 10, "a", _n(100)), (0, 7, 66, "b", '{"count":"7"}'))
    run()
    ended = [(0, "a", 0, 3, 10), (0, "b", 0, 1, 1)]
    assert _totals(commits.committed_totals(spark, f"{scratch}/out", with_open=False)) == ended
    assert _totals(commits.committed_totals(spark, f"{scratch}/out")) == sorted([*ended, (0, "a", 60, 1, 110), (1, "a", 0, 1, 9)])

    # Offset 5 comes late and moves the clock: offset 6 now belongs to its interval.
    _file(spark, log, (0, 5, 95, "b", _n(2)), (0, 4, 65, None, "x"), (1, 1, 31, "a", None))
    run()
    assert _totals(commits.committed_totals(spark, f"{scratch}/out")) == sorted(
        [*ended, (0, "a", 90, 1, 110), (0, "b", 90, 1, 3), (1, "a", 0, 1, 9)])
    assert (1, "a", 0, 1, 9) in _totals(commits.committed_totals(spark, f"{scratch}/out", with_open=False))
    _file(spark, log, (0, 8, 125, "b", _n(4)))
    run()
    assert _totals(commits.committed_totals(spark, f"{scratch}/out")) == sorted(
        [*ended, (0, "a", 90, 1, 110), (0, "b", 90, 1, 3), (0, "b", 120, 1, 7), (1, "a", 0, 1, 9)])
