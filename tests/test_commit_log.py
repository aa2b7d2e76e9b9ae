"""The commit log of a topic folder: short to read, and right after a stop at any point."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from logweave.session import list_names, mark
from logweave.sources import sinks

COLUMNS = "partition int, offset long, key binary"


def test_an_append_reads_one_entry_and_continues(spark, scratch):
    for i in range(4):
        batch = spark.createDataFrame([(0, 2 * i, b"a"), (0, 2 * i + 1, None), (i, 10 * i + 5, None)][i == 0:], COLUMNS)
        assert sinks.append_batch(batch, scratch, f"b{i}") and not sinks.append_batch(batch, scratch, f"b{i}")
    log = sinks.CommitLog(spark, scratch)
    assert log.number == 3 and log.keyless() == 8 and log.ends[0][0] == 8 and log.ends[3] == (36, 1)
    assert spark.read.parquet(f"{scratch}/_commits/000000000/003").count() == 4
    assert all(f"b{i}" in log for i in range(4)) and "b9" not in log and log.batches() == ["b0", "b1", "b2", "b3"]


def test_a_stop_before_or_after_the_entry(spark, scratch, monkeypatch):
    first, second = (spark.createDataFrame([(0, o, b"k")], COLUMNS) for o in (0, 1))
    sinks.append_batch(first, scratch, "first")

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:  # the records are there, the entry is not
        m.setattr(sinks.CommitLog, "commit", stop)
        with pytest.raises(RuntimeError):
            sinks.append_batch(second, scratch, "second")
    assert sinks.read_topic(spark, scratch).count() == 1
    with monkeypatch.context() as m:  # the entry is there, the mark is not
        m.setattr(sinks, "mark", lambda s, path: stop() if "second" in path else mark(s, path))
        with pytest.raises(RuntimeError):
            sinks.append_batch(second, scratch, "second")
    assert not sinks.append_batch(second, scratch, "second") and sinks.read_topic(spark, scratch).count() == 2
    sinks.append_batch(spark.createDataFrame([], COLUMNS), scratch, "empty")
    assert len(list_names(spark, f"{scratch}/batch=*/_committed")) == 3 and sinks.CommitLog(spark, scratch).ends == {0: (2, 0)}
    assert sinks.read_topic(spark, scratch).agg(F.max("offset")).first()[0] == 1
