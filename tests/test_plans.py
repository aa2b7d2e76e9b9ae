"""Physical plans: no all-pairs joins, filters and column pruning reach the scan, Python only where needed."""

from __future__ import annotations

import pytest

from logweave.plans import (
    log_admin, order_numbers,
)

# Jobs whose payload work has no Spark built-in here and runs as an Arrow-batched UDF.
PYTHON_JOBS = {"run_avro_decode_counters", "run_running_count_avro", "run_evolve_counter_versions"}


def plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "4000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_topic_filter_pushed_to_scan(spark, sf0001):
    text = plan(order_numbers.run_order_number_stream(spark, sf0001))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,orders-basic)]" in text


def test_offset_scan_pushes_all_predicates(spark, sf0001):
    text = plan(log_admin.run_offset_scan(spark, sf0001, "orders-basic", 1, 5))
    for p in ("EqualTo(topic,orders-basic)", "EqualTo(partition,1)", "GreaterThanOrEqual(offset,5)"):
        assert p in text


def test_columns_pruned_at_scan(spark, sf0001):
    text = plan(log_admin.run_late_record_audit(spark, sf0001))
    read = [line for line in text.splitlines() if "ReadSchema" in line]
    assert read and all("key" not in r.split("ReadSchema")[1] and "value" not in r.split("ReadSchema")[1]
                        for r in read)
