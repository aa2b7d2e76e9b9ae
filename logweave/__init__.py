"""Spark jobs for keyed event logs and changelog tables.

A topic is an append-only table of records ``(topic, partition, offset,
timestamp, key, value)``. The operators here read such logs, decode their
payloads, keep latest-value tables, join streams with each other and with
tables, and write records back as topics. Every operator is a function from
DataFrame to DataFrame, so the same code runs over stored history (batch) and,
where noted, over a live stream.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming", "session"]
