"""Stream-stream window joins, stream-table as-of joins and table lookups.

Window join: every pair of records with equal keys whose timestamps are at
most ``within`` apart, in either direction, both bounds inclusive. A plain
equi-join on the key would compare every pair of a key's records, which for
a key present throughout the log is quadratic. Both sides are therefore cut
into time buckets of width ``within``; a left record can only match right
records of its own bucket or the two next to it, so the join key is
``(key, bucket)`` and each task compares only neighbouring records. The right
side is the one repeated into three buckets, so a left join keeps unmatched
left records by itself and the pairs are formed once.

As-of join: each event takes the table's value as it stood at the event's
time: the key's last version with ``version time <= event time`` (ties: the
highest offset). It is a running "latest version" over the union of versions
and events, computed with the bucketed running aggregate, so a hot key is
spread over many tasks and no version is ever dropped or capped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.operators.aggregates import running_aggregate, time_bucket


def _micros(ts: str) -> Column:
    return F.unix_micros(F.col(ts))


def window_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                left_ts: str, right_ts: str, within_ms: int, how: str = "inner") -> DataFrame:
    """Join two streams on key within a symmetric time window.

    ``how`` is ``inner``, ``left`` or ``outer``. Null keys never match. For
    ``left`` and ``outer`` each unmatched record of the kept side(s) appears
    once with the other side's columns null. Column names of the two sides
    must be distinct.
    """
    if how not in ("inner", "left", "outer"):
        raise ValueError(f"unknown join type {how}")
    width = max(within_ms * 1000, 1)

    def bucket(ts: str) -> Column:
        return F.floor(_micros(ts) / F.lit(width)).cast("long")

    def around(df: DataFrame, key: str, ts: str) -> DataFrame:
        """The records that can match, repeated into their own and the two neighbouring buckets."""
        at = bucket(ts)
        return df.filter(F.col(key).isNotNull()).withColumn("_near", F.explode(F.array(at - 1, at, at + 1)))

    delta = F.abs(_micros(left_ts) - _micros(right_ts))
    cond = ((F.col(left_key) == F.col(right_key)) & (F.col("_at") == F.col("_near"))
            & (delta <= F.lit(within_ms * 1000)))
    out = (left.withColumn("_at", bucket(left_ts))
           .join(around(right, right_key, right_ts), cond, "inner" if how == "inner" else "left").drop("_at", "_near"))
    if how != "outer":
        return out
    alone = right.withColumn("_at", bucket(right_ts)).join(around(left, left_key, left_ts), cond, "left_anti")
    return out.unionByName(alone.drop("_at"), allowMissingColumns=True)


def asof_join(events: DataFrame, versions: DataFrame, key: str, event_ts: str,
              version_ts: str = "timestamp", version_order: str = "offset",
              version_value: str = "value", out: str = "version",
              how: str = "left") -> DataFrame:
    """Attach to each event the key's latest version at or before the event's time.

    ``out`` is a struct ``(ts, ord, value)`` of that version, null when there
    is none; a tombstone version has a null ``value``. A version stamped
    exactly at the event's time counts. Table updates alone emit nothing.
    With ``how="inner"`` only events whose version exists and is live remain.
    """
    ev_cols = events.columns
    ev = events.select(*[F.col(c) for c in ev_cols],
                       F.col(key).alias("_k"), F.col(event_ts).alias("_ts"),
                       F.lit(1).alias("_kind"), F.lit(None).cast("long").alias("_vord"),
                       F.lit(None).alias("_vval"))
    vv = versions.filter(F.col(key).isNotNull()).select(
        F.col(key).alias("_k"), F.col(version_ts).alias("_ts"), F.lit(0).alias("_kind"),
        F.col(version_order).cast("long").alias("_vord"), F.col(version_value).alias("_vval"))
    vval_type = vv.schema["_vval"].dataType
    ev = ev.withColumn("_vval", F.col("_vval").cast(vval_type))
    both = ev.unionByName(vv, allowMissingColumns=True).withColumn("_tsu", _micros("_ts"))
    version = F.when(F.col("_kind") == 0, F.struct(F.col("_ts").alias("ts"), F.col("_vord").alias("ord"),
                                                   F.col("_vval").alias("value")))
    bucket = time_bucket(both, "_tsu")
    ran = running_aggregate(both, ["_k"], ["_tsu", "_kind", "_vord"], bucket, version, "max", out)
    result = ran.filter(F.col("_kind") == 1).select(*ev_cols, out)
    if how == "inner":
        result = result.filter(F.col(out).isNotNull() & F.col(f"{out}.value").isNotNull())
    return result


def lookup_join(stream: DataFrame, table: DataFrame, stream_key: Column, table_key: str,
                how: str = "left") -> DataFrame:
    """Look each event up in a table by a key derived from the event, ignoring time.

    The join strategy follows measured sizes: Spark broadcasts the table when
    its size is known to be small and otherwise shuffles both sides (adaptive
    execution splits a hot key's partition).
    """
    return stream.join(table, stream_key == F.col(table_key), how)


def table_table_join(left: DataFrame, right: DataFrame, key: str, how: str = "outer") -> DataFrame:
    """Join two latest-value tables on their key; either side may be absent."""
    return left.join(right, key, how)
