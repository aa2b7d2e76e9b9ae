"""Changelog tables: latest value per key, filters, re-keying and change streams.

A changelog is a stream of updates: a later record of a key replaces the
earlier one and a null value deletes the key. "Later" is log order, so the
highest offset wins even when its timestamp is older. Filters act on the
latest value: take the latest row first, then filter, or an overwritten value
would come back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Log order of a key's records: offset first; timestamp and partition break ties.
LOG_ORDER = ["offset", "timestamp", "partition"]


def table_latest(changelog: DataFrame, key: str = "key", order: list[str] | None = None,
                 keep_tombstones: bool = False) -> DataFrame:
    """The latest record of every non-null key.

    ``max_by`` over a struct of the whole row aggregates partially on the map
    side, so a hot key never gathers its records in one task. Tombstoned keys
    are absent unless ``keep_tombstones``.
    """
    order = order or LOG_ORDER
    cols = [c for c in changelog.columns if c != key]
    latest = (changelog.filter(F.col(key).isNotNull())
              .groupBy(key)
              .agg(F.max_by(F.struct(*cols), F.struct(*order)).alias("_r"))
              .select(key, "_r.*"))
    if not keep_tombstones:
        latest = latest.filter(F.col("value").isNotNull())
    return latest


def table_filter(changelog: DataFrame, predicate: Column) -> DataFrame:
    """``KTable.filter``: an update that fails the predicate becomes a tombstone."""
    return changelog.withColumn("value", F.when(F.col("value").isNotNull() & predicate, F.col("value")))


def table_map_values(changelog: DataFrame, fn) -> DataFrame:
    """``KTable.mapValues``: map live values; tombstones pass through."""
    return changelog.withColumn("value", F.when(F.col("value").isNotNull(), fn(F.col("value"))))


def table_to_stream(changelog: DataFrame) -> DataFrame:
    """One change event per update, deletes included and flagged."""
    return (changelog.filter(F.col("key").isNotNull())
            .withColumn("is_delete", F.col("value").isNull()))


def rekey_latest(changelog: DataFrame, new_key: Column, order: list[str]) -> DataFrame:
    """Re-key a table; the latest record by ``order`` wins a collision.

    The old key is not retracted, so a record still appears under an earlier
    new key when that key has no later record. After a re-key offsets of
    different keys are not comparable, hence the explicit ``order``.
    """
    rekeyed = changelog.withColumn("_new_key", new_key)
    cols = [c for c in rekeyed.columns if c != "_new_key"]
    return (rekeyed.filter(F.col("_new_key").isNotNull())
            .groupBy("_new_key")
            .agg(F.max_by(F.struct(*cols), F.struct(*order)).alias("_r"))
            .select("_new_key", "_r.*"))


def latest_per_interval(changelog: DataFrame, interval: str = "30 seconds",
                        key: str = "key") -> DataFrame:
    """The last update of each key per commit interval, as a cached table emits.

    Intervals are aligned to the epoch; a record belongs to the interval
    holding its timestamp; the highest offset of the interval wins.
    """
    w = F.window("timestamp", interval)
    cols = [c for c in changelog.columns if c != key]
    return (changelog.filter(F.col(key).isNotNull())
            .groupBy(key, w.getField("start").alias("interval_start"))
            .agg(F.max_by(F.struct(*cols), F.struct(*LOG_ORDER)).alias("_r"))
            .select(key, "interval_start", "_r.*"))
