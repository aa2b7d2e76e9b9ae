"""Jobs over the user changelog: the latest-value table and what derives from it."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators import tables as TB
from logweave.session import new_run_dir, stored
from logweave.sources.topics import read_table

USER_FIELDS = ["name", "address", "user_id"]


def _users(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_updates")


def latest_user_profiles(updates: DataFrame) -> DataFrame:
    """Each user's latest value with deletes applied (highest offset wins)."""
    latest = TB.table_latest(updates.select("key", "partition", "offset", "timestamp", "value"))
    return latest.select("key", *[F.col(f"value.{f}").alias(f) for f in USER_FIELDS],
                         "partition", "offset", "timestamp")


def users_by_name(updates: DataFrame) -> DataFrame:
    """Re-key users by name; the latest update by (timestamp, partition, offset) wins.

    The old key is not retracted. Tombstones carry no name and are dropped.
    """
    live = updates.filter(F.col("value").isNotNull())
    rekeyed = TB.rekey_latest(live, F.col("value.name"), ["timestamp", "partition", "offset"])
    return rekeyed.select(F.col("_new_key").alias("name"), F.col("key").alias("user_key"),
                          F.col("value.address").alias("address"), F.col("value.user_id").alias("user_id"),
                          "timestamp", "partition", "offset")


def user_change_events(updates: DataFrame) -> DataFrame:
    """The user table as a stream of change events, deletes included."""
    ev = TB.table_to_stream(updates)
    return ev.select("key", "partition", "offset", "timestamp", "is_delete",
                     *[F.col(f"value.{f}").alias(f) for f in USER_FIELDS])


def user_updates_per_commit(updates: DataFrame, interval: str = "30 seconds") -> DataFrame:
    """The last update of each user per commit interval."""
    kept = TB.latest_per_interval(updates.select("key", "partition", "offset", "timestamp", "value"), interval)
    return kept.select("key", "interval_start", "partition", "offset", "timestamp",
                       F.col("value").isNull().alias("is_delete"), F.col("value.name").alias("name"))


# --- incremental snapshot -------------------------------------------------

def merge_into_snapshot(current: DataFrame | None, increment: DataFrame) -> DataFrame:
    """Upsert changelog records into a stored latest-value table.

    The stored table keeps deleted keys as tombstone rows so that a later
    record with a lower offset cannot bring a deleted key back. Merging the
    same increment twice gives the same table.
    """
    inc = increment.filter(F.col("key").isNotNull()).select("key", "partition", "offset", "timestamp", "value")
    both = inc if current is None else current.unionByName(inc)
    return TB.table_latest(both, keep_tombstones=True)


class SnapshotStore:
    """A latest-value table stored by key-hash bucket, merged increment by increment.

    A merge reads only the buckets its increment touches and writes them once,
    as a new version beside the old one. The progress entry that follows
    switches readers to that version, so a merge stopped at any point leaves
    the table as it was and is simply run again. Its cost follows the
    increment, not the table. Choose ``buckets`` so that one bucket stays around
    a gigabyte: each is written as one file by one task.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = 16):
        self.spark, self.root, self.buckets = spark, root.rstrip("/"), buckets

    def _progress(self) -> list[dict]:
        log = stored(lambda: self.spark.read.text(f"{self.root}/_progress"))
        entries = [] if log is None else [json.loads(r.value) for r in log.collect()]
        return sorted(entries, key=lambda p: p["version"])

    def applied(self) -> set[str]:
        return {p["increment"] for p in self._progress()}

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64("key"), F.lit(self.buckets)).cast("int")

    def _stored(self, progress: list[dict], wanted: list[int] | None = None) -> DataFrame | None:
        """The current version of the wanted buckets, by default of all."""
        current = {b: p["version"] for p in progress for b in p["buckets"]}
        paths = [f"{self.root}/table/version={v}/bucket={b}" for b, v in sorted(current.items()) if wanted is None or b in wanted]
        if not paths:
            return None
        return self.spark.read.option("basePath", f"{self.root}/table").parquet(*paths).drop("version", "bucket")

    def merge(self, increment_id: str, increment: DataFrame) -> None:
        progress = self._progress()
        if increment_id in {p["increment"] for p in progress}:
            return
        inc = increment.filter(F.col("key").isNotNull())
        touched = sorted(r.bucket for r in inc.select(self._bucket().alias("bucket")).distinct().collect())
        version = len(progress)
        if touched:
            merged = merge_into_snapshot(self._stored(progress, touched), inc).withColumn("bucket", self._bucket())
            (merged.repartition("bucket").write.mode("overwrite").partitionBy("bucket")
             .parquet(f"{self.root}/table/version={version}"))
        entry = json.dumps({"increment": increment_id, "version": version, "buckets": touched})
        self.spark.createDataFrame([(entry,)], "value string").coalesce(1).write.mode("append").text(
            f"{self.root}/_progress")

    def table(self) -> DataFrame:
        cur = self._stored(self._progress())
        if cur is None:
            raise ValueError("no increment has been merged")
        live = cur.filter(F.col("value").isNotNull())
        return live.select("key", *[F.col(f"value.{f}").alias(f) for f in USER_FIELDS],
                           "partition", "offset", "timestamp")


def merge_user_snapshot(spark: SparkSession, updates: DataFrame, root: str,
                        cutoff: str = "2025-03-08 00:00:00") -> DataFrame:
    """Merge the changelog in two increments split at ``cutoff`` and return the stored table."""
    store = SnapshotStore(spark, root)
    ts = F.col("timestamp")
    cut = F.lit(cutoff).cast("timestamp")
    store.merge("before-cutoff", updates.filter(ts < cut))
    store.merge("from-cutoff", updates.filter(ts >= cut))
    return store.table()


def run_latest_user_profiles(spark, data_dir):
    return latest_user_profiles(_users(spark, data_dir))


def run_users_by_name(spark, data_dir):
    return users_by_name(_users(spark, data_dir))


def run_user_change_events(spark, data_dir):
    return user_change_events(_users(spark, data_dir))


def run_user_updates_per_commit(spark, data_dir):
    return user_updates_per_commit(_users(spark, data_dir))


def run_merge_user_snapshot(spark, data_dir, cutoff: str = "2025-03-08 00:00:00"):
    return merge_user_snapshot(spark, _users(spark, data_dir), new_run_dir(spark, "user-snapshot"), cutoff)
