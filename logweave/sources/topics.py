"""Topic logs: the record envelope, bounded scans and log maintenance jobs.

A topic is stored as a table of records ``(topic, partition, offset,
timestamp, key, value)``; ``(topic, partition, offset)`` identifies a record.
A consumer's dump may hold a record more than once, always as identical rows,
so every reader here delivers each record once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ENVELOPE = ["topic", "partition", "offset", "timestamp", "key", "value"]
RECORD_ID = ["topic", "partition", "offset"]

ENVELOPE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def distinct_records(log: DataFrame) -> DataFrame:
    """Each record once.

    Repeated deliveries of a record are identical rows, so dropping whole-row
    repeats is dropping repeated ids. Grouping by every column runs as a hash
    aggregate with map-side pre-aggregation, where a dedupe by id alone would
    need a sort-based ``first()`` over the binary payload columns.
    """
    return log.distinct()


def topic_records(log: DataFrame, topic: str) -> DataFrame:
    """The records of one topic, each once. The topic filter reaches the scan."""
    return distinct_records(log.filter(F.col("topic") == topic))


def topic_scan(log: DataFrame, topic: str) -> DataFrame:
    """Bounded read of a topic from its first record to its current end."""
    return topic_records(log, topic).select(*ENVELOPE)


def offset_scan(log: DataFrame, topic: str, partition: int, from_offset: int = 0) -> DataFrame:
    """Records of one partition of one topic from ``from_offset`` on, inclusive.

    An offset inside a gap starts at the next stored offset. The three
    predicates are pushed to the Parquet scan.
    """
    picked = log.filter((F.col("topic") == topic) & (F.col("partition") == partition)
                        & (F.col("offset") >= from_offset))
    return distinct_records(picked).select(*ENVELOPE)


def apply_retention(log: DataFrame, retention_ms: int = 7 * 24 * 3600 * 1000,
                    as_of=None) -> DataFrame:
    """Drop records older than ``as_of - retention_ms``; offsets are kept as they are.

    ``as_of`` defaults to the latest timestamp in the log, computed as a scalar
    subquery (one partial aggregate, no shuffle of records). Late records are
    judged by their own timestamp.
    """
    if as_of is None:
        ref = log.agg(F.max("timestamp")).scalar()
    else:
        ref = F.lit(as_of).cast("timestamp")
    cutoff = ref - F.make_dt_interval(secs=F.lit(retention_ms / 1000.0))
    kept = log.filter(F.col("timestamp") >= cutoff)
    return distinct_records(kept).select(*ENVELOPE)


def compact_log(log: DataFrame) -> DataFrame:
    """Keep each key's last record per topic partition, tombstones included.

    ``max_by`` aggregates partially before the shuffle, so a key holding a
    large share of the log costs one row per task, not one task for the key.
    Keyless records are kept, each once. Offsets are not renumbered.
    """
    keyed = (log.filter(F.col("key").isNotNull())
             .groupBy("topic", "partition", "key")
             .agg(F.max_by(F.struct("offset", "timestamp", "value"), "offset").alias("last"))
             .select("topic", "partition", "last.offset", "last.timestamp", "key", "last.value"))
    keyless = distinct_records(log.filter(F.col("key").isNull())).select(*ENVELOPE)
    return keyed.select(*ENVELOPE).unionByName(keyless)


def committed_positions(commits: DataFrame, group: str | None = None) -> DataFrame:
    """Each (group, topic, partition)'s current position: its latest commit.

    The latest commit by ``committed_at`` wins, ties broken by the larger
    ``next_offset``; resets back to earlier offsets are honoured.
    """
    if group is not None:
        commits = commits.filter(F.col("group_id") == group)
    return (commits.groupBy("group_id", "topic", "partition")
            .agg(F.max_by(F.struct("next_offset", "committed_at"),
                          F.struct("committed_at", "next_offset")).alias("c"))
            .select("group_id", "topic", "partition",
                    F.col("c.next_offset").alias("committed"),
                    F.col("c.committed_at").alias("last_commit")))


def resume_scan(log: DataFrame, commits: DataFrame, group: str, reset: bool = False) -> DataFrame:
    """Continue a consumer group from its committed positions.

    The group's topics are those it has commits for. A partition with a commit
    resumes at its position; a partition without one starts at its earliest
    record; ``reset`` replays everything. The positions table has one row per
    (topic, partition) of the group.
    """
    pos = committed_positions(commits, group)
    topics = pos.select("topic").distinct()
    picked = log.join(topics, "topic", "left_semi")
    if not reset:
        picked = (picked.join(pos.select("topic", "partition", "committed"),
                              ["topic", "partition"], "left")
                  .filter(F.col("offset") >= F.coalesce(F.col("committed"), F.lit(0)))
                  .drop("committed"))
    return distinct_records(picked).select(*ENVELOPE)


def next_positions(read: DataFrame, group: str) -> DataFrame:
    """New commits after a read: last offset + 1 for each partition read."""
    return (read.groupBy("topic", "partition")
            .agg((F.max("offset") + 1).alias("next_offset"))
            .select(F.lit(group).alias("group_id"), "topic", "partition", "next_offset",
                    F.current_timestamp().alias("committed_at")))
