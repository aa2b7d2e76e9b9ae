"""Jobs over the stored topic log: scans, maintenance, consumer positions and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from logweave.functions.text import utf8
from logweave.operators.aggregates import offset_bucket, running_aggregate
from logweave.sources import topics as T
from logweave.sources.topics import ENVELOPE, read_table


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_log")


def run_topic_scan(spark: SparkSession, data_dir: str, topic: str = "pageviews") -> DataFrame:
    return T.topic_scan(_log(spark, data_dir), topic)


def run_offset_scan(spark: SparkSession, data_dir: str, topic: str = "orders-basic",
                    partition: int = 1, from_offset: int = 0) -> DataFrame:
    return T.offset_scan(_log(spark, data_dir), topic, partition, from_offset)


def run_apply_retention(spark: SparkSession, data_dir: str, retention_ms: int = 604800000,
                        as_of=None) -> DataFrame:
    return T.apply_retention(_log(spark, data_dir), retention_ms, as_of)


def run_compact_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.compact_log(_log(spark, data_dir))


def rewrite_topic(records: DataFrame, path: str) -> None:
    """Write a topic's remaining records (after retention or compaction) to a new folder, by topic and partition.

    A large partition is spread over several files, each an ordered run of offsets.
    """
    order = ["topic", "partition", "offset"]
    records.repartitionByRange(*order).sortWithinPartitions(*order).write.partitionBy("topic", "partition").parquet(path)


def partition_offset_summary(log: DataFrame) -> DataFrame:
    """Rows, distinct records, offset range and gaps, time range, nulls per topic partition.

    Two aggregation levels: per record (the shuffle is spread by offset, so a
    large partition does not land in one task), then per partition, where the
    map-side partial aggregate leaves one row per task and partition.
    """
    per_record = (log.groupBy("topic", "partition", "offset")
                  .agg(F.count(F.lit(1)).alias("copies"), F.min("timestamp").alias("ts"),
                       F.max(F.col("key").isNull().cast("int")).alias("nk"),
                       F.max(F.col("value").isNull().cast("int")).alias("tomb")))
    return (per_record.groupBy("topic", "partition")
            .agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("records"),
                 F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
                 F.min("ts").alias("min_timestamp"), F.max("ts").alias("max_timestamp"),
                 F.sum("nk").alias("null_keys"), F.sum("tomb").alias("tombstones"))
            .select("topic", "partition", "rows", "records",
                    (F.col("rows") - F.col("records")).alias("repeated_rows"),
                    "min_offset", "max_offset",
                    (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).alias("missing_offsets"),
                    "min_timestamp", "max_timestamp",
                    F.col("null_keys").cast("long").alias("null_keys"),
                    F.col("tombstones").cast("long").alias("tombstones")))


def key_skew_profile(log: DataFrame) -> DataFrame:
    """Per topic: records, keyless records, distinct keys and the busiest key's share."""
    per_key = (T.distinct_records(log.select("topic", "partition", "offset", "key"))
               .groupBy("topic", "key").agg(F.count(F.lit(1)).alias("n")))
    top = F.min(F.when(F.col("key").isNotNull(), F.struct((-F.col("n")).alias("neg"), F.col("key").alias("k"))))
    prof = (per_key.groupBy("topic")
            .agg(F.sum("n").alias("records"),
                 F.sum(F.when(F.col("key").isNull(), F.col("n")).otherwise(0)).alias("null_key_records"),
                 F.count("key").alias("distinct_keys"),
                 top.alias("top")))
    return prof.select("topic", "records", F.col("null_key_records").cast("long").alias("null_key_records"),
                       "distinct_keys", utf8(F.col("top.k")).alias("top_key"),
                       (-F.col("top.neg")).alias("top_key_records"),
                       ((-F.col("top.neg")) / F.col("records")).cast("double").alias("top_key_share"))


def late_records(log: DataFrame, grace_ms: int = 24 * 3600 * 1000) -> DataFrame:
    """Records stamped more than ``grace_ms`` before the latest earlier record of their partition.

    ``max_seen`` is a running maximum over offset order within each topic
    partition, computed over bounded offset buckets so a busy partition is
    spread over many tasks.
    """
    recs = log.select("topic", "partition", "offset", "timestamp")
    ran = running_aggregate(recs, ["topic", "partition"], ["offset"], offset_bucket("offset"),
                            F.col("timestamp"), "max", "max_seen", inclusive=False, drop_repeats=True)
    lateness = F.floor((F.unix_micros("max_seen") - F.unix_micros("timestamp")) / 1000).cast("long")
    return (ran.filter(F.col("timestamp") < F.col("max_seen") - F.make_dt_interval(secs=F.lit(grace_ms / 1000.0)))
            .select("topic", "partition", "offset", "timestamp", "max_seen", lateness.alias("lateness_ms")))


def late_counts(late: DataFrame) -> DataFrame:
    """Number of late records per topic."""
    return late.groupBy("topic").agg(F.count(F.lit(1)).alias("late_records"))


def consumer_lag(log: DataFrame, commits: DataFrame) -> DataFrame:
    """How far each group's committed position trails the end of each partition it reads.

    The positions table has one row per (group, topic, partition): it grows
    with consumer metadata, not with the log.
    """
    pos = T.committed_positions(commits)
    recs = log.select("topic", "partition", "offset").distinct()
    ends = recs.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))
    pending = (recs.join(pos.select("group_id", "topic", "partition", "committed"),
                         ["topic", "partition"])
               .filter(F.col("offset") >= F.col("committed"))
               .groupBy("group_id", "topic", "partition").agg(F.count(F.lit(1)).alias("pending")))
    return (pos.join(ends, ["topic", "partition"], "left")
            .join(pending, ["group_id", "topic", "partition"], "left")
            .select("group_id", "topic", "partition", "committed", "end_offset",
                    (F.col("end_offset") - F.col("committed")).alias("lag"),
                    F.coalesce(F.col("pending"), F.lit(0)).cast("long").alias("pending"),
                    "last_commit"))


def print_records(records: DataFrame, label: str) -> DataFrame:
    """Render records as ``[label]: key, value`` lines; null shows as the text ``null``."""
    line = F.concat(F.lit(f"[{label}]: "), F.coalesce(utf8("key"), F.lit("null")), F.lit(", "),
                    F.coalesce(utf8("value"), F.lit("null")))
    return records.select("partition", "offset", line.alias("line"))


def buyer_purchase_summary(log: DataFrame) -> DataFrame:
    """Purchases per buyer and the item of the buyer's latest purchase (highest offset)."""
    recs = T.topic_records(log, "purchases").filter(F.col("key").isNotNull() & F.col("value").isNotNull())
    return (recs.groupBy("key")
            .agg(F.count(F.lit(1)).alias("purchases"),
                 F.max_by("value", F.struct("offset", "timestamp", "partition")).alias("latest"))
            .select(utf8("key").alias("buyer"), "purchases", utf8("latest").alias("latest_item")))


ROUTES = [
    ("orders-numbered", lambda: F.col("value").cast("string").contains("orderNumber-")),
    ("orders-bogus", lambda: F.col("value").cast("string").startswith("bogus-")),
    ("orders-keyed", lambda: F.col("key").isNotNull()),
]


def fan_out(records: DataFrame, routes=None) -> DataFrame:
    """Send each record down every route whose filter it passes (one row per record and route)."""
    routes = routes or ROUTES
    tags = F.array_compact(F.array(*[F.when(pred(), F.lit(name)) for name, pred in routes]))
    return records.select(F.explode(tags).alias("route"), *records.columns)


def write_routes(routed: DataFrame, path: str) -> None:
    """One write for all child topics, partitioned by route."""
    routed.write.mode("append").partitionBy("route").parquet(path)


# What peek_metrics counts.
PEEKED = ["records", "with_marker", "bogus", "tombstones"]


def peek_metrics(records: DataFrame, counts: str | Observation = "order_metrics") -> DataFrame:
    """Pass records through unchanged while counting markers, bogus values and deletes.

    The counts are gathered by ``observe`` as the rows flow, with no extra
    pass over the data. In a batch job pass an ``Observation`` and read its
    ``get`` after an action; in a stream pass a name, under which each
    batch's progress reports its counts.
    """
    text = F.col("value").cast("string")
    return records.observe(
        counts,
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.coalesce(text.contains("orderNumber-"), F.lit(False))).alias("with_marker"),
        F.count_if(F.coalesce(text.startswith("bogus-"), F.lit(False))).alias("bogus"),
        F.count_if(F.col("value").isNull()).alias("tombstones"))


def value_lines(records: DataFrame) -> DataFrame:
    """Each record's value as one line of text; tombstones write nothing."""
    return records.filter(F.col("value").isNotNull()).select("partition", "offset", utf8("value").alias("line"))


def value_file_sink(lines: DataFrame, path: str) -> bool:
    """Append values as text lines, in offset order within each partition.

    Range partitioning by ``(partition, offset)`` keeps each file an ordered
    run while spreading a busy partition over several files; their number
    follows the data. An empty batch writes no file. Returns whether anything
    was written.
    """
    if lines.isEmpty():
        return False
    (lines.repartitionByRange("partition", "offset")
     .sortWithinPartitions("partition", "offset")
     .select("line").write.mode("append").text(path))
    return True


def run_consumer_lag(spark, data_dir):
    return consumer_lag(_log(spark, data_dir), read_table(spark, data_dir, "offset_commits"))


def run_partition_offset_summary(spark, data_dir):
    return partition_offset_summary(_log(spark, data_dir))


def run_key_skew_profile(spark, data_dir):
    return key_skew_profile(_log(spark, data_dir))


def run_late_record_audit(spark, data_dir, grace_ms: int = 24 * 3600 * 1000):
    return late_records(_log(spark, data_dir), grace_ms)


def run_print_records(spark, data_dir, topic: str = "purchases", label: str | None = None):
    return print_records(T.topic_records(_log(spark, data_dir), topic), label or topic)


def run_resume_from_commits(spark, data_dir, group: str = "file-writer", reset: bool = False):
    return T.resume_scan(_log(spark, data_dir), read_table(spark, data_dir, "offset_commits"), group, reset)


def run_buyer_purchase_summary(spark, data_dir):
    return buyer_purchase_summary(_log(spark, data_dir))


def run_route_order_records(spark, data_dir):
    recs = T.topic_records(_log(spark, data_dir), "orders-basic")
    return fan_out(recs).select("route", "partition", "offset", "key", "value")


def run_peek_order_metrics(spark, data_dir):
    return peek_metrics(T.topic_records(_log(spark, data_dir), "orders-basic").select(*ENVELOPE))


def run_topic_to_value_file(spark, data_dir):
    return value_lines(T.topic_records(_log(spark, data_dir), "orders-basic"))


def hourly_volume(log: DataFrame) -> DataFrame:
    """Per topic and UTC hour: records, payload bytes, keyless records and deletes.

    A capacity view of the log (what retention and partition counts are
    sized by). Repeats are dropped on the narrow per-record rows first; the
    hourly sums are then a plain hash aggregate.
    """
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("timestamp") / 3600) * 3600)
    per_record = log.select(
        "topic", "partition", "offset", hour.alias("hour"),
        (F.coalesce(F.length("key"), F.lit(0)) + F.coalesce(F.length("value"), F.lit(0))).alias("bytes"),
        F.col("key").isNull().alias("keyless"), F.col("value").isNull().alias("tombstone")).distinct()
    return (per_record.groupBy("topic", "hour")
            .agg(F.count(F.lit(1)).alias("records"), F.sum("bytes").cast("long").alias("bytes"),
                 F.count_if("keyless").alias("keyless_records"), F.count_if("tombstone").alias("tombstones")))


def group_lag_totals(lag: DataFrame) -> DataFrame:
    """Per consumer group: partitions read, records pending, largest lag and oldest position."""
    return (lag.groupBy("group_id")
            .agg(F.count(F.lit(1)).alias("partitions"), F.sum("pending").cast("long").alias("pending"),
                 F.max("lag").alias("max_lag"), F.min("last_commit").alias("oldest_commit")))


def run_topic_hourly_volume(spark, data_dir):
    return hourly_volume(_log(spark, data_dir))


def run_consumer_group_lag_totals(spark, data_dir):
    return group_lag_totals(run_consumer_lag(spark, data_dir))
