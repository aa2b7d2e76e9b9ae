"""Writing records to topics: partition placement, dense offsets, repeat-safe appends.

Placement: a keyed record goes to ``hash(key) mod n`` (CRC-32 of the key
bytes), so equal keys share a partition and stay in order; keyless records
are dealt round-robin over the partitions in the input's order. Offsets are
numbered densely per partition in the input's order, continuing from the
partition's current end. Both numberings are running counts computed over
bounded ordered buckets, so a partition holding a third of the records is
still numbered by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators.aggregates import running_aggregate
from logweave.session import list_names, mark


def key_partition(key: Column, partitions: int) -> Column:
    """The partition of a keyed record: CRC-32 of the key bytes modulo ``partitions``."""
    return F.pmod(F.crc32(key.cast("binary")), F.lit(partitions)).cast("int")


def assign_partitions(df: DataFrame, partitions: int, order: list[str], bucket: Column,
                      key: str = "key", out: str = "partition", keyless_before: int = 0) -> DataFrame:
    """Add the target partition; keyless records go round-robin in ``order``.

    ``bucket`` must never decrease along ``order``. ``keyless_before`` is the
    number of keyless records already dealt, so a later batch continues the
    rotation.
    """
    keyed = df.filter(F.col(key).isNotNull()).withColumn(out, key_partition(F.col(key), partitions))
    # Only the keyless records need an order.
    dealt = running_aggregate(df.filter(F.col(key).isNull()), [], order, bucket, None, "count", "_seq", inclusive=False)
    turn = F.pmod(F.col("_seq") + F.lit(keyless_before), F.lit(partitions)).cast("int")
    return keyed.unionByName(dealt.withColumn(out, turn).drop("_seq"))


def assign_offsets(df: DataFrame, order: list[str], bucket: Column, partition: str = "partition",
                   start: DataFrame | None = None, out: str = "offset") -> DataFrame:
    """Number records densely per partition in ``order``, from 0 or from ``start``.

    ``start`` has one row per partition ``(partition, next_offset)``: the
    current end of an existing topic, so a second append continues it.
    """
    numbered = running_aggregate(df, [partition], order, bucket, None, "count", out, inclusive=False)
    if start is not None:
        numbered = (numbered.join(start.select(partition, "next_offset"), partition, "left")
                    .withColumn(out, F.col(out) + F.coalesce(F.col("next_offset"), F.lit(0)))
                    .drop("next_offset"))
    return numbered.withColumn(out, F.col(out).cast("long"))


class CommitLog:
    """The finished batches of a topic folder, and where each partition ends.

    Every entry holds the ends of all partitions, so an append reads the last
    entry alone, however many came before. The entry is what makes a batch
    part of the topic; the mark then put into the batch's own folder only
    makes it quick to find. Entries lie in folders of a thousand.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.number, self.last, self.ends = -1, None, {}
        groups = list_names(spark, f"{path}/_commits/*")
        entries = list_names(spark, f"{path}/_commits/{max(groups)}/*/_SUCCESS", above=1) if groups else []
        if not entries and len(groups) > 1:  # the first entry of a new folder was cut short
            groups.remove(max(groups))
            entries = list_names(spark, f"{path}/_commits/{max(groups)}/*/_SUCCESS", above=1)
        if entries:
            rows = spark.read.parquet(f"{path}/_commits/{max(groups)}/{max(entries)}").collect()
            self.number, self.last = int(max(groups)) * 1000 + int(max(entries)), rows[0].batch
            self.ends = {r.partition: (r.next_offset, r.keyless) for r in rows if r.partition is not None}

    def __contains__(self, batch_id: str) -> bool:
        return batch_id == self.last or bool(list_names(self.spark, f"{self.path}/batch={batch_id}/_committed"))

    def batches(self) -> list[str]:
        marked = {name.removeprefix("batch=") for name in list_names(self.spark, f"{self.path}/batch=*/_committed", above=1)}
        return sorted(marked | {self.last} - {None})

    def start(self) -> DataFrame:
        """Each partition's next offset: a table as small as the number of partitions."""
        return self.spark.createDataFrame([(p, n) for p, (n, _) in self.ends.items()], "partition int, next_offset long")

    def keyless(self) -> int:
        """Keyless records written so far."""
        return sum(n for _, n in self.ends.values())

    def commit(self, batch_id: str, ends: dict[int, tuple[int, int]]) -> None:
        """Add a batch by the new end and the number of new keyless records of each partition it reached."""
        if self.last is not None:
            mark(self.spark, f"{self.path}/batch={self.last}/_committed")
        for partition, (end, keyless) in ends.items():
            before, dealt = self.ends.get(partition, (0, 0))
            self.ends[partition] = max(before, end), dealt + keyless
        self.number, self.last = self.number + 1, batch_id
        rows = [(batch_id, p, *end) for p, end in self.ends.items()] or [(batch_id, None, None, None)]
        (self.spark.createDataFrame(rows, "batch string, partition int, next_offset long, keyless long").coalesce(1)
         .write.mode("overwrite").parquet(f"{self.path}/_commits/{self.number // 1000:09d}/{self.number % 1000:03d}"))
        mark(self.spark, f"{self.path}/batch={batch_id}/_committed")


def delivery_summary(written: DataFrame) -> DataFrame:
    """Per partition: records delivered, first and last offset."""
    return (written.groupBy("partition")
            .agg(F.count(F.lit(1)).alias("delivered"), F.min("offset").alias("first_offset"),
                 F.max("offset").alias("last_offset")))


def append_batch(records: DataFrame, path: str, batch_id: str, log: CommitLog | None = None) -> bool:
    """Append one batch of records to a topic folder, partitioned by partition.

    A batch is written under its own id and then recorded in the folder's
    commit log; a rerun of a recorded batch writes nothing, so a retried job
    never duplicates records, and a batch cut short before its commit is
    simply written again. Returns whether the batch was written now.
    """
    spark = records.sparkSession
    log = log or CommitLog(spark, path)
    if batch_id in log:
        return False
    records.write.mode("overwrite").partitionBy("partition").parquet(f"{path}/batch={batch_id}")
    schema = records.select("partition", *(c for c in records.columns if c != "partition")).schema
    ends = (spark.read.schema(schema).parquet(f"{path}/batch={batch_id}").groupBy("partition")
            .agg((F.max("offset") + 1).alias("next_offset"), F.count_if(F.col("key").isNull()).alias("keyless")).collect())
    log.commit(batch_id, {r.partition: (r.next_offset, r.keyless) for r in ends})
    return True


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """Records of all committed batches of a topic folder."""
    data = spark.read.option("basePath", path).parquet(*[f"{path}/batch={b}" for b in CommitLog(spark, path).batches()])
    return data.drop("batch")


def produce(records: DataFrame, topic_path: str, batch_id: str, partitions: int, order: list[str],
            bucket: Column, columns: list[str] | None = None) -> bool:
    """Append records to a topic folder as one repeat-safe batch.

    Keyed records go to ``crc32(key) mod partitions``, keyless ones
    round-robin; offsets continue each partition's end in ``order``. The
    records need a ``key`` column; ``columns`` are written, by default all.
    Returns whether the batch was written now (False for a rerun).
    """
    spark = records.sparkSession
    log = CommitLog(spark, topic_path)
    if batch_id in log:
        return False
    placed = assign_partitions(records, partitions, order, bucket, keyless_before=log.keyless())
    numbered = assign_offsets(placed, order, bucket, start=log.start())
    return append_batch(numbered.select("partition", "offset", *(columns or records.columns)), topic_path, batch_id, log)
