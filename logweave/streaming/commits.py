"""A live table that emits each changed total once per commit interval, not after every record.

Time is counted per partition: its clock stands at the greatest timestamp read
so far, so it never runs back, and a record belongs to the interval in which
it is read. An interval ends when a later record moves the clock past it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.functions.json import counter_value
from logweave.functions.text import utf8
from logweave.operators.aggregates import offset_bucket, running_aggregate
from logweave.session import list_names, new_run_dir, stored
from logweave.sources.store import KeyedStore
from logweave.streaming import runner

TOTALS = ["partition", "key", "interval_start", "updates", "total"]


def counter_totals_on_commit(spark: SparkSession, log_path: str, checkpoint: str, out: str, interval: str = "30 seconds",
                             glob: str | None = None, max_files_per_trigger: int | None = None, available_now: bool = True):
    """Write each key's total when an interval in which it changed has ended; ``committed_totals`` reads the table.

    Between batches the job stores the clocks, the totals by key, and the
    updates of the intervals that are still open. Offsets normally arrive in
    order. Where a partition's earlier offsets come after later ones, its
    intervals are formed again from all of its stored records, and
    the rows written for it before no longer count.
    """
    count, _ = counter_value(F.col("value"))
    stream = runner.file_stream(spark, log_path, glob=glob, max_files_per_trigger=max_files_per_trigger)
    records = stream.filter(F.col("topic") == "counters").select(
        "partition", "offset", "timestamp", utf8("key").alias("key"), count.alias("count"))
    write_records = runner.record_writer(f"{out}/_records", "partition", "offset")

    def start_of(time: str):
        return F.window(time, interval).getField("start")

    def clocks(new: DataFrame, batch_id: int) -> DataFrame:
        """Each partition's clock after the batch, where it began, and the first batch whose output counts."""
        read = new.groupBy("partition").agg(F.min("offset").alias("first"), F.max("offset").alias("end"), F.max("timestamp").alias("latest"))
        before = stored(lambda: spark.read.parquet(f"{out}/_clocks/{batch_id - 1}"))
        if before is None:
            before = spark.createDataFrame([], "partition int, last long, clock timestamp, since long")
        again = F.coalesce(F.col("first") <= F.col("last"), F.lit(False))
        return read.join(before.select("partition", "last", "clock", "since"), "partition", "full").select(
            "partition", F.greatest("last", "end").alias("last"), F.greatest("clock", "latest").alias("clock"),
            F.when(again | F.col("since").isNull(), F.lit(batch_id)).otherwise(F.col("since")).cast("long").alias("since"),
            again.alias("again"), F.when(~again, F.col("clock")).alias("begin"))

    def changes(rows: DataFrame, state: DataFrame, again: DataFrame, batch_id: int) -> DataFrame:
        """Updates and their sum per partition, key and interval, with the updates still open before the batch."""
        timed = running_aggregate(rows, ["partition"], ["offset"], offset_bucket("offset"), F.col("timestamp"), "max", "read_at")
        timed = timed.join(state.select("partition", "begin"), "partition").withColumn("read_at", F.greatest("read_at", "begin"))
        found = timed.filter(F.col("key").isNotNull() & F.col("count").isNotNull()).select(
            "partition", "key", start_of("read_at").alias("interval_start"), F.lit(1).cast("long").alias("updates"), "count")
        waiting = stored(lambda: spark.read.parquet(f"{out}/_open/{batch_id - 1}"))
        if waiting is not None:
            waiting = waiting.join(again, "partition", "left_anti")
            found = found.unionByName(waiting.drop("total").withColumn("count", F.lit(0).cast("long")))
        return found.groupBy("partition", "key", "interval_start").agg(F.sum("updates").alias("updates"), F.sum("count").alias("change"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_records(batch, batch_id)
        new = spark.read.parquet(f"{out}/_records/batch_id={batch_id}").select(*batch.columns)
        state = clocks(new, batch_id).persist()
        again = state.filter("again").select("partition")
        rows = new
        if not again.isEmpty():
            earlier = runner.read_batches(spark, f"{out}/_records").filter(F.col("batch_id") < batch_id)
            rows = rows.unionByName(earlier.select(*batch.columns).join(again, "partition", "left_semi"))
        changed = changes(rows, state, again, batch_id).persist()

        def merge(old: DataFrame | None, sums: DataFrame) -> DataFrame:
            both = sums if old is None else sums.unionByName(old.select(*sums.columns).join(again, "partition", "left_anti"))
            return both.groupBy("partition", "key").agg(F.sum("total").alias("total"))

        try:
            sums = changed.groupBy("partition", "key").agg(F.sum("change").alias("total"))
            old = KeyedStore(spark, f"{out}/_totals", "partition", "key").update(batch_id, sums, merge)
            # At most one row per key and interval is left here, however many records a key has.
            so_far = F.sum("change").over(Window.partitionBy("partition", "key").orderBy("interval_start"))
            totals = changed.withColumn("total", so_far)
            if old is not None:
                old = old.join(again, "partition", "left_anti").select("partition", "key", F.col("total").alias("before"))
                totals = totals.join(old, ["partition", "key"], "left").withColumn("total", F.col("total") + F.coalesce("before", F.lit(0)))
            totals = totals.join(state.select("partition", start_of("clock").alias("now")), "partition")
            ended = F.col("interval_start") < F.col("now")
            runner.batch_writer(out)(totals.filter(ended).select(*TOTALS), batch_id)
            totals.filter(~ended).select(*TOTALS).write.mode("overwrite").parquet(f"{out}/_open/{batch_id}")
            # Written last: a batch counts as done when its clocks are stored.
            state.coalesce(1).write.mode("overwrite").parquet(f"{out}/_clocks/{batch_id}")
        finally:
            changed.unpersist()
            state.unpersist()

    return runner.run(records, checkpoint, foreach_batch=handle, available_now=available_now)


def committed_totals(spark: SparkSession, out: str, with_open: bool = True) -> DataFrame:
    """Totals per partition, key and interval; ``with_open`` adds the intervals that have not ended yet."""
    last = max(int(name) for name in list_names(spark, f"{out}/_clocks/*"))
    since = spark.read.parquet(f"{out}/_clocks/{last}").select("partition", "since")
    emitted = runner.read_batches(spark, out).filter(F.col("batch_id") <= last).join(since, "partition")
    totals = emitted.filter(F.col("batch_id") >= F.col("since")).select(*TOTALS)
    return totals.unionByName(spark.read.parquet(f"{out}/_open/{last}")) if with_open else totals


def run_counter_totals_on_commit(spark: SparkSession, data_dir: str) -> DataFrame:
    base = new_run_dir(spark, "totals-on-commit")
    counter_totals_on_commit(spark, runner.table_files(data_dir, "topic_log"), f"{base}/checkpoint", f"{base}/out")
    return committed_totals(spark, f"{base}/out")
