"""Continuous versions of the topic jobs.

Each ``*_stream`` job reads its inputs as streams, keeps its state in the
checkpoint under the work folder, and can be stopped and restarted at any
batch. ``run_*`` functions run a job over stored tables as a bounded replay
(process everything available, then stop) and return its final output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from logweave.functions.json import counter_value
from logweave.functions.text import utf8
from logweave.operators.tables import LOG_ORDER
from logweave.plans.counters import running_sums
from logweave.plans.log_admin import PEEKED, peek_metrics
from logweave.plans.order_joins import WITHIN_MS, appliance_side, electronic_side
from logweave.plans.order_numbers import classify_order_numbers
from logweave.plans.payloads import decode_pageviews
from logweave.plans.registry import decode_framed
from logweave.session import new_run_dir, stored
from logweave.sources.store import KeyedStore, unseen
from logweave.sources.topics import ENVELOPE
from logweave.streaming import runner

ALL_TOPICS = ["orders-basic", "counters", "counters-avro", "pageviews", "purchases"]


# --- subscription and push queries ---------------------------------------------

def topic_subscribe(spark: SparkSession, log_path: str, checkpoint: str, sink: str,
                    topics: list[str] | None = None, glob: str | None = None,
                    max_files_per_trigger: int | None = None, available_now: bool = True):
    """Deliver every record of the subscribed topics once, in offset order within each batch and partition."""
    stream = runner.file_stream(spark, log_path, glob=glob, max_files_per_trigger=max_files_per_trigger)
    recs = runner.subscribe(stream, topics or ALL_TOPICS, dedupe=False).select(*ENVELOPE)
    return runner.run(recs, checkpoint, foreach_batch=runner.record_writer(sink, "topic", "partition", "offset"),
                      available_now=available_now)


def watched_topic_stream(spark: SparkSession, log_path: str, checkpoint: str, out: str, topic: str = "orders-basic",
                         max_files_per_trigger: int | None = None, available_now: bool = True):
    """Pass a topic's records on unchanged and count on the way what ``peek_metrics`` looks for.

    Each batch stores its counts beside the records, so ``watched_counts``
    gives them per batch and in total, also while the stream runs and after a restart.
    """
    stream = runner.file_stream(spark, log_path, max_files_per_trigger=max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        seen = Observation()
        runner.record_writer(out, "topic", "partition", "offset", watch=lambda rows: peek_metrics(rows, seen))(batch, batch_id)
        # A batch without new records has nothing to observe.
        counts = [seen.get.get(name, 0) for name in PEEKED]
        runner.batch_writer(f"{out}/_counts")(spark.createDataFrame([counts], ", ".join(f"{name} long" for name in PEEKED)), batch_id)

    return runner.run(runner.subscribe(stream, [topic], dedupe=False), checkpoint, foreach_batch=handle, available_now=available_now)


def watched_counts(spark: SparkSession, out: str) -> DataFrame:
    """The counts of ``watched_topic_stream`` per ``batch_id``, and in total where that is null."""
    return runner.read_batches(spark, f"{out}/_counts").rollup("batch_id").agg(*[F.sum(name).alias(name) for name in PEEKED])


def pageviews_push_query(spark: SparkSession, log_path: str, checkpoint: str, sink: str,
                         glob: str | None = None, max_files_per_trigger: int | None = None,
                         available_now: bool = True):
    """``SELECT * FROM pageviews EMIT CHANGES``: decoded views appended per batch."""
    stream = runner.file_stream(spark, log_path, glob=glob, max_files_per_trigger=max_files_per_trigger)
    views, _ = decode_pageviews(runner.subscribe(stream, ["pageviews"], dedupe=False))
    views.createOrReplaceTempView("pageviews_live")
    out = views.select("partition", "offset", "timestamp", "viewtime", "userid", "pageid")
    return runner.run(out, checkpoint, foreach_batch=runner.record_writer(sink, "partition", "offset"),
                      available_now=available_now)


# --- keyed state -------------------------------------------------------------------

def counter_totals_stream(spark: SparkSession, log_path: str, checkpoint: str, out: str,
                          glob: str | None = None, max_files_per_trigger: int | None = None,
                          available_now: bool = True):
    """Per-key totals as a stored table; each batch writes the rows of the keys it changed.

    A record counts once, however often and in whichever batches it comes. One
    bit for each offset is stored for that, so the query holds no state in memory.
    """
    stream = runner.file_stream(spark, log_path, glob=glob, max_files_per_trigger=max_files_per_trigger)
    recs = runner.subscribe(stream, ["counters"], dedupe=False).filter(F.col("key").isNotNull())
    count, _ = counter_value(F.col("value"))
    valid = recs.select(utf8("key").alias("key"), "partition", "offset", count.alias("count")).filter(F.col("count").isNotNull())

    def merge(old: DataFrame | None, new: DataFrame) -> DataFrame:
        both = new if old is None else old.unionByName(new)
        return both.groupBy("key").agg(F.sum("total").alias("total"), F.sum("records").alias("records"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = unseen(KeyedStore(spark, f"{out}/_seen", "partition", "block"), batch_id, batch)
        sums = new.groupBy("key").agg(F.sum("count").alias("total"), F.count(F.lit(1)).alias("records")).persist()
        try:
            totals = KeyedStore(spark, f"{out}/_totals", "key")
            old = totals.update(batch_id, sums, merge)
            changed = merge(None if old is None else old.join(sums.select("key"), "key", "left_semi"), sums)
            runner.batch_writer(out)(changed, batch_id)
        finally:
            sums.unpersist()

    return runner.run(valid, checkpoint, foreach_batch=handle, available_now=available_now)


def latest_per_key(updates: DataFrame) -> DataFrame:
    """Final table from per-batch update rows: each key's row of the latest batch."""
    cols = [c for c in updates.columns if c not in ("key", "batch_id")]
    return (updates.groupBy("key").agg(F.max_by(F.struct(*cols), "batch_id").alias("r"))
            .select("key", "r.*"))


def _json_counts(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid counters ``(key, partition, offset, count)`` of a batch of records with keys, and rejects."""
    count, error = counter_value(F.col("value"))
    rows = batch.filter(F.col("value").isNotNull()).select(
        utf8("key").alias("key"), "partition", "offset", count.alias("count"), error.alias("reason"))
    return (rows.filter(F.col("count").isNotNull()).drop("reason"),
            rows.filter(F.col("count").isNull()).select("partition", "offset", "reason"))


def running_count_stream(spark: SparkSession, log_path: str, checkpoint: str, out: str,
                         glob: str | None = None, max_files_per_trigger: int | None = None,
                         available_now: bool = True, topic: str = "counters", decode=_json_counts):
    """Per-key running sums of counters, one output row per record in (partition, offset) order.

    ``decode`` turns a batch into counters with ``key``, ``partition``,
    ``offset`` and ``count``, and rejects with a ``reason``, which are
    written under ``_rejects``. Each batch continues from its keys' last sums, which are stored beside the
    output. Records that arrive after later ones of their key are not lost:
    the key's rows are summed again and written under the new batch id.
    ``running_count_rows`` reads each record's latest row.
    """
    stream = runner.file_stream(spark, log_path, glob=glob, max_files_per_trigger=max_files_per_trigger)
    recs = stream.filter((F.col("topic") == topic) & F.col("key").isNotNull())

    def before(frame: DataFrame | None, batch_id: int) -> DataFrame | None:
        return None if frame is None else frame.filter(F.col("batch_id") < batch_id)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows, rejects = decode(batch)
        runner.batch_writer(f"{out}/_rejects")(rejects.distinct(), batch_id)
        rows = rows.distinct()
        ends = before(stored(lambda: spark.read.parquet(f"{out}/_ends")), batch_id)
        start = None
        if ends is not None:
            ends = ends.groupBy("key").agg(F.max_by(F.struct("last", "total"), "batch_id").alias("end"))
            first = rows.groupBy("key").agg(F.min(F.struct("partition", "offset")).alias("first")).join(ends, "key")
            late = first.filter(F.col("first") <= F.col("end.last")).select("key")
            start = first.join(late, "key", "left_anti").select("key", F.col("end.total").alias("start"))
            if not late.isEmpty():
                earlier = before(runner.read_batches(spark, out), batch_id).join(late, "key", "left_semi")
                rows = rows.unionByName(earlier.select(*rows.columns)).distinct()
        sums = running_sums(rows)
        if start is not None:
            sums = (sums.join(start, "key", "left")
                    .withColumn("running_sum", F.col("running_sum") + F.coalesce("start", F.lit(0))).drop("start"))
        runner.batch_writer(out)(sums, batch_id)
        last = F.struct("partition", "offset")
        (spark.read.parquet(f"{out}/batch_id={batch_id}").groupBy("key")
         .agg(F.max(last).alias("last"), F.max_by("running_sum", last).alias("total"))
         .withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(f"{out}/_ends/batch={batch_id}"))

    return runner.run(recs, checkpoint, foreach_batch=handle, available_now=available_now)


def running_count_rows(spark: SparkSession, out: str) -> DataFrame:
    """Each record's latest running sum from the output of ``running_count_stream``."""
    rows = runner.read_batches(spark, out)
    columns = [c for c in rows.columns if c != "batch_id"]
    return (rows.groupBy("partition", "offset").agg(F.max_by(F.struct(*columns), "batch_id").alias("r"))
            .select(*[F.col(f"r.{c}").alias(c) for c in columns]))


def running_count_avro_stream(spark: SparkSession, log_path: str, registry: DataFrame, checkpoint: str, out: str,
                              max_files_per_trigger: int | None = None, available_now: bool = True):
    """``running_count_stream`` for binary counters, read with the schemas that their values name."""
    def decode(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
        good, bad = decode_framed(batch, registry)
        good = good.filter(F.col("count").isNotNull())
        return good.select(utf8("key").alias("key"), "partition", "offset", "schema_id", "count"), bad

    return running_count_stream(spark, log_path, checkpoint, out, max_files_per_trigger=max_files_per_trigger,
                                available_now=available_now, topic="counters-avro", decode=decode)


def order_number_materialized(spark: SparkSession, log_path: str, checkpoint: str, changelog: str,
                              app_id: str = "order-number-table", glob: str | None = None,
                              max_files_per_trigger: int | None = None, available_now: bool = True):
    """The filtered order-number table as named state, its changelog written per batch.

    The state is the latest record of each key (``max_by`` in update mode);
    every batch appends, for each changed key, its order number or a delete.
    """
    stream = runner.file_stream(spark, log_path, glob=glob, max_files_per_trigger=max_files_per_trigger)
    recs = stream.filter((F.col("topic") == "orders-basic") & F.col("key").isNotNull())
    latest = (recs.groupBy("key")
              .agg(F.max_by(F.struct("partition", "offset", "timestamp", "value"), F.struct(*LOG_ORDER)).alias("r"))
              .select("key", "r.*"))
    write = runner.batch_writer(changelog)

    def emit(batch: DataFrame, batch_id: int) -> None:
        c = classify_order_numbers(batch)
        rows = c.select(utf8("key").alias("key"),
                        F.when(F.col("status") == "kept", F.col("order_number")).alias("order_number"),
                        "partition", "offset", "timestamp")
        write(rows, batch_id)

    return runner.run(latest, checkpoint, mode="update", foreach_batch=emit, name=app_id.replace("-", "_"),
                      available_now=available_now)


def materialized_table(spark: SparkSession, changelog: str) -> DataFrame:
    """The current table from a changelog of per-batch rows; deleted keys are absent."""
    return latest_per_key(runner.read_batches(spark, changelog)).filter(F.col("order_number").isNotNull())


# --- joins over streams --------------------------------------------------------------

def _bucketed_pairs(a: DataFrame, e: DataFrame, within_ms: int) -> DataFrame:
    """Stream-stream interval join on key plus a time bucket of the window's width.

    The appliance side is repeated into its own and the two neighbouring
    buckets, so each pair is found exactly once, and each arriving record is
    compared only with buffered records of its key in nearby time instead of
    every buffered record of the key. The time-range condition also lets
    Spark evict buffered rows once the watermark passes them.
    """
    width = max(within_ms * 1000, 1)
    ab = F.floor(F.unix_micros("a_ts") / F.lit(width)).cast("long")
    a3 = a.withColumn("_ajb", F.explode(F.array(ab - 1, ab, ab + 1)))
    e1 = e.withColumn("_ejb", F.floor(F.unix_micros("e_ts") / F.lit(width)).cast("long"))
    d = F.make_dt_interval(secs=F.lit(within_ms / 1000.0))
    cond = ((F.col("a_key") == F.col("e_key")) & (F.col("_ajb") == F.col("_ejb"))
            & F.col("e_ts").between(F.col("a_ts") - d, F.col("a_ts") + d))
    return a3.join(e1, cond).drop("_ajb", "_ejb")


def window_join_stream(spark: SparkSession, appliance: DataFrame, electronic: DataFrame, checkpoint: str,
                       sink: str, within_ms: int = WITHIN_MS, grace: str = "24 hours",
                       available_now: bool = True):
    """Pair orders within the window over live streams; state is kept only for the grace period.

    Both sides carry a watermark of ``grace``; Spark's symmetric hash join
    evicts a record once no partner can still arrive inside the window.
    """
    a = appliance_side(appliance.withWatermark("timestamp", grace))
    e = electronic_side(electronic.withWatermark("timestamp", grace))
    joined = _bucketed_pairs(a, e, within_ms)
    out = joined.select(F.col("a_key").alias("user_key"), "a_partition", "a_offset", "appliance_order_id",
                        "e_partition", "e_offset", "electronic_order_id",
                        F.greatest("a_ts", "e_ts").alias("time"), "appliance_id")
    return runner.run(out, checkpoint, sink, available_now=available_now)


# --- bounded replays over stored tables ---------------------------------------------------

def _dirs(spark, name):
    base = new_run_dir(spark, name)
    return f"{base}/checkpoint", f"{base}/out"


def run_topic_subscribe(spark: SparkSession, data_dir: str) -> DataFrame:
    cp, out = _dirs(spark, "subscribe")
    topic_subscribe(spark, runner.table_files(data_dir, "topic_log"), cp, out)
    return runner.read_batches(spark, out).select(*ENVELOPE)


def run_pageviews_push_query(spark: SparkSession, data_dir: str) -> DataFrame:
    cp, out = _dirs(spark, "pageviews-push")
    pageviews_push_query(spark, runner.table_files(data_dir, "topic_log"), cp, out)
    return runner.read_batches(spark, out).drop("batch_id")


def run_counter_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    cp, out = _dirs(spark, "counter-totals")
    counter_totals_stream(spark, runner.table_files(data_dir, "topic_log"), cp, out)
    return latest_per_key(runner.read_batches(spark, out)).select("key", "total", "records")


def run_running_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    cp, out = _dirs(spark, "running-count")
    running_count_stream(spark, runner.table_files(data_dir, "topic_log"), cp, out)
    return running_count_rows(spark, out)


def run_running_count_avro_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    cp, out = _dirs(spark, "running-count-avro")
    registry = spark.read.parquet(f"{data_dir}/schema_versions.parquet")
    running_count_avro_stream(spark, runner.table_files(data_dir, "topic_log"), registry, cp, out)
    return running_count_rows(spark, out)


def run_order_number_materialized(spark: SparkSession, data_dir: str) -> DataFrame:
    cp, out = _dirs(spark, "order-number-table")
    order_number_materialized(spark, runner.table_files(data_dir, "topic_log"), cp, out)
    return materialized_table(spark, out).select("key", "order_number", "partition", "offset", "timestamp")


def run_window_join_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    cp, out = _dirs(spark, "window-join")
    window_join_stream(spark, runner.table_stream(spark, data_dir, "appliance_orders"),
                       runner.table_stream(spark, data_dir, "electronic_orders"), cp, out)
    return spark.read.parquet(out).drop("appliance_id")


# --- producer files ------------------------------------------------------------------------

def lines_to_topic_stream(spark: SparkSession, text_root: str, topic_path: str, checkpoint: str,
                          rejects_path: str, partitions: int = 6, file_name=None,
                          max_files_per_trigger: int | None = None, available_now: bool = True):
    """Watch a folder of ``key-value`` text files and append each new file's lines to a topic.

    The file source hands every file to exactly one micro-batch and records
    it in the checkpoint, so a restart picks up new files only; each batch is
    appended under its batch id with offsets continuing each partition, and a
    rerun of a committed batch writes nothing.
    """
    from logweave.plans.lines import number_lines, produce_lines

    reader = spark.readStream.option("lineSep", "\n").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    raw = reader.text(text_root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        scan = batch.select(F.input_file_name().alias("_path"), F.input_file_block_start().alias("_block"),
                            F.monotonically_increasing_id().alias("_pos"), F.col("value").alias("line"))
        # The batch is used by several actions (placement, write, report); keep
        # its numbered lines in memory for the batch instead of rescanning.
        lines = number_lines(scan, file_name).persist()
        try:
            report, _ = produce_lines(spark, lines, topic_path, str(batch_id), partitions, prefix="")
            (report.filter(F.col("status") == "rejected").write.mode("overwrite")
             .parquet(f"{rejects_path}/batch_id={batch_id}"))
        finally:
            lines.unpersist()

    return runner.run(raw, checkpoint, foreach_batch=handle, available_now=available_now)


# --- one total over all keys ----------------------------------------------------------------

def counter_total_stream(spark: SparkSession, log_path: str, checkpoint: str, out: str,
                         glob: str | None = None, max_files_per_trigger: int | None = None,
                         available_now: bool = True):
    """One running total over all keys, carried from batch to batch and across restarts.

    Each micro-batch is summed in (timestamp, partition, offset) order with
    the bucketed running sum, starting from the total left by the previous
    batch; that total is stored per batch id beside the output, so a rerun of
    a batch finds the same starting point and rewrites the same rows.
    """
    from logweave.plans.counters import running_total

    stream = runner.file_stream(spark, log_path, glob=glob, max_files_per_trigger=max_files_per_trigger)
    recs = runner.subscribe(stream, ["counters"])

    def carried(batch_id: int) -> int:
        prev = stored(lambda: spark.read.parquet(f"{out}/_totals"))
        if prev is None:
            return 0
        prev = prev.filter(F.col("batch_id") < batch_id)
        row = prev.agg(F.max_by("total", "batch_id").alias("t")).first()
        return int(row.t) if row and row.t is not None else 0

    def handle(batch: DataFrame, batch_id: int) -> None:
        start = carried(batch_id)
        total, _ = running_total(batch)
        path = f"{out}/batch_id={batch_id}"
        total.withColumn("total", F.col("total") + F.lit(start)).write.mode("overwrite").parquet(path)
        written = spark.read.parquet(path)
        end = written.agg(F.max_by("total", F.struct("timestamp", "partition", "offset")).alias("t")).first().t
        spark.createDataFrame([(batch_id, start if end is None else int(end))], "batch_id long, total long") \
            .coalesce(1).write.mode("overwrite").parquet(f"{out}/_totals/batch={batch_id}")

    return runner.run(recs, checkpoint, foreach_batch=handle, available_now=available_now)


def read_totals(spark: SparkSession, out: str) -> DataFrame:
    """Rows written by ``counter_total_stream``."""
    return spark.read.option("basePath", out).parquet(f"{out}/batch_id=*").drop("batch_id")
