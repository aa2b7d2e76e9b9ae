"""Streaming sources and sinks: topics read as file streams, checkpointed outputs.

A stored topic folder is read with ``readStream`` and the declared envelope
schema (no inference); new files are picked up as they arrive, and the
checkpoint holds the read positions, so a restarted query resumes with no
loss or repeat. On a broker the same operators apply to
``readStream.format("kafka")``, whose columns are the same envelope.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from logweave.session import stored
from logweave.sources.topics import ENVELOPE_SCHEMA


def file_stream(spark: SparkSession, path: str, schema: StructType = ENVELOPE_SCHEMA,
                glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet folder as a stream of its files, oldest first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def table_files(data_dir: str, name: str) -> str:
    """A pattern for a stored table, which may be one file or a folder of part files.

    A stream source wants a folder or a pattern, so the name is written as a
    pattern that only it fits.
    """
    return f"{data_dir}/{name}.parque[t]"


def table_stream(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored table ``<data_dir>/<name>.parquet`` read as a stream, with its stored schema."""
    schema = spark.read.parquet(f"{data_dir}/{name}.parquet").schema
    return file_stream(spark, table_files(data_dir, name), schema, max_files_per_trigger=max_files_per_trigger)


def subscribe(stream: DataFrame, topics: list[str] | None = None, dedupe: bool = True) -> DataFrame:
    """Records of the subscribed topics, each once.

    A stored dump may hold a record twice; the repeat is dropped by its id
    ``(topic, partition, offset)``, kept as streaming state. A broker source
    delivers each offset once, so ``dedupe=False`` skips that state there.
    """
    picked = stream if topics is None else stream.filter(F.col("topic").isin(*topics))
    return picked.dropDuplicates(["topic", "partition", "offset"]) if dedupe else picked


def run(df: DataFrame, checkpoint: str, sink: str | None = None, mode: str = "append",
        foreach_batch=None, name: str | None = None, fmt: str = "parquet",
        available_now: bool = True) -> StreamingQuery:
    """Start a query with a checkpoint; with ``available_now`` it processes what is there and stops."""
    w = df.writeStream.option("checkpointLocation", checkpoint).outputMode(mode)
    if name:
        w = w.queryName(name)
    if foreach_batch is not None:
        w = w.foreachBatch(foreach_batch)
    else:
        w = w.format(fmt).option("path", sink)
    if available_now:
        w = w.trigger(availableNow=True)
    q = w.start()
    if available_now:
        q.awaitTermination()
    return q


def batch_writer(path: str):
    """A ``foreachBatch`` function writing each batch under its id; a rerun of a batch replaces it."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
            f"{path}/batch_id={batch_id}")
    return write


def record_writer(path: str, *record: str, watch: Callable[[DataFrame], DataFrame] = lambda rows: rows):
    """A ``foreachBatch`` function that writes each record once, in the order of its id ``record``.

    ``record`` ends with the offset. Repeats inside a batch are dropped, and so
    are records that an earlier batch wrote. Only earlier records in the batch's
    own range of offsets are read for that, which the files' statistics find, so
    nothing has to be remembered between batches. ``watch`` sees the rows as
    they are written and passes them on.
    """
    write, offset = batch_writer(path), record[-1]

    def deliver(batch: DataFrame, batch_id: int) -> None:
        new = batch.distinct()
        written = stored(lambda: read_batches(batch.sparkSession, path))
        first, last = (None, None) if written is None else batch.agg(F.min(offset), F.max(offset)).first()
        if first is not None:
            earlier = written.filter((F.col("batch_id") < batch_id) & F.col(offset).between(first, last))
            new = new.join(earlier.select(*record), list(record), "left_anti").select(*batch.columns)
        write(watch(new.repartitionByRange(*record).sortWithinPartitions(*record)), batch_id)
    return deliver


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """All batches written by ``batch_writer``."""
    return spark.read.option("basePath", path).parquet(f"{path}/batch_id=*")
