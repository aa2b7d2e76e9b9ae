"""Text files to a topic and back: what is sent line by line is consumed and written as lines again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators.aggregates import running_aggregate
from logweave.plans.lines import produce_lines
from logweave.session import new_run_dir
from logweave.sources.sinks import read_topic
from logweave.sources.topics import read_table


def write_values(records: DataFrame, path: str) -> None:
    """Write each value as a line of text, in a folder for each partition, in offset order over its files."""
    order = ["partition", "offset"]
    (records.repartitionByRange(*order).sortWithinPartitions(*order).select("partition", "value")
     .write.partitionBy("partition").text(path))


def read_values(spark: SparkSession, path: str) -> DataFrame:
    """``(partition, position, line)`` of files written by ``write_values``; positions count from 0."""
    raw = spark.read.option("lineSep", "\n").text(path).select(
        "partition", F.input_file_name().alias("_file"), F.input_file_block_start().alias("_block"),
        F.monotonically_increasing_id().alias("_at"), F.col("value").alias("line"))
    order = ["_file", "_block", "_at"]
    return running_aggregate(raw, ["partition"], order, F.struct("_file", "_block"), None, "count", "position", inclusive=False).select(
        "partition", "position", "line")


def file_round_trip(lines: DataFrame, folder: str, prefix: str = "in/dash/", batch_id: str = "0") -> tuple[DataFrame, DataFrame]:
    """Send lines through a topic under ``folder`` and write the consumed values to text files there.

    Returns ``(lines as read back with their origin and place in the topic, rejected lines)``.
    """
    spark = lines.sparkSession
    topic, texts = f"{folder}/topic", f"{folder}/texts"
    report, _ = produce_lines(spark, lines, topic, batch_id, prefix=prefix)
    records = read_topic(spark, topic)
    write_values(records, texts)
    back = read_values(spark, texts).withColumnRenamed("position", "offset")
    placed = records.select("file", "line_no", "partition", "offset").join(back, ["partition", "offset"])
    return placed.select("file", "line_no", "partition", "offset", "line"), report.filter(F.col("status") == "rejected")


def run_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    return file_round_trip(read_table(spark, data_dir, "input_lines"), new_run_dir(spark, "round-trip"))[0]
