"""Producer input files: text lines to keyed records and on to a topic.

Lines are identified by ``(file, line_no)``, with ``line_no`` counting from 1.
A line is blank when it is empty or holds only characters U+0000 to U+0020;
blank lines are never sent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.json import read_object
from logweave.functions.text import is_blank, split_dash_record, split_first
from logweave.operators.aggregates import offset_bucket, running_aggregate
from logweave.sources import sinks
from logweave.sources.topics import read_table

DEFAULT_PARTITIONS = 6


def line_source(lines: DataFrame, prefix: str | None = None) -> DataFrame:
    """Non-blank lines, unchanged, each with its position."""
    picked = lines if prefix is None else lines.filter(F.col("file").startswith(prefix))
    return picked.filter(~is_blank(F.col("line"))).select("file", "line_no", "line")


def read_text_files(spark: SparkSession, path: str, file_name=None) -> DataFrame:
    """Read text files as ``(file, line_no, line)``, lines split at ``\\n`` only.

    Files are split into blocks and read in parallel; a line's number is its
    rank in the file by (block start, position within the block). The
    position is taken with ``monotonically_increasing_id`` right at the scan,
    before any shuffle, and the rank is a running count over blocks, so a
    large file is numbered by many tasks. A carriage return stays in the line.
    """
    raw = spark.read.option("lineSep", "\n").text(path).select(
        F.input_file_name().alias("_path"), F.input_file_block_start().alias("_block"),
        F.monotonically_increasing_id().alias("_pos"), F.col("value").alias("line"))
    return number_lines(raw, file_name)


def dash_records(lines: DataFrame, prefix: str = "in/dash/") -> tuple[DataFrame, DataFrame]:
    """``key-value`` lines to records: ``(records, rejects)``.

    A line of only dashes leaves no piece and is rejected.
    """
    src = line_source(lines, prefix)
    ok, key, value = split_dash_record(F.col("line"))
    d = src.select("file", "line_no", ok.alias("ok"), key.alias("key"), value.alias("value"))
    records = d.filter("ok").select("file", "line_no", "key", "value")
    rejects = d.filter(~F.col("ok")).select("file", "line_no",
                                            F.lit("line holds only dashes; no record").alias("error"))
    return records, rejects


def place_records(records: DataFrame, partitions: int = DEFAULT_PARTITIONS,
                  start: DataFrame | None = None, keyless_before: int = 0) -> DataFrame:
    """Give records a partition (key hash, keyless round-robin) and dense offsets in line order."""
    order = ["file", "line_no"]
    bucket = F.struct(F.col("file"), offset_bucket("line_no"))
    placed = sinks.assign_partitions(records, partitions, order, bucket, keyless_before=keyless_before)
    return sinks.assign_offsets(placed, order, bucket, start=start)


def lines_to_topic(lines: DataFrame, partitions: int = DEFAULT_PARTITIONS,
                   start: DataFrame | None = None, keyless_before: int = 0,
                   prefix: str = "in/dash/") -> tuple[DataFrame, DataFrame]:
    """``(written, rejects)``: records with their partition and offset, and rejected lines."""
    records, rejects = dash_records(lines, prefix)
    return place_records(records, partitions, start, keyless_before), rejects


def produce_lines(spark: SparkSession, lines: DataFrame, topic_path: str, batch_id: str,
                  partitions: int = DEFAULT_PARTITIONS, prefix: str = "in/dash/") -> tuple[DataFrame, DataFrame]:
    """Append lines as records to a topic folder; return ``(delivery report, per-partition summary)``.

    Offsets continue each partition's end and the keyless rotation continues
    too. A batch id already in the topic's commit log writes nothing again.
    """
    records, rejects = dash_records(lines, prefix)
    log = sinks.CommitLog(spark, topic_path)
    if batch_id not in log:
        placed = place_records(records, partitions, log.start(), log.keyless())
        sinks.append_batch(placed.select("partition", "offset", "key", "value", "file", "line_no"),
                           topic_path, batch_id, log)
    stored = (spark.read.parquet(f"{topic_path}/batch={batch_id}")
              .select("file", "line_no", "key", "value", "partition", "offset"))
    return delivery_report(stored, rejects), sinks.delivery_summary(stored)


def number_lines(raw: DataFrame, file_name=None) -> DataFrame:
    """``(file, line_no, line)`` from a text scan carrying ``_path``, ``_block``, ``_pos`` and ``line``.

    ``file_name`` maps the path column to the file's name (default: the path).
    """
    named = raw.withColumn("file", file_name(F.col("_path")) if file_name else F.col("_path"))
    numbered = running_aggregate(named, ["file"], ["_block", "_pos"], F.col("_block"), None, "count", "line_no")
    return numbered.select("file", F.col("line_no").cast("long").alias("line_no"), "line")


def delivery_report(written: DataFrame, rejects: DataFrame) -> DataFrame:
    """One row per sent line: delivered with its position, or rejected with the error."""
    ok = written.select("file", "line_no", F.lit("delivered").alias("status"),
                        F.lit(None).cast("string").alias("error"), "partition", "offset")
    bad = rejects.select("file", "line_no", F.lit("rejected").alias("status"), "error",
                         F.lit(None).cast("int").alias("partition"), F.lit(None).cast("long").alias("offset"))
    return ok.unionByName(bad)


# Order-detail members that must be present and non-null, with their JSON kinds.
DETAIL_FIELDS = [
    ("number", "integer"), ("date", "integer"), ("shipping_address", "string"),
    ("subtotal", "number"), ("shipping_cost", "number"), ("tax", "number"), ("grand_total", "number"),
]


def conform_order_details(lines: DataFrame, prefix: str = "in/detail/") -> tuple[DataFrame, DataFrame]:
    """Admit colon-keyed order-detail lines whose value fits the declared schema.

    Returns ``(admitted, rejects)``; each reject names the first failing rule.
    """
    src = line_source(lines, prefix)
    key, value = split_first(F.col("line"), ":")
    found = read_object(value, ", ".join(f"{name}: variant" for name, _ in DETAIL_FIELDS))
    kinds = {name: F.schema_of_variant(found.getField(name)) for name, _ in DETAIL_FIELDS}

    def read(name: str, spark_type: str):
        return F.try_variant_get(found.getField(name), "$", spark_type)

    def fits(name: str, kind: str):
        k = kinds[name]
        if kind == "integer":
            return k == "BIGINT"
        if kind == "string":
            return k == "STRING"
        return (k == "BIGINT") | k.startswith("DECIMAL") | (k == "DOUBLE")

    error = F.when(found.isNull(), F.lit("value is not a JSON object"))
    for name, kind in DETAIL_FIELDS:
        error = error.when(kinds[name].isNull(), F.lit(f"{name} is missing"))
        error = error.when(kinds[name] == "VOID", F.lit(f"{name} is null"))
        error = error.when(~fits(name, kind), F.concat(F.lit(f"{name} is not a JSON {kind}: "), kinds[name]))
    date_days = read("date", "int")
    error = error.when(date_days.isNull(), F.lit("date is out of range"))
    d = src.select("file", "line_no", key.alias("key"), error.alias("error"),
                   read("number", "bigint").alias("number"),
                   F.date_from_unix_date(date_days).alias("order_date"),
                   read("shipping_address", "string").alias("shipping_address"),
                   *[read(n, "double").alias(n)
                     for n in ("subtotal", "shipping_cost", "tax", "grand_total")])
    admitted = d.filter(F.col("error").isNull()).drop("error")
    rejects = d.filter(F.col("error").isNotNull()).select("file", "line_no", F.col("error").alias("reason"))
    return admitted, rejects


def _lines(spark, data_dir):
    return read_table(spark, data_dir, "input_lines")


def run_line_source(spark, data_dir):
    return line_source(_lines(spark, data_dir))


def run_lines_to_topic(spark, data_dir):
    written, _ = lines_to_topic(_lines(spark, data_dir))
    return written.select("file", "line_no", "key", "value", "partition", "offset")


def run_delivery_report(spark, data_dir):
    written, rejects = lines_to_topic(_lines(spark, data_dir))
    return delivery_report(written, rejects)


def run_conform_order_details(spark, data_dir):
    return conform_order_details(_lines(spark, data_dir))[0]
