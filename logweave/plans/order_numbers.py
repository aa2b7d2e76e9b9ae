"""Order numbers from the ``orders-basic`` topic, as a stream and as a table.

Values look like ``orderNumber-4711`` or ``bogus-17``. A record counts when
its value holds the marker ``orderNumber-`` anywhere; its order number is the
text after the value's first dash, which must be a strict signed 64-bit
integer (digits of any script) above the threshold. The text is kept as
written, leading zeros included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.text import strict_long, suffix_after_first, utf8
from logweave.operators.tables import table_latest
from logweave.sources.topics import ENVELOPE, read_table

MARKER = "orderNumber-"
THRESHOLD = 1000
TOPIC = "orders-basic"


def order_number_parts(value: Column, marker: str = MARKER) -> tuple[Column, Column, Column]:
    """``(has_marker, cut, number)`` of a value; ``number`` is null when the cut does not parse."""
    text = utf8(value)
    has = F.coalesce(text.contains(marker), F.lit(False))
    cut = suffix_after_first(text, "-")
    return has, cut, strict_long(cut)


def classify_order_numbers(records: DataFrame, marker: str = MARKER,
                           threshold: int = THRESHOLD) -> DataFrame:
    """Add ``order_number``, ``number`` and ``status`` (kept, below, reject, skip) to each record."""
    has, cut, number = order_number_parts(F.col("value"), marker)
    status = (F.when(~has, F.lit("skip"))
              .when(number.isNull(), F.lit("reject"))
              .when(number > threshold, F.lit("kept"))
              .otherwise(F.lit("below")))
    return records.select("*", cut.alias("order_number"), number.alias("number"), status.alias("status"))


def order_number_stream(records: DataFrame, marker: str = MARKER, threshold: int = THRESHOLD,
                        once: bool = False) -> tuple[DataFrame, DataFrame]:
    """Filter, cut and filter again; returns ``(kept, rejects)``.

    Three narrow steps with no shuffle; the same code runs on a streaming
    DataFrame. With ``once``, stored repeats of a record are dropped from the
    (narrow) results rather than from the stored rows.
    """
    c = classify_order_numbers(records, marker, threshold)
    kept = c.filter(F.col("status") == "kept").select(
        "partition", "offset", "timestamp", utf8("key").alias("key"), "order_number")
    rejects = c.filter(F.col("status") == "reject").select(
        "partition", "offset", utf8("value").alias("value"))
    if once:
        kept, rejects = kept.distinct(), rejects.distinct()
    return kept, rejects


def order_number_changelog(records: DataFrame, marker: str = MARKER,
                           threshold: int = THRESHOLD) -> DataFrame:
    """The filtered table as a changelog: one row per keyed record, null where it fails."""
    c = classify_order_numbers(records.filter(F.col("key").isNotNull()), marker, threshold)
    return c.select(utf8("key").alias("key"), "partition", "offset", "timestamp",
                    F.when(F.col("status") == "kept", F.col("order_number")).alias("order_number"))


def order_number_table(records: DataFrame, marker: str = MARKER,
                       threshold: int = THRESHOLD) -> DataFrame:
    """Latest record per key first, then the filter: a failing latest record removes its key."""
    latest = table_latest(records.filter(F.col("key").isNotNull()).select(*ENVELOPE),
                          keep_tombstones=True)
    c = classify_order_numbers(latest, marker, threshold)
    return c.filter(F.col("status") == "kept").select(
        utf8("key").alias("key"), "order_number", "partition", "offset", "timestamp")


def run_order_number_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    log = read_table(spark, data_dir, "topic_log")
    kept, _ = order_number_stream(log.filter(F.col("topic") == TOPIC), once=True)
    return kept


def run_order_number_table(spark: SparkSession, data_dir: str) -> DataFrame:
    log = read_table(spark, data_dir, "topic_log")
    return order_number_table(log.filter(F.col("topic") == TOPIC))
