"""Reports for planning: schema compatibility, rewinding of consumer groups and items bought together."""

from __future__ import annotations

import datetime

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.avro_resolution import readable
from logweave.session import ensure_workers_import
from logweave.sources.topics import read_table

MOMENT = datetime.datetime(2025, 3, 8, tzinfo=datetime.timezone.utc)


def schema_read_matrix(versions: DataFrame) -> DataFrame:
    """For every pair of registered Avro schemas, whether data written with one can always be read with the other."""
    ensure_workers_import(versions.sparkSession)
    avro = versions.filter(F.col("format") == "AVRO")

    def side(name: str) -> DataFrame:
        return avro.select("format", F.col("subject").alias(f"{name}_subject"), F.col("version").alias(f"{name}_version"),
                           F.col("schema").alias(name))

    judge = F.pandas_udf(lambda w, r: pd.Series([readable(a, b) for a, b in zip(w, r)], dtype=bool), "boolean")
    return side("writer").join(side("reader"), "format").select(
        "writer_subject", "writer_version", "reader_subject", "reader_version", judge("writer", "reader").alias("readable"))


def rewind_plan(log: DataFrame, commits: DataFrame, moment: datetime.datetime = MOMENT) -> DataFrame:
    """Where each group would stand in each partition if it went back (or on) to ``moment``, and the records between.

    The target is the first offset whose record is stamped at or after the
    moment, or the partition's end. ``reread`` counts records that the group
    would get again, ``skipped`` those that it would never get.
    """
    place = ["topic", "partition"]
    targets = log.groupBy(*place).agg(F.coalesce(F.min(F.when(F.col("timestamp") >= F.lit(moment), F.col("offset"))),
                                                 F.max("offset") + 1).alias("target"))
    committed = commits.groupBy("group_id", *place).agg(
        F.max_by("next_offset", F.struct("committed_at", "next_offset")).alias("committed"))
    plan = committed.join(targets, place, "left")
    # Only offsets between the two positions are read and counted; a stored repeat counts once.
    low, high = F.least("committed", "target"), F.greatest("committed", "target")
    between = (log.select(*place, "offset").join(plan, place).filter((F.col("offset") >= low) & (F.col("offset") < high))
               .groupBy("group_id", *place).agg(F.count_distinct("offset").alias("n")))
    n = F.coalesce("n", F.lit(0))
    return plan.join(between, ["group_id", *place], "left").select(
        "group_id", *place, "committed", "target", F.when(F.col("target") < F.col("committed"), n).otherwise(0).alias("reread"),
        F.when(F.col("target") > F.col("committed"), n).otherwise(0).alias("skipped"))


def items_bought_together(web: DataFrame, app: DataFrame) -> DataFrame:
    """Pairs of items that stand in one order, with the number of such orders and the lift over chance.

    An order counts once even if it was delivered twice, and so does an item
    within it. Orders without items are left out.
    """
    orders = (web.select(F.lit("web").alias("channel"), F.col("orderid").cast("string").alias("id"), "items")
              .unionByName(app.select(F.lit("app").alias("channel"), F.col("id").cast("string").alias("id"), "items"))
              .dropDuplicates(["channel", "id"])
              .select(F.array_sort(F.array_distinct(F.array_compact("items"))).alias("items")).filter(F.size("items") > 0))
    pairs = (orders.select("items", F.posexplode("items").alias("at", "item_a"))
             .select("item_a", F.explode(F.expr("slice(items, at + 2, size(items))")).alias("item_b"))
             .groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("orders")))
    single = orders.select(F.explode("items").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    total = orders.agg(F.count(F.lit(1))).scalar()
    a, b = (single.select(F.col("item").alias(f"item_{x}"), F.col("n").alias(x)) for x in "ab")
    return pairs.join(a, "item_a").join(b, "item_b").select(
        "item_a", "item_b", "orders", (F.col("orders") * total / (F.col("a") * F.col("b"))).alias("lift"))


def run_schema_read_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return schema_read_matrix(read_table(spark, data_dir, "schema_versions"))


def run_rewind_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return rewind_plan(read_table(spark, data_dir, "topic_log"), read_table(spark, data_dir, "offset_commits"))


def run_items_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return items_bought_together(read_table(spark, data_dir, "web_orders"), read_table(spark, data_dir, "app_orders"))
