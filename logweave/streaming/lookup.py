"""Live records enriched from a lookup table that takes in its own changelog while the stream runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators.joins import lookup_join
from logweave.operators.tables import table_latest
from logweave.session import new_run_dir
from logweave.sources.store import KeyedStore
from logweave.streaming import runner


class LookupTable:
    """The latest value of every key, fully replicated to whoever reads it.

    ``refresh`` merges the changelog records stored since the last call; only
    the parts of the table that hold their keys are written anew.
    """

    def __init__(self, spark: SparkSession, changelog: str, folder: str):
        """``changelog`` is a folder of Parquet files with the columns of a changelog; the table is kept under ``folder``."""
        self.spark, self.changelog, self.folder = spark, changelog, folder
        self.store = KeyedStore(spark, f"{folder}/table", "key")

    def refresh(self) -> None:
        schema = self.spark.read.parquet(self.changelog).schema

        def merge(old: DataFrame | None, new: DataFrame) -> DataFrame:
            # Deletes stay stored, so that an earlier record that comes later can't bring its key back.
            return table_latest(new if old is None else old.unionByName(new), keep_tombstones=True)

        runner.run(runner.file_stream(self.spark, self.changelog, schema).filter(F.col("key").isNotNull()), f"{self.folder}/checkpoint",
                   foreach_batch=lambda batch, batch_id: self.store.update(batch_id, batch.select(*schema.names), merge) and None)

    def rows(self) -> DataFrame:
        """The current ``key`` and ``value`` of every key that has one."""
        found = self.store.rows()
        if found is None:
            found = self.spark.read.parquet(self.changelog).limit(0)
        return found.filter(F.col("value").isNotNull()).select("key", "value")


def live_order_enrichment(orders: DataFrame, users: LookupTable, checkpoint: str, out: str, available_now: bool = True):
    """Electronic orders with their user's current name and address, continuously.

    The table is brought up to date before each batch, so a change shows in
    the orders that come after it and leaves earlier rows as they were written.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        users.refresh()
        live = batch.filter(F.col("value").isNotNull()).select(
            F.col("partition").alias("e_partition"), F.col("offset").alias("e_offset"), "value.order_id", "value.electronic_id", "value.user_id")
        table = users.rows().select(F.col("key").alias("_user"), F.col("value.name").alias("user_name"), F.col("value.address").alias("user_address"))
        runner.batch_writer(out)(lookup_join(live, table, F.col("user_id"), "_user").drop("_user"), batch_id)

    return runner.run(orders, checkpoint, foreach_batch=handle, available_now=available_now)


def run_live_order_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    base = new_run_dir(spark, "live-enrichment")
    users = LookupTable(spark, runner.table_files(data_dir, "user_updates"), f"{base}/users")
    live_order_enrichment(runner.table_stream(spark, data_dir, "electronic_orders"), users, f"{base}/checkpoint", f"{base}/out")
    return runner.read_batches(spark, f"{base}/out").drop("batch_id")
