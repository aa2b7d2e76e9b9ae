"""A table kept by a streaming job and updated batch by batch, by key.

Rows lie in buckets by the hash of their key. A batch reads the buckets of the
keys that it changes and writes them once, under its own id, together with a
small list of each bucket's latest version. The next batch finds that list by
the batch id before its own, so what a batch reads depends on its keys and on
the number of buckets, not on how many batches came before. A batch that was
cut short leaves the earlier versions as they were and is run again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.session import stored

BUCKETS = 16


class KeyedStore:
    """Rows by key under ``path``; choose ``buckets`` so that one stays well below a gigabyte."""

    def __init__(self, spark: SparkSession, path: str, *keys: str, buckets: int = BUCKETS):
        self.spark, self.path, self.keys, self.buckets = spark, path, keys, buckets

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int").alias("bucket")

    def _versions(self, batch_id: int) -> dict[int, int]:
        """The batch that last wrote each bucket, as of ``batch_id``."""
        found = stored(lambda: self.spark.read.schema("bucket int, version long").parquet(f"{self.path}/versions/{batch_id}"))
        return {} if found is None else {r.bucket: r.version for r in found.collect()}

    def _read(self, versions: dict[int, int], wanted: set[int] | None = None) -> DataFrame | None:
        paths = [f"{self.path}/rows/{v}/bucket={b}" for b, v in sorted(versions.items()) if wanted is None or b in wanted]
        return self.spark.read.parquet(*paths) if paths else None

    def update(self, batch_id: int, changes: DataFrame, merge: Callable[[DataFrame | None, DataFrame], DataFrame]) -> DataFrame | None:
        """Replace the rows of the touched buckets by ``merge(stored rows, changes)`` and return them as they were before.

        Batch ids rise by one. ``merge`` gets None where nothing is stored, and so does the caller. The changes are read twice.
        """
        before = self._versions(batch_id - 1)
        touched = {r.bucket for r in changes.select(self._bucket()).distinct().collect()}
        old = self._read(before, touched)
        if touched:
            (merge(old, changes).withColumn("bucket", self._bucket()).repartition(len(touched), "bucket")
             .write.mode("overwrite").partitionBy("bucket").parquet(f"{self.path}/rows/{batch_id}"))
        now = before | dict.fromkeys(touched, batch_id)
        self.spark.createDataFrame(list(now.items()), "bucket int, version long").coalesce(1).write.mode("overwrite").parquet(
            f"{self.path}/versions/{batch_id}")
        return old

    def lookup(self, batch_id: int, keys: DataFrame) -> DataFrame | None:
        """Rows as they stood after a batch, from the buckets that the given keys fall into; None if there are none."""
        return self._read(self._versions(batch_id), {r.bucket for r in keys.select(self._bucket()).distinct().collect()})

    def rows(self, batch_id: int | None = None) -> DataFrame | None:
        """All rows as they stood after a batch, by default the last that changed any; None if there were none."""
        if batch_id is None:
            found = stored(lambda: self.spark.read.schema("bucket int, version long").parquet(f"{self.path}/versions/*"))
            batch_id = found and found.agg(F.max("version")).first()[0]
        return None if batch_id is None else self._read(self._versions(batch_id))


def unseen(store: KeyedStore, batch_id: int, records: DataFrame) -> DataFrame:
    """The records that no earlier batch has delivered, by ``partition`` and ``offset``.

    The store keeps one bit for each offset, in blocks of neighbouring offsets;
    a batch reads the blocks that its own records fall into.
    """
    block, place = F.bitmap_bucket_number("offset"), F.bitmap_bit_position("offset")
    new = records.distinct().withColumn("block", block)
    marks = new.groupBy("partition", "block").agg(F.bitmap_construct_agg(place).alias("seen"))

    def merge(old: DataFrame | None, marks: DataFrame) -> DataFrame:
        both = marks if old is None else old.unionByName(marks)
        return both.groupBy("partition", "block").agg(F.bitmap_or_agg("seen").alias("seen"))

    old = store.update(batch_id, marks, merge)
    if old is None:
        return new.drop("block")
    byte = F.conv(F.hex(F.substring(F.col("seen"), (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    known = F.coalesce(F.expr("shiftright(byte, cast(place % 8 as int)) & 1") == 1, F.lit(False))
    return (new.join(old, ["partition", "block"], "left").withColumn("byte", byte).withColumn("place", place)
            .filter(~known).select(*records.columns))
