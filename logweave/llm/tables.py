"""Reading the corpus tables and holding narrow intermediate results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.session import ensure_workers_import, work_dir


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A stored table; ``tables_dir`` may be any path that Spark can read."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def keep(df: DataFrame) -> DataFrame:
    """Store a narrow intermediate result once in the shared checkpoint folder.

    Later steps read it from there instead of scanning the texts again, and a
    lost executor costs no more than the tasks it was running.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(work_dir(spark))
    return df.checkpoint()


def narrow(docs: DataFrame, id_col: str, text_col: str, binary: bool = False) -> DataFrame:
    """Only the id and the text, as ``(id, text)``; ``binary`` gives the text's UTF-8 bytes."""
    ensure_workers_import(docs.sparkSession)
    text = F.col(text_col).cast("binary") if binary else F.col(text_col)
    return docs.select(F.col(id_col).alias("id"), text.alias("text"))


def id_type(docs: DataFrame, id_col: str) -> str:
    """The id column's type, for the schema of Arrow steps."""
    return docs.schema[id_col].dataType.simpleString()


def held_out(id_col: str) -> Column:
    """True for the third of the documents whose labels no model may see."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 3 == 1, F.lit(False))


def small_side(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Mark a stored table of narrow rows for broadcast if it has at most ``max_rows`` rows.

    A larger one is returned as it is, and joins shuffle both sides.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
