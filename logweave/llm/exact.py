"""Exact de-duplication in which texts that stand in a large part of the corpus never meet in one task.

Texts are compared by a digest of their normalised form. A Misra-Gries summary
of all digests names those that may hold over a thousandth of the rows. These
are counted exactly, and the winners, few by construction, are sent to all
tasks, which settle such rows where they lie. All other digests hold few rows
each and meet in an ordinary shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.llm.tables import keep, read_table

# Frequent digests that are settled without a shuffle, and counters in the summary that finds them.
# The summary's error stays under a fifth of the share that makes a digest frequent.
FREQUENT = 1_000
COUNTERS = 20_000


def normalised(text: Column) -> Column:
    """The text with every run of ASCII white space replaced by one space; null counts as empty."""
    return F.coalesce(F.regexp_replace(text, "[\\x20\\x09-\\x0D]+", " "), F.lit(""))


def frequent_groups(rows: DataFrame) -> DataFrame:
    """``(digest, group_size, first)`` of the digests that hold over a thousandth of ``rows``; at most ``FREQUENT`` rows.

    The summary only proposes digests. Their rows are then counted, each task sending one sum for a digest.
    """
    proposed = (rows.agg(F.expr(f"approx_top_k(digest, {FREQUENT}, {COUNTERS})").alias("top"), F.count(F.lit(1)).alias("n"))
                .select("n", F.explode("top").alias("top")).where(F.col("top.count") * FREQUENT > F.col("n"))
                .select(F.col("top.item").alias("digest")))
    return (rows.join(F.broadcast(proposed), "digest", "left_semi").groupBy("digest")
            .agg(F.count(F.lit(1)).alias("group_size"), F.min("place").alias("first")))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, keep, group_size, kept, digest)`` for every row of ``docs``.

    Rows are equal if their texts agree but for the length and kind of white
    space; ``digest`` is the SHA-256 of the text with single spaces. Of equal
    rows exactly one is ``kept``, the one with the smallest id, and ``keep``
    is its id. Null and empty texts are equal. Rows without an id come last,
    so ``keep`` is null only where no equal row has an id; of rows with the
    same id and text, one stays. An empty table gives no rows.
    """
    digest = F.sha2(normalised(F.col(text_col)), 256)
    place = F.struct(F.col(id_col).isNull().alias("last"), F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"))
    rows = keep(docs.select(digest.alias("digest"), place.alias("place")))
    frequent = F.broadcast(keep(frequent_groups(rows)))
    same = Window.partitionBy("digest")
    others = (rows.join(frequent, "digest", "left_anti")
              .select("*", F.count(F.lit(1)).over(same).alias("group_size"), F.min("place").over(same).alias("first")))
    return rows.join(frequent, "digest").unionByName(others).select(
        F.col("place.id").alias("id"), F.col("first.id").alias("keep"), "group_size",
        (F.col("place.row") == F.col("first.row")).alias("kept"), "digest")


def run_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the equal document that stays, the number of equal ones and the digest they share."""
    return exact_duplicates(read_table(spark, tables_dir, "documents")).select(
        F.col("id").alias("doc_id"), F.col("keep").alias("keep_id"), "group_size", "kept", F.col("digest").alias("text_sha256"))
