"""Prepare the documents table for training: filter, de-duplicate, decontaminate, mask and mix.

Each stage takes ``(spark, docs, tables_dir)``, works on everything that its
predecessor kept, and returns a table that is written as Parquet before the
next stage reads it. Stages return the columns of ``documents``; the last one
adds ``copy``, which numbers the repeats of a document in the mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.decontaminate import contaminated
from logweave.llm.mixing import mix
from logweave.llm.pii import mask
from logweave.llm.quality import quality_scores
from logweave.llm.simhash import near_duplicates
from logweave.llm.tables import keep, read_table, small_side
from logweave.session import new_run_dir


def _without(docs: DataFrame, dropped: DataFrame, key: Column | None = None) -> DataFrame:
    """The documents whose key, by default their id, is not among ``dropped.id``.

    Few keys are sent to the texts, many meet them in a shuffle.
    """
    ids = keep(dropped.select("id").distinct())
    return docs.join(small_side(ids), (docs.doc_id if key is None else key) == ids.id, "left_anti")


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose quality score is at least one half.

    Those without an id stay. Of different texts with one id, all stay if one is good.
    """
    scores = quality_scores(docs, read_table(spark, tables_dir, "labels"))
    return _without(docs, scores.groupBy("id").agg(F.max("score").alias("score")).where("score < 0.5"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates.

    Those without an id stay. Of rows with one id, each different text stays once,
    unless all of them are near duplicates of documents with smaller ids.
    """
    groups = keep(near_duplicates(docs).where("id is not null").groupBy("id")
                  .agg(F.bool_and(F.col("id") != F.col("component")).alias("copy"), F.count(F.lit(1)).alias("rows")))
    first = _without(docs, groups.where("copy"))
    repeated = keep(groups.where("rows > 1").select("id"))
    if repeated.isEmpty():
        return first
    again = first.join(small_side(repeated), first.doc_id == repeated.id, "left_semi")
    return _without(first, repeated).union(again.dropDuplicates(["doc_id", "text"]))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no copy of a benchmark item, whether or not they have an id of their own."""
    key = F.xxhash64("doc_id", "text")
    found = contaminated(docs.select(key.alias("key"), "text"), read_table(spark, tables_dir, "benchmark"), id_col="key")
    return _without(docs, found, key)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind; a column ``n_chars`` is counted anew."""
    masked = mask(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or thinned to their source's target."""
    return mix(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; intermediate tables go to the session's shared work folder."""
    folder, docs = new_run_dir(spark, "corpus"), read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
