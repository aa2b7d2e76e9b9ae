"""Mixing text sources to target weights by repeating or thinning their documents.

Each source gets a repetition rate, its target over its size. A document is
taken ``floor(rate)`` times, plus once more with a probability equal to the
fraction, drawn from a hash of its id, so that reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.llm.tables import keep, read_table, small_side

WORD = r"[^\x20\x09-\x0D]+"
# Hash seeds tried for each source's draws.
SEEDS = 32
SOURCE_WEIGHTS = (3, 1, 2)


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _draw(id_col: Column, seed: Column) -> Column:
    """A uniform number in [0, 1) fixed by the id and the seed."""
    return F.pmod(F.xxhash64(id_col.cast("string"), seed.cast("long")), F.lit(1 << 40)) / F.lit(float(1 << 40))


def targets(sources: DataFrame, total: float, cap: float = 2.0) -> DataFrame:
    """Add ``target`` to ``(source, source_size, weight)``: shares of ``total`` by weight.

    No target exceeds ``cap`` times its source's size; what is cut off goes to
    the other sources by weight, until none is above. All targets are then the
    smaller of their cap and one common level times their weight. Only the
    level's two sums reach the driver in each round.
    """
    level, size, weight = -1.0, F.col("source_size") * F.lit(cap), F.col("weight")
    while True:
        full = size < F.lit(level) * weight
        capped, free = sources.agg(F.coalesce(F.sum(F.when(full, size)), F.lit(0.0)),
                                   F.sum(F.when(~full, weight))).first()
        after = (total - capped) / free if free else float("inf")
        if after <= level or not free:
            break
        level = after
    share = F.lit(max(level, 0.0)) * weight
    return sources.withColumn("target", F.least(size, share).cast("double"))


def repetition_rates(sizes: DataFrame, planned: DataFrame, seeds: int = SEEDS) -> DataFrame:
    """``(source, source_size, target, whole, fraction, seed)`` for each planned source.

    ``sizes`` has ``id, source, size`` for each document. A single draw per
    document can miss the target of a small source with a few long documents,
    so each source uses the one of ``seeds`` hash seeds whose draws come
    nearest; the sums for all seeds are taken in one pass.
    """
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rated = planned.withColumn("whole", F.floor(rate)).withColumn("fraction", rate - F.floor(rate))
    fractions = small_side(keep(rated.select(F.col("source").alias("s"), F.col("fraction"))))
    hits = [F.sum(F.when(_draw(F.col("id"), F.lit(k)) < F.col("fraction"), F.col("size")).otherwise(0)) for k in range(seeds)]
    sums = (sizes.join(fractions, F.col("source").eqNullSafe(F.col("s")))
            .groupBy("s").agg(F.array(*hits).alias("sums")))
    missed = F.transform("sums", lambda x: F.abs(x - F.col("fraction") * F.col("source_size")))
    return (rated.join(sums, F.col("source").eqNullSafe(F.col("s")), "left")
            .withColumn("seed", F.coalesce(F.array_position(missed, F.array_min(missed)) - 1, F.lit(0)))
            .select("source", "source_size", "target", "whole", "fraction", "seed"))


def copies(id_col: Column) -> Column:
    """How often a document is taken, on rows that carry their source's rate."""
    extra = _draw(id_col, F.col("seed")) < F.col("fraction")
    return (F.col("whole") + F.when(extra, 1).otherwise(0)).cast("long")


def plan_mix(sizes: DataFrame, budget: float = 1.5, cap: float = 2.0,
             weights: tuple[int, ...] = SOURCE_WEIGHTS) -> DataFrame:
    """Rates for a mix of ``budget`` times all sizes, from ``id, source, size`` rows.

    Sources in code point order, null last, take the ``weights`` in turn. A
    source of size 0 gets target 0 and its documents are not taken. The table
    has one row per source.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.array(*[F.lit(w) for w in weights])
    sources = keep(sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
                   .withColumn("weight", F.get(turn, (F.row_number().over(order) - 1) % len(weights))))
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    return keep(repetition_rates(sizes, targets(sources, budget * total, cap)))


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        budget: float = 1.5, cap: float = 2.0) -> DataFrame:
    """Documents of the mix: each row as often as it is taken, with ``copy`` counting from 1.

    An input column named ``copy`` is replaced. Rows with a null source form
    a source; a null text has size 0; rows with equal ids share their draw. An
    empty table gives no rows.
    """
    sizes = keep(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                             word_count(F.col(text_col)).alias("size")))
    name = "rate_of_source"
    while name in docs.columns:
        name += "_"
    rates = small_side(plan_mix(sizes, budget, cap)).select(F.struct("source", "whole", "fraction", "seed").alias(name))
    rate = F.col(name)
    extra = _draw(F.col(id_col), rate["seed"]) < rate["fraction"]
    taken = (rate["whole"] + F.when(extra, 1).otherwise(0)).cast("int")
    return (docs.drop("copy").join(rates, F.col(source_col).eqNullSafe(rate["source"]))
            .where(taken > 0).withColumn("copy", F.explode(F.sequence(F.lit(1), taken))).drop(name))


def run_mix_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, its size, its source's size and target, and the words the mix takes of it."""
    docs = read_table(spark, tables_dir, "documents")
    sizes = keep(docs.select(F.col("doc_id").alias("id"), "source", word_count(F.col("text")).alias("size")))
    rates = small_side(plan_mix(sizes)).withColumnRenamed("source", "s")
    return (sizes.join(rates, F.col("source").eqNullSafe(F.col("s")))
            .select(F.col("id").alias("doc_id"), "size", "source_size", "target",
                    (copies(F.col("id")) * F.col("size")).alias("taken")))
