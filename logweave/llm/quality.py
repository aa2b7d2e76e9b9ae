"""Quality scores from random Fourier features of document statistics.

Each text becomes a short vector of statistics. Random cosine features of it
approximate a Gaussian kernel, so that a linear ridge fit on them bends like a
kernel fit, while its normal equations stay sums over documents: every task
sums its own rows, and the sums are added. Isotonic calibration then turns raw
scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.tables import held_out, id_type, keep, narrow, read_table

# Byte classes whose shares of a text are statistics.
CLASSES = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b" ", b"\n", b"!?",
           b".,;:", b"#*$%&|<>", b"()[]{}\"'-_/\\@+=^~`", bytes(range(128, 256)))
STATISTICS = len(CLASSES) + 8
FEATURES = 256
FOLDS = 4
BINS = 1000
RIDGE = 1e-3


def _class_table() -> np.ndarray:
    table = np.zeros((256, len(CLASSES)))
    for i, members in enumerate(CLASSES):
        table[list(members), i] = 1
    return table


TABLE = _class_table()


def statistics(text: bytes | None) -> np.ndarray:
    """The statistics of one UTF-8 text; zeros if it is null or empty."""
    out = np.zeros(STATISTICS)
    if not text:
        return out
    size = len(text)
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    out[:len(CLASSES)] = counts @ TABLE / size
    shares = counts[counts > 0] / size
    words, lines = text.split(), [x for x in text.split(b"\n") if x.strip()]
    n = max(len(words), 1)
    out[len(CLASSES):] = (
        -(shares * np.log2(shares)).sum(), np.log1p(len(words)), min(sum(map(len, words)) / n, 50.0),
        len(set(words)) / n, len(set(zip(words, words[1:], words[2:]))) / max(len(words) - 2, 1),
        sum(map(eq, words, words[1:])) / n, len(set(lines)) / max(len(lines), 1), np.log1p(size / (len(lines) or 1)))
    return out


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = np.array([statistics(t.as_py()) for t in batch.column(1)]).reshape(-1)
        x = pa.ListArray.from_arrays(pa.array(np.arange(0, len(rows) + 1, STATISTICS), pa.int32()), pa.array(rows))
        yield pa.RecordBatch.from_arrays([batch.column(0), x], ["id", "x"])


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, x)`` for every row, ``x`` being the array of statistics."""
    return narrow(docs, id_col, text_col, binary=True).mapInArrow(_statistics, f"id {id_type(docs, id_col)}, x array<double>")


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, STATISTICS)


class Kernel:
    """Random Fourier features of standardised statistics."""

    def __init__(self, mean: np.ndarray, scale: np.ndarray, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.mean, self.scale = mean, np.where(scale > 1e-9, scale, 1.0)
        self.w = rng.normal(0, 1 / np.sqrt(STATISTICS), (STATISTICS, FEATURES))
        self.b = rng.uniform(0, 2 * np.pi, FEATURES)

    def __call__(self, x: np.ndarray) -> np.ndarray:
        z = np.clip((x - self.mean) / self.scale, -8, 8)
        return np.hstack([np.cos(z @ self.w + self.b) * np.sqrt(2 / FEATURES), np.ones((len(x), 1))])


def _partial_sums(batches: Iterator[pa.RecordBatch], kernel: Kernel) -> Iterator[pa.RecordBatch]:
    """The normal equations of this task's rows, one matrix ``[Z'Z | Z'y]`` for each fold."""
    sums = np.zeros((FOLDS, FEATURES + 1, FEATURES + 2))
    for batch in batches:
        z, y, fold = kernel(_matrix(batch.column(0))), batch.column(1).to_numpy(), batch.column(2).to_numpy()
        for f in range(FOLDS):
            part = z[fold == f]
            sums[f] += part.T @ np.column_stack([part, y[fold == f]])
    yield pa.RecordBatch.from_arrays([pa.array([sums.tobytes()], pa.binary())], ["sums"])


def _add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: np.ndarray | float = 0.0
    for batch in batches:
        for row in batch.column(0):
            total = total + np.frombuffer(row.as_buffer())
    if isinstance(total, np.ndarray):
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])


def isotonic(scores: np.ndarray, hits: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The non-decreasing hit rates nearest to ``hits / rows`` along rising ``scores``, by pooling neighbours."""
    pools: list[list[float]] = []
    for h, n in zip(hits[np.argsort(scores)], rows[np.argsort(scores)]):
        pools.append([h, n, 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            h, n, k = pools.pop()
            pools[-1] = [pools[-1][0] + h, pools[-1][1] + n, pools[-1][2] + k]
    return np.concatenate([np.full(int(k), h / n) for h, n, k in pools])


def _scores(batches: Iterator[pa.RecordBatch], kernel: Kernel, weights: np.ndarray, curve: tuple) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        raw = kernel(_matrix(batch.column(1))) @ weights
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.interp(raw, *curve))], ["id", "score"])


def _fold_scores(batches: Iterator[pa.RecordBatch], kernel: Kernel, weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fold = batch.column(2).to_numpy()
        raw = (kernel(_matrix(batch.column(0))) * weights[fold]).sum(axis=1)
        bins = np.floor(np.clip(raw, -0.5, 1.5) * BINS).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(bins), batch.column(1)], ["bin", "y"])


def quality_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "quality") -> DataFrame:
    """``(id, score)`` for every row: the probability that a text is labelled 1.

    ``labels`` has the documents to learn from, with ``id_col`` and a 0/1
    ``label_col``; rows with a null in either teach nothing. Null and empty
    texts are scored like any other, from statistics of zero. Repeated rows each
    get a row. Without any label every score is 0.5; with labels of one kind
    only, every score is that label. An empty table gives no rows.

    Calibration uses scores that the fit without their own fold gives, taken
    from the same sums. The driver holds sums whose size does not depend on
    the number of documents.
    """
    stats = keep(text_statistics(docs, id_col, text_col))
    known = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("y")).dropna())
    taught = keep(stats.join(known, "id").select("x", "y", F.pmod(F.xxhash64("id"), F.lit(FOLDS)).alias("fold")))
    n, mean_y = taught.agg(F.count("y"), F.avg("y")).first()
    if not n or mean_y in (0.0, 1.0):
        return stats.select("id", F.lit(0.5 if not n else mean_y).alias("score"))
    columns = [F.col("x")[i] for i in range(STATISTICS)]
    moments = np.array(stats.agg(*[F.avg(c) for c in columns], *[F.stddev_pop(c) for c in columns]).first(), float)
    kernel = Kernel(moments[:STATISTICS], moments[STATISTICS:])

    sums = taught.mapInArrow(partial(_partial_sums, kernel=kernel), "sums binary")
    few = sums.repartition(4).mapInArrow(_add, "sums binary").collect()
    folds = sum(np.frombuffer(r.sums) for r in few).reshape(FOLDS, FEATURES + 1, FEATURES + 2)

    def solve(total: np.ndarray) -> np.ndarray:
        rows = max(total[-1, -2], 1.0)
        return np.linalg.solve(total[:, :-1] + RIDGE * rows * np.eye(FEATURES + 1), total[:, -1])

    weights, others = solve(folds.sum(axis=0)), np.array([solve(folds.sum(axis=0) - f) for f in folds])
    bins = (taught.mapInArrow(partial(_fold_scores, kernel=kernel, weights=others), "bin long, y double")
            .groupBy("bin").agg(F.sum("y"), F.count("y")).orderBy("bin").collect())
    at, hits, rows = np.array(bins, float).T
    middle = (at + 0.5) / BINS
    return stats.mapInArrow(partial(_scores, kernel=kernel, weights=weights, curve=(middle, isotonic(middle, hits, rows))),
                            f"id {id_type(docs, id_col)}, score double")


def run_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labelled ones; the rest is held out."""
    labels = read_table(spark, tables_dir, "labels").where(~held_out("doc_id"))
    scores = quality_scores(read_table(spark, tables_dir, "documents"), labels)
    return scores.select(F.col("id").alias("doc_id"), held_out("id").alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
