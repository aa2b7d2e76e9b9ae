"""Quality rules: plain counts, and a hashed n-gram likelihood ratio.

Character n-grams of all documents are hashed into a fixed number of buckets.
One multinomial over the buckets describes a trusted part of the corpus,
another the corpus as it is. A document's log-likelihood ratio between them,
divided by its length, says whether it reads like the trusted part.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.tables import id_type, keep, narrow, read_table, small_side

NGRAM_BYTES = 4
BUCKETS = 1 << 16
# Bytes hashed at once; bounds the memory for very long texts.
BLOCK = 1 << 22
SYMBOLS = b"#*$%&|<>"
# A document is kept if its ratio per n-gram, in nats, is at least this.
THRESHOLD = -0.5


def buckets(text: bytes) -> np.ndarray:
    """The bucket of each n-gram of a text."""
    data = np.frombuffer(text, np.uint8).astype(np.uint32)
    if len(data) < NGRAM_BYTES:
        return np.zeros(0, np.uint32)
    n = len(data) - NGRAM_BYTES + 1
    packed = data[:n] << 24 | data[1:n + 1] << 16 | data[2:n + 2] << 8 | data[3:n + 3]
    return (packed * np.uint32(2654435761)) >> np.uint32(16)


def _blocks(text: bytes | None) -> Iterator[np.ndarray]:
    for at in range(0, len(text or b""), BLOCK):
        yield buckets(text[at:at + BLOCK + NGRAM_BYTES - 1])


def _bucket_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bucket counts of this task's texts, those of trusted ones apart."""
    counts, waiting = np.zeros((2, BUCKETS), np.int64), ([], [])

    def add(kind: int) -> None:
        if waiting[kind]:
            counts[kind] += np.bincount(np.concatenate(waiting[kind]), minlength=BUCKETS)
            waiting[kind].clear()

    for batch in batches:
        for text, trusted in zip(batch.column(1), batch.column(2).to_pylist()):
            for part in _blocks(text.as_py()):
                waiting[trusted].append(part)
                if len(waiting[trusted]) >= 1000 or len(part) >= BLOCK // 4:
                    add(trusted)
    add(0)
    add(1)
    at = np.flatnonzero(counts.any(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts[0, at]), pa.array(counts[1, at])], ["bucket", "other", "trusted"])


def log_ratios(rows: list) -> np.ndarray:
    """The log-ratio of trusted to raw probability of each bucket, from ``(bucket, other, trusted)`` sums."""
    counts = np.zeros((2, BUCKETS))
    for bucket, other, trusted in rows:
        counts[:, bucket] = trusted, other + trusted
    if not counts[0].sum():
        return np.zeros(BUCKETS)
    # The raw shares serve as prior, so a bucket that the trusted part never uses counts against a text only as
    # far as its size makes that surprising.
    raw = (counts[1] + 0.5) / (counts[1].sum() + 0.5 * BUCKETS)
    prior = 0.01 * BUCKETS
    return np.log((counts[0] + prior * raw) / (counts[0].sum() + prior) / raw)


def plain_counts(text: bytes | None) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines, and words in repeated three-word windows."""
    text = text or b""
    words = text.split()
    inside = b"".join(words)
    chars = len(inside) - int(np.count_nonzero((np.frombuffer(inside, np.uint8) & 0xC0) == 0x80))
    lines = Counter(line for line in text.split(b"\n") if line.strip())
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        seen, until = Counter(windows), 0
        for at, window in enumerate(windows):
            if seen[window] > 1:
                repeated += at + 3 - max(at, until)
                until = at + 3
    return len(words), chars, len(text) - len(text.translate(None, SYMBOLS)), lines.total() - len(lines), repeated


def _judge(batches: Iterator[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    ratios = shared.value
    names = ["id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "ratio"]
    for batch in batches:
        rows = []
        for item in batch.column(1):
            text = item.as_py()
            total = sum(float(ratios[part].sum()) for part in _blocks(text))
            rows.append((*plain_counts(text), total / max(len(text or b"") - NGRAM_BYTES + 1, 1)))
        columns = list(zip(*rows)) or [()] * 6
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array(c, pa.int64()) for c in columns[:5]), pa.array(columns[5], pa.float64())], names)


def rule_counts(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, ratio)`` for every row.

    ``trusted`` lists the ids of the trusted documents. ``ratio`` is the
    log-likelihood ratio per n-gram; it is 0 for texts too short for an n-gram
    and for all texts if nothing is trusted. Null texts count as empty,
    repeated rows each get a row, and an empty table gives no rows.
    """
    texts = narrow(docs, id_col, text_col, binary=True)
    ids = keep(trusted.select(F.col(id_col).alias("id")).dropna().distinct())
    marked = (texts.join(small_side(ids, 1_000_000).withColumn("trusted", F.lit(1)), "id", "left")
              .select("id", "text", F.coalesce("trusted", F.lit(0)).alias("trusted")))
    sums = (marked.mapInArrow(_bucket_counts, "bucket long, other long, trusted long").groupBy("bucket")
            .agg(F.sum("other"), F.sum("trusted")).collect())
    shared = docs.sparkSession.sparkContext.broadcast(log_ratios(sums))
    return texts.mapInArrow(partial(_judge, shared=shared), f"id {id_type(docs, id_col)}, n_words long, word_chars long, "
                            "n_symbols long, n_dup_lines long, n_repeat_words long, ratio double")


def run_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain counts of every document, and whether it passes them and reads like documents of good quality."""
    trusted = read_table(spark, tables_dir, "labels").where("quality = 1")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (rule_counts(read_table(spark, tables_dir, "documents"), trusted)
            .withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (F.col("ratio") >= THRESHOLD))
            .select(F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", "kept", "ratio"))
