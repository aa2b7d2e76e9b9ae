"""Near-duplicate groups by SimHash fingerprints and meet-in-the-middle ball hashing.

A document's fingerprint has a bit set where over half of its shingles' hashes
have it set, so similar texts differ in few bits. To find all pairs within a
radius without comparing all pairs, every distinct fingerprint emits all
variants within half the radius. Two fingerprints within the radius share a
variant, so a shuffle on variants brings them together.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.components import connected_components
from logweave.llm.tables import id_type, keep, narrow, read_table

HASH_SEED = 42
# Shingles whose bits are counted at once; bounds the memory for very long texts.
BLOCK = 1 << 15


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """The signed 64-bit fingerprint of a UTF-8 text; 0 if it holds no word.

    Words are runs of anything but ASCII white space, A-Z in lower case. A
    text with fewer words than a shingle counts as one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if n > 1 else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, BLOCK):
        part = hashes[at:at + BLOCK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view(np.int64)[0])


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], ["id", "fingerprint"])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = 3) -> DataFrame:
    """``(id, fingerprint)`` for every row; a null text counts as empty."""
    return narrow(docs, id_col, text_col, binary=True).mapInArrow(
        partial(_fingerprints, shingle_words=shingle_words), f"id {id_type(docs, id_col)}, fingerprint long")


def ball(radius: int) -> list[int]:
    """All signed 64-bit masks with at most ``radius`` bits set."""
    masks = [sum(1 << b for b in bits) for n in range(radius + 1) for bits in combinations(range(64), n)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def close_pairs(prints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Pairs ``(a, b)`` of distinct fingerprints that differ in 1 to ``max_distance`` bits.

    ``prints`` holds each ``fingerprint`` once. A variant is shared by at most
    as many fingerprints as a ball has members, so no group grows with the
    data. The shuffle carries the variant and the flipped bits, from which
    the fingerprint follows.
    """
    masks = F.array(*[F.lit(m).cast("long") for m in ball((max_distance + 1) // 2)])
    variants = (prints.select("fingerprint", F.explode(masks).alias("flip"))
                .select(F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("variant"), "flip"))
    left, right = variants.withColumnRenamed("flip", "f"), variants.withColumnRenamed("flip", "g")
    a, b = F.col("variant").bitwiseXOR(F.col("f")), F.col("variant").bitwiseXOR(F.col("g"))
    return (left.join(right, "variant").where(F.col("f") != F.col("g")).select(a.alias("a"), b.alias("b"))
            .where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance))
            .distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """``(id, fingerprint, component)``: the smallest id reachable over near-duplicate links.

    Rows with equal fingerprints are linked, as are rows whose fingerprints
    differ in at most ``max_distance`` bits. Texts without words (null, empty,
    blank) have fingerprint 0 and link like any other. Repeated rows each get a
    row. A row with a null id links others but never names a component; if all
    ids of a component are null, so is its name. An empty table gives no rows.

    Copies meet in one row per distinct fingerprint before anything is
    compared, so a text that fills a third of the corpus costs as much as any.
    """
    prints = keep(fingerprints(docs, id_col, text_col, shingle_words))
    distinct = keep(prints.groupBy("fingerprint").agg(F.min("id").alias("first")))
    roots = connected_components(close_pairs(distinct.select("fingerprint"), max_distance))
    linked = (distinct.join(roots, distinct.fingerprint == roots.node, "left")
              .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")))
    names = linked.groupBy("root").agg(F.min("first").alias("component"))
    named = linked.join(names, "root").select("fingerprint", "component")
    return prints.join(named, "fingerprint").select("id", "fingerprint", "component")


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, at most two differing bits."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))
