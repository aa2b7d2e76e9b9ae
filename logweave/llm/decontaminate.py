"""Benchmark decontamination: rare n-gram seeds, then Smith-Waterman alignment.

A training document is contaminated by a test item if a passage of it aligns
with most of the item's words. Seeds, the item's rare word n-grams, say which
documents and passages to align; the alignment then scores exact, edited and
paraphrased copies alike.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from logweave.llm.tables import id_type, narrow, read_table

TOKEN = re.compile(r"\w+")
SEED_WORDS = 3
# An n-gram is rare if words drawn at random would give it at most this often per word of text.
RARE = 1e-8
# Each item keeps at least so many of its rarest n-grams, also if all its words are common.
LEAST_SEEDS = 8
MIN_SCORE = 0.5
# Characters of benchmark text that one pass over the documents holds in memory.
BLOCK_CHARS = 16_000_000


def _tokens(text: str | None) -> list[str]:
    return list(map(str.lower, TOKEN.findall(text or "")))


def _count_words(batches: Iterator[pa.RecordBatch], vocabulary: frozenset[str]) -> Iterator[pa.RecordBatch]:
    counts, total = Counter(), 0
    for batch in batches:
        for text in batch.column(1):
            words = _tokens(text.as_py())
            total += len(words)
            counts.update(filter(vocabulary.__contains__, words))
    counts[""] = total
    yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])


def word_shares(texts: DataFrame, vocabulary: frozenset[str]) -> dict[str, float]:
    """Each vocabulary word's share of all words of ``(id, text)`` rows."""
    rows = (texts.mapInArrow(partial(_count_words, vocabulary=vocabulary), "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).collect())
    counts = {r.word: r.n for r in rows}
    total = max(counts.pop("", 0), 1)
    return {w: n / total for w, n in counts.items()}


def rare_seeds(items: dict, shares: dict[str, float]) -> dict[tuple[str, ...], list[tuple]]:
    """The rare n-grams of tokenised items, each with its ``(item, position)`` places."""
    seeds: dict[tuple[str, ...], list[tuple]] = defaultdict(list)
    for key, words in items.items():
        grams = list(zip(*(words[i:] for i in range(SEED_WORDS))))
        odds = [float(np.prod([shares.get(w, 0.0) for w in g])) for g in grams]
        bound = max(RARE, sorted(odds)[:LEAST_SEEDS][-1]) if odds else 0.0
        for at, gram in enumerate(grams):
            if odds[at] <= bound:
                seeds[gram].append((key, at))
    return dict(seeds)


def align(item: np.ndarray, passage: np.ndarray, miss: float = 0.5) -> tuple[float, int, int]:
    """Best local alignment of two word-number arrays: ``(score, start, end)`` in the passage.

    A match gives 1; a changed, added or missing word costs ``miss``. The score
    is divided by the item's length, so 1 is a whole copy.
    """
    n = len(passage)
    steps = np.arange(n + 1) * miss
    row, begin = np.zeros(n + 1), np.arange(n + 1)
    best = (0.0, 0, 0)
    for word in item:
        diagonal = row[:-1] + np.where(passage == word, 1.0, -miss)
        above = row[1:] - miss
        cell = np.concatenate([[0.0], np.maximum(np.maximum(diagonal, above), 0.0)])
        source = np.concatenate([[0], np.where(diagonal >= above, begin[:-1], begin[1:])])
        source = np.where(cell > 0, source, np.arange(n + 1))
        # A gap along the passage: the best earlier cell, less the steps since.
        lifted = cell + steps
        top = np.maximum.accumulate(lifted)
        at = np.maximum.accumulate(np.where(lifted == top, np.arange(n + 1), 0))
        row, begin = top - steps, source[at]
        end = int(row.argmax())
        if row[end] > best[0]:
            best = (float(row[end]), int(begin[end]), end)
    return best[0] / max(len(item), 1), best[1], best[2]


def _windows(places: list[int], size: int) -> list[tuple[int, int]]:
    """Merged ranges of ``size`` words around each place."""
    out: list[tuple[int, int]] = []
    for at in sorted(places):
        low, high = max(0, at - size), at + size
        if out and low <= out[-1][1]:
            out[-1] = (out[-1][0], high)
        else:
            out.append((low, high))
    return out


def _matches(text: str, words: list[str], items: dict, seeds: dict) -> Iterator[tuple]:
    """``(item, score, start, end)`` of each item that the text holds."""
    found: dict = defaultdict(list)
    for at, gram in enumerate(zip(*(words[i:] for i in range(SEED_WORDS)))):
        for key, place in seeds.get(gram, ()):
            found[key].append(at - place)
    spans = None
    for key, starts in found.items():
        numbers: dict[str, int] = {}
        item = np.array([numbers.setdefault(w, len(numbers)) for w in items[key]])
        best = (0.0, 0, 0)
        # A passage starts near where the seed's place in the item says; edits move it by less than the item's length.
        for low, high in _windows([s + len(item) // 2 for s in starts], len(item)):
            passage = np.array([numbers.get(w, -1) for w in words[low:high]])
            score, a, b = align(item, passage)
            best = max(best, (score, low + a, low + b))
        if best[0] >= MIN_SCORE:
            spans = spans or [m.span() for m in TOKEN.finditer(text)]
            yield key, best[0], spans[best[1]][0], spans[best[2] - 1][1]


def _scan(batches: Iterator[pa.RecordBatch], shared, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    items, names, seeds = shared.value
    first = frozenset(w for gram in seeds for w in gram[:1])
    for batch in batches:
        rows = []
        for key, text in zip(batch.column(0), batch.column(1)):
            words = _tokens(text.as_py())
            if not first.isdisjoint(words):
                # Of several texts with one item's id, the best match is given.
                best: dict = {}
                for number, *match in _matches(text.as_py(), words, items, seeds):
                    best[names[number]] = max(best.get(names[number], match), match)
                rows += [(key.as_py(), name, *match) for name, match in best.items()]
        columns = list(zip(*rows)) or [()] * 5
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema)


def contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``(id, item, score, start, end)`` for each document and test item it holds a copy of.

    ``score`` is the alignment score over the item's length, at least
    ``MIN_SCORE``; ``start`` and ``end`` are character offsets of the passage.
    Letter case and punctuation do not count. Null texts and items of fewer than
    ``SEED_WORDS`` words match nothing; repeated rows each get their own result.
    Every different item text is searched for, also under a repeated or null
    id; a document gets one row for each id. If either table is empty, so is
    the result.

    The benchmark is a stated query set, held against all documents in blocks
    of bounded size, so documents are never shuffled.
    """
    texts = narrow(docs, id_col, text_col)
    stated = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).dropna(subset=["text"]).distinct()
    schema = StructType.fromDDL(f"id {id_type(docs, id_col)}, item {id_type(benchmark, item_col)}, score double, start long, end long")
    chars = stated.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = int(chars // BLOCK_CHARS) + 1
    result = None
    for block in range(blocks):
        rows = stated.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        items = {i: w for i, r in enumerate(rows) if len(w := _tokens(r.text)) >= SEED_WORDS}
        shares = word_shares(texts, frozenset(w for words in items.values() for w in words)) if items else {}
        shared = docs.sparkSession.sparkContext.broadcast((items, [r.item for r in rows], rare_seeds(items, shares)))
        part = texts.mapInArrow(partial(_scan, shared=shared, schema=to_arrow_schema(schema)), schema)
        result = part if result is None else result.union(part)
    return result


def run_decontamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item, the score and the passage's offsets."""
    return contaminated(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")).select(
        F.col("id").alias("doc_id"), F.col("item").alias("item_id"), "score", "start", "end")
