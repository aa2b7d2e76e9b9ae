"""Token counts by heap-and-linked-list byte-pair merging.

A byte-pair tokenizer splits text into pieces and, within each, merges the
adjacent pair of lowest rank until none is left. Counting needs no token ids:
a piece has as many tokens as it has bytes, less one for each merge.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.tables import id_type, narrow, read_table

# The split pattern of byte-level tokenizers: contractions, words, numbers, other signs, white space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Distinct pieces whose counts a worker remembers.
REMEMBERED = 1_500_000


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in a vocabulary file.

    Visible Latin-1 characters stand for themselves; the others are numbered from 256.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(rest)}


class Merges:
    """Merge ranks of a vocabulary file, as numbers for fast lookup."""

    def __init__(self, model: dict):
        """``model`` is the parsed JSON of a byte-level byte-pair tokenizer."""
        numbers = model["model"]["vocab"]
        self.width = max(numbers.values()) + 1
        self.single = [numbers[c] for _, c in sorted(byte_letters().items())]
        self.ranks: dict[int, int] = {}
        self.merged: list[int] = []
        for rank, pair in enumerate(model["model"]["merges"]):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            self.ranks.setdefault(numbers[a] * self.width + numbers[b], rank)
            self.merged.append(numbers[a + b])
        self.special = [t["content"] for t in model.get("added_tokens", [])]

    def count(self, piece: bytes) -> int:
        """Tokens of one piece: its bytes less the merges.

        The heap holds ``rank * n + position`` for each adjacent pair that can
        merge; an entry whose pair has changed since is skipped when popped.
        """
        rank_of, width, single = self.ranks.get, self.width, self.single
        symbols = [single[b] for b in piece]
        n = left = len(symbols)
        heap = [r * n + i for i, (a, b) in enumerate(zip(symbols, symbols[1:])) if (r := rank_of(a * width + b)) is not None]
        if not heap:
            return n
        heapq.heapify(heap)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        while heap:
            rank, i = divmod(heapq.heappop(heap), n)
            j = after[i]
            if j >= n or symbols[i] < 0 or rank_of(symbols[i] * width + symbols[j]) != rank:
                continue
            new = symbols[i] = self.merged[rank]
            symbols[j] = -1
            left -= 1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (r := rank_of(new * width + symbols[k])) is not None:
                    heapq.heappush(heap, r * n + i)
            h = before[i]
            if h >= 0 and (r := rank_of(symbols[h] * width + new)) is not None:
                heapq.heappush(heap, r * n + h)
        return left


class Counter:
    """Counts a text's tokens, remembering the counts of short pieces."""

    def __init__(self, merges: Merges):
        self.merges = merges
        self.pieces = regex.compile(SPLIT).findall
        self.cut = regex.compile("|".join(map(regex.escape, merges.special))).split if merges.special else None
        self.known: dict[str, int] = {}

    def _new(self, piece: str) -> int:
        n = self.merges.count(piece.encode())
        if len(piece) <= 64:
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            self.known[piece] = n
        return n

    def __call__(self, text: str | None) -> int:
        parts = self.cut(text) if self.cut and text else [text or ""]
        known, total = self.known, len(parts) - 1
        for part in parts:
            for piece in self.pieces(part):
                total += known.get(piece) or self._new(piece)
        return total


# The counter that this worker used last, so that later tasks of a job find its pieces.
_last: dict = {}


def _count(batches: Iterator[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    merges = shared.value
    if _last.get("merges") is not merges:
        _last.update(merges=merges, counter=Counter(merges))
    counter = _last["counter"]
    for batch in batches:
        n = [counter(t.as_py()) for t in batch.column(1)]
        size = [len(t.as_buffer()) if t.is_valid else 0 for t in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(size, pa.int64()), pa.array(n, pa.int64())],
                                         ["id", "n_bytes", "n_tokens"])


def token_counts(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_bytes, n_tokens)`` for every row.

    ``vocabulary`` is the path of a byte-level byte-pair tokenizer in JSON. It
    is read where the job is started and sent to the workers. Special tokens
    written in a text count as one token. Null and empty texts have no bytes
    and no tokens; repeated rows each get a row; an empty table gives no rows.
    """
    with open(vocabulary, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(Merges(json.load(f)))
    return narrow(docs, id_col, text_col).mapInArrow(
        partial(_count, shared=shared), f"id {id_type(docs, id_col)}, n_bytes long, n_tokens long")


def run_token_counts(spark: SparkSession, tables_dir: str, context: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a model's context length.

    The vocabulary is ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = token_counts(read_table(spark, tables_dir, "documents"), vocabulary)
    return counts.select(F.col("id").alias("doc_id"), "n_bytes", "n_tokens", (F.col("n_tokens") > context).alias("over_limit"))
