"""Alignment of two tokenizers' tokens, and how often their tokens are linked across a corpus.

Both tokenizers cut the same bytes. Where tokens of both end at one byte, the
text falls into groups: the tokens of one side are looked up by their ends, and
each neighbouring pair of ends that both sides hold slices both lists of ids.
The two tokens that close a group are linked. Many texts are laid end to end and
aligned at once, since a text's last tokens always end together.

Of two linked tokens one is the end of the other, so the vocabularies bound how
many different pairs there are, whatever the size of the corpus. The counts of
all pairs are therefore sent to every task.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.tables import id_type, keep, narrow, read_table
from logweave.llm.tokens import SPLIT, byte_letters

# Texts are aligned together up to about so many bytes.
BLOCK = 1 << 20
# Texts are cut before the first space or line feed that follows a visible character, after 1,000 characters at least.
STRETCH = re.compile(r".{1000,}?(?<=\S)(?=[ \n])|.+", re.DOTALL)
SPACE = "▁"
NONE = np.zeros(0, np.int32)


class Aligned(NamedTuple):
    """The tokens of some texts, one text after the other."""

    a: np.ndarray
    b: np.ndarray
    ends_a: np.ndarray  # how many of A's tokens there are up to the end of each group
    ends_b: np.ndarray
    texts: np.ndarray  # how many tokens of A, tokens of B and groups there are before the first text and up to the end of each


def group_ends(sizes_a: np.ndarray, sizes_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where groups end, as the number of tokens of either side up to there; both sides have the same size."""
    at = np.zeros(sizes_b.sum() + 1, np.int32)
    at[np.cumsum(sizes_b)] = np.arange(1, len(sizes_b) + 1)
    found = at[np.cumsum(sizes_a)]
    shared = np.flatnonzero(found)
    return shared + 1, found[shared]


def joined(words: pa.Array, numbers: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The words that the numbers stand for, as one text from each end to the next."""
    return pc.binary_join(pa.LargeListArray.from_arrays(pa.array(ends), words.take(pa.array(numbers))), pa.scalar("", words.type))


def ends_of(sizes: np.ndarray) -> np.ndarray:
    """Where things of these sizes end when laid end to end, after a first 0."""
    return np.append(0, np.cumsum(sizes, dtype=np.int64))


def byte_ranks(model: dict) -> dict[bytes, int]:
    """The ids of a byte-level byte-pair vocabulary by their bytes; merges must be numbered in the order of their ids."""
    letters, numbers = {c: b for b, c in byte_letters().items()}, model["model"]["vocab"]
    merged = [numbers["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError("the vocabulary's ids don't follow its merges")
    special = {t["content"] for t in model.get("added_tokens", [])}
    return {bytes(letters[c] for c in token): i for token, i in numbers.items() if token not in special}


class Aligner:
    """Aligns texts by a byte-level vocabulary (A) and a sentence-piece vocabulary (B).

    Texts are encoded in stretches, so that a long one takes little memory.
    Neither tokenizer joins bytes across the border of two stretches: A splits
    there, and B has no piece across one (else texts are taken whole).
    """

    def __init__(self, file_a: bytes, file_b: bytes):
        """The contents of a tokenizer in JSON and of a sentence-piece model."""
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        ranks = byte_ranks(json.loads(file_a))
        self.a = Encoding("a", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = SentencePieceProcessor(model_proto=file_b)
        self.sizes_a = np.zeros(max(ranks.values()) + 1, np.int64)
        self.sizes_a[list(ranks.values())] = list(map(len, ranks))
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        bytes_b = [bytes([int(p[1:-1], 16)]) if self.b.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
        self.bytes_b, self.sizes_b = pa.array(bytes_b, pa.large_binary()), np.array(list(map(len, bytes_b)))
        self.whole = any(re.search(f"\n|[^{SPACE}]{SPACE}", p) for p in pieces)
        # B puts a space before every text. After a line feed, which no piece holds, a stretch is read as it stands.
        self.before, self.head = ("", 0) if self.whole else ("\n", len(self.b.encode("\n")))
        # Each id as it is written within a group and at the end of its side: those of A, then those of B.
        self.written = pa.array([f"{i}{sign}" for sizes, signs in ((self.sizes_a, ",|"), (self.sizes_b, ",;"))
                                 for i in range(len(sizes)) for sign in signs], pa.large_string())

    def __call__(self, texts: list[str | None]) -> Aligned:
        """Aligns a space and each text; one that is empty, or that the tokens don't spell, has no tokens."""
        cut = [[] if not text else [" " + text] if self.whole else STRETCH.findall(" " + text) for text in texts]
        stretches, text_of = list(chain.from_iterable(cut)), np.repeat(np.arange(len(cut)), list(map(len, cut)))
        b = [ids[self.head:] for ids in self.b.encode(
            [self.before + s for s in stretches] if self.before else [s[1:] for s in stretches], num_threads=1, return_type="numpy")]
        # A spells every text; B may have changed or left out a character.
        spelled = pc.equal(joined(self.bytes_b, np.concatenate([NONE, *b]), ends_of(list(map(len, b)))),
                           pa.array(stretches, pa.large_string()).cast(pa.large_binary())).to_numpy(zero_copy_only=False)
        left_out = np.isin(text_of, text_of[~spelled]).tolist()
        a = [NONE if out else np.array(self.a.encode_ordinary(s), np.int32) for s, out in zip(stretches, left_out)]
        b = [NONE if out else ids for ids, out in zip(b, left_out)]
        tokens = [ends_of(np.bincount(text_of, list(map(len, side)), len(cut)).astype(np.int64)) for side in (a, b)]
        a, b = (np.concatenate([NONE, *side]) for side in (a, b))
        ends_a, ends_b = group_ends(self.sizes_a[a], self.sizes_b[b])
        return Aligned(a, b, ends_a, ends_b, np.column_stack([*tokens, np.searchsorted(ends_a, tokens[0], "right")]))

    def groups(self, found: Aligned) -> pa.Array:
        """Each text's groups as text."""
        a, b, ends_a, ends_b, texts = found
        own_a, own_b = np.diff(ends_a, prepend=0), np.diff(ends_b, prepend=0)
        a, b = 2 * a, 2 * (b + len(self.sizes_a))
        a[ends_a - 1] += 1
        b[ends_b - 1] += 1
        # Before a token stand the earlier ones of its side and the other side's of earlier groups; before one of B also A's of its group.
        signs = np.empty(len(a) + len(b), np.int32)
        signs[np.arange(len(a)) + np.repeat(ends_b - own_b, own_a)] = a
        signs[np.arange(len(b)) + np.repeat(ends_a, own_b)] = b
        return pc.ascii_rtrim(joined(self.written, signs, texts[:, 0] + texts[:, 1]), ";")


# The aligner that this worker used last, so that later tasks of a job need not read the vocabularies again.
_last: dict = {}


def _aligner(files) -> Aligner:
    if _last.get("files") is not files.value:
        _last.update(files=files.value, aligner=Aligner(*files.value))
    return _last["aligner"]


def _aligned(batches: Iterator[pa.RecordBatch], align: Aligner) -> Iterator[tuple[pa.Array, Aligned]]:
    """The ids and the tokens of some rows at a time."""
    for batch in batches:
        size = np.cumsum(pc.binary_length(batch.column(1)).fill_null(0).to_numpy(), dtype=np.int64)
        starts = np.flatnonzero(np.diff(size // BLOCK, prepend=-1)).tolist()
        for start, end in pairwise([*starts, len(size)]):
            rows = batch.slice(start, end - start)
            yield rows.column(0), align(rows.column(1).to_pylist())


def _groups(batches: Iterator[pa.RecordBatch], files) -> Iterator[pa.RecordBatch]:
    align = _aligner(files)
    for ids, found in _aligned(batches, align):
        yield pa.RecordBatch.from_arrays([ids, align.groups(found).cast(pa.string())], ["id", "groups"])


def _links(batches: Iterator[pa.RecordBatch], files) -> Iterator[pa.RecordBatch]:
    """Each text's numbers of tokens, a digest of its groups and its links, compressed."""
    align = _aligner(files)
    for ids, found in _aligned(batches, align):
        digests = [hashlib.sha256(groups).hexdigest() if groups else "" for groups in align.groups(found).cast(pa.large_binary()).to_pylist()]
        links = found.a[found.ends_a - 1].astype(np.int64) << 32 | found.b[found.ends_b - 1]
        packed = [pa.compress(links[start:end].tobytes(), "zstd", asbytes=True) for start, end in pairwise(found.texts[:, 2].tolist())]
        n_a, n_b, n_links = map(pa.array, np.diff(found.texts, axis=0).T.copy())
        yield pa.RecordBatch.from_arrays([ids, n_a, n_b, pa.array(digests), n_links, pa.array(packed, pa.binary())],
                                         ["id", "n_a", "n_b", "groups_sha256", "n_links", "links"])


def _unpack(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The links of a batch's rows, one row after the other, and how many each row has."""
    sizes = batch.column("n_links").to_numpy()
    packed = (pa.decompress(links.as_buffer(), n * 8, "zstd", asbytes=True) for links, n in zip(batch.column("links"), sizes.tolist()))
    return np.frombuffer(b"".join(packed), np.int64), sizes


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs, counts = np.unique(_unpack(batch)[0], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts, pa.int64())], ["pair", "links"])


def _weigh(batches: Iterator[pa.RecordBatch], counts) -> Iterator[pa.RecordBatch]:
    """Each row's links that no other partner of their B id exceeds, and the sum of its links' counts."""
    pairs, links, best = counts.value
    for batch in batches:
        found, sizes = _unpack(batch)
        at, ends = np.searchsorted(pairs, found), np.cumsum(sizes)
        sums = [np.append(0, np.cumsum(weight[at])) for weight in (best.astype(np.int64), links)]
        yield pa.RecordBatch.from_arrays([*batch.columns[:5], *(pa.array(s[ends] - s[ends - sizes]) for s in sums)],
                                         [*batch.schema.names[:5], "n_best", "count_sum"])


def _vocabularies(spark: SparkSession, *paths: str):
    """The vocabulary files, read where the job starts and sent to the workers."""
    contents = []
    for path in paths:
        with open(path, "rb") as f:
            contents.append(f.read())
    return spark.sparkContext.broadcast(tuple(contents))


def token_groups(docs: DataFrame, path_a: str, path_b: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, groups)`` for every row: the ids of both tokenizers, grouped where they end together.

    ``groups`` reads ``a1,a2|b1;a3|b2,b3``. ``path_a`` names a byte-level
    byte-pair tokenizer in JSON, ``path_b`` a sentence-piece model. Each text is
    taken with a space before it, which the second tokenizer adds by itself;
    special tokens written in a text are plain text.

    Null and empty texts, and texts that B's tokens don't spell byte for byte,
    have no groups. Repeated rows each get a row; an empty table gives none.
    """
    files = _vocabularies(docs.sparkSession, path_a, path_b)
    return narrow(docs, id_col, text_col).mapInArrow(partial(_groups, files=files), f"id {id_type(docs, id_col)}, groups string")


def token_links(docs: DataFrame, path_a: str, path_b: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_a, n_b, groups_sha256, n_links, n_best, count_sum)`` for every row, from the groups of ``token_groups``.

    A link joins the two tokens that close a group, so there are as many links
    as groups. Its count is how often the whole table links the same two ids.
    ``n_best`` counts the links that no other partner of their B id exceeds,
    and ``count_sum`` adds the counts of a row's links. ``groups_sha256`` is a
    digest of the groups, empty for a row without any, whose numbers are 0.
    """
    files, schema = _vocabularies(docs.sparkSession, path_a, path_b), f"id {id_type(docs, id_col)}, n_a long, n_b long, groups_sha256 string, n_links long"
    # Texts are aligned once; their links are kept, since counts need all of them before any can be weighed.
    linked = keep(narrow(docs, id_col, text_col).mapInArrow(partial(_links, files=files), f"{schema}, links binary"))
    found = (linked.select("n_links", "links").mapInArrow(_count, "pair long, links long")
             .groupBy("pair").agg(F.sum("links").alias("links")).toArrow().sort_by("pair"))
    pairs, links = (found.column(c).to_numpy() for c in ("pair", "links"))
    _, b = np.unique(pairs & 0xFFFFFFFF, return_inverse=True)
    top = np.zeros(len(pairs), np.int64)
    np.maximum.at(top, b, links)
    counts = docs.sparkSession.sparkContext.broadcast((pairs, links, links == top[b]))
    return linked.mapInArrow(partial(_weigh, counts=counts), f"{schema}, n_best long, count_sum long")


def run_token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token groups and links of every document between ``byte_bpe_50k.json`` and ``piece_bpe_32k.model``.

    Both lie in the folder that ``TOKENIZER_DIR`` names.
    """
    paths = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return token_links(read_table(spark, tables_dir, "documents"), *paths).select(
        F.col("id").alias("doc_id"), "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", "groups_sha256")
