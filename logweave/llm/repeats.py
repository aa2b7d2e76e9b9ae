"""Removal of long passages that repeat across documents, by run-length indexes.

Every string of ``length`` bytes is routed by the smallest hash among its short
substrings, so equal strings meet in one index wherever they stand. Neighbours
mostly share that hash and travel as one piece. Only pieces whose hash occurs in
several documents travel at all.

An index sorts the suffixes of its pieces and run-compresses their
Burrows-Wheeler transform. Text positions are sampled at the ends of its runs;
there the match with the preceding suffix is measured. Streaming on from a
sample, each next position's match is one byte shorter, which gives the matching
statistics of all positions. Matches of at least ``length`` join equal strings,
and the smallest document among them owns the string.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.llm.tables import narrow, read_table

LENGTH = 50
# Bytes of the substrings whose hashes route a string.
SEED_BYTES = 16
# Bytes of pieces that are indexed together. Pieces with one route always are.
INDEX_BYTES = 900_000
# Shards that one task indexes in turn; it holds one at a time.
SHARDS_PER_TASK = 4
# Bytes of a text hashed at once, and pieces that a task remembers to spot copies early.
BLOCK = 1 << 22
REMEMBERED = 300_000
MIX = np.uint64(0xBF58476D1CE4E5B9)
LETTERS = np.random.default_rng(1).integers(0, 1 << 63, 256, dtype=np.uint64)


def _routes(text: np.ndarray, length: int) -> np.ndarray:
    """The route of each string of ``length`` bytes: the smallest hash of a substring of ``SEED_BYTES`` bytes."""
    with np.errstate(over="ignore"):
        hashes, size, factor = LETTERS[text], 1, MIX
        while size < SEED_BYTES:
            hashes = hashes[:-size] * factor + hashes[size:]
            size, factor = size * 2, factor * factor
        hashes ^= hashes >> np.uint64(31)
        hashes *= MIX
        hashes >>= np.uint64(16)
    wide, size = length - SEED_BYTES + 1, 1
    while size * 2 <= wide:
        hashes, size = np.minimum(hashes[:-size], hashes[size:]), size * 2
    rest = wide - size
    return np.minimum(hashes[:len(hashes) - rest], hashes[rest:]) if rest else hashes


def pieces(text: bytes, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(starts, ends, routes)``: runs of neighbouring strings with one route, the end including the last string."""
    data, parts = np.frombuffer(text, np.uint8), []
    for at in range(0, len(data) - length + 1, BLOCK):
        routes = _routes(data[at:at + BLOCK + length - 1], length)
        first = np.flatnonzero(np.concatenate([[True], routes[1:] != routes[:-1]]))
        last = np.append(first[1:], len(routes))
        parts.append((first + at, last + at + length - 1, routes[first].view(np.int64)))
    if not parts:
        return (np.zeros(0, np.int64),) * 3
    return tuple(np.concatenate(p) for p in zip(*parts))


def _seeds(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The routes of each document. Where documents of one batch share a route, only the first needs to meet others."""
    for batch in batches:
        found = [np.unique(pieces(t.as_py() or b"", length)[2]) for t in batch.column(1)]
        routes = np.concatenate([*found, np.zeros(0, np.int64)])
        rows = np.repeat(np.arange(len(found)), [len(f) for f in found])
        _, first, counts = np.unique(routes, return_index=True, return_counts=True)
        shared = np.ones(len(routes), bool)
        shared[first] = counts > 1
        apart = np.ones(len(routes), bool)
        apart[first] = False
        ids = batch.column(0).take(pa.array(rows))
        for at in range(0, len(routes), 100_000):
            cut = slice(at, at + 100_000)
            yield pa.RecordBatch.from_arrays(
                [pa.array(routes[cut]), ids[cut], pa.array(rows[cut], pa.int32(), mask=~apart[cut]), pa.array(shared[cut])],
                ["route", "id", "apart", "shared"])


PIECE = np.dtype([("route", "i8"), ("id", "i8"), ("start", "i8"), ("size", "i8")])
PACKED = "shard int, pieces int, bytes int, packed binary"


def _pack(shard: int, rows: np.ndarray, texts: list[bytes]) -> tuple:
    """Pieces as one compressed value; they overlap and repeat, so they take much less room together."""
    plain = b"".join([*(np.ascontiguousarray(rows[c]).tobytes() for c in PIECE.names), *texts])
    return shard, len(rows), len(plain), pa.compress(plain, "zstd", asbytes=True)


def _unpack(pieces: int, size: int, packed: bytes) -> tuple[np.ndarray, list[bytes]]:
    plain = pa.decompress(packed, size, "zstd", asbytes=True)
    rows = np.empty(pieces, PIECE)
    for i, column in enumerate(PIECE.names):
        rows[column] = np.frombuffer(plain, np.int64, pieces, i * 8 * pieces)
    ends = 32 * pieces + np.cumsum(rows["size"])
    # Known repeats come without their text.
    return rows, [plain[e - n:e] for e, n in zip(ends.tolist(), rows["size"].tolist())] if ends[-1] == size else []


def _cut(batches: Iterator[pa.RecordBatch], length: int, shards: int) -> Iterator[pa.RecordBatch]:
    """Pieces on shared routes, packed by shard. One that this task has seen in a smaller document is a known repeat."""
    seen: dict[bytes, int] = {}
    for batch in batches:
        rows, texts, known = [], [], []
        for key, item, routes in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
            if not routes.is_valid or not item.is_valid:
                continue
            text = item.as_py()
            starts, ends, own = pieces(text, length)
            wanted = np.isin(own, routes.values.to_numpy())
            for start, end, route in zip(starts[wanted].tolist(), ends[wanted].tolist(), own[wanted].tolist()):
                piece = text[start:end]
                if seen.setdefault(piece, key) >= key:
                    rows.append((route, key, start, end - start))
                    texts.append(piece)
                elif known and known[-1][1] == key and known[-1][2] + known[-1][3] >= start:
                    known[-1] = (0, key, known[-1][2], end - known[-1][2])
                else:
                    known.append((0, key, start, end - start))
            if len(seen) > REMEMBERED:
                seen.clear()
        out = [_pack(known[0][1] % shards, np.array(known, PIECE), [])] if known else []
        table = np.array(rows, PIECE)
        shard = table["route"] % shards
        order = np.argsort(shard, kind="stable")
        for part in np.split(order, np.flatnonzero(np.diff(shard[order])) + 1) if len(order) else ():
            out.append(_pack(int(shard[part[0]]), table[part], [texts[i] for i in part.tolist()]))
        columns = list(zip(*out)) or [()] * 4
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int32(), pa.int32(), pa.binary()))],
            ["shard", "pieces", "bytes", "packed"])


def suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes of numbers up to 510 in order and each one's rank, by doubling the length that is compared.

    Suffixes that no other equals so far have their final rank and are not sorted again.
    """
    n = len(symbols)
    bits = np.uint64(max(int(n).bit_length(), 1))

    def sort(key: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if int(key.max()).bit_length() + int(bits) <= 64:
            # Sorting keys with their places attached is much faster than an indirect sort.
            packed = np.sort(key << bits | places.astype(np.uint64))
            return packed >> bits, (packed & np.uint64((1 << int(bits)) - 1)).astype(np.int64)
        order = np.argsort(key, kind="stable")
        return key[order], places[order]

    # As many symbols at the start as fit beside a place.
    size, key = max((64 - int(bits)) // 9, 1), np.zeros(n, np.uint64)
    for i in range(size):
        key <<= np.uint64(9)
        key[:max(n - i, 0)] |= symbols[i:].astype(np.uint64) + np.uint64(1)
    key, order = sort(key, np.arange(n))
    rank, open_ = np.empty(n, np.int64), np.arange(n)
    while True:
        first = np.concatenate([[True], key[1:] != key[:-1]])
        rank[order[open_]] = open_[np.maximum.accumulate(np.where(first, np.arange(len(first)), 0))]
        open_ = open_[~(first & np.append(first[1:], True))]
        if not len(open_):
            return order, rank
        places = order[open_]
        later = np.append(rank, -1)[np.minimum(places + size, n)] + 1
        key, order[open_] = sort((rank[places] << int(bits) + 1 | later).astype(np.uint64), places)
        size *= 2


def _match_lengths(text: np.ndarray, a: np.ndarray, b: np.ndarray, room: np.ndarray) -> np.ndarray:
    """How many bytes agree from places ``a`` and ``b`` on, within the pieces they stand in."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    words = np.lib.stride_tricks.sliding_window_view(padded, 8)[:len(text) + 1]
    words = np.ascontiguousarray(words).view(">u8").ravel().astype(np.uint64)
    most = np.minimum(room[a], room[b])
    length, open_ = np.zeros(len(a), np.int64), np.arange(len(a))
    while len(open_):
        at = length[open_]
        differ = words[a[open_] + at] ^ words[b[open_] + at]
        same = differ == 0
        # The leading zero bytes of the difference agree.
        top = np.frexp(np.maximum(differ[~same] >> np.uint64(8), 1).astype(np.float64))[1]
        big = differ[~same] >= np.uint64(1 << 56)
        length[open_[~same]] += np.where(big, 0, np.where(differ[~same] < 256, 7, 7 - (top + 7) // 8))
        length[open_[same]] += 8
        open_ = open_[same]
        open_ = open_[length[open_] < most[open_]]
    return np.minimum(length, most)


class RunLengthIndex:
    """Pieces with their smallest documents, indexed for matches of at least ``length`` bytes."""

    def __init__(self, texts: list[bytes], owners: np.ndarray, length: int):
        sizes = np.array([len(t) for t in texts])
        self.starts = np.concatenate([[0], np.cumsum(sizes + 1)[:-1]])
        text = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8)
        ends = self.starts + sizes
        room = np.repeat(ends, sizes + 1) - np.arange(len(text))
        # Each piece ends in a symbol smaller than all bytes.
        symbols = text.astype(np.int16) + np.int16(1)
        symbols[ends] = 0
        order, rank = suffix_array(symbols)

        # The transform's runs, and the text positions sampled where they begin.
        before = symbols[order - 1]
        heads = np.flatnonzero(np.concatenate([[True], before[1:] != before[:-1]]))
        self.runs = len(heads)
        heads = np.union1d(heads, rank[self.starts])
        sampled = order[heads]
        inner = heads > 0
        lengths = np.zeros(len(heads), np.int64)
        lengths[inner] = _match_lengths(text, sampled[inner], order[heads[inner] - 1], room)

        # Matching statistics in text order: one byte less with each step from the last sample.
        by_place = np.argsort(sampled)
        sampled, lengths = sampled[by_place], lengths[by_place]
        steps = np.diff(np.append(sampled, len(text)))
        self.matches = np.repeat(lengths + sampled, steps) - np.arange(len(text))

        # Suffixes that match their predecessor far enough begin with the same string.
        first = np.flatnonzero(np.concatenate([[True], self.matches[order[1:]] < length]))
        document = np.repeat(owners, sizes + 1)
        owner = np.repeat(np.minimum.reduceat(document[order], first), np.diff(np.append(first, len(text))))
        self.owner = owner[rank]
        # The largest owner of a piece's strings: a document beyond it repeats the whole piece.
        strings = np.column_stack([self.starts, ends - length + 1]).ravel()
        self.largest = np.maximum.reduceat(self.owner, strings)[::2]


def _index(rows: list[tuple], length: int) -> Iterator[tuple]:
    """``(id, start, end)`` of the repeats among ``(id, start, piece)`` rows, judged by one index."""
    smallest: dict[bytes, int] = {}
    for key, _, piece in rows:
        smallest[piece] = min(smallest.get(piece, key), key)
    texts = list(smallest)
    index = RunLengthIndex(texts, np.array([smallest[t] for t in texts]), length)
    place = dict(zip(texts, zip(index.starts.tolist(), index.largest.tolist())))
    for key, start, piece in rows:
        at, largest = place[piece]
        if largest < key:
            yield key, start, start + len(piece)
            continue
        taken = index.owner[at:at + len(piece) - length + 1] < key
        if taken.any():
            edges = np.flatnonzero(np.diff(np.concatenate([[0], taken.view(np.int8), [0]])))
            for a, b in edges.reshape(-1, 2).tolist():
                yield key, start + a, start + b - 1 + length


def _repeats(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Repeats among packed pieces that arrive ordered by shard."""
    def out(found: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*found)) or [()] * 3
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["id", "start", "end"])

    def judge(parts: list[tuple[np.ndarray, list[bytes]]]) -> Iterator[pa.RecordBatch]:
        """Index the pieces of a shard, in blocks of whole routes."""
        rows, texts = np.concatenate([p[0] for p in parts]), [t for p in parts for t in p[1]]
        waiting, size, last = [], 0, None
        for i in np.argsort(rows["route"], kind="stable").tolist():
            route, key, start, piece_size = rows[i].item()
            if size >= INDEX_BYTES and route != last:
                yield out(list(_index(waiting, length)))
                waiting, size = [], 0
            waiting.append((key, start, texts[i]))
            size, last = size + piece_size + 1, route
        yield out(list(_index(waiting, length)))

    parts, now = [], None
    for batch in batches:
        for shard, pieces_, size, packed in zip(*(c.to_pylist() for c in batch.columns)):
            if shard != now and parts:
                yield from judge(parts)
                parts = []
            now = shard
            rows, texts = _unpack(pieces_, size, packed)
            if texts:
                parts.append((rows, texts))
            else:
                yield out(list(zip(rows["id"].tolist(), rows["start"].tolist(), (rows["start"] + rows["size"]).tolist())))
    if parts:
        yield from judge(parts)


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join each text's repeats to runs and cut them out."""
    for batch in batches:
        rows = []
        for item, found in zip(batch.column(1), batch.column(2)):
            text, runs = item.as_py() or b"", []
            for packed in np.sort(found.values.to_numpy()).tolist() if found.is_valid else ():
                start, end = packed >> 32, packed & 0xFFFFFFFF
                if runs and start <= runs[-1][1]:
                    runs[-1][1] = max(runs[-1][1], end)
                else:
                    runs.append([start, end])
            edges = [0, *(x for run in runs for x in run), len(text)]
            rows.append((len(text), runs, b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))))
        sizes, spans, kept = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(spans, pa.list_(pa.list_(pa.int64()))), pa.array(kept, pa.binary())],
            ["id", "n_bytes", "removed", "kept"])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """``(id, n_bytes, removed, kept)`` for every row, ids being whole numbers.

    A byte is removed if a string of ``length`` bytes around it also stands in
    a document with a smaller id. ``removed`` lists the cut runs as ``[start,
    end]`` in bytes of the UTF-8 text, ``kept`` is what is left. Matches are
    judged on the input and never cross documents. Null texts count as empty;
    rows with equal ids never cut each other; rows with a null id stay whole and
    cut nothing. An empty table gives no rows. ``length`` is at least 16.

    An index holds whole routes: it grows with the number of different
    surroundings of one 16-byte string, not with the number of its copies.
    """
    texts = narrow(docs, id_col, text_col, binary=True).withColumn("id", F.col("id").cast("long"))
    seeds = texts.where("id is not null").mapInArrow(
        partial(_seeds, length=length), "route long, id long, apart int, shared boolean")
    meeting = Window.partitionBy("route", "apart", F.when(F.col("apart").isNotNull(), F.col("id")))
    routes = (seeds.withColumn("n", F.count(F.lit(1)).over(meeting)).where("n > 1 or shared")
              .groupBy("id").agg(F.collect_list("route").alias("routes")))
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cut = texts.join(routes, "id", "left").select("id", "text", "routes").mapInArrow(
        partial(_cut, length=length, shards=partitions * SHARDS_PER_TASK), PACKED)
    found = (cut.repartition(partitions, "shard").sortWithinPartitions("shard")
             .mapInArrow(partial(_repeats, length=length), "id long, start long, end long")
             .select("id", (F.shiftleft("start", 32) + F.col("end")).alias("run"))
             .groupBy("id").agg(F.collect_list("run").alias("runs")))
    return texts.join(found, "id", "left").select("id", "text", "runs").mapInArrow(
        _remove, "id long, n_bytes long, removed array<array<long>>, kept binary")


def run_remove_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, what is cut as a repeat of 50 bytes or more from a smaller document, and a digest of the rest."""
    cut = remove_repeats(read_table(spark, tables_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda acc, run: acc + run[1] - run[0])
    return cut.select(F.col("id").alias("doc_id"), "n_bytes", removed.alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
