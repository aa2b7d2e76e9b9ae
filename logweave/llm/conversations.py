"""Repair of conversations: the cheapest edits after which roles take turns.

A repaired conversation is empty, or it has an optional system turn and then
user and assistant turns in strict alternation, ending with the assistant.

Conversations are ordered and cut into blocks of bounded size, so one that
holds a third of all rows is searched by many tasks. For each state in which a
block may begin, a depth-first branch-and-bound finds the cheapest edits to
each state in which it may end. Edits of neighbouring blocks are then chained:
from one state, the edits alone decide all that follows, so none of two equally
cheap edit strings begins the other, and the least of both is least in any chain.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from itertools import groupby, islice, pairwise
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from logweave.llm.tables import keep
from logweave.session import ensure_workers_import

# Turns that are searched together: a power of two, as bits of a turn's place.
BLOCK_BITS = 6
WHITE = " \t\n\x0b\x0c\r"
# Costs of the edits.
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
# States by the last role: nothing yet, system, user, assistant; and the state that an added or changed turn leads to.
STATES = "-sua"
NEXT = (2, 2, 3, 2)
ROLES = {"u": "user", "a": "assistant"}
# Initials that may follow each other.
LEGAL = ("su", "ua", "au")
Edits = tuple[int, str]


def _steps(turn: str, state: int) -> list[tuple[str, int, int]]:
    """``(edit, cost, next state)`` for what may be done with a turn."""
    role, fault = turn
    steps = [("D", DELETE, state)]
    if fault != "d":
        cost, follows = TRUNCATED if fault == "t" else 0, NEXT[state]
        if role == STATES[follows]:
            steps.append(("K", cost, follows))
        else:
            steps.append(("R", cost + REROLE, follows))
        if role == "s" and state == 0:
            steps.append(("K", cost, 1))
    return steps


def _suffix_bounds(turns: list[str], end: int) -> list[list[float]]:
    """The least that reaching ``end`` costs from each place and state."""
    bounds, after = [], [0 if state == end else inf for state in range(4)]
    for turn in [None, *reversed(turns)]:
        if turn:
            after = [min(cost + bounds[-1][to] for _, cost, to in _steps(turn, state)) for state in range(4)]
        # Up to two turns may be added first; a third leads back to where the first did.
        one = [min(after[s], INSERT + after[NEXT[s]]) for s in range(4)]
        bounds.append([min(after[s], INSERT + one[NEXT[s]]) for s in range(4)])
    return bounds[::-1]


def _search(turns: list[str], start: int, end: int) -> Edits | None:
    """Depth-first branch-and-bound for the cheapest edits from one state to another."""
    bounds = _suffix_bounds(turns, end)
    if bounds[0][start] == inf:
        return None
    incumbent: tuple[float, str] = (inf, "")
    dominant: dict[tuple[int, int], Edits] = {}
    stack = [(bounds[0][start], "", 0, 0, start)]
    while stack:
        least, edits, cost, i, state = stack.pop()
        # An equally cheap prefix that is greater than the incumbent can't lead to a smaller whole.
        if (least, edits) >= incumbent or dominant.get((i, state), (inf, "")) <= (cost, edits):
            continue
        dominant[i, state] = cost, edits
        if i == len(turns) and state == end:
            incumbent = cost, edits
            continue
        steps = [(i + 1, *step) for step in _steps(turns[i], state)] if i < len(turns) else []
        steps.append((i, "I", INSERT, NEXT[state]))
        found = [(cost + more + bounds[at][to], edits + edit, cost + more, at, to) for at, edit, more, to in steps]
        # The most promising step is popped first.
        stack += sorted((f for f in found if f[0] < inf), reverse=True)
    return incumbent


@lru_cache(maxsize=50_000)
def cheapest_edits(turns: str, start: int) -> tuple[Edits | None, ...]:
    """``(cost, edits)`` to reach each state from ``start``, None where there is no way.

    ``turns`` has two characters for each turn: the initial of its role, and
    ``d`` if it must be deleted, ``t`` if it is truncated, else ``-``. Edits are
    K(eep), R(erole), D(elete) and I(nsert); of equally cheap ones the least
    string is taken.
    """
    parts = [turns[i:i + 2] for i in range(0, len(turns), 2)]
    return tuple(_search(parts, start, end) for end in range(4))


def chain(first: list[Edits | None], blocks: list[Edits | None]) -> list[Edits | None]:
    """The cheapest edits to each state, after a further block whose edits are listed by first and last state."""
    found: list[Edits | None] = [None] * 4
    for i, after in enumerate(blocks):
        before, end = first[i // 4], i % 4
        if before and after:
            whole = before[0] + after[0], before[1] + after[1]
            found[end] = min(found[end] or whole, whole)
    return found


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterable[tuple], schema: pa.Schema, size: int = 1_000) -> Iterator[pa.RecordBatch]:
    rows = iter(rows)
    while part := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part), schema.types)], schema=schema)


def _blocks(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Each block of a conversation: its counts, what its neighbours need to know, and its cheapest edits."""
    def search() -> Iterator[tuple]:
        for (_, key), block in groupby(_rows(batches), lambda r: r[:2]):
            _, _, places, turns, roles, faults = zip(*block)
            numbered = [t for t in turns if t is not None]
            codes = "".join((r if r and r in "sua" else "x") + {"truncated": "t", None: "-"}.get(f, "d") for r, f in zip(roles, faults))
            edits = [e for state in range(4) for e in cheapest_edits(codes, state)]
            yield (key, places[0], min(numbered, default=None), max(numbered, default=None), len(set(numbered)),
                   *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
                   sum(a + b not in LEGAL for a, b in pairwise(roles)), roles[0], roles[-1],
                   [e and e[0] for e in edits], [e and e[1] for e in edits])
    return _batches(search(), schema)


def _chain(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Join the blocks of each conversation, which arrive in order."""
    def join() -> Iterator[tuple]:
        for key, blocks in groupby(_rows(batches), lambda r: r[0]):
            best: list[Edits | None] = [(0, ""), None, None, None]
            first = last = role = None
            counts = [0] * 5
            for _, _, low, high, distinct, *faults, begins, ends, costs, edits in blocks:
                counts = [a + b for a, b in zip(counts, (distinct - (low is not None and low == last), *faults))]
                counts[4] += role is not None and role + begins not in LEGAL
                first, last, role = low if first is None else first, last if high is None else high, ends
                best = chain(best, [None if c is None else (c, e) for c, e in zip(costs, edits)])
            cost, audit = min(b for b in (best[0], best[3]) if b)
            yield key, 0 if first is None else last - first + 1 - counts[0], *counts[1:], cost, audit
    return _batches(join(), schema)


def _apply(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """The repaired turns of each conversation, whose edits arrive before its turns."""
    def repair() -> Iterator[tuple]:
        for key, rows in groupby(_rows(batches), lambda r: r[0]):
            state = number = 0
            for edit in next(rows)[3]:
                role, text = next(rows)[2:] if edit != "I" else (None, "")
                if edit == "D":
                    continue
                if edit != "K":
                    role = ROLES[STATES[NEXT[state]]]
                state, number = STATES.index(role[0]), number + 1
                yield key, number, role, text, edit
    return _batches(repair(), schema)


def _digest(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """A digest of each conversation's turns, read one after the other."""
    def digest() -> Iterator[tuple]:
        for key, rows in groupby(_rows(batches), lambda r: r[0]):
            found, between = hashlib.sha256(), b""
            for _, _, role, text, _ in rows:
                found.update(between + f"{role}:{text}".encode())
                between = b"\n"
            yield key, found.hexdigest()
    return _batches(digest(), schema)


def _map(df: DataFrame, step, columns: str) -> DataFrame:
    """Run an Arrow step that gives the conversation and further columns."""
    schema = T.StructType.fromDDL(f"conversation {dict(df.dtypes)['conversation']}, {columns}")
    return df.mapInArrow(partial(step, schema=to_arrow_schema(schema)), schema)


class Repair:
    """Repair of a table of turns, one row for each turn.

    ``conversations`` has a row for each conversation: ``gaps`` in its turn
    numbers; how many turns are ``blank``, ``duplicate`` (role and text stood
    earlier) or ``truncated`` (no ``.``, ``!`` or ``?`` at the end), each turn
    counting for the first of these; ``illegal`` neighbours; and the ``cost``
    and ``audit`` of the cheapest edits: K(eep), R(erole), D(elete), I(nsert).
    ``turns`` has the repaired turns, ``digests`` a SHA-256 of each
    conversation's ``role:text`` lines.

    Turns are taken by number, those without one first; equal numbers are
    ordered by role and text. A null role or text counts as one space. Rows
    with a null conversation id form one conversation. Repeated rows count as
    duplicates; an empty table gives no rows.
    """

    def __init__(self, turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"):
        ensure_workers_import(turns.sparkSession)
        order = ["conversation", F.col("turn").asc_nulls_first(), "role", "text"]
        role, text = (F.coalesce(F.col(c), F.lit(" ")) for c in (role_col, text_col))
        ordered = (turns.select(F.col(id_col).alias("conversation"), F.col(turn_col).cast("long").alias("turn"), role.alias("role"), text.alias("text"))
                   .repartitionByRange(*order).sortWithinPartitions(*order))
        self._ordered = keep(ordered.withColumn("place", F.monotonically_increasing_id()))
        self.conversations = keep(self._search())
        edits = self.conversations.select("conversation", F.lit(-1).cast("long").alias("place"), F.lit("").alias("role"), F.col("audit").alias("text"))
        self.turns = _map(edits.unionByName(self._ordered.drop("turn")).repartition("conversation").sortWithinPartitions("conversation", "place"),
                          _apply, "number long, role string, text string, edit string")
        self.digests = _map(self.turns, _digest, "digest string")

    def _search(self) -> DataFrame:
        shown = F.rtrim("text", F.lit(WHITE))
        first = (self._ordered.groupBy("conversation", F.sha2(F.concat_ws("\0", "role", "text"), 256)).agg(F.min("place").alias("place"))
                 .select("place", F.lit(True).alias("first")))
        fault = F.when(F.col("blank"), "blank").when(F.col("first").isNull(), "duplicate").when(F.col("truncated"), "truncated")
        turns = (self._ordered.select("conversation", "place", "turn", F.left("role", F.lit(1)).alias("role"), (shown == "").alias("blank"),
                                      (~F.right(shown, F.lit(1)).isin(".", "!", "?")).alias("truncated"))
                 .join(first, "place", "left")
                 .select(F.shiftright("place", BLOCK_BITS).alias("block"), "conversation", "place", "turn", "role", fault.alias("fault")))
        blocks = _map(turns.repartition("block").sortWithinPartitions("place"), _blocks,
                      "place long, low long, high long, numbers long, blank long, duplicate long, truncated long, illegal long, "
                      "begins string, ends string, costs array<long>, edits array<string>")
        return _map(blocks.repartition("conversation").sortWithinPartitions("conversation", "place"), _chain,
                    "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")
