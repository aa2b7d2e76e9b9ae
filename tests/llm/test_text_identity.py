"""Exact de-duplication, token alignment and conversation repair against plain versions, on rows made up for these tests."""

from __future__ import annotations

import hashlib
import heapq
import os
import random
import re
import sys
from collections import Counter
from types import SimpleNamespace

import pyarrow as pa
import pytest

from logweave.llm import alignment, conversations, exact

TEXTS = ["one  two\tthree", "one two three", None, "", "one two three ", " \n", " ", "a b", "a b", "ünï\r\n🙂", *["copy"] * 60, "x" * 50_000, "word " * 9_000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x", "y") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, digest string, id string").repartition(5)


def test_exact_duplicates_equal_plain_grouping(docs):
    plain = [re.sub("[\x20\x09-\x0d]+", " ", t or "") for t in TEXTS]
    found = {r.id: tuple(r)[1:] for r in exact.exact_duplicates(docs).collect()}
    assert found == {i: (plain.index(t), plain.count(t), plain.index(t) == i, hashlib.sha256(t.encode()).hexdigest()) for i, t in enumerate(plain)}


def test_frequent_and_rare_texts_are_settled_alike(spark):
    """Most groups here hold less than a thousandth of the rows, some more."""
    rows = [(i, f"t{i % 1500 if i % 2 else i % 10}") for i in range(6000)]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    sizes, first = Counter(t for _, t in rows), {}
    for i, t in rows:
        first.setdefault(t, i)
    assert {(r.id, r.keep, r.group_size, r.kept) for r in exact.exact_duplicates(table).collect()} == {
        (i, first[t], sizes[t], first[t] == i) for i, t in rows}


def test_one_row_stays_of_repeated_rows_and_null_ids(spark):
    table = spark.createDataFrame([(3, "a"), (3, "a"), (None, "a"), (None, "b"), (None, "b")], "doc_id long, text string")
    found = exact.exact_duplicates(table).collect()
    assert Counter((r.id, r.keep, r.group_size, r.kept) for r in found) == {
        (3, 3, 3, True): 1, (3, 3, 3, False): 1, (None, 3, 3, False): 1, (None, None, 2, True): 1, (None, None, 2, False): 1}
    assert exact.exact_duplicates(table.limit(0)).count() == 0


# Special tokens, byte fallbacks, runs of white space, and the sign that stands for a space in the second vocabulary.
SIGNS = ["<|endoftext|> </s> <s>", "a  b ", " a", "\ta\n\n b", "x\r\ny {\r z", "日本　語　 🙂🙂", "a▁b", "é é ﬁ ½", "x\x00y \x1c z", "we'LL don't", "1\x85 2"]


def test_token_links_equal_whole_encodings(spark):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    paths = [os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    a, b = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    a.encode_special_tokens = True
    rng = random.Random(4)
    texts = [None, "", *SIGNS, *(" ".join(rng.choices(["The", "unbelievable", "tokens,", "of\n", "größe", "  x.", *SIGNS[:4]], k=k)) for k in [40] * 30 + [2_000]),
             " ".join(SIGNS[:7]) * 30 + "▁"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)

    plain, links = {}, {}
    for i, text in enumerate(texts):
        ids_a, ids_b = (a.encode(" " + text, add_special_tokens=False), b.encode(text)) if text else (None, [])
        pieces = [bytes([int(p[1:-1], 16)]) if b.is_byte(k) else p.replace("▁", " ").encode() for k in ids_b for p in [b.id_to_piece(k)]]
        if not text or b"".join(pieces) != f" {text}".encode():
            plain[i], links[i] = (0, 0, ""), []
            continue
        ends = {}
        for k in range(1, len(pieces) + 1):
            ends[len(b"".join(pieces[:k]))] = k
        size = done_a = done_b = 0
        groups, links[i] = [], []
        for k, token in enumerate(ids_a.tokens, 1):
            size += len(token)  # one letter stands for each byte
            if size in ends:
                groups.append(f"{','.join(map(str, ids_a.ids[done_a:k]))}|{','.join(map(str, ids_b[done_b:ends[size]]))}")
                links[i].append((ids_a.ids[k - 1], ids_b[ends[size] - 1]))
                done_a, done_b = k, ends[size]
        plain[i] = len(ids_a.ids), len(ids_b), ";".join(groups)
    counts = Counter(pair for found in links.values() for pair in found)
    most = {}
    for (_, y), n in counts.items():
        most[y] = max(most.get(y, 0), n)

    assert {r.id: r.groups for r in alignment.token_groups(table, *paths).collect()} == {i: p[2] for i, p in plain.items()}
    assert {r.id: tuple(r)[1:] for r in alignment.token_links(table, *paths).collect()} == {
        i: (n_a, n_b, hashlib.sha256(groups.encode()).hexdigest() if groups else "", len(links[i]),
            sum(counts[p] == most[p[1]] for p in links[i]), sum(counts[p] for p in links[i])) for i, (n_a, n_b, groups) in plain.items()}
    assert plain[2 + SIGNS.index("a▁b")][0] == 0 < plain[2][0]
    assert alignment.token_links(table.limit(0), *paths).count() == 0


def test_alignment_takes_no_python_step_for_each_new_word():
    """Real texts keep bringing new words, so a step for each would make up most of the time."""
    files = []
    for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"):
        with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as f:
            files.append(f.read())
    files, rng, steps = SimpleNamespace(value=tuple(files)), random.Random(5), Counter()
    texts = ["".join(rng.choices("abcdefgh \n", k=400_000)) for _ in range(4)] + [None, "", "a"]

    def groups(some):
        batch = pa.RecordBatch.from_arrays([pa.array(range(len(some))), pa.array(some, pa.string())], ["id", "text"])
        return [g for found in alignment._groups(iter([batch]), files) for g in found.column("groups").to_pylist()]

    alone = [g for text in texts for g in groups([text])]
    sys.setprofile(lambda frame, event, arg: steps.update([event]))
    try:
        together = groups(texts)
    finally:
        sys.setprofile(None)
    assert together == alone
    assert steps["call"] < len({word for text in texts for word in (text or "").split()}) / 10


def plain_repair(turns: str) -> tuple[int, str]:
    """The cheapest edits, by trying edit strings in the order of their cost."""
    heap, done = [(0, "", 0, "")], set()
    while True:
        cost, edits, i, last = heapq.heappop(heap)
        if (i, last) in done:
            continue
        done.add((i, last))
        if 2 * i == len(turns) and last in ("", "a"):
            return cost, edits
        follows = "a" if last == "u" else "u"
        heapq.heappush(heap, (cost + 2, edits + "I", i, follows))
        if 2 * i < len(turns):
            role, fault = turns[2 * i:2 * i + 2]
            heapq.heappush(heap, (cost + 3, edits + "D", i + 1, last))
            if fault != "d":
                cost += fault == "t"
                heapq.heappush(heap, (cost + 2, edits + "R", i + 1, follows))
                if role == follows or role == "s" and not last:
                    heapq.heappush(heap, (cost, edits + "K", i + 1, role))


def test_cheapest_edits_equal_plain_search_whole_and_in_blocks():
    rng = random.Random(1)
    for _ in range(800):
        turns = "".join(rng.choice("suax") + rng.choice("d-t--") for _ in range(rng.randint(1, 14)))
        ends = conversations.cheapest_edits(turns, 0)
        assert min(e for e in (ends[0], ends[3]) if e) == plain_repair(turns), turns
        chained = [(0, ""), None, None, None]
        for at in range(0, len(turns), 6):
            chained = conversations.chain(chained, [e for state in range(4) for e in conversations.cheapest_edits(turns[at:at + 6], state)])
        assert [chained[0], chained[3]] == [ends[0], ends[3]]


def test_repair_of_odd_and_very_long_conversations(spark):
    # Chat turns made up for this test. Conversation 9 is longer than a block.
    rows = [(1, 2, "user", "Hi."), (1, 3, "assistant", "Yes!"), (1, 7, "assistant", "And."), (1, 7, "assistant", "And."),
            (2, None, None, None), (None, 1, "tool", "Is it?"), (None, 2, "assistant", "It is. \n"),
            *((9, i, ("user", "assistant", "system")[i % 3], f"Turn {i}" + "." * (i % 4 > 0)) for i in range(500))]
    repair = conversations.Repair(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(4))
    found = {r.conversation: tuple(r)[1:] for r in repair.conversations.collect()}
    assert found[1] == (3, 0, 1, 0, 2, 5, "KKIKD") and found[2] == (0, 1, 0, 0, 0, 3, "D") and found[None] == (0, 0, 0, 0, 1, 2, "RK")
    codes = "".join("uas"[i % 3] + ("-" if i % 4 else "t") for i in range(500))
    assert found[9] == (0, 0, 0, 125, 166, *plain_repair(codes))
    lines = {}
    for r in sorted(repair.turns.where("conversation = 1 or conversation is null").collect(), key=lambda r: r.number):
        lines.setdefault(r.conversation, []).append(f"{r.role}:{r.text}")
    assert lines == {1: ["user:Hi.", "assistant:Yes!", "user:", "assistant:And."], None: ["user:Is it?", "assistant:It is. \n"]}
    digests = {r.conversation: r.digest for r in repair.digests.collect()}
    assert digests[1] == hashlib.sha256("\n".join(lines[1]).encode()).hexdigest() and 2 not in digests
    assert conversations.Repair(repair._ordered.limit(0), "conversation").conversations.count() == 0
