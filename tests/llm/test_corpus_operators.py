"""Corpus operators against plain versions of the same rules, on small and odd rows made up for these tests."""

from __future__ import annotations

import hashlib
import json
import os
import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import xxhash

from logweave.llm import (
    components, decontaminate, licenses, mixing, ngram_rules, pii, quality, repeats, simhash, tokens, toxicity,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, id string, score string, fingerprint string"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(["ka", "lo", "mi", "ten", "ür", "sa"], k=rng.randint(1, 4))) for _ in range(words))


BASE = prose(0, 400)
# Null, empty and blank texts, repeats, near copies, one very long word and one text of many lines.
TEXTS = [BASE, None, "", " \n\t", BASE, BASE + " one more", BASE[:900] + " Changed " + BASE[910:], "a" * 70_000, "zwei Wörter",
         prose(1, 60) + " " + BASE[300:420] + " " + prose(2, 50), *("Line of a list\n" * n for n in (2, 9)), *(prose(n, 80) for n in range(3, 9))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 3}", "x", "y", None) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df) -> dict:
    return {r.id: r for r in df.collect()}


def plain_fingerprint(text: str | None) -> int:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_all_pairs(docs):
    found, prints = by_id(simhash.near_duplicates(docs)), {i: plain_fingerprint(t) for i, t in enumerate(TEXTS)}
    group = dict.fromkeys(prints)
    for i in prints:
        waiting = [] if group[i] is not None else [i]
        while waiting:
            j = waiting.pop()
            group[j] = i
            waiting += [k for k in prints if group[k] is None and (prints[j] ^ prints[k]).bit_count() <= 2]
    assert {i: r.fingerprint & (1 << 64) - 1 for i, r in found.items()} == prints
    assert {i: r.component for i, r in found.items()} == group
    assert group[4] == 0 and group[2] == 1


def test_close_pairs_finds_each_pair_within_the_radius(spark):
    rng = random.Random(5)
    prints = {0, -1, 1 << 62}
    for p in [rng.getrandbits(63) for _ in range(20)]:
        prints |= {p, p ^ 1, p ^ 6, p ^ 7 << 20, p ^ 15 << 40}
    table = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    for radius in (1, 2, 3):
        want = {(a, b) for a in prints for b in prints if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= radius}
        assert {tuple(r) for r in simhash.close_pairs(table, radius).collect()} == want


def test_components_of_long_chains(spark):
    chain = [(i, i + 1) for i in range(60)] + [(100, 90), (90, 95), (7, 7), (3, 2)]
    roots = {r.node: r.root for r in components.connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert roots == {i: 0 for i in range(1, 61)} | {100: 90, 95: 90}


def test_mix_meets_targets_and_repeats_itself(docs):
    sizes = [len(WORD.findall(t or "")) for t in TEXTS]
    assert [r.n for r in docs.select("doc_id", mixing.word_count(docs.text).alias("n")).orderBy("doc_id").collect()] == sizes
    first, again = (Counter(r.doc_id for r in mixing.mix(docs).collect()) for _ in range(2))
    assert first == again and max(first.values()) <= 2


def test_targets_reshare_what_is_cut_off(spark):
    sources = spark.createDataFrame([("a", 10, 3), ("b", 100, 1), ("c", 100, 2), ("d", 0, 3)], "source string, source_size long, weight int")
    found = {r.source: r.target for r in mixing.targets(sources, 315).collect()}
    assert found == pytest.approx({"a": 20, "b": 295 / 3, "c": 590 / 3, "d": 0})


def test_removed_repeats_equal_plain_search(docs):
    found, first = by_id(repeats.remove_repeats(docs)), {}
    for i, t in enumerate(TEXTS):
        data = (t or "").encode()
        for at in range(len(data) - 49):
            first.setdefault(data[at:at + 50], i)
    for i, t in enumerate(TEXTS):
        data, cover = (t or "").encode(), np.zeros(len((t or "").encode()), bool)
        for at in range(len(data) - 49):
            if first[data[at:at + 50]] < i:
                cover[at:at + 50] = True
        assert found[i].kept == bytes(np.frombuffer(data, np.uint8)[~cover]), i
        assert sum(b - a for a, b in found[i].removed) == cover.sum()


def test_suffix_array_and_match_lengths():
    rng = random.Random(2)
    texts = sorted({bytes(rng.choices(b"ab", k=rng.randint(8, 60))) for _ in range(40)})
    index = repeats.RunLengthIndex(texts, np.arange(len(texts)), 8)
    for text, start in zip(texts, index.starts):
        for at in range(len(text) - 7):
            assert index.owner[start + at] == min(i for i, t in enumerate(texts) if text[at:at + 8] in t)
    symbols = np.array([rng.randint(0, 2) for _ in range(300)] + [0])
    order, rank = repeats.suffix_array(symbols)
    assert order.tolist() == sorted(range(301), key=lambda i: symbols[i:].tolist()) and (rank[order] == np.arange(301)).all()


def test_decontamination_finds_exact_and_edited_copies(spark):
    item = prose(50, 40).split()
    edited = [w if n % 6 else "other" for n, w in enumerate(item)]
    rows = [(1, prose(51, 100) + " " + " ".join(item).upper() + ". " + prose(52, 30)), (2, " ".join(edited)), (3, prose(53, 200)),
            (4, " ".join(item[:9]) + " " + prose(54, 90)), (5, None), (6, "")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    tests = spark.createDataFrame([(7, " ".join(item)), (7, " ".join(item)), (8, None), (9, "two words")], "item_id long, text string")
    found = {r.id: r for r in decontaminate.contaminated(documents, tests).collect()}
    assert set(found) == {1, 2} and found[1].item == 7 and found[1].score == 1.0
    assert rows[0][1][found[1].start:found[1].end] == " ".join(item).upper()


def test_token_counts_equal_the_tokenizer(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    known, found = Tokenizer.from_file(path), by_id(tokens.token_counts(docs, path))
    assert {i: r.n_tokens for i, r in found.items()} == {i: len(known.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(TEXTS)}
    with open(path, encoding="utf-8") as f:
        count = tokens.Counter(tokens.Merges(json.load(f)))
    for text in ("<|endoftext|> x<|endoftext|>", "we'LL don't  \n\n ", "日本語　テスト", "🙂" * 40, "a\x1cb\x85c", "१२ ²½"):
        assert count(text) == len(known.encode(text, add_special_tokens=False).ids), text


def test_rule_counts_equal_plain_counts(docs, spark):
    found = by_id(ngram_rules.rule_counts(docs, spark.createDataFrame([(0,), (12,)], "doc_id long")))
    for i, t in enumerate(TEXTS):
        words, lines = WORD.findall(t or ""), [x for x in (t or "").split("\n") if WORD.search(x)]
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {j + k for j in range(len(words) - 2) if windows[tuple(words[j:j + 3])] > 1 for k in range(3)}
        assert tuple(found[i])[1:6] == (len(words), sum(map(len, words)), 0, len(lines) - len(set(lines)), len(repeated))


# Made-up contact and card data in the usual forms.
PERSONAL = ("Ünï mail a.b+c@ex-am.co.uk, x@y; host 10.0.0.255 not 10.0.0.256; card 4111 1111 1111 1111 and 4111 1111 1111 1112; "
            "call +1 (499) 555-6503. 🙂 IBAN DE89 3704 0044 0532 0130 00, ssn 123-45-6789, order 123-45-6789")


def test_personal_data_spans_and_masks(spark):
    rows = [(1, PERSONAL), (2, None), (3, ""), (4, "1 " * 30_000), (5, "x" * 50_000 + "@"), (6, "a@b.c_d@e.fg")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = {i: [(s.kind, s.match) for s in r.spans] for i, r in by_id(pii.personal_data(table)).items()}
    assert found[1] == [("email", "a.b+c@ex-am.co.uk"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (499) 555-6503"),
                        ("iban", "DE89 3704 0044 0532 0130 00"), ("id_number", "123-45-6789")]
    assert all(PERSONAL[s.start:s.end] == s.match for s in by_id(pii.personal_data(table))[1].spans)
    assert found[6] == [("email", "a@b.c"), ("email", "_d@e.fg")] and not any(found[i] for i in (2, 3, 4, 5))
    masked = {r.doc_id: r.text for r in pii.mask(table).collect()}
    assert masked[6] == "[EMAIL][EMAIL]" and masked[2] is None and masked[4] == rows[3][1]
    assert "[CARD] and 4111 1111 1111 1112; call [PHONE]" in masked[1]


def test_context_words_count_on_both_sides_and_across_matches(spark):
    # Numbers and secrets made up for this test.
    texts = ["SSN: 123-45-6789, 987-65-4321 and 111-22-3333", "123-45-6789 (SSN)", "token=abcdefghijkl1 or =mnopqrstuvwx2",
             "123-45-6789" + " far" * 10 + " SSN", "SSN" + " far" * 10 + " 123-45-6789", "part 123-45-6789, part 987-65-4321"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {i: [s.match for s in r.spans] for i, r in by_id(pii.personal_data(table)).items()}
    assert found == {0: ["123-45-6789", "987-65-4321", "111-22-3333"], 1: ["123-45-6789"],
                     2: ["abcdefghijkl1", "mnopqrstuvwx2"], 3: [], 4: [], 5: []}
    masked = {r.doc_id: r.text for r in pii.mask(table).collect()}
    assert masked[0] == "SSN: [ID_NUMBER], [ID_NUMBER] and [ID_NUMBER]" and masked[1] == "[ID_NUMBER] (SSN)"


def test_short_numbers_are_no_card_candidates(spark):
    # Numbers made up for this test; zeros pass the card check at any length.
    card = next(k for k in pii.KINDS if k.name == "card")
    runs = {n: ["0" * n, " ".join("0" * n), "0-00 " * (n // 3) + "0" * (n % 3 or 1)] for n in (13, 14, 19, 20)}
    texts = ["On 2024-05-17, 12 of 30", None, "", *runs[13][:2], *runs[20][:2], *runs[14], *runs[19], "00  " + "0" * 14 + "--0"]
    table = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    hits = {r.id: r._hits for r in pii._with_matches(table, card, "text").collect()}
    assert all(hits[i] is None for i in range(7))
    assert [[h.match for h in hits[i]] for i in range(7, len(texts))] == [*([t] for t in texts[7:-1]), ["0" * 14]]


def test_account_numbers_end_before_the_next_word(spark):
    # Account numbers from public format examples.
    numbers = ["DE89 3704 0044 0532 0130 00", "GB29NWBK60161331926819", "NO93 8601 1117 947", "MT84MALT011000012345MTLCAST001S"]
    texts = [f"REF AB12 {n}{after}" for n in numbers for after in (" BIC COBADEFFXXX", " 100 EUR", " 2024", " EUR", ".", "")]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {i: [s.match for s in r.spans if s.kind == "iban"] for i, r in by_id(pii.personal_data(table)).items()}
    assert found == {i: [numbers[i // 6]] for i in range(len(texts))}
    assert {r.doc_id: r.text for r in pii.mask(table).collect()}[0] == "REF AB12 [IBAN] BIC COBADEFFXXX"


def test_license_notices(spark):
    text = "Intro of a file.\nLicensed under the Apache License, Version 2.0.\nThe the. Released, under the MIT license! Licensed to drive"
    found = licenses.license_notices(spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")).collect()
    assert sorted((r.license, text[r.start:r.end]) for r in found) == [
        ("Apache-2.0", "Licensed under the Apache License, Version 2.0"), ("MIT", "Released, under the MIT license")]
    assert licenses.align(list("abcxdef"), list("abydefz")) == [(0, 0), (1, 1), (4, 3), (5, 4), (6, 5)]


def test_whole_licenses_headers_and_changed_first_words():
    known = licenses.Templates(licenses.all_templates())
    names = lambda text: [n[0] for n in known.notices(text)]
    assert names("Licensed under the MIT License") == ["MIT"] and names("Released under the Foo License") == []
    whole = {f.stem: f.read_text() for f in (Path(licenses.__file__).parent / "license_texts").glob("*.txt")}
    assert {"MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", "Apache-2.0"} <= whole.keys()
    for name, text in whole.items():
        assert names(f"{prose(1, 90)}\n{text}\n{prose(2, 90)}") == [name]
    assert names(whole["MIT"] + "Copyright (c) Somebody\n" + whole["MIT"] + whole["ISC"]) == ["MIT", "MIT", "ISC"]
    header = "# This program is free software; you can redistribute it and/or modify\n# it under the terms of the GNU General Public " \
             "License as published by\n# the Free Software Foundation; either version 2 of the License, or\n# (at your option) any later version."
    assert names(header) == ["GPL-2.0"] and names(header.replace("version 2", "version 3")) == ["GPL-3.0"]


def test_models_on_held_out_documents(spark, sf001):
    for run in (quality.run_quality_scores, toxicity.run_toxicity):
        label = "quality" if run is quality.run_quality_scores else "toxic"
        rows = run(spark, sf001).where("held_out").join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").collect()
        assert np.mean([r.predicted == r[label] for r in rows]) > 0.9
        assert all(0 <= r.score <= 1 for r in rows)


def test_chain_marginals_equal_enumeration():
    rng = np.random.default_rng(3)
    emission, links = rng.normal(size=6), rng.normal(size=(2, 2))
    weights = {}
    for code in range(64):
        tags = [code >> i & 1 for i in range(6)]
        weights[tuple(tags)] = np.exp(sum(e for e, t in zip(emission, tags) if t) + sum(links[a, b] for a, b in zip(tags, tags[1:])))
    want = [sum(w for t, w in weights.items() if t[i]) / sum(weights.values()) for i in range(6)]
    found, _ = toxicity.marginals(np.column_stack([emission, np.append(emission[:3], [0, 0, 0])]), np.array([6, 3]), links)
    assert found[:, 0] == pytest.approx(want)


def test_long_texts_are_tagged_in_parts_like_whole_ones():
    rng, links = np.random.default_rng(7), np.array([[1.0, -2.0], [-1.0, 2.5]])
    chains = [rng.normal(-1, 3, n) for n in (9_500, 3, 0, 4_000, 4_001, 12)]
    for chain, found in zip(chains, toxicity.toxic_chances(chains, links)):
        whole = toxicity.marginals(chain[:, None], np.array([len(chain)]), links)[0][:, 0] if len(chain) else []
        assert found == pytest.approx(np.array(whole), abs=1e-9)


def test_few_training_words_teach():
    field = toxicity.fit(["a bad word", "a good word"] * 3, {"bad"})
    assert field["bad"] > 0 > field["good"]


def test_isotonic_pools_falling_rates():
    rates = quality.isotonic(np.array([0.1, 0.2, 0.3, 0.4]), np.array([1.0, 0, 2, 4]), np.array([2.0, 2, 4, 4]))
    assert rates.tolist() == pytest.approx([0.25, 0.25, 0.5, 1.0])


def test_empty_tables_and_missing_labels(empty, docs, spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int, item_id long, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    for table, size in ((empty, 0), (docs, len(TEXTS))):
        assert simhash.near_duplicates(table).count() == size
        assert quality.quality_scores(table, labels).count() == size
        assert toxicity.toxicity(table, labels).where("score = 0").count() == size
        assert ngram_rules.rule_counts(table, labels).count() == size
        assert repeats.remove_repeats(table).count() == size
        assert tokens.token_counts(table, path).count() == size
        assert pii.personal_data(table).count() == pii.mask(table).count() == size
        assert decontaminate.contaminated(table, labels).count() == 0
    assert mixing.mix(empty).count() == licenses.license_notices(empty).count() == 0


def test_null_ids_and_repeated_rows(spark):
    rows = [(None, BASE), (None, None), (3, BASE), (3, BASE), (9, BASE)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    assert Counter((r.id, r.component) for r in simhash.near_duplicates(table).collect()) == {
        (None, 3): 1, (None, None): 1, (3, 3): 2, (9, 3): 1}
    cut = Counter((r.id, hashlib.md5(r.kept).hexdigest()) for r in repeats.remove_repeats(table).collect())
    whole, none = (hashlib.md5(t.encode()).hexdigest() for t in (BASE, ""))
    assert cut == {(None, whole): 1, (None, none): 1, (3, whole): 2, (9, none): 1}


def test_pipeline_stages_keep_their_columns(spark, sf0001):
    pipeline = pytest.importorskip("corpus_pipeline")
    out, source = pipeline.run(spark, sf0001), spark.read.parquet(f"{sf0001}/documents.parquet")
    assert out.columns == [*source.columns, "copy"] and 0 < out.select("doc_id").distinct().count() < source.count()
    assert not out.where("text rlike '[a-z0-9]@[a-z]+[.][a-z]'").count()
