"""Text operators against brute force and exact round trips, on small rows with odd cases.

All texts, numbers and chat turns are made up for these tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import time
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from costlens.llm import (chat, decontamination, fingerprints, licences, line_dedup, packing, personal_data, quality,
                          simhash, warc)
from costlens.operators.components import connected_components

DOCS = "doc_id long, text string, line string, key int"  # the last two clash with names that operators use


def words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("aeioulmnrst") for _ in range(rng.randint(3, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    shared = "This very line stands in several documents."
    base = words(1, 400)
    texts = [base, base + " more", base, "", None, shared, f"{shared}\nown line one\n  {shared.upper()} ", f"a\n{shared}",
             words(2, 20_000), words(3, 60) + "\n\n", "\n", "x"]
    rows = [(i * 3, t, "clash", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[6], (None, shared, None, None)], DOCS)


def test_shared_lines_leave_all_but_the_last_document(docs):
    def key(line):
        return line.strip(" \t\n\x0b\f\r").lower()

    rows = [(r.doc_id, r.text or "") for r in docs.collect()]
    holders = defaultdict(set)
    for i, text in rows:
        for line in text.split("\n"):
            if i is not None and len(key(line)) >= 20:
                holders[key(line)].add(i)
    want = sorted(((-1 if i is None else i), "\n".join(
        x for x in t.split("\n") if i is None or len(holders[key(x)]) < 3 or max(holders[key(x)]) == i)) for i, t in rows)
    out = line_dedup.dedup_lines(docs)
    assert out.columns == docs.columns
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.text) for r in out.collect()) == want


def test_near_duplicate_groups_match_all_pairs(spark, docs):
    rows = {r.doc_id: simhash.simhash(r.text) for r in docs.where("doc_id is not null").collect()}
    found = {r.doc_id: r.component_id for r in simhash.near_duplicate_groups(docs.where("doc_id is not null")).collect()}
    groups = {i: i for i in rows}
    for _ in rows:
        for a in rows:
            for b in rows:
                if (rows[a] ^ rows[b]).bit_count() <= 3:
                    groups[a] = groups[b] = min(groups[a], groups[b])
    assert found == groups
    assert simhash.drop_near_duplicates(docs).columns == docs.columns


def test_crowded_buckets_lose_no_link(spark):
    rng = np.random.default_rng(5)
    centre = int(rng.integers(1 << 62))
    near = {centre ^ (1 << int(a)) ^ (1 << int(b)) for a, b in rng.integers(0, 63, (300, 2))}
    values = sorted(near | {int(v) for v in rng.integers(0, 1 << 62, 100)})
    nodes = spark.createDataFrame(list(enumerate(values)), "node long, fingerprint long")
    want = list(range(len(values)))
    for _ in range(6):
        for a in range(len(values)):
            for b in range(a):
                if (values[a] ^ values[b]).bit_count() <= 3:
                    want[a] = want[b] = min(want[a], want[b])
    for limit in (10, 8192):
        links = simhash.fingerprint_links(nodes, bucket_rows=limit)
        got = {r.node: r.component for r in connected_components(links, "a", "b").collect()}
        assert [got.get(i, i) for i in range(len(values))] == want


def test_conversations_read_back(spark):
    rows = [(1, 0, "user", "<|end|>\n <\\|text|> \\"), (1, 1, "assistant", "é<"), (1, 2, "assistant", "|next|>"),
            (1, 2, "assistant", "|next|>"), (2, 0, None, None), (2, 1, "a<|start|>b", ""), (None, 5, "assistant", "x" * 9999)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    back = {r.conv_id: r for r in chat.read_conversations(chat.format_conversations(turns)).collect()}
    for conv in (1, 2, None):
        want = [(r[2] or "", r[3] or "") for r in rows if r[0] == conv]
        assert [tuple(t) for t in back[conv].turns] == want
        assert back[conv].loss_texts == [t for role, t in want if role == "assistant"]


def test_archives_read_back(spark, scratch_dir):
    rows = [(1, "http://a\r\nb", "p" * 100), (2, None, "p" * 100), (3, "u", None), (4, "u", ""), (5, "u", "é" * 50),
            (6, "u", "é" * 50), (7, "u", "WARC/1.1\r\n\r\n" * 3), (8, "u", "short"), (9, "u", "short")]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{scratch_dir}/pages.parquet")
    got = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to)
           for r in warc.archived_pages(spark, scratch_dir).collect()}
    again = {2: 1, 6: 5}
    for page, _, html in rows:
        data = (html or "").encode()
        assert got[page] == (len(data), hashlib.sha256(data).hexdigest(), "revisit" if page in again else "response",
                             again.get(page))


def test_archives_keep_rows_with_missing_or_repeated_ids(spark, scratch_dir):
    a, b = "a" * 120, "b" * 120
    rows = [(None, a), (None, a), (None, None), (1, a), (1, a), (2, a), (2, a), (2, b), (3, b), (3, "short"), (3, "short")]
    spark.createDataFrame([(i, "u", t) for i, t in rows], "page_id long, url string, html string").write.parquet(
        f"{scratch_dir}/pages.parquet")
    got = [(r.page_id, r.payload_digest, r.record_type, r.refers_to) for r in warc.archived_pages(spark, scratch_dir).collect()]
    first = {(2, a): 1, (3, b): 2}
    want = [(i, hashlib.sha256((t or "").encode()).hexdigest(), "revisit" if (i, t) in first else "response", first.get((i, t)))
            for i, t in rows]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_benchmark_text_is_found_with_other_values(spark):
    question = "John has 5 apples and gives 3 to Mary while John keeps the rest for later"
    items = spark.createDataFrame([(1, question), (2, None), (3, "keep calm and carry on")], "item_id long, text string")
    texts = [f"x. {question}", question.replace("John", "Bob").replace("5", "7.5"),
             question.replace("while John", "while Tom").replace("5", "7"), "they keep calm and carry on", None, "", words(4, 500)]
    docs = spark.createDataFrame([(i, t, "l", 1) for i, t in enumerate(texts)], DOCS)
    found = {(r.doc_id, r.item_id, r.changed) for r in decontamination.find_benchmark_text(docs, items).collect()}
    assert found == {(0, 1, False), (1, 1, True), (3, 3, False)}
    assert {r.doc_id for r in decontamination.drop_benchmark_text(docs, items).collect()} == {2, 4, 5, 6}


def find_in(spark, question, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, question)], "item_id long, text string")
    return {r.doc_id: (r.run, r.changed) for r in decontamination.find_benchmark_text(docs, items).collect()}


QUESTION = "Anna has 12 red apples and Ben gives her 5 more, so how many apples does Anna have in her basket now?"


def test_benchmark_text_is_found_in_any_letter_case(spark):
    around = words(3, 20)
    texts = [f"{around} {t} {around}" for t in (QUESTION.upper(), QUESTION.lower(), QUESTION.lower().replace("12", "40"))]
    assert find_in(spark, QUESTION, [*texts, around.upper()]) == {0: (22, False), 1: (22, False), 2: (22, True)}


def test_benchmark_runs_end_at_conflicting_values(spark):
    texts = [QUESTION.replace("does Anna", "does Carla"), QUESTION.replace("Anna", "Carla"),
             " ".join(QUESTION.split()[:16]).replace("12", "40").replace("5", "8") + " Carla went home"]
    assert find_in(spark, QUESTION, texts) == {0: (16, False), 1: (22, True), 2: (16, True)}


def test_short_questions_are_found_word_for_word(spark):
    around = words(11, 30)
    texts = [f"{around} WHAT is 12 times 30? {around}", f"{around} What is 12 times 31? {around}", "What is 12 times 30?", around]
    assert find_in(spark, "What is 12 times 30?", texts) == {0: (5, False), 2: (5, False)}
    assert find_in(spark, "12 of 30", ["12 of 30"]) == {}


def test_runs_with_many_placeholders_are_found_wherever_they_begin(spark):
    names = "Ada Bob Cleo Dan Eve Finn Gus Hal Ida"
    others = "Kim Leo Mia Ned Oda Pia Quin Rex Sue"
    for question, changed in ((f"{names} share one big cake", f"{others} share one big cake"),
                              (f"they all like {names} too", f"they all like {others} too")):
        texts = [f"{words(12, before)} {changed} {words(13, 9)}" for before in range(1, 7)]
        assert find_in(spark, question, texts) == {i: (13, True) for i in range(6)}


def test_long_texts_of_names_or_numbers_take_time_in_proportion(spark):
    """A question with many names hits no text of capitals by its names alone."""
    question = "Ada Bob Cleo Dan Eve Finn Gus Hal share one big cake with 1 2 3 4 5 6 7 8 9 friends"
    capitals, numbers = words(14, 60_000).upper(), " ".join(map(str, range(60_000)))
    began = time.monotonic()
    assert find_in(spark, question, [capitals, numbers, f"{capitals} {question.upper()}"]) == {2: (23, False)}
    assert time.monotonic() - began < 60


def test_licence_notices(spark):
    texts = ["released under the MIT  license", f"{words(5, 30)}\nLicensed under CC BY-NC 4.0.\n{words(6, 30)}", words(7, 9), None, ""]
    docs = spark.createDataFrame([(i, t, "l", 1) for i, t in enumerate(texts)], DOCS)
    found = {(r.doc_id, r.licence, r.dice) for r in licences.find_licences(docs, licences.read_notices()).collect()}
    assert found == {(0, "MIT", 1.0), (1, "CC-BY-NC-4.0", 1.0)}


def licences_in(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = defaultdict(set)
    for r in licences.find_licences(docs, licences.read_notices()).collect():
        found[r.doc_id].add(r.licence)
    return [found[i] for i in range(len(texts))]


def test_licence_versions_are_told_apart(spark):
    header = ("This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License "
              "as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version.")
    clauses = ("Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
               "disclaimer.\nRedistributions in binary form must reproduce the above copyright notice, this list of conditions and "
               "the following disclaimer in the documentation and/or other materials provided with the distribution.")
    texts = [header.format("program", "General", 2), header.format("library", "Lesser General", 2.1),
             header.format("program", "Affero General", 3), header.format("program", "General", 3), clauses]
    assert licences_in(spark, texts) == [{"GPL-2.0"}, {"LGPL-2.1"}, {"AGPL-3.0"}, {"GPL-3.0"}, {"BSD-2-Clause"}]


def test_licence_notices_within_a_line(spark):
    around = f"Copyright 2020 Jane Doe. {{}} {words(5, 30)}."  # an invented holder
    notices = ["Released under the MIT License.", "Licensed under the Apache License, Version 2.0.",
               "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."]
    assert licences_in(spark, [around.format(n) for n in notices]) == [{"MIT"}, {"Apache-2.0"}, {"MPL-2.0"}]


def test_packing_keeps_every_token_once(docs):
    tokenizers = pytest.importorskip("tokenizers")
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    plain = tokenizers.Tokenizer.from_file(packing.default_tokenizer())
    pieces = packing.pack(docs.where("doc_id is not null").dropDuplicates(["doc_id"]), packing.default_tokenizer()).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for r in docs.where("doc_id is not null").collect():
        own = sorted(by_doc[r.doc_id], key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.token_ids for p in own), "<u4").tolist()
        assert ids == [*plain.encode(r.text or "", add_special_tokens=False).ids, packing.END_ID]
    for held in by_sequence.values():
        at = 0
        for p in sorted(held, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= packing.CAPACITY


def test_fingerprints_estimate_weighted_jaccard(spark):
    a, b = words(8, 300).split(), words(9, 300).split()
    texts = [" ".join(a), " ".join(a[:200] + b[:100]), " ".join(a + a[:150]), " ".join(b), "", None]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = fingerprints.weighted_fingerprints(docs, ["doc_id"], samples=64)
    got = {r.doc_id: r.fingerprint for r in rows.collect()}
    like = lambda i, j: sum(x == y for x, y in zip(got[i], got[j])) / 64
    assert got[4] == got[5] == [0] * 64
    for i, j, want in ((0, 1, 200 / 400), (0, 2, 300 / 450), (0, 3, 0)):
        assert abs(like(i, j) - want) < 0.2


def test_fingerprints_are_precise_by_default(spark):
    docs = spark.createDataFrame([(1, words(8, 50))], "doc_id long, text string")
    assert len(fingerprints.weighted_fingerprints(docs, ["doc_id"]).first().fingerprint) >= 64


def test_quality_is_learned_and_held_out(spark):
    texts = [(i, words(i, 40) if i % 3 else " ".join(w.upper() + "!!" for w in words(i, 40).split()), int(i % 3 > 0))
             for i in range(240)]
    table = spark.createDataFrame(texts, "doc_id long, text string, quality int")
    rows = quality.score_quality(table, table.select("doc_id", "quality")).join(table, "doc_id").where("held_out").collect()
    assert len(rows) > 30 and all((r.score > 0.5) == (r.quality == 1) for r in rows)
    empty = quality.score_quality(spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string"), table.limit(0))
    assert [r.score for r in empty.collect()] == [0.5, 0.5]


def test_quality_features_do_not_depend_on_parts(monkeypatch):
    text = f"{words(1, 60)}  {'x' * 200} {words(2, 60)} a a a"
    want = np.sort(np.concatenate(list(quality.features(text))))
    for size in (7, 64, 100):
        monkeypatch.setattr(quality, "_CHUNK", size)
        parts = list(quality.features(text))
        assert len(parts) > 5 and np.array_equal(np.sort(np.concatenate(parts)), want)


def test_personal_data_spans():
    text = "a@b.c_d@e.f 1.2.3.4 256.1.1.1 4111 1111 1111 1111 +1 (052) 555-0934 @x.y 12"
    spans = [(kind, text[s:e]) for kind, s, e in personal_data.fixed_spans(text)]
    assert spans == [("email", "a@b.c"), ("email", "_d@e.f"), ("ip", "1.2.3.4"), ("phone", "+1 (052) 555-0934")]
    model = personal_data.train()
    for text, want in personal_data.read_examples():
        assert personal_data.tagged_spans([text], model)[0] == want
    unseen = 'Bitte melden: token = "77de68daecd823babbb58edb1c8e14d7106e83bb" danke'
    assert [unseen[s:e][:4] for _, s, e in personal_data.tagged_spans([unseen], model)[0]] == ["77de"]


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    items = spark.createDataFrame([], "item_id long, text string")
    assert line_dedup.dedup_lines(none).count() == simhash.near_duplicate_groups(none).count() == 0
    assert decontamination.find_benchmark_text(none, items).count() == 0
    assert licences.find_licences(none, licences.read_notices()).count() == 0
    assert personal_data.find_personal_data(none).count() == 0
    assert none.select(F.col("doc_id").alias("conv_id"), F.col("key").alias("turn"), F.col("line").alias("role"), "text"
                       ).transform(chat.format_conversations).count() == 0
