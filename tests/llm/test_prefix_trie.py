"""The prefix trie against a brute-force count of all openings.  All conversations are made up for these tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

from costlens.llm import prefix_trie

CHATS = "conv_id long, turns array<struct<role string, text string>>, depth string"  # the last clashes with a result column


def brute_force(chats: list[tuple]) -> set[tuple]:
    rows = [(c, tuple((r or "", t or "") for r, t in turns or [])) for c, turns in chats if c is not None]
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in rows:
        ends[turns].append(conv)
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def below(node):
        leaves, saved = 0 if children[node] else 1, 0
        if node:
            saved = (len(members[node]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1]))
        for child in children[node]:
            more = below(child)
            leaves, saved = leaves + more[0], saved + more[1]
        return leaves, saved

    return {(min(m), len(node), min(members[node[:-1]]) if node else None, len(m), len(children[node]), *below(node),
             hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()) for node, m in members.items()}


def found(spark, chats):
    rows = prefix_trie.prefix_trie(spark.createDataFrame([(*c, "x") for c in chats], CHATS)).collect()
    assert len(rows) == len(set(rows))
    return {tuple(r) for r in rows}


def test_trie_matches_brute_force(spark):
    rng = random.Random(3)
    texts = ["", None, "a b", " c\td e ", "word " * 500]
    say = lambda: (rng.choice(["user", "assistant", None]), rng.choice(texts))
    common = [("user", "hello there"), ("assistant", "a very common reply")]
    chats = [(i, [say() for _ in range(rng.randrange(6))]) for i in range(300)]
    chats += [(i, common) for i in range(300, 600)] + [(i, common + [say()]) for i in range(600, 700)]
    chats += [(5, common), (5, common), (None, common), (-3, None), (-12, []), (900, common * 300), (901, common * 300)]
    assert found(spark, chats) == brute_force(chats)


def test_trie_of_few_conversations(spark):
    assert found(spark, []) == set()
    for chats in ([(7, None)], [(7, [("user", "hi")])], [(8, [("user", "1:a")]), (9, [("user1:", "a")])]):
        assert found(spark, chats) == brute_force(chats)


def test_turns_are_collected_in_order(spark):
    turns = spark.createDataFrame([(1, 2, "b", "y"), (1, None, None, None), (1, 2, "a", "z"), (2, 0, "a", "")],
                                  "conv_id long, turn long, role string, text string")
    got = {r.conv_id: [tuple(t) for t in r.turns] for r in prefix_trie.collect_turns(turns).collect()}
    assert got == {1: [("", ""), ("a", "z"), ("b", "y")], 2: [("a", "")]}
