"""The shingle join against a comparison of all pairs.  All texts are made up for these tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from costlens.llm import shingle_join

DOCS = "doc_id long, text string, set_id string, label int"  # the last two clash with names that the join uses


def plain_set(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))) if words else frozenset()


def plain_groups(docs: list[tuple]) -> list[tuple]:
    sets = [plain_set(t) for _, t in docs]
    group = list(range(len(docs)))
    for a, x in enumerate(sets):
        for b in range(a):
            if group[a] != group[b] and x and 100 * len(x & sets[b]) >= 85 * len(x | sets[b]):
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    least = {g: min((i for (i, _), h in zip(docs, group) if h == g and i is not None), default=None) for g in group}
    return sorted(((i, len(s), least[g]) for (i, _), s, g in zip(docs, sets, group)), key=str)


def sample_texts() -> list[str | None]:
    rng = random.Random(11)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 5)))
    passage = [word() for _ in range(60)]
    texts = [None, "", " \n\t", "One two", "one  TWO", "one two three four", "one two three", "É é", "x " * 50]
    for size in (5, 12, 40, 150, 300, 700, 3000):
        for _ in range(4):
            base = [word() for _ in range(size)]
            texts.append(" ".join(base))
            for changes in (1, size // 60, size // 45, size // 25):
                near = base.copy()
                for _ in range(changes):
                    near[rng.randrange(size)] = word()
                texts.append(" ".join(near + [word() for _ in range(rng.randrange(1 + size // 15))]))
    texts += [" ".join(passage + [word() for _ in range(rng.choice((2, 6, 9, 12, 40)))]) for _ in range(150)]
    return texts + texts[10:20]


@pytest.mark.parametrize("tile", [shingle_join.TILE_SHINGLES, 900])
def test_groups_match_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(shingle_join, "TILE_SHINGLES", tile)
    docs = list(enumerate(sample_texts(), start=-5)) + [(None, "one two"), (None, "nobody else says this"), (3, "one two")]
    rows = spark.createDataFrame([(*d, "x", 1) for d in docs], DOCS).repartition(6)
    found = sorted((tuple(r) for r in shingle_join.alike_documents(rows).collect()), key=str)
    assert found == plain_groups(docs)


def test_long_texts_have_the_same_words_in_parts(monkeypatch):
    text = f"{'a b ' * 40} {'x' * 300} {'y' * 64} c {'x' * 300} tail {'y' * 64}".encode()
    whole = shingle_join._word_hashes(text)
    monkeypatch.setattr(shingle_join, "_CHUNK", 64)
    parts = shingle_join._word_hashes(text)
    short = np.array([len(w) < 64 for w in text.split()])
    assert len(parts) == len(whole) == len(short) and (parts[short] == whole[short]).all()
    x, y, x_again, y_again = parts[~short]
    assert x == x_again != y == y_again


def test_no_documents(spark):
    assert shingle_join.alike_documents(spark.createDataFrame([], DOCS)).count() == 0
