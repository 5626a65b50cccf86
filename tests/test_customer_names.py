"""Master names against a comparison of all spellings.  All names are made up for these tests."""

from __future__ import annotations

import random
import re

from costlens.operators.customer_names import name_masters


def one_edit(a, b):
    if len(a) == len(b):
        at = [i for i in range(len(a)) if a[i] != b[i]]
        return len(at) == 1 or (len(at) == 2 and at[1] == at[0] + 1 and a[at[0]] == b[at[1]] and a[at[1]] == b[at[0]])
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_masters_match_all_pairs(spark):
    rng = random.Random(9)
    names = ["Oak Foods Co 2", "OAK FOODS CO 2 ", "Oak Foods Co 3", "Short Co", "Shart Co", "Élan Vital Été", "elan vital été", "", "--", "Oak  Foods-Co 2"]
    for base in ("Bramble Dairy Group 17", "Northern Lights Trading", "abababababab"):
        for _ in range(25):
            x = list(base)
            for _ in range(rng.randint(0, 2)):
                i = rng.randrange(len(x) - 1)
                rng.choice((lambda: x.pop(i), lambda: x.insert(i, rng.choice("ab1")), lambda: x.__setitem__(i, rng.choice("xy7")),
                            lambda: x.__setitem__(slice(i, i + 2), x[i : i + 2][::-1])))()
            names.append("".join(x))
    lines = [(n, float(rng.randint(1, 9))) for n in names for _ in range(rng.randint(1, 3))] + [(None, 1.0), ("Short Co", None)]
    spelled = sorted({n for n, _ in lines if n is not None})
    clean = {n: re.sub(r"[\W_]+", " ", n.lower()).strip() for n in spelled}
    digits = {n: re.sub(r"\D", "", clean[n]) for n in spelled}
    group = {n: n for n in spelled}
    for a in spelled:
        for b in spelled:
            near = min(len(clean[a]), len(clean[b])) >= 10 and digits[a] == digits[b] and one_edit(clean[a], clean[b])
            if group[a] != group[b] and (near or clean[a] == clean[b]):
                old, new = group[a], group[b]
                group = {n: new if g == old else g for n, g in group.items()}
    count = {n: sum(x == n for x, _ in lines) for n in spelled}
    want = set()
    for n in spelled:
        held = [x for x in spelled if group[x] == group[n]]
        want.add((n, min(held, key=lambda x: (-count[x], x)), len(held), count[n], sum(v or 0 for x, v in lines if x == n)))
    out = name_masters(spark.createDataFrame(lines, "l3_customer_name string, net_revenue double")).collect()
    assert {(*tuple(r)[:4], float(r.net_revenue)) for r in out} == want and len(out) == len(want)
