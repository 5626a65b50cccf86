"""Joint outliers against numpy."""

from __future__ import annotations

import numpy as np

from costlens.operators.joint_outliers import LIMIT, MEASURES, joint_outliers

LINES = "invoice_id_line string, distribution_channel string, product_type string, order_quantity_pounds double, " + ", ".join(
    f"{m} double" for m in MEASURES)


def rows(seed, n, channel, scale=1.0):
    rng = np.random.default_rng(seed)
    x = rng.normal(0, 1, (n, 7)) @ rng.normal(0, 1, (7, 7))
    x[0, :2] = x[0, 1::-1] * [-3, 3]
    return [(f"{channel}{i}", channel, None, 1.0, *(v * scale).tolist()) for i, v in enumerate(x)]


def test_distances_match_numpy(spark):
    table = rows(1, 900, "a") + rows(2, 400, "b") + rows(3, 29, "few")
    flat = [(*r[:4], *r[4:10], r[4] * 2) for r in rows(4, 200, "dependent")]
    unusable = [("no pounds", "a", None, 0.0, *[99.0] * 7), ("null", "a", None, 1.0, None, *[0.0] * 6), ("none", None, None, 1.0, *[9.0] * 7)]
    found = joint_outliers(spark.createDataFrame(table + flat + unusable, LINES)).collect()
    want = {}
    for channel in "ab":
        held = [r for r in table if r[1] == channel]
        seen = np.array([r[4:] for r in held + [u for u in unusable if u[1] == channel]], dtype=float)
        x = np.array([r[4:] for r in held])
        away = x - x.mean(0)
        distance = np.einsum("ij,jk,ik->i", away, np.linalg.inv(np.cov(x.T)), away)
        assert abs(distance.sum() - 7 * (len(x) - 1)) < 1e-6
        low, high = (np.array([sorted(c[~np.isnan(c)])[int(np.ceil(p * (~np.isnan(c)).sum())) - 1] for c in seen.T]) for p in (0.25, 0.75))
        alone = ((x < low - 1.5 * (high - low)) | (x > high + 1.5 * (high - low))).any(1)
        want |= {r[0]: (d, bool(o)) for r, d, o in zip(held, distance, alone) if d > LIMIT}
    assert {r.invoice_id_line: r.odd_alone for r in found} == {i: o for i, (_, o) in want.items()} and len(want) == 2
    assert all(abs(r.distance - want[r.invoice_id_line][0]) < 1e-6 for r in found)


def test_units_do_not_matter(spark):
    dollars, cents = (joint_outliers(spark.createDataFrame(rows(1, 300, "a", s), LINES)).collect() for s in (1.0, 1e6))
    assert {r.invoice_id_line: round(r.distance, 6) for r in dollars} == {r.invoice_id_line: round(r.distance, 6) for r in cents}
