"""Published tables, their quality reports and the gate in front of them."""

from __future__ import annotations

import pytest

from costlens import spec
from costlens.plans import reporting
from costlens.runtime import materialize, path_exists
from tests.oracle import compare, sql_for

STAMP = "2026-01-02 03:04:05"


@pytest.mark.parametrize("side", ["bad", "good"])
def test_scored_breaches_count_like_the_reference(spark, sf0001, side):
    sql = sql_for("breach_counts_table")
    if side == "good":  # above the good benchmark instead of below the bad one
        sql = sql.replace("THEN bad_benchmark END", "THEN good_benchmark END").replace("AS DOUBLE) < ", "AS DOUBLE) > ")
    table = (reporting.breach_rf_bad_table if side == "bad" else reporting.breach_rf_good_table)(spark, sf0001, STAMP)
    columns = [*spec.GRAIN, *[f"{m}_{v}" for m in spec.ANALYSED_METRICS for v in ("recency", "frequency")]]
    compare(table.select(columns), sf0001, f"SELECT {', '.join(columns)} FROM ({sql})")


def test_stages_of_one_table_are_removed_before_the_next(spark, monkeypatch):
    before, left = materialize(spark.range(3)), []

    def publish(table, *_):
        assert not any(path_exists(spark, path) for path in left)
        left.extend(materialize(table.limit(1)).inputFiles())
        return table

    class Sink:
        def read(self, name):
            return spark.range(1)

    monkeypatch.setattr(reporting, "publish", publish)
    for build in ("dimensions", "sales_metrics", "benchmark_table", "breach_table"):
        monkeypatch.setattr(reporting, build, lambda lines, *_, **__: lines)
    assert reporting.rebuild_tables(before, None, Sink(), STAMP).count() == 6
    assert len(left) == 6 and not any(path_exists(spark, path) for path in left) and before.count() == 3
