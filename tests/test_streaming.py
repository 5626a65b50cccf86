"""Streaming jobs: the final tables equal the batch results, across stops and replays."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from costlens.plans import analysis, diagnostics
from costlens.runtime import TableStore
from costlens.streaming import ledger_stream as S
from tests.oracle import compare


def rows(df):
    return sorted(df.collect(), key=repr)


def _split_extracts(spark, data_dir, table, folder, parts=4):
    """Write the table as `parts` extract files, in shuffled order, for a file stream."""
    df = spark.read.parquet(f"{data_dir}/{table}.parquet")
    chunks = df.withColumn("_part", (F.abs(F.hash("invoice_id_line")) % parts)).persist()
    for i in range(parts):
        chunks.where(F.col("_part") == (parts - 1 - i)).drop("_part").coalesce(1).write.parquet(f"{folder}/part{i}")
    return [f"{folder}/part{i}" for i in range(parts)]


def _stage(spark, parts, source, upto):
    """Move the first `upto` extract folders' files into the stream's source folder (as new files)."""
    for i, p in enumerate(parts[:upto]):
        target = f"{source}/batch{i}"
        if not os.path.exists(target):
            spark.read.parquet(p).coalesce(1).write.parquet(target)


def test_current_stream_survives_a_stop(spark, sf0001, scratch_dir):
    parts = _split_extracts(spark, sf0001, "sales_ledger", f"{scratch_dir}/parts")
    source, ckpt = f"{scratch_dir}/src", f"{scratch_dir}/ckpt"
    store = TableStore(spark, f"{scratch_dir}/tables")
    _stage(spark, parts, source, 2)
    S.run_current_stream(spark, source + "/*", store, ckpt, with_totals=True, files_per_batch=1)
    _stage(spark, parts, source, 4)
    S.run_current_stream(spark, source + "/*", store, ckpt, with_totals=True, files_per_batch=1)
    streamed = S.current_lines(store).select(
        "invoice_id_line", "extract_timestamp", "net_revenue", "cost_to_serve", F.size(S.SEEN).cast("long").alias("versions")
    )
    batch = analysis.ledger_current_versions(spark, sf0001)
    assert rows(streamed) == rows(batch)
    from tests.oracle import SQL_DIR
    sql = (SQL_DIR.parent / "streaming" / "stream_monthly_cost_totals.sql").read_text()
    compare(S.monthly_totals(store).select("l3_customer", "invoice_month", "net_revenue", "cost_to_serve", "lines"),
            sf0001, sql)


def test_replayed_batch_changes_nothing(spark, sf0001, scratch_dir):
    store = TableStore(spark, f"{scratch_dir}/tables")
    batch = spark.read.parquet(f"{sf0001}/sales_ledger.parquet")
    S.apply_current_batch(store, batch, 0, with_totals=True)
    first = rows(S.monthly_totals(store))
    S.apply_current_batch(store, batch, 0, with_totals=True)
    assert rows(S.monthly_totals(store)) == first


def test_entity_stream_counts_each_line_once(spark, sf0001, scratch_dir):
    parts = _split_extracts(spark, sf0001, "distribution_ledger", f"{scratch_dir}/parts", parts=3)
    source, ckpt = f"{scratch_dir}/src", f"{scratch_dir}/ckpt"
    store = TableStore(spark, f"{scratch_dir}/tables")
    _stage(spark, parts, source, 1)
    S.run_entity_stream(spark, source + "/*", store, ckpt, files_per_batch=1)
    _stage(spark, parts, source, 3)
    # deliver one extract a second time: its lines must not count twice
    spark.read.parquet(parts[0]).coalesce(1).write.parquet(f"{source}/again")
    S.run_entity_stream(spark, source + "/*", store, ckpt, files_per_batch=1)
    got = S.entity_totals(store).select(*S.ENTITY_KEY, *S.ENTITY_SUMS)
    want = diagnostics.entity_monthly_summary(spark, sf0001).select(*S.ENTITY_KEY, *S.ENTITY_SUMS)
    assert rows(got) == rows(want)


def test_stop_between_writes_counts_a_moved_line_once(spark, scratch_dir, monkeypatch):
    def extract(day, customer, amount):
        return spark.createDataFrame(
            [(1, f"2026-01-{day} 00:00:00", customer, "2026-01-05", amount, "1.00"), (day, f"2026-01-{day} 00:00:00", "Old", "2026-01-05", None, "2.00")],
            "invoice_id_line long, extract_timestamp string, l3_customer_name string, invoice_date string, "
            "net_revenue string, cost_to_serve string",
        ).selectExpr("invoice_id_line", "timestamp(extract_timestamp) extract_timestamp", "l3_customer_name",
                     "date(invoice_date) invoice_date", "cast(net_revenue as decimal(18,4)) net_revenue",
                     "cast(cost_to_serve as decimal(18,4)) cost_to_serve")

    store = TableStore(spark, f"{scratch_dir}/tables")
    S.apply_current_batch(store, extract(10, "Old", "5.00"), 0, with_totals=True)
    with monkeypatch.context() as stopped:
        stopped.setattr(S, "_month_changes", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            S.apply_current_batch(store, extract(11, "New", "7.00"), 1, with_totals=True)
    S.apply_current_batch(store, extract(11, "New", "7.00"), 1, with_totals=True)
    S.apply_current_batch(store, extract(12, "Old", "9.00").where("invoice_id_line > 1"), 2, with_totals=True)
    got = {r["l3_customer"]: (r["net_revenue"], r["cost_to_serve"], r["lines"]) for r in S.monthly_totals(store).collect()}
    assert got == {"New": (7, 1, 1), "Old": (None, 6, 3)}
    small = spark.read.parquet(store.location(f"{S.CURRENT}/{2:012d}"))
    assert small.count() == 1  # a batch stores its own lines alone
