"""Sources and sinks: write modes, round trips and owner-scoped table updates."""

from __future__ import annotations

import pytest
from costlens.runtime import TableStore
from costlens.sources.tables import SchemaMismatch, check_schema, declared_schema


def rows(df):
    return sorted(df.collect(), key=repr)


def test_table_store_versions(spark, scratch_dir):
    store = TableStore(spark, f"{scratch_dir}/store")
    store.write(spark.range(3), "t")
    store.write(store.read("t").union(spark.range(3, 5)), "t")
    assert store.read("t").count() == 5
    store.write(spark.range(2), "t", mode="append")
    assert store.read("t").count() == 7
    with pytest.raises(FileExistsError):
        store.write(spark.range(1), "t", mode="error")


def test_declared_schema_rejects_a_mistyped_column(spark):
    df = spark.createDataFrame([("x", 1)], "target_table string, validation_type int")
    with pytest.raises(SchemaMismatch):
        check_schema(df, declared_schema("validation_rules"), "validation_rules")
