"""Readers and writers: ledger tables, Parquet, CSV, JDBC and owner tables."""
