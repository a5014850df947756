"""Readers and writers: Parquet tables with explicit schemas, text folders,
literal tables and integer ranges."""
