"""Structured Streaming versions of the batch jobs: they read landed Parquet
files as a stream with an explicit schema, keep their state in a checkpoint
folder and write idempotently, so a stopped query resumes without losing or
repeating rows."""
