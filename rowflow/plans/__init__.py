"""Ready-made jobs over the ride, text, garden and order tables.

Every public job takes ``(spark, tables_dir)`` where ``tables_dir`` holds one
Parquet file per table (``<name>.parquet``), and returns a DataFrame.
"""
