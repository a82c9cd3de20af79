"""Jobs: each reads the landed tables from a folder and returns (or writes) a table.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds one parquet
table per name (``statement_lines.parquet``, ``agents.parquet``, ...).
"""
