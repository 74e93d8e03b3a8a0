"""Data I/O: declared schemas, Parquet, CSV with headers, keyed tables and scratch storage."""
