"""Structured Streaming jobs that ingest Parquet files from landing directories.

They reuse the batch operators, so batch and streaming results match. Arbitrarily late data is
accepted, so there are no watermarks. Writes are idempotent, which together with checkpointing
lets a job restart without losing or duplicating rows.
"""
