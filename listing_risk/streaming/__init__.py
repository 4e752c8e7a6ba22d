"""Incremental builds on Structured Streaming.

Row-by-row steps (tagging, reply cleanup, page parsing, the region join) append to a Parquet
file sink, whose commit log makes every row land exactly once across restarts. Aggregates keep
their state in the checkpoint and rewrite their small result table after each micro-batch, so a
replayed batch rewrites the same result. No watermark is set: late rows are processed, never
dropped.
"""
