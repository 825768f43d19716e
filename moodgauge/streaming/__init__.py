"""Structured Streaming jobs for landed files that keep arriving.

Every job reads a folder of landed Parquet files as an unbounded stream, keeps its progress
in a checkpoint folder, and writes with an exactly-once sink or an idempotent per-batch
write, so a stopped job restarted on the same checkpoint neither loses nor repeats input.
``trigger`` defaults to ``{"availableNow": True}`` (process what has landed, then stop);
pass e.g. ``{"processingTime": "1 minute"}`` to keep a job running.
"""
