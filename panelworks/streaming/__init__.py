"""Structured Streaming jobs that maintain incremental tables.

Each job keeps its checkpoint and tables in its own folder and returns a configured writer, leaving
the trigger to the caller. Micro-batches are committed by batch number, so when Spark replays a
batch after a restart, tables that have already committed it skip it. No job uses a watermark,
because late data must never be dropped.
"""
