"""Structured Streaming jobs that update tables incrementally as rows and files arrive.

Each job processes the available data, checkpoints alongside its tables and stops; rerun it with the
same ``target`` to resume. Every micro-batch is written under a unique name, so replays after a
failure are idempotent. Late data is always accepted, so no job sets a watermark, and state grows
with the number of distinct keys seen.
"""
