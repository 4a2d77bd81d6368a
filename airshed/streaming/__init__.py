"""Structured Streaming jobs.

These jobs accept arbitrarily late readings, so none sets a watermark. Every micro-batch ends with an upsert
by key, so replaying a batch after a restart is idempotent.
"""
