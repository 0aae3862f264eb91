"""Structured Streaming jobs that update tables incrementally as data arrives.

These jobs accept arbitrarily late data, so none of them uses a watermark. Unbounded state is stored
in partitioned tables, and each micro-batch accesses only the relevant date partitions.
Every write is a keyed upsert, so replaying a micro-batch after a restart is idempotent.
"""
