"""Structured Streaming versions of the jobs, reading deliveries from landing directories.

Filings and extracts can arrive months late and must still be processed, so no watermark can safely
expire state. Each job therefore stores its state in partitioned tables, updates only the
partitions affected by a delivery, and writes idempotently so it can be replayed after a failure.
"""
