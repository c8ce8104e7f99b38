"""Structured Streaming jobs over the order-line fact: incremental ingest and running totals."""
