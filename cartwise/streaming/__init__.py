"""Structured Streaming ingest of order lines with incrementally maintained counts and lists."""
