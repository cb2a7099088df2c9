"""Structured Streaming ingest: landed files in, keyed tables out."""
