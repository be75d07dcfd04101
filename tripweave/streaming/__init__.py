"""Structured Streaming: file-arrival ingest and running aggregates."""
