"""Structured Streaming jobs: ingest, the consumer, and live views of the posts."""
