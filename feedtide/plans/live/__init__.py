"""Streaming queries that build live views from a data directory."""
