"""Decoding and auditing of raw topic records."""
