"""Batch and streaming analytics for a polled feed of social posts, on PySpark."""

__version__ = "0.1.0"
