"""Queries that run the consumer end to end on a data directory, from topic to stores."""
