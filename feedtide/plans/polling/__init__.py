"""Poll response publishing and poller health metrics."""
