"""Post metrics over 500-second tumbling windows."""
