"""Batch jobs that build, repair or migrate the stores."""
