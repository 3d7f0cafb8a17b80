"""Data sources: Parquet tables, the post topic and the landing directory."""
