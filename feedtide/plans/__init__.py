"""Named queries. Each takes a SparkSession and a data directory, and returns a DataFrame.

Queries that write output use a new directory under ``spark.checkpoint.dir`` and return the written data.
Those that accept a ``folder`` write there instead; a stream restarted with the same folder resumes
from its checkpoint. Queries with exact results have an equivalent DuckDB query in an adjacent ``.sql`` file.
"""
