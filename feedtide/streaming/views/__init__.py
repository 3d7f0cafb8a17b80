"""Materialized views of the posts, refreshed incrementally from the sightings stream.

Each view receives the earliest changed timestamp and replaces its own rows from that point on.
In-order records are cheap to process; late records require recomputing a longer time range. In both
cases the view matches a batch computation over all data read so far.
"""
