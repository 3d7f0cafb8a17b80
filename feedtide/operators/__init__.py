"""DataFrame transformations shared by jobs and queries."""
