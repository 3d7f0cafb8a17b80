"""Reports on communities, authors and domains over time."""
