"""Deduplication and change tracking across repeated sightings of a post."""
