"""Predicates for the feed's author and domain conventions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DELETED_AUTHOR = "[deleted]"
TEXT_POST_PREFIX = "self."


def has_known_author() -> Column:
    """Check whether a post has a known author. All deleted accounts share one placeholder."""
    return F.col("author") != DELETED_AUTHOR


def is_text_post() -> Column:
    """Check whether a post is text-only, in which case its domain identifies a community rather than a site."""
    return F.col("domain").startswith(TEXT_POST_PREFIX)
