"""Graph analysis of posts, authors and communities."""
