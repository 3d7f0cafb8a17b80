"""Text analysis of post titles and bodies."""
