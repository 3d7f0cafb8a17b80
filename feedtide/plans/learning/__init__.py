"""Machine learning queries for prediction and clustering on posts."""
