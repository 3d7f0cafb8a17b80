"""Storage for posts, metrics, quarantined records and consumer offsets."""
