"""Short exploratory queries over a feed and the stored tables."""
