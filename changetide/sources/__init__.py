"""Event sources: the raw feed, the message topic, recordings and stored tables."""
