"""Health checks on the feeds, the topics and the loaded tables."""
