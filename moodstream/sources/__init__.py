"""Data sources and sinks: the feed, message topics, the store and recorded tables."""
