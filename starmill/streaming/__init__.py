"""Structured Streaming jobs over the rating feed and the feature requests."""
