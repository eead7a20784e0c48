"""Structured Streaming variants of the feed and response jobs."""
