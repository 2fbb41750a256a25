"""Structured Streaming over the scrape feed: de-duplication, current state, scoring, validation."""
