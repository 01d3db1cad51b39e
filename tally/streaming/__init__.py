"""Continuously maintained tables on Structured Streaming."""
