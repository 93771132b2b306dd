"""Structured Streaming variants of the warehouse loads."""
