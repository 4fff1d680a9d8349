"""Structured Streaming versions of landing and classification."""
