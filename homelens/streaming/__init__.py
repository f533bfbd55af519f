"""Incremental jobs over arriving activity events (Structured Streaming and batch upserts)."""
