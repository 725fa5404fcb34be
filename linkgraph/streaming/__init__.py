"""Structured Streaming versions of the loads (file streams, exactly once)."""
