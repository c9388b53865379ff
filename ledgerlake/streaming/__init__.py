"""Structured Streaming versions of the posting load, the marts and alerts."""
