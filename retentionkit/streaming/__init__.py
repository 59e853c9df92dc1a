"""Structured Streaming jobs over arriving session versions and stage attempts."""
