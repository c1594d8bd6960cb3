"""Structured Streaming jobs whose output is independent of arrival order, batching and restarts."""
