"""Structured Streaming ingests and stateful stream jobs."""
