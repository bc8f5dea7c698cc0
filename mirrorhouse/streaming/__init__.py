"""Structured Streaming jobs that consume a change feed or watch a drop folder."""
