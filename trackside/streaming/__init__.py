"""Structured Streaming jobs that consume the topic, and support for replaying a backlog."""
