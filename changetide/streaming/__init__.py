"""Structured Streaming jobs, their sinks, and utilities for running them live or over a backlog."""
