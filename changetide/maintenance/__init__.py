"""Batch jobs that maintain the event archive and its summary tables."""
