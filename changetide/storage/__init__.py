"""Output directories that support idempotent writes and concurrent reads."""
