"""Column expressions for timestamps, JSON, server-sent event frames and event fields."""
