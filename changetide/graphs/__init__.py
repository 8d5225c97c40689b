"""Iterative graph algorithms over edge tables. Intermediate results are checkpointed to shared storage."""
