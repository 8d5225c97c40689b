"""Batch and streaming analytics over a feed of wiki change events, built on PySpark."""

__version__ = "0.1.0"
